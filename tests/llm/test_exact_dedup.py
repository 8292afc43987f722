"""Tests for exact deduplication and its extendible hash index."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from stoplake.llm import exact_dedup
from stoplake.llm.exact_dedup import HashIndex
from stoplake.llm.hash_directory import Bucket, HashDirectory
from tests.llm.corpus import make_docs_df, words_of
from tests.support import SimulatedInterruption, interrupt, settings, collect_tuples


def generate_variant_rows(seed, ids, texts=40):
    """Generate rows whose texts differ by a number or only in whitespace. A third are duplicates of one text."""
    rng = random.Random(seed)
    return [
        (
            n,
            f"te{rng.choice(['', ' ', '\n\t'])}xt {rng.randrange(texts) if n % 3 else 0}",
            None,
        )
        for n in ids
    ]


def brute_force_dedup(batch, all_rows):
    expected = Counter()
    for doc_id, text, _ in batch:
        content = "".join(words_of(text))
        group = [
            (-len(other_text), other_id)
            for other_id, other_text, _ in all_rows
            if "".join(words_of(other_text)) == content
        ]
        keep_id = min(group)[1]
        expected[
            doc_id,
            keep_id,
            len(group),
            doc_id == keep_id,
            hashlib.sha256(content.encode()).hexdigest(),
        ] += 1
    return expected


def test_directory_splits_only_overfull_buckets_and_doubles_as_needed():
    directory = HashDirectory([Bucket()])
    directory.split_overfull(np.array([1, 1, 1, 1, 9, 9, 2, 2]), capacity=5)
    assert directory.depth == 3
    prefixes_and_depths = [
        directory.buckets[bucket_index][:2] for bucket_index in directory.slots
    ]
    assert prefixes_and_depths == [(0, 1)] * 4 + [(4, 3), (5, 3)] + [(3, 2)] * 2


@pytest.mark.parametrize("key_bits", [2, 63], ids=["colliding keys", "full keys"])
def test_deduplicates_across_batches_as_index_grows(spark, tmp_path, key_bits):
    index = HashIndex(
        spark, str(tmp_path / "an index"), key_bits=key_bits, bucket_bytes=4_000
    )
    indexed_rows = []
    for batch in (
        generate_variant_rows(1, range(100, 130), texts=8),
        [],
        generate_variant_rows(2, range(100)),
    ):
        indexed_rows += batch
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
            assert Counter(
                collect_tuples(index.add(make_docs_df(spark, batch)))
            ) == brute_force_dedup(batch, indexed_rows)
    assert index.latest()[0] == 3 and index.latest()[1].depth >= 2


def test_retried_batch_is_counted_once_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    index = HashIndex(spark, str(tmp_path))
    first_batch = generate_variant_rows(3, range(90))
    second_batch = [(-1, "text  0   ", None)]
    index.add(make_docs_df(spark, first_batch))
    buckets_before = index.latest()[1].buckets
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(exact_dedup, "publish_version", interrupt)
        index.add(make_docs_df(spark, second_batch))
    assert Counter(
        collect_tuples(index.add(make_docs_df(spark, second_batch)))
    ) == brute_force_dedup(second_batch, first_batch + second_batch)
    assert len(set(index.latest()[1].buckets) - set(buckets_before)) == 1

    with pytest.raises(ValueError, match="was built with"):
        HashIndex(spark, str(tmp_path), key_bits=8).latest()
