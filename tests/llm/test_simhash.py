"""Tests for SimHash fingerprints, similar pairs and clusters against a pure Python reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stoplake.llm import plans
from stoplake.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    compute_fingerprints,
)
from stoplake.operators.frames import local_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    make_docs_df,
    words_of,
    write_corpus,
)
from tests.support import collect_sorted_tuples, collect_tuples


def reference_simhash(text, width=3):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    near_duplicates = [
        (100 + n, f"{generate_text(n % 3, 400)} {generate_text(n, n % 9)}", None)
        for n in range(90)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (7, "Two WÖRDS", None),
        (8, "two\nwÖrds", None),
        (9, "two wörds", None),
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, _ in rows]
    component_labels = [(doc_id is None, doc_id) for doc_id, _ in fingerprints]
    edges = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a][1] ^ fingerprints[b][1]).bit_count() <= 2
    ]
    for a, b in edges * 10:
        component_labels[a] = component_labels[b] = min(
            component_labels[a], component_labels[b]
        )

    actual = collect_tuples(
        plans.simhash_dedup(spark, write_corpus(spark, tmp_path, rows))
    )
    expected = [
        (doc_id, f"{value:016x}", label)
        for (doc_id, value), (_, label) in zip(
            fingerprints, component_labels, strict=True
        )
    ]
    assert Counter(actual) == Counter(expected)
    assert len(set(component_labels)) < len({value for _, value in fingerprints})


@pytest.mark.parametrize("width", [1, 2, 5])
def test_fingerprints_match_reference_for_each_shingle_width(spark, width):
    rows = [
        *EDGE_CASE_ROWS,
        *((10 + size, generate_text(size, size), None) for size in range(8)),
    ]
    actual = collect_tuples(
        compute_fingerprints(make_docs_df(spark, rows), width).select(
            "identity.doc_id", "fingerprint"
        )
    )
    expected = Counter(
        (doc_id, reference_simhash(text, width)) for doc_id, text, _ in rows
    )
    assert Counter((doc_id, value % 2**64) for doc_id, value in actual) == expected


def test_fingerprints_are_zero_when_all_texts_are_null_or_blank(spark):
    fingerprints_df = compute_fingerprints(
        make_docs_df(spark, [(1, None, None), (2, " ", None)])
    )
    assert collect_tuples(fingerprints_df.select("fingerprint")) == [(0,), (0,)]


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(2, 256), (2, 1), (3, 40), (0, 256)]
)
def test_finds_each_similar_pair_once_despite_bucket_skew(
    spark, max_distance, bucket_limit
):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(2)]
    values = {
        rng.choice(centres)
        ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4)))
        for _ in range(300)
    }
    values = {value % 2**64 for value in values} | {
        centres[0] ^ low_bits for low_bits in range(32)
    }
    signed_values = sorted(value - 2**63 for value in values)
    expected = [
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    pairs_df = find_similar_pairs(
        local_frame(spark, zip(signed_values), "fingerprint long"),
        max_distance,
        bucket_limit,
    )
    assert collect_sorted_tuples(pairs_df) == expected


def test_find_similar_pairs_uses_only_equi_joins(spark, capsys):
    find_similar_pairs(spark.range(50).toDF("fingerprint"), max_distance=2).explain()
    assert not re.search("Cartesian|NestedLoop", capsys.readouterr().out)


def test_keeps_one_complete_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(make_docs_df(spark, EDGE_CASE_ROWS))
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 6, 7, 9, 10, 11)]
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        make_docs_df(spark, expected)
    )
