"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stoplake.llm import count_min
from stoplake.llm.count_min import PartitionSketch, SketchShape
from stoplake.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import generate_text, make_docs_df_from_texts, words_of
from tests.support import collect_sorted_tuples


def brute_force_substring_dedup(texts, width):
    tokenized_docs = list(map(words_of, texts))
    windows = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for doc_id, words in enumerate(tokenized_docs):
        removed_positions = {
            i + offset
            for i, window in enumerate(windows[doc_id])
            if counts[window] > 1
            for offset in range(width)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


@pytest.mark.parametrize(
    ("width", "options"),
    [
        (35, {}),
        (
            35,
            {
                "shape": SketchShape(500, depth=1, counters_per_item=0.01),
                "part_bytes": 2_000,
            },
        ),
        (
            6,
            {
                "shape": SketchShape(500, depth=2, counters_per_item=1),
                "anchor_spans": 1,
            },
        ),
        (1, {}),
    ],
    ids=["default", "saturated sketch", "crowded anchors", "single words"],
)
def test_removes_exactly_the_repeated_windows(spark, width, options):
    rng = random.Random(1)
    shared_words = words_of(generate_text(0, 120))
    texts = [
        "la " * 500,
        "a b " * 17,
        generate_text(1, 35),
        generate_text(1, 35).replace(" ", "\n\t"),
        generate_text(2, 34),
        generate_text(2, 34),
    ]
    for seed in range(10, 70):
        start = rng.randrange(80)
        excerpt = " ".join(shared_words[start : start + rng.choice([0, 34, 35, 60])])
        texts.append(
            f"{generate_text(seed, rng.randrange(70))} {excerpt}\n{generate_text(-seed - 100, rng.randrange(70))}"
        )
    deduplicated_df = remove_repeated_passages(
        make_docs_df_from_texts(spark, texts), width, **options
    )
    assert collect_sorted_tuples(deduplicated_df) == list(
        brute_force_substring_dedup(texts, width)
    )


def test_merged_sketch_has_no_false_negatives_and_few_false_positives(spark):
    rng = np.random.default_rng(2)
    shared_hashes = rng.integers(2**64, size=100, dtype=np.uint64)
    partitions = [
        np.concatenate(
            [shared_hashes, rng.integers(2**64, size=20_000, dtype=np.uint64)]
        )
        for _ in range(2)
    ]
    sketches = [
        PartitionSketch(hashes, shards=3)
        for hashes in [*partitions, np.zeros(50_000, np.uint64)]
    ]
    rows = pa.concat_tables(
        sketch.rows(partition_id) for partition_id, sketch in enumerate(sketches)
    )
    estimates_df = count_min.merge_sketches(spark.createDataFrame(rows), SketchShape())
    first_mask, second_mask, hot_key_mask = (
        sketch.estimated_repeated(
            estimates_df.filter(f"part = {partition_id}").toArrow()
        )
        for partition_id, sketch in enumerate(sketches)
    )
    assert (
        first_mask[:100].all()
        and second_mask[:100].all()
        and first_mask[100:].mean() < 0.003
    )
    assert hot_key_mask.all() and sketches[2].rows(2)["probes"].to_pylist() == [
        bytes(8)
    ]


def test_uses_bucketed_scan_and_drops_temporary_table(spark, capsys):
    remove_repeated_passages(make_docs_df_from_texts(spark, ["a b c"])).explain(
        "formatted"
    )
    assert "Bucketed: true" in capsys.readouterr().out
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("stoplake_parts")
    ]
