"""Tests for mixing sources according to target weights."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from stoplake.llm import plans
from stoplake.llm.mixing import mix_sources
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, words_of
from tests.support import settings, collect_sorted_tuples, collect_tuples


def random_rows(num_rows=400):
    rng = random.Random(1)
    sources = rng.choices(
        ["a", "b", "c", "d", "Z", "🚗", None], [5, 20, 8, 1, 3, 3, 3], k=num_rows
    )
    return [
        (doc_id, "w " * rng.randrange(60), source)
        for doc_id, source in enumerate(sources)
    ]


def exact_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    uncapped_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        scale = (Fraction(3, 2) * sizes.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_targets = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 2 * sizes[source]
        }
        if not capped_targets:
            return sizes, targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        targets, uncapped_weights = targets | capped_targets, {
            source: uncapped_weights[source]
            for source in uncapped_weights.keys() - capped_targets.keys()
        }


@pytest.mark.parametrize("rows", [random_rows(), EDGE_CASE_ROWS], ids=["random", "odd"])
def test_source_word_counts_match_capped_targets(spark, rows):
    docs_df, (sizes, targets), sampled_words = (
        make_docs_df(spark, rows),
        exact_targets(rows),
        Counter(),
    )
    mix = plans.build_standard_mix(docs_df)
    usage = mix.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (n, len(words_of(text))) for n, text, _ in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )

    mixed_df = mix.whole_documents(docs_df)
    assert mixed_df.columns == docs_df.columns and set(collect_tuples(mixed_df)) <= set(
        collect_tuples(docs_df)
    )
    assert mixed_df.count() == sum(
        int(row.taken / row.size + 0.5) for row in usage if row.size
    )


def test_schedule_is_evenly_interleaved_and_independent_of_partitioning(spark, capsys):
    def collect_schedule(docs_df):
        weight = F.when(F.col("source") == "b", 3).when(F.col("source") == "c", 1)
        pieces_df = mix_sources(
            docs_df, weight, budget=0.9, max_epochs=2, block_words=8
        ).pieces
        pieces_df.explain()
        return collect_sorted_tuples(
            pieces_df.select(
                "slot", "position", "words", "source", "doc_id", "epoch", "first_word"
            )
        )

    docs_df = make_docs_df(spark, random_rows())
    schedule = collect_schedule(docs_df)
    slots = defaultdict(Counter)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    for slot, position, words, source, *_ in schedule:
        assert position == slots[slot].total()
        slots[slot][source] += words
    assert (
        all(len(slot) == 1 for slot in slots.values())
        and sum(slot.total() != 8 for slot in slots.values()) <= 2
    )

    source_order = [source for slot in slots.values() for source in slot]
    assert len(source_order) > 1_024 and set(source_order) == {"b", "c"}
    assert all(
        abs(source_order[:end].count("c") - end / 4) < 4
        for end in range(len(source_order))
    )
    words = [
        (doc_id, epoch, first_word + i)
        for _, _, count, _, doc_id, epoch, first_word in schedule
        for i in range(count)
    ]
    assert len(words) == len(set(words))
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert collect_schedule(docs_df.repartition(5)) == schedule


def test_duplicate_rows_are_spread_evenly_and_ordered_deterministically(spark):
    def collect_ordered_ids(docs_df):
        pieces_df = mix_sources(docs_df, F.lit(1), block_words=1_000).pieces
        return [
            doc_id
            for _, doc_id in collect_sorted_tuples(
                pieces_df.select("position", "doc_id")
            )
        ]

    docs_df = make_docs_df(
        spark, [(i if i % 3 else None, "word", "a") for i in range(900)]
    )
    ids = collect_ordered_ids(docs_df)
    assert len(ids) == 900 and all(
        70 < ids[start : start + 300].count(None) < 130 for start in (0, 300, 600)
    )
    assert collect_ordered_ids(docs_df.repartition(5)) == ids


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_corpus_has_zero_usage(spark, rows):
    usage_df = plans.build_standard_mix(make_docs_df(spark, rows)).usage()
    assert collect_tuples(usage_df.select("size", "target", "taken")) == [
        (0, 0, 0)
    ] * len(rows)
