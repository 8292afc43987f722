"""Tests for the helpers shared by the corpus operators."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stoplake.llm.arrays import hash_ngrams, sliding_reduce
from stoplake.llm.offsets import with_offset, with_sorted_offset
from stoplake.llm.salting import salted_lookup, with_salt
from stoplake.llm.tasks import chunk_slices, sum_over_texts
from stoplake.llm.words import split_at_whitespace, split_into_terms
from stoplake.operators.frames import local_frame
from tests import support
from tests.llm.corpus import make_docs_df_from_texts, words_of
from tests.support import collect_sorted_tuples

TEXTS = st.lists(
    st.none() | st.text("ab é🚗\n\t\x1c.", max_size=60), min_size=1, max_size=6
)


@given(TEXTS, st.randoms())
@settings(deadline=None, database=None)
def test_whitespace_split_matches_regex_and_can_be_rejoined(texts, rng):
    words = split_at_whitespace(pa.array([None, *texts], pa.string())[1:])
    expected = list(map(words_of, texts))
    masks = [[rng.random() < 0.7 for _ in doc_words] for doc_words in expected]
    joined = [
        " ".join(np.array(doc_words, object)[mask])
        for doc_words, mask in zip(expected, masks, strict=True)
    ]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        words.texts(
            np.array([keep for mask in masks for keep in mask], bool)
        ).to_pylist()
        == joined
    )

    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes(), strict=True)))
    )


def test_terms_ignore_case_and_punctuation():
    plain_hashes, punctuated_hashes = (
        split_into_terms(pa.array([text])).hashes()
        for text in ("él dijo 42 sí", "¿ÉL—“Dijo” 42。SÍ!!")
    )
    assert plain_hashes.tolist() == punctuated_hashes.tolist()


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 37))
@settings(deadline=None, database=None)
def test_sliding_windows_match_list_slices(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_reduce(np.array(values), width, np.minimum).tolist() == list(
        map(min, windows)
    )
    hashes = hash_ngrams(hash_ngrams(np.array(values, np.uint64), 1), width)
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_chunks_cover_all_rows_without_splitting_texts():
    assert chunk_slices(pa.array(["ab", None, "x" * 50, "c", "d"]), 10) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert chunk_slices(pa.array([], pa.string())) == []


def test_partial_arrays_are_summed(spark):
    def count_lengths(acc, texts):
        np.add.at(acc, [len(text) for text in texts.to_pylist()], 1)

    lengths = [0, 1, 1, 4_095, 4_096, 4_999] * 3
    histogram = sum_over_texts(
        make_docs_df_from_texts(spark, ["x" * length for length in lengths]),
        count_lengths,
        (5_000,),
    )
    assert {i: histogram[i] for i in np.flatnonzero(histogram)} == Counter(lengths)


def test_offsets_are_running_totals_without_a_window_over_whole_groups(spark, capsys):
    df = spark.range(200).withColumn("odd", F.col("id") % 2)
    offsets_df = with_offset(
        df, "before", F.col("id"), ["odd"], F.shiftright("id", 4), ["id"]
    )
    assert collect_sorted_tuples(offsets_df.select("id", "before")) == [
        (n, sum(range(n % 2, n, 2))) for n in range(200)
    ]
    offsets_df.explain()
    assert re.search(
        r"sum\(id#\w+\) windowspecdefinition\(odd#\w+, _section",
        capsys.readouterr().out,
    )

    ranked_df = with_sorted_offset(df, "rank", F.lit(1), F.desc("id"))
    assert collect_sorted_tuples(ranked_df.select("id", "rank")) == [
        (n, 199 - n) for n in range(200)
    ]


def test_salting_spreads_hot_key_across_partitions_without_aqe(spark):
    salted_df = with_salt(
        spark.range(4_000).withColumn("key", F.when(F.col("id") < 2, F.col("id"))), "id"
    )
    lookup_df = local_frame(
        spark, [(None, "hot"), (1, "cold"), (7, "unused")], "key long, fact string"
    )
    with support.settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        joined_df = salted_lookup(
            salted_df, "key", salted_df.select("key", "salt").distinct(), lookup_df
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.fact for row in rows) == {"hot": 3_998, "cold": 1, None: 1}
    assert max(Counter(row.task for row in rows).values()) < 1_000
