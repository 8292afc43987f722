"""Tests for benchmark decontamination. All items, answers and paraphrases are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stoplake.llm import plans
from stoplake.llm.decontamination import (
    common_subsequence_length,
    summarize_contamination,
    drop_contaminated,
    find_leaks,
)
from stoplake.llm.latent_space import fit_latent_space
from stoplake.llm.passages import split_into_passages
from stoplake.operators.frames import local_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    connect_corpus_duckdb,
    generate_text,
    make_docs_df,
    make_docs_df_from_texts,
    words_of,
)
from tests.support import assert_equals_sql, collect_sorted_tuples, collect_tuples


def make_benchmark_df(spark, texts):
    return make_docs_df_from_texts(spark, texts).withColumnRenamed("doc_id", "item_id")


def perturb_text(text, edit_rate, rng):
    """Replace, drop or expand each word of ``text`` with probability ``edit_rate``."""
    return " ".join(
        (
            generate_text(rng.getrandbits(32), rng.randrange(3))
            if rng.random() < edit_rate
            else w
        )
        for w in words_of(text)
    )


@given(st.text("abc", max_size=70), st.text("abcd", max_size=70))
@settings(deadline=None, database=None)
def test_common_subsequence_length_matches_dp_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(row[-1], prev_row[j + 1])
            )
    assert common_subsequence_length(left, right) == row[-1]


def test_randomized_svd_approximates_exact_svd(spark):
    corpus = [generate_text(seed, 10 + 3 * seed) for seed in range(60)]
    items = [generate_text(seed, 30) for seed in range(100, 130)]
    space = fit_latent_space(
        make_docs_df_from_texts(spark, corpus),
        make_benchmark_df(spark, items),
        rank=20,
        passes=4,
    )
    blocks = []
    for texts in (corpus, items):
        rows, _ = space.rows(split_into_passages(pa.array(texts)))
        blocks.append(
            rows.times(np.eye(len(space.basis), dtype=np.float32))[:, 1:]
            / len(rows.columns) ** 0.5
        )
    exact_values = np.linalg.svd(np.vstack(blocks), compute_uv=False)[:20]
    assert space.singular_values == pytest.approx(exact_values, rel=0.01)
    assert np.linalg.norm(np.vstack(blocks) @ space.basis[1:], axis=0) == pytest.approx(
        exact_values, rel=0.01
    )
    assert space.basis.T @ space.basis == pytest.approx(np.eye(20), abs=1e-5)


def test_finds_paraphrased_items_without_false_positives(spark):
    rng = random.Random(1)
    items = [generate_text(1_000 + i, rng.randint(12, 32)) for i in range(400)]
    paraphrases = [perturb_text(item, i % 4 / 10, rng) for i, item in enumerate(items)]
    texts = [
        f"{generate_text(n, rng.randrange(200))} {leak.upper()} {generate_text(5_000 + n, 50)}"
        for n, leak in enumerate(paraphrases)
    ]
    texts += [generate_text(9_000 + i, 300) for i in range(400)]
    leaks_df = find_leaks(
        make_docs_df_from_texts(spark, texts),
        make_benchmark_df(spark, items),
        block_characters=40_000,
    )
    actual = set(collect_tuples(leaks_df.select("doc_id", "item_id")))

    def tokenize(text):
        return words_of(text.lower().replace(".", ""))

    lcs_lengths = [
        common_subsequence_length(tokenize(item), tokenize(leak))
        for item, leak in zip(items, paraphrases, strict=True)
    ]
    expected = {
        (n, n)
        for n, item in enumerate(items)
        if lcs_lengths[n] >= max(0.65 * len(tokenize(item)), 8)
    }
    assert {(i, i) for i in range(0, 400, 4)} <= actual
    assert len(expected) > 300 and len(actual & expected) >= 0.95 * len(expected)
    assert all(doc_id == item_id for doc_id, item_id in actual)


def test_low_overlap_paraphrase_is_flagged_only_with_answer(spark):
    question = [f"term{i}" for i in range(20)]
    paraphrase = " ".join(
        word if i % 5 < 3 else "other" for i, word in enumerate(question)
    )
    benchmark_df = local_frame(
        spark,
        [(7, " ".join(question), "Forty two")],
        "item_id long, text string, solution string",
    )
    docs_df = make_docs_df_from_texts(
        spark,
        [
            f"{paraphrase}? It is forty-two.",
            f"{paraphrase}? Nobody knows.",
            f"{generate_text(1, 50)} forty two",
        ],
    )
    leaks_df = find_leaks(docs_df, benchmark_df, answer_column="solution")
    assert collect_tuples(
        leaks_df.select("doc_id", "item_id", "overlap", "answer_found")
    ) == [(0, 7, 0.6, True)]


def test_finds_quotes_from_any_offset_in_long_item(spark):
    items = [
        words_of(generate_text(2_000 + length, length))
        for length in (50, 59, 64, 77, 100)
    ]
    quotes = [
        (item_id, item[start : start + length])
        for item_id, item in enumerate(items)
        for length in (21, 35)
        for start in range(len(item) - length + 1)
    ]
    texts = [
        f"{generate_text(n, n % 50)} {' '.join(quote)} {generate_text(5_000 + n, 50)}"
        for n, (_, quote) in enumerate(quotes)
    ]
    leaks_df = find_leaks(
        make_docs_df_from_texts(spark, texts),
        make_benchmark_df(spark, map(" ".join, items)),
    )
    overlaps = {
        (doc_id, item_id): overlap
        for doc_id, item_id, overlap in collect_tuples(
            leaks_df.select("doc_id", "item_id", "overlap")
        )
    }
    min_overlaps = {
        (n, item_id): min(len(quote) / 32, 1)
        for n, (item_id, quote) in enumerate(quotes)
    }
    assert overlaps.keys() == min_overlaps.keys()
    assert all(
        overlaps[pair] >= min_overlap for pair, min_overlap in min_overlaps.items()
    )


def test_same_overlap_thresholds_apply_to_every_passage_of_long_item(spark):
    item = [f"term{i}" for i in range(100)]
    benchmark_df = local_frame(
        spark,
        [(7, " ".join(item), "Forty two")],
        "item_id long, text string, solution string",
    )
    cases = [
        (21, "", True),
        (20, "", False),
        (15, "forty two", True),
        (14, "forty two", False),
    ]
    texts, expected = [], []
    for start in range(len(item) - 31):
        for num_shared, answer, is_leak in cases:
            # Keep the first and last words so that no other passage of the item contains all the shared words.
            shared_indices = {
                start + i * 31 // (num_shared - 1) for i in range(num_shared)
            }
            if is_leak:
                expected.append((len(texts), num_shared / 32, bool(answer)))
            texts.append(
                " ".join(
                    [
                        *(
                            item[i] if i in shared_indices else "other"
                            for i in range(start, start + 32)
                        ),
                        answer,
                    ]
                )
            )
    leaks_df = find_leaks(
        make_docs_df_from_texts(spark, texts), benchmark_df, answer_column="solution"
    )
    assert (
        sorted(collect_tuples(leaks_df.select("doc_id", "overlap", "answer_found")))
        == expected
    )


def test_handles_edge_case_documents_and_items(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS)
    tail = EDGE_CASE_ROWS[-1][1][-200:]
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, EDGE_CASE_ROWS[7][1]),
        (5, EDGE_CASE_ROWS[5][1]),
        (6, tail),
        (6, tail),
    ]
    leaks_df = find_leaks(
        docs_df, local_frame(spark, items, "item_id long, text string")
    )
    assert collect_sorted_tuples(leaks_df.select("doc_id", "item_id")) == [
        (5, 5),
        (6, 6),
        (None, None),
    ]
    assert collect_sorted_tuples(
        summarize_contamination(docs_df, leaks_df).groupBy("contaminated").count()
    ) == [(False, 9), (True, 3)]
    clean_rows = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (5, 7, 11)]
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, leaks_df)
    ) == collect_sorted_tuples(make_docs_df(spark, clean_rows))
    assert find_leaks(docs_df, make_benchmark_df(spark, [])).isEmpty()


def test_flags_exactly_the_sample_documents_containing_an_item(spark, sample_dir):
    normalize_expr = (
        r"' ' || trim(regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g')) || ' '"
    )
    expected_sql = f"""
        SELECT doc_id, bool_or(contains(body, item)) AS contaminated
        FROM (SELECT doc_id, {normalize_expr} AS body FROM documents), (SELECT {normalize_expr} AS item FROM benchmark) GROUP BY doc_id"""
    actual_df = plans.decontamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert_equals_sql(actual_df, connect_corpus_duckdb(sample_dir), expected_sql)
