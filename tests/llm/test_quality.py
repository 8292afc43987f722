"""The weak-label quality classifier. The junk texts are deliberately corrupted for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stoplake.llm import tables
from stoplake.llm.quality import fit_quality_model
from stoplake.llm.weak_labels import GOOD, JUNK, fit_label_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    make_docs_df,
    make_docs_df_from_texts,
    words_of,
)
from tests.support import sample_folder, collect_sorted_tuples, collect_tuples


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.55])
    true_labels = rng.choice([GOOD, JUNK], 50_000, p=[0.6, 0.4])[:, None]
    votes = np.where(
        rng.random((50_000, 6)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 6)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.05)
    assert model.good_share == pytest.approx(0.6, abs=0.05)

    is_good = true_labels[:, 0] == GOOD
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) >= 0) == is_good) + 0.03
    )


def test_predictions_match_labels_on_held_out_documents(spark):
    data_dir = sample_folder("sf0.1")
    docs = tables.documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality_model(
        docs.join(labels, "doc_id", "left_anti"), max_training_rows=3_000
    )
    scored_df = model.with_quality(docs.join(labels, "doc_id"))
    keep_rates = dict(
        collect_tuples(
            scored_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int")))
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_accepts_entire_clean_corpus_regardless_of_document_length(spark):
    docs = make_docs_df_from_texts(
        spark, [generate_text(seed, 1 + seed**2 // 8) for seed in range(200)]
    )
    assert fit_quality_model(docs).accepted(docs).count() == 200


def test_classifier_generalizes_beyond_labeling_functions(spark):
    spam = [
        f"{generate_text(n, 6)} buy cheap pills now{' casino' * (n % 4 > 0)}{' jackpot' * (n % 5 > 0)}"
        for n in range(60)
    ]
    labeling_functions = {
        word: F.when(F.array_contains("words", word), JUNK).otherwise(GOOD)
        for word in ("casino", "jackpot")
    }
    model = fit_quality_model(
        make_docs_df_from_texts(
            spark, spam + [generate_text(n, 12) for n in range(100, 300)]
        ),
        labeling_functions,
    )
    unseen_df = make_docs_df_from_texts(
        spark, [f"{generate_text(900, 3)} buy cheap pills now", generate_text(901, 12)]
    )
    assert collect_sorted_tuples(
        model.with_quality(unseen_df).select("doc_id", "keep")
    ) == [(0, False), (1, True)]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "no words", "empty"]
)
def test_rejects_texts_without_words_and_accepts_other_edge_cases(spark, rows):
    docs = make_docs_df(spark, rows)
    model = fit_quality_model(docs)
    assert all(
        row.keep == bool(words_of(row.text))
        for row in model.with_quality(docs).collect()
    )
    expected_df = make_docs_df(spark, [row for row in rows if words_of(row[1])])
    assert collect_sorted_tuples(model.accepted(docs)) == collect_sorted_tuples(
        expected_df
    )
