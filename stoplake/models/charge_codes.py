"""Predict the charge code from an officer's free-text description.

Texts seen in training get their most frequent charge. Unseen texts go to a naive Bayes classifier over the trigrams
of their consonant skeleton, which is fairly robust to abbreviations and typos. The classifier is stored as two tables
and scored with joins, so it scales to any number of charges.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.functions.measures import weighted_mode, sum_columns
from stoplake.functions.text import consonant_skeleton, trigrams
from stoplake.functions.times import literal_date
from stoplake.models import DEFAULT_CUTOFF
from stoplake.operators.counting import count_by
from stoplake.operators.frames import filter_not_null
from stoplake.sources.datasets import overwrite_dataset
from stoplake.workspace import materialize

log = logging.getLogger(__name__)

# Additive smoothing applied to every (charge, trigram) count.
SMOOTHING = 0.01


def train(df: DataFrame, model_path: str) -> None:
    """Train on the rows that have both a description and a charge, and save the model under ``model_path``."""
    labelled_df = _with_normalized_text(filter_not_null(df, "charge"))
    examples_df = materialize(
        count_by(labelled_df, "text", "charge", total="weight", keep_nulls=True),
        "charge-examples",
    )
    overwrite_dataset(
        examples_df.groupBy("text").agg(
            weighted_mode("charge", "weight").alias("predicted_charge")
        ),
        f"{model_path}/seen",
    )

    counts_df = (
        _explode_trigrams(examples_df, "charge", "weight")
        .groupBy("charge", "gram")
        .agg(*sum_columns("weight"))
    )
    counts_df = overwrite_dataset(counts_df, f"{model_path}/trigrams")
    vocab_size = counts_df.agg(F.count_distinct("gram")).scalar()
    trigram_totals_df = counts_df.groupBy("charge").agg(F.sum("weight").alias("mass"))
    charges_df = (
        examples_df.groupBy("charge")
        .agg(F.sum("weight").alias("total"))
        .join(trigram_totals_df, "charge", "left")
    )
    overwrite_dataset(
        charges_df.withColumn("mass", F.col("mass") + SMOOTHING * vocab_size),
        f"{model_path}/charges",
    )


def predict(df: DataFrame, model_path: str) -> DataFrame:
    """Return ``id``, ``charge`` and the saved model's ``predicted_charge`` for each row with a description.

    Each distinct text is classified once. The prediction is null only if the training set was empty.
    """
    input_df = _with_normalized_text(df).select("id", "charge", "text")
    lookup_df = df.sparkSession.read.schema(
        "text string, predicted_charge string"
    ).parquet(f"{model_path}/seen")
    if lookup_df.isEmpty():
        return input_df.select(
            "id", "charge", F.lit(None).cast("string").alias("predicted_charge")
        )

    texts_df = materialize(
        input_df.select("text").distinct().join(lookup_df, "text", "left"),
        "charge-texts",
    )
    classified_df = _classify(
        texts_df.filter(F.isnull("predicted_charge")).select("text"), model_path
    )
    predictions_df = materialize(
        filter_not_null(texts_df, "predicted_charge").union(classified_df),
        "predicted-charges",
    )
    return input_df.join(predictions_df, "text").select(
        "id", "charge", "predicted_charge"
    )


def evaluate(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the prediction count, the labelled row count and the accuracy on labelled rows."""
    is_correct = F.col("charge") == F.col("predicted_charge")
    return predictions_df.agg(
        F.count("*").alias("scored_rows"),
        F.count("charge").alias("checked_rows"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def train_and_predict(
    df: DataFrame, output_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on labelled rows before ``cutoff`` and return predictions for the later, undated and unlabelled rows.

    Writes ``model``, ``scores`` and ``quality`` (evaluation metrics) under ``output_dir``.
    """
    is_training = (
        F.isnotnull("charge")
        & F.isnotnull("date_of_stop")
        & (F.col("date_of_stop") < literal_date(cutoff))
    )
    train(df.filter(is_training), f"{output_dir}/model")
    predictions_df = overwrite_dataset(
        predict(df.filter(~is_training), f"{output_dir}/model"), f"{output_dir}/scores"
    )
    metrics_df = overwrite_dataset(evaluate(predictions_df), f"{output_dir}/quality")
    log.info(
        "Held-out quality of the model in %s: %s",
        output_dir,
        metrics_df.first().asDict(),
    )
    return predictions_df


def _with_normalized_text(df: DataFrame) -> DataFrame:
    """Drop null descriptions and add a lowercase ``text``. Uppercasing first also equates forms such as ß and SS."""
    return filter_not_null(df, "description").withColumn(
        "text", F.lower(F.upper("description"))
    )


def _explode_trigrams(texts_df: DataFrame, *keep_cols: str) -> DataFrame:
    return texts_df.select(
        *keep_cols, F.explode(trigrams(consonant_skeleton(F.col("text")))).alias("gram")
    )


def _classify(texts_df: DataFrame, model_path: str) -> DataFrame:
    """Predict the most likely charge that shares a trigram with each text, falling back to the most frequent charge."""
    counts_df, charges_df = (
        texts_df.sparkSession.read.parquet(f"{model_path}/{name}")
        for name in ("trigrams", "charges")
    )
    keyed_df = texts_df.withColumn("key", F.unhex(F.sha2("text", 256)))
    trigrams_df = materialize(
        _explode_trigrams(keyed_df, "key").join(counts_df, "gram", "left_semi"),
        "known-trigrams",
    )
    # All trigrams unseen for a charge have the same smoothed likelihood, so only observed pairs need a row.
    evidence = F.sum(F.log1p(F.col("weight") / SMOOTHING)).alias("evidence")
    candidates_df = (
        trigrams_df.join(counts_df, "gram").groupBy("key", "charge").agg(evidence)
    )
    score = (
        F.ln("total")
        + F.col("grams") * F.ln(SMOOTHING / F.col("mass"))
        + F.col("evidence")
    )
    scored_df = candidates_df.join(
        count_by(trigrams_df, "key", total="grams"), "key"
    ).join(charges_df, "charge")
    best_df = (
        scored_df.withColumn("score", F.round(score, 6))
        .groupBy("key")
        .agg(weighted_mode("charge", "score").alias("best"))
    )
    prediction = F.coalesce("best", charges_df.agg(weighted_mode("charge")).scalar())
    return keyed_df.join(best_df, "key", "left").select(
        "text", prediction.alias("predicted_charge")
    )
