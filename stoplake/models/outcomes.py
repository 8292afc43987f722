"""Predict the probability of a binary outcome using logistic regression on hashed categorical features.

Feature hashing keeps the model size fixed and handles null and unseen values. Race and gender are never features.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.functions.measures import integer_divide
from stoplake.functions.times import literal_date
from stoplake.models import DEFAULT_CUTOFF
from stoplake.operators.frames import local_frame, filter_not_null, union_all
from stoplake.sources.datasets import overwrite_dataset

log = logging.getLogger(__name__)

HASH_BUCKETS = 1 << 15
# Inverse variance of the prior on each weight (L2). It shrinks rare categories toward zero and weakens with more data.
PRIOR_PRECISION = 15.0
MAX_ITERATIONS = 25

_METRICS_SCHEMA = (
    "scored_rows bigint, roc_auc double, mean_label double, mean_score double"
)


@dataclass(frozen=True)
class Outcome:
    """A prediction target: its ``label`` (1, 0, or null if unknown) and categorical ``features``, keyed by name."""

    label: Callable[[], Column]
    features: Callable[[], dict[str, Column]]


def _common_features() -> dict[str, Column]:
    return {
        **{name: F.col(name) for name in ("charge", "sub_agency")},
        **{flag: F.col(flag).cast("int") for flag in ("alcohol", "work_zone")},
        # Include the chapter and section of a code such as 63-134(a), so rare codes share signal with related ones.
        "chapter": F.regexp_extract("charge", r"^\w*", 0),
        "section": F.regexp_extract("charge", r"^[\w-]*", 0),
        "hour": F.substring("time_of_stop", 1, 2),
        "vehicle_type": F.lower(F.trim("vehicle_type")),
        "vehicle_age": integer_divide(
            F.year("date_of_stop") - F.col("vehicle_year"), 5
        ),
    }


def _accident_label() -> Column:
    accident = F.col("accident").cast("int")
    return F.when(accident.isin(0, 1), accident)


def _accident_features() -> dict[str, Column]:
    grid_cell = F.concat(
        F.floor(F.col("latitude") * 50), F.lit(","), F.floor(F.col("longitude") * 50)
    )
    return {
        **_common_features(),
        "month": F.month("date_of_stop"),
        "weekday": F.weekday("date_of_stop"),
        "area": grid_cell,
    }


def _citation_label() -> Column:
    return (F.col("violation_type") == "Citation").cast("int")


def _citation_features() -> dict[str, Column]:
    return {
        **_common_features(),
        **{name: F.col(name) for name in ("article", "dl_state")},
        **{
            flag: F.col(flag).cast("int")
            for flag in ("accident", "personal_injury", "commercial_vehicle")
        },
        "arrest_type": F.lower(F.trim("arrest_type")),
    }


ACCIDENT = Outcome(_accident_label, _accident_features)
CITATION = Outcome(_citation_label, _citation_features)


def train(df: DataFrame, outcome: Outcome, model_path: str) -> None:
    """Fit a model on the labelled rows and save it to ``model_path``."""
    examples_df = filter_not_null(_build_examples(df, outcome), "label").drop("id")
    # One featureless example per class acts as add-one smoothing and lets training succeed on any input.
    prior_df = local_frame(df.sparkSession, [(0,), (1,)], "label int").coalesce(1)
    stages = [
        FeatureHasher(
            inputCols=examples_df.drop("label").columns,
            outputCol="features",
            numFeatures=HASH_BUCKETS,
        ),
        LogisticRegression(
            regParam=PRIOR_PRECISION / (examples_df.count() + 2),
            standardization=False,
            maxIter=MAX_ITERATIONS,
        ),
    ]
    Pipeline(stages=stages).fit(
        union_all([examples_df, prior_df])
    ).write().overwrite().save(model_path)


def score(df: DataFrame, outcome: Outcome, model_path: str) -> DataFrame:
    """Score each row with the saved model, returning ``id``, ``label`` (null if unknown) and ``score``."""
    scored_df = PipelineModel.load(model_path).transform(_build_examples(df, outcome))
    return scored_df.select(
        "id", "label", vector_to_array("probability")[1].alias("score")
    )


def evaluate(scores_df: DataFrame) -> DataFrame:
    """Return one row with the row count, ROC AUC (on scores rounded to four decimals), mean label and mean score."""
    # Scores lie between 0 and 1, so at most 10,001 bins are collected regardless of the row count.
    bins = sorted(
        scores_df.groupBy(F.round("score", 4))
        .agg(F.sum("label"), F.count("*"), F.sum("score"))
        .collect()
    )
    positives = negatives = concordant_pairs = score_sum = 0
    for _, bin_positives, bin_count, bin_score_sum in bins:
        bin_negatives = bin_count - bin_positives
        # Each positive outranks all negatives in lower bins; ties within a bin count as half.
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        score_sum = score_sum + bin_score_sum

    row_count = positives + negatives
    roc_auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    means = (
        (positives / row_count, score_sum / row_count) if row_count else (None, None)
    )
    return local_frame(
        scores_df.sparkSession, [(row_count, roc_auc, *means)], _METRICS_SCHEMA
    )


def train_and_score(
    df: DataFrame, outcome: Outcome, output_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on labelled rows before ``cutoff`` and return scores for the labelled rows on or after it.

    Writes ``model``, ``scores`` and ``quality`` (evaluation metrics) under ``output_dir``.
    """
    is_training = F.col("date_of_stop") < literal_date(cutoff)
    train(df.filter(is_training), outcome, f"{output_dir}/model")
    holdout_df = df.filter(~is_training & outcome.label().isNotNull())
    scores_df = overwrite_dataset(
        score(holdout_df, outcome, f"{output_dir}/model"), f"{output_dir}/scores"
    )
    metrics_df = evaluate(scores_df)
    overwrite_dataset(metrics_df, f"{output_dir}/quality")
    log.info(
        "Held-out quality of the model in %s: %s",
        output_dir,
        metrics_df.first().asDict(),
    )
    return scores_df


def _build_examples(df: DataFrame, outcome: Outcome) -> DataFrame:
    feature_cols = (
        expr.cast("string").alias(name) for name, expr in outcome.features().items()
    )
    return df.select("id", outcome.label().alias("label"), *feature_cols)
