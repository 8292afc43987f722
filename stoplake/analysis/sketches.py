"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.functions.constants import literal_array
from stoplake.functions.measures import sum_columns
from stoplake.operators.counting import (
    aggregate_grouping_sets,
    count_by,
    with_group_aggregate,
)
from stoplake.operators.frames import filter_not_null

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

AGE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

_ROLLUP_LEVELS = {
    "agency_year": ("sub_agency", "year_of_stop"),
    "agency": ("sub_agency",),
    "all": (),
}
_SKETCH_COLUMNS = {"stops": "seq_id", "locations": "location"}


def build_activity_sketches(df: DataFrame) -> DataFrame:
    """Build row counts and mergeable HyperLogLog sketches of stops and locations per sub-agency and year."""
    # Pre-hash to keep rows narrow in a sort-based aggregation and to count empty strings, which sketches ignore.
    hashes = {
        name: F.when(F.isnotnull(column), F.xxhash64(column))
        for name, column in _SKETCH_COLUMNS.items()
    }
    sketches = (
        F.hll_sketch_agg(name, HLL_PRECISION).alias(name) for name in _SKETCH_COLUMNS
    )
    return (
        df.withColumns(hashes)
        .groupBy(*_ROLLUP_LEVELS["agency_year"])
        .agg(F.count("*").alias("total"), *sketches)
    )


def estimate_distinct_activity(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct stops and locations per sub-agency and year, per sub-agency and overall."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SKETCH_COLUMNS
    )
    merged = aggregate_grouping_sets(
        sketches, list(_ROLLUP_LEVELS.values()), *sum_columns("total"), *estimates
    )
    level = F.get(literal_array(_ROLLUP_LEVELS), "set_no")
    return merged.select(
        level.alias("level"), *_ROLLUP_LEVELS["agency_year"], "total", *_SKETCH_COLUMNS
    )


def estimate_vehicle_age_quantiles(df: DataFrame) -> DataFrame:
    """Estimate per-make percentiles of vehicle age, in years as of the stop date."""
    age = (
        F.year("date_of_stop")
        - F.col("vehicle_year")
        + (F.dayofyear("date_of_stop") - 1) / 366
    )
    percentiles = F.percentile_approx(
        "age", list(AGE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_not_null(df, "make", "vehicle_year", "date_of_stop")
        .withColumn("age", age)
        .groupBy("make")
        .agg(F.count("*").alias("total"), percentiles.alias("ages"))
        .select(
            "make",
            "total",
            *(
                F.get("ages", index).alias(name)
                for index, name in enumerate(AGE_QUANTILES)
            )
        )
    )


def find_frequent_labels(
    df: DataFrame,
    columns: Sequence[str] = ("location", "description"),
    support_divisor: int = 500,
) -> DataFrame:
    """Find heavy hitters: values that account for at least ``1 / support_divisor`` of a column's non-null values.

    The first pass keeps ``2 * support_divisor`` Misra-Gries counters per column, which guarantees no false negatives.
    The second pass counts only those candidates, so ``estimate`` is exact and there are no false positives.
    """
    frequent_items = df.freqItems(
        list(columns), support=1 / (2 * support_divisor)
    ).toDF(*columns)
    candidates = (
        frequent_items.unpivot([], list(columns), "column_name", "labels")
        .select("column_name", F.explode("labels").alias("value"))
        .withColumn("label", F.col("value"))
    )
    values = filter_not_null(
        df.unpivot([], list(columns), "column_name", "value"), "value"
    )
    # Non-candidates are counted under a null label, so the same scan also yields the column total.
    labelled = values.join(F.broadcast(candidates), ["column_name", "value"], "left")
    counts = count_by(
        labelled, "column_name", "label", total="estimate", keep_nulls=True
    )
    with_totals = with_group_aggregate(
        counts, ["column_name"], "all_values", F.sum("estimate")
    )
    return (
        filter_not_null(with_totals, "label")
        .filter(F.col("estimate") * support_divisor >= F.col("all_values"))
        .drop("all_values")
    )
