"""Exact per-group coordinate medians that scale to groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stoplake.functions.geo import grid_cell
from stoplake.functions.measures import integer_divide, sum_columns
from stoplake.operators.counting import count_by
from stoplake.operators.frames import with_shuffle_hint
from stoplake.schema import COORDINATE_TYPE
from stoplake.workspace import materialize

# With seven decimal places, a bucket holds at most 10,000 distinct values and an axis has at most 360,000 buckets.
_BUCKETS_PER_DEGREE = 1000
_AXES = ("latitude", "longitude")


def median_positions(points: DataFrame, key: str) -> DataFrame:
    """Compute the number of ``points`` and the median ``latitude`` and ``longitude`` for each non-null ``key``.

    Each axis is computed independently, using the lower median for even counts. Points must have both coordinates.
    Counts per narrow bucket (``strip``) locate the median's bucket, and only that bucket's distinct values are sorted.
    Both windows are therefore bounded by the coordinate type rather than by group size.
    """
    coordinates = F.array(*_AXES).cast(f"array<{COORDINATE_TYPE}>")
    counts = count_by(
        points.select(key, F.posexplode(coordinates).alias("axis", "value")),
        key,
        "axis",
        "value",
    )
    counts = materialize(
        counts.withColumn("strip", grid_cell("value", _BUCKETS_PER_DEGREE)),
        "coordinate-counts",
    )

    buckets = (
        counts.groupBy(key, "axis", "strip")
        .agg(*sum_columns("total"))
        .withColumn("points", F.sum("total").over(Window.partitionBy(key, "axis")))
        .withColumn("rank", integer_divide(F.col("points") + 1, 2))
    )
    median_buckets = _find_row_at_rank(buckets, key, "strip").drop("total")
    median_values = _find_row_at_rank(
        counts.join(with_shuffle_hint(median_buckets), [key, "axis", "strip"]),
        key,
        "value",
    )
    medians = (
        F.max(F.when(F.col("axis") == axis, F.col("value"))).alias(name)
        for axis, name in enumerate(_AXES)
    )
    return median_values.groupBy(key).agg(F.max("points").alias("points"), *medians)


def _find_row_at_rank(counts: DataFrame, key: str, order_by: str) -> DataFrame:
    """Find the row per key and axis where the running ``total`` reaches ``rank``, and make ``rank`` relative to it."""
    total, rank = F.col("total"), F.col("rank")
    preceding_total = (
        F.sum(total).over(Window.partitionBy(key, "axis").orderBy(order_by)) - total
    )
    return counts.withColumn("rank", rank - preceding_total).filter(
        rank.between(1, total)
    )
