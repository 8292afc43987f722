"""Running totals over arbitrarily large groups, using only the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplake.workspace import materialize

_BUCKET_BITS = 12


def hash_range_bucket(hash_col: Column | str) -> Column:
    """Map a 64-bit hash to one of 4,096 equal-width range buckets, preserving sort order."""
    return F.shiftright(hash_col, 64 - _BUCKET_BITS)


def with_offset(
    df: DataFrame,
    name: str,
    value: Column,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add column ``name`` with the exclusive running sum of ``value`` within each group. Keys must not be null.

    Rows are ordered by ``bucket``, then ``order_by``. No window partition holds an entire group: one window runs over
    the rows of a single bucket, and another over the per-bucket totals. ``df`` is scanned twice.
    """
    keys = [*group_by, "_section"]
    bucketed = df.withColumn("_section", bucket)
    totals = bucketed.groupBy(*keys).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        *keys,
        _exclusive_running_sum(F.col("_total"), group_by, ["_section"]).alias("_base")
    )
    result = bucketed.join(offsets, keys).withColumn(
        name, F.col("_base") + _exclusive_running_sum(value, keys, order_by)
    )
    return result.drop("_section", "_base")


def with_sorted_offset(
    df: DataFrame, name: str, value: Column, order_by: Column
) -> DataFrame:
    """Add column ``name`` with the global exclusive running sum of ``value``, sorted by the unique key ``order_by``."""
    partitioned = materialize(
        df.repartitionByRange(order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    return with_offset(partitioned, name, value, [], F.col("_range"), [order_by]).drop(
        "_range"
    )


def _exclusive_running_sum(
    value: Column, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))
