"""Equal-width histograms of integer columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.functions.measures import integer_divide, sum_columns
from stoplake.operators.counting import with_group_aggregate
from stoplake.operators.frames import filter_not_null


def histogram(
    counts: DataFrame, column: str, n_bins: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_bins`` rows of ``(bin, lo, hi, total)`` per group, given one ``total`` per value of ``column``.

    Bins span the minimum to the maximum value, or a unit interval around the value if there is only one. Empty bins
    are kept and the last bin includes its upper edge. Binning uses integer arithmetic to avoid rounding errors at edges.
    """
    value = F.col(column).cast("bigint")
    min_value = F.col("least")
    max_value = F.col("greatest")
    bounds_df = with_group_aggregate(
        filter_not_null(counts, column), group_cols, "least", F.min(value)
    )
    bounds_df = with_group_aggregate(bounds_df, group_cols, "greatest", F.max(value))

    is_single_value = min_value == max_value
    value_bin = F.least(
        integer_divide((value - min_value) * n_bins, max_value - min_value),
        F.lit(n_bins - 1),
    ).cast("int")
    bin_counts = bounds_df.groupBy(
        *group_cols,
        F.when(is_single_value, min_value - 0.5).otherwise(min_value).alias("start"),
        F.when(is_single_value, 1).otherwise(max_value - min_value).alias("span"),
        F.when(is_single_value, n_bins // 2).otherwise(value_bin).alias("bin"),
    ).agg(*sum_columns("total"))

    start = F.col("start")
    span = F.col("span")
    bin_index = F.col("bin")
    return (
        bin_counts.groupBy(*group_cols, "start", "span")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "total"))).alias("totals")
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
        .select(
            *group_cols,
            "bin",
            (start + bin_index * span / n_bins).alias("lo"),
            (start + (bin_index + 1) * span / n_bins).alias("hi"),
            F.zeroifnull(F.try_element_at("totals", bin_index)).alias("total"),
        )
    )
