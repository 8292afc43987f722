"""Exact-size random samples that do not depend on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplake.operators.counting import count_by
from stoplake.workspace import materialize


def sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows uniformly by hashing the unique ``key``, or return all rows if there are fewer."""
    return df.orderBy(_sampling_hash(key, seed), key).limit(n)


def sampling_band(key: str, seed: int) -> Column:
    """Return the log2 band of a row's sampling hash. Bands double in width, so a few dozen cover any row count."""
    return F.log2(_sampling_hash(key, seed) + 1.0).cast("int").alias("_band")


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    n: int,
    seed: int,
    band_sizes: DataFrame | None = None,
) -> DataFrame:
    """Take a stratified sample: the ``sample`` of each non-null group, with the group's row count as ``population``.

    An initial scan counts rows per ``sampling_band`` to find the bands containing each group's ``n`` lowest hashes.
    Only rows in those bands, at most about ``2 * n``, are shuffled and sorted. To skip that scan, pass a precomputed
    ``total`` per group and band as ``band_sizes``.
    """
    hashed_df = df.select(
        "*", _sampling_hash(key, seed).alias("_draw"), sampling_band(key, seed)
    )
    band_counts = (
        count_by(hashed_df, *group_cols, "_band") if band_sizes is None else band_sizes
    )
    group_window = Window.partitionBy(*group_cols)
    bands = band_counts.select(
        *group_cols,
        "_band",
        (F.sum("total").over(group_window.orderBy("_band")) - F.col("total")).alias(
            "_before"
        ),
        F.sum("total").over(group_window).alias("population"),
    )
    candidate_bands = materialize(bands.filter(F.col("_before") < n), "sample-bands")
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy(*group_cols, "_band").orderBy("_draw", key)
    )
    sampled_df = (
        hashed_df.join(candidate_bands, [*group_cols, "_band"])
        .withColumn("_rank", rank)
        .filter(F.col("_rank") <= n)
    )
    return sampled_df.drop("_draw", "_band", "_before", "_rank")


def _sampling_hash(key: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), key), 1)
