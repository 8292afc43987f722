"""Counts, rankings and percentages. All use partial aggregation before the shuffle, so skewed keys add no cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplake.functions.constants import literal_array
from stoplake.functions.measures import count_rows, is_set, percent
from stoplake.operators.collation import normalize_labels, original_spelling_aggs
from stoplake.operators.frames import filter_not_null


def count_by(
    df: DataFrame, *keys: str, total: str = "total", keep_nulls: bool = False
) -> DataFrame:
    """Count rows grouped by ``keys``. Rows with a null key are excluded unless ``keep_nulls`` is set."""
    filtered_df = df if keep_nulls else filter_not_null(df, *keys)
    return filtered_df.groupBy(*keys).agg(
        count_rows(df).alias(total), *original_spelling_aggs(df, *keys)
    )


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate over distinct grouping sets in one scan. ``set_no`` is the index of each row's grouping set."""
    columns = {
        name: F.col(name)
        for name in dict.fromkeys(name for names in grouping_sets for name in names)
    }
    # grouping_id has one bit per column, most significant first. A bit is set when its column is rolled up.
    grouping_ids = [
        int("".join("0" if name in names else "1" for name in columns), 2)
        for names in grouping_sets
    ]
    set_no = F.array_position(F.lit(grouping_ids), F.grouping_id()).cast("int") - 1
    grouped = df.groupingSets(
        [[columns[name] for name in names] for names in grouping_sets],
        *columns.values()
    )
    return grouped.agg(set_no.alias("set_no"), *measures)


def ranking_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return the standard ranking sort order: ``measure`` descending, then tie-breakers ascending, all nulls last."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)]


def ranked_counts(
    df: DataFrame,
    key: str,
    n: int | None = None,
    *,
    total: str = "total",
    keep_nulls: bool = False
) -> DataFrame:
    """Count rows per ``key`` and sort by descending count, keeping only the top ``n`` if given."""
    ranked_df = count_by(df, key, total=total, keep_nulls=keep_nulls).orderBy(
        *ranking_order(total, key)
    )
    return ranked_df if n is None else ranked_df.limit(n)


def sort_by_label_order(
    counts: DataFrame, key: str, labels: Sequence[str]
) -> DataFrame:
    """Sort by the position of ``key`` in ``labels``. Unlisted values sort first."""
    return counts.orderBy(
        F.array_position(
            literal_array(normalize_labels(counts, key, labels)), F.col(key)
        ),
        key,
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    return df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their 1-based ``position``.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle, so groups can be any size.
    """
    return with_position(df, group_cols, order_by).filter(F.col("position") <= n)


def with_group_aggregate(
    counts: DataFrame, group_cols: Sequence[str], name: str, agg_expr: Column
) -> DataFrame:
    """Add a per-group aggregate to pre-aggregated rows, or a global aggregate if ``group_cols`` is empty."""
    value = (
        agg_expr.over(Window.partitionBy(*group_cols))
        if group_cols
        else counts.agg(agg_expr).scalar()
    )
    return counts.withColumn(name, value)


def with_share(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``pct``: each ``total`` as a percentage of the sum over its group."""
    totals_df = with_group_aggregate(counts, group_cols, "_whole", F.sum("total"))
    return totals_df.withColumn("pct", percent(F.col("total"), F.col("_whole"))).drop(
        "_whole"
    )


def dense_counts(df: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Return one count per label, in the given order, with 0 for labels that do not occur."""
    counts = counts_by_label(
        {label: count_rows(df, df[key] == label) for label in labels}
    )
    return df.agg(counts.alias("counts")).select(
        F.explode("counts").alias(key, "total")
    )


def flag_counts(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Count the rows with each flag set, returning ``indicator`` (its label), ``total`` and ``total_records``."""
    counts = counts_by_label(
        {label: count_rows(df, is_set(flag)) for flag, label in labels.items()}
    )
    totals_df = df.agg(counts.alias("counts"), count_rows(df).alias("total_records"))
    return totals_df.select(
        F.explode("counts").alias("indicator", "total"), "total_records"
    )


def counts_by_label(counts: Mapping[str, Column]) -> Column:
    """Combine count aggregates into a map column that explodes to one row per label, in the given order."""
    return F.map_from_arrays(
        literal_array(counts), F.array(*counts.values()).cast("array<bigint>")
    )
