"""Crosstabs of the most frequent values of two columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.functions.measures import sum_columns
from stoplake.operators.counting import ranking_order, top_per_group
from stoplake.operators.frames import filter_not_null


def top_crosstab(
    pair_counts: DataFrame,
    row: str,
    column: str,
    n_rows: int,
    n_columns: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a long-format crosstab per group from counts with one ``total`` per pair, including pairs with nulls.

    Each dimension is ranked over all counts. A top value that never co-occurs with a top value of the other dimension
    is dropped; other empty cells are 0. Each crosstab has at most ``n_rows * n_columns`` cells.
    """
    top_pairs = pair_counts
    for dimension, n in ((row, n_rows), (column, n_columns)):
        top_pairs = top_pairs.join(
            _top_values(pair_counts, dimension, n, group_cols),
            [*group_cols, dimension],
            "left_semi",
        )
    cell_key = F.struct(row, column)
    matrices = top_pairs.groupBy(*group_cols).agg(
        F.collect_set(row).alias("row_labels"),
        F.collect_set(column).alias("column_labels"),
        F.map_from_entries(F.collect_list(F.struct(cell_key, "total"))).alias("cells"),
    )
    return (
        matrices.withColumn(row, F.explode("row_labels"))
        .withColumn(column, F.explode("column_labels"))
        .select(
            *group_cols,
            row,
            column,
            F.zeroifnull(F.try_element_at("cells", cell_key)).alias("total")
        )
    )


def pivot_crosstab(
    cells: DataFrame, row: str, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Pivot ``top_crosstab`` output to one row per group and ``row`` value and one column per label, both sorted.

    Labels that occur only in other groups are null for a group.
    Column names are case-insensitive and cannot be empty, so empty or conflicting labels get trailing underscores.
    """
    labels = sorted(label for (label,) in cells.select(column).distinct().collect())
    if not labels:
        return cells.select(*group_cols, row)
    output_cols = [*group_cols, row]
    for name in labels:
        while not name or name.lower() in map(str.lower, output_cols):
            name += "_"
        output_cols.append(name)
    totals = (F.sum(F.when(cells[column] == label, cells["total"])) for label in labels)
    return (
        cells.groupBy(*group_cols, row)
        .agg(*totals)
        .toDF(*output_cols)
        .orderBy(*group_cols, row)
    )


def _top_values(
    pair_counts: DataFrame, dimension: str, n: int, group_cols: Sequence[str]
) -> DataFrame:
    totals = (
        filter_not_null(pair_counts, dimension)
        .groupBy(*group_cols, dimension)
        .agg(*sum_columns("total"))
    )
    order_by = ranking_order("total", dimension)
    return (
        top_per_group(totals, group_cols, order_by, n)
        if group_cols
        else totals.orderBy(*order_by).limit(n)
    )
