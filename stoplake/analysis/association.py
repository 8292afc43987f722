"""Association between violation type and other columns, and a pre-aggregated cube for all filter combinations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplake.dashboard.filters import FILTER_LIST_FIELDS
from stoplake.functions.measures import count_flagged, sum_columns
from stoplake.operators.counting import count_by
from stoplake.operators.frames import local_frame, union_all
from stoplake.reports.exploratory import KPI_FLAGS
from stoplake.workspace import materialize

DIMENSIONS = ("race", "gender", "vehicle_type", "make", "sub_agency", "time_of_day")


def compute_violation_type_association(
    df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between violation type and each dimension in a single scan.

    Empty cells are never generated: their combined contribution is the total minus the expected counts of the
    non-empty cells.
    """
    total = F.col("total")
    expected = F.col("level_total").cast("double") * F.col("type_total") / total
    dimensions_df = local_frame(df.sparkSession, zip(dimensions), "dimension string")
    dimension_stats = (
        union_all([_build_contingency_cells(df, dimensions), dimensions_df])
        .groupBy("dimension")
        .agg(
            F.zeroifnull(F.max("total")).alias("total"),
            F.count_distinct("level").alias("levels"),
            F.zeroifnull(F.max("types")).alias("types"),
            F.sum((F.col("observed") - expected) ** 2 / expected).alias("filled_part"),
            F.sum(_exact_product("level_total", "type_total")).alias("covered"),
        )
    )
    empty_cell_contribution = (
        _exact_product("total", "total") - F.col("covered")
    ).cast("double") / total
    min_dof = F.least("levels", "types") - 1
    return (
        dimension_stats.withColumn(
            "chi_square",
            F.when(min_dof > 0, F.col("filled_part") + empty_cell_contribution),
        )
        .withColumn("cramers_v", F.sqrt(F.try_divide("chi_square", total * min_dof)))
        .drop("filled_part", "covered")
    )


def build_filter_cube(
    df: DataFrame, dimensions: Sequence[str] = tuple(FILTER_LIST_FIELDS)
) -> DataFrame:
    """Compute KPI counts for every subset of the filter columns; ``grouped_by`` identifies the grouping set.

    Pre-aggregates at the finest grain so that the cube expands aggregated counts rather than raw rows.
    """
    flag_counts = (count_flagged(flag).alias(name) for name, flag in KPI_FLAGS.items())
    base_counts = df.groupBy(*dimensions).agg(F.count("*").alias("total"), *flag_counts)
    # Repartition explicitly, or AQE would coalesce the small aggregate into one task just before the cube expands it.
    repartitioned = base_counts.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *dimensions
    )
    grouping_set = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    measures = ("total", *KPI_FLAGS)
    cube = repartitioned.cube(*dimensions).agg(
        grouping_set.alias("grouped_by"), *sum_columns(*measures)
    )
    return cube.select("grouped_by", *dimensions, *measures)


def _build_contingency_cells(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the non-empty cells of each dimension's level-by-type contingency table, with marginal totals."""
    unpivoted = df.unpivot("violation_type", list(dimensions), "dimension", "level")
    cells = materialize(
        count_by(unpivoted, "dimension", "level", "violation_type", total="observed"),
        "cells",
    )
    window = Window.partitionBy("dimension")
    level_totals = cells.groupBy("dimension", "level").agg(
        F.sum("observed").alias("level_total")
    )
    type_totals = (
        cells.groupBy("dimension", "violation_type")
        .agg(F.sum("observed").alias("type_total"))
        .withColumns(
            {
                "total": F.sum("type_total").over(window),
                "types": F.count("*").over(window),
            }
        )
    )
    return cells.join(type_totals, ["dimension", "violation_type"]).join(
        level_totals, ["dimension", "level"]
    )


def _exact_product(left: str, right: str) -> Column:
    """Multiply two count columns as decimals to avoid 64-bit overflow."""
    return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")
