"""Stop-level aggregations of the warehouse's charge-level rows. Rows with a null stop key are excluded."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stoplake.functions.measures import is_set
from stoplake.operators.frames import filter_not_null


def aggregate_stops(df: DataFrame) -> DataFrame:
    """Return one record per stop with its first row's date and location, its distinct charges and its outcome flags."""
    stops = _group_by_stop(df).agg(
        F.min("id").alias("first_id"),
        F.min_by(F.struct("date_of_stop", "sub_agency", "location"), "id").alias(
            "first_row"
        ),
        F.count("*").alias("row_count"),
        F.sort_array(F.collect_set("charge")).alias("charges"),
        F.bool_or(F.col("violation_type").eqNullSafe("Citation")).alias("cited"),
        F.bool_or(is_set("accident")).alias("accident"),
        F.bool_or(is_set("search_conducted")).alias("searched"),
    )
    return stops.select(
        "seq_id",
        "first_id",
        "first_row.*",
        "row_count",
        "charges",
        "cited",
        "accident",
        "searched",
    )


def compute_search_rates_by_race(df: DataFrame) -> DataFrame:
    """Compute searches per stop and arrests per search for each sub-agency and race.

    ``rate_ratio`` is the group's search rate divided by the sub-agency's overall search rate.
    """
    stops = _group_by_stop(df).agg(
        F.min_by(F.struct("sub_agency", "race"), "id").alias("first_row"),
        F.bool_or(is_set("search_conducted")).alias("searched"),
        F.bool_or(F.lower("search_outcome") == "arrest").alias("arrested"),
    )
    group_counts = stops.groupBy("first_row.sub_agency", "first_row.race").agg(
        F.count("*").alias("stops"),
        F.count_if("searched").alias("searches"),
        F.count_if(F.col("searched") & F.col("arrested")).alias("arrests"),
    )
    agency_window = Window.partitionBy("sub_agency")
    search_rate = F.col("searches") / F.col("stops")
    agency_rate = F.sum("searches").over(agency_window) / F.sum("stops").over(
        agency_window
    )
    return group_counts.withColumns(
        {
            "search_rate": search_rate,
            "arrest_rate": F.try_divide("arrests", "searches"),
            "rate_ratio": F.try_divide(search_rate, agency_rate),
        }
    )


def _group_by_stop(df: DataFrame) -> GroupedData:
    return filter_not_null(df, "seq_id").groupBy("seq_id")
