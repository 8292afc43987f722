"""Daily summary of row counts, severe outcomes and active sub-agencies. Null dates form their own group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.functions.measures import count_rows, sum_flag, sum_columns
from stoplake.operators.collation import apply_collation

TABLE_VIEW = "violations"
DAILY_VIEW = "vw_daily_summary"

DAILY_FLAGS = {
    "total_accidents": "accident",
    "total_fatalities": "fatal",
    "total_injuries": "personal_injury",
    "alcohol_related": "alcohol",
}
DAILY_MEASURES = ("total_violations", *DAILY_FLAGS)
DAILY_INPUTS = ("date_of_stop", "sub_agency", *DAILY_FLAGS.values())

SUMMARY_TYPES = {
    "date_of_stop": "date",
    **dict.fromkeys((*DAILY_MEASURES, "agencies_active"), "bigint"),
}
AGENCY_DAY_TYPES = {
    "date_of_stop": "date",
    "sub_agency": "string",
    **dict.fromkeys(DAILY_MEASURES, "bigint"),
}

# View definition. The casts support both boolean and 1/0 flag columns.
DAILY_SUMMARY_SQL = """
    SELECT date_of_stop,
           count(*) AS total_violations,
           sum(int(int(accident) = 1)) AS total_accidents,
           sum(int(int(fatal) = 1)) AS total_fatalities,
           sum(int(int(personal_injury) = 1)) AS total_injuries,
           sum(int(int(alcohol) = 1)) AS alcohol_related,
           count(DISTINCT sub_agency) AS agencies_active
    FROM {stops}
    GROUP BY date_of_stop
    ORDER BY date_of_stop
"""


def daily_summary(stops: DataFrame) -> DataFrame:
    """Return the daily summary sorted by date. A flag total is null if all of its values for that date are null."""
    return stops.sparkSession.sql(DAILY_SUMMARY_SQL, stops=stops)


def register_views(stops: DataFrame, use_collation: bool = False) -> DataFrame:
    """Register ``stops`` and its summary as temp views ``violations`` and ``vw_daily_summary``; return the summary.

    With ``use_collation``, sub-agencies that differ only in case, accents or trailing spaces count as one.
    """
    spark = stops.sparkSession
    stops.createOrReplaceTempView(TABLE_VIEW)
    if use_collation:
        summarize_days(apply_collation(aggregate_by_agency_day(stops))).orderBy(
            "date_of_stop"
        ).createOrReplaceTempView(DAILY_VIEW)
    else:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {DAILY_VIEW} AS {DAILY_SUMMARY_SQL.format(stops=TABLE_VIEW)}"
        )
    return spark.table(DAILY_VIEW)


def get_latest_days(summary: DataFrame, n: int = 30) -> DataFrame:
    """Return the daily summary rows for the latest ``n`` dates, with null dates last."""
    return summary.orderBy(F.desc_nulls_last("date_of_stop")).limit(n)


def aggregate_by_agency_day(stops: DataFrame) -> DataFrame:
    """Aggregate by date and sub-agency. Unlike the summary's distinct count, these measures are additive across batches."""
    return stops.groupBy("date_of_stop", "sub_agency").agg(*_daily_agg_exprs(stops))


def summarize_days(partial_aggregates: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_agency_day`` results from any number of batches into the daily summary."""
    agencies_active = F.count_distinct("sub_agency").alias("agencies_active")
    return partial_aggregates.groupBy("date_of_stop").agg(
        *sum_columns(*DAILY_MEASURES), agencies_active
    )


def running_daily_summary(stream_df: DataFrame) -> DataFrame:
    """Aggregate a stream into the daily summary.

    Streaming does not support exact distinct counts, so this collects the small set of sub-agencies for each date.
    """
    agencies_active = (
        F.size(F.collect_set("sub_agency")).cast("bigint").alias("agencies_active")
    )
    return stream_df.groupBy("date_of_stop").agg(
        *_daily_agg_exprs(stream_df), agencies_active
    )


def _daily_agg_exprs(stops: DataFrame) -> list[Column]:
    flag_aggs = (
        sum_flag(stops, flag).alias(name) for name, flag in DAILY_FLAGS.items()
    )
    return [count_rows(stops).alias("total_violations"), *flag_aggs]
