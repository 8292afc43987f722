"""Streaming aggregations over the warehouse rows: the daily summary, KPIs and sliding activity windows.

State size grows with the number of dates, filters and sub-agencies, but not with the number of rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stoplake.dashboard.filters import (
    FILTERABLE_COLUMNS,
    build_for_all_filters,
    matching_rows,
)
from stoplake.functions.measures import count_flagged
from stoplake.functions.times import combine_date_time
from stoplake.jobs.daily_summary import DailySummaryStore
from stoplake.operators.frames import local_frame, union_all
from stoplake.reports.daily import DAILY_INPUTS, running_daily_summary
from stoplake.reports.exploratory import KPI_FLAGS, aggregate_kpi_counts, compute_kpis
from stoplake.schema import warehouse_ddl
from stoplake.sources import files
from stoplake.sources.datasets import overwrite_atomically
from stoplake.sources.stored_table import StoredTable
from stoplake.streaming.runner import start

DAILY_SCHEMA = warehouse_ddl(*DAILY_INPUTS)
KPI_SCHEMA = warehouse_ddl(*FILTERABLE_COLUMNS, *KPI_FLAGS.values())
ACTIVITY_SCHEMA = warehouse_ddl(
    "sub_agency", "date_of_stop", "time_of_stop", "accident", "alcohol"
)

_WINDOW_SCHEMA = "sub_agency string, window_start timestamp_ntz, total bigint, accidents bigint, alcohol_related bigint, year int"


def follow_daily_summary(
    rows: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the dates updated by each micro-batch into a dedicated ``DailySummaryStore`` at ``output``."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        DailySummaryStore(batch_df.sparkSession, output).upsert(batch_df)

    daily_df = running_daily_summary(rows)
    return start(
        daily_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint,
        interval,
    )


def follow_headline_figures(
    rows: DataFrame,
    saved_filters: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """After each micro-batch, overwrite the Parquet table at ``output`` with the six KPIs for every saved filter.

    The state holds one row per filter and sub-agency. The filters must not change for the lifetime of a checkpoint.
    """
    spark = rows.sparkSession
    counts_df = aggregate_kpi_counts(
        build_for_all_filters(rows, saved_filters, matching_rows), ["filter_id"]
    )

    def write_kpis(totals_df: DataFrame, _batch_id: int | None = None) -> None:
        overwrite_atomically(
            compute_kpis(
                union_all([totals_df, saved_filters.select("filter_id")]), ["filter_id"]
            ),
            output,
        )

    if not files.exists(spark, output):
        write_kpis(local_frame(spark, [], counts_df.schema.toDDL()))
    return start(
        counts_df.writeStream.outputMode("complete").foreachBatch(write_kpis),
        checkpoint,
        interval,
    )


def activity_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of windowed activity counts, partitioned by year."""
    return StoredTable(spark, path, _WINDOW_SCHEMA, "year", sort_by=("window_start",))


def follow_activity_windows(
    rows: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Count rows per sub-agency in three-hour windows that slide hourly, and upsert into ``activity_table``."""
    events_df = rows.withColumn(
        "moment", combine_date_time(F.col("date_of_stop"), F.col("time_of_stop"))
    )
    counts_df = events_df.groupBy(
        "sub_agency", F.window("moment", "3 hours", "1 hour")
    ).agg(
        F.count("*").alias("total"),
        count_flagged("accident").alias("accidents"),
        count_flagged("alcohol").alias("alcohol_related"),
    )
    windows_df = counts_df.withColumns(
        {"window_start": F.col("window.start"), "year": F.year("window.start")}
    ).drop("window")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        activity_table(batch_df.sparkSession, output).upsert(
            batch_df, ["sub_agency", "window_start"]
        )

    return start(
        windows_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint,
        interval,
    )
