"""Backfills for the streaming jobs. Each replays a full table in micro-batches and returns the job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from stoplake.jobs.daily_summary import DailySummaryStore
from stoplake.schema import STOP_TYPES, to_ddl
from stoplake.sources import tables
from stoplake.streaming import ingest, sessions, summaries
from stoplake.streaming.runner import replay_as_stream
from stoplake.workspace import scratch_path


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of raw rows and return the cleaned dataset."""
    stream_df, output_path, checkpoint_path = _prepare_backfill(
        tables.raw_stops(spark, data_dir), ingest.RAW_SCHEMA
    )
    ingest.clean_arrivals(stream_df, output_path, checkpoint_path).awaitTermination()
    return spark.read.schema(to_ddl(STOP_TYPES)).parquet(output_path)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary incrementally from a stream of warehouse rows."""
    stream_df, output_path, checkpoint_path = _prepare_backfill(
        tables.read_violations(spark, data_dir), summaries.DAILY_SCHEMA
    )
    summaries.follow_daily_summary(
        stream_df, output_path, checkpoint_path
    ).awaitTermination()
    return DailySummaryStore(spark, output_path).read()


def stream_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six KPIs incrementally for each saved filter."""
    stream_df, output_path, checkpoint_path = _prepare_backfill(
        tables.read_violations(spark, data_dir), summaries.KPI_SCHEMA
    )
    saved_filters = tables.filter_states(spark, data_dir)
    summaries.follow_headline_figures(
        stream_df, saved_filters, output_path, checkpoint_path
    ).awaitTermination()
    return spark.read.parquet(output_path)


def stream_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, accidents and alcohol cases per sub-agency in three-hour sliding windows."""
    stream_df, output_path, checkpoint_path = _prepare_backfill(
        tables.read_violations(spark, data_dir), summaries.ACTIVITY_SCHEMA
    )
    summaries.follow_activity_windows(
        stream_df, output_path, checkpoint_path
    ).awaitTermination()
    return summaries.activity_table(spark, output_path).read().drop("year")


def stream_patrol_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize stops by location, starting a new session after an inactivity gap."""
    stream_df, output_path, checkpoint_path = _prepare_backfill(
        tables.read_violations(spark, data_dir), sessions.SESSION_SCHEMA
    )
    sessions.follow_patrol_sessions(
        stream_df, output_path, checkpoint_path
    ).awaitTermination()
    return sessions.SessionStore(spark, output_path).read()


def _prepare_backfill(source_df: DataFrame, schema: str) -> tuple[DataFrame, str, str]:
    scratch_dir = scratch_path(source_df.sparkSession, "stream")
    return (
        replay_as_stream(source_df, f"{scratch_dir}/arrivals", schema),
        f"{scratch_dir}/output",
        f"{scratch_dir}/checkpoint",
    )
