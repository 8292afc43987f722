"""Sessionize stops into enforcement sessions: stops at one location separated by gaps of under 30 minutes.

Spark's session windows require a watermark, which would drop late data, and shuffle all rows of a location to one task.
This module pre-aggregates rows into 30-minute slots instead. Rows in a slot are always less than 30 minutes apart, so
sessions can be derived from slots alone, and even the busiest location has only 48 slots per day.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stoplake.concurrency import run_concurrently
from stoplake.functions.measures import sum_columns
from stoplake.functions.times import combine_date_time, month_number
from stoplake.operators.frames import local_frame, filter_not_null, union_all
from stoplake.schema import warehouse_ddl
from stoplake.sources import files
from stoplake.sources.datasets import read_parquet_or_empty, overwrite_dataset
from stoplake.streaming.runner import start

SESSION_SCHEMA = warehouse_ddl("seq_id", "location", "date_of_stop", "time_of_stop")
SESSION_GAP_MINUTES = 30

_SPAN_SCHEMA = (
    "location string, first_at timestamp_ntz, last_at timestamp_ntz, total bigint"
)
_SCHEMAS = {
    "visits": f"{_SPAN_SCHEMA}, slot bigint, seq_id string, batch_id bigint, month int",
    "sessions": f"{_SPAN_SCHEMA}, stops bigint, absorbed boolean, batch_id bigint, month int",
}


def follow_patrol_sessions(
    rows: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the ``SessionStore`` at ``output``. Late rows extend or merge adjacent sessions."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        SessionStore(batch_df.sparkSession, output).add(batch_df, batch_id)

    return start(rows.writeStream.foreachBatch(process_batch), checkpoint, interval)


@dataclass(frozen=True)
class SessionStore:
    """The sessions table under ``path`` and its underlying visits table (one row per batch, location, slot and stop).

    There are nearly as many sessions as rows, and late data affects every year, so overwriting partitions would rewrite
    the whole table on each batch. A batch instead appends only its changes: new versions of sessions that grew, and an
    ``absorbed`` tombstone for each session merged into an earlier one. Both tables are partitioned by month, and a
    session is written to every month it spans, so a batch reads only the months of its rows and the affected sessions.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return one row per current session with its location, start and end times, row count and distinct stops."""
        return _get_latest_sessions(
            read_parquet_or_empty(
                self.spark, f"{self.path}/sessions", _SCHEMAS["sessions"]
            )
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Process the next micro-batch and update the affected sessions. The operation is idempotent."""
        temp_dir = files.ManagedFolder(self.spark, self.path, "batch")
        try:
            new_visits = overwrite_dataset(
                _aggregate_visits(rows), f"{temp_dir.path}/visits"
            )
            run_concurrently(
                self.spark,
                lambda: self._append(
                    "sessions",
                    self._new_versions(new_visits, batch_id, temp_dir.path),
                    batch_id,
                ),
                lambda: self._append("visits", new_visits, batch_id),
            )
        finally:
            temp_dir.remove()

    def _sessions_near(self, new_visits: DataFrame, batch_id: int) -> DataFrame:
        """Return earlier batches' sessions that share a location and day with a new visit padded by the session gap."""
        gap = F.make_dt_interval(mins=F.lit(SESSION_GAP_MINUTES))
        padded_df = new_visits.withColumns(
            {"first_at": F.col("first_at") - gap, "last_at": F.col("last_at") + gap}
        )
        days = _explode_by_day(padded_df).select("location", "day").distinct()
        versions = self._earlier("sessions", padded_df, batch_id)
        latest_df = _get_latest_sessions(versions.join(days, "location", "left_semi"))
        return (
            _explode_by_day(latest_df)
            .join(days, ["location", "day"], "left_semi")
            .drop("day")
            .distinct()
        )

    def _new_versions(
        self, new_visits: DataFrame, batch_id: int, temp_path: str
    ) -> DataFrame:
        """Return the changed sessions, recomputed from their visits, and tombstones for the sessions merged into them.

        Including the slot in the join key spreads a skewed location across many tasks.
        """
        candidates = overwrite_dataset(
            self._sessions_near(new_visits, batch_id), f"{temp_path}/nearby"
        )
        new_slots = (
            new_visits.groupBy("location", "slot")
            .agg(*_span_bound_exprs())
            .withColumn("is_new", F.lit(True))
        )
        merged_df = _sessionize(
            union_all([new_slots, candidates.withColumn("is_new", F.lit(False))])
        )
        changed_df = overwrite_dataset(
            merged_df.filter("is_new"), f"{temp_path}/changed"
        )

        slot = F.explode(
            F.sequence(_time_slot("first_at"), _time_slot("last_at"))
        ).alias("slot")
        session_slots = changed_df.select(
            "location", F.col("first_at").alias("session_start"), slot
        )
        recomputed_df = (
            union_all([self._earlier("visits", changed_df, batch_id), new_visits])
            .join(session_slots, ["location", "slot"])
            # Deduplicate, since a reprocessed batch appends its visits again.
            .distinct()
            .groupBy("location", "session_start")
            .agg(
                *_span_bound_exprs(),
                *sum_columns("total"),
                F.count_distinct("seq_id").alias("stops"),
            )
        )
        matched_df = candidates.withColumn("slot", _time_slot("first_at")).join(
            session_slots, ["location", "slot"]
        )
        tombstones = matched_df.filter(
            F.col("first_at") != F.col("session_start")
        ).withColumn("absorbed", F.lit(True))
        return union_all([recomputed_df, tombstones]).drop("session_start", "slot")

    def _earlier(self, table: str, spans: DataFrame, batch_id: int) -> DataFrame:
        """Read earlier batches' rows from the month partitions that ``spans`` cover, without listing any others."""
        root = f"{self.path}/{table}"
        months = _explode_by_month(spans).select("month").distinct().collect()
        paths = [
            path
            for (month,) in months
            if files.exists(self.spark, path := f"{root}/month={month}")
        ]
        if not paths:
            return local_frame(self.spark, [], _SCHEMAS[table])
        stored_df = (
            self.spark.read.schema(_SCHEMAS[table])
            .option("basePath", root)
            .parquet(*paths)
        )
        return stored_df.filter(F.col("batch_id") < batch_id)

    def _append(self, table: str, spans: DataFrame, batch_id: int) -> None:
        output_df = (
            _explode_by_month(spans)
            .hint("rebalance", "month")
            .withColumn("batch_id", F.lit(batch_id))
        )
        output_df.write.mode("append").partitionBy("month").parquet(
            f"{self.path}/{table}"
        )


def _aggregate_visits(rows: DataFrame) -> DataFrame:
    timestamped_df = rows.withColumn(
        "moment", combine_date_time(F.col("date_of_stop"), F.col("time_of_stop"))
    )
    return (
        filter_not_null(timestamped_df, "location", "moment")
        .groupBy("location", _time_slot("moment").alias("slot"), "seq_id")
        .agg(
            F.min("moment").alias("first_at"),
            F.max("moment").alias("last_at"),
            F.count("*").alias("total"),
        )
    )


def _get_latest_sessions(versions: DataFrame) -> DataFrame:
    """Return each non-tombstoned session's latest version, which has the maximum values since sessions only grow."""
    agg_exprs = (
        F.max(name).alias(name) for name in ("last_at", "total", "stops", "absorbed")
    )
    return (
        versions.groupBy("location", "first_at")
        .agg(*agg_exprs)
        .filter(F.isnull("absorbed"))
        .drop("absorbed")
    )


def _sessionize(spans: DataFrame) -> DataFrame:
    """Merge overlapping or nearby spans into sessions, flagging a session as ``is_new`` if any of its spans is.

    Spans are merged per day first. Only sessions in a day's first or last slot are then merged across days.
    """
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = day_start + F.make_dt_interval(days=F.lit(1), secs=F.lit(-1))
    clipped_bounds = {
        "first_at": F.greatest("first_at", day_start),
        "last_at": F.least("last_at", day_end),
    }
    daily_sessions = _merge_spans(
        _explode_by_day(spans).withColumns(clipped_bounds), "location", "day"
    )
    slots_per_day = 24 * 60 // SESSION_GAP_MINUTES
    first_slot, last_slot = (
        F.pmod(_time_slot(bound), slots_per_day) for bound in ("first_at", "last_at")
    )
    near_midnight = (first_slot == 0) | (last_slot == slots_per_day - 1)
    return daily_sessions.filter(~near_midnight).union(
        _merge_spans(daily_sessions.filter(near_midnight), "location")
    )


def _merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.isnull("reached") | (
        F.timestamp_diff("MINUTE", "reached", "first_at") >= SESSION_GAP_MINUTES
    )
    return (
        spans.withColumn("reached", prev_max_end)
        .withColumn("run", F.count_if(is_session_start).over(window))
        .groupBy(*group_cols, "run")
        .agg(*_span_bound_exprs(), F.max("is_new").alias("is_new"))
        .select("location", "first_at", "last_at", "is_new")
    )


def _span_dates() -> Column:
    return F.sequence(F.to_date("first_at"), F.to_date("last_at"))


def _explode_by_day(spans: DataFrame) -> DataFrame:
    return spans.withColumn("day", F.explode(_span_dates()))


def _explode_by_month(spans: DataFrame) -> DataFrame:
    return spans.withColumn(
        "month", F.explode(F.array_distinct(F.transform(_span_dates(), month_number)))
    )


def _span_bound_exprs() -> list[Column]:
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]


def _time_slot(ts_col: str) -> Column:
    epoch_minutes = (
        F.unix_date(F.to_date(ts_col)).cast("bigint") * 24 * 60
        + F.hour(ts_col) * 60
        + F.minute(ts_col)
    )
    return F.floor(epoch_minutes / SESSION_GAP_MINUTES)
