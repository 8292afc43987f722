"""Check that streaming jobs resume from checkpoints without losing or duplicating rows, and include late data."""

from datetime import date, datetime, timedelta

import pytest

from stoplake.jobs.daily_summary import DailySummaryStore
from stoplake.operators.frames import local_frame
from stoplake.sources import tables
from stoplake.streaming import ingest, sessions, summaries
from stoplake.streaming.runner import (
    read_parquet_stream,
    replay_as_stream,
    start,
    state_on_disk,
)
from tests.support import collect_sorted_tuples, make_string_df, make_warehouse_df


class StreamHarness:
    """Test harness that runs a streaming job against a Parquet source directory."""

    def __init__(self, spark, base_dir, start_query, schema, *inputs):
        self.spark = spark
        self.follow = start_query
        self.schema = schema
        self.inputs = inputs
        self.source = str(base_dir / "in")
        self.output = str(base_dir / "out")
        self.checkpoint = base_dir / "checkpoint"

    def deliver(self, df):
        """Append one file to the source and run the job until all available data is processed."""
        df.coalesce(1).write.mode("append").parquet(self.source)
        stream_df = read_parquet_stream(self.spark, self.source, self.schema)
        self.follow(
            stream_df, *self.inputs, self.output, str(self.checkpoint)
        ).awaitTermination()

    def deliver_and_crash(self, df):
        """Simulate a crash after the first micro-batch is written but before it is committed to the checkpoint."""
        self.deliver(df)
        for commit_file in (self.checkpoint / "commits").iterdir():
            commit_file.unlink()


def make_stop_row(stop_time, stop_date="2025-12-31", **fields):
    return {"date_of_stop": stop_date, "time_of_stop": stop_time, **fields}


def test_ingest_deduplicates_across_restarts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ingest.clean_arrivals, ingest.RAW_SCHEMA)
    harness.deliver_and_crash(
        make_string_df(spark, [{"make": "toyt", "model": None}] * 3)
    )
    harness.deliver(
        make_string_df(spark, [{"make": "toyt", "model": "N/A"}, {"make": "TOYT"}])
    )
    assert collect_sorted_tuples(spark.read.parquet(harness.output).select("make")) == [
        ("TOYOTA",),
        ("TOYOTA",),
    ]


def test_daily_summary_resumes_from_checkpoint(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, summaries.follow_daily_summary, summaries.DAILY_SCHEMA
    )
    harness.deliver_and_crash(
        make_warehouse_df(spark, [make_stop_row(None, sub_agency="A"), {}])
    )
    harness.deliver(
        make_warehouse_df(
            spark,
            [
                make_stop_row(None, sub_agency="A", fatal=1),
                make_stop_row(None, "1999-01-01"),
            ],
        )
    )
    assert collect_sorted_tuples(DailySummaryStore(spark, harness.output).read()) == [
        (date(1999, 1, 1), 1, None, None, None, None, 0),
        (date(2025, 12, 31), 2, None, 1, None, None, 1),
        (None, 1, None, None, None, None, 0),
    ]


def test_kpis_resume_from_checkpoint(spark, tmp_path):
    saved_filters = [
        (1, *[None] * 9, 50, 1),
        (2, None, None, ["nobody"], *[None] * 6, 50, 1),
    ]
    saved_filters = local_frame(spark, saved_filters, tables.FILTER_STATE_SCHEMA)
    harness = StreamHarness(
        spark,
        tmp_path,
        summaries.follow_headline_figures,
        summaries.KPI_SCHEMA,
        saved_filters,
    )
    harness.deliver_and_crash(
        make_warehouse_df(spark, [{"sub_agency": name} for name in "AAACC"])
    )
    harness.deliver(
        make_warehouse_df(spark, [{"sub_agency": name, "fatal": 1} for name in "BBBCC"])
    )
    assert collect_sorted_tuples(spark.read.parquet(harness.output)) == [
        (1, 10, 0, 5, 0, 0, "C"),
        (2, 0, 0, 0, 0, 0, "N/A"),
    ]


def test_activity_windows_resume_from_checkpoint(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, summaries.follow_activity_windows, summaries.ACTIVITY_SCHEMA
    )
    harness.deliver_and_crash(
        make_warehouse_df(
            spark, [make_stop_row("01:00:00", "2026-01-01"), make_stop_row("24:00:00")]
        )
    )
    harness.deliver(
        make_warehouse_df(spark, [make_stop_row("00:59:59", "2026-01-01", accident=1)])
    )
    windows_df = summaries.activity_table(spark, harness.output).read()
    assert collect_sorted_tuples(
        windows_df.select("window_start", "total", "accidents")
    ) == [
        (datetime(2025, 12, 31, 22), 1, 1),
        (datetime(2025, 12, 31, 23), 2, 1),
        (datetime(2026, 1, 1, 0), 2, 1),
        (datetime(2026, 1, 1, 1), 1, 0),
    ]


def test_late_row_merges_sessions_across_year_boundary(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, sessions.follow_patrol_sessions, sessions.SESSION_SCHEMA
    )
    initial_rows = [
        make_stop_row("23:30:00", seq_id="a"),
        make_stop_row("00:15:00", "2026-01-01", seq_id="a"),
        make_stop_row("23:00:00"),
    ]
    harness.deliver_and_crash(
        make_warehouse_df(spark, [{"location": "X", **row} for row in initial_rows])
    )
    assert sessions.SessionStore(spark, harness.output).read().count() == 3

    harness.deliver(
        make_warehouse_df(
            spark,
            [
                make_stop_row("23:50:00", location="X", seq_id="b"),
                make_stop_row("23:15:00", location="Y"),
            ],
        )
    )
    assert collect_sorted_tuples(
        sessions.SessionStore(spark, harness.output).read()
    ) == [
        ("X", datetime(2025, 12, 31, 23), datetime(2025, 12, 31, 23), 1, 0),
        ("X", datetime(2025, 12, 31, 23, 30), datetime(2026, 1, 1, 0, 15), 3, 2),
        ("Y", datetime(2025, 12, 31, 23, 15), datetime(2025, 12, 31, 23, 15), 1, 0),
    ]


def test_session_update_reads_only_affected_month_partitions(spark, tmp_path):
    session_store = sessions.SessionStore(spark, str(tmp_path))
    patrol_start = datetime(2025, 1, 31, 23)
    event_times = [patrol_start + timedelta(minutes=25 * step) for step in range(1_700)]
    rows = [
        make_stop_row(f"{event_time:%T}", f"{event_time:%F}", location="X")
        for event_time in [*event_times, datetime(2025, 6, 1)]
    ]
    session_store.add(make_warehouse_df(spark, rows), 0)

    unaffected_files = {
        path: path.read_bytes() for path in tmp_path.rglob("month=202506/*.parquet")
    }
    for path in unaffected_files:
        path.write_text("deliberately corrupted for the test")
    session_store.add(
        make_warehouse_df(
            spark, [make_stop_row("22:45:00", "2025-01-31", location="X", seq_id="a")]
        ),
        1,
    )
    last_event_time = event_times[-1] + timedelta(minutes=29)
    session_store.add(
        make_warehouse_df(
            spark,
            [
                make_stop_row(
                    f"{last_event_time:%T}",
                    f"{last_event_time:%F}",
                    location="X",
                    seq_id="a",
                )
            ],
        ),
        2,
    )
    for path, content in unaffected_files.items():
        path.write_bytes(content)

    assert len(unaffected_files) == 2
    assert collect_sorted_tuples(session_store.read()) == [
        ("X", datetime(2025, 1, 31, 22, 45), last_event_time, 1_702, 1),
        ("X", datetime(2025, 6, 1), datetime(2025, 6, 1), 1, 0),
    ]


@pytest.mark.parametrize("batches", [2, 3])
def test_replay_emits_each_row_once_across_micro_batches(
    spark, tmp_path, small_dir, batches
):
    violations_df = tables.read_violations(spark, small_dir)
    batch_sizes = []
    stream_df = replay_as_stream(
        violations_df, str(tmp_path / "in"), "id bigint", batches
    )
    original_conf = spark.conf.getAll
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    with state_on_disk(spark):
        start(writer, str(tmp_path / "checkpoint")).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (batches, violations_df.count())
    assert spark.conf.getAll == original_conf
