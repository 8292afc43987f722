"""Tests for the data quality checks, using synthetic rows with injected errors."""

from datetime import date, timedelta

import pytest

from stoplake.analysis import quality
from stoplake.operators.frames import local_frame
from tests.support import collect_sorted_tuples, collect_tuples, make_warehouse_df


def test_drift_detects_new_labels_and_increased_null_rate(spark):
    warehouse_df = make_warehouse_df(
        spark, [{"make": make, "race": "A"} for make in "AABB"]
    )
    delivery_df = make_warehouse_df(
        spark, [{"make": make, "race": "A"} for make in ("A", "C", "C", None)]
    )
    assert collect_sorted_tuples(
        quality.compute_delivery_drift(delivery_df, warehouse_df, ["make", "race"])
    ) == [
        ("make", pytest.approx(0.75), 25, 0, 1, "C"),
        ("race", 0, 0, 0, 0, None),
    ]


def test_integrity_checks_report_each_failure_once(spark):
    valid_row = {
        "date_of_stop": "2024-01-01",
        "time_of_stop": "07:05:00",
        "stop_hour": 7,
        "day_of_week": "Monday",
    }
    overrides = [
        {},
        {"stop_hour": 8},
        {"latitude": 41},
        {"fatal": 1, "accident": 0},
        {"fatal": 1},
        {"vehicle_year": 2025},
    ]
    findings_df = quality.run_integrity_checks(
        make_warehouse_df(
            spark, [{**valid_row, **override} for override in overrides] + [{}]
        )
    )
    assert findings_df.count() == 12
    assert collect_sorted_tuples(findings_df.filter("failing_rows > 0")) == [
        ("fatal_without_accident", 1, 4),
        ("one_coordinate_only", 1, 3),
        ("wrong_stop_hour", 1, 2),
    ]


def test_conflict_detection_ignores_nulls(spark):
    rows = [
        ("a", "X"),
        ("a", None),
        ("b", "X"),
        ("b", "Y"),
        ("b", "Y"),
        (None, "X"),
        (None, "Y"),
    ]
    conflicts_df = quality.find_conflicting_stops(
        make_warehouse_df(
            spark, [{"seq_id": seq_id, "make": make} for seq_id, make in rows]
        )
    )
    assert collect_tuples(conflicts_df) == [("b", 3, ["make"])]


def test_low_volume_days_include_gaps_but_not_range_boundaries_or_days_near_spikes(
    spark,
):
    start_date = date(2024, 1, 1)
    weekly_counts = [8, 8, 8, 0, 8, 8, 200, 8, 1, 8, 8, 8]
    rows = [
        {"date_of_stop": start_date + timedelta(weeks=week)}
        for week, total in enumerate(weekly_counts)
        for _ in range(total)
    ]
    assert collect_sorted_tuples(
        quality.find_low_volume_days(make_warehouse_df(spark, rows))
    ) == [
        (start_date + timedelta(weeks=3), 0, 8),
        (start_date + timedelta(weeks=8), 1, 8),
    ]


def test_low_volume_days_fully_cover_long_outages_and_sparse_final_week(spark):
    start_date = date(2024, 1, 1)
    low_counts_by_day = dict.fromkeys(range(193, 200), 1) | dict.fromkeys(
        [*range(30, 65), *range(100, 156), 197], 0
    )
    stop_dates = [
        start_date + timedelta(day)
        for day in range(200)
        for _ in range(low_counts_by_day.get(day, 50))
    ]
    df = local_frame(
        spark,
        zip([date(1970, 1, 1), *stop_dates, date(2099, 1, 1), None]),
        "date_of_stop date",
    )
    assert collect_sorted_tuples(quality.find_low_volume_days(df)) == [
        (start_date + timedelta(day), low_counts_by_day[day], 50)
        for day in sorted(low_counts_by_day)
    ]


def test_time_of_day_check_uses_stop_hour_when_time_is_null(spark):
    rows = [{"stop_hour": hour, "time_of_day": "Morning"} for hour in (7, None, 23)]
    findings_df = quality.run_integrity_checks(make_warehouse_df(spark, rows))
    assert collect_tuples(findings_df.filter("failing_rows > 0")) == [
        ("wrong_time_of_day", 1, 3)
    ]
