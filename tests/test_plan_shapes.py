"""Tests for the physical plan properties that scalability depends on."""

import re
from datetime import date

import pytest

from stoplake.analysis import places
from stoplake.cleaning.delivery import cast_to_cleaned_types
from stoplake.cleaning.raw import clean
from stoplake.dashboard.filters import FilterSet, FilterState, matching_rows
from stoplake.jobs import reports as report_jobs
from stoplake.jobs.dashboard import refresh_dashboard
from stoplake.operators import components
from stoplake.plans import analysis, dashboard, reports
from stoplake.reports import standard
from stoplake.session import RUNTIME_SETTINGS, set_defaults
from stoplake.sources import tables
from stoplake.workspace import materialize, scratch_path, get_checkpoint_dir
from tests.support import with_scan_counter, make_warehouse_df

SHARE_REPORTS = (
    standard.violation_type_share,
    standard.race_share,
    standard.gender_share,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_pushed_filters(plan):
    return " ".join(re.findall(r"^PushedFilters: .*", plan, re.MULTILINE))


def test_cleaning_shuffles_once_and_uses_no_python_udfs(spark, small_dir, plan_of):
    plan = plan_of(clean(tables.raw_stops(spark, small_dir)))
    assert extract_operators(plan).count("Exchange") == 1 and "Python" not in plan


def test_reports_push_filters_down_and_prune_columns(spark, small_dir, plan_of):
    plan = plan_of(reports.top_accident_makes(spark, small_dir))
    assert "EqualTo(accident,1)" in extract_pushed_filters(plan)
    assert "ReadSchema: struct<accident:tinyint,make:string>" in plan
    assert "TakeOrderedAndProject" in extract_operators(plan)


@pytest.mark.parametrize(
    "report", [report for report in standard.REPORTS if report not in SHARE_REPORTS]
)
def test_standard_reports_use_no_join_or_window(spark, small_dir, plan_of, report):
    operators = extract_operators(
        plan_of(report(tables.read_violations(spark, small_dir)))
    )
    assert not [
        name for name in operators if re.search("Join|Cartesian|Window|Python", name)
    ]


@pytest.mark.parametrize("report", SHARE_REPORTS)
def test_share_reports_scan_once_and_apply_window_after_aggregation(
    spark, small_dir, plan_of, report
):
    operators = extract_operators(
        plan_of(report(tables.read_violations(spark, small_dir)))
    )
    relevant_operators = [
        name
        for name in operators
        if re.search("Scan|Aggregate|Join|Cartesian|Window|Python", name)
    ]
    assert relevant_operators == ["Scan", "HashAggregate", "HashAggregate", "Window"]


def test_standard_reports_share_five_scans(spark, small_dir, tmp_path):
    stops, scan_counter = with_scan_counter(tables.read_violations(spark, small_dir))
    report_jobs.write_standard_reports(stops, str(tmp_path))
    assert scan_counter.value == 5


def test_exploratory_report_scans_input_once(spark, small_dir, tmp_path, monkeypatch):
    delivery, scan_counter = with_scan_counter(
        cast_to_cleaned_types(tables.handoff_stops(spark, small_dir))
    )
    monkeypatch.setattr(report_jobs, "read_cleaned", lambda *_: delivery)
    report_jobs.write_exploratory_report(spark, "delivery.csv", str(tmp_path))
    assert scan_counter.value == 1


def test_dashboard_refresh_uses_five_scans(spark, sample_dir, tmp_path):
    stops, scan_counter = with_scan_counter(tables.read_violations(spark, sample_dir))
    refresh_dashboard(stops, tables.filter_states(spark, sample_dir), str(tmp_path))
    assert scan_counter.value == 5


def test_reading_table_leaves_session_config_unchanged(spark, small_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    tables.read_violations(session, small_dir)
    assert session.conf.getAll == conf_before


def test_combined_filters_scan_once_without_shuffle(spark, small_dir, plan_of):
    operators = extract_operators(plan_of(dashboard.filter_combined(spark, small_dir)))
    assert operators.count("Scan") == 1 and not [
        name for name in operators if re.search("Join|Exchange", name)
    ]


def test_predicates_on_shared_filter_columns_are_pushed_down(spark, small_dir, plan_of):
    states = [
        FilterState(n, date(2024, n, 1), date(2024, n, 9), {"make": [f"M{n}"]})
        for n in (1, 2)
    ]
    pushed_filters = extract_pushed_filters(
        plan_of(
            matching_rows(
                tables.read_violations(spark, small_dir), FilterSet(tuple(states))
            )
        )
    )
    assert (
        "In(make, [M1,M2])" in pushed_filters
        and "LessThanOrEqual(date_of_stop,2024-02-09)" in pushed_filters
    )


@pytest.mark.parametrize("paged", [dashboard.explorer_page, dashboard.paginate])
def test_pagination_pushes_down_key_range(spark, small_dir, plan_of, paged):
    plan = plan_of(paged(spark, small_dir))
    assert (
        "GreaterThanOrEqual(id," in extract_pushed_filters(plan)
        and "NestedLoop" not in plan
    )


@pytest.mark.parametrize(
    "plan",
    [
        dashboard.overview_tab,
        analysis.location_accident_risk,
        analysis.persistent_hotspots,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, small_dir, plan_of, plan
):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(plan(spark, small_dir)))


def test_locations_are_split_after_aggregation(spark, small_dir, plan_of):
    nodes = re.split(
        r"^\(\d+\) ",
        plan_of(analysis.intersection_counts(spark, small_dir)),
        flags=re.MULTILINE,
    )
    first_shuffle = next(
        i for i, node in enumerate(nodes) if node.startswith("Exchange")
    )
    assert not [node for node in nodes[:first_shuffle] if "split(" in node]


def test_resolve_locations_does_not_broadcast_coordinates_or_location_strings(
    spark, plan_of, monkeypatch
):
    broadcast_inputs = []

    def record_broadcasts_and_materialize(df, label):
        broadcast_inputs.extend(
            re.findall(
                r"^\(\d+\) BroadcastExchange\nInput \S+ (.*)", plan_of(df), re.MULTILINE
            )
        )
        return materialize(df, label)

    for module in (places, components):
        monkeypatch.setattr(module, "materialize", record_broadcasts_and_materialize)
    # Synthetic locations, one with a deliberate typo.
    locations = ("Elm St / Oak Ave", "Elmm St / Oak Ave", "Oak Ave")
    stops = make_warehouse_df(
        spark,
        [
            {"location": location, "latitude": "41", "longitude": "-99"}
            for location in locations
        ],
    )
    assert (
        record_broadcasts_and_materialize(places.resolve_locations(stops), "resolved")
        .select("place")
        .distinct()
        .count()
        == 1
    )
    assert [re.sub(r"#\w+", "", columns) for columns in broadcast_inputs] == [
        "[_old, _new]"
    ]


def test_set_defaults_does_not_override_explicit_config(spark):
    session, (explicit_key, unset_key) = spark.newSession(), RUNTIME_SETTINGS
    session.conf.set(explicit_key, "false")
    assert set_defaults(session) == [unset_key]
    assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
        "false",
        RUNTIME_SETTINGS[unset_key],
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_path(spark, "x")
    second = scratch_path(spark, "x")
    assert first != second and get_checkpoint_dir(spark) in first
    assert get_checkpoint_dir(spark) == spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
