"""Tests for dashboard filters, sampling, and the refresh and export jobs."""

import csv
from collections import Counter
from datetime import date

import pytest

from stoplake.dashboard import maps, tabs
from stoplake.dashboard.filters import (
    FilterSet,
    FilterState,
    iter_filter_sets,
    build_for_all_filters,
    matching_rows,
)
from stoplake.jobs.dashboard import export_selection, refresh_dashboard
from stoplake.operators.frames import local_frame, union_all
from stoplake.plans import dashboard, dashboard_sql
from stoplake.sources import tables
from tests.support import (
    assert_equals_sql,
    connect_duckdb,
    sample_folder,
    collect_sorted_tuples,
    collect_tuples,
    make_warehouse_df,
)


def make_vehicle_make_filters_df(spark, makes):
    rows = [
        (filter_id, *[None] * 6, [make], None, ["make"], 50, 1)
        for filter_id, make in enumerate(makes)
    ]
    return local_frame(spark, rows, tables.FILTER_STATE_SCHEMA)


def test_shared_scan_matches_applying_each_filter_separately(spark, awkward_dir):
    stops = tables.read_violations(spark, awkward_dir)
    (filters,) = iter_filter_sets(tables.filter_states(spark, awkward_dir))
    expected = union_all(
        state.apply(stops).selectExpr(f"{state.filter_id}L AS f", "id")
        for state in filters.states
    )
    assert collect_sorted_tuples(
        matching_rows(stops, filters).select("filter_id", "id")
    ) == collect_sorted_tuples(expected)


def test_build_for_all_filters_handles_many_filters(spark):
    stops = make_warehouse_df(spark, [{"make": f"m{i % 3}"} for i in range(5)])
    filter_states = make_vehicle_make_filters_df(
        spark, [f"m{i % 4}" for i in range(130)]
    )
    totals = build_for_all_filters(stops, filter_states, tabs.HEADLINE).select(
        "filter_id", "total_violations"
    )
    assert collect_sorted_tuples(totals) == [
        (i, (2, 2, 1, 0)[i % 4]) for i in range(130)
    ]


def test_date_range_requires_both_bounds_and_drops_null_dates(spark):
    stops = make_warehouse_df(
        spark, [{"date_of_stop": "2024-01-01"}, {"date_of_stop": "2024-01-02"}, {}]
    )
    day = date(2024, 1, 2)
    assert FilterState(start_date=day).apply(stops).count() == 3
    assert collect_tuples(
        FilterState(start_date=day, end_date=day).apply(stops).select("id")
    ) == [(2,)]


def test_rejects_unknown_filter_columns():
    with pytest.raises(ValueError, match="colour"):
        FilterState(values={"colour": ["RED"]})


def test_geo_sample_keeps_all_rows_of_small_selections(spark, awkward_dir):
    conn = connect_duckdb(awkward_dir)
    eligible_sql = f"({dashboard_sql.ELIGIBLE_POINTS})"
    points_sql = f"SELECT filter_id, id, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude FROM {eligible_sql}"
    assert_equals_sql(dashboard.geo_sample(spark, awkward_dir), conn, points_sql)
    centers_sql = f"""
        SELECT filter_id, avg(latitude) AS center_lat, avg(longitude) AS center_lon, count(id) AS sampled,
               count(id) AS eligible
        FROM filter_states LEFT JOIN {eligible_sql} USING (filter_id) GROUP BY 1"""
    assert_equals_sql(dashboard.geo_center(spark, awkward_dir), conn, centers_sql)


def test_geo_sample_of_large_selections_is_representative_and_exact_size(spark):
    data_dir = sample_folder("sf0.1")
    columns = "filter_id, id, sub_agency, year_of_stop, latitude::DOUBLE AS latitude"
    eligible = (
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM ({dashboard_sql.ELIGIBLE_POINTS})")
        .df()
    )
    sampled = dashboard.geo_sample(spark, data_dir).toArrow().to_pandas()
    centers = {
        row.filter_id: row for row in dashboard.geo_center(spark, data_dir).collect()
    }

    assert max(Counter(eligible.filter_id).values()) > maps.SAMPLE_SIZE
    for filter_id, population in eligible.groupby("filter_id"):
        ids = sampled.id[sampled.filter_id == filter_id]
        sample, center = population[population.id.isin(ids)], centers[filter_id]
        assert (
            len(sample)
            == len(ids)
            == center.sampled
            == min(len(population), maps.SAMPLE_SIZE)
        )
        assert center.eligible == len(population)
        assert center.center_lat == pytest.approx(sample.latitude.mean(), rel=1e-12)
        assert (
            abs(center.center_lat - population.latitude.mean())
            <= 0.05 * population.latitude.std(ddof=0) + 1e-9
        )
        for column in ("sub_agency", "year_of_stop"):
            shares = [
                pdf[column].value_counts(normalize=True) for pdf in (sample, population)
            ]
            assert (shares[0].sub(shares[1], fill_value=0).abs() <= 0.03).all()


def test_refresh_output_matches_reference_sql_for_each_tab(
    spark, tmp_path, awkward_dir
):
    stops = tables.read_violations(spark, awkward_dir)
    filter_states = tables.filter_states(spark, awkward_dir)
    refresh_dashboard(stops, filter_states, str(tmp_path))
    queries = {
        "headline": dashboard_sql.SUMMARY_METRICS,
        "options": dashboard_sql.FACET_OPTIONS,
        "overview": dashboard_sql.OVERVIEW_TAB,
        "temporal": dashboard_sql.TEMPORAL_TAB,
        "demographics": dashboard_sql.DEMOGRAPHICS_TAB,
        "race_by_type": dashboard_sql.RACE_BY_TYPE_CELLS,
        "vehicles": dashboard_sql.VEHICLES_TAB,
        "vehicle_years": dashboard_sql.VEHICLE_YEAR_BINS,
        "severity": dashboard_sql.SEVERITY_TAB,
        "map_density": dashboard_sql.DENSITY_GRID,
        "explorer": dashboard_sql.EXPLORER_PAGES,
    }
    other_outputs = {"map_points", "map_center", "race_by_type_matrix"}
    assert {path.name for path in tmp_path.iterdir()} == {*queries, *other_outputs}
    for name, query in queries.items():
        assert_equals_sql(
            spark.read.parquet(str(tmp_path / name)), connect_duckdb(awkward_dir), query
        )


def test_refresh_accepts_cleaned_data_with_missing_columns(spark, tmp_path):
    rows = [("A", True, 41.23, -99.5), ("B", True, None, None)]
    stops = local_frame(
        spark, rows, "make string, fatal boolean, latitude double, longitude double"
    )
    outputs = refresh_dashboard(
        stops, make_vehicle_make_filters_df(spark, ["A"]), str(tmp_path)
    )
    assert collect_tuples(outputs["headline"]) == [(0, 1, 0, 1, 0, 0, "N/A")]
    assert collect_tuples(outputs["explorer"].select("row_no", "cells")) == [(1, ["A"])]
    assert collect_tuples(outputs["map_density"]) == [(0, 4123, -9950, 1)]


def test_pivot_race_by_type_for_single_filter(spark):
    stops = make_warehouse_df(
        spark,
        [{"race": "B", "violation_type": "x"}, {"race": "A", "violation_type": "y"}],
    )
    matrix = tabs.race_by_type_matrix(
        tabs.RACE_BY_TYPE(stops, FilterSet((FilterState(),)))
    )
    assert (matrix.columns, collect_tuples(matrix)) == (
        ["filter_id", "race", "x", "y"],
        [(0, "A", 0, 1), (0, "B", 1, 0)],
    )


def test_export_overwrites_previous_output_and_always_writes_header(spark, tmp_path):
    stops = make_warehouse_df(
        spark, [{"make": "A", "description": ' say "é",\\\nbye '}, {"make": "B"}]
    ).coalesce(1)

    def export_and_read(make):
        state = FilterState(
            values={"make": [make]}, shown_columns=["description", "model"]
        )
        export_selection(stops, state, str(tmp_path))
        (part_file,) = tmp_path.glob("*.csv")
        with open(part_file, newline="", encoding="utf-8") as file:
            return list(csv.reader(file))

    assert export_and_read("A") == [["description", "model"], [' say "é",\\\nbye ', ""]]
    assert export_and_read("none") == [["description", "model"]]
