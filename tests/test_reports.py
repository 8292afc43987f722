"""Tests for report semantics against hand-computed results, and for the standard and exploratory report jobs."""

import csv
from itertools import compress

from stoplake.cleaning.raw import clean
from stoplake.jobs import reports as report_jobs
from stoplake.reports import daily, exploratory, standard
from stoplake.sources import tables
from stoplake.sources.datasets import write_csv
from tests.support import collect_tuples, make_warehouse_df


def test_share_denominator_includes_nulls(spark):
    df = make_warehouse_df(spark, [{"race": race} for race in ("A", "A", "B", None)])
    assert collect_tuples(standard.race_share(df)) == [("A", 2, 50.0), ("B", 1, 25.0)]


def test_percentages_round_half_up(spark):
    df = make_warehouse_df(
        spark, [{"gender": "M", "accident": 1}] + [{"gender": "M"}] * 31
    )
    assert collect_tuples(standard.accident_rate_by_gender(df)) == [("M", 1, 32, 3.13)]


def test_mean_coordinates_round_half_away_from_zero(spark):
    coordinates = [("41.0000000", "-99.0000000"), ("41.0000010", "-99.0000010")]
    df = make_warehouse_df(
        spark,
        [
            {"accident": 1, "latitude": lat, "longitude": lon}
            for lat, lon in coordinates
        ],
    )
    assert collect_tuples(standard.high_risk_zones(df)) == [
        (None, 41.000001, -99.000001, 2, 2)
    ]


def test_missing_flag_is_null_in_reports_but_zero_in_kpis(spark):
    df = make_warehouse_df(spark, [{"sub_agency": "NORTH", "accident": 0}])
    assert collect_tuples(standard.severity_by_sub_agency(df)) == [
        ("NORTH", 1, 0, None, None, None)
    ]
    assert collect_tuples(exploratory.kpi_summary(df)) == [(1, 0, 0, 0, 0, "NORTH")]
    assert collect_tuples(exploratory.kpi_summary(df.select("id"))) == [
        (1, 0, 0, 0, 0, "N/A")
    ]


def test_top_n_breaks_ties_by_name_and_computes_shares_after_limit(spark):
    df = make_warehouse_df(spark, [{"violation_type": name} for name in "gfedcba"])
    assert collect_tuples(exploratory.top_violation_type_share(df)) == [
        (name, 1, 16.67) for name in "abcdef"
    ]


def test_histogram_bin_edges(spark):
    def collect_non_empty_bins(*years):
        bins_df = exploratory.vehicle_year_histogram(
            make_warehouse_df(spark, [{"vehicle_year": year} for year in years])
        )
        assert bins_df.count() == 40
        return collect_tuples(bins_df.filter("total > 0"))

    assert collect_non_empty_bins(1980, 2000, 2020, None) == [
        (0, 1980, 1981, 1),
        (20, 2000, 2001, 1),
        (39, 2019, 2020, 1),
    ]
    assert collect_non_empty_bins(2000, 2000) == [(20, 2000, 2000.025, 2)]


def test_matrix_ranks_each_dimension_over_all_rows(spark):
    pairs = [("A", "x"), ("B", "y"), ("B", "y"), ("D", "x")] + [
        ("A", None),
        ("C", None),
        ("C", None),
    ]
    df = make_warehouse_df(
        spark,
        [
            {"race": race, "violation_type": violation_type}
            for race, violation_type in pairs
        ],
    )
    matrix_df = exploratory.race_violation_matrix(df, n_races=3)
    assert matrix_df.columns == ["race", "x", "y"]
    assert collect_tuples(matrix_df) == [("A", 1, 0), ("B", 0, 2)]


def test_matrix_column_names_are_unique_for_colliding_labels(spark, tmp_path):
    labels = ["", "Citation", "a.b`c", "citation", "race"]
    df = make_warehouse_df(
        spark,
        [{"race": "A", "violation_type": label} for label in [*labels, "citation"]],
    )
    exploratory.race_violation_matrix(df).write.parquet(str(tmp_path / "matrix"))
    matrix_df = spark.read.parquet(str(tmp_path / "matrix"))
    assert matrix_df.columns == ["race", "_", "Citation", "a.b`c", "citation_", "race_"]
    assert collect_tuples(matrix_df) == [("A", 1, 1, 1, 2, 1)]


def test_report_job_writes_all_reports_in_order_from_cleaned_data(
    spark, tmp_path, small_dir
):
    clean(tables.raw_stops(spark, small_dir)).write.parquet(str(tmp_path / "cleaned"))
    stops_df = spark.read.parquet(str(tmp_path / "cleaned"))
    output_dir = tmp_path / "reports"
    reports_by_name = report_jobs.write_standard_reports(
        stops_df, str(output_dir), "csv"
    )

    assert len(reports_by_name) == 27 and {
        path.name for path in output_dir.iterdir()
    } == set(reports_by_name)
    part_files = sorted((output_dir / "count_by_weekday").glob("*.csv"))
    csv_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert [
        (row["day_of_week"], int(row["total"])) for row in csv_rows
    ] == collect_tuples(standard.count_by_weekday(stops_df))
    assert csv_rows[0]["day_of_week"] == "Monday"
    totals_df = spark.sql(
        "SELECT sum(total_violations), (SELECT count(*) FROM violations) FROM vw_daily_summary"
    )
    assert collect_tuples(totals_df) == [(stops_df.count(), stops_df.count())]


def test_fold_text_groups_spelling_variants_under_an_original_label(spark, tmp_path):
    rows = [
        {
            "make": "ŠKODA",
            "gender": "M",
            "sub_agency": "Nörd",
            "day_of_week": "friday",
            "location": "A",
        },
        {
            "make": "Škoda ",
            "gender": "m ",
            "sub_agency": "NORD",
            "day_of_week": "MONDAY",
            "accident": 1,
        },
        {"make": "SKODA", "search_outcome": "not applicable "},
        {"make": " skoda"},
    ]
    reports_by_name = report_jobs.write_standard_reports(
        make_warehouse_df(spark, rows), str(tmp_path), fold_text=True
    )
    assert {name: report_df.columns for name, report_df in reports_by_name.items()} == {
        report_fn.__name__: report_fn(make_warehouse_df(spark, [])).columns
        for report_fn in standard.REPORTS
    }
    assert collect_tuples(reports_by_name["top_makes"]) == [("SKODA", 3), (" skoda", 1)]
    assert collect_tuples(reports_by_name["top_accident_makes"]) == [("Škoda ", 1)]
    assert collect_tuples(reports_by_name["count_by_weekday"]) == [
        ("MONDAY", 1),
        ("friday", 1),
    ]
    assert collect_tuples(reports_by_name["accident_rate_by_gender"]) == [
        ("M", 1, 2, 50)
    ]
    assert reports_by_name["search_outcomes"].isEmpty()
    assert reports_by_name["recent_daily_summary"].first().agencies_active == 1
    assert spark.table(daily.DAILY_VIEW).first().agencies_active == 1


def test_daily_view_reflects_replaced_source_view(spark):
    daily.register_views(make_warehouse_df(spark, [{}]))
    make_warehouse_df(spark, [{}, {}]).createOrReplaceTempView(daily.TABLE_VIEW)
    assert spark.table(daily.DAILY_VIEW).first().total_violations == 2


def test_exploratory_report_has_a_summary_and_seventeen_charts(
    spark, tmp_path, small_dir
):
    write_csv(tables.handoff_stops(spark, small_dir), str(tmp_path / "delivery"))
    report = report_jobs.write_exploratory_report(
        spark, str(tmp_path / "delivery"), str(tmp_path / "report")
    )
    assert len(list((tmp_path / "report").iterdir())) == len(report) == 18
    assert report["vehicle_year"].count() == 40
    assert (
        0 < report["race_by_violation_type"].count() <= 6
        and len(report["race_by_violation_type"].columns) <= 7
    )


def test_exploratory_report_skips_missing_columns(spark, tmp_path):
    (tmp_path / "delivery.csv").write_text("race,fatal\nA,True\nA,False\n")
    report = report_jobs.write_exploratory_report(
        spark, str(tmp_path / "delivery.csv"), str(tmp_path / "report")
    )
    assert set(report) == {"summary", "race", "severity"}
    summary = report["summary"].first().asDict()
    assert summary == {
        "total_records": 2,
        "fatalities": 1,
        "fatalities_pct": 50,
        "top_race": "A",
    }
    assert set(collect_tuples(report_jobs.combine_bar_charts(report))) == {
        ("race", "A", 2),
        ("severity", "fatal", 1),
    }
