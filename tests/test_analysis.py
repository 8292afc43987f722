"""Tests for approximate and heuristic analyses, validated against error bounds or expected properties."""

from bisect import bisect_left, bisect_right
from functools import partial

import pytest

from stoplake.analysis import charges, places, sketches, spellings, themes, trends
from stoplake.operators.frames import local_frame
from stoplake.plans import analysis, analysis_sql
from stoplake.plans.shared_sql import HAS_VALID_COORDINATES
from stoplake.sources import tables
from tests.support import (
    assert_equals_sql,
    connect_duckdb,
    collect_sorted_tuples,
    collect_tuples,
    make_warehouse_df,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT ['agency_year', 'agency', NULL, 'all'][grouping(sub_agency, year_of_stop) + 1], sub_agency, year_of_stop,
               count(*), count(DISTINCT seq_id), count(DISTINCT location)
        FROM violations GROUP BY ROLLUP (sub_agency, year_of_stop)""")
    expected = {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2)
        for row in exact_counts.fetchall()
    }
    assert {
        row[:4]: row[4:]
        for row in collect_tuples(analysis.approx_distinct_activity(spark, data_dir))
    } == expected


def test_age_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact_ages = connect_duckdb(data_dir).sql(
        """
        SELECT make, list_sort(list(year(date_of_stop) - vehicle_year + (dayofyear(date_of_stop) - 1) / 366))
        FROM violations WHERE make IS NOT NULL AND vehicle_year IS NOT NULL AND date_of_stop IS NOT NULL GROUP BY 1"""
    )
    ages_by_make = dict(exact_ages.fetchall())
    for make, total, *estimates in collect_tuples(
        analysis.approx_vehicle_age_quantiles(spark, data_dir)
    ):
        ages = ages_by_make.pop(make)
        assert (
            total == len(ages)
            and estimates == sorted(estimates)
            and set(estimates) <= set(ages)
        )
        for quantile, estimate in zip(
            sketches.AGE_QUANTILES.values(), estimates, strict=True
        ):
            assert bisect_left(ages, estimate) / total <= quantile + 0.01
            assert bisect_right(ages, estimate) / total >= quantile - 0.01
    assert not ages_by_make


def test_frequent_labels_are_exactly_those_meeting_threshold(spark, data_dir):
    expected_sql = """
        SELECT column_name, label, count(*) AS estimate
        FROM (UNPIVOT (SELECT location, description FROM violations) ON COLUMNS(*) INTO NAME column_name VALUE label)
        GROUP BY 1, 2 QUALIFY estimate * 500 >= sum(count(*)) OVER (PARTITION BY column_name)"""
    assert_equals_sql(
        analysis.approx_frequent_labels(spark, data_dir),
        connect_duckdb(data_dir),
        expected_sql,
    )


def test_finds_frequent_labels_in_mostly_null_column(spark):
    label_expr = "CASE WHEN id % 5000 = 0 THEN 'often' WHEN id % 10 = 0 THEN string(id) END AS location"
    assert collect_tuples(
        sketches.find_frequent_labels(
            spark.range(0, 100_000, 1, 3).selectExpr(label_expr), ["location"]
        )
    ) == [("location", "often", 20)]


def test_geometric_median_distance_is_no_worse_than_centroid_or_coordinate_medians(
    spark, data_dir
):
    connection = connect_duckdb(data_dir)
    connection.register(
        "found", analysis.location_geometric_median(spark, data_dir).toArrow()
    )

    def mean_distance_sql(latitude, longitude):
        return f"avg(sqrt((x - {latitude}) ** 2 + (y - {longitude}) ** 2))"

    checks = connection.sql(f"""
        SELECT any_value(points) = count(*)
               AND abs(any_value(mean_distance) - {mean_distance_sql("latitude", "longitude")}) < 1e-9
               AND any_value(mean_distance)
                   <= 1.001 * least({mean_distance_sql("x_mean", "y_mean")}, {mean_distance_sql("x_mid", "y_mid")})
        FROM (SELECT *, avg(x) OVER w AS x_mean, avg(y) OVER w AS y_mean,
                     median(x) OVER w AS x_mid, median(y) OVER w AS y_mid
              FROM (SELECT location, latitude::DOUBLE AS x, longitude::DOUBLE AS y FROM violations WHERE {HAS_VALID_COORDINATES})
              WHERE location IS NOT NULL WINDOW w AS (PARTITION BY location))
        FULL JOIN found USING (location) GROUP BY location""")
    assert set(checks.fetchall()) == {(True,)}


def test_spike_must_strictly_exceed_three_standard_deviations(spark):
    def detect_last_day_spike(last_day_count):
        daily_counts = [1, 3] * 14 + [last_day_count]
        days = [
            f"2024-01-{day:02}"
            for day, count in enumerate(daily_counts, start=1)
            for _ in range(count)
        ]
        df = make_warehouse_df(
            spark, [{"sub_agency": "A", "date_of_stop": day} for day in days]
        )
        return collect_tuples(
            trends.detect_daily_spikes(df)
            .filter("baseline IS NOT NULL")
            .select("spike")
        )

    assert (detect_last_day_spike(5), detect_last_day_spike(6)) == (
        [(False,)],
        [(True,)],
    )


def test_charge_sets_at_min_support_are_frequent(spark):
    baskets = ["abc"] * 5 + ["ad"] * 4 + ["e"] * 40
    df = make_warehouse_df(
        spark,
        [
            {"seq_id": n, "charge": c}
            for n, basket in enumerate(baskets)
            for c in basket * 2
        ],
    )
    actual = {
        "".join(items): stop_count
        for items, _, stop_count, _ in collect_tuples(
            charges.find_frequent_charge_sets(df)
        )
    }
    assert actual == {
        "a": 9,
        "e": 40,
        **dict.fromkeys(["b", "c", "ab", "ac", "bc", "abc"], 5),
    }


def test_resolves_locations_by_text_similarity_and_proximity(spark):
    # Synthetic locations, some with deliberate typos: (text, row count, latitude, expected place).
    canonical = "Elm St / Oak Ave"
    distant_lat = "41.5"
    cases = [
        (canonical, 5, "41.00099", canonical),
        ("OAK AVENUE @ ÉLM STREET", 2, None, canonical),
        ("Oak Ave. at Elm St", 1, distant_lat, canonical),
        ("Elmm St / Oak Ave", 1, "41.00101", canonical),
        ("Oak Ave, by the depot", 1, "41.0012", canonical),
        ("Elk St / Oak Ave", 1, distant_lat, "Elk St / Oak Ave"),
        ("Ash Rd / Fir Ln", 1, "41.00099", "Ash Rd / Fir Ln"),
        ("100 Yew Rd", 1, "41.00099", "100 Yew Rd"),
        ("200 Yew Rd", 1, "41.00099", "200 Yew Rd"),
        ("Fir Ln", 1, distant_lat, "Fir Ln"),
        ("?", 1, None, "?"),
        ("!", 1, None, "!"),
    ]
    rows = [
        {"location": text, "latitude": lat, "longitude": "-99"}
        for text, count, lat, _ in cases
        for _ in range(count)
    ]
    resolved_df = places.resolve_locations(make_warehouse_df(spark, [*rows, {}]))
    assert dict(collect_tuples(resolved_df.select("location", "place"))) == {
        text: place for text, _, _, place in cases
    }
    assert set(
        collect_tuples(
            resolved_df.filter(f"place = '{canonical}'").select(
                "place_spellings", "place_total"
            )
        )
    ) == {(5, 10)}


def test_every_location_is_resolved_once(spark, awkward_dir):
    resolved_df = analysis.resolve_location_spellings(spark, awkward_dir).select(
        "location", "total"
    )
    expected_sql = "SELECT location, count(*) AS total FROM violations WHERE location IS NOT NULL GROUP BY 1"
    assert_equals_sql(resolved_df, connect_duckdb(awkward_dir), expected_sql)


def test_description_variants_share_a_theme(spark):
    # Synthetic offences with deliberate abbreviations, truncation and typos.
    red_light = "Entered Junction On Red"
    rear_lamp = "Rear Lamp Dark"
    long_description = f"{red_light}\nSaid he was late. " * 90
    variants = [
        "ENTRD JNCTN ON RED",
        "Entered Junction O",
        "Entered Jucntion On Red",
        long_description,
    ]
    texts = (
        [red_light] * 2500
        + variants
        + [rear_lamp] * 9
        + [f"{rear_lamp} Near Crossing"] * 3
        + ["Goat On Roof", "42", None]
    )
    ranking_df = themes.rank_themes(
        make_warehouse_df(spark, [{"description": text} for text in texts])
    )
    assert collect_tuples(ranking_df.drop("pct")) == [
        (red_light, 2504, 2500, 5),
        (rear_lamp, 12, 9, 2),
        ("42", 1, 1, 1),
        ("Goat On Roof", 1, 1, 1),
    ]


@pytest.mark.parametrize(("other_rows", "tried_first"), [(1_000, 100), (100_000, 1)])
def test_rare_offence_variants_share_a_theme_regardless_of_table_size(
    spark, other_rows, tried_first
):
    # A synthetic offence with deliberately truncated and extended variants.
    rare_variants = [
        "Livestock Loose On Trailer",
        "Livestock Loose On Trai",
        "Livestock Loose On Trailer At Night",
    ]
    common_df = spark.range(other_rows).selectExpr("'Rear Lamp Dark' AS description")
    themes_df = themes.assign_description_themes(
        common_df.union(local_frame(spark, zip(rare_variants), "description string")),
        tried_first,
    )
    assert sorted(
        collect_tuples(themes_df.groupBy("theme").sum("total").drop("theme"))
    ) == [(3,), (other_rows,)]


def test_make_clusters_match_sql_with_distributed_connected_components(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(
        spellings,
        "with_components",
        partial(spellings.with_components, task_edge_limit=0),
    )
    clusters_df = analysis.make_spelling_groups(spark, small_dir)
    assert_equals_sql(
        clusters_df, connect_duckdb(small_dir), analysis_sql.MAKE_SPELLING_GROUPS
    )


def test_themes_align_with_held_out_charge_sections(spark, sample_dir):
    connection = connect_duckdb(sample_dir)
    connection.register(
        "themes",
        themes.assign_description_themes(
            tables.read_violations(spark, sample_dir)
        ).toArrow(),
    )
    connection.execute(
        r"""
        CREATE VIEW cells AS SELECT theme, regexp_extract(charge, '^\d+-\d+') AS section, count(*) AS n
        FROM violations JOIN themes USING (description) WHERE charge IS NOT NULL GROUP BY ALL"""
    )
    for group_column in ("theme", "section"):
        purity_sql = f"SELECT sum(most) / sum(every) FROM (SELECT max(n) AS most, sum(n) AS every FROM cells GROUP BY {group_column})"
        assert connection.sql(purity_sql).fetchall()[0][0] > 0.95


def test_theme_totals_match_non_null_description_count(spark, awkward_dir):
    total_df = analysis.description_themes(spark, awkward_dir).selectExpr("sum(total)")
    assert (
        collect_sorted_tuples(total_df)
        == connect_duckdb(awkward_dir)
        .sql("SELECT count(description) FROM violations")
        .fetchall()
    )
