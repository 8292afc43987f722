"""Every plan with an exact result returns what its SQL statement does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stoplake.plans import (
    analysis,
    analysis_sql,
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    exploratory,
    exploratory_sql,
    exports,
    exports_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support import assert_equals_sql, connect_duckdb

SQL_BY_PLAN = {
    exports.clean_stop_files: exports_sql.CLEAN_FILE_RECORDS,
    exports.read_raw_csv: exports_sql.RAW_RECORDS,
    exports.normalize_column_names: exports_sql.HEADER_FIELDS,
    cleaning.clean_stops: cleaning_sql.CLEAN_STOPS,
    cleaning.write_clean_csv: loading_sql.HANDOFF_STOPS,
    cleaning.drop_duplicate_rows: cleaning_sql.DISTINCT_RAW_ROWS,
    cleaning.null_profile: cleaning_sql.NULL_PROFILE,
    cleaning.cleaning_audit: cleaning_sql.CLEANING_AUDIT,
    cleaning.cleaning_loss_profile: cleaning_sql.CLEANING_LOSSES,
    cleaning.parse_stop_datetime: cleaning_sql.DATES_AND_TIMES,
    cleaning.standardize_flags: cleaning_sql.STANDARD_FLAGS,
    cleaning.clean_numeric_fields: cleaning_sql.NUMERIC_FIELDS,
    cleaning.clean_driver_fields: cleaning_sql.PERSON_FIELDS,
    cleaning.normalize_text_fields: cleaning_sql.TEXT_FIELDS,
    cleaning.canonicalize_make: cleaning_sql.FULL_MAKES,
    cleaning.canonicalize_color: cleaning_sql.FULL_COLORS,
    cleaning.parse_stop_date: cleaning_sql.DATES,
    cleaning.derive_calendar: cleaning_sql.CALENDAR_FEATURES,
    cleaning.parse_stop_time: cleaning_sql.TIMES,
    cleaning.derive_stop_hour: cleaning_sql.HOURS,
    cleaning.derive_time_of_day: cleaning_sql.TIMES_OF_DAY,
    cleaning.clean_coordinates: cleaning_sql.COORDINATES,
    cleaning.drop_geolocation: cleaning_sql.PLACE_FIELDS,
    cleaning.clean_vehicle_year: cleaning_sql.VEHICLE_YEARS,
    cleaning.narrow_types: cleaning_sql.SMALL_INTEGERS,
    cleaning.normalize_upper: cleaning_sql.UPPER_CASE_FIELDS,
    cleaning.normalize_title: cleaning_sql.TITLE_CASE_FIELDS,
    cleaning.strip_text: cleaning_sql.STRIPPED_FIELDS,
    cleaning.fill_not_applicable: cleaning_sql.SEARCH_FIELDS,
    cleaning.clean_state_codes: cleaning_sql.STATE_CODES,
    cleaning.clean_race: cleaning_sql.RACES,
    cleaning.clean_gender: cleaning_sql.GENDERS,
    loading.load_database: loading_sql.DATABASE_RECONCILIATION,
    loading.raw_to_daily_summary: loading_sql.DAILY_SUMMARY_OF_EXPORT,
    loading.read_clean_csv: loading_sql.TYPED_DELIVERY,
    loading.conform_schema: loading_sql.CONFORMED_DELIVERY,
    loading.encode_for_warehouse: loading_sql.ENCODED_DELIVERY,
    loading.assign_row_id: loading_sql.NUMBERED_DELIVERY,
    loading.oversize_value_quarantine: loading_sql.OVERSIZE_VALUES,
    loading.save_table: loading_sql.WAREHOUSE_ROWS,
    loading.verify_load: loading_sql.LOAD_COUNTS,
    loading.reconcile_delivery: loading_sql.DELIVERED_STOP_CHANGES,
    loading.drop_reloaded_rows: loading_sql.RELOADED_ROWS,
    loading.refresh_daily_summary: loading_sql.REFRESHED_DAILY_SUMMARY,
    quality.delivery_drift: quality_sql.DELIVERY_DRIFT,
    quality.warehouse_integrity: quality_sql.INTEGRITY_FINDINGS,
    quality.conflicting_stops: quality_sql.CONFLICTING_STOPS,
    quality.thin_days: quality_sql.LOW_VOLUME_DAYS,
    loading.publish_delivery: loading_sql.PUBLISHED_DAYS,
    loading.reclean_warehouse: loading_sql.RECLEANED_VALUES,
    loading.compact_warehouse: loading_sql.MONTH_EXTENTS,
    loading.database_daily_summary: loading_sql.DATABASE_DAILY_SUMMARY,
    reports.collated_report_set: reports_sql.COLLATED_COUNT_REPORTS,
    reports.sql_report_set: reports_sql.COUNT_REPORTS,
    reports.daily_summary: reports_sql.DAILY_SUMMARY,
    reports.recent_daily_summary: reports_sql.RECENT_DAILY_SUMMARY,
    reports.race_gender_share: reports_sql.RACE_GENDER_SHARE,
    reports.total_violations: reports_sql.TOTAL_VIOLATIONS,
    reports.severity_totals: reports_sql.SEVERITY_TOTALS,
    reports.violation_type_share: reports_sql.VIOLATION_TYPE_SHARE,
    reports.top_sub_agencies: reports_sql.TOP_SUB_AGENCIES,
    reports.top_locations: reports_sql.TOP_LOCATIONS,
    reports.top_accident_locations: reports_sql.TOP_ACCIDENT_LOCATIONS,
    reports.count_by_hour: reports_sql.COUNT_BY_HOUR,
    reports.count_by_weekday: reports_sql.COUNT_BY_WEEKDAY,
    reports.count_by_month: reports_sql.COUNT_BY_MONTH,
    reports.count_by_time_of_day: reports_sql.COUNT_BY_TIME_OF_DAY,
    reports.monthly_trend: reports_sql.MONTHLY_TREND,
    reports.race_share: reports_sql.RACE_SHARE,
    reports.gender_share: reports_sql.GENDER_SHARE,
    reports.race_by_violation_type: reports_sql.RACE_BY_VIOLATION_TYPE,
    reports.accident_rate_by_gender: reports_sql.ACCIDENT_RATE_BY_GENDER,
    reports.top_makes: reports_sql.TOP_MAKES,
    reports.vehicle_type_counts: reports_sql.VEHICLE_TYPE_COUNTS,
    reports.top_accident_makes: reports_sql.TOP_ACCIDENT_MAKES,
    reports.vehicle_year_counts: reports_sql.VEHICLE_YEAR_COUNTS,
    reports.severity_by_sub_agency: reports_sql.SEVERITY_BY_SUB_AGENCY,
    reports.recent_fatal_incidents: reports_sql.RECENT_FATAL_INCIDENTS,
    reports.alcohol_by_hour: reports_sql.ALCOHOL_BY_HOUR,
    reports.search_conducted_counts: reports_sql.SEARCH_CONDUCTED_COUNTS,
    reports.search_outcomes: reports_sql.SEARCH_OUTCOMES,
    reports.top_arrest_types: reports_sql.TOP_ARREST_TYPES,
    reports.high_risk_zones: reports_sql.HIGH_RISK_ZONES,
    exploratory.eda_report: exploratory_sql.BAR_CHARTS,
    exploratory.summary_statistics: exploratory_sql.SUMMARY_STATISTICS,
    exploratory.summary_modes: exploratory_sql.SUMMARY_MODES,
    exploratory.summary_rates: exploratory_sql.SUMMARY_RATES,
    exploratory.top_violation_types: exploratory_sql.TOP_VIOLATION_TYPES,
    exploratory.top_descriptions: exploratory_sql.TOP_DESCRIPTIONS,
    exploratory.top_races: exploratory_sql.TOP_RACES,
    exploratory.top_violation_type_share: exploratory_sql.TOP_VIOLATION_TYPE_SHARE,
    exploratory.top_vehicle_type_share: exploratory_sql.TOP_VEHICLE_TYPE_SHARE,
    exploratory.daily_trend: exploratory_sql.DAILY_TREND,
    exploratory.severity_indicators: exploratory_sql.SEVERITY_INDICATORS,
    exploratory.kpi_summary: exploratory_sql.HEADLINE_FIGURES,
    exploratory.weekday_counts_dense: exploratory_sql.WEEKDAY_COUNTS,
    exploratory.month_counts_labelled: exploratory_sql.MONTH_COUNTS,
    exploratory.contributed_to_accident_share: exploratory_sql.CONTRIBUTED_SHARE,
    dashboard.dashboard_refresh: dashboard_sql.SUMMARY_METRICS,
    dashboard.export_filtered_csv: dashboard_sql.EXPORTED_COLUMNS,
    dashboard.filter_combined: dashboard_sql.MATCHING_ROWS,
    dashboard.filter_date_range: dashboard_sql.ROWS_IN_DATE_RANGE,
    dashboard.filter_values: dashboard_sql.ROWS_IN_VALUE_LISTS,
    dashboard.date_bounds: dashboard_sql.DATE_BOUNDS,
    dashboard.facet_options: dashboard_sql.FACET_OPTIONS,
    dashboard.facet_top_makes: dashboard_sql.MAKE_OPTIONS,
    dashboard.overview_tab: dashboard_sql.OVERVIEW_TAB,
    dashboard.temporal_tab: dashboard_sql.TEMPORAL_TAB,
    dashboard.demographics_tab: dashboard_sql.DEMOGRAPHICS_TAB,
    dashboard.race_violation_pivot: dashboard_sql.RACE_BY_TYPE_CELLS,
    dashboard.vehicles_tab: dashboard_sql.VEHICLES_TAB,
    dashboard.vehicle_year_histogram: dashboard_sql.VEHICLE_YEAR_BINS,
    dashboard.severity_tab: dashboard_sql.SEVERITY_TAB,
    dashboard.valid_geo_points: dashboard_sql.GEOTAGGED_ROWS,
    dashboard.geo_density_grid: dashboard_sql.DENSITY_GRID,
    dashboard.explorer_page: dashboard_sql.EXPLORER_PAGES,
    dashboard.select_columns: dashboard_sql.DEFAULT_COLUMNS,
    dashboard.paginate: dashboard_sql.FIRST_PAGE,
    analysis.heat_map_tiles: analysis_sql.HEAT_MAP_CELLS,
    analysis.accident_clusters: analysis_sql.ACCIDENT_CLUSTERS,
    analysis.risk_zone_surroundings: analysis_sql.RISK_ZONE_SURROUNDINGS,
    analysis.fill_missing_coordinates: analysis_sql.FILLED_COORDINATES,
    analysis.location_accident_risk: analysis_sql.LOCATION_ACCIDENT_RISK,
    analysis.intersection_counts: analysis_sql.JUNCTION_COUNTS,
    analysis.persistent_hotspots: analysis_sql.PERSISTENT_HOTSPOTS,
    analysis.daily_trend_spikes: analysis_sql.DAILY_SPIKES,
    analysis.monthly_year_over_year: analysis_sql.YEAR_OVER_YEAR,
    analysis.peak_hour_windows: analysis_sql.PEAK_HOUR_WINDOWS,
    analysis.enforcement_around_fatalities: analysis_sql.ENFORCEMENT_AROUND_FATALITIES,
    analysis.stop_rollup: analysis_sql.STOPS,
    analysis.search_rates_by_race: analysis_sql.SEARCH_RATES,
    analysis.co_charged_pairs: analysis_sql.CO_CHARGED_PAIRS,
    analysis.frequent_charge_sets: analysis_sql.FREQUENT_CHARGE_SETS,
    analysis.violation_type_association: analysis_sql.TYPE_ASSOCIATION,
    analysis.filter_cube: analysis_sql.FILTER_CUBE,
    analysis.folded_label_counts: analysis_sql.FOLDED_LABEL_COUNTS,
    analysis.make_alias_candidates: analysis_sql.MAKE_ALIAS_CANDIDATES,
    analysis.make_spelling_groups: analysis_sql.MAKE_SPELLING_GROUPS,
    streams.stream_clean_ingest: cleaning_sql.CLEAN_STOPS,
    streams.stream_daily_summary: reports_sql.DAILY_SUMMARY,
    streams.stream_filter_kpis: dashboard_sql.SUMMARY_METRICS,
    streams.stream_activity_windows: streams_sql.ACTIVITY_WINDOWS,
    streams.stream_patrol_sessions: streams_sql.PATROL_SESSIONS,
}

UNORDERED_REPORTS = (
    reports.sql_report_set,
    reports.collated_report_set,
    reports.accident_rate_by_gender,
    reports.search_conducted_counts,
)

# Plans that must return rows even when there are none to count.
PADDED_PLANS = (
    cleaning.null_profile,
    cleaning.cleaning_audit,
    cleaning.cleaning_loss_profile,
    reports.severity_totals,
    exploratory.summary_statistics,
    exploratory.kpi_summary,
    exploratory.weekday_counts_dense,
    exploratory.severity_indicators,
    analysis.violation_type_association,
)


@pytest.fixture(scope="module", params=["awkward_dir", "small_dir"])
def comparisons(request, spark):
    """The comparisons of all selected plans, running side by side; one at a time they would leave most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected = [
        item.callspec.params["plan"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(plan):
        ordered = plan.__module__ == reports.__name__ and plan not in UNORDERED_REPORTS
        assert_equals_sql(
            plan(spark, data_dir), connect_duckdb(data_dir), SQL_BY_PLAN[plan], ordered
        )

    with ThreadPoolExecutor(6) as pool:
        yield {plan: pool.submit(compare, plan) for plan in dict.fromkeys(selected)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_its_statement(comparisons, plan):
    comparisons[plan].result()


@pytest.mark.parametrize("plan", PADDED_PLANS)
def test_fixed_rows_survive_empty_tables(spark, empty_dir, plan):
    result = plan(spark, empty_dir)
    assert not result.isEmpty()
    assert_equals_sql(result, connect_duckdb(empty_dir), SQL_BY_PLAN[plan])


@pytest.mark.parametrize(
    "wrong",
    [
        "SELECT 2 AS n",
        "SELECT 1::BIGINT AS n",
        "SELECT 1 AS m",
        "SELECT unnest([1, 1]) AS n",
    ],
)
def test_comparison_notices_wrong_values_types_names_and_counts(
    spark, empty_dir, wrong
):
    with pytest.raises(AssertionError):
        assert_equals_sql(spark.sql("SELECT 1 AS n"), connect_duckdb(empty_dir), wrong)
