"""Plans that build the dashboard tables for every saved filter, either in a single job or individually."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stoplake.dashboard import facets, maps, tabs
from stoplake.dashboard.explorer import explorer_pages
from stoplake.dashboard.filters import (
    FILTER_LIST_FIELDS,
    FilterState,
    PerFilterTable,
    build_for_all_filters,
    matching_rows,
)
from stoplake.jobs.dashboard import export_filters, refresh_dashboard
from stoplake.operators.paging import PageRequest, page
from stoplake.sources.tables import filter_states, read_violations
from stoplake.workspace import scratch_path


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each filter's facet options and tabs, and return its six summary metrics."""
    output_dir = scratch_path(spark, "dashboard")
    return refresh_dashboard(
        read_violations(spark, data_dir), filter_states(spark, data_dir), output_dir
    )["headline"]


def export_filtered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each filter's rows to CSV, read them back, and return size statistics for each exported column."""
    return export_filters(
        read_violations(spark, data_dir),
        filter_states(spark, data_dir),
        scratch_path(spark, "downloads"),
    )


def filter_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that match all of each filter's predicates."""
    return _per_filter(spark, data_dir, matching_rows).select(
        "filter_id", "id", "date_of_stop"
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows within each filter's date range, ignoring its value lists."""
    return _filtered_rows(spark, data_dir, ["date_of_stop"])


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that match each filter's six value lists, ignoring its date range."""
    return _filtered_rows(spark, data_dir, list(FILTER_LIST_FIELDS))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates available for filtering."""
    return facets.get_date_bounds(read_violations(spark, data_dir))


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date bounds and cascading facet options for each filter."""
    return _per_filter(spark, data_dir, facets.options)


def facet_top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 make options and their counts for each filter."""
    return _per_filter(spark, data_dir, facets.top_makes)


def overview_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top violation types and descriptions for each filter."""
    return _per_filter(spark, data_dir, tabs.OVERVIEW)


def temporal_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each filter's rows by hour, time of day, weekday, month and date."""
    return _per_filter(spark, data_dir, tabs.TEMPORAL)


def demographics_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent races, gender distribution and accident rates by gender for each filter."""
    return _per_filter(spark, data_dir, tabs.DEMOGRAPHICS)


def race_violation_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each filter's most frequent races and types in long format, for ``tabs.race_by_type_matrix``."""
    return _per_filter(spark, data_dir, tabs.RACE_BY_TYPE)


def vehicles_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top makes, vehicle types and makes involved in accidents for each filter."""
    return _per_filter(spark, data_dir, tabs.VEHICLES)


def vehicle_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vehicle year histogram with 40 equal-width bins for each filter."""
    return _per_filter(spark, data_dir, tabs.VEHICLE_YEARS)


def severity_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate severity flags, accident contribution, alcohol cases by hour and outcomes by sub-agency per filter."""
    return _per_filter(spark, data_dir, tabs.SEVERITY)


def valid_geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latitude and longitude of every row with valid coordinates."""
    return maps.filter_valid_coordinates(read_violations(spark, data_dir)).select(
        "seq_id", "latitude", "longitude"
    )


def geo_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 15,000 points for each filter's map."""
    return _per_filter(spark, data_dir, maps.point_sample).drop("population")


def geo_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filter's map centre and the number of geotagged rows its sample was drawn from."""
    return _per_filter(
        spark,
        data_dir,
        lambda stops_df, filters: maps.compute_map_centers(
            maps.point_sample(stops_df, filters), filters
        ),
    )


def geo_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each filter's points per 0.01-degree grid cell."""
    return _per_filter(spark, data_dir, maps.density_grid)


def explorer_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filter's requested page of matching rows, with its selected columns."""
    return _per_filter(spark, data_dir, explorer_pages)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the explorer's default display columns for all rows."""
    stops_df = read_violations(spark, data_dir)
    return stops_df.select(*FilterState().columns_in(stops_df.columns))


def paginate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explorer's first page, with typed columns and total page and row counts."""
    stops_df = read_violations(spark, data_dir)
    return page(
        stops_df.select("id", *FilterState().columns_in(stops_df.columns)),
        "id",
        PageRequest(),
    )


def _per_filter(spark: SparkSession, data_dir: str, build: PerFilterTable) -> DataFrame:
    return build_for_all_filters(
        read_violations(spark, data_dir), filter_states(spark, data_dir), build
    )


def _filtered_rows(
    spark: SparkSession, data_dir: str, tested: Sequence[str]
) -> DataFrame:
    stops_df = read_violations(spark, data_dir).select("id", *tested)
    return build_for_all_filters(
        stops_df, filter_states(spark, data_dir), matching_rows
    )
