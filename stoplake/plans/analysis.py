"""Analytical queries over the warehouse violations table."""

from pyspark.sql import DataFrame, SparkSession

from stoplake.analysis import (
    association,
    charges,
    places,
    sketches,
    spellings,
    stops,
    themes,
    trends,
    zones,
)
from stoplake.sources.datasets import overwrite_dataset, overwrite_partitioned
from stoplake.sources.tables import read_violations
from stoplake.workspace import scratch_path


def heat_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write heat map tiles for web map zoom levels 10 to 13, partitioned so each level can be read separately."""
    cells = zones.build_heat_map_tiles(read_violations(spark, data_dir))
    return overwrite_partitioned(
        cells, scratch_path(spark, "heat-map"), "zoom", sort_by=("tile_x", "tile_y")
    )


def accident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent grid cells with elevated accident counts."""
    return zones.find_accident_clusters(read_violations(spark, data_dir))


def risk_zone_surroundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations and accidents within 500 metres of each of the top 20 accident locations."""
    return zones.summarize_risk_zones(read_violations(spark, data_dir))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates from the typical position of each row's location."""
    return zones.fill_missing_coordinates(read_violations(spark, data_dir))


def location_geometric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's geometric median, which is robust to coordinate outliers."""
    return zones.compute_location_medians(read_violations(spark, data_dir))


def location_accident_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-agency's top 20 locations by accident rate, accounting for random variation."""
    return zones.rank_locations_by_accident_risk(read_violations(spark, data_dir))


def intersection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations and accidents per intersection, regardless of how its two road names are written."""
    return places.count_by_intersection(read_violations(spark, data_dir))


def resolve_location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each location string to a canonical location using text similarity and coordinates."""
    return places.resolve_locations(read_violations(spark, data_dir))


def persistent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that consistently rank among the 15 busiest each month."""
    return trends.find_persistent_hotspots(read_violations(spark, data_dir))


def daily_trend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sub-agency's daily time series with a moving average, and flag spikes."""
    return trends.detect_daily_spikes(read_violations(spark, data_dir))


def monthly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly counts year over year by sub-agency and violation type."""
    return trends.compute_year_over_year(read_violations(spark, data_dir))


def peak_hour_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's busiest three-hour window."""
    return trends.find_peak_hour_windows(read_violations(spark, data_dir))


def enforcement_around_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations at the same location in the 30 days before and after each fatal incident."""
    return trends.count_enforcement_around_fatalities(read_violations(spark, data_dir))


def stop_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charge-level rows to one record per stop."""
    return stops.aggregate_stops(read_violations(spark, data_dir))


def search_rates_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search and arrest rates by race within each sub-agency."""
    return stops.compute_search_rates_by_race(read_violations(spark, data_dir))


def co_charged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of charges that co-occur in a stop, with their lift."""
    return charges.find_charge_pairs(read_violations(spark, data_dir))


def frequent_charge_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of charges issued in the same stop."""
    return charges.find_frequent_charge_sets(read_violations(spark, data_dir))


def violation_type_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of violation type with demographics, vehicle, district and time of day."""
    return association.compute_violation_type_association(
        read_violations(spark, data_dir)
    )


def filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize summary counts for every combination of the dashboard's six value filters."""
    return overwrite_dataset(
        association.build_filter_cube(read_violations(spark, data_dir)),
        scratch_path(spark, "filter-cube"),
    )


def folded_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle types, search outcomes and arrest types, ignoring case, accents and trailing spaces."""
    return spellings.count_normalized_labels(read_violations(spark, data_dir))


def make_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare spellings that closely match a common vehicle make."""
    return spellings.find_make_alias_candidates(read_violations(spark, data_dir))


def make_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicle make spellings that are transitively linked by typos."""
    return spellings.cluster_make_spellings(read_violations(spark, data_dir))


def description_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per offence theme, so that variants of a description are ranked together."""
    return themes.rank_themes(read_violations(spark, data_dir))


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stops and locations at three rollup levels from stored sketches per sub-agency and year."""
    sketches_df = overwrite_dataset(
        sketches.build_activity_sketches(read_violations(spark, data_dir)),
        scratch_path(spark, "activity-sketches"),
    )
    return sketches.estimate_distinct_activity(sketches_df)


def approx_vehicle_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of vehicle age for each make."""
    return sketches.estimate_vehicle_age_quantiles(read_violations(spark, data_dir))


def approx_frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent locations and descriptions (heavy hitters) without counting rare values."""
    return sketches.find_frequent_labels(read_violations(spark, data_dir))
