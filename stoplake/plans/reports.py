"""Plans for the standard warehouse reports: the full job and the individual reports."""

from pyspark.sql import DataFrame, SparkSession

from stoplake.functions.folding import normalize_for_collation
from stoplake.jobs.reports import combine_count_reports, write_standard_reports
from stoplake.operators.counting import count_by, ranking_order, with_share
from stoplake.operators.frames import filter_not_null
from stoplake.reports import daily, standard
from stoplake.sources.tables import read_violations
from stoplake.workspace import scratch_path


def sql_report_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and write all 27 reports, and return the 16 simple count reports in one DataFrame."""
    return combine_count_reports(
        write_standard_reports(
            read_violations(spark, data_dir), scratch_path(spark, "reports")
        )
    )


def collated_report_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same reports as ``sql_report_set``, ignoring case, accents and trailing spaces when comparing strings."""
    reports = write_standard_reports(
        read_violations(spark, data_dir), scratch_path(spark, "reports"), fold_text=True
    )
    return combine_count_reports(reports).select(
        "report", normalize_for_collation("label").alias("folded"), "label", "total"
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``vw_daily_summary``: counts of rows, severe outcomes and active sub-agencies by date."""
    return daily.register_views(read_violations(spark, data_dir))


def recent_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary for the 30 most recent dates."""
    return daily.get_latest_days(daily_summary(spark, data_dir))


def race_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each race's and each gender's share of all rows in a single scan."""
    unpivoted_df = read_violations(spark, data_dir).unpivot(
        [], ["race", "gender"], "dimension", "label"
    )
    shares_df = with_share(
        count_by(unpivoted_df, "dimension", "label", keep_nulls=True), ["dimension"]
    )
    return filter_not_null(shares_df, "label").orderBy(
        "dimension", *ranking_order("total", "label")
    )


def total_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count."""
    return standard.total_violations(read_violations(spark, data_dir))


def severity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count and the count for each severe outcome."""
    return standard.severity_totals(read_violations(spark, data_dir))


def violation_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each violation type's share of all rows."""
    return standard.violation_type_share(read_violations(spark, data_dir))


def top_sub_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sub-agencies by row count."""
    return standard.top_sub_agencies(read_violations(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 locations by row count."""
    return standard.top_locations(read_violations(spark, data_dir))


def top_accident_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 locations by accident count."""
    return standard.top_accident_locations(read_violations(spark, data_dir))


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by hour of day."""
    return standard.count_by_hour(read_violations(spark, data_dir))


def count_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by day of week."""
    return standard.count_by_weekday(read_violations(spark, data_dir))


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by month number."""
    return standard.count_by_month(read_violations(spark, data_dir))


def count_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by time-of-day bucket."""
    return standard.count_by_time_of_day(read_violations(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by year and month."""
    return standard.monthly_trend(read_violations(spark, data_dir))


def race_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each race's share of all rows."""
    return standard.race_share(read_violations(spark, data_dir))


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gender's share of all rows."""
    return standard.gender_share(read_violations(spark, data_dir))


def race_by_violation_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by race and violation type."""
    return standard.race_by_violation_type(read_violations(spark, data_dir))


def accident_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of rows with an accident, for men and for women."""
    return standard.accident_rate_by_gender(read_violations(spark, data_dir))


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent vehicle makes."""
    return standard.top_makes(read_violations(spark, data_dir))


def vehicle_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by vehicle type."""
    return standard.vehicle_type_counts(read_violations(spark, data_dir))


def top_accident_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 vehicle makes by accident count."""
    return standard.top_accident_makes(read_violations(spark, data_dir))


def vehicle_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by year of manufacture."""
    return standard.vehicle_year_counts(read_violations(spark, data_dir))


def severity_by_sub_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 sub-agencies by accident count, with their fatality, injury and alcohol-related counts."""
    return standard.severity_by_sub_agency(read_violations(spark, data_dir))


def recent_fatal_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent rows flagged as fatal."""
    return standard.recent_fatal_incidents(read_violations(spark, data_dir))


def alcohol_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alcohol-related violations by hour of day."""
    return standard.alcohol_by_hour(read_violations(spark, data_dir))


def search_conducted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by whether a search was conducted."""
    return standard.search_conducted_counts(read_violations(spark, data_dir))


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches by outcome."""
    return standard.search_outcomes(read_violations(spark, data_dir))


def top_arrest_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent arrest types."""
    return standard.top_arrest_types(read_violations(spark, data_dir))


def high_risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 locations by geotagged accident count, with their mean coordinates."""
    return standard.high_risk_zones(read_violations(spark, data_dir))
