"""Plans for the exploratory report on the cleaned delivery: the full job and its individual tables."""

from pyspark.sql import DataFrame, SparkSession

from stoplake.cleaning.delivery import cast_to_cleaned_types
from stoplake.jobs.reports import combine_bar_charts, write_exploratory_report
from stoplake.reports import exploratory
from stoplake.sources import tables
from stoplake.workspace import scratch_path


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary and all 17 chart tables, and return the count-per-label tables combined."""
    source_path = tables.write_handoff_csv(spark, data_dir)
    return combine_bar_charts(
        write_exploratory_report(
            spark, source_path, scratch_path(spark, "exploratory-report")
        )
    )


def summary_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent violation type, make, race and gender, and the peak hour."""
    return summary_statistics(spark, data_dir).select(*exploratory.SUMMARY_MODES)


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the rates of five severe outcomes, the most frequent categories and the peak hour."""
    return exploratory.summary_statistics(_load_typed_delivery(spark, data_dir))


def summary_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each severe outcome with its percentage of all rows."""
    return exploratory.summary_rates(_load_typed_delivery(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six KPIs for the full delivery."""
    return exploratory.kpi_summary(_load_typed_delivery(spark, data_dir))


def top_violation_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent violation types."""
    return exploratory.top_violation_types(_load_typed_delivery(spark, data_dir))


def top_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent descriptions."""
    return exploratory.top_descriptions(_load_typed_delivery(spark, data_dir))


def top_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequently recorded races."""
    return exploratory.top_races(_load_typed_delivery(spark, data_dir))


def top_violation_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 6 most frequent violation types, each with its share of their combined total."""
    return exploratory.top_violation_type_share(_load_typed_delivery(spark, data_dir))


def top_vehicle_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent vehicle types, each with its share of their combined total."""
    return exploratory.top_vehicle_type_share(_load_typed_delivery(spark, data_dir))


def weekday_counts_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by day of week, including days with no rows."""
    return exploratory.weekday_counts_dense(_load_typed_delivery(spark, data_dir))


def month_counts_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by calendar month and add the month name."""
    return exploratory.month_counts_labelled(_load_typed_delivery(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by date."""
    return exploratory.daily_trend(_load_typed_delivery(spark, data_dir))


def severity_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each severity flag set."""
    return exploratory.severity_indicators(_load_typed_delivery(spark, data_dir))


def contributed_to_accident_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of violations that contributed to an accident."""
    return exploratory.contributed_to_accident_share(
        _load_typed_delivery(spark, data_dir)
    )


def _load_typed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_to_cleaned_types(tables.handoff_stops(spark, data_dir))
