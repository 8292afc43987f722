"""Data quality checks for the warehouse rows and the delivery."""

from pyspark.sql import DataFrame, SparkSession

from stoplake.analysis import quality
from stoplake.cleaning.delivery import cast_to_cleaned_types
from stoplake.sources.tables import handoff_stops, read_violations


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the delivery and the warehouse, per categorical column."""
    return quality.compute_delivery_drift(
        cast_to_cleaned_types(handoff_stops(spark, data_dir)),
        read_violations(spark, data_dir),
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse rows that fail each of the twelve integrity checks."""
    return quality.run_integrity_checks(read_violations(spark, data_dir))


def conflicting_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop keys whose rows have conflicting time, location, driver or vehicle attributes."""
    return quality.find_conflicting_stops(read_violations(spark, data_dir))


def thin_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with unusually low row counts, which may indicate a missing delivery."""
    return quality.find_low_volume_days(read_violations(spark, data_dir))
