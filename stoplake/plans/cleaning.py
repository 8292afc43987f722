"""Plans that clean the large raw export, profile the result, and preview individual cleaning rules per row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stoplake.cleaning import profiling, raw
from stoplake.cleaning.cells import normalize_column_names, nullify_missing_values
from stoplake.jobs.clean import clean_table
from stoplake.schema import FLAGS
from stoplake.sources import handoff, tables
from stoplake.sources.datasets import write_csv
from stoplake.workspace import scratch_path


def clean_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and standardise the export, add time features, and return the result as stored in Parquet."""
    return clean_table(
        tables.raw_stops(spark, data_dir), scratch_path(spark, "cleaned")
    )


def write_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned export to CSV and read it back as downstream consumers would."""
    path = scratch_path(spark, "handoff")
    write_csv(raw.clean(tables.raw_stops(spark, data_dir)), path)
    return handoff.read_cleaned(spark, path)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw row with its occurrence count."""
    return raw.deduplicate_with_counts(tables.raw_stops(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 columns with the most nulls after cleaning."""
    return profiling.profile_nulls(raw.clean(tables.raw_stops(spark, data_dir)))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts before and after cleaning."""
    return profiling.audit_cleaning(tables.raw_stops(spark, data_dir))


def cleaning_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected value count and the most frequent rejected value for each validated column."""
    return profiling.profile_rejected_values(tables.raw_stops(spark, data_dir))


def parse_stop_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and parsed date and time, with the five derived features."""
    raw_columns = {"raw_date": "date_of_stop", "raw_time": "time_of_stop"}
    return _preview(spark, data_dir, ("date_of_stop", "time_of_stop"), raw_columns)


def standardize_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the twelve yes/no columns to nullable booleans."""
    return _preview(spark, data_dir, FLAGS)


def clean_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse coordinates and vehicle year as numbers; out-of-range values become null."""
    return _preview(spark, data_dir, ("latitude", "longitude", "vehicle_year"))


def clean_driver_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise state codes, race and gender."""
    return _preview(spark, data_dir, (*raw.STATE_COLUMNS, "race", "gender"))


def normalize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the text columns, standardise their case, and fill empty search fields."""
    columns = (
        *raw.UPPER_CASE_COLUMNS,
        *raw.TITLE_CASE_COLUMNS,
        *raw.STRIPPED_COLUMNS,
        *raw.SEARCH_COLUMNS,
    )
    return _preview(spark, data_dir, columns)


def canonicalize_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and canonical vehicle make."""
    return _preview(spark, data_dir, ["make"], {"raw_make": "make"})


def canonicalize_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and canonical vehicle colour."""
    return _preview(spark, data_dir, ["color"], {"raw_color": "color"})


def parse_stop_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date; malformed dates and dates after the cutoff become null."""
    return derive_calendar(spark, data_dir).select("seqid", "date_of_stop")


def derive_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date and derive its weekday, month and year."""
    return _preview(spark, data_dir, ["date_of_stop"])


def parse_stop_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's time and format it as ``HH:mm:ss``."""
    return derive_time_of_day(spark, data_dir).select("seqid", "time_of_stop")


def derive_stop_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's time and derive its hour."""
    return derive_time_of_day(spark, data_dir).drop("time_of_day")


def derive_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's time and derive its hour and time-of-day bucket."""
    return _preview(spark, data_dir, ["time_of_stop"])


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse coordinates as numbers; out-of-range values become null."""
    return _preview(spark, data_dir, ("latitude", "longitude"))


def drop_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the location and coordinate columns and drop ``geolocation``."""
    return _preview(
        spark, data_dir, ("location", "latitude", "longitude", "geolocation")
    )


def clean_vehicle_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the vehicle year as a number; out-of-range values become null."""
    return _preview(spark, data_dir, ["vehicle_year"])


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned columns that are downcast to 8-bit and 16-bit integers."""
    cleaned_df = _preview(
        spark, data_dir, ("date_of_stop", "time_of_stop", "vehicle_year")
    )
    return cleaned_df.select(
        "seqid", "vehicle_year", "stop_hour", "month", "year_of_stop"
    )


def normalize_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert agency, sub-agency and model to upper case."""
    return _preview(spark, data_dir, raw.UPPER_CASE_COLUMNS)


def normalize_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert violation type, description, location and driver city to title case."""
    return _preview(spark, data_dir, raw.TITLE_CASE_COLUMNS)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from charge and article, preserving case."""
    return _preview(spark, data_dir, raw.STRIPPED_COLUMNS)


def fill_not_applicable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three search results, with ``Not Applicable`` where they are blank."""
    return _preview(spark, data_dir, raw.SEARCH_COLUMNS)


def clean_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the three state columns; codes that are not two characters long become null."""
    return _preview(spark, data_dir, raw.STATE_COLUMNS)


def clean_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert race to upper case; placeholders for unknown values become null."""
    return _preview(spark, data_dir, ["race"])


def clean_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise gender to ``M``, ``F`` or ``Unknown``."""
    return _preview(spark, data_dir, ["gender"])


def _preview(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    given: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean ``columns`` without deduplicating, passing through the key and raw ``given`` columns (alias to source)."""
    passthrough = {"seqid": "seq_id", **(given or {})}
    raw_df = normalize_column_names(tables.raw_stops(spark, data_dir)).select(
        *passthrough.values(), *columns
    )
    return raw.clean_values(
        nullify_missing_values(raw_df.toDF(*passthrough, *columns), columns)
    )
