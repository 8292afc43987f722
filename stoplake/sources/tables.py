"""Readers for the five Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from stoplake.schema import WAREHOUSE_TYPES, to_ddl
from stoplake.sources import files
from stoplake.sources.datasets import write_csv
from stoplake.workspace import scratch_path

FILTER_STATE_SCHEMA = (
    "filter_id bigint, start_date date, end_date date, sub_agencies array<string>, violation_types array<string>, "
    "genders array<string>, races array<string>, makes array<string>, times_of_day array<string>, "
    "shown_columns array<string>, page_size int, page_number int"
)
RAW_FILE_SCHEMA = "file_name string, content string"


def read_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse rows used by reports."""
    return _read(spark, data_dir, "violations", to_ddl(WAREHOUSE_TYPES))


def raw_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a raw export stored as string columns, without enforcing a schema."""
    return _read(spark, data_dir, "raw_stops")


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw CSV exports: one row per file, with its name and full content."""
    return _read(spark, data_dir, "raw_files", RAW_FILE_SCHEMA)


def handoff_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned handoff data stored as string columns, without enforcing a schema."""
    return _read(spark, data_dir, "handoff_stops")


def write_handoff_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the handoff data as CSV with a header, the input format the jobs expect, and return the path."""
    path = scratch_path(spark, "handoff")
    write_csv(handoff_stops(spark, data_dir), path)
    return path


def filter_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved dashboard filters from a data directory."""
    return read_filter_states(spark, f"{data_dir}/filter_states.parquet")


def read_filter_states(spark: SparkSession, path: str) -> DataFrame:
    """Read saved dashboard filters from Parquet, or from JSON Lines if the path ends in ``.json`` or ``.jsonl``."""
    files.require_path(spark, path, "Filter states")
    reader = spark.read.schema(FILTER_STATE_SCHEMA)
    return (
        reader.json(path, mode="FAILFAST")
        if path.endswith((".json", ".jsonl"))
        else reader.parquet(path)
    )


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in a data directory. Raise ``FileNotFoundError`` if it does not exist."""
    path = f"{data_dir}/{name}.parquet"
    files.require_path(spark, path, f"Table {name}")
    return path


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        table_path(spark, data_dir, name)
    )
