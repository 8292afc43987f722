"""Lossless readers and writers for directories of CSV or Parquet part files."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from stoplake.concurrency import map_concurrently
from stoplake.operators.frames import local_frame
from stoplake.sources import files

type Format = Literal["csv", "parquet"]
type TableBuilder = Callable[[], DataFrame]

# RFC 4180: include a header and escape quotes by doubling them, so backslashes are treated as literals.
_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}

# Keeps part files to about 20 MB; each is read back by a single task.
CSV_ROWS_PER_FILE = 50_000


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a typed reader for ``write_csv`` output. Use ``csv_records`` for CSV from any other source."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet dataset at ``path``, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else local_frame(spark, [], schema)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files, each with a header.

    Nulls are written as empty fields. Leading and trailing whitespace is preserved.
    """
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # In a single-column file, an unquoted empty field would be a blank line, which readers skip.
        quoteAll=len(df.columns) == 1,
    ).csv(path)


def overwrite_dataset(
    df: DataFrame, path: str, file_format: Format = "parquet"
) -> DataFrame:
    """Overwrite the dataset at ``path`` with ``df`` and return the stored dataset."""
    spark = df.sparkSession
    if file_format == "csv":
        write_csv(df, path)
        return csv_reader(spark).schema(df.schema).csv(path)
    if file_format == "parquet":
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    raise ValueError(f"Unknown format {file_format!r}; use 'csv' or 'parquet'.")


def overwrite_atomically(df: DataFrame, path: str) -> None:
    """Atomically overwrite the small, single-file Parquet dataset at ``path``, so readers always see a complete file."""
    spark = df.sparkSession
    staging = files.ManagedFolder(spark, path, "_staged")
    df.repartition(1).write.mode("append").parquet(staging.path)
    staged_file_name = files.get_last_file_name(spark, f"{staging.path}/*.parquet")
    files.replace_file(
        spark, f"{staging.path}/{staged_file_name}", f"{path}/current.parquet"
    )
    staging.remove()


def overwrite_partitioned(
    df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``overwrite_dataset``, but write Parquet partitioned by the ``partition_by`` column."""
    writer = df.sortWithinPartitions(partition_by, *sort_by).write.partitionBy(
        partition_by
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def store_all(
    spark: SparkSession,
    builders: Mapping[str, TableBuilder],
    folder: str,
    file_format: Format = "parquet",
) -> dict[str, DataFrame]:
    """Build and write the tables concurrently, each to ``folder/<name>``, and return the stored tables by name."""
    stored_tables = map_concurrently(
        spark,
        lambda name: overwrite_dataset(
            builders[name](), f"{folder}/{name}", file_format
        ),
        builders,
    )
    return dict(zip(builders, stored_tables, strict=True))
