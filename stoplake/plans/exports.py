"""Plans for the archived raw export files, which are extracted to a directory before their records are read."""

from pyspark.sql import DataFrame, SparkSession

from stoplake.jobs.clean import clean_exports
from stoplake.schema import RAW_COLUMNS
from stoplake.sources import archive, tables
from stoplake.sources.datasets import store_all
from stoplake.sources.raw_exports import RawExports, archived_header_fields
from stoplake.workspace import scratch_path


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's header fields with their canonical names and the file's validation status."""
    return archived_header_fields(tables.raw_files(spark, data_dir))


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid export records as string columns, and write reports of the rejected files and records."""
    exports = RawExports.read(spark, _export_folder(spark, data_dir))
    store_all(spark, exports.rejects(), scratch_path(spark, "rejects"))
    return archive.restore_file_names(exports.rows().select("file_name", *RAW_COLUMNS))


def clean_stop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the exports and return the cleaned, typed rows with their source file names."""
    output_dir = scratch_path(spark, "cleaning")
    result = clean_exports(
        spark,
        _export_folder(spark, data_dir),
        f"{output_dir}/cleaned",
        f"{output_dir}/reports",
    )
    return archive.restore_file_names(result.stops)


def _export_folder(spark: SparkSession, data_dir: str) -> str:
    export_dir = scratch_path(spark, "exports")
    archive.unpack(tables.raw_files(spark, data_dir), export_dir)
    return export_dir
