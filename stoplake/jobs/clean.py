"""Cleaning job: read raw exports, then write the cleaned dataset and reports on the dropped data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplake.cleaning.profiling import profile_nulls
from stoplake.cleaning.raw import DEFAULT_CONFIG, CleanConfig, clean, clean_file_rows
from stoplake.concurrency import run_concurrently
from stoplake.functions.measures import sum_or_zero
from stoplake.operators.frames import union_all
from stoplake.schema import STOP_TYPES
from stoplake.session import SMALL_PARTITION_SETTINGS, temporary_defaults
from stoplake.sources.datasets import Format, overwrite_dataset, store_all
from stoplake.sources.raw_exports import ACCEPTED, RawExports
from stoplake.workspace import materialize

log = logging.getLogger(__name__)

# Spark packs files into partitions by compressed size, a poor estimate of memory use. This open cost prevents files from
# sharing a task, so a deduplication task holds no more data than a single task read from the exports.
_ONE_FILE_PER_TASK_CONF = {"spark.sql.files.openCostInBytes": "1g"}


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned rows, each with its source ``file_name``, and the stored reports keyed by name."""

    stops: DataFrame
    reports: dict[str, DataFrame]


def clean_exports(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    report_dir: str,
    config: CleanConfig = DEFAULT_CONFIG,
    file_format: Format = "csv",
) -> CleaningResult:
    """Clean the CSV export or directory of exports at ``source_path`` and overwrite the dataset at ``output_path``.

    Writes four Parquet tables to ``report_dir``: ``row_counts``, ``null_counts``, ``rejected_files`` and
    ``rejected_records``. Invalid files and records do not fail the job.
    """
    exports = RawExports.read(spark, source_path)
    with temporary_defaults(spark, SMALL_PARTITION_SETTINGS | _ONE_FILE_PER_TASK_CONF):
        cleaned_df = materialize(clean_file_rows(exports.rows(), config), "cleaned")
    report_builders = {
        "row_counts": lambda: _compute_row_counts(exports, cleaned_df),
        "null_counts": lambda: profile_nulls(cleaned_df, columns=list(STOP_TYPES)),
        **exports.rejects(),
    }
    _, stored_reports = run_concurrently(
        spark,
        lambda: overwrite_dataset(
            cleaned_df.select(*STOP_TYPES), output_path, file_format
        ),
        lambda: store_all(spark, report_builders, report_dir),
    )
    if out_of_range_count := stored_reports["row_counts"].first().dates_too_late:
        log.warning(
            "%d dates after %d became null; raise max_year if they are real",
            out_of_range_count,
            config.max_year,
        )
    log.info(
        "Wrote the cleaned dataset to %s and its reports to %s", output_path, report_dir
    )
    return CleaningResult(cleaned_df.select("file_name", *STOP_TYPES), stored_reports)


def clean_table(
    raw_df: DataFrame, output_path: str, config: CleanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Clean an export already parsed into columns, overwrite the Parquet dataset at ``output_path`` and return it."""
    return overwrite_dataset(clean(raw_df, config), output_path)


def _compute_row_counts(exports: RawExports, cleaned_df: DataFrame) -> DataFrame:
    one, copies = F.lit(1), F.col("copies")
    is_rejected = (F.col("file_status") != ACCEPTED).cast("int")
    counts_df = union_all(
        [
            exports.files().select(
                one.alias("files"), is_rejected.alias("files_rejected")
            ),
            exports.rejected_records().select(one.alias("records_rejected")),
            cleaned_df.select(
                copies.alias("rows_in"),
                (copies - 1).alias("duplicates_dropped"),
                one.alias("rows_out"),
            ),
            cleaned_df.filter("date_too_late").select(one.alias("dates_too_late")),
        ]
    )
    return counts_df.agg(*(sum_or_zero(name).alias(name) for name in counts_df.columns))
