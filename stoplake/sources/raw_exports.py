"""Read raw CSV exports with differing headers into one table of strings, aligned by column name."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplake.functions import text
from stoplake.functions.constants import literal_array
from stoplake.operators.frames import local_frame, union_all
from stoplake.schema import RAW_COLUMNS, REQUIRED_COLUMNS
from stoplake.session import SMALL_PARTITION_SETTINGS, temporary_defaults
from stoplake.sources import csv_grammar, files
from stoplake.sources.csv_records import WHOLE_FILE_LIMIT, CsvFiles, is_overlong
from stoplake.sources.datasets import TableBuilder
from stoplake.workspace import materialize

ACCEPTED = "accepted"

# Spark's default open cost is 4 MB per file, which would create a task for every few dozen small files. Coalescing
# does not help: the tasks are sorted by size, so one would get all the largest files.
_SMALL_FILE_SETTINGS = {
    **SMALL_PARTITION_SETTINGS,
    "spark.sql.files.openCostInBytes": "4k",
}


@dataclass(frozen=True)
class RawExports:
    """A directory of exports: the ``csv`` files with their header layouts, and the ``hidden`` paths Spark skips."""

    csv: CsvFiles
    hidden: list[str]

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, whole_file_limit: int = WHOLE_FILE_LIMIT
    ) -> "RawExports":
        """Read a single export, or a directory recursively. Files are opened once and shared by all views below.

        Each file is identified by its path relative to the directory.
        """
        files.require_path(spark, path, "Raw exports")
        file_name = files.relative_name(spark, path, F.col("path"))

        def materialize_with_layout(df: DataFrame) -> DataFrame:
            return materialize(
                _with_header_layout(df.withColumn("file_name", file_name)), "exports"
            )

        with temporary_defaults(spark, _SMALL_FILE_SETTINGS):
            csv = (
                CsvFiles.read(spark, path, whole_file_limit)
                .in_blocks()
                .described(materialize_with_layout)
            )
        return cls(csv, files.list_hidden_paths(spark, path))

    def files(self) -> DataFrame:
        """Return one row per non-blank file with its name, status and ``headers``."""
        hidden_rows = [(name, "hidden_name") for name in self.hidden]
        hidden_df = local_frame(
            self.csv.whole.sparkSession,
            hidden_rows,
            "file_name string, file_status string",
        )
        return union_all(
            [self.csv.files().select("file_name", "file_status", "headers"), hidden_df]
        )

    def header_fields(self) -> DataFrame:
        """Return one row per header field with its canonical name, a ``known`` column flag and the file status."""
        return _explode_header_fields(self.csv.files())

    def rows(self) -> DataFrame:
        """Return valid records as ``file_name`` and the known columns. Missing-value tokens and absent fields are null.

        ``unknown_values`` holds the values of unrecognized columns; ``absent_columns`` lists columns the file lacks.
        """

        def get_field(index: Column) -> Column:
            return text.null_if_missing(F.get("fields", index))

        # Exploding a single-element array blocks predicate pushdown, which would parse every record a second time.
        records = self._accepted().withColumn(
            "fields", F.explode(F.array(csv_grammar.fields(F.col("text"))))
        )
        return records.filter(F.size("fields") <= F.col("width")).select(
            "file_name",
            *(
                get_field(F.get("known_at", position)).alias(name)
                for position, name in enumerate(RAW_COLUMNS)
            ),
            F.transform("unknown_at", get_field).alias("unknown_values"),
            "absent_columns",
        )

    def rejected_files(self) -> DataFrame:
        """Return the files that cannot be cleaned, with the rejection reason and original header."""
        return self.files().filter(F.col("file_status") != ACCEPTED)

    def rejected_records(self) -> DataFrame:
        """Return records in accepted files with more fields than their header, as any value may be misaligned."""
        overlong_df = self._accepted().filter(is_overlong(F.col("width")))
        fields = csv_grammar.fields(F.col("text"))
        return overlong_df.select(
            "file_name", F.col("width").alias("expected_fields"), fields.alias("fields")
        )

    def rejects(self) -> dict[str, TableBuilder]:
        """Return the builders for both rejection reports, keyed by report name."""
        return {
            "rejected_files": self.rejected_files,
            "rejected_records": self.rejected_records,
        }

    def _accepted(self) -> DataFrame:
        return self.csv.records().filter(F.col("file_status") == ACCEPTED)


def archived_header_fields(archive_df: DataFrame) -> DataFrame:
    """Return ``RawExports.header_fields`` for exports stored as ``(file_name, content)`` rows, parsing only headers."""
    df = archive_df.select(
        "file_name", csv_grammar.first_record(F.col("content")).alias("text")
    )
    headers = F.when(F.col("text") != "", csv_grammar.fields(F.col("text")))
    return _explode_header_fields(
        _with_header_layout(
            df.withColumns({"headers": headers, "unclosed": F.lit(False)})
        )
    )


def _explode_header_fields(layout_df: DataFrame) -> DataFrame:
    fields_df = layout_df.select(
        "*", F.posexplode(F.arrays_zip("headers", "names")).alias("index", "field")
    )
    return fields_df.select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        F.col("field.headers").alias("header"),
        F.col("field.names").alias("column_name"),
        F.array_contains(literal_array(RAW_COLUMNS), F.col("field.names")).alias(
            "known"
        ),
        "file_status",
    )


def _with_header_layout(df: DataFrame) -> DataFrame:
    """Add each file's validation status and the column indexes derived from its header."""
    known_columns = literal_array(RAW_COLUMNS)

    def index_of(name: Column) -> Column:
        return F.array_position("names", name).cast("int") - 1

    status = (
        F.when(F.col("unclosed"), "unclosed_quote")
        .when(F.size(F.array_distinct("names")) < F.size("names"), "name_collision")
        .when(
            F.size(F.array_except(literal_array(REQUIRED_COLUMNS), "names")) > 0,
            "missing_required",
        )
        .otherwise(ACCEPTED)
    )
    return df.withColumn("names", F.transform("headers", text.column_name)).withColumns(
        {
            "file_status": status,
            "width": F.size("headers"),
            "known_at": F.transform(known_columns, index_of),
            "unknown_at": F.transform(F.array_except("names", known_columns), index_of),
            "absent_columns": F.array_except(known_columns, "names"),
        }
    )
