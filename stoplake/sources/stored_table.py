"""Crash-safe upserts into a partitioned Parquet summary table.

A partition overwrite deletes the old data before moving the new data in, so a crash in between would lose rows. New
data is therefore staged first and recorded in a pending marker; the next writer completes any pending write.
Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplake.operators.frames import without
from stoplake.sources import files
from stoplake.sources.datasets import read_parquet_or_empty


@dataclass(frozen=True)
class StoredTable:
    """A table stored under ``path``. Its ``rows`` directory is plain partitioned Parquet that any reader can use.

    ``schema`` is a DDL string that ends with ``partition_by``, a low-cardinality column such as a year. Rows are
    written in ``sort_by`` order so that scans can skip row groups.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    sort_by: tuple[str, ...] = ()

    @property
    def rows_path(self) -> str:
        """The directory containing the table's data files."""
        return f"{self.path}/rows"

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return read_parquet_or_empty(self.spark, self.rows_path, self.schema)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df`` on ``keys``, rewriting only the affected partitions.

        The keys must determine the partition. The operation is idempotent.
        """
        if pending_staging_path := files.read_text_file(self.spark, self._pending_path):
            self._apply(pending_staging_path)
        staging_dir = files.ManagedFolder(self.spark, self.path, "staged")
        updates_df = updates_df.persist()
        try:
            merged_df = without(
                self._partitions_touched_by(updates_df), updates_df, keys
            ).unionByName(updates_df)
            merged_df.hint("rebalance", self.partition_by).write.mode("append").parquet(
                staging_dir.path
            )
        finally:
            updates_df.unpersist()
        files.write_text_file(self.spark, self._pending_path, staging_dir.path)
        self._apply(staging_dir.path)
        staging_dir.remove()

    @property
    def _pending_path(self) -> str:
        return f"{self.path}/pending.txt"

    def _partitions_touched_by(self, updates_df: DataFrame) -> DataFrame:
        values = [
            value
            for (value,) in updates_df.select(self.partition_by).distinct().collect()
        ]
        partition_col = F.col(self.partition_by)
        return self.read().filter(
            partition_col.isin(values)
            | (partition_col.isNull() & F.lit(None in values))
        )

    def _apply(self, staging_path: str) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(staging_path)
        writer = staged_df.sortWithinPartitions(
            self.partition_by, *self.sort_by
        ).write.partitionBy(self.partition_by)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.rows_path
        )
        files.write_text_file(self.spark, self._pending_path, "")
