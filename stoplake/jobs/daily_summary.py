"""Daily summary table, upserted by date from a stream with no cutoff for late-arriving data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplake.reports.daily import SUMMARY_TYPES
from stoplake.schema import to_ddl
from stoplake.sources.stored_table import StoredTable


@dataclass(frozen=True)
class DailySummaryStore:
    """Daily summary stored under ``path``. A ``Warehouse`` maintains a separate summary, updated on loads and merges."""

    spark: SparkSession
    path: str

    def upsert(self, summary_df: DataFrame) -> None:
        """Upsert summary rows, keyed by ``date_of_stop``."""
        self._table.upsert(
            summary_df.withColumn("year", F.year("date_of_stop")), ["date_of_stop"]
        )

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self._table.read().drop("year")

    @property
    def _table(self) -> StoredTable:
        schema = to_ddl({**SUMMARY_TYPES, "year": "int"})
        return StoredTable(
            self.spark,
            f"{self.path}/summary",
            schema,
            "year",
            sort_by=("date_of_stop",),
        )
