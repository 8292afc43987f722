"""The warehouse: a month-partitioned catalog table of loaded stops, a daily summary view and its materialized copy."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplake.concurrency import run_concurrently
from stoplake.functions.quoting import identifier, literal
from stoplake.functions.times import month_number
from stoplake.operators.frames import local_frame
from stoplake.reports import daily
from stoplake.schema import MONTH_PARTITION, WAREHOUSE_TYPES, to_ddl
from stoplake.sources import files
from stoplake.sources.warehouse_versions import (
    Partition,
    Version,
    next_id,
    publish_version,
    read_version,
    row_count,
)
from stoplake.verification import LoadResult, verify_row_count

STORED_TYPES = {**WAREHOUSE_TYPES, "load_id": "string"}

_PARTITION_KEY_SQL = f"concat_ws('/', batch, {MONTH_PARTITION})"


def new_load_id() -> str:
    """Generate a unique load id that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def validate_load_id(load_id: str) -> str:
    """Return ``load_id``, raising ``ValueError`` if it is not a safe directory name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", load_id):
        raise ValueError(
            f"A load id consists of letters, digits, '_' and '-'; got {load_id!r}."
        )
    return load_id


def partition_key() -> Column:
    """Return an expression for a stored row's ``Partition.key``."""
    return F.expr(_PARTITION_KEY_SQL)


def in_partitions(partitions: Collection[Partition]) -> Column:
    """Return a predicate matching rows in ``partitions``. Spark prunes all other partitions."""
    # A SQL string takes one JVM call even for thousands of keys, instead of several calls per key.
    keys = ", ".join(literal(part.key) for part in partitions)
    return F.expr(f"{_PARTITION_KEY_SQL} IN ({keys})") if keys else F.lit(False)


@dataclass(frozen=True)
class Warehouse:
    """The table ``database.table``, stored under ``location``. Concurrent writers are not supported.

    The table has the warehouse columns plus ``load_id``. It is partitioned by ``stop_month`` (e.g. 202403, or 0 for
    undated rows) and by the ``batch`` that wrote the files. Files are immutable: a job stages new partitions,
    validates their row count, and then publishes the next version. Writes to the table and its materialized summary
    are therefore atomic, even if a job is interrupted or fails validation. Directories that the latest version no
    longer references are left for the operator to expire.
    """

    spark: SparkSession
    database: str
    location: str
    table: str = "violations"

    @property
    def name(self) -> str:
        """The table's qualified name."""
        return f"{identifier(self.database)}.{identifier(self.table)}"

    @property
    def daily_view(self) -> str:
        """The qualified name of the daily summary view."""
        return f"{identifier(self.database)}.{daily.DAILY_VIEW}"

    def open(self) -> None:
        """Create the database and table if needed, and sync the catalog to the latest published version."""
        files.make_folder(self.spark, self._root)
        db_location = literal(files.qualify_path(self.spark, self.location))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.database)} LOCATION {db_location}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(STORED_TYPES)}, {MONTH_PARTITION} int, batch string) "
            f"USING parquet PARTITIONED BY ({MONTH_PARTITION}, batch) LOCATION {literal(self._root)} "
            f"TBLPROPERTIES ('{self._version_property}' = 0)"
        )
        self._update_catalog()

    def rows(self, load_id: str | None = None) -> DataFrame:
        """Return the table's rows, optionally filtered by ``load_id``."""
        df = self.spark.table(self.name)
        return (
            df
            if load_id is None
            else df.filter(
                in_partitions(self.pieces(load_id)) & (df.load_id == load_id)
            )
        )

    def pieces(self, load_id: str | None = None) -> list[Partition]:
        """Return the current partitions, optionally only those containing rows from ``load_id``."""
        return [
            part
            for part in self._version().pieces
            if load_id is None or load_id in part.loads
        ]

    def daily_summary(self) -> DataFrame:
        """Read the materialized daily summary, which matches the view without scanning the table."""
        schema = to_ddl(daily.SUMMARY_TYPES)
        summary_name = self._version().summary
        if summary_name is None:
            return local_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            f"{self._root}/summaries/{summary_name}"
        )

    def write_load(
        self, rows: DataFrame, load_id: str, expected_rows: int | None = None
    ) -> LoadResult:
        """Write ``rows``, which have the warehouse columns, as ``load_id``, replacing any earlier load with that id.

        If there is no ``id`` column, ids are generated above all existing ones, but are not consecutive. The load is
        published only if its files contain ``expected_rows`` rows; if omitted, ``rows`` is rescanned to get the count.
        """
        partitions = self.pieces()
        other_parts = [
            part for part in partitions if part.loads != (validate_load_id(load_id),)
        ]
        df, retained_count = rows.withColumn("load_id", F.lit(load_id)), 0
        if shared_parts := [part for part in other_parts if load_id in part.loads]:
            retained_df = self.rows().filter(
                in_partitions(shared_parts) & (F.col("load_id") != load_id)
            )
            df, retained_count = (
                df.unionByName(retained_df, allowMissingColumns=True),
                retained_df.count(),
            )

        count_rows = rows.count if expected_rows is None else lambda: expected_rows
        staged, rows_loaded = run_concurrently(
            self.spark, lambda: self.stage(df, next_id(other_parts)), count_rows
        )
        verify_row_count(
            f"Load {load_id} of {self.name}",
            row_count(staged) - retained_count,
            rows_loaded,
        )
        replaced = [part for part in partitions if load_id in part.loads]
        rows_after = row_count(self.publish(staged, replaced).pieces)
        return LoadResult(
            load_id,
            row_count(partitions) - row_count(replaced) + retained_count,
            rows_loaded,
            rows_after,
        )

    def stage(
        self, rows: DataFrame, first_id: int = 1, rebalance: bool = True
    ) -> list[Partition]:
        """Write ``rows``, with their ``load_id``, to unpublished partitions and return the partition metadata.

        Missing or null ids are generated starting at ``first_id``. Rows are rebalanced by month, splitting large months
        across tasks; pass ``rebalance=False`` if they are already partitioned. Each file is sorted by date.
        """
        batch = new_load_id()
        input_columns = set(rows.columns)
        exprs = {
            name: identifier(name) if name in input_columns else "NULL"
            for name in STORED_TYPES
        }
        casts = (
            f"CAST({exprs[name]} AS {dtype}) AS {identifier(name)}"
            for name, dtype in STORED_TYPES.items()
        )
        typed_df = rows.selectExpr(*casts).withColumn(
            MONTH_PARTITION, month_number(F.col("date_of_stop"))
        )
        partitioned_df = (
            typed_df.hint("rebalance", MONTH_PARTITION) if rebalance else typed_df
        )
        row_id = F.coalesce("id", first_id + F.monotonically_increasing_id())
        sorted_df = partitioned_df.sortWithinPartitions(
            MONTH_PARTITION, "date_of_stop"
        ).withColumn("id", row_id)
        sorted_df.write.partitionBy(MONTH_PARTITION).parquet(
            f"{self._root}/data/{batch}"
        )
        return self._measure(
            self.spark.read.schema(sorted_df.schema).parquet(
                f"{self._root}/data/{batch}"
            ),
            batch,
        )

    def staged_rows(self, staged: Collection[Partition]) -> DataFrame:
        """Read the partitions returned by a single ``stage`` call. ``staged`` must not be empty."""
        (batch,) = {part.batch for part in staged}
        return self.spark.read.parquet(f"{self._root}/data/{batch}")

    def publish(
        self, staged: Collection[Partition], replaced: Collection[Partition] = ()
    ) -> Version:
        """Atomically swap the ``replaced`` partitions for the ``staged`` ones and update the materialized summary."""
        current, removed = self._version(), set(replaced)
        partitions = (
            *(part for part in current.pieces if part not in removed),
            *staged,
        )
        summary_name = self._summarize(
            partitions, {part.month for part in (*staged, *removed)}
        )
        version = Version(current.number + 1, partitions, summary_name)
        publish_version(self.spark, f"{self._root}/_versions", version)
        self._update_catalog()
        return version

    def create_daily_view(self) -> None:
        """Create or replace the daily summary view, which always reflects the table's current rows."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.daily_view} AS {daily.DAILY_SUMMARY_SQL.format(stops=self.name)}"
        )

    @cached_property
    def _root(self) -> str:
        return files.qualify_path(self.spark, f"{self.location}/{self.table}")

    @property
    def _version_property(self) -> str:
        """The table property key for the catalog's version. Its hash suffix ties the table to this location."""
        return f"stoplake.version.{sha256(self._root.encode()).hexdigest()[:16]}"

    def _version(self, number: int | None = None) -> Version:
        return read_version(self.spark, f"{self._root}/_versions", number)

    def _measure(self, batch_df: DataFrame, batch: str) -> list[Partition]:
        """Compute partition statistics from a batch's files, and write its daily aggregates for the summary."""
        file_stats_df = batch_df.groupBy(
            MONTH_PARTITION, "_metadata.file_name", "_metadata.file_size"
        ).agg(
            F.count("*").alias("rows"),
            F.max("id").alias("max_id"),
            F.collect_set("load_id").alias("loads"),
        )
        distinct_loads = F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("loads")))
        )
        agg_exprs = (
            F.sum("rows"),
            F.max("max_id"),
            F.count("*"),
            F.sum("file_size"),
            distinct_loads,
        )
        daily_df = daily.aggregate_by_agency_day(batch_df).withColumn(
            "batch", F.lit(batch)
        )
        month_stats, _ = run_concurrently(
            self.spark,
            file_stats_df.groupBy(MONTH_PARTITION).agg(*agg_exprs).collect,
            lambda: daily_df.write.parquet(f"{self._root}/days/{batch}"),
        )
        return [
            Partition(month, batch, *stats, tuple(load_ids))
            for month, *stats, load_ids in sorted(month_stats)
        ]

    def _summarize(
        self, partitions: Collection[Partition], changed_months: set[int]
    ) -> str:
        """Write the summary for ``partitions``, recomputing only ``changed_months``, and return its name."""
        month = month_number(F.col("date_of_stop"))
        summary_name = new_load_id()
        summary_df = self.daily_summary().filter(~month.isin(changed_months))
        if affected_parts := [
            part for part in partitions if part.month in changed_months
        ]:
            paths = {f"{self._root}/days/{part.batch}" for part in affected_parts}
            daily_df = self.spark.read.schema(
                to_ddl({**daily.AGENCY_DAY_TYPES, "batch": "string"})
            ).parquet(*paths)
            current_df = daily_df.withColumn(MONTH_PARTITION, month).filter(
                in_partitions(affected_parts)
            )
            summary_df = summary_df.unionByName(daily.summarize_days(current_df))
        summary_df.hint("rebalance").write.parquet(
            f"{self._root}/summaries/{summary_name}"
        )
        return summary_name

    def _update_catalog(self) -> None:
        """Apply any partition changes published since the version recorded in the catalog."""

        def partition_spec(part: Partition) -> str:
            return f"PARTITION ({MONTH_PARTITION} = {part.month}, batch = {literal(part.batch)})"

        def spec_with_location(part: Partition) -> str:
            path = f"{self._root}/data/{part.batch}/{MONTH_PARTITION}={part.month}"
            return f"{partition_spec(part)} LOCATION {literal(path)}"

        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if self._version_property not in properties:
            raise ValueError(
                f"The table {self.name} exists, but is not that of the warehouse at {self.location}."
            )
        registered = self._version(int(properties[self._version_property]))
        latest = self._version()
        if registered == latest:
            return
        if added := set(latest.pieces) - set(registered.pieces):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(spec_with_location, added))}"
            )
        # The table is external, so dropping a partition does not delete its files.
        if removed := set(registered.pieces) - set(latest.pieces):
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(partition_spec, removed))}"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{self._version_property}' = {latest.number})"
        )
        self.spark.catalog.refreshTable(self.name)
