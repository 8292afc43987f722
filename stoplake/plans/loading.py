"""Plans that load the cleaned delivery into the warehouse. They run against a scratch copy of the warehouse rows."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplake.cleaning import delivery
from stoplake.concurrency import run_concurrently
from stoplake.jobs import load, maintenance, merge, repair
from stoplake.jobs.raw_to_warehouse import load_raw_to_warehouse
from stoplake.operators.frames import local_frame, null_safe_semi_join, without
from stoplake.operators.row_ids import next_id, with_row_ids
from stoplake.schema import WAREHOUSE_TYPES
from stoplake.sources import handoff, tables
from stoplake.sources.database import embedded_table
from stoplake.sources.warehouse import Warehouse
from stoplake.workspace import materialize, scratch_path


def read_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery from CSV by column name and restore its types."""
    return handoff.read_cleaned(spark, tables.write_handoff_csv(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the delivery's string columns to match the warehouse schema and drop unknown columns."""
    return delivery.conform_to_schema(tables.handoff_stops(spark, data_dir))


def encode_for_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the delivery for the warehouse: flags as 1 or 0, coordinates as decimals and times as HH:mm:ss."""
    return delivery.encode_for_warehouse(tables.handoff_stops(spark, data_dir))


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the delivery in a deterministic order, starting after the warehouse's maximum id."""
    sort_columns = ("date_of_stop", "time_of_stop", "seqid", "charge")
    (first_id,) = tables.read_violations(spark, data_dir).agg(next_id()).first()
    return with_row_ids(
        tables.handoff_stops(spark, data_dir).select(*sort_columns),
        first_id,
        sort_columns,
    )


def oversize_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine delivered rows with strings too long for their database columns, and return those values."""
    output_dir = scratch_path(spark, "width-check")
    quarantined_df = load.quarantine_oversize(
        tables.handoff_stops(spark, data_dir),
        f"{output_dir}/fitting",
        f"{output_dir}/quarantine",
    )
    return quarantined_df.select("seqid", F.inline("oversize"))


def save_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse rows to a new catalog table and read them back."""
    return _copy_warehouse(spark, data_dir).rows().select(*WAREHOUSE_TYPES)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job and read the loaded rows back from the warehouse with their new ids."""
    warehouse, source_path = _prepare_warehouse_and_delivery(spark, data_dir)
    return warehouse.rows(load.load_warehouse(source_path, warehouse).load_id).select(
        *WAREHOUSE_TYPES
    )


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job and reconcile the source row count with the target's row counts before and after."""
    warehouse, source_path = _prepare_warehouse_and_delivery(spark, data_dir)
    rows_before = warehouse.rows().count()
    load.load_warehouse(source_path, warehouse)
    # Count independently of the job: the delivery before CSV serialization, and the table through the catalog.
    counts = [
        (
            rows_before,
            tables.handoff_stops(spark, data_dir).count(),
            warehouse.rows().count(),
        )
    ]
    counts_df = local_frame(
        spark, counts, "rows_before bigint, source_rows bigint, target_rows bigint"
    )
    return counts_df.withColumn(
        "ok", F.col("rows_before") + F.col("source_rows") == F.col("target_rows")
    )


def load_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load into an embedded database and return source, rejected and target row counts by year.

    The database is only visible to this process, so the plan requires a local master. On a cluster, call
    ``jobs.load.load_database`` with the URL of a database that the executors can reach.
    """
    with embedded_table(spark) as table:
        return load.load_database(tables.handoff_stops(spark, data_dir), table)


def database_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load into an embedded database and query its daily summary view.

    Like ``load_database``, the plan requires a local master.
    """
    with embedded_table(spark) as table:
        load.load_database(tables.handoff_stops(spark, data_dir), table)
        return materialize(table.daily_summary(), "database-summary")


def reconcile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered stop as new, unchanged or changed relative to the warehouse."""
    delivery_df = delivery.cast_to_cleaned_types(tables.handoff_stops(spark, data_dir))
    return merge.reconcile(delivery_df, tables.read_violations(spark, data_dir))


def merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery and return each warehouse row with its ``origin``: kept, replaced or inserted."""
    warehouse = _copy_warehouse(spark, data_dir)
    merge_result = merge.merge_delivery(
        tables.handoff_stops(spark, data_dir),
        warehouse,
        scratch_path(spark, "quarantine"),
    )
    output_columns = (
        "id",
        "seq_id",
        "date_of_stop",
        "charge",
        "violation_type",
        "latitude",
        "accident",
        "origin",
    )
    return merge.with_origin(warehouse, merge_result).select(*output_columns)


def publish_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental update and return each date's previous, removed and added row counts and updated summary."""
    warehouse, source_path = _prepare_warehouse_and_delivery(spark, data_dir)
    return merge.publish_delivery(
        source_path, warehouse, scratch_path(spark, "quarantine")
    )


def reclean_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reapply the current cleaning rules to the warehouse and return the values that change."""
    return maintenance.reclean(
        _copy_warehouse(spark, data_dir), scratch_path(spark, "changed-values")
    )


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse in batches, compact it and return each month's row count, date range and id range."""
    violations_df = tables.read_violations(spark, data_dir)
    warehouse = _create_empty_warehouse(spark)
    id_boundaries = (
        violations_df.agg(F.percentile_approx("id", [1 / 3, 2 / 3])).first()[0] or []
    )
    batch_index_col = sum(
        ((F.col("id") > boundary).cast("int") for boundary in id_boundaries), F.lit(0)
    )
    for batch_index in range(len(id_boundaries) + 1):
        warehouse.write_load(
            violations_df.filter(batch_index_col == batch_index), f"load-{batch_index}"
        )
    maintenance.compact(warehouse)
    return maintenance.get_month_partition_stats(warehouse)


def drop_reloaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reloaded rows and return each removed duplicate with the id of the retained row."""
    output_dir = scratch_path(spark, "repair")
    return repair.deduplicate_reloaded_rows(
        tables.read_violations(spark, data_dir),
        f"{output_dir}/repaired",
        f"{output_dir}/removed",
    )


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery and return the stored daily summary, with affected dates flagged as ``touched``."""
    warehouse, source_path = _prepare_warehouse_and_delivery(spark, data_dir)
    affected_dates_df = (
        warehouse.rows(load.load_warehouse(source_path, warehouse).load_id)
        .select("date_of_stop")
        .distinct()
    )
    summary_df = warehouse.daily_summary()
    changed_df = null_safe_semi_join(summary_df, affected_dates_df, ["date_of_stop"])
    unchanged_df = without(summary_df, affected_dates_df, ["date_of_stop"])
    return changed_df.withColumn("touched", F.lit(True)).union(
        unchanged_df.withColumn("touched", F.lit(False))
    )


def raw_to_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, stage and load the raw export into an empty warehouse, and return the daily summary view."""
    raw_df = tables.raw_stops(spark, data_dir)
    return load_raw_to_warehouse(
        raw_df,
        scratch_path(spark, "handoff"),
        _create_empty_warehouse(spark),
        load_id="export",
    )


def _prepare_warehouse_and_delivery(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, str]:
    tasks = (
        lambda: _copy_warehouse(spark, data_dir),
        lambda: tables.write_handoff_csv(spark, data_dir),
    )
    return tuple(run_concurrently(spark, *tasks))


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    warehouse = Warehouse(
        spark, f"stoplake_{uuid4().hex}", scratch_path(spark, "warehouse")
    )
    warehouse.open()
    return warehouse


def _copy_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_empty_warehouse(spark)
    warehouse.write_load(tables.read_violations(spark, data_dir), "initial")
    return warehouse
