"""Reconcile deliveries that republish existing stops, and upsert them without creating duplicates."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.cleaning.cells import normalize_column_name
from stoplake.cleaning.delivery import encode_for_warehouse
from stoplake.cleaning.widths import fits_widths
from stoplake.concurrency import run_concurrently
from stoplake.functions.measures import sum_or_zero, sum_columns
from stoplake.functions.quoting import identifier
from stoplake.functions.text import null_if_missing
from stoplake.operators.counting import count_by
from stoplake.operators.duplicates import distinct_rows
from stoplake.operators.frames import filter_not_null, union_all
from stoplake.sources import handoff
from stoplake.sources.datasets import overwrite_dataset
from stoplake.sources.warehouse import (
    Warehouse,
    in_partitions,
    new_load_id,
    partition_key,
)
from stoplake.sources.warehouse_versions import next_id, row_count
from stoplake.verification import verify_row_count
from stoplake.workspace import materialize

log = logging.getLogger(__name__)

# A stop is unchanged if its delivered and stored rows have the same distinct combinations of these columns.
ENTRY_COLUMNS = ("date_of_stop", "charge", "violation_type")


@dataclass(frozen=True)
class MergeResult:
    """The verified row counts of a merge.

    ``removed`` holds the ``id``, ``seq_id`` and date of each removed row. Delivered rows are stored under ``load_id``.
    """

    load_id: str
    rows_before: int
    rows_removed: int
    rows_added: int
    rows_after: int
    removed: DataFrame = field(repr=False)


def reconcile(delivered_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each delivered stop's delivered and stored row counts, added and removed entry counts, and ``status``."""
    entry_key = ("seq_id", *ENTRY_COLUMNS)
    delivered_counts = count_by(
        filter_not_null(delivered_df, "seq_id"),
        *entry_key,
        total="delivered",
        keep_nulls=True,
    )
    delivered_counts = materialize(delivered_counts, "delivered-entries")
    stored_counts = count_by(
        stored_df.join(delivered_counts, "seq_id", "left_semi"),
        *entry_key,
        total="stored",
        keep_nulls=True,
    )
    entry_counts = (
        union_all([delivered_counts, stored_counts])
        .groupBy(*entry_key)
        .agg(*sum_columns("delivered", "stored"))
    )
    stop_counts = entry_counts.groupBy("seq_id").agg(
        F.sum("delivered").alias("delivered_rows"),
        sum_or_zero("stored").alias("stored_rows"),
        F.count_if(F.isnull("stored")).alias("added"),
        F.count_if(F.isnull("delivered")).alias("removed"),
    )
    status = (
        F.when(F.col("stored_rows") == 0, "new")
        .when(F.col("added") + F.col("removed") == 0, "unchanged")
        .otherwise("changed")
    )
    return stop_counts.withColumn("status", status)


def merge_delivery(
    cells_df: DataFrame, warehouse: Warehouse, quarantine_path: str
) -> MergeResult:
    """Upsert a delivery by stop key: replace all rows of existing stops and insert new stops.

    The delivery is deduplicated, and rows without a stop key are written to ``quarantine_path``. Only monthly
    partitions that contain a delivered stop are rewritten. They are published atomically with the new rows once row
    counts are verified, so a failed or interrupted merge leaves the warehouse unchanged and is safe to retry.
    """
    delivery_df = _deduplicate_delivery(cells_df)
    overwrite_dataset(delivery_df.filter(F.isnull("seq_id")), quarantine_path)
    return _upsert_stops(filter_not_null(delivery_df, "seq_id"), warehouse)


def publish_delivery(
    source: str, warehouse: Warehouse, quarantine_path: str
) -> DataFrame:
    """Run the recurring update: upsert valid stops from the cleaned CSV at ``source`` and report row counts by date.

    If any value is too wide for the relational table, the whole stop is quarantined and its stored rows are kept. These
    rows, and those without a stop key, are written unmodified to ``quarantine_path`` with a ``quarantine_reason``. The
    result has each date's ``rows_before``, ``rows_removed`` and ``rows_added`` alongside its updated daily summary.
    """
    cells_df = handoff.read_cells(warehouse.spark, source)
    key_columns = (
        null_if_missing(cells_df[identifier(name)])
        for name in cells_df.columns
        if normalize_column_name(name) == "seq_id"
    )
    stop_key = next(key_columns, F.lit(None).cast("string")).alias("key")
    delivery_df = materialize(
        cells_df.select(
            F.struct("*").alias("cells"), stop_key, fits_widths(cells_df).alias("fits")
        ),
        "delivery",
    )
    oversize_stops_df = materialize(
        delivery_df.filter(~F.col("fits"))
        .select("key", F.lit(True).alias("held"))
        .distinct(),
        "held",
    )
    reason = (
        F.when(~F.col("fits"), "oversize_value")
        .when(F.col("held"), "oversize_value_in_stop")
        .when(F.isnull("key"), "no_stop_key")
    )
    flagged_df = delivery_df.join(oversize_stops_df, "key", "left")
    overwrite_dataset(
        flagged_df.filter(reason.isNotNull()).select(
            "cells.*", reason.alias("quarantine_reason")
        ),
        quarantine_path,
    )

    warehouse.open()
    before_df = warehouse.daily_summary().select(
        "date_of_stop", F.col("total_violations").alias("rows_before")
    )
    result = _upsert_stops(
        _deduplicate_delivery(flagged_df.filter(reason.isNull()).select("cells.*")),
        warehouse,
    )
    removed_counts = count_by(
        result.removed, "date_of_stop", total="rows_removed", keep_nulls=True
    )
    added_counts = count_by(
        warehouse.rows(result.load_id),
        "date_of_stop",
        total="rows_added",
        keep_nulls=True,
    )
    after_df = warehouse.daily_summary()
    count_aggs = (
        sum_or_zero(name).alias(name)
        for name in ("rows_before", "rows_removed", "rows_added")
    )
    return (
        union_all([before_df, removed_counts, added_counts, after_df])
        .groupBy("date_of_stop")
        .agg(*count_aggs, *sum_columns(*after_df.columns[1:]))
    )


def with_origin(warehouse: Warehouse, result: MergeResult) -> DataFrame:
    """Return the warehouse rows immediately after a merge, with an ``origin`` of kept, replaced or inserted."""
    retained_df = (
        warehouse.rows()
        .filter(F.col("load_id") != result.load_id)
        .withColumn("origin", F.lit("kept"))
    )
    replaced_keys_df = materialize(
        result.removed.select("seq_id", F.lit("replaced").alias("origin")).distinct(),
        "replaced",
    )
    delivered_df = (
        warehouse.rows(result.load_id)
        .join(replaced_keys_df, "seq_id", "left")
        .fillna({"origin": "inserted"})
    )
    return retained_df.unionByName(delivered_df)


def _deduplicate_delivery(cells_df: DataFrame) -> DataFrame:
    return materialize(distinct_rows(encode_for_warehouse(cells_df)), "delivered-rows")


def _upsert_stops(delivered_df: DataFrame, warehouse: Warehouse) -> MergeResult:
    warehouse.open()
    partitions = warehouse.pieces()
    load_id = new_load_id()
    # Join a narrow projection on the stop key, then join the full rows on id, so a large stop cannot skew that join.
    keys_df = materialize(delivered_df.select("seq_id").distinct(), "delivered-keys")
    stored_df = warehouse.rows().select(
        "seq_id", "id", "date_of_stop", partition_key().alias("piece")
    )
    outdated_df = materialize(
        stored_df.join(keys_df, "seq_id", "left_semi"), "outdated-rows"
    )
    partition_counts, rows_added = run_concurrently(
        warehouse.spark, count_by(outdated_df, "piece").collect, delivered_df.count
    )
    removed_counts = dict(partition_counts)

    affected_partitions = [p for p in partitions if p.key in removed_counts]
    rows_removed = sum(removed_counts.values())
    retained_df = (
        warehouse.rows()
        .filter(in_partitions(affected_partitions))
        .join(outdated_df, "id", "left_anti")
    )
    staged = warehouse.stage(
        union_all([retained_df, delivered_df.withColumn("load_id", F.lit(load_id))]),
        next_id(partitions),
    )
    verify_row_count(
        f"Merge into {warehouse.name}",
        row_count(staged),
        row_count(affected_partitions) - rows_removed + rows_added,
    )
    rows_after = row_count(warehouse.publish(staged, affected_partitions).pieces)
    warehouse.create_daily_view()

    result = MergeResult(
        load_id,
        row_count(partitions),
        rows_removed,
        rows_added,
        rows_after,
        outdated_df.drop("piece"),
    )
    log.info("Merged a delivery into %s: %s", warehouse.name, result)
    return result
