"""Warehouse maintenance: compact small files and reapply the current cleaning rules to stored rows."""

import logging
from collections import defaultdict
from dataclasses import dataclass, replace
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.cleaning.cells import nullify_missing_values
from stoplake.cleaning.raw import (
    DEFAULT_CONFIG,
    MISSING_PLACEHOLDERS,
    CleanConfig,
    clean_values,
)
from stoplake.concurrency import map_concurrently
from stoplake.functions.text import to_plain_string
from stoplake.operators.frames import local_frame, filter_not_null, union_all
from stoplake.schema import DERIVED_TYPES, MONTH_PARTITION, STOP_TYPES, WAREHOUSE_TYPES
from stoplake.session import (
    RUNTIME_SETTINGS,
    SMALL_PARTITION_SETTINGS,
    temporary_defaults,
)
from stoplake.sources.datasets import overwrite_dataset
from stoplake.sources.warehouse import (
    STORED_TYPES,
    Warehouse,
    in_partitions,
    partition_key,
)
from stoplake.sources.warehouse_versions import Partition, row_count
from stoplake.verification import RowCountMismatch, verify_row_count

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 << 20

# Parquet reads columns independently, and a few per scan keeps the generated method small enough for the JVM to compile.
_COLUMNS_PER_SCAN = 4
# Scan derived columns with their source column so that it is parsed only once.
_DATE_TIME_COLUMNS = (
    "date_of_stop",
    "day_of_week",
    "month",
    "year_of_stop",
    "time_of_stop",
    "stop_hour",
    "time_of_day",
)

# Size limit for inlining a column's distinct changes in the query plan. Above it, the cleaning rules are re-evaluated.
_MAX_LOOKUP_BYTES = 16 << 10


@dataclass(frozen=True)
class CompactionResult:
    """Metrics for a compaction run."""

    months_rewritten: int
    files_before: int
    files_after: int


def compact(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact each fragmented month into files of about ``target_bytes`` each, leaving other months unchanged.

    The new files replace the old ones only if row counts and checksums match.
    """
    warehouse.open()
    partitions = warehouse.pieces()
    by_month = defaultdict(list)
    for partition in partitions:
        by_month[partition.month].append(partition)
    target_counts = {
        month: ceil(sum(partition.size for partition in group) / target_bytes)
        for month, group in by_month.items()
    }
    compaction_plan = {
        month: count
        for month, count in target_counts.items()
        if _is_fragmented(by_month[month], count, target_bytes)
    }
    if not compaction_plan:
        return CompactionResult(0, _count_files(partitions), _count_files(partitions))

    old_partitions = [
        partition for partition in partitions if partition.month in compaction_plan
    ]
    rows = warehouse.rows().filter(in_partitions(old_partitions))
    staged = warehouse.stage(
        _repartition_by_output_file(rows, compaction_plan), rebalance=False
    )
    old_checksums, new_checksums = map_concurrently(
        warehouse.spark, _compute_checksums, (rows, warehouse.staged_rows(staged))
    )
    if old_checksums != new_checksums:
        raise RowCountMismatch(
            f"Compacting {warehouse.name} changed rows in {sorted({row[0] for row in old_checksums ^ new_checksums})}."
        )
    version = warehouse.publish(
        [replace(partition, packed_to=target_bytes) for partition in staged],
        old_partitions,
    )
    result = CompactionResult(
        len(compaction_plan), _count_files(partitions), _count_files(version.pieces)
    )
    log.info("Compacted %s: %s", warehouse.name, result)
    return result


def get_month_partition_stats(warehouse: Warehouse) -> DataFrame:
    """Return the start date, row count, date range and id range for each partition month."""
    by_month = warehouse.rows().groupBy(MONTH_PARTITION)
    return by_month.agg(
        F.trunc(F.min("date_of_stop"), "month").alias("month_start"),
        F.count("*").alias("row_count"),
        F.min("date_of_stop").alias("first_date"),
        F.max("date_of_stop").alias("last_date"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    ).drop(MONTH_PARTITION)


def reclean(
    warehouse: Warehouse, log_path: str, config: CleanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reapply the cleaning rules to all stored values, write a change log to ``log_path`` and return it.

    Missing-value placeholders from earlier runs become null. All rows and ids are preserved, and only partitions with
    changes are rewritten. The change log is fully written before the table is modified.
    """
    warehouse.open()
    recleaned_df = _reapply_cleaning_rules(warehouse.rows(), config)
    change_log = overwrite_dataset(_build_change_log(recleaned_df), log_path)
    changed_keys = set(change_log.agg(F.collect_set("piece")).first()[0])
    if old_partitions := [
        partition for partition in warehouse.pieces() if partition.key in changed_keys
    ]:
        corrected_df = recleaned_df.filter(in_partitions(old_partitions)).withColumns(
            _build_lookups_from_log(change_log)
        )
        with temporary_defaults(
            warehouse.spark, RUNTIME_SETTINGS | SMALL_PARTITION_SETTINGS
        ):
            # Skip the rebalance because the rows are already partitioned by month.
            staged = warehouse.stage(corrected_df, rebalance=False)
        verify_row_count(
            f"Recleaned pieces of {warehouse.name}",
            row_count(staged),
            row_count(old_partitions),
        )
        warehouse.publish(staged, old_partitions)
    return change_log.drop("piece")


def _count_files(partitions: list[Partition] | tuple[Partition, ...]) -> int:
    return sum(partition.files for partition in partitions)


def _is_fragmented(
    partitions: list[Partition], target_count: int, target_bytes: int
) -> bool:
    """Check if a month has too many files. Skip compacted months, even if their better compression now allows fewer."""
    return _count_files(partitions) > target_count and not (
        len(partitions) == 1 and partitions[0].packed_to >= target_bytes
    )


def _repartition_by_output_file(
    rows: DataFrame, files_by_month: dict[int, int]
) -> DataFrame:
    file_ranges, total_files = [], 0
    for month, count in files_by_month.items():
        file_ranges.append((month, total_files, count))
        total_files += count
    ranges_df = F.broadcast(
        local_frame(
            rows.sparkSession,
            file_ranges,
            f"{MONTH_PARTITION} int, first int, files int",
        )
    )
    file_index = F.col("first") + F.pmod(F.hash("id"), "files")
    return rows.join(ranges_df, MONTH_PARTITION).repartitionById(
        total_files, file_index
    )


def _compute_checksums(rows: DataFrame) -> set[tuple]:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*STORED_TYPES, *map(F.isnull, STORED_TYPES)).cast(
        "decimal(20,0)"
    )
    return set(
        map(
            tuple,
            rows.groupBy(MONTH_PARTITION).agg(F.count("*"), F.sum(row_hash)).collect(),
        )
    )


def _column_as_string(rows: DataFrame, name: str) -> Column:
    return to_plain_string(F.col(name), rows.schema[name].dataType)


def _reapply_cleaning_rules(rows: DataFrame, config: CleanConfig) -> DataFrame:
    """Reclean the rows, keeping each original value in an ``old_<name>`` column."""
    string_exprs = {name: _column_as_string(rows, name) for name in STOP_TYPES}
    string_exprs |= {
        name: F.nullif(string_exprs[name], F.lit(placeholder))
        for name, placeholder in MISSING_PLACEHOLDERS.items()
    }
    stored_df = rows.withColumns({f"old_{name}": F.col(name) for name in STOP_TYPES})
    string_columns = [
        name for name, data_type in STOP_TYPES.items() if data_type == "string"
    ]
    cleaned_df = clean_values(
        nullify_missing_values(stored_df.withColumns(string_exprs), string_columns),
        config,
    )
    return cleaned_df.withColumns(
        {name: F.col(name).cast(WAREHOUSE_TYPES[name]) for name in STOP_TYPES}
    )


def _build_change_log(recleaned_df: DataFrame) -> DataFrame:
    """Return one row per changed value. Values are compared in their native types, so only changes are cast to string."""

    def build_change_entry(name: str) -> Column:
        old = _column_as_string(recleaned_df, f"old_{name}")
        new = _column_as_string(recleaned_df, name)
        entry = F.struct(
            F.lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return F.when(~F.col(name).eqNullSafe(F.col(f"old_{name}")), entry)

    scans = (
        recleaned_df.select(
            "id",
            F.explode(F.array(*map(build_change_entry, names))).alias("change"),
            partition_key().alias("piece"),
        )
        for names in batched(
            dict.fromkeys((*_DATE_TIME_COLUMNS, *STOP_TYPES)), _COLUMNS_PER_SCAN
        )
    )
    return filter_not_null(union_all(scans), "change").select("id", "change.*", "piece")


def _build_lookups_from_log(change_log: DataFrame) -> dict[str, Column]:
    """Build replacement expressions for columns with few or no distinct changes, to avoid cleaning them twice.

    Equal inputs give equal outputs, except in derived columns, where the new value is not a function of the old one.
    """
    distinct_changes = change_log.select(
        "column_name", "old_value", "new_value"
    ).distinct()
    total_bytes = F.sum(F.octet_length(F.concat_ws(",", *distinct_changes.columns)))
    bytes_by_column = dict(
        distinct_changes.groupBy("column_name").agg(total_bytes).collect()
    )
    lookups = {
        name: {}
        for name in bytes_by_column
        if bytes_by_column[name] <= _MAX_LOOKUP_BYTES and name not in DERIVED_TYPES
    }
    lookup_df = distinct_changes.filter(F.col("column_name").isin(list(lookups)))
    # Hex-encode the values so that invalid UTF-8 also reaches the query plan unchanged.
    for name, old, new in lookup_df.select(
        "column_name", F.hex("old_value"), F.hex("new_value")
    ).collect():
        lookups[name][old] = new
    unchanged = {
        name: F.col(f"old_{name}") for name in STOP_TYPES if name not in bytes_by_column
    }
    return unchanged | {
        name: _replace_from_lookup(name, lookup) for name, lookup in lookups.items()
    }


def _replace_from_lookup(name: str, lookup: dict[str | None, str | None]) -> Column:
    """Replace a stored column's values using an old-to-new lookup of hex-encoded strings, with None for null."""

    def to_sql_literal(hex_value: str | None) -> str:
        string_sql = (
            "NULL" if hex_value is None else f"CAST(unhex('{hex_value}') AS string)"
        )
        return f"CAST({string_sql} AS {WAREHOUSE_TYPES[name]})"

    stored_value = F.col(f"old_{name}")
    corrected = F.when(stored_value.isNull(), F.expr(to_sql_literal(lookup.get(None))))
    if entries := {
        to_sql_literal(old): to_sql_literal(new)
        for old, new in lookup.items()
        if old is not None
    }:
        keys_sql = ", ".join(entries)
        values_sql = ", ".join(entries.values())
        replacement = F.expr(
            f"map_from_arrays(array({keys_sql}), array({values_sql}))"
        )[stored_value]
        corrected = corrected.when(F.expr(f"old_{name} IN ({keys_sql})"), replacement)
    return corrected.otherwise(stored_value)
