"""Assign records to shards of roughly equal byte size using a fixed number of virtual slots.

A record's slot depends only on the record, and a small, versioned map assigns each slot to a shard. Rebalancing or
changing the number of shards updates the map, so only records in reassigned slots have to move.
"""

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplake.llm.documents import doc_id, document_key, pack_records, text_or_empty
from stoplake.llm.offsets import hash_range_bucket, with_offset
from stoplake.llm.storage import publish_version, read_version
from stoplake.operators.frames import local_frame

PLACEMENT_COLUMNS = ("virtual_slot", "shard", "position")


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, where ``owners[slot]`` is the slot's shard.

    Records are hashed by text, so identical texts share a shard. The exception is the ``scattered`` slots, which
    exceeded the average shard size when the map was created: their records are rehashed by id.
    """

    version: int
    shards: int
    owners: list[int]
    scattered: list[int]

    def slot(self) -> Column:
        """Return a document's virtual slot, which is stable across versions of the map."""
        by_text, by_id = (
            F.pmod(F.xxhash64(key), F.lit(len(self.owners)))
            for key in (text_or_empty(), doc_id())
        )
        return (
            F.when(by_text.isin(self.scattered), by_id).otherwise(by_text).cast("int")
        )


def record_size() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text plus one separator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def create_slot_map(
    docs: DataFrame, folder: str, shards: int, slots: int = 4_096
) -> SlotMap:
    """Balance slots across ``shards`` shards by their size in ``docs`` and save the map to ``folder`` as version 1."""
    _validate_shard_count(shards, slots)
    initial = SlotMap(1, shards, [shards] * slots, [])
    sizes = _slot_bytes(docs, initial)
    if oversized_slots := np.flatnonzero(sizes * shards > sizes.sum()).tolist():
        initial = replace(initial, scattered=oversized_slots)
        sizes = _slot_bytes(docs, initial)
    return _save_slot_map(
        docs.sparkSession,
        folder,
        replace(initial, owners=_balance_slots(initial.owners, sizes, shards, 0)),
    )


def rebalance(
    docs: DataFrame, folder: str, shards: int | None = None, tolerance: float = 0.01
) -> SlotMap:
    """Rebalance the map for the current corpus, optionally changing the shard count, and save it as the next version.

    Slots move from the largest shard to the smallest until their sizes differ by at most ``tolerance`` times the mean,
    or no move improves the balance. All other slots keep their shard.
    """
    current = load_slot_map(docs.sparkSession, folder)
    shards = current.shards if shards is None else shards
    _validate_shard_count(shards, len(current.owners))
    owners = _balance_slots(
        current.owners, _slot_bytes(docs, current), shards, tolerance
    )
    updated = replace(
        current, version=current.version + 1, shards=shards, owners=owners
    )
    return _save_slot_map(docs.sparkSession, folder, updated)


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap:
    """Load the given version of the slot map, defaulting to the latest."""
    if (stored := read_version(spark, folder, version)) is None:
        raise FileNotFoundError(f"There is no such slot map in {folder}.")
    return SlotMap(**stored)


def with_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, a 0-based index per shard in deterministic pseudorandom order.

    Null texts are treated as empty, and texts are never split. Null ids are allowed, and duplicate rows get consecutive
    positions. Empty input gives empty output. Existing columns with the new names are replaced; others are preserved.
    """
    owners = local_frame(
        docs.sparkSession, enumerate(slot_map.owners), "virtual_slot int, shard int"
    )
    records = pack_records(
        docs.drop(*PLACEMENT_COLUMNS),
        slot_map.slot().alias("virtual_slot"),
        F.xxhash64(document_key()).alias("draw"),
    )
    records = records.join(F.broadcast(owners), "virtual_slot")
    sharded = with_offset(
        records,
        "position",
        F.lit(1),
        ["shard"],
        hash_range_bucket("draw"),
        ["draw", "record.doc_id"],
    )
    return sharded.select("record.*", *PLACEMENT_COLUMNS)


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> DataFrame:
    """Write the output of ``with_shards`` to a new folder as Parquet partitioned by shard, and read it back."""
    sharded = with_shards(docs, slot_map)
    sharded.write.partitionBy("shard").parquet(folder, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(folder)


def _validate_shard_count(shards: int, slots: int) -> None:
    if not 1 <= shards <= slots:
        raise ValueError(f"{slots} slots can serve 1 to {slots} shards, not {shards}.")


def _slot_bytes(docs: DataFrame, slot_map: SlotMap) -> np.ndarray:
    sizes = np.zeros(len(slot_map.owners), np.int64)
    for slot, size in docs.groupBy(slot_map.slot()).agg(F.sum(record_size())).collect():
        sizes[slot] = size
    return sizes


def _balance_slots(
    current_owners: list[int], sizes: np.ndarray, shards: int, tolerance: float
) -> list[int]:
    # Give empty slots a small weight so they are also assigned evenly and future records spread across all shards.
    owners = np.array(current_owners)
    weights = sizes + 1 / len(sizes)
    shard_loads = np.bincount(owners, weights, minlength=shards)[:shards]
    for slot in sorted(
        np.flatnonzero(owners >= shards), key=lambda slot: -weights[slot]
    ):
        owners[slot] = shard_loads.argmin()
        shard_loads[owners[slot]] += weights[slot]

    while (imbalance := np.ptp(shard_loads)) > tolerance * shard_loads.mean():
        largest_shard = shard_loads.argmax()
        smallest_shard = shard_loads.argmin()
        movable_slots = np.flatnonzero(
            (owners == largest_shard) & (sizes > 0) & (weights <= imbalance / 2)
        )
        if not len(movable_slots):
            break
        slot = movable_slots[weights[movable_slots].argmax()]
        owners[slot] = smallest_shard
        shard_loads[[largest_shard, smallest_shard]] += [-weights[slot], weights[slot]]
    return owners.tolist()


def _save_slot_map(spark: SparkSession, folder: str, slot_map: SlotMap) -> SlotMap:
    publish_version(spark, folder, slot_map.version, asdict(slot_map))
    return slot_map
