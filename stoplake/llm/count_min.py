"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the data.

Distinguishing unique items from duplicates takes a few counters per item, so no fixed size suits every corpus. This
sketch is sharded: an item's hash selects a shard and a 32-bit probe, and the probe selects one counter in each of the
shard's rows. Each partition builds its own sketch. These are sparse, so they are shuffled as lists of probes. One task
per shard merges them and returns one bit per probe to each partition.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stoplake.llm.arrays import concat_ranges, mix64, is_run_start

SKETCH_SCHEMA = "part long, shard long, probes binary"


@dataclass(frozen=True)
class SketchShape:
    """Dimensions of a shard sized for ``shard_items`` items: ``depth`` rows of ``counters_per_item`` counters per item."""

    shard_items: int = 1 << 20
    depth: int = 5
    counters_per_item: float = 4


class PartitionSketch:
    """A sketch of one partition's 64-bit hashes. Counts saturate at two, so a frequent item adds at most two probes."""

    def __init__(self, hashes: np.ndarray, shards: int):
        keys = ((hashes >> 32) * np.uint64(shards) & np.uint64(0xFFFFFFFF00000000)) | (
            hashes & np.uint64(0xFFFFFFFF)
        )
        self._order = np.argsort(keys)
        keys = keys[self._order]
        self._counted = np.ones(len(keys), bool)
        self._counted[2:] = keys[2:] != keys[:-2]
        self._keys = keys[self._counted]

    def rows(self, partition_id: int) -> pa.Table:
        """Serialize the sketch as ``SKETCH_SCHEMA`` rows, one per non-empty shard."""
        shards = (self._keys >> 32).astype(np.int64)
        shard_starts = np.flatnonzero(is_run_start(shards))
        probes = _split_bytes(
            self._keys.astype("<u4"), 4 * np.diff(shard_starts, append=len(shards))
        )
        return pa.table(
            {
                "part": np.full(len(shard_starts), partition_id),
                "shard": shards[shard_starts],
                "probes": probes,
            }
        )

    def estimated_repeated(self, merged_rows: pa.Table) -> np.ndarray:
        """Flag hashes with an estimated count of at least two, given this partition's rows from ``merge_sketches``."""
        merged_rows = merged_rows.sort_by("shard")
        bits = np.unpackbits(_concat_bytes(merged_rows["repeated"]))[
            _compute_bit_offsets(merged_rows["probes"].to_numpy())
        ]
        is_repeated = np.empty(len(self._order), bool)
        is_repeated[self._order] = bits[np.cumsum(self._counted) - 1]
        return is_repeated


def merge_sketches(sketches: DataFrame, shape: SketchShape) -> DataFrame:
    """Merge partition sketches into one bitmap per ``part`` and shard, flagging probes estimated to repeat."""

    def merge_shard(rows: pa.Table) -> pa.Table:
        probes = _concat_bytes(rows["probes"]).view("<u4").astype(np.uint64)
        width = np.uint64(max(len(probes) * shape.counters_per_item, 1))
        is_repeated = np.ones(len(probes), bool)
        for row in range(shape.depth):
            buckets = ((mix64(probes + np.uint64(row << 32)) >> 32) * width >> 32).view(
                np.int64
            )
            is_repeated &= (np.bincount(buckets) >= 2)[buckets]

        probe_counts = pc.binary_length(rows["probes"]).to_numpy().astype(np.int64) // 4
        bits = np.zeros(len(probes) + 8 * len(probe_counts), bool)
        bits[_compute_bit_offsets(probe_counts)] = is_repeated
        bitmaps = _split_bytes(np.packbits(bits), (probe_counts + 7) // 8)
        return pa.table(
            {
                "part": rows["part"],
                "shard": rows["shard"],
                "probes": probe_counts,
                "repeated": bitmaps,
            }
        )

    return sketches.groupBy("shard").applyInArrow(
        merge_shard, "part long, shard long, probes long, repeated binary"
    )


def _compute_bit_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offset of every bit in consecutive byte-aligned bitmaps of the given sizes."""
    padded_sizes = (sizes + 7) // 8 * 8
    return np.repeat(np.cumsum(padded_sizes) - padded_sizes, sizes) + concat_ranges(
        sizes
    )


def _split_bytes(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split the bytes of ``data`` into binary values of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _concat_bytes(values: pa.ChunkedArray) -> np.ndarray:
    """Concatenate binary values into a single byte array."""
    list_array = pa.ListArray.from_arrays(
        [0, len(values)], values.cast(pa.binary()).combine_chunks()
    )
    return np.frombuffer(pc.binary_join(list_array, b"")[0].as_py(), np.uint8)
