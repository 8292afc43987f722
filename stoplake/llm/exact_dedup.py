"""Exact deduplication using an extendible hash index on shared storage.

The index stores each distinct text once, in one Parquet file (page) per bucket. Before a batch is inserted, buckets
that would overflow are split, doubling the directory if needed. Each bucket is then processed by a single task, which
loads the page, resolves hash collisions by chaining and byte comparison, and writes a new page. Stored texts are never
shuffled, and buckets that receive no rows are not rewritten.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplake.llm.documents import doc_id, text_or_empty
from stoplake.llm.hash_directory import KEY_BITS, Bucket, HashDirectory
from stoplake.llm.storage import open_file, publish_version, read_version, write_file
from stoplake.sources import files
from stoplake.workspace import materialize, scratch_path

# Caps the directory at 2 ** MAX_DEPTH slots, enough for 128 TB of distinct text at the default bucket size.
MAX_DEPTH = 22

_PAGE_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "content": pa.large_binary(),
        "size": pa.int64(),
        "doc_id": pa.int64(),
        "length": pa.int64(),
        "copies": pa.int64(),
    }
)
# Task memory overhead per entry, excluding its text.
_ENTRY_BYTES = 500


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find exact duplicate groups in ``docs`` using a temporary index. See ``HashIndex.add`` for the output."""
    return HashIndex(
        docs.sparkSession, scratch_path(docs.sparkSession, "hash-index")
    ).add(docs)


@dataclass(frozen=True)
class HashIndex:
    """A single-writer hash index in ``folder``. Always reopen it with the same ``ignored`` and ``key_bits``.

    Characters matching the ``ignored`` regex are removed before comparison. ``key_bits`` is the hash width; fewer bits
    lengthen the collision chains but do not change results. ``bucket_bytes`` is the memory budget of one bucket's task.
    """

    spark: SparkSession
    folder: str
    ignored: str = r"[\x20\x09-\x0D]+"
    key_bits: int = KEY_BITS
    bucket_bytes: int = 32 << 20

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

        Duplicate groups span all batches added so far. The canonical row of a group has the longest original text in
        code points, with ties broken by smallest id (nulls last); ``kept`` flags rows with that id. Null text is
        treated as empty. Duplicate input rows are each counted and returned. A text larger than a bucket overflows it
        and is still compared in full. An empty batch returns no rows, and extra columns are ignored.

        The batch is committed atomically at the end, so an interrupted run is safe to retry.
        """
        version, directory = self.latest()
        entries = materialize(self._folded(docs), "texts", compression="zstd")
        representatives = entries.filter(F.col("copies") > 0).select(
            "ticket", *_PAGE_SCHEMA.names
        )
        self._make_room(directory, representatives)
        groups = materialize(self._insert(directory, representatives), "groups")

        for bucket_id, page in groups.select("bucket", "page").distinct().collect():
            directory.buckets[bucket_id] = directory.buckets[bucket_id]._replace(
                page=page
            )
        state = {
            "version": version + 1,
            "keys": [self.ignored, self.key_bits],
            "buckets": directory.buckets,
        }
        publish_version(self.spark, f"{self.folder}/directory", version + 1, state)

        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return entries.join(groups, "ticket").select(
            "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
        )

    def latest(self) -> tuple[int, HashDirectory]:
        """Return the latest version (the number of committed batches) and its directory."""
        state = read_version(self.spark, f"{self.folder}/directory")
        if state is None:
            return 0, HashDirectory([Bucket()])
        if state["keys"] != [self.ignored, self.key_bits]:
            raise ValueError(
                f"The index in {self.folder} was built with ignored and key_bits of {state['keys']}."
            )
        return state["version"], HashDirectory(
            [Bucket(*bucket) for bucket in state["buckets"]]
        )

    def _folded(self, docs: DataFrame) -> DataFrame:
        content = F.regexp_replace(text_or_empty(), self.ignored, "").cast("binary")
        texts = docs.select(
            doc_id(),
            F.length(text_or_empty()).cast("long").alias("length"),
            content.alias("content"),
        )
        key = F.shiftleft(
            F.shiftrightunsigned(F.xxhash64("content"), 64 - self.key_bits),
            KEY_BITS - self.key_bits,
        )
        entries = texts.withColumns(
            {
                "key": key,
                "size": F.length("content").cast("long") + _ENTRY_BYTES,
                "text_sha256": F.sha2("content", 256),
                "ticket": F.monotonically_increasing_id(),
                "copies": F.lit(1).cast("long"),
            }
        )
        return entries.mapInArrow(
            _deduplicate_within_batches, entries.schema.toNullable()
        )

    def _make_room(self, directory: HashDirectory, representatives: DataFrame) -> None:
        entries = representatives.select("key", "size")
        if page_paths := {
            f"{self.folder}/pages/{bucket.page}"
            for bucket in directory.buckets
            if bucket.page
        }:
            entries = entries.union(
                self.spark.read.schema(entries.schema).parquet(*page_paths)
            )
        entries = entries.distinct()
        total_bytes = entries.agg(F.sum("size")).first()[0] or 1
        # Use smaller buckets for a small index so that every core gets a task.
        capacity = min(
            self.bucket_bytes,
            1.5 * total_bytes / self.spark.sparkContext.defaultParallelism,
        )
        prefix_bits = min(
            max(math.ceil(math.log2(total_bytes / capacity)) + 2, directory.depth),
            MAX_DEPTH,
        )

        size_by_prefix = (
            entries.groupBy(F.shiftright("key", KEY_BITS - prefix_bits))
            .agg(F.sum("size"))
            .toArrow()
        )
        prefix_loads = np.zeros(1 << prefix_bits, np.int64)
        prefix_loads[size_by_prefix.column(0).to_numpy()] = size_by_prefix.column(
            1
        ).to_numpy()
        directory.split_overfull(prefix_loads, capacity)

    def _insert(
        self, directory: HashDirectory, representatives: DataFrame
    ) -> DataFrame:
        files.make_folder(self.spark, f"{self.folder}/pages")
        pages_uri = files.to_arrow_uri(self.spark, f"{self.folder}/pages")
        broadcast_buckets = self.spark.sparkContext.broadcast(
            [tuple(bucket) for bucket in directory.buckets]
        )

        def upsert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bucket_id = TaskContext.get().partitionId()
            yield from _update_bucket(
                pages_uri,
                bucket_id,
                Bucket(*broadcast_buckets.value[bucket_id]),
                batches,
            )

        slots = pa.table(
            {"slot": np.arange(len(directory.slots)), "bucket": directory.slots}
        )
        bucketed = representatives.withColumn(
            "slot", F.shiftright("key", KEY_BITS - directory.depth)
        )
        bucketed = bucketed.join(F.broadcast(self.spark.createDataFrame(slots)), "slot")
        partitioned = bucketed.repartitionById(len(directory.buckets), "bucket").select(
            *representatives.columns
        )
        return partitioned.mapInArrow(
            upsert,
            "ticket long, keep_id long, group_size long, bucket long, page string",
        )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pick one representative per distinct text in each Arrow batch, to limit skew from large duplicate groups.

    The representative carries the group's count. Other rows get its ``ticket``, null ``content`` and zero ``copies``.
    """
    for batch in batches:
        content_ids = pc.dictionary_encode(batch["content"]).indices.to_numpy()
        sort_order = pc.sort_indices(
            batch, [("length", "descending"), ("doc_id", "ascending")]
        ).to_numpy()
        _, first_indices, counts = np.unique(
            content_ids[sort_order], return_index=True, return_counts=True
        )
        representative_indices = sort_order[first_indices][content_ids]
        is_representative = representative_indices == np.arange(len(batch))
        updated_columns = {
            "ticket": batch["ticket"].take(representative_indices),
            "content": pc.if_else(is_representative, batch["content"], None),
            "copies": counts[content_ids] * is_representative,
        }
        yield pa.record_batch(
            {
                name: updated_columns.get(name, batch[name])
                for name in batch.schema.names
            }
        )


def _update_bucket(
    pages: str, bucket_id: int, bucket: Bucket, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Upsert incoming entries into a bucket, write its new page and yield the duplicate group of each ``ticket``."""
    chains, row_ids, entries = None, [], []
    for batch in batches:
        chains = chains or _read_chains(pages, bucket)
        for incoming in batch.to_pylist():
            row_ids.append(incoming.pop("ticket"))
            entries.append(_upsert_entry(chains[incoming["key"]], incoming))
    if not row_ids:
        return

    # Each task attempt writes a uniquely named file; the directory references only the committed attempt's file.
    page = f"{uuid4().hex}.parquet"
    table = pa.Table.from_pylist(
        [entry for key in sorted(chains) for entry in chains[key]], _PAGE_SCHEMA
    )
    write_file(
        f"{pages}/{page}",
        lambda sink: pq.write_table(
            table, sink, compression="zstd", use_dictionary=False
        ),
    )
    yield pa.record_batch(
        {
            "ticket": row_ids,
            "keep_id": pa.array([entry["doc_id"] for entry in entries], pa.int64()),
            "group_size": [entry["copies"] for entry in entries],
            "bucket": pa.repeat(bucket_id, len(row_ids)),
            "page": pa.repeat(page, len(row_ids)),
        }
    )


def _read_chains(pages: str, bucket: Bucket) -> defaultdict[int, list[dict]]:
    chains = defaultdict(list)
    if bucket.page:
        key_range = bucket.span()
        with open_file(f"{pages}/{bucket.page}") as source:
            table = pq.read_table(
                source,
                filters=[
                    ("key", ">=", key_range.start),
                    ("key", "<=", key_range.stop - 1),
                ],
            )
        for entry in table.to_pylist():
            chains[entry["key"]].append(entry)
    return chains


def _upsert_entry(chain: list[dict], incoming: dict) -> dict:
    """Merge ``incoming`` into the chain entry with identical content, or append it. Return the resulting entry."""
    for entry in chain:
        if entry["content"] == incoming["content"]:
            best = min(
                entry,
                incoming,
                key=lambda row: (
                    -row["length"],
                    row["doc_id"] is None,
                    row["doc_id"] or 0,
                ),
            )
            entry.update(
                doc_id=best["doc_id"],
                length=best["length"],
                copies=entry["copies"] + incoming["copies"],
            )
            return entry
    chain.append(incoming)
    return incoming
