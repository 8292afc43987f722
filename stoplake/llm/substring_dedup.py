"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

1. Build a count-min sketch of the word windows in each part of the corpus, and merge them to find the *candidates*:
   windows with an estimated count of at least two. The sketch never underestimates, so all other windows are unique.
2. Group the candidates by their words. Those that occur only once are false positives.
3. Remove the words covered by the remaining candidates.

Only false positives have to be joined back to their documents, so even a passage shared by a third of the corpus costs
just one partial count per task. The texts are written once to a bucketed table and never shuffled.
"""

import math
from collections.abc import Iterator
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.llm import count_min
from stoplake.llm.arrays import concat_ranges, hash_ngrams, sliding_reduce, is_run_start
from stoplake.llm.count_min import PartitionSketch, SketchShape
from stoplake.llm.documents import doc_id, text_or_empty
from stoplake.llm.tasks import chunk_slices
from stoplake.llm.words import split_at_whitespace
from stoplake.workspace import materialize, scratch_path

_ANCHOR_WORDS = 4
_SPAN_WINDOWS = 64
_SPAN_SCHEMA = "anchor long, words string, part long, first long"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    shape: SketchShape = SketchShape(),
    part_bytes: int = 4 << 20,
    anchor_spans: int = 1_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by spaces) for each row.

    A word is removed if it is covered by a window of ``window_words`` words that also occurs elsewhere, in the same
    document or another. All occurrences are removed, and duplicates are detected on the original input. ``shape``,
    ``part_bytes`` and ``anchor_spans`` control memory use per task; they never affect the result.

    Null and empty texts have no words, texts shorter than a window keep all their words, and long texts are never
    split. Duplicate rows count as repeats of each other and each get an output row, as do rows with null ids. Empty
    input gives empty output, and other columns are ignored.
    """
    parts = _write_bucketed_texts(docs, part_bytes)
    total_words = parts.agg(F.sum("n_words")).first()[0] or 0
    shards = max(math.ceil(total_words / shape.shard_items), _shuffle_partitions(docs))

    def build_sketch(rows: pa.Table) -> pa.Table:
        return _PartWindows(rows, window_words, shards).sketch.rows(
            rows["part"][0].as_py()
        )

    def extract_spans(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        part = _PartWindows(rows, window_words, shards)
        return part.spans(part.suspects(estimates))

    def remove_duplicates(rows: pa.Table, findings: pa.Table) -> pa.Table:
        part = _PartWindows(rows, window_words, shards)
        candidates = part.suspects(findings.filter(findings["shard"].is_valid()))
        return part.without(
            candidates[~np.isin(candidates, findings["first"].drop_null().to_numpy())]
        )

    sketches = parts.groupBy("part").applyInArrow(build_sketch, count_min.SKETCH_SCHEMA)
    estimates = materialize(count_min.merge_sketches(sketches, shape), "estimates")
    spans = (
        parts.groupBy("part")
        .cogroup(estimates.groupBy("part"))
        .applyInArrow(extract_spans, _SPAN_SCHEMA)
    )
    findings = estimates.unionByName(
        _find_false_positives(spans, window_words, anchor_spans),
        allowMissingColumns=True,
    )
    cogrouped = parts.groupBy("part").cogroup(findings.groupBy("part"))
    return cogrouped.applyInArrow(
        remove_duplicates, "doc_id long, n_words long, n_removed long, text string"
    )


class _PartWindows:
    """Sliding word windows over one part's texts, each identified by the index of its first word within the part."""

    def __init__(self, rows: pa.Table, width: int, shards: int):
        self.rows, self.width = rows.sort_by("row"), width
        self.words = split_at_whitespace(self.rows["text"].combine_chunks())
        self.hashes = self.words.hashes()
        window_counts = np.maximum(self.words.counts - width + 1, 0)
        self.windows = np.repeat(self.words.bounds[:-1], window_counts) + concat_ranges(
            window_counts
        )
        self.sketch = PartitionSketch(
            hash_ngrams(self.hashes, width)[self.windows], shards
        )

    def suspects(self, estimates: pa.Table) -> np.ndarray:
        """Return the candidate duplicates: windows with an estimated count of at least two in the merged sketch."""
        return self.windows[self.sketch.estimated_repeated(estimates)]

    def spans(self, windows: np.ndarray) -> pa.Table:
        """Return the words of ``windows``, merging adjacent windows with the same anchor into one span.

        A window's anchor is the minimum hash of its short n-grams (a minimizer; Roberts et al., 2004). Identical
        windows share an anchor, as do most adjacent ones, so spans take a tenth of the space of individual windows.
        """
        ngram_size = min(_ANCHOR_WORDS, self.width)
        anchors = sliding_reduce(
            hash_ngrams(self.hashes, ngram_size),
            self.width - ngram_size + 1,
            np.minimum,
        )[windows]
        run_starts = np.flatnonzero(
            is_run_start(anchors) | is_run_start(windows - np.arange(len(windows)))
        )
        span_starts = np.flatnonzero(
            concat_ranges(np.diff(run_starts, append=len(windows))) % _SPAN_WINDOWS == 0
        )
        word_starts = windows[span_starts]
        word_ends = (
            word_starts + np.diff(span_starts, append=len(windows)) + self.width - 1
        )

        joined_bytes, offsets = self.words.spaced(self._covered(windows))
        text = joined_bytes.tobytes()
        words = [
            text[start : end - 1]
            for start, end in zip(offsets[word_starts], offsets[word_ends], strict=True)
        ]
        return pa.table(
            {
                "anchor": anchors[span_starts].view(np.int64),
                "words": pa.array(words, pa.string()),
                "part": pa.repeat(self.rows["part"][0], len(span_starts)),
                "first": word_starts,
            }
        )

    def without(self, windows: np.ndarray) -> pa.Table:
        """Return the documents with all words covered by ``windows`` removed."""
        is_removed = self._covered(windows)
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_words": self.words.counts,
                "n_removed": np.diff(
                    np.concatenate([[0], np.cumsum(is_removed)])[self.words.bounds]
                ),
                "text": self.words.texts(~is_removed),
            }
        )

    def _covered(self, windows: np.ndarray) -> np.ndarray:
        coverage_deltas = np.zeros(len(self.hashes) + 1, np.int32)
        coverage_deltas[windows] = 1
        coverage_deltas[windows + self.width] -= 1
        return np.cumsum(coverage_deltas[:-1]) > 0


def _find_false_positives(spans: DataFrame, width: int, anchor_spans: int) -> DataFrame:
    """Return the ``part`` and ``first`` word index of each candidate window that occurs only once."""
    aggs = [
        F.sum("copies").alias("copies"),
        F.min("part").alias("part"),
        F.min("first").alias("first"),
    ]
    distinct = (
        spans.withColumn("copies", F.lit(1)).groupBy("anchor", "words").agg(*aggs)
    )
    distinct = materialize(distinct, "spans", compression="zstd")
    hot_keys = materialize(
        distinct.groupBy("anchor").count().filter(F.col("count") > anchor_spans),
        "crowded-anchors",
    )

    def find_unique_windows(df: DataFrame) -> DataFrame:
        starts = F.sequence(F.lit(1), F.size("words") - width + 1)
        windows = F.transform(
            starts, lambda start: F.array_join(F.slice("words", start, width), " ")
        )
        tokens = df.withColumn("words", F.split("words", " "))
        exploded = tokens.select(
            "anchor",
            "copies",
            "part",
            "first",
            F.posexplode(windows).alias("offset", "window"),
        )
        counts = (
            exploded.withColumn("first", F.col("first") + F.col("offset"))
            .groupBy("anchor", "window")
            .agg(*aggs)
        )
        return counts.filter(F.col("copies") == 1).select("part", "first")

    # Spans partitioned by anchor aggregate locally. Windows of hot anchors are shuffled individually to avoid skew.
    non_skewed = distinct.join(hot_keys, "anchor", "left_anti").repartition(
        _shuffle_partitions(spans), "anchor"
    )
    skewed = distinct.join(hot_keys, "anchor", "left_semi").repartition("words")
    return find_unique_windows(non_skewed).union(find_unique_windows(skewed))


def _write_bucketed_texts(docs: DataFrame, part_bytes: int) -> DataFrame:
    """Write the texts in parts of about ``part_bytes`` to a bucketed table, so grouping by ``part`` needs no shuffle."""

    def assign_part_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in (
                batch[row_slice]
                for row_slice in chunk_slices(batch["text"], part_bytes)
            ):
                part = part.append_column(
                    "n_words", pa.array(split_at_whitespace(part["text"]).counts)
                )
                yield part.append_column("part", pa.repeat(next(part_ids), len(part)))

    spark = docs.sparkSession
    table_name = f"stoplake_parts_{uuid4().hex}"
    texts = docs.select(
        doc_id(),
        text_or_empty().alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    parts = texts.mapInArrow(
        assign_part_ids, "doc_id long, text string, row long, n_words long, part long"
    )
    num_buckets = min(
        _shuffle_partitions(docs),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = parts.write.bucketBy(num_buckets, "part").options(
        path=scratch_path(spark, "parts"), compression="zstd"
    )
    writer.saveAsTable(table_name, format="parquet")
    bucketed = spark.table(table_name)
    # The table is external, so the DataFrame keeps its files and bucketing after the catalog entry is dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
