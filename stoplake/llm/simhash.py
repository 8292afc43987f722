"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Fingerprints within Hamming distance d match on at least three of any d + 3 blocks, so joining on every combination of
three blocks finds all such pairs. Oversized buckets are never self-joined. Instead, their remaining bits are split
into blocks recursively until every bucket is small. This terminates because a bucket with n free bits has at most
2 ** n members.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stoplake.llm.arrays import concat_ranges
from stoplake.llm.documents import document_key, replicate_documents, text_or_empty
from stoplake.llm.salting import salted_lookup, with_salt
from stoplake.llm.tasks import map_texts
from stoplake.llm.words import split_at_whitespace
from stoplake.operators.components import with_components
from stoplake.operators.frames import local_frame, union_all
from stoplake.workspace import materialize

_SHARED_BLOCKS = 3
# One mask per bit of a signed long; the last is the sign bit.
_BIT_MASKS = (*(1 << bit for bit in range(63)), -(1 << 63))
# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


class _BlockSelection(NamedTuple):
    """The bit mask that defines a bucket key, and the blocks skipped when selecting it.

    A pair that also matches on a skipped block belongs to an earlier selection, so each pair is emitted only once.
    """

    mask: int = 0
    passed_over: tuple[int, ...] = ()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, a ``kept`` flag and ``identity`` for each row.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits. Each connected component is
    identified by its smallest id (nulls last), and that document is kept. Identical fingerprints collapse into one
    node, so exact duplicates never generate pairs.

    Null and empty texts have fingerprint zero and are matched normally; long texts are not truncated. Rows with the
    same id and text count as one document: each gets an output row with the same ``kept`` flag. Empty input gives empty
    output, and other columns are ignored.
    """
    salted = materialize(
        with_salt(
            compute_fingerprints(docs, shingle_words), F.monotonically_increasing_id()
        ),
        "fingerprints",
    )
    sort_key = F.struct(F.isnull("identity.doc_id").alias("unnamed"), "identity")
    partial_mins = salted.groupBy("fingerprint", "salt").agg(
        F.min(sort_key).alias("first")
    )
    nodes = materialize(
        partial_mins.groupBy("fingerprint").agg(F.min("first").alias("first")), "nodes"
    )
    edges = find_similar_pairs(nodes.select("fingerprint"), max_distance)

    components = materialize(
        with_components(nodes, "fingerprint", edges, task_edge_limit=0), "linked-nodes"
    )
    components = with_salt(components, "fingerprint")
    canonical_docs = components.groupBy("component").agg(
        F.min("first")["identity"].alias("keeper")
    )
    labels = salted_lookup(
        components,
        "component",
        components.select("component", "salt").distinct(),
        canonical_docs,
    )
    return salted_lookup(
        salted, "fingerprint", partial_mins, labels.select("fingerprint", "keeper")
    ).select(
        "identity.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("identity") == F.col("keeper")).alias("kept"),
        "identity",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``near_duplicates`` component, preserving all columns."""
    canonical_keys = (
        near_duplicates(docs, shingle_words, max_distance)
        .filter("kept")
        .select("identity")
        .distinct()
    )
    return replicate_documents(
        docs, document_key(), canonical_keys.withColumn("copies", F.lit(1))
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``identity`` and SimHash ``fingerprint``, the strict bitwise majority of its shingles' XXH64.

    Shingles are sequences of ``shingle_words`` words with ASCII letters lowercased, including duplicates. A shorter
    text forms a single shingle. Each row is hashed in the task that reads it, so no shuffle is needed.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}.")

    def compute_simhash(texts: pa.Array) -> np.ndarray:
        return _majority_bits(*_shingle_hashes(texts, shingle_words))

    return docs.select(
        document_key(),
        map_texts(text_or_empty(), compute_simhash, "long").alias("fingerprint"),
    )


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 256
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of the distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Buckets with more than ``bucket_limit`` members are split further; the limit never affects the result.
    """
    members, selections, pairs = (
        fingerprints.select("fingerprint", F.lit(0).alias("parent")),
        {0: _BlockSelection()},
        [],
    )
    branches = F.sequence(
        F.lit(0), F.lit(math.comb(max_distance + _SHARED_BLOCKS, _SHARED_BLOCKS) - 1)
    )
    while selections:
        refinements = [
            (parent, branch, child)
            for parent, selection in selections.items()
            for branch, child in enumerate(_refine_selection(selection, max_distance))
        ]
        masks = local_frame(
            fingerprints.sparkSession,
            [
                (index, parent, branch, *child)
                for index, (parent, branch, child) in enumerate(refinements)
            ],
            "choice int, parent int, branch int, mask long, passed_over array<long>",
        )
        bucket_key = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")
        exploded = members.withColumn("branch", F.explode(branches))
        entries = exploded.join(F.broadcast(masks), ["parent", "branch"]).select(
            "choice", bucket_key, "fingerprint"
        )
        sizes = entries.groupBy("choice", "key").count()
        oversized = materialize(
            sizes.filter(F.col("count") > max(bucket_limit, 1 << max_distance)),
            "crowded-buckets",
        )
        pairs.append(
            _verify_candidate_pairs(
                entries.join(oversized, ["choice", "key"], "left_anti"),
                masks,
                max_distance,
            )
        )

        selections = {
            index: refinements[index][-1]
            for (index,) in oversized.select("choice").distinct().collect()
        }
        members = entries.join(oversized, ["choice", "key"], "left_semi")
        members = members.select("fingerprint", F.col("choice").alias("parent"))
        members = materialize(members, "crowded-members") if selections else members
    return union_all(pairs)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, concatenated in text order, and the number of shingles per text."""
    words = split_at_whitespace(texts)
    joined_bytes, offsets = words.spaced(np.ones(len(words.starts), bool))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = np.repeat(words.bounds[:-1], shingle_counts) + concat_ranges(
        shingle_counts
    )
    ends = starts + np.repeat(np.minimum(words.counts, shingle_words), shingle_counts)
    spans = map(slice, offsets[starts].data, (offsets[ends] - 1).data)
    shingles = map(joined_bytes.tobytes().lower().__getitem__, spans)
    return (
        np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)),
        shingle_counts,
    )


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each text's hashes, using byte histograms to count eight bits at a time."""
    histogram_offsets = np.repeat(np.arange(len(shingle_counts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(
            histogram_offsets + byte, minlength=256 * len(shingle_counts)
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _refine_selection(
    selection: _BlockSelection, max_distance: int
) -> Iterator[_BlockSelection]:
    """Split the bits outside ``selection`` into blocks and yield each combination that omits ``max_distance`` blocks."""
    free_bits = [bit for bit in _BIT_MASKS if not selection.mask & bit]
    num_blocks = min(max_distance + _SHARED_BLOCKS, len(free_bits))
    blocks = [sum(free_bits[start::num_blocks]) for start in range(num_blocks)]
    for shared in combinations(blocks, num_blocks - max_distance):
        skipped = (
            block for block in blocks[: blocks.index(shared[-1])] if block not in shared
        )
        yield _BlockSelection(
            selection.mask + sum(shared), (*selection.passed_over, *skipped)
        )


def _verify_candidate_pairs(
    entries: DataFrame, masks: DataFrame, max_distance: int
) -> DataFrame:
    left, right = (
        entries.withColumnRenamed("fingerprint", name) for name in ("a", "b")
    )
    differing_bits = F.col("a").bitwiseXOR(F.col("b"))
    pairs = left.join(right, ["choice", "key"]).filter(F.col("a") < F.col("b"))
    pairs = pairs.filter(F.bit_count(differing_bits) <= max_distance).join(
        F.broadcast(masks), "choice"
    )
    return pairs.filter(
        F.forall("passed_over", lambda block: differing_bits.bitwiseAND(block) != 0)
    ).select("a", "b")
