"""Detect documents that contain verbatim or paraphrased benchmark items.

Documents and items are split into overlapping passages and compared by cosine similarity in a latent semantic space. A
candidate must then share a long word subsequence with a passage of the item, or a shorter one together with the item's
answer. That passage may start at any word, so verification does not depend on the item's passage boundaries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stoplake.llm.documents import document_key, pack_records, text_or_empty
from stoplake.llm.latent_space import LatentSpace, fit_latent_space
from stoplake.llm.passages import PASSAGE_WORDS, Passages, split_into_passages
from stoplake.llm.tasks import map_texts
from stoplake.operators.frames import union_all
from stoplake.workspace import materialize

_MATCHES_SCHEMA = "array<struct<item_id: long, overlap: double, cosine: double, answer_found: boolean, word: long>>"
_STRIDE = PASSAGE_WORDS // 2
# With this stride, any quotation of up to three quarters of a passage is fully contained in one item passage.
_ITEM_STRIDE = PASSAGE_WORDS // 4
# An item without an answer is treated as a cloze task, using this many trailing words as the answer.
_CLOZE_WORDS = 4
_SCORES_PER_BATCH = 1 << 18
_ITEM_OVERHEAD = 64


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a document passage as a leak of a benchmark passage.

    ``candidate_share``: minimum cosine similarity, as a fraction of that expected for a verbatim quotation.
    ``overlap``: minimum common subsequence length, as a fraction of the benchmark passage's word count.
    ``overlap_with_answer``: minimum overlap when the item's answer appears nearby.
    ``common_words``: minimum common subsequence length in words. Shorter items must match in full.
    ``item_words``: minimum item length in words. Shorter items often occur by chance and are never matched.
    """

    candidate_share: float = 0.35
    overlap: float = 0.65
    overlap_with_answer: float = 0.45
    common_words: int = 8
    item_words: int = 5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer_column: str | None = None,
    space: LatentSpace | None = None,
    block_characters: int = 4 << 20,
) -> DataFrame:
    """Return the best-matching passage for each document and each ``benchmark`` item (item_id, text) it contains.

    The columns are ``doc_id``, ``item_id``, ``overlap``, ``cosine``, ``answer_found``, the passage's starting ``word``
    offset, and the document's ``identity``. Matching ignores case and punctuation. ``space`` defaults to
    ``fit_latent_space`` on the two tables. The benchmark is broadcast in blocks of up to ``block_characters`` plus one
    item, and the corpus is scanned once per block; no text is shuffled.

    Null or empty texts and items never match, and long ones are not truncated. Null ids are preserved. Duplicate rows
    and items produce a single row. The result is empty if either input is empty. Other columns are ignored.
    """
    space = space or fit_latent_space(docs, benchmark)
    answer = text_or_empty(answer_column) if answer_column else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        text_or_empty().alias("text"),
        answer.alias("answer"),
    )
    matches = union_all(
        _find_block_matches(docs, block, space, rules)
        for block in _iter_item_blocks(items, block_characters)
    )
    best_match = F.max(F.struct("overlap", "cosine", "answer_found", "word")).alias(
        "best"
    )
    return (
        matches.groupBy("identity", "item_id")
        .agg(best_match)
        .select("identity.doc_id", "item_id", "best.*", "identity")
    )


def summarize_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the leak count ``n_items`` and the maximum ``overlap`` per row of ``docs``."""
    leak_stats = leaks.groupBy("identity").agg(
        F.count("*").alias("n_items"), F.max("overlap").alias("overlap")
    )
    report = (
        docs.select(document_key())
        .join(leak_stats, "identity", "left")
        .fillna(0, ["n_items", "overlap"])
    )
    return report.select(
        "identity.doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "overlap",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no leaks, unchanged."""
    contaminated_keys = materialize(
        leaks.select("identity").distinct(), "leaking-documents"
    )
    return (
        pack_records(docs, document_key())
        .join(contaminated_keys, "identity", "left_anti")
        .select("record.*")
    )


def common_subsequence_length(left: Sequence, right: Sequence) -> int:
    """Return the longest common subsequence (LCS) length using a bit-parallel algorithm (Crochemore et al., 2001)."""
    position_masks: dict = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = unmatched = (1 << len(left)) - 1
    for word_mask in filter(None, map(position_masks.get, right)):
        matched = unmatched & word_mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(left) - unmatched.bit_count()


def _iter_item_blocks(items: DataFrame, block_characters: int) -> Iterator[list[Row]]:
    block, size = [], 0
    for item in items.toLocalIterator():
        if size >= block_characters:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + len(item.answer) + _ITEM_OVERHEAD
    yield block


def _find_block_matches(
    docs: DataFrame, block: list[Row], space: LatentSpace, rules: LeakRules
) -> DataFrame:
    """Return every passage in ``docs`` that matches a benchmark item in ``block``."""
    items = split_into_passages(
        pa.array([item.text for item in block], pa.string()), _ITEM_STRIDE
    )
    answers = split_into_passages(
        pa.array([item.answer for item in block], pa.string())
    )
    block_broadcast = docs.sparkSession.sparkContext.broadcast(
        (
            vars(space),
            [item.item_id for item in block],
            tuple(items),
            tuple(answers),
            space.embed(items),
        )
    )

    def find_matches(texts: pa.Array) -> list[list[tuple]]:
        space_fields, item_ids, item_fields, answer_fields, item_embeddings = (
            block_broadcast.value
        )
        items = Passages(*item_fields)
        answers = Passages(*answer_fields)
        passages = split_into_passages(texts, _STRIDE)
        matches_by_doc = [[] for _ in range(len(texts))]
        for passage_idx, target_idx, cosine in _find_candidate_pairs(
            LatentSpace(**space_fields).embed(passages),
            item_embeddings,
            rules.candidate_share,
        ):
            doc_idx = passages.text[passage_idx]
            doc_offset = passages.offset[passage_idx]
            item_idx = items.text[target_idx]
            doc_words = passages.words(doc_idx)
            answer = answers.words(item_idx)
            if leak := _verify_candidate(
                doc_words,
                doc_offset,
                items.words(item_idx),
                items.offset[target_idx],
                answer,
                rules,
            ):
                overlap, answer_found = leak
                matches_by_doc[doc_idx].append(
                    (
                        item_ids[item_idx],
                        overlap,
                        round(cosine, 4),
                        answer_found,
                        doc_offset,
                    )
                )
        return matches_by_doc

    exploded = docs.select(
        document_key(),
        F.explode(map_texts(text_or_empty(), find_matches, _MATCHES_SCHEMA)).alias(
            "match"
        ),
    )
    matches = materialize(exploded.select("identity", "match.*"), "matches")
    block_broadcast.destroy()
    return matches


def _find_candidate_pairs(
    doc_embeddings: tuple[np.ndarray, np.ndarray],
    item_embeddings: tuple[np.ndarray, np.ndarray],
    min_ratio: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield (passage index, benchmark passage index, cosine) where the cosine reaches ``min_ratio`` of a quotation's.

    Similarity is measured between a passage and a benchmark passage's latent projection. For a verbatim quotation among
    unrelated words it equals the ratio of their norms, so short and long items are detected equally reliably.
    """
    (vectors, norms), (targets, target_norms) = doc_embeddings, item_embeddings
    if not targets.size:
        return
    retained_fraction = np.maximum(np.linalg.norm(targets, axis=1), 1e-6)
    projected_norms = retained_fraction * target_norms
    scaled_directions = (targets / (retained_fraction * projected_norms)[:, None]).T
    batch_size = max(_SCORES_PER_BATCH // len(targets), 64)
    for start in range(0, len(vectors), batch_size):
        scores = vectors[start : start + batch_size] @ scaled_directions
        thresholds = min_ratio / norms[start : start + batch_size]
        for row in np.flatnonzero(scores.max(axis=1) >= thresholds).tolist():
            for target_idx in np.flatnonzero(scores[row] >= thresholds[row]).tolist():
                yield start + row, target_idx, float(
                    scores[row, target_idx] * projected_norms[target_idx]
                )


def _verify_candidate(
    doc_words: np.ndarray,
    doc_offset: int,
    item_words: np.ndarray,
    item_offset: int,
    answer: np.ndarray,
    rules: LeakRules,
) -> tuple[float, bool] | None:
    """Return (best overlap, answer found) if the passage at ``doc_offset`` leaks one near ``item_offset``, else None."""
    doc_window = _get_context_window(doc_words, doc_offset)
    item_window = _get_context_window(item_words, item_offset)
    width = min(len(item_words), PASSAGE_WORDS)
    min_lcs_length = max(min(rules.common_words, width), rules.item_words)
    lcs_length = common_subsequence_length(item_window, doc_window)
    # The full window's LCS is an upper bound for any passage in it, so one comparison prunes most candidates.
    if len(item_window) > width and lcs_length / width >= rules.overlap_with_answer:
        starts = range(len(item_window) - width + 1)
        lcs_length = max(
            common_subsequence_length(item_window[i : i + width], doc_window)
            for i in starts
        )
    overlap = lcs_length / width
    if lcs_length < min_lcs_length or overlap < rules.overlap_with_answer:
        return None

    answer = (answer if len(answer) else item_words[-_CLOZE_WORDS:]).tolist()
    item_end = doc_offset - item_offset + len(item_words)
    answer_window = doc_words[
        max(item_end - 2 * PASSAGE_WORDS, 0) : item_end
        + 2 * PASSAGE_WORDS
        + len(answer)
    ].tolist()
    answer_found = any(
        answer_window[i : i + len(answer)] == answer
        for i, word in enumerate(answer_window)
        if word == answer[0]
    )
    return (overlap, answer_found) if answer_found or overlap >= rules.overlap else None


def _get_context_window(words: np.ndarray, start: int) -> list[int]:
    """Return the passage at ``start`` with half a passage of context on each side."""
    return words[max(start - _STRIDE, 0) : start + PASSAGE_WORDS + _STRIDE].tolist()
