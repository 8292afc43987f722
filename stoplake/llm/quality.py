"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labellers vote on every document, and expectation-maximisation turns their votes into the probability that it
is high quality. These soft labels train a logistic regression scorer on hashed word and word-shape features, which
generalises to texts on which the labellers abstain or disagree.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.llm.arrays import mix64, hash_ngrams, is_run_start
from stoplake.llm.documents import text_or_empty
from stoplake.llm.tasks import map_texts, chunk_slices
from stoplake.llm.weak_labels import (
    LabelModel,
    default_labellers,
    fit_label_model,
    apply_labellers,
)
from stoplake.llm.words import split_at_whitespace
from stoplake.workspace import materialize

_FEATURE_BITS = 16
NUM_FEATURES = 1 << _FEATURE_BITS

# Word shapes map uppercase letters to "A", digits to "0", and lowercase letters and non-ASCII bytes to "a".
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[0x80:] = ord("a")
_ROWS_PER_FOLD = 2_000
_REGULARIZATION_STRENGTH = 1e-4
_GRADIENT_STEPS = 120


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model, its labeller names, and the scorer trained on its soft labels."""

    labellers: tuple[str, ...]
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return the probability that the full ``text`` is high quality. Null texts and texts without words score 0."""
        weights = self.weights.astype(np.float32)
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> np.ndarray:
            rows, features, values = extract_hashed_features(texts)
            logits = (
                np.bincount(rows, weights[features] * values, len(texts)) + intercept
            )
            has_words = np.bincount(rows, minlength=len(texts)) > 0
            return np.round(_sigmoid(logits) * has_words, 6)

        return map_texts(text_or_empty(), predict_proba, "double")

    def with_quality(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_score`` and a ``keep`` flag that is true when the score is at least ``threshold``.

        Rows are scored independently, so duplicate rows and null ids are preserved and empty input gives empty output.
        Existing columns with either of the new names are replaced; all others are preserved.
        """
        scored = docs.withColumn("quality_score", self.score())
        return scored.withColumn("keep", F.col("quality_score") >= threshold)

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to the rows that ``with_quality`` would flag as ``keep``, without adding columns."""
        return docs.filter(self.score() >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    max_training_rows: int = 20_000,
) -> QualityModel:
    """Fit the label model on the votes of all documents, and the scorer on at most ``max_training_rows`` texts.

    The training sample is the distinct texts with the lowest hashes, so it is deduplicated and deterministic. Null
    texts and texts without words are excluded; if no texts remain, the model accepts every text that has words.
    """
    labellers = default_labellers() if labellers is None else labellers
    votes = materialize(apply_labellers(docs, labellers), "votes")
    vote_counts = votes.groupBy("votes").count().toArrow()
    label_model = fit_label_model(
        _vote_matrix(vote_counts, len(labellers)), vote_counts["count"].to_numpy()
    )
    if not len(vote_counts):
        return QualityModel(tuple(labellers), label_model, np.zeros(NUM_FEATURES), 0.0)

    sample = _sample_by_lowest_hash(votes, max_training_rows).toArrow()
    soft_labels = label_model.posterior(_vote_matrix(sample, len(labellers))).clip(
        1e-4, 1 - 1e-4
    )
    labels = docs.sparkSession.createDataFrame(
        pa.table({"content": sample["content"], "good": soft_labels})
    )
    texts = docs.select(text_or_empty().alias("text")).withColumn(
        "content", F.xxhash64("text")
    )
    labelled = texts.join(F.broadcast(labels), "content").dropDuplicates(["content"])
    parameters = _fit_scorer(labelled, folds=math.ceil(len(sample) / _ROWS_PER_FOLD))
    return QualityModel(
        tuple(labellers), label_model, parameters[:-1], float(parameters[-1])
    )


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix as COO arrays (row, feature, value), sorted by row and feature.

    Each word yields three features: its hash, its shape (first byte and last two bytes), and whether it repeats the
    previous word or ends a bigram that is repeated in the text. Values are the square root of the feature count divided
    by the text's word count, which normalises for text length.
    """
    words = split_at_whitespace(texts)
    hashes = words.hashes()
    rows = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
    shape_offsets = (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    )
    shapes = sum(
        _BYTE_SHAPES[words.data[offsets]] << 8 * i
        for i, offsets in enumerate(shape_offsets, start=1)
    )

    row_salted_hashes = hashes + mix64(rows)
    bigrams = hash_ngrams(row_salted_hashes, 2)
    order = np.argsort(bigrams)
    repetition_flags = (~is_run_start(row_salted_hashes)).astype(np.uint64)
    repetition_flags[order[~is_run_start(bigrams[order])] + 1] += 2

    features = (
        np.stack([hashes, mix64(shapes), mix64(repetition_flags)]) >> 64 - _FEATURE_BITS
    )
    entries, counts = np.unique(
        (rows << _FEATURE_BITS | features).view(np.int64), return_counts=True
    )
    entry_rows = entries >> _FEATURE_BITS
    return (
        entry_rows,
        entries & NUM_FEATURES - 1,
        np.sqrt(counts / words.counts[entry_rows]),
    )


def _sample_by_lowest_hash(votes: DataFrame, sample_size: int) -> DataFrame:
    """Sample the lowest distinct hashes. Hashes are uniform, so prefilter to about 2x the sample before shuffling."""
    (num_texts,) = votes.agg(F.approx_count_distinct("content")).first()
    max_hash = min(2**64 * (2 * sample_size + 100) // num_texts, 2**64 - 1) - 2**63
    return (
        votes.filter(F.col("content") <= max_hash)
        .distinct()
        .orderBy("content")
        .limit(sample_size)
    )


def _vote_matrix(table: pa.Table, num_labellers: int) -> np.ndarray:
    return (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, num_labellers)
    )


def _fit_scorer(labelled: DataFrame, folds: int) -> np.ndarray:
    """Fit one model per fold and return the averaged weights, with the intercept last (Mann et al., 2009)."""

    def fit_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, labels = [], []
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in chunk_slices(batch["text"])
            ):
                rows, features, values = extract_hashed_features(chunk["text"])
                entries.append((rows + len(labels), features, values))
                labels += chunk["good"].to_pylist()
        parameters = _logistic_regression(
            *map(np.concatenate, zip(*entries, strict=True)), np.array(labels)
        )
        yield pa.record_batch(
            {"texts": [len(labels)], "parameters": [parameters.tobytes()]}
        )

    by_fold = labelled.withColumn("fold", F.pmod("content", F.lit(folds))).groupBy(
        "fold"
    )
    fits = by_fold.applyInArrow(fit_fold, "texts long, parameters binary").collect()
    return np.average(
        [np.frombuffer(fit.parameters) for fit in fits],
        axis=0,
        weights=[fit.texts for fit in fits],
    )


def _logistic_regression(
    rows: np.ndarray, features: np.ndarray, values: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Minimise L2-regularised cross-entropy against the soft ``labels`` using Nesterov accelerated gradient.

    A feature vector, including the intercept, has a squared norm of about 4, so a step size of 1 is safe.
    """
    row_starts = np.flatnonzero(is_run_start(rows))
    current = lookahead = np.zeros(NUM_FEATURES + 1)
    for step in range(_GRADIENT_STEPS):
        errors = (
            _sigmoid(
                np.add.reduceat(lookahead[features] * values, row_starts)
                + lookahead[-1]
            )
            - labels
        ) / len(labels)
        grad = (
            np.bincount(features, errors[rows] * values, NUM_FEATURES)
            + _REGULARIZATION_STRENGTH * lookahead[:-1]
        )
        previous = current
        current = lookahead - np.append(grad, errors.sum())
        lookahead = current + step / (step + 3) * (current - previous)
    return current


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
