"""Latent semantic analysis using a distributed randomised SVD of TF-IDF passage vectors.

The matrix A has one L2-normalised row per corpus or benchmark passage and is never materialised: in one pass over the
texts, each task computes its rows' contribution to A'AQ for a thin matrix Q. Q starts out random and is refined on each
subsequent pass (Halko, Martinsson and Tropp, 2011). The singular vectors are recovered from the final product using the
Nyström approximation (Tropp, Yurtsever, Udell and Cevher, 2017).
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stoplake.concurrency import map_concurrently
from stoplake.llm.arrays import is_run_start
from stoplake.llm.documents import text_or_empty
from stoplake.llm.passages import NUM_TERMS, Passages, SparseRows, split_into_passages
from stoplake.llm.tasks import sum_over_texts

# Bounds the size of every collected or broadcast matrix. Terms beyond this limit share columns.
MAX_COLUMNS = (1 << 16) - 1
_OVERSAMPLING = 16
# IDF smoothing, added to the passage count. Without it, leakage alone could make a word look common in a small corpus.
_UNSEEN_PASSAGES = 1_000


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model: each term's ``idf`` and matrix column, and a ``basis`` of one orthonormal column per dimension."""

    idf: np.ndarray
    columns: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray

    def rows(self, passages: Passages) -> tuple[SparseRows, np.ndarray]:
        """Return the passages' L2-normalised TF-IDF vectors and their original norms."""
        weights = passages.weights(self.idf)
        norms = np.sqrt(np.einsum("ij,ij->i", weights, weights))
        return (
            SparseRows(self.columns.take(passages.terms), weights / norms[:, None]),
            norms,
        )

    def embed(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Project passages into the latent space, returning their embeddings and original TF-IDF norms."""
        tfidf, norms = self.rows(passages)
        return tfidf.times(self.basis), norms


def fit_latent_space(
    corpus: DataFrame,
    benchmark: DataFrame,
    rank: int = 128,
    passes: int = 2,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space of up to ``rank`` leading right singular vectors to the passages of both tables.

    Rows are weighted so that the benchmark and the corpus contribute equally; otherwise a large corpus would leave no
    dimensions to distinguish benchmark passages. Only benchmark terms get a column, since no others can overlap with
    the benchmark. Other terms still contribute to a passage's norm. The corpus is scanned ``passes`` + 1 times.
    """
    spark = corpus.sparkSession
    dfs = [df.select(text_or_empty().alias("text")) for df in (corpus, benchmark)]
    corpus_counts, benchmark_counts = map_concurrently(
        spark, _count_passages_per_term, dfs
    )
    counts = corpus_counts + benchmark_counts
    idf = np.log((counts[0] + _UNSEEN_PASSAGES) / (counts + 1)).astype(np.float32)
    idf[0] = 0

    terms = np.flatnonzero(benchmark_counts[1:]) + 1
    columns = np.zeros(NUM_TERMS, np.uint16)
    columns[terms] = np.arange(len(terms)) % MAX_COLUMNS + 1
    space = LatentSpace(idf, columns, np.zeros((1, 0), np.float32), np.zeros(0))
    if not len(terms):
        return space

    sketch = np.random.default_rng(seed).standard_normal(
        (min(len(terms), MAX_COLUMNS), rank + _OVERSAMPLING)
    )
    for _ in range(passes):
        q = np.linalg.qr(sketch).Q
        current_space = replace(space, basis=_with_padding_row(q))
        corpus_sketch, benchmark_sketch = map_concurrently(
            spark, lambda df, model=current_space: _compute_gram_product(df, model), dfs
        )
        sketch = (
            corpus_sketch / max(corpus_counts[0], 1)
            + benchmark_sketch / benchmark_counts[0]
        )[1:]

    eigvals, eigvecs = np.linalg.eigh(q.T @ sketch)
    nonzero = eigvals > 1e-6 * eigvals.max()
    vectors, values, _ = np.linalg.svd(
        sketch @ (eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])), full_matrices=False
    )
    return replace(
        space, basis=_with_padding_row(vectors[:, :rank]), singular_values=values[:rank]
    )


def _count_passages_per_term(texts: DataFrame) -> np.ndarray:
    """Count the passages containing each term (document frequency). Index 0 holds the total passage count."""

    def accumulate_counts(acc: np.ndarray, batch: pa.Array) -> None:
        terms = split_into_passages(batch).terms
        np.add.at(acc, terms[is_run_start(terms) & (terms > 0)], 1.0)
        acc[0] += len(terms)

    return sum_over_texts(texts, accumulate_counts, (NUM_TERMS,))


def _compute_gram_product(texts: DataFrame, space: LatentSpace) -> np.ndarray:
    """Compute A'AQ, where A is the TF-IDF passage matrix of ``texts`` and Q is the basis of ``space``."""
    broadcast_space = texts.sparkSession.sparkContext.broadcast(vars(space))

    def accumulate_product(acc: np.ndarray, batch: pa.Array) -> None:
        local_space = LatentSpace(**broadcast_space.value)
        tfidf, _ = local_space.rows(split_into_passages(batch))
        tfidf.add_transposed_times(tfidf.times(local_space.basis), acc)

    product = sum_over_texts(texts, accumulate_product, space.basis.shape)
    broadcast_space.destroy()
    return product


def _with_padding_row(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.pad(matrix, ((1, 0), (0, 0))), np.float32)
