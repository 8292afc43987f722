"""Split texts into passages of a fixed word count and represent them as rows of a sparse TF-IDF matrix."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from stoplake.llm.arrays import concat_ranges, is_run_start
from stoplake.llm.words import split_into_terms

PASSAGE_WORDS = 32
# Words are hashed to term ids starting at 1. Term 0 pads the passages of short texts and has zero weight.
_TERM_BITS = 20
NUM_TERMS = (1 << _TERM_BITS) + 1

_TERM_FREQUENCY_WEIGHTS = np.concatenate(
    [[0], 1 + np.log(np.arange(1, PASSAGE_WORDS + 1))]
).astype(np.float32)
# Multiply rows in small batches so that the gathered dense rows fit in the CPU cache.
_ROWS_PER_BATCH = 32


class Passages(NamedTuple):
    """Passage ``i`` starts at word ``offset[i]`` of text ``text[i]``, and ``terms[i]`` holds its sorted term ids."""

    hashes: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    offset: np.ndarray
    terms: np.ndarray

    def words(self, text_index: int) -> np.ndarray:
        """Return the word hashes of the text at ``text_index``."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return TF-IDF weights aligned with ``terms``. A repeated term's full weight goes to its first occurrence."""
        run_starts = np.flatnonzero(is_run_start(self.terms))
        tf_weights = np.zeros(self.terms.size, np.float32)
        tf_weights[run_starts] = _TERM_FREQUENCY_WEIGHTS[
            np.diff(run_starts, append=self.terms.size)
        ]
        return tf_weights.reshape(self.terms.shape) * idf.take(self.terms)


def split_into_passages(texts: pa.Array, stride: int = PASSAGE_WORDS) -> Passages:
    """Split each full text into passages starting every ``stride`` words, aligning the last with the text's end."""
    words = split_into_terms(texts)
    hashes, word_counts = words.hashes(), words.counts
    last_offsets = np.maximum(word_counts - PASSAGE_WORDS, 0)
    passage_counts = (word_counts > 0) + (last_offsets + stride - 1) // stride
    text_indices = np.repeat(np.arange(len(word_counts)), passage_counts)
    offsets = np.minimum(
        concat_ranges(passage_counts) * stride, last_offsets[text_indices]
    )

    all_terms = np.pad(
        (hashes >> 64 - _TERM_BITS).astype(np.int32) + 1, (0, PASSAGE_WORDS)
    )
    terms = sliding_window_view(all_terms, PASSAGE_WORDS)[
        words.bounds[text_indices] + offsets
    ]
    short_passages = np.flatnonzero(word_counts[text_indices] < PASSAGE_WORDS)
    terms[short_passages] *= (
        np.arange(PASSAGE_WORDS) < word_counts[text_indices[short_passages], None]
    )
    terms.sort(axis=1)
    return Passages(hashes, words.bounds, text_indices, offsets, terms)


class SparseRows(NamedTuple):
    """A sparse matrix with a fixed number of entries per row (ELLPACK format). Entries in column 0 are padding."""

    columns: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Return the product of this matrix and ``dense``."""
        product = np.empty((len(self.columns), 1, dense.shape[1]), np.float32)
        for start in range(0, len(product), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            np.matmul(
                self.values[rows, None],
                dense.take(self.columns[rows], axis=0),
                out=product[rows],
            )
        return product[:, 0]

    def add_transposed_times(self, dense: np.ndarray, acc: np.ndarray) -> None:
        """Add the product of this matrix's transpose and ``dense`` to ``acc`` in place."""
        width = self.columns.shape[1]
        entries = np.flatnonzero(self.columns)
        entries = entries[np.argsort(self.columns.ravel()[entries], kind="stable")]
        columns = self.columns.ravel()[entries]
        run_starts = np.flatnonzero(is_run_start(columns))
        run_lengths = np.diff(run_starts, append=len(entries))
        # Pad columns to power-of-two lengths, so that columns of equal length form the rows of another SparseRows.
        padded_lengths = 1 << np.ceil(np.log2(run_lengths)).astype(int)
        for size in np.unique(padded_lengths):
            starts = run_starts[padded_lengths == size, None]
            lengths = run_lengths[padded_lengths == size, None]
            flat_indices = entries[starts + np.minimum(np.arange(size), lengths - 1)]
            values = self.values.ravel()[flat_indices] * (np.arange(size) < lengths)
            acc[columns[starts[:, 0]]] += SparseRows(
                flat_indices // width, values
            ).times(dense)
