"""Vectorized tokenization of text batches. Words are stored as byte offsets to avoid one Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stoplake.llm.arrays import GOLDEN_GAMMA, concat_ranges, mix64

# Lookup tables that flag whether each byte value is part of a word.
_NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
# UTF-8 prefixes of the Latin-1, general and CJK punctuation blocks: (lead byte, max second byte, sequence length).
_PUNCTUATION_BLOCKS = ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` spans words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        offsets = 8 * (concat_ranges(extra_chunk_counts) + 1)
        chunks = (
            uint64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA)
        )
        return mix64(hashes)

    def spaced(self, word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of the selected words, each followed by a space, and every word's offset into it."""
        boundary_deltas = np.zeros(len(self.data), np.int8)
        boundary_deltas[self.starts[word_mask]] = 1
        boundary_deltas[self.ends[word_mask] + 1] -= 1
        joined_bytes = self.data[np.cumsum(boundary_deltas, dtype=np.int8).view(bool)]
        offsets = np.concatenate(
            [[0], np.cumsum((self.ends - self.starts + 1) * word_mask)]
        )
        joined_bytes[offsets[1:][word_mask] - 1] = ord(" ")
        return joined_bytes, offsets

    def texts(self, word_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from its selected words, joined by single spaces."""
        joined_bytes, offsets = self.spaced(word_mask)
        buffers = pa.py_buffer(offsets[self.bounds].astype(np.int32)), pa.py_buffer(
            joined_bytes
        )
        return pc.ascii_rtrim(
            pa.StringArray.from_buffers(len(self.counts), *buffers), " "
        )


def split_at_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, preserving case and punctuation. Null texts yield no words."""
    buffer, offsets = _build_padded_buffer(texts)
    return _extract_words(
        buffer, offsets, np.frombuffer(buffer.translate(_NOT_WHITESPACE), bool)
    )


def split_into_terms(texts: pa.Array) -> Words:
    """Tokenize into lowercase words, dropping punctuation. Null texts yield no words."""
    buffer, offsets = _build_padded_buffer(pc.utf8_lower(texts))
    data = np.frombuffer(buffer, np.uint8)
    is_word_byte = np.frombuffer(buffer.translate(_ALPHANUMERIC), bool).copy()
    for lead_byte, max_second_byte, length in _PUNCTUATION_BLOCKS:
        lead_idx = np.flatnonzero(data == lead_byte)
        is_word_byte[
            lead_idx[data[lead_idx + 1] <= max_second_byte, None] + np.arange(length)
        ] = False
    return _extract_words(buffer, offsets, is_word_byte)


def _build_padded_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a buffer of the space-terminated texts plus eight spaces of padding, and the offset of each text."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
    return b"".join([terminated.buffers()[2][: offsets[-1]], b" " * 8]), offsets


def _extract_words(
    buffer: bytes, offsets: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(
        np.frombuffer(buffer, np.uint8), starts, ends, np.searchsorted(starts, offsets)
    )
