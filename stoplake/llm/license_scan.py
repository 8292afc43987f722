"""Detect short licence notices with fuzzy matching.

A notice that allows k edits is split into k + 1 seeds, so every match contains at least one exact seed. A single
Aho-Corasick pass finds all seeds, and edit-distance matching runs only on a small window around each hit.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stoplake.llm.documents import text_or_empty
from stoplake.llm.tasks import map_texts


class Notice(NamedTuple):
    """A phrase that identifies a licence, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# Names of the four most common licence families.
LICENSE_NAMES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("cc-by", "cc by", 0),
    Notice("mit", "mit license", 1),
)
# Adds more licence names and phrases from standard licence boilerplate.
NOTICES = (
    *LICENSE_NAMES,
    Notice("agpl", "gnu affero general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("isc", "permission to use copy modify and or distribute this software", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc0", "cc0 1 0", 0),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 4
    ),
    Notice("all-rights-reserved", "all rights reserved", 2),
)

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "struct<n_words: long, notices: array<struct<label: string, phrase: string, word: long, start: long, end: long, "
    "edits: int, score: double>>>"
)


def with_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add a ``licenses`` struct column with ``n_words`` and the ``notices`` matched in the full text, by position.

    Texts are normalised by lowercasing ASCII letters and joining words with single spaces; a word is a run of ASCII
    letters, digits and non-ASCII characters. Matches align with word boundaries. Each has a ``label``, a ``phrase``,
    the index of its first ``word``, ``start`` and ``end`` code point offsets in the original text, its ``edits`` and a
    ``score`` of 1 - edits / phrase length. All exact matches are reported. When matches of the same phrase overlap, a
    fuzzy match is dropped in favour of one with fewer edits, with ties going to the earlier match.

    Null and empty texts have no words. Rows are scanned independently, so duplicate rows and null ids pass through and
    empty input gives empty output. Other columns are preserved, except an existing ``licenses``. No shuffle is needed.
    """
    normalized = [
        notice._replace(phrase=_normalize_text(notice.phrase)) for notice in notices
    ]
    if not normalized or any(
        len(notice.phrase) <= 2 * notice.max_edits for notice in normalized
    ):
        raise ValueError(
            "Give at least one notice, and allow each fewer edits than half of its characters."
        )

    def scan_batch(texts: pa.Array) -> list[dict]:
        automaton = _build_seed_automaton(normalized)
        return [_scan_text(text, automaton) for text in texts.to_pylist()]

    return docs.withColumn(
        "licenses", map_texts(text_or_empty(), scan_batch, _SCAN_SCHEMA)
    )


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


def _build_seed_automaton(notices: Sequence[Notice]) -> ahocorasick.Automaton:
    """Build an automaton mapping each seed to (notice, offset of the seed's last character in the phrase) pairs."""
    automaton = ahocorasick.Automaton()
    for notice in notices:
        num_seeds = notice.max_edits + 1
        for start, end in pairwise(
            len(notice.phrase) * i // num_seeds for i in range(num_seeds + 1)
        ):
            seed = notice.phrase[start:end]
            automaton.add_word(seed, [*automaton.get(seed, []), (notice, end - 1)])
    automaton.make_automaton()
    return automaton


def _scan_text(text: str, automaton: ahocorasick.Automaton) -> dict:
    normalized = _normalize_text(text)
    candidates = defaultdict(set)
    for seed_end, seed_notices in automaton.iter(normalized):
        for notice, offset in seed_notices:
            candidates[notice].add(seed_end - offset)
    matches = sorted(
        match
        for notice, starts in candidates.items()
        for match in _verify_candidates(normalized, notice, starts)
    )

    spans = [word.span() for word in _WORD_PATTERN.finditer(text)] if matches else []
    hits, first_word, prev_start = [], 0, 0
    for start, end, edits, (label, phrase, _) in matches:
        first_word = first_word + normalized.count(" ", prev_start, start)
        prev_start = start
        last_word = first_word + normalized.count(" ", start, end)
        hits.append(
            (
                label,
                phrase,
                first_word,
                spans[first_word][0],
                spans[last_word][1],
                edits,
                1 - edits / len(phrase),
            )
        )
    return {"n_words": normalized.count(" ") + bool(normalized), "notices": hits}


def _verify_candidates(
    text: str, notice: Notice, starts: set[int]
) -> Iterator[tuple[int, int, int, Notice]]:
    """Yield (start, end, edits, notice) matches in normalised ``text``. Candidate ``starts`` assume an exact match."""
    covered: set[int] = set()
    for edits, start, end in sorted(
        {
            match
            for start in starts
            if (match := _find_closest_match(text, notice, start))
        }
    ):
        if not edits or covered.isdisjoint(range(start, end)):
            covered.update(range(start, end))
            yield start, end, edits, notice


def _find_closest_match(
    text: str, notice: Notice, approx_start: int
) -> tuple[int, int, int] | None:
    """Return the word-aligned match (edits, start, end) with the fewest edits near a candidate, or None if no match."""
    shifts = range(-notice.max_edits, notice.max_edits + 1)
    approx_end = approx_start + len(notice.phrase)
    size = len(text)
    starts = [
        pos
        for shift in shifts
        if (pos := approx_start + shift) == 0 or 0 < pos < size and text[pos - 1] == " "
    ]
    ends = [
        pos
        for shift in shifts
        if (pos := approx_end + shift) == size or 0 < pos < size and text[pos] == " "
    ]
    spans = [(start, end) for start in starts for end in ends]
    for edits in range(notice.max_edits + 1) if spans else ():
        pattern = regex.compile(f"(?:{notice.phrase}){{e<={edits}}}")
        for start, end in spans:
            if pattern.fullmatch(text[start:end]):
                return edits, start, end
    return None
