"""Tests for the license scan. The misspelled notices are synthetic."""

import random
import re

import pytest

from stoplake.llm import plans
from stoplake.llm.license_scan import LICENSE_NAMES, Notice, with_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_docs_df_from_texts,
    write_corpus,
)
from tests.support import collect_sorted_tuples


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_reports_misspelled_notices_with_spans(spark):
    text = "🚗 Under the GNU  Genral\nPublic Licence; see also CC-BY-SA. Do not submit license fees."
    (row,) = with_licenses(make_docs_df_from_texts(spark, [text])).collect()
    assert [
        (n.label, text[n.start : n.end], n.word, n.edits) for n in row.licenses.notices
    ] == [
        ("gpl", "GNU  Genral\nPublic Licence", 3, 2),
        ("cc-by", "CC-BY", 9, 0),
        ("cc-by-sa", "CC-BY-SA", 9, 0),
    ]


def test_seed_filter_misses_no_match_within_max_edit_distance(spark):
    rng = random.Random(2)
    phrase = "apache license"
    texts = []
    for _ in range(400):
        chars = list(phrase)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "é", " ", "e"])
        texts.append(
            f"{rng.choice(['', 'the ', 'a'])}{''.join(chars)}{rng.choice(['', ' v2', 's'])}"
        )

    for row in with_licenses(
        make_docs_df_from_texts(spark, texts), [Notice("apache", phrase, 2)]
    ).collect():
        words = row.text.split()
        ngrams = (
            " ".join(words[start:end])
            for start in range(len(words))
            for end in range(start + 1, len(words) + 1)
        )
        min_edits = min(edit_distance(phrase, ngram) for ngram in ngrams)
        assert [notice.edits for notice in row.licenses.notices] == [min_edits] * (
            min_edits <= 2
        ), row.text


def test_exact_matches_agree_with_brute_force(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "GNU General",
        "public",
        "License",
        "apache",
        "CC",
        "by",
        "MIT",
        "mİt",
        "é",
        "cc by",
    ]
    texts = [
        None,
        "",
        *(
            "".join(rng.choice(fragments) + rng.choice(" _-\n ") for _ in range(30))
            for _ in range(300)
        ),
    ]
    scanned_df = plans.license_scan(
        spark, write_corpus(spark, tmp_path, [(*row, None) for row in enumerate(texts)])
    )
    for doc_id, *stats, exact_labels, labels, score in collect_sorted_tuples(
        scanned_df
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (texts[doc_id] or "").encode().lower().decode(),
        )
        matches = [
            (start, label)
            for start in range(len(words))
            for label, phrase, _ in LICENSE_NAMES
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        assert stats == [
            len(words),
            len(matches),
            *((matches[0][0], matches[-1][0]) if matches else (None, None)),
        ]
        assert exact_labels == ",".join(sorted({label for _, label in matches}))
        assert {label for _, label in matches} <= set(labels.split(",")) and bool(
            matches
        ) <= score <= 1


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_preserves_edge_case_rows(spark, rows):
    docs_df = make_docs_df(
        spark,
        [
            (doc_id, text and f"{text} MIT Licence", source)
            for doc_id, text, source in rows
        ],
    )
    scanned_df = with_licenses(docs_df)
    assert collect_sorted_tuples(scanned_df.drop("licenses")) == collect_sorted_tuples(
        docs_df.drop("licenses")
    )
    for row in scanned_df.collect():
        assert [notice.label for notice in row.licenses.notices] == (
            ["mit"] if row.text else []
        )


def test_rejects_edit_limit_too_large_for_phrase(spark):
    with pytest.raises(ValueError, match="fewer edits"):
        with_licenses(make_docs_df_from_texts(spark, []), [Notice("x", "gpl", 2)])
