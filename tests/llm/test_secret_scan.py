"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re

import pytest

from stoplake.llm import plans
from stoplake.llm.assignments import find_sensitive_literals
from stoplake.llm.secret_scan import with_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_docs_df_from_texts,
    write_corpus,
)
from tests.support import collect_sorted_tuples

SNIPPETS = {
    'db_pwd = "m4de!up#Value"': ["m4de!up#Value"],
    "const accessKey: string = 'Made-Up-99-key';": ["Made-Up-99-key"],
    '{"client_secret": "made\\"up 77!", "user": "Somebody-1234"}': ['made\\"up 77!'],
    "service:\n  passphrase: m4de~up~phrase\n  retries: 12345678": ["m4de~up~phrase"],
    "export SERVICE_CREDENTIALS=m4deUp%value": ["m4deUp%value"],
    "$config['auth'] => 'M4de-up-auth-value';": ["M4de-up-auth-value"],
    '#define SIGNING_KEY "m4de-up-macro"': ["m4de-up-macro"],
    "<password>m4de!up!xml</password>": ["m4de!up!xml"],
    'private_key = """m4de\nup-Block"""': ["m4de\nup-Block"],
    'url = "Server=db;Pwd=m4de!up!inner;"': ["m4de!up!inner"],
    'a := "m4de!up"\nb := a\nc := b + "-Half2"\nadminPassword := c': [
        "m4de!up",
        "-Half2",
    ],
    'x = "m4de!"\nx += "up#Tail"\nself.token = x': ["m4de!", "up#Tail"],
    'é🚗 PART="m4de!up#shell"; PASSWD="${PART}"': ["m4de!up#shell"],
    'tail = "up#Field9"\npassword = f"m4de!{tail}"': ["up#Field9", "m4de!"],
    'x = "m4de!up#Old"\nx = read()\npassword = x': [],
    'x = "m4de!up#Old"\nx = "m4de!up#New"\npassword = x': ["m4de!up#New"],
    'if password == "m4de!up#Value": pass': [],
    'password_file = "/etc/m4de-up.txt"\ntitle = "m4de!up#Value"': [],
    'pwd = "${FROM_ENV}"\npwd = "<your-pwd-1>"\npwd = "changeme1"\npwd = ""\npwd = ask(1)\npwd = user_input': [],
    "The secret: kindness always wins.": [],
}


def find_pattern_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_detects_literals_that_flow_into_sensitive_names(spark):
    actual = {
        row.text: [
            row.text[secret.start : secret.end]
            for secret in row.secrets
            if secret.kind == "literal"
        ]
        for row in with_secrets(make_docs_df_from_texts(spark, SNIPPETS)).collect()
    }
    assert actual == SNIPPETS


def test_pattern_matches_equal_brute_force_and_appear_in_spans(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_key",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "MADEUP00",
        "0123456789abcdef",
        "🚗",
        "\n",
    ]
    texts = [
        None,
        "token=" + "a" * 32,
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
    ]
    scanned_df = plans.secret_scan(
        spark, write_corpus(spark, tmp_path, [(*row, None) for row in enumerate(texts)])
    )
    for doc_id, *counts, digest, spans, _ in collect_sorted_tuples(scanned_df):
        expected = find_pattern_matches(texts[doc_id] or "")
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("literal")
        ] == expected


@pytest.mark.parametrize("line", ["a = a + a\n", "b=b=", "b = (((", "b = 'x\n"])
def test_scans_long_assignment_chains_in_linear_time(line):
    text = f'a = "m4de!up#Value"\n{line * 50_000}call()\npassword = a'
    (finding,) = find_sensitive_literals(text, lambda name: name == "password")
    assert (finding["start"], finding["end"], finding["name"]) == (5, 18, "password")


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_preserves_edge_case_rows(spark, rows):
    docs = make_docs_df(
        spark,
        [
            (doc_id, text and f"{text}\npwd = 'm4de!up#End'", source)
            for doc_id, text, source in rows
        ],
    )
    scanned_df = with_secrets(docs)
    assert collect_sorted_tuples(scanned_df.drop("secrets")) == collect_sorted_tuples(
        docs.drop("secrets")
    )
    for row in scanned_df.collect():
        assert [secret.end for secret in row.secrets] == (
            [len(row.text) - 1] if row.text else []
        )
