"""Detect credentials using three fixed regex patterns and the names that literals are assigned to.

Tasks lex each text into name-literal pairs. Column expressions score the pairs and merge them with the pattern matches.
The scan needs no shuffle, and findings record only the position of a secret, never its value.
"""

import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.llm.assignments import find_sensitive_literals
from stoplake.llm.documents import text_or_empty
from stoplake.llm.tasks import map_texts

# Maps each kind to a regex whose capture group is the secret, and the minimum length of that group.
PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
LITERAL = "literal"

# Suffix patterns for snake_case names, weighted by how strongly they suggest a secret.
SENSITIVE_NAMES = {
    r"[a-z]*(password|passwd|passphrase|secret)|pwd": 1.0,
    r"(api|access|secret|private|signing|encryption|master|account)_?key(_base|_id)?": 1.0,
    r"[a-z]*token|credentials?|authorization|bearer": 0.9,
    r"pass|pw|auth|dsn|cookie|session_?id|connection_?string": 0.75,
    r"key|salt|signature": 0.55,
}

# Placeholder values: templates, variable references, masks and common dummy values.
_PLACEHOLDER = (
    r"(?i)^(?:\$\w+|<.*>|%.*%|[x*.#0_-]+|true|false|null|none|undefined|todo|password|secret|token)$"
    r"|\$\{|\{\{|change_?me|placeholder|redacted|^your[ _-]"
)
_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9 ]")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CANDIDATES_SCHEMA = (
    "array<struct<start: long, end: long, kind: string, name: string, sensitivity: double, value: string, "
    "quoted: boolean>>"
)


def with_secrets(
    docs: DataFrame,
    min_score: float = 0.5,
    sensitive_names: Mapping[str, float] = SENSITIVE_NAMES,
) -> DataFrame:
    """Add ``secrets``: the findings (kind, start, end, name, score) in each full text, sorted by start and then kind.

    Offsets are in code points, end exclusive. A pattern finding covers the whole match, has no name and scores 1;
    matches are leftmost and non-overlapping within their kind. A ``literal`` finding is a constant, excluding quotes,
    that is assigned to a sensitive name, directly or through other constants, and scores at least ``min_score``.

    Null and empty texts have no findings. Rows are scanned independently, so duplicate rows and null ids are preserved
    and empty input gives empty output. An existing ``secrets`` column is replaced; all others are preserved.
    """
    patterns = {
        kind: (re.compile(pattern), min_length)
        for kind, (pattern, min_length) in PATTERNS.items()
    }
    suffixes = [
        (re.compile(rf"(?:^|_)(?:{suffix})$"), weight)
        for suffix, weight in sensitive_names.items()
    ]

    def score_name(name: str) -> float:
        snake_case = "_".join(_NAME_WORD.findall(name)).lower()
        return max(
            (weight for suffix, weight in suffixes if suffix.search(snake_case)),
            default=0.0,
        )

    def find_candidates(text: str) -> list[dict]:
        candidates = [
            {"kind": kind, "start": match.start(), "end": match.end()}
            for kind, (pattern, min_length) in patterns.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        candidates += (
            {"kind": LITERAL, **literal}
            for literal in find_sensitive_literals(text, score_name)
        )
        return sorted(candidates, key=lambda candidate: candidate["start"])

    def scan_texts(texts: pa.Array) -> list[list[dict]]:
        return [find_candidates(text) for text in texts.to_pylist()]

    findings = F.transform(
        map_texts(text_or_empty(), scan_texts, _CANDIDATES_SCHEMA), _build_finding
    )
    return docs.withColumn(
        "secrets", F.filter(findings, lambda finding: finding["score"] >= min_score)
    )


def _build_finding(candidate: Column) -> Column:
    literal_score = candidate["sensitivity"] * _secret_score(
        candidate["value"], candidate["quoted"]
    )
    score = F.when(candidate["kind"] == LITERAL, F.round(literal_score, 4)).otherwise(
        1.0
    )
    return F.struct(
        *(candidate[name].alias(name) for name in ("kind", "start", "end", "name")),
        score.alias("score"),
    )


def _secret_score(value: Column, quoted: Column) -> Column:
    """Score a possible secret from 0 to 1 by length and character diversity, penalising prose and variable names."""
    num_classes = sum(
        value.rlike(pattern).cast("int") for pattern in _CHARACTER_CLASSES
    )
    score = (
        0.25
        + 0.45 * F.least(F.length(value) / 16, F.lit(1))
        + 0.1 * F.least(num_classes, F.lit(3))
    )
    is_wordlike = ~value.rlike("[0-9]") & (~quoted | value.contains(" "))
    return (
        F.when((F.length(value) < 6) | value.rlike(_PLACEHOLDER), 0)
        .when(is_wordlike, 0.45 * score)
        .otherwise(score)
    )
