"""Emulate the relational warehouse's collation, which ignores case, accents and trailing spaces.

``apply_collation`` replaces each string column with its normalized form, which reports use to group, filter and sort.
The original values are kept in helper columns, and ``restore_original_spellings`` restores them.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.functions.folding import normalize_for_collation

_ORIGINAL_PREFIX = "_written_"


def apply_collation(df: DataFrame) -> DataFrame:
    """Normalize every string column. This runs in Python, so apply it to aggregated counts rather than a full table."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    with_originals_df = df.withColumns(
        {_ORIGINAL_PREFIX + name: F.col(name) for name in string_cols}
    )
    return with_originals_df.withColumns(
        {name: normalize_for_collation(name) for name in string_cols}
    )


def normalize_labels(df: DataFrame, column: str, labels: Iterable[str]) -> list[str]:
    """Lowercase plain ASCII labels if ``column`` is collated; otherwise return them unchanged."""
    return (
        [label.lower() for label in labels]
        if _ORIGINAL_PREFIX + column in df.columns
        else list(labels)
    )


def original_spelling_aggs(df: DataFrame, *keys: str) -> list[Column]:
    """Return aggregates that keep one original spelling per collated grouping key: the first in code point order."""
    return [
        F.min(name).alias(name)
        for key in keys
        if (name := _ORIGINAL_PREFIX + key) in df.columns
    ]


def restore_original_spellings(df: DataFrame) -> DataFrame:
    """Replace collated values with their original spellings and drop the helper columns, preserving row order."""
    original_cols = [name for name in df.columns if name.startswith(_ORIGINAL_PREFIX)]
    return df.withColumns(
        {name.removeprefix(_ORIGINAL_PREFIX): F.col(name) for name in original_cols}
    ).drop(*original_cols)
