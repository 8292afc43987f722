"""Shared preprocessing for string-typed tables: column name normalization and null handling."""

import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame

from stoplake.functions import text
from stoplake.functions.quoting import identifier
from stoplake.schema import COLUMN_ALIASES

type Rule = Callable[[Column], Column]


def normalize_column_name(header: str) -> str:
    """Return the canonical name for a header. Use ``functions.text.column_name`` for headers stored as row values."""
    words = re.split(f"[{text.WHITE_SPACE}/]+", header.strip(text.WHITE_SPACE).lower())
    name = "_".join(re.sub("[^a-z0-9_]", "", word) for word in words)
    return COLUMN_ALIASES.get(name, name)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns to their canonical names. Raises ``ValueError`` on a name collision."""
    names = [normalize_column_name(header) for header in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(
            f"Several columns would be named {', '.join(map(repr, collisions))}."
        )
    return df.toDF(*names)


def nullify_missing_values(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Replace missing-value tokens such as ``N/A`` with null in ``columns`` (default: all string columns)."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return apply_rules(df, dict.fromkeys(columns, text.null_if_missing))


def apply_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Apply each column's rule in a single projection. Rules for missing columns are skipped."""
    return df.withColumns(
        {
            name: rules[name](df[identifier(name)])
            for name in df.columns
            if name in rules
        }
    )
