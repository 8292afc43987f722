"""Accent folding. Spark has no Unicode normalisation, so this uses a pandas UDF: apply it to distinct values."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_for_collation(column: str) -> Column:
    """Lower-case and remove accents and trailing spaces, to match a case- and accent-insensitive collation."""

    def normalize_text(text: str) -> str:
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", text)
            if not unicodedata.category(c).startswith("M")
        )
        return (text if text.isascii() else "".join(base_chars)).lower().rstrip(" ")

    @F.pandas_udf("string")
    def normalize_udf(texts: pd.Series) -> pd.Series:
        return texts.map(normalize_text, na_action="ignore")

    return normalize_udf(column)
