"""Full-row deduplication. Nulls compare equal, and each task deduplicates locally before the shuffle.

Each row is packed into a single struct for grouping. Spark then hashes, compares and copies it as one block of bytes,
which is much cheaper for wide rows than processing each column separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.functions.quoting import identifier


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows."""
    return _pack_as_struct(df).distinct().select("row.*")


def with_duplicate_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Deduplicate rows and add each row's number of occurrences as ``count_col``."""
    return (
        _pack_as_struct(df)
        .groupBy("row")
        .agg(F.count("*").alias(count_col))
        .select("row.*", count_col)
    )


def row_digest(*columns: str) -> Column:
    """Return a 32-byte SHA-256 digest as a compact key for a wide row. Digests match exactly when all columns do."""
    return F.unhex(F.sha2(F.to_json(F.struct(*map(identifier, columns))), 256))


def _pack_as_struct(df: DataFrame) -> DataFrame:
    return df.select(F.struct("*").alias("row"))
