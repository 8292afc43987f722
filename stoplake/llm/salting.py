"""Salted joins for skewed data, where a single join key may account for a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.workspace import materialize

# Rows with the same key are spread across at most this many tasks.
NUM_SALT_BUCKETS = 4_096


def with_salt(df: DataFrame, salt_source: Column | str) -> DataFrame:
    """Add a ``salt`` column by hashing ``salt_source``, which should vary among rows with the same key."""
    return df.withColumn("salt", F.pmod(F.hash(salt_source), F.lit(NUM_SALT_BUCKETS)))


def salted_lookup(
    df: DataFrame, key: str, salts: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Left join the salted ``df`` to ``lookup`` on ``key``, using null-safe equality.

    ``salts`` must contain each (key, salt) pair in ``df`` exactly once, as the first stage of a salted aggregation
    does. Lookup rows are replicated only for the salts that occur with their key, so small groups add no overhead.
    """

    def with_key(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_key", F.struct(key))

    replicated = (
        with_key(salts).select("_key", "salt").join(with_key(lookup).drop(key), "_key")
    )
    return (
        with_key(df)
        .join(materialize(replicated, "salted-facts"), ["_key", "salt"], "left")
        .drop("_key", "salt")
    )
