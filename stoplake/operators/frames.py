"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return df.where(reduce(lambda left, right: left & right, map(F.isnotnull, columns)))


def add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any columns in ``column_types`` that are missing from ``df``, filled with nulls."""
    missing_types = {
        name: dtype for name, dtype in column_types.items() if name not in df.columns
    }
    return df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing_types.items()}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few Python rows. Its size is known to the planner and it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides of the join grow with the data.

    Spark estimates size from compressed files and ignores rows added by ``explode``, so it can broadcast tables dozens
    of times larger than the broadcast threshold. A sort-merge join can spill to disk and split skewed partitions.
    """
    return df.hint("merge")


def null_safe_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``other_df``, using a null-safe left semi join."""
    return _filter_by_keys(df, other_df, keys, "left_semi")


def without(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys do not occur in ``other_df``, using a null-safe left anti join."""
    return _filter_by_keys(df, other_df, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = [f"_other_{key}" for key in keys]
    join_conditions = [
        F.col(key).eqNullSafe(F.col(name))
        for key, name in zip(keys, other_keys, strict=True)
    ]
    return df.join(other_df.select(*keys).toDF(*other_keys), join_conditions, how)
