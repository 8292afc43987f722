"""Streaming deduplication and cleaning of raw rows."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stoplake.cleaning.raw import (
    DEFAULT_CONFIG,
    CleanConfig,
    clean_values,
    normalize_raw_export,
)
from stoplake.operators.duplicates import row_digest
from stoplake.schema import RAW_COLUMNS, COLUMN_ALIASES
from stoplake.streaming.runner import start, state_on_disk

_RAW_NAME_BY_COLUMN = {canonical: alias for alias, canonical in COLUMN_ALIASES.items()}
RAW_SCHEMA = ", ".join(
    f"{_RAW_NAME_BY_COLUMN.get(name, name)} string" for name in RAW_COLUMNS
)


def clean_arrivals(
    raw: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    config: CleanConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Deduplicate and clean the raw stream, appending the result to the Parquet dataset at ``output``.

    Duplicates are dropped however late they arrive. The state store keeps only a 32-byte digest per distinct row.
    """
    normalized_df = normalize_raw_export(raw)
    hashed_df = normalized_df.withColumn("_digest", row_digest(*normalized_df.columns))
    deduplicated_df = (
        _deduplicate_within_batches(hashed_df)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
    writer = (
        clean_values(deduplicated_df, config)
        .writeStream.format("parquet")
        .option("path", output)
    )
    with state_on_disk(raw.sparkSession):
        return start(writer, checkpoint, interval)


def _deduplicate_within_batches(hashed_df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    Spark does not deduplicate a stream before the shuffle, so millions of copies of a row would overload one task.
    """

    def deduplicate(batches):
        for batch in batches:
            digests = batch["_digest"]
            yield batch.take(pc.index_in(pc.unique(digests), value_set=digests))

    return hashed_df.mapInArrow(deduplicate, hashed_df.schema)
