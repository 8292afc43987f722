"""Helpers for reading file streams, replaying tables as streams and starting streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stoplake.session import set_defaults
from stoplake.sources import files

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream with the given ``schema``."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_as_stream(
    df: DataFrame, path: str, schema: str, num_batches: int = 3
) -> DataFrame:
    """Replay a static table as a stream of about ``num_batches`` micro-batches, to backfill a job."""
    projected_df = df.select(*StructType.fromDDL(schema).names)
    projected_df.write.option(
        "maxRecordsPerFile", ceil(projected_df.count() / num_batches)
    ).parquet(path)
    spark = df.sparkSession
    num_files = files.list_files(spark, path).count()
    return read_parquet_stream(spark, path, schema, ceil(num_files / num_batches))


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``5 minutes``), or by default stops once caught up."""
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context. Required when state grows with the input.

    Settings explicitly configured on the session are not overridden.
    """
    applied_keys = set_defaults(spark, _ROCKSDB_STATE_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
