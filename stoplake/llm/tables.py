"""Readers for the corpus tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from stoplake.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: doc_id, text, source and any additional columns."""
    return spark.read.parquet(table_path(spark, data_dir, "documents"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: page_id, url and html."""
    return spark.read.parquet(table_path(spark, data_dir, "pages"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the corpus: item_id and text."""
    return spark.read.parquet(table_path(spark, data_dir, "benchmark"))
