"""Definitions of document text, words and join keys shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key(*extra_columns: str) -> Column:
    """Return a compact, non-null join key whose content hash distinguishes documents with null or duplicate ids."""
    content_hash = F.xxhash64(
        text_or_empty(), *(F.col(name).cast("string") for name in extra_columns)
    )
    return F.struct(doc_id(), content_hash.alias("content")).alias("identity")


def pack_records(docs: DataFrame, *keys: Column) -> DataFrame:
    """Select ``keys`` and pack each row into a ``record`` struct to avoid name collisions with intermediate columns."""
    return docs.select(*keys, F.struct("*").alias("record"))


def replicate_documents(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Deduplicate ``docs`` by ``key``, then replicate each document according to ``copy_counts`` (identity, copies)."""
    docs_with_counts = (
        pack_records(docs, key)
        .dropDuplicates(["identity"])
        .join(copy_counts, "identity")
    )
    return docs_with_counts.select(
        "record", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("record.*")
