"""Deduplicate warehouse rows that repeated loads reinserted under new ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.operators.duplicates import row_digest
from stoplake.schema import STOP_TYPES
from stoplake.sources.datasets import overwrite_dataset
from stoplake.verification import verify_row_count
from stoplake.workspace import materialize


def deduplicate_reloaded_rows(
    df: DataFrame, repaired_path: str, removed_path: str
) -> DataFrame:
    """Write ``df`` deduplicated, keeping the lowest id of each duplicate group, and return the removed ids.

    Each removed ``id`` is listed with the retained row's ``kept_id`` and the group's total number of ``copies``.
    Duplicates are detected by digest, which shuffles 40 bytes per row instead of the full rows.
    """
    digest = row_digest(*(name for name in STOP_TYPES if name in df.columns))
    digests_df = materialize(df.select("id", digest.alias("digest")), "digests")
    groups_df = digests_df.groupBy("digest").agg(
        F.min("id").alias("kept_id"), F.count("*").alias("copies")
    )
    duplicate_groups_df = materialize(groups_df.filter(F.col("copies") > 1), "repeated")
    duplicates_df = digests_df.join(duplicate_groups_df, "digest").filter(
        F.col("id") != F.col("kept_id")
    )

    removed_df = overwrite_dataset(
        duplicates_df.select("id", "kept_id", "copies"), removed_path
    )
    repaired_df = overwrite_dataset(
        df.join(removed_df, "id", "left_anti"), repaired_path
    )
    verify_row_count(
        "Kept and removed rows", repaired_df.count() + removed_df.count(), df.count()
    )
    return removed_df
