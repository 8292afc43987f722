"""From a raw corpus to training shards: filter by quality, drop near copies and benchmark leaks, mix, and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns, regardless of their names. Every
stage accepts empty input and nulls in any column, and text is never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stoplake.llm import plans, sharding, tables
from stoplake.llm.decontamination import drop_contaminated, find_leaks
from stoplake.llm.quality import fit_quality_model
from stoplake.llm.simhash import drop_near_duplicates
from stoplake.session import get_or_create_session
from stoplake.workspace import materialize, scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``docs``.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return fit_quality_model(docs).accepted(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id (nulls last) in each SimHash cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_HAMMING_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, find_leaks(docs, tables.benchmark(spark, sf_dir)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including the null source, meets its target weight.

    Each row appears zero, one or two times. Empty texts are dropped.
    """
    return plans.build_standard_mix(docs).whole_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a new ``virtual_slot``, ``shard`` and ``position`` to every row, including duplicates and null texts."""
    return sharding.with_shards(
        docs,
        sharding.create_slot_map(
            docs, scratch_path(spark, "slot-map"), plans.NUM_SHARDS
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write Parquet output partitioned by shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    run_pipeline(
        get_or_create_session("corpus-pipeline"), args.data_dir
    ).write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
