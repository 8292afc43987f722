"""Intermediate tables on shared storage, so that computed results survive executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stoplake.sources.files import ManagedFolder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors. It is deleted when the application exits."""
    return (
        f"{_application_folder(spark, get_checkpoint_dir(spark))}/{label}-{uuid4().hex}"
    )


def materialize(
    df: DataFrame, label: str = "table", compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage and gives the planner accurate size statistics. A join therefore broadcasts the table
    only if it is small; otherwise it is a regular shuffle input, whose skewed partitions AQE can split.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stoplake-"))
    return sc.getCheckpointDir()


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "stoplake")
    folder.remove_at_exit()
    return folder.path
