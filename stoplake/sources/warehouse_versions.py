"""Versioned manifests listing the warehouse's partitions. Every change is committed by writing a new manifest."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from stoplake.sources import files


@dataclass(frozen=True)
class Partition:
    """Metadata for a table partition: the rows of one ``month`` written by one ``batch``.

    ``packed_to`` is the target file size of the compaction that wrote the partition, or 0 if it is uncompacted.
    """

    month: int
    batch: str
    rows: int
    max_id: int
    files: int
    size: int
    loads: tuple[str, ...]
    packed_to: int = 0

    @property
    def key(self) -> str:
        """The partition's unique key."""
        return f"{self.batch}/{self.month}"


@dataclass(frozen=True)
class Version:
    """A snapshot of the warehouse: its partitions and the name of the corresponding daily summary."""

    number: int = 0
    pieces: tuple[Partition, ...] = ()
    summary: str | None = None


def row_count(partitions: Iterable[Partition]) -> int:
    """Return the total row count of ``partitions``."""
    return sum(part.rows for part in partitions)


def next_id(partitions: Iterable[Partition]) -> int:
    """Return the next id after the maximum id in ``partitions``."""
    return max((part.max_id for part in partitions), default=0) + 1


def read_version(
    spark: SparkSession, versions_dir: str, number: int | None = None
) -> Version:
    """Read the given version, defaulting to the latest. Version 0 is the empty table."""
    if number is None:
        number = int(
            (
                files.get_last_file_name(spark, f"{versions_dir}/*.json") or "0"
            ).removesuffix(".json")
        )
    if not number:
        return Version()
    manifest = json.loads(
        files.read_text_file(spark, _version_path(versions_dir, number))
    )
    partitions = tuple(
        Partition(**part | {"loads": tuple(part["loads"])})
        for part in manifest["pieces"]
    )
    return Version(number, partitions, manifest["summary"])


def publish_version(spark: SparkSession, versions_dir: str, version: Version) -> None:
    """Atomically write a version's manifest. Fails if another job has already published that version number."""
    files.publish_note(
        spark, _version_path(versions_dir, version.number), json.dumps(asdict(version))
    )


def _version_path(versions_dir: str, number: int) -> str:
    return f"{versions_dir}/{number:010}.json"
