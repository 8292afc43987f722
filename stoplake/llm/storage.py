"""Shared storage helpers for direct file I/O from Spark tasks and for small, versioned JSON documents."""

import json
import posixpath
from collections.abc import Callable
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from stoplake.sources import files

_BUFFER_BYTES = 1 << 20


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def write_file(uri: str, write_fn: Callable[[pa.NativeFile], Any]) -> Any:
    """Write a file with ``write_fn`` and return its result. A failure mid-write leaves only a hidden temporary file."""
    filesystem, path = FileSystem.from_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid4().hex}.draft")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as sink:
        result = write_fn(sink)
    try:
        filesystem.move(temp_path, path)
    except OSError:
        # HDFS rename does not overwrite a file left by an earlier task attempt.
        filesystem.copy_file(temp_path, path)
        filesystem.delete_file(temp_path)
    return result


def publish_version(
    spark: SparkSession, folder: str, version: int, content: dict
) -> None:
    """Write a JSON document atomically. Fails if another job has already published this version."""
    files.publish_note(
        spark, f"{folder}/{_version_filename(version)}", json.dumps(content)
    )


def read_version(
    spark: SparkSession, folder: str, version: int | None = None
) -> dict | None:
    """Read the given version of a JSON document, defaulting to the latest. Return None if it does not exist."""
    filename = (
        files.get_last_file_name(spark, f"{folder}/v*.json")
        if version is None
        else _version_filename(version)
    )
    text = filename and files.read_text_file(spark, f"{folder}/{filename}")
    return json.loads(text) if text else None


def _version_filename(version: int) -> str:
    return f"v{version:08d}.json"
