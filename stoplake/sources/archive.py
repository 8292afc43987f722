"""Extract archived files byte for byte on the executors. Writes are idempotent, so task retries are safe."""

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.functions.measures import sum_or_zero
from stoplake.sources import files


def unpack(archive_df: DataFrame, output_dir: str) -> int:
    """Write each ``(file_name, content)`` row as a UTF-8 file in ``output_dir`` and return the number of files.

    File names are percent-encoded to prevent path traversal and to stop Spark from treating files as hidden or
    compressed. Use ``restore_file_names`` to decode them.
    """
    files.make_folder(archive_df.sparkSession, output_dir)
    output_uri = files.to_arrow_uri(archive_df.sparkSession, output_dir)

    def write_files(batches):
        filesystem, root = fs.FileSystem.from_uri(output_uri)
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["content"], strict=True
            ):
                encoded_name = re.sub(
                    r"^[._]|\.(?!csv$)",
                    lambda match: f"%{ord(match[0]):02X}",
                    quote(name, safe=""),
                )
                with filesystem.open_output_stream(
                    f"{root}/{encoded_name}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"written": [batch.num_rows]})

    counts = archive_df.select("file_name", "content").mapInArrow(
        write_files, "written bigint"
    )
    return counts.agg(sum_or_zero("written")).first()[0]


def restore_file_names(df: DataFrame) -> DataFrame:
    """Decode ``file_name`` to its original archived name for rows read from an unpacked directory."""
    return df.withColumn("file_name", F.url_decode("file_name"))
