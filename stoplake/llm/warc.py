"""Write WARC archives, make them splittable, and read them back.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
``normalize_archives`` decompresses it once, rewrites each record as a separate gzip member and stores the member
offsets in a sidecar index. Tasks can then read it in parallel, and fetching a single record takes one seek.
"""

import gzip
import json
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stoplake.llm.documents import text_or_empty
from stoplake.llm.salting import salted_lookup, with_salt
from stoplake.llm.storage import open_file, write_file
from stoplake.llm.tasks import chunk_slices
from stoplake.llm.warc_format import (
    BLANK_LINE,
    parse_header_fields,
    build_page_record,
    parse_record,
    read_header,
)
from stoplake.sources import files
from stoplake.workspace import materialize

SIDECAR_SUFFIX = ".index.jsonl"

_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, page_id long, refers_to_record string, "
    "payload binary"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COPY_BUFFER_BYTES = 1 << 20


def write_archives(
    pages_df: DataFrame, output_dir: str, date: str, revisit_bytes: int = 1_000
) -> DataFrame:
    """Write one record per page (page_id, url, html) to a new directory; return ``records`` counts per ``archive``.

    Each task writes one archive as a single gzip stream at the fastest compression level. ``date`` is the ISO 8601
    capture time. Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest ID is
    written as a response record and the others as revisit records that refer to it.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null ID sorts lowest.
    Duplicate rows are all written, with the same record ID. Empty input produces no archives. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    if files.exists(spark, f"{output_dir}/*.warc.gz"):
        raise FileExistsError(f"{output_dir} already holds archives.")
    files.make_folder(spark, output_dir)
    target_uri = files.to_arrow_uri(spark, output_dir)

    def write_records(sink: BinaryIO, batches: Iterator[pa.RecordBatch]) -> int:
        record_count = 0
        with gzip.GzipFile(
            filename="", mode="wb", compresslevel=1, fileobj=sink, mtime=0
        ) as stream:
            for batch in batches:
                record_count += len(batch)
                for chunk in chunk_slices(batch["payload"]):
                    stream.write(
                        b"".join(
                            build_page_record(**page, date=date)
                            for page in batch[chunk].to_pylist()
                        )
                    )
        return record_count

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
            count = write_file(
                f"{target_uri}/{name}",
                lambda sink: write_records(sink, chain([first_batch], batches)),
            )
            yield pa.record_batch({"archive": [name], "records": [count]})

    records_df = _with_original_id(pages_df, revisit_bytes)
    return materialize(
        records_df.mapInArrow(write_archive, "archive string, records long"), "archives"
    )


def normalize_archives(
    spark: SparkSession, source_dir: str, target_dir: str
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in a directory with one gzip member per record; return ``archive`` and ``records``.

    Each archive keeps its name and gets a sidecar index. Records are copied byte for byte in 1 MiB chunks, so neither
    an archive nor a record has to fit in memory. Multi-member archives are supported, an empty archive yields no
    records, and a corrupt one fails the job with an error that names it. The operation is idempotent.
    """
    source_uri = files.to_arrow_uri(spark, source_dir)
    target_uri = files.to_arrow_uri(spark, target_dir)
    if source_uri == target_uri:
        raise ValueError("Normalised archives need a folder of their own.")
    files.make_folder(spark, target_dir)

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                yield pa.record_batch(
                    {
                        "archive": [name],
                        "records": [_normalize_archive(source_uri, target_uri, name)],
                    }
                )

    files_df = spark.read.format("binaryFile").load(
        source_dir, pathGlobFilter="*.warc.gz"
    )
    names_df = files_df.select("_metadata.file_name").select(
        F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    )
    return materialize(
        names_df.toDF("file_name").mapInArrow(
            normalize_partition, "archive string, records long"
        ),
        "archives",
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a directory's sidecar indexes: archive, offset, length, record_id, record_type and url for each record."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        archive_dir, pathGlobFilter=f"*{SIDECAR_SUFFIX}", mode="FAILFAST"
    )


def read_records(
    index_df: DataFrame, archive_dir: str, split_bytes: int = 2 << 20
) -> DataFrame:
    """Read the records referenced by ``index_df``. Filter the index first to read a subset.

    Returns record_id, record_type, url, date, page_id, refers_to_record and payload (empty for revisit records).
    Records that start in the same ``split_bytes`` range of an archive are fetched in a single read.
    """
    source_uri = files.to_arrow_uri(index_df.sparkSession, archive_dir)
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_split(members: pa.Table) -> pa.Table:
        spans = sorted(
            zip(
                members["offset"].to_pylist(),
                members["length"].to_pylist(),
                strict=True,
            )
        )
        start = spans[0][0]
        with open_file(
            f"{source_uri}/{quote(members['archive'][0].as_py())}"
        ) as archive:
            data = archive.read_at(sum(spans[-1]) - start, start)
        records = (
            zlib.decompress(data[offset - start : offset - start + length], _GZIP_WBITS)
            for offset, length in spans
        )
        return pa.Table.from_pylist(
            [parse_record(record) for record in records], arrow_schema
        )

    members_df = index_df.select(
        "archive",
        "offset",
        "length",
        F.floor(F.col("offset") / split_bytes).alias("split"),
    )
    return members_df.groupBy("archive", "split").applyInArrow(read_split, schema)


def _with_original_id(pages_df: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return page_id, url, payload and ``original_id``, the page a revisit refers to (null for other pages)."""
    payload = text_or_empty("html").cast("binary").alias("payload")
    df = pages_df.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    # SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    df = with_salt(df.withColumn("content", F.unhex(F.sha2("payload", 256))), "page_id")
    partial_aggs = df.where(F.length("payload") >= revisit_bytes).groupBy(
        "content", "salt"
    )
    partial_aggs = materialize(
        partial_aggs.agg(
            F.max("page_id").alias("last_id"), F.count("*").alias("pages")
        ),
        "payloads",
    )
    totals_df = partial_aggs.groupBy("content").agg(
        F.max("last_id").alias("last_id"), F.sum("pages").alias("pages")
    )
    joined_df = salted_lookup(
        df, "content", partial_aggs, totals_df.where(F.col("pages") > 1)
    )
    original_id = F.when(
        ~F.col("page_id").eqNullSafe(F.col("last_id")), F.col("last_id")
    )
    return joined_df.select(
        "page_id", "url", "payload", original_id.alias("original_id")
    )


def _normalize_archive(source_uri: str, target_uri: str, name: str) -> int:
    def rewrite(sink: BinaryIO, sidecar: BinaryIO) -> int:
        record_count = 0
        with open_file(f"{source_uri}/{quote(name)}") as compressed, gzip.GzipFile(
            fileobj=compressed, mode="rb"
        ) as stream:
            while header := read_header(stream):
                fields, offset = parse_header_fields(header), sink.tell()
                _write_gzip_member(header, stream, int(fields["content-length"]), sink)
                index_entry = {
                    "archive": name,
                    "offset": offset,
                    "length": sink.tell() - offset,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                sidecar.write(json.dumps(index_entry).encode() + b"\n")
                record_count += 1
        return record_count

    # Commit the sidecar last, so the index never references an archive that does not exist yet.
    path = f"{target_uri}/{quote(name)}"
    try:
        return write_file(
            path + SIDECAR_SUFFIX,
            lambda sidecar: write_file(path, lambda sink: rewrite(sink, sidecar)),
        )
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"The archive {name} is damaged: {error}") from error


def _write_gzip_member(
    header: bytes, stream: BinaryIO, block_bytes: int, sink: BinaryIO
) -> None:
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    sink.write(compressor.compress(header))
    while block_bytes > 0:
        if not (chunk := stream.read(min(block_bytes, _COPY_BUFFER_BYTES))):
            raise ValueError("it ends within a record")
        sink.write(compressor.compress(chunk))
        block_bytes -= len(chunk)
    sink.write(compressor.compress(BLANK_LINE) + compressor.flush())
