"""Tests for writing, normalizing and reading WARC files. All pages and corrupt archives are synthetic."""

import gzip
import random

import pytest
from pyspark import TaskContext

from stoplake.llm import warc
from stoplake.operators.frames import local_frame
from tests.support import collect_sorted_tuples, collect_tuples

DATE = "2026-01-02T03:04:05Z"


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\ncontent-length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_normalization_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    blocks = [
        b"",
        make_warc_record(9, b"a record inside a record"),
        random.Random(1).randbytes(3_000_000),
        b"\r\n\r\n",
    ]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    source = tmp_path / "in put"
    target = tmp_path / "out put"
    source.mkdir()
    (source / "a b+100%.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (source / "empty.warc.gz").write_bytes(gzip.compress(b""))

    for _ in range(2):
        manifest_df = warc.normalize_archives(spark, str(source), str(target))
    assert collect_sorted_tuples(manifest_df) == [
        ("a b+100%.warc.gz", 4),
        ("empty.warc.gz", 0),
    ]
    data = (target / "a b+100%.warc.gz").read_bytes()
    index_df = warc.read_index(spark, str(target))
    members = [
        data[offset : offset + length]
        for offset, length in collect_sorted_tuples(index_df.select("offset", "length"))
    ]
    assert b"".join(members) == data and list(map(gzip.decompress, members)) == records

    records_df = warc.read_records(index_df, str(target), split_bytes=100).select(
        "record_id", "record_type", "payload"
    )
    assert collect_sorted_tuples(records_df) == [
        (f"<urn:x:{record_id}>", "resource", block)
        for record_id, block in enumerate(blocks)
    ]
    single_record_df = warc.read_records(
        index_df.filter("record_id = '<urn:x:1>'"), str(target)
    )
    assert collect_tuples(single_record_df.select("payload")) == [(blocks[1],)]


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(make_warc_record(1, b"x" * 50)[:-20]),
        gzip.compress(make_warc_record(1, b"x"))[:-12],
        gzip.compress(b"<html>\n"),
    ],
    ids=["cut record", "cut stream", "no archive"],
)
def test_corrupt_archive_raises_with_filename_and_is_not_published(
    spark, tmp_path, content
):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match="bad.warc.gz is damaged"):
        warc.normalize_archives(spark, str(tmp_path), str(tmp_path / "_out"))
    assert not list((tmp_path / "_out").glob("bad*"))


def test_deduplicates_large_payloads(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, "http://a.example/é x\r\nWARC-Type: y", large_html),
        (3, None, large_html),
        (2, "", small_html),
        (4, "u", small_html),
    ]
    pages_df = local_frame(spark, rows, "page_id long, url string, html string")
    archive_dir = f"{tmp_path}/whole"
    normalized_dir = f"{tmp_path}/split"
    warc.write_archives(pages_df, archive_dir, DATE)
    warc.normalize_archives(spark, archive_dir, normalized_dir)
    records = (
        warc.read_records(warc.read_index(spark, normalized_dir), normalized_dir)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.record_type, row.url, row.payload.decode()) for row in records] == [
        ("revisit", "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20y", ""),
        ("response", "about:blank", small_html),
        ("response", "about:blank", large_html),
        ("response", "u", small_html),
    ]
    assert records[0].refers_to_record == records[2].record_id and {
        row.date for row in records
    } == {DATE}
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir, DATE)


def test_task_retry_after_last_page_writes_each_record_exactly_once(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    pages_df = spark.range(20, numPartitions=2).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    archive_dir = f"{tmp_path}/whole"
    normalized_dir = f"{tmp_path}/split"
    warc.write_archives(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema), archive_dir, DATE
    )
    warc.normalize_archives(spark, archive_dir, normalized_dir)
    records_df = warc.read_records(
        warc.read_index(spark, normalized_dir), normalized_dir
    ).select("page_id", "payload")
    assert collect_sorted_tuples(records_df) == [
        (page_id, b"%d" % page_id) for page_id in range(20)
    ]
