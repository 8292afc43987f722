"""Tests for reading and writing CSV. All file contents are synthetic, and some are deliberately corrupt."""

import csv
import gzip
import io
import random
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stoplake.cleaning.delivery import encode_for_warehouse
from stoplake.jobs.clean import clean_exports
from stoplake.schema import STOP_TYPES
from stoplake.sources.raw_exports import RawExports
from tests.support import settings, make_string_df, collect_tuples

HEADER = "Date Of Stop,Time Of Stop,Latitude,Longitude"


def test_counts_dates_after_max_year(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n1/6/2027\n2031-01-01\n12/31/2026\n2/30/2027\n"
    )
    result = clean_exports(
        spark, f"{tmp_path}/a.csv", f"{tmp_path}/cleaned", f"{tmp_path}/reports"
    )
    assert (
        result.reports["row_counts"].first().dates_too_late == 2
        and "2 dates after 2026" in caplog.text
    )


def test_distributes_large_exports_across_tasks(spark, tmp_path):
    for file_index in range(408):
        (tmp_path / f"{file_index}.csv").write_text(
            HEADER + "\n1/6/2020,07:05:00,41,-99" * (20_000 if file_index < 8 else 1)
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 8)
    original_conf = session.conf.getAll
    staged_df = RawExports.read(session, str(tmp_path)).csv.whole
    rows_per_task = [
        total
        for _, total in collect_tuples(
            staged_df.groupBy("_metadata.file_name").agg(F.sum(F.size("records")))
        )
    ]
    assert sum(rows_per_task) == 160_400 and max(rows_per_task) < 50_000
    assert session.conf.getAll == original_conf


def test_warehouse_encoding(spark):
    rows = [
        {
            "latitude": "41.00000005",
            "longitude": "-99.12345675",
            "time_of_stop": "0 days 07:05:00",
            "fatal": "False",
        },
        {
            "latitude": "41.000000049999999999",
            "longitude": "999.99999995",
            "time_of_stop": "7:05:00",
            "fatal": "1.0",
        },
        {
            "latitude": "1e-999999999",
            "longitude": "1e999999999",
            "time_of_stop": "07:05:00.25",
            "fatal": "1",
        },
    ]
    encoded_df = encode_for_warehouse(make_string_df(spark, rows))
    assert encoded_df.columns == list(STOP_TYPES)
    assert collect_tuples(encoded_df.select(*rows[0], "make")) == [
        (Decimal("41.0000001"), Decimal("-99.1234568"), "07:05:00", 0, None),
        (Decimal("41.0000000"), None, None, None, None),
        (Decimal(0), None, "07:05:00", 1, None),
    ]
