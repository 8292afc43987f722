"""Tests comparing the predefined corpus plans with reference SQL on sample data, edge cases and empty tables."""

import zlib

import pytest

from stoplake.llm import plans, plans_sql
from stoplake.llm.__main__ import main
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    connect_corpus_duckdb,
    generate_text,
    write_corpus,
)
from tests.support import assert_equals_sql, collect_tuples

SQL_BY_PLAN = {
    plans.exact_dedup: plans_sql.EXACT_DEDUP_SQL,
    plans.warc_round_trip: plans_sql.ARCHIVED_PAGES_SQL,
    plans.substring_dedup: plans_sql.SUBSTRING_DEDUP_SQL,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, small_dir, tmp_path_factory):
    duplicate_rows = [
        (doc_id, generate_text(20, 300), "c") for doc_id in (11, 13, 13, None, 12)
    ]
    rows = {"odd": EDGE_CASE_ROWS + duplicate_rows, "empty": []}.get(request.param)
    return (
        small_dir
        if rows is None
        else write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    )


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, data_dir, plan):
    assert_equals_sql(
        plan(spark, data_dir), connect_corpus_duckdb(data_dir), SQL_BY_PLAN[plan]
    )


def test_shard_round_trip_preserves_texts(spark, data_dir):
    texts = (
        connect_corpus_duckdb(data_dir)
        .sql("SELECT doc_id, encode(coalesce(text, '')) FROM documents")
        .fetchall()
    )
    actual = collect_tuples(
        plans.slot_sharding(spark, data_dir).select("doc_id", "size", "text_crc32")
    )
    assert sorted(actual, key=str) == sorted(
        ((n, len(text) + 1, zlib.crc32(text)) for n, text in texts), key=str
    )


def test_plan_runs_from_cli(spark, small_dir, tmp_path):
    main(["license_scan", small_dir, str(tmp_path / "licenses")])
    assert (
        not spark.read.parquet(str(tmp_path / "licenses"))
        .filter("base_labels = 'mit'")
        .isEmpty()
    )
