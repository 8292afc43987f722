"""Tests that loads, merges and repairs never lose or duplicate rows, even when a job is interrupted."""

import re
from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from stoplake.dashboard.filters import FilterState
from stoplake.functions.text import to_plain_string
from stoplake.jobs import maintenance, merge, raw_to_warehouse, repair
from stoplake.operators.frames import local_frame
from stoplake.plans import loading, loading_sql
from stoplake.schema import STOP_TYPES, WAREHOUSE_TYPES
from stoplake.sources import files, tables
from stoplake.sources.stored_table import StoredTable
from stoplake.sources.warehouse import Warehouse
from tests.support import (
    SimulatedInterruption,
    assert_equals_sql,
    connect_duckdb,
    interrupt,
    settings,
    collect_sorted_tuples,
    make_string_df,
    collect_tuples,
    make_warehouse_df,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid4().hex}", str(tmp_path / "ware house"))


@pytest.fixture
def delivery_csv(tmp_path):
    path = tmp_path / "delivery.csv"
    path.write_text(
        "seqid,date_of_stop,year_of_stop\na,2024-01-02,2024\na,2024-01-02,2024\nb,,\n"
    )
    return str(path)


def seed_warehouse(warehouse, df):
    warehouse.open()
    warehouse.write_load(df, "initial")


def make_monthly_df(spark):
    days = [(month, day) for month in (1, 2, 3, 4) for day in (1, 2, 3)]
    return make_warehouse_df(
        spark,
        [{"seq_id": f"{m}-{d}", "date_of_stop": date(2024, m, d)} for m, d in days],
    )


def test_load_appends_encoded_delivery_with_new_ids(spark, awkward_dir):
    loaded = loading.load_warehouse(spark, awkward_dir)
    assert dict(loaded.dtypes) == WAREHOUSE_TYPES
    assert_equals_sql(
        loaded.drop("id"), connect_duckdb(awkward_dir), loading_sql.ENCODED_DELIVERY
    )
    ids = [row_id for (row_id,) in collect_sorted_tuples(loaded.select("id"))]
    assert ids == list(range(2**62 + 1, 2**62 + 1 + len(ids)))


def test_open_rejects_different_location_for_existing_table(spark, tmp_path, warehouse):
    warehouse.open()
    with pytest.raises(ValueError, match="elsewhere"):
        Warehouse(spark, warehouse.database, str(tmp_path / "elsewhere")).open()


def test_new_ids_are_unique_across_tasks_and_exceed_existing_ids(spark, warehouse):
    seed_warehouse(warehouse, make_warehouse_df(spark, [{"id": 70}]))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        warehouse.write_load(make_monthly_df(spark).drop("id"), "new")
    ids = collect_sorted_tuples(warehouse.rows("new").select("id"))
    assert len(set(ids)) == 12 and ids[0] > (70,)


def test_date_range_prunes_month_partitions(spark, warehouse, capsys):
    seed_warehouse(warehouse, make_monthly_df(spark))
    for out_of_range_file in Path(warehouse.location).rglob(
        "stop_month=20240[14]/*.parquet"
    ):
        out_of_range_file.write_text("deliberately corrupted for the test")
    filtered = FilterState(
        start_date=date(2024, 2, 2), end_date=date(2024, 3, 1)
    ).apply(warehouse.rows())
    filtered.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*>= 202402.*<= 202403", capsys.readouterr().out
    )
    assert filtered.count() == 3


def test_merge_rewrites_only_affected_month_partition(spark, tmp_path, warehouse):
    seed_warehouse(warehouse, make_monthly_df(spark))
    before = set(warehouse.pieces())
    merge.merge_delivery(
        make_string_df(spark, [{"seqid": "2-1", "date_of_stop": "2024-02-09"}]),
        warehouse,
        f"{tmp_path}/q",
    )
    assert [
        (entry.month, entry.rows) for entry in before ^ set(warehouse.pieces())
    ] == [(202402, 3)] * 2


def test_compaction_rewrites_only_fragmented_months_and_keeps_loads_replaceable(
    spark, warehouse
):
    seed_warehouse(warehouse, make_monthly_df(spark))
    for load_id in ("late", "later"):
        warehouse.write_load(
            make_warehouse_df(
                spark, [{"date_of_stop": "2024-02-20"}, {"make": " A"}]
            ).drop("id"),
            load_id,
        )
    rows_before = collect_sorted_tuples(warehouse.rows().drop("batch"))
    entries_before = set(warehouse.pieces())

    assert maintenance.compact(warehouse) == maintenance.CompactionResult(2, 8, 5)
    assert maintenance.compact(warehouse) == maintenance.CompactionResult(0, 5, 5)
    assert collect_sorted_tuples(warehouse.rows().drop("batch")) == rows_before
    assert {entry.month for entry in entries_before & set(warehouse.pieces())} == {
        202401,
        202403,
        202404,
    }

    load_result = warehouse.write_load(
        make_warehouse_df(spark, [{}]).drop("id"), "late"
    )
    assert (load_result.rows_before, load_result.rows_after) == (14, 15)
    assert collect_sorted_tuples(warehouse.rows().groupBy("load_id").count()) == [
        ("initial", 12),
        ("late", 1),
        ("later", 2),
    ]


def test_reclean_corrects_table_and_is_idempotent(spark, tmp_path, warehouse):
    seed_warehouse(
        warehouse,
        make_warehouse_df(
            spark, [{"make": "toyt", "color": "NAN", "date_of_stop": "2031-01-01"}]
        ),
    )
    changes = maintenance.reclean(warehouse, str(tmp_path / "log"))
    assert {(1, "make", "toyt", "TOYOTA"), (1, "color", "NAN", None)} < set(
        collect_tuples(changes)
    )
    assert collect_tuples(
        warehouse.rows().select("id", "make", "color", "stop_month")
    ) == [(1, "TOYOTA", None, 0)]
    assert collect_tuples(warehouse.daily_summary().select("date_of_stop")) == [(None,)]
    assert maintenance.reclean(warehouse, str(tmp_path / "again")).isEmpty()


def test_reclean_rewrite_avoids_shuffle_and_skips_noop_rules(
    spark, tmp_path, warehouse, monkeypatch, capsys
):
    seed_warehouse(
        warehouse,
        make_warehouse_df(
            spark, [{"make": "toyt", "location": "Elm St", "latitude": "41.5"}]
        ),
    )
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        if "/violations/data/" in path:
            writer._df.explain("formatted")
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    conf_before = spark.conf.getAll
    maintenance.reclean(warehouse, str(tmp_path / "log"))
    plan = capsys.readouterr().out
    assert "TOYOTA" in plan and not re.search("initcap|Exchange", plan)
    assert collect_tuples(warehouse.rows().select("make", "location", "latitude")) == [
        ("TOYOTA", "Elm St", 41.5)
    ]
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("untidy_places", [2, 2_000])
def test_reclean_uses_lookup_for_few_changes_and_rules_for_many(
    spark, tmp_path, warehouse, monkeypatch, capsys, untidy_places
):
    # Synthetic data: the model value deliberately ends with a byte that is not valid UTF-8.
    stops = spark.range(untidy_places + 2).selectExpr(
        "id DIV 2 AS id",
        "CASE id WHEN 0 THEN 'Nan' WHEN 1 THEN 'Oak St' ELSE concat('ELM ST ', id) END AS location",
        "IF(id = 0, 0, 41.5) AS latitude",
        "IF(id = 0, NULL, 'F') AS gender",
        "IF(id = 0, '', CAST(X'2061FF' AS string)) AS model",
    )
    seed_warehouse(warehouse, stops)
    original_stage = Warehouse.stage

    def explain_and_stage(self, df, **options):
        df.explain("formatted")
        return original_stage(self, df, **options)

    monkeypatch.setattr(Warehouse, "stage", explain_and_stage)
    maintenance.reclean(warehouse, str(tmp_path / "log"))
    assert ("initcap" in capsys.readouterr().out) == (untidy_places == 2_000)
    locations = sorted(["Oak St", *(f"Elm St {i + 2}" for i in range(untidy_places))])
    actual = warehouse.rows().selectExpr(
        "location", "latitude", "gender", "left(model, 1)"
    )
    assert collect_sorted_tuples(actual) == [
        *((location, 41.5, "F", "A") for location in locations),
        (None, None, "Unknown", None),
    ]


def test_reclean_change_log_matches_table_diff(spark, tmp_path, warehouse, awkward_dir):
    def snapshot_cells():
        df = warehouse.rows()
        string_rows = collect_tuples(
            df.select(
                "id",
                *(
                    to_plain_string(df[name], df.schema[name].dataType)
                    for name in STOP_TYPES
                ),
            )
        )
        return {
            (row_id, name): value
            for row_id, *row in string_rows
            for name, value in zip(STOP_TYPES, row, strict=True)
        }

    seed_warehouse(warehouse, tables.read_violations(spark, awkward_dir))
    before = snapshot_cells()
    changes = collect_tuples(maintenance.reclean(warehouse, str(tmp_path / "log")))
    assert changes and snapshot_cells() == before | {
        (row_id, name): new_value for row_id, name, _, new_value in changes
    }


def test_publish_quarantines_entire_stops_and_is_idempotent(spark, tmp_path, warehouse):
    seed_warehouse(
        warehouse,
        make_warehouse_df(
            spark, [{"seq_id": key, "date_of_stop": f"2024-01-0{key}"} for key in "12"]
        ),
    )
    source_path = tmp_path / "delivery.csv"
    quarantine_path = str(tmp_path / "quarantine")
    source_path.write_text(
        "seqid,date_of_stop,state\n1,2024-02-01,MD\n2,2024-02-02,MD\n2,2024-02-02,USA\n,2024-02-03,MD\n"
    )
    daily_changes = merge.publish_delivery(str(source_path), warehouse, quarantine_path)
    assert [row[:5] for row in collect_sorted_tuples(daily_changes)] == [
        (date(2024, 1, 1), 1, 1, 0, None),
        (date(2024, 1, 2), 1, 0, 0, 1),
        (date(2024, 2, 1), 0, 0, 1, 1),
    ]
    summary = collect_sorted_tuples(warehouse.daily_summary())
    merge.publish_delivery(str(source_path), warehouse, quarantine_path)
    assert collect_sorted_tuples(warehouse.daily_summary()) == summary
    assert collect_sorted_tuples(
        spark.read.parquet(quarantine_path).drop("date_of_stop")
    ) == [
        ("2", "MD", "oversize_value_in_stop"),
        ("2", "USA", "oversize_value"),
        (None, "MD", "no_stop_key"),
    ]


@pytest.mark.parametrize(
    "step", [(raw_to_warehouse, "load_warehouse"), (Warehouse, "create_daily_view")]
)
def test_load_raw_to_warehouse_restarts_without_duplicates(
    spark, tmp_path, warehouse, monkeypatch, step
):
    row = {
        "date_of_stop": "1/6/2020",
        "time_of_stop": "",
        "latitude": "0",
        "longitude": "0",
    }
    raw = make_string_df(
        spark, [{**row, "fatal": "y"}, {**row, "fatal": "y"}, {**row, "fatal": "n"}]
    )
    job_args = (raw, str(tmp_path / "handoff"), warehouse, "export")
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(*step, interrupt)
        raw_to_warehouse.load_raw_to_warehouse(*job_args)
    monkeypatch.setattr(raw_to_warehouse, "clean", interrupt)
    assert collect_tuples(raw_to_warehouse.load_raw_to_warehouse(*job_args)) == [
        (date(2020, 1, 6), 2, None, 1, None, None, 0)
    ]


def test_merge_plan_matches_reference_sql(spark, awkward_dir):
    merged = loading.merge_delivery(spark, awkward_dir)
    conn = connect_duckdb(awkward_dir)
    columns = ", ".join(merged.columns[1:])
    assert_equals_sql(
        merged.drop("id"), conn, f"SELECT {columns} FROM ({loading_sql.MERGED_ROWS})"
    )
    unchanged_ids_sql = f"SELECT id, seq_id FROM violations ANTI JOIN ({loading_sql.ENCODED_DELIVERY}) USING (seq_id)"
    assert_equals_sql(
        merged.filter("origin = 'kept'").select("id", "seq_id"), conn, unchanged_ids_sql
    )
    new_ids = collect_tuples(merged.filter("origin != 'kept'").select("id"))
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > (2**62,)


def test_merge_is_idempotent_except_for_ids(spark, tmp_path, warehouse, small_dir):
    seed_warehouse(warehouse, tables.read_violations(spark, small_dir))
    for _ in range(2):
        merge.merge_delivery(
            tables.handoff_stops(spark, small_dir),
            warehouse,
            str(tmp_path / "quarantine"),
        )
        expected_sql = f"SELECT * EXCLUDE (origin) FROM ({loading_sql.MERGED_ROWS})"
        assert_equals_sql(
            warehouse.rows().select(*STOP_TYPES),
            connect_duckdb(small_dir),
            expected_sql,
        )


@pytest.mark.parametrize(
    "step",
    [(Warehouse, "stage"), (files, "publish_note"), (Warehouse, "create_daily_view")],
)
def test_merge_restarts_without_data_loss_or_duplicates(
    spark, tmp_path, warehouse, monkeypatch, step
):
    existing_rows = [("a", 2023), ("a", 2024), ("b", 2024), (None, None)]
    seed_warehouse(
        warehouse,
        make_warehouse_df(
            spark,
            [{"seq_id": key, "year_of_stop": year} for key, year in existing_rows],
        ),
    )
    incoming_rows = [("a", "2025"), ("a", "2025.0"), ("c", "2025"), ("nan", "2025")]
    delivery = make_string_df(
        spark, [{"seqid": key, "year_of_stop": year} for key, year in incoming_rows]
    )
    quarantine_path = str(tmp_path / "quarantine")
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(*step, interrupt)
        merge.merge_delivery(delivery, warehouse, quarantine_path)
    merge.merge_delivery(delivery, warehouse, quarantine_path)
    actual = collect_sorted_tuples(warehouse.rows().select("seq_id", "year_of_stop"))
    assert actual == [("a", 2025), ("b", 2024), ("c", 2025), (None, None)]
    assert spark.read.parquet(quarantine_path).count() == 1


def test_interrupted_merge_is_atomic(spark, tmp_path, warehouse, monkeypatch):
    seed_warehouse(
        warehouse,
        make_warehouse_df(spark, [{"seq_id": "a", "charge": "old"}, {"seq_id": "b"}]),
    )
    warehouse.write_load(make_warehouse_df(spark, [{"id": 9, "seq_id": "c"}]), "other")
    other_entries = warehouse.pieces("other")
    initial_entries = warehouse.pieces("initial")
    original_publish = files.publish_note

    def run_interrupted_merge(failing_publish):
        with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
            patch.setattr(files, "publish_note", failing_publish)
            merge.merge_delivery(
                make_string_df(spark, [{"seqid": "a", "charge": "new"}]),
                warehouse,
                str(tmp_path / "q"),
            )
        warehouse.open()
        return collect_sorted_tuples(warehouse.rows().select("id", "seq_id", "charge"))

    assert run_interrupted_merge(interrupt) == [
        (1, "a", "old"),
        (2, "b", None),
        (9, "c", None),
    ]
    merged = run_interrupted_merge(lambda *args: interrupt(original_publish(*args)))
    assert merged == [(2, "b", None), (9, "c", None), (10, "a", "new")]
    assert (
        warehouse.pieces("other") == other_entries
        and warehouse.pieces("initial") != initial_entries
    )


def test_published_version_cannot_be_overwritten(spark, tmp_path):
    version_path = str(tmp_path / "1.json")
    files.publish_note(spark, version_path, "first")
    with pytest.raises(FileExistsError):
        files.publish_note(spark, version_path, "second")
    assert files.read_text_file(spark, version_path) == "first"


@pytest.mark.parametrize("layout", ["flat", "partitioned", "other types"])
def test_load_from_parquet_preserves_source_rows(spark, tmp_path, warehouse, layout):
    stops = make_warehouse_df(spark, [{"make": "A", "fatal": 1}, {"make": "B"}, {}])
    source_path = str(tmp_path / "100% a+b")
    source = (
        stops.withColumn("fatal", stops.fatal.cast("boolean"))
        if layout == "other types"
        else stops
    )
    source.write.parquet(
        source_path, partitionBy="make" if layout == "partitioned" else None
    )
    warehouse.open()
    warehouse.write_load(spark.read.parquet(source_path), "history")
    assert collect_sorted_tuples(
        warehouse.rows("history").select(*WAREHOUSE_TYPES)
    ) == collect_sorted_tuples(stops)


def test_upsert_recovers_partition_lost_in_interrupted_write(
    spark, tmp_path, monkeypatch
):
    schema = "name string, total int, part int"
    table = StoredTable(spark, str(tmp_path), schema, "part")
    table.upsert(
        local_frame(
            spark, [("a", 1, 1), ("b", 1, 1), ("c", 1, 2), (None, 1, None)], schema
        ),
        ["name"],
    )
    unaffected_files = sorted((tmp_path / "rows" / "part=2").iterdir())

    def truncate_partition_and_interrupt(*_args):
        local_frame(spark, [], "name string, total int").write.mode(
            "overwrite"
        ).parquet(f"{table.rows_path}/part=1")
        raise SimulatedInterruption

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(StoredTable, "_apply", truncate_partition_and_interrupt)
        table.upsert(local_frame(spark, [("a", 2, 1)], schema), ["name"])
    table.upsert(local_frame(spark, [(None, 3, None)], schema), ["name"])

    assert collect_sorted_tuples(table.read()) == [
        ("a", 2, 1),
        ("b", 1, 1),
        ("c", 1, 2),
        (None, 3, None),
    ]
    assert sorted((tmp_path / "rows" / "part=2").iterdir()) == unaffected_files


def test_daily_summary_matches_view_after_each_write(spark, tmp_path, warehouse):
    def check_summary_and_get_dates():
        warehouse.create_daily_view()
        assert collect_sorted_tuples(
            warehouse.daily_summary()
        ) == collect_sorted_tuples(spark.table(warehouse.daily_view))
        return [str(row[0]) for row in collect_sorted_tuples(warehouse.daily_summary())]

    seed_warehouse(
        warehouse,
        make_warehouse_df(
            spark, [{"seq_id": "a", "date_of_stop": "2023-05-05"}, {"fatal": 0}]
        ),
    )
    for day in ("2024-01-01", "2024-01-02"):
        warehouse.write_load(
            make_warehouse_df(spark, [{"date_of_stop": day}]).drop("id"), "x"
        )
        assert check_summary_and_get_dates() == ["2023-05-05", day, "None"]
    merge.merge_delivery(
        make_string_df(spark, [{"seqid": "a", "date_of_stop": "2024-01-02"}]),
        warehouse,
        f"{tmp_path}/q",
    )
    assert check_summary_and_get_dates() == ["2024-01-02", "None"]


def test_daily_summary_counts_each_load_once(spark, warehouse):
    base_row = {"date_of_stop": date(2024, 1, 2), "sub_agency": "NORTH"}
    seed_warehouse(
        warehouse,
        make_warehouse_df(spark, [base_row, {"date_of_stop": date(2024, 1, 3)}]),
    )
    late_stops = make_warehouse_df(
        spark, [{**base_row, "fatal": 1}, {**base_row, "sub_agency": "SOUTH"}]
    ).drop("id")
    for _ in range(2):
        warehouse.write_load(late_stops, "late")
    assert collect_sorted_tuples(warehouse.daily_summary()) == [
        (date(2024, 1, 2), 3, None, 1, None, None, 2),
        (date(2024, 1, 3), 1, None, None, None, None, 0),
    ]


def test_deduplication_keeps_first_occurrence_and_is_idempotent(spark, tmp_path):
    stops = make_warehouse_df(
        spark,
        [{"make": "A"}, {"model": "A"}, {"make": "A"}, {"make": ""}, {}, {"make": "A"}],
    )
    removed = repair.deduplicate_reloaded_rows(
        stops, str(tmp_path / "repaired"), str(tmp_path / "removed")
    )
    repaired = spark.read.parquet(str(tmp_path / "repaired"))
    assert collect_sorted_tuples(removed) == [(3, 1, 3), (6, 1, 3)]
    assert collect_sorted_tuples(repaired) == collect_sorted_tuples(
        stops.filter("id IN (1, 2, 4, 5)")
    )
    assert repair.deduplicate_reloaded_rows(
        repaired, str(tmp_path / "again"), str(tmp_path / "none")
    ).isEmpty()
