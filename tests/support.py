"""Test helpers for creating Spark sessions, building small DataFrames and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from stoplake.operators.frames import local_frame
from stoplake.schema import WAREHOUSE_TYPES, to_ddl
from stoplake.session import get_or_create_session

TABLES = ("violations", "raw_stops", "raw_files", "handoff_stops", "filter_states")


def sample_folder(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_local_session(temp_dir: Path) -> SparkSession:
    """Create a local session in a time zone with daylight saving to expose time-zone-dependent behavior."""
    spark = get_or_create_session(
        "stoplake-tests",
        {
            # Retry failed tasks once to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny jobs, which are fastest with only the C1 JIT compiler enabled.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts its scans."""
    scan_count = df.sparkSession.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    return df.coalesce(1).mapInArrow(count_scan, df.schema), scan_count


class SimulatedInterruption(Exception):
    """Raised to simulate the application being terminated."""


def interrupt(*_arguments, **_options):
    """Raise ``SimulatedInterruption``. Patch this over any step to abort the job at that point."""
    raise SimulatedInterruption


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def make_warehouse_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame by casting the given values to the warehouse schema. IDs default to a sequence from 1."""
    rows_with_ids = [{"id": row_id, **row} for row_id, row in enumerate(rows, start=1)]
    string_rows = [
        [None if row.get(name) is None else str(row[name]) for name in WAREHOUSE_TYPES]
        for row in rows_with_ids
    ]
    df = local_frame(
        spark, string_rows, to_ddl(dict.fromkeys(WAREHOUSE_TYPES, "string"))
    )
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in WAREHOUSE_TYPES.items()
        )
    )


def make_string_df(spark: SparkSession, rows: list[Mapping]) -> DataFrame:
    """Build a DataFrame with a string column for every key that appears in ``rows``."""
    columns = list(dict.fromkeys(name for row in rows for name in row))
    return local_frame(
        spark,
        [[row.get(c) for c in columns] for row in rows],
        ", ".join(f"`{c}` string" for c in columns),
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return _arrow_to_tuples(df.toArrow())


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls last."""
    return sorted(collect_tuples(df), key=_sort_key)


def assert_equals_sql(
    df: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    sql: str,
    ordered: bool = False,
) -> None:
    """Assert that ``df`` matches the columns, types and rows returned by ``sql``, within floating-point tolerance."""
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    if (
        actual.equals(expected)
        or not ordered
        and _sort_arrow_table(actual).columns == _sort_arrow_table(expected).columns
    ):
        return
    actual_rows = _arrow_to_tuples(actual)
    expected_rows = _arrow_to_tuples(expected)
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            column_values = zip(
                actual.column_names, actual_row, expected_row, strict=True
            )
            differences = {
                name: (a, b) for name, a, b in column_values if not _values_match(a, b)
            }
            assert not differences, f"{differences} in {actual_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_arrow_table(table: pa.Table) -> pa.Table:
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in table.schema
            if not pa.types.is_list(field.type)
        ]
    )


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list<{f.type.value_type}>" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sort_key(row: tuple) -> list:
    return [(value is None, _sortable(value)) for value in row]


def _sortable(value):
    if isinstance(value, list):
        return _sort_key(value)
    return round(value, 7) if isinstance(value, float) else value


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected
