"""Dashboard batch jobs: refresh all tables and export the rows matching each filter."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplake.concurrency import map_concurrently, run_concurrently
from stoplake.dashboard import facets, maps
from stoplake.dashboard.breakdowns import Breakdowns
from stoplake.dashboard.explorer import explorer_pages
from stoplake.dashboard.filters import FilterSet, FilterState, iter_filter_sets
from stoplake.dashboard.tabs import COUNTED_TABLES, race_by_type_matrix
from stoplake.functions.constants import literal_array
from stoplake.functions.measures import sum_or_zero
from stoplake.functions.quoting import identifier
from stoplake.operators.frames import local_frame, union_all, add_missing_columns
from stoplake.operators.row_ids import with_row_ids
from stoplake.schema import MONTH_PARTITION, STOP_TYPES
from stoplake.sources.datasets import (
    TableBuilder,
    csv_reader,
    overwrite_dataset,
    store_all,
    write_csv,
)

_EXPORT_AUDIT_SCHEMA = "filter_id bigint, column_name string, position int, row_count bigint, filled bigint, characters bigint"


def refresh_dashboard(
    stops: DataFrame, saved_filters: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write the headline KPIs, option lists and tabs for every saved filter, and return the tables keyed by name.

    Each table is a Parquet dataset in ``output_dir`` with a ``filter_id`` column. Input without an ``id`` column, such
    as a cleaned dataset, is first assigned ids in date order. Missing columns are filled with nulls.

    Up to 63 filters share five scans: tabs, option lists, map density, map points and explorer pages.
    Deep pagination in a large result set adds column-pruned count scans over a shrinking id range.
    """
    stops = add_missing_columns(stops, STOP_TYPES)
    if "id" not in stops.columns:
        stops = with_row_ids(
            stops, order_by=("date_of_stop", "time_of_stop", "seq_id", "charge")
        )
    builder_batches = [
        _prepare_table_builders(stops, filters)
        for filters in iter_filter_sets(saved_filters)
    ]

    def build_table(name: str) -> DataFrame:
        return union_all(batch[name]() for batch in builder_batches)

    def build_race_by_type_matrix() -> DataFrame:
        crosstab_tables["race_by_type"] = overwrite_dataset(
            build_table("race_by_type"), f"{output_dir}/race_by_type"
        )
        return race_by_type_matrix(crosstab_tables["race_by_type"])

    crosstab_tables: dict[str, DataFrame] = {}
    builders = {
        name: partial(build_table, name)
        for name in builder_batches[0]
        if name != "race_by_type"
    }
    return (
        store_all(
            stops.sparkSession,
            {"race_by_type_matrix": build_race_by_type_matrix, **builders},
            output_dir,
        )
        | crosstab_tables
    )


def export_selection(stops: DataFrame, state: FilterState, path: str) -> list[str]:
    """Write rows matching ``state`` to CSV and return the exported columns: the selected ones, or all by default."""
    columns = state.columns_in(stops.columns) or stops.drop(MONTH_PARTITION).columns
    write_csv(state.apply(stops).select(*map(identifier, columns)), path)
    return columns


def export_filters(
    stops: DataFrame, saved_filters: DataFrame, output_dir: str
) -> DataFrame:
    """Export each saved filter to ``output_dir/filter_id=<id>`` and return per-column stats from the written files.

    Each export uses a separate scan so that predicate pushdown and column pruning both apply.
    """
    spark = stops.sparkSession
    column_types = dict(stops.dtypes)
    audit_dfs = [local_frame(spark, [], _EXPORT_AUDIT_SCHEMA)]
    for filters in iter_filter_sets(saved_filters):
        exported_columns = map_concurrently(
            spark,
            lambda state: export_selection(
                stops, state, _get_export_path(output_dir, state)
            ),
            filters.states,
        )
        states_by_header = defaultdict(list)
        for state, columns in zip(filters.states, exported_columns, strict=True):
            states_by_header[tuple(columns)].append(state)
        audit_dfs += [
            _audit_exports(
                spark,
                output_dir,
                states,
                {name: column_types[name] for name in columns},
            )
            for columns, states in states_by_header.items()
        ]
    return union_all(audit_dfs)


def _prepare_table_builders(
    stops: DataFrame, filters: FilterSet
) -> dict[str, TableBuilder]:
    """Compute shared inputs and return a builder for each table. The explorer is first because it is the slowest."""
    counts, options, (grid, sample) = run_concurrently(
        stops.sparkSession,
        lambda: Breakdowns.count(
            stops, filters, COUNTED_TABLES.values(), for_paging=True
        ),
        lambda: facets.options(stops, filters),
        lambda: maps.build_grid_and_sample(stops, filters),
    )
    return {
        "explorer": lambda: explorer_pages(stops, filters, counts.id_ranges()),
        "options": lambda: options,
        "map_density": lambda: grid,
        **{
            name: partial(table.build, counts) for name, table in COUNTED_TABLES.items()
        },
        "map_points": lambda: sample.drop("population"),
        "map_center": lambda: maps.compute_map_centers(sample, filters),
    }


def _get_export_path(output_dir: str, state: FilterState) -> str:
    return f"{output_dir}/filter_id={state.filter_id}"


def _audit_exports(
    spark: SparkSession,
    output_dir: str,
    states: Sequence[FilterState],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Read back exports with the same header and compute per-column stats. Empty fields are read as null."""
    schema = ", ".join(
        [*(f"{identifier(name)} string" for name in column_types), "filter_id bigint"]
    )
    reader = (
        csv_reader(spark)
        .options(basePath=output_dir, enforceSchema=False)
        .schema(schema)
    )
    records = reader.csv(
        [_get_export_path(output_dir, state) for state in states]
    ).withColumn("_written", F.lit(True))

    null_length = F.lit(None).cast("bigint")
    lengths = (
        (
            sum_or_zero(F.length(identifier(name)))
            if column_types[name] == "string"
            else null_length
        )
        for name in column_types
    )
    stats_df = (
        union_all([records, FilterSet(tuple(states)).ids(spark)])
        .groupBy("filter_id")
        .agg(
            F.count("_written").alias("row_count"),
            F.array(*(F.count(identifier(name)) for name in column_types)).alias(
                "filled"
            ),
            F.array(*lengths).alias("characters"),
        )
    )
    return stats_df.select(
        "*", F.posexplode(literal_array(column_types)).alias("index", "column_name")
    ).select(
        "filter_id",
        "column_name",
        (F.col("index") + 1).alias("position"),
        "row_count",
        F.get("filled", "index").alias("filled"),
        F.get("characters", "index").alias("characters"),
    )
