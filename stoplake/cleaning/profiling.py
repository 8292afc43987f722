"""Data quality metrics for export cleaning: dropped rows, rejected values and null counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.cleaning.cells import normalize_column_name, nullify_missing_values
from stoplake.cleaning.raw import (
    DEFAULT_CONFIG,
    STATE_COLUMNS,
    CleanConfig,
    clean_values,
    normalize_raw_export,
)
from stoplake.functions.constants import literal_array
from stoplake.functions.measures import weighted_mode, sum_or_zero, sum_columns
from stoplake.functions.quoting import identifier
from stoplake.operators.duplicates import with_duplicate_counts
from stoplake.operators.frames import local_frame, union_all
from stoplake.schema import FLAGS, REQUIRED_COLUMNS

# Columns whose cleaning rule can reject a value by setting it to null.
VALIDATED_COLUMNS = (
    *REQUIRED_COLUMNS,
    "vehicle_year",
    *STATE_COLUMNS,
    "race",
    "color",
    *FLAGS,
)


def profile_nulls(
    df: DataFrame, n: int = 15, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the top ``n`` columns by descending null count, using a single scan."""
    columns = columns or df.columns
    counts = df.agg(
        F.count("*").alias("rows"),
        F.array(*(F.count(identifier(name)) for name in columns)).alias("filled"),
        literal_array(columns).alias("column_name"),
    )
    top_null_columns = F.slice(
        F.sort_array(F.arrays_zip("filled", "column_name")), 1, n
    )
    return counts.select(
        "rows", F.posexplode(top_null_columns).alias("index", "entry")
    ).select(
        "entry.column_name",
        (F.col("rows") - F.col("entry.filled")).alias("null_count"),
        (F.col("index") + 1).alias("position"),
    )


def audit_cleaning(
    raw_df: DataFrame, config: CleanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a one-row summary of counts before and after cleaning, using a single scan.

    ``repeats_left`` counts rows that become duplicates only after cleaning and are therefore retained.
    """
    cleaned_df = clean_values(
        with_duplicate_counts(normalize_raw_export(raw_df), "_copies"), config
    )
    output_columns = [
        identifier(name) for name in cleaned_df.columns if name != "_copies"
    ]
    struct_df = cleaned_df.select(F.struct(*output_columns).alias("row"), "_copies")
    row_counts = struct_df.groupBy("row").agg(
        F.sum("_copies").alias("came"), F.count("*").alias("stayed")
    )
    rows_in = sum_or_zero("came")
    rows_out = sum_or_zero("stayed")
    return row_counts.agg(
        rows_in.alias("rows_in"),
        F.lit(len(raw_df.columns)).alias("cols_in"),
        (rows_in - rows_out).alias("duplicates_dropped"),
        rows_out.alias("rows_out"),
        F.lit(len(output_columns)).alias("cols_out"),
        (rows_out - F.count("*")).alias("repeats_left"),
    )


def profile_rejected_values(
    raw_df: DataFrame, config: CleanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report missing, rejected and kept counts and the top rejected value per validated column, keyed by raw header.

    Valid values are never grouping keys, so the shuffle stays small regardless of their cardinality.
    """
    headers = [
        header
        for header in raw_df.columns
        if normalize_column_name(header) in VALIDATED_COLUMNS
    ]
    names = [normalize_column_name(header) for header in headers]
    normalized_df = nullify_missing_values(
        raw_df.select(*map(identifier, headers)).toDF(*names)
    )
    comparison_df = clean_values(
        normalized_df.withColumns(
            {f"given_{name}": normalized_df[name] for name in names}
        ),
        config,
    )

    # Encode each outcome as null (kept), an empty string (missing) or the rejected value, which is never empty.
    missing_marker = F.lit("")
    outcomes = F.array(
        *(
            F.when(F.isnull(name), F.coalesce(f"given_{name}", missing_marker))
            for name in names
        )
    )
    # Most rows share a few outcome patterns, so pre-aggregate by pattern before exploding by column.
    pattern_counts = comparison_df.groupBy(outcomes.alias("losses")).agg(
        F.count("*").alias("total")
    )
    exploded_outcomes = F.explode(
        F.map_from_arrays(literal_array(headers), "losses")
    ).alias("column_name", "loss")
    counts = (
        pattern_counts.select(exploded_outcomes, "total")
        .groupBy("column_name", "loss")
        .agg(*sum_columns("total"))
    )

    headers_df = local_frame(raw_df.sparkSession, zip(headers), "column_name string")
    outcome, total = F.col("loss"), F.col("total")
    return (
        union_all([counts, headers_df])
        .withColumn("reject", F.nullif(outcome, missing_marker))
        .groupBy("column_name")
        .agg(
            sum_or_zero(F.when(outcome == missing_marker, total)).alias("missing"),
            sum_or_zero(F.when(outcome != missing_marker, total)).alias("rejected"),
            sum_or_zero(F.when(outcome.isNull(), total)).alias("kept"),
            weighted_mode("reject").alias("top_rejected"),
        )
    )
