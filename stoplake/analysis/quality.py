"""Data quality checks for incoming deliveries before loading and for the warehouse afterwards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplake.cleaning.raw import with_time_features
from stoplake.functions.geo import has_valid_coordinates
from stoplake.functions.measures import weighted_mode, is_set, percent, sum_or_zero
from stoplake.functions.times import time_of_day, null_if_invalid_time
from stoplake.operators.counting import count_by
from stoplake.operators.frames import filter_not_null, union_all
from stoplake.schema import DERIVED_TYPES, FLAGS, NOT_APPLICABLE
from stoplake.workspace import materialize

DRIFT_COLUMNS = (
    "sub_agency",
    "violation_type",
    "arrest_type",
    "vehicle_type",
    "make",
    "race",
    "gender",
    "time_of_day",
)

# Columns that should be consistent across all rows of a stop.
STOP_ATTRIBUTES = (
    "date_of_stop",
    "time_of_stop",
    "sub_agency",
    "location",
    "race",
    "gender",
    "make",
)


def compute_delivery_drift(
    delivery_df: DataFrame,
    warehouse_df: DataFrame,
    columns: Sequence[str] = DRIFT_COLUMNS,
) -> DataFrame:
    """Measure per-column distribution drift between a delivery and the warehouse to detect upstream export changes.

    ``distance`` is the total variation distance between the label distributions, treating null as a label; it is null
    if either input is empty. The other columns help explain the drift: null rates on each side, and labels not yet
    seen in the warehouse.
    """
    unpivoted_dfs = (
        df.unpivot([], list(columns), "column_name", "label").withColumn(
            "is_delivered", F.lit(is_delivered)
        )
        for df, is_delivered in ((delivery_df, True), (warehouse_df, False))
    )
    counts = (
        union_all(unpivoted_dfs)
        .groupBy("column_name", "label")
        .agg(
            F.count_if("is_delivered").alias("delivered"),
            F.count_if(~F.col("is_delivered")).alias("stored"),
        )
    )
    counts = materialize(counts, "label-counts")
    column_totals = counts.groupBy("column_name").agg(
        F.sum("delivered").alias("all_delivered"), F.sum("stored").alias("all_stored")
    )

    def null_pct(count_col: str) -> Column:
        return percent(
            sum_or_zero(F.when(F.isnull("label"), F.col(count_col))), F.sum(count_col)
        ).alias(f"{count_col}_null_pct")

    share_diff = F.abs(
        F.try_divide("delivered", "all_delivered")
        - F.try_divide("stored", "all_stored")
    )
    return (
        counts.join(F.broadcast(column_totals), "column_name")
        .withColumn("new_label", F.when(F.col("stored") == 0, F.col("label")))
        .groupBy("column_name")
        .agg(
            (F.sum(share_diff) / 2).alias("distance"),
            null_pct("delivered"),
            null_pct("stored"),
            F.count("new_label").alias("new_labels"),
            weighted_mode("new_label", "delivered").alias("top_new_label"),
        )
    )


def run_integrity_checks(df: DataFrame) -> DataFrame:
    """Return the failing row count and lowest failing id for each row-level integrity check.

    All checks run in a single scan. A row does not fail a check that cannot be evaluated because of a missing value.
    """
    original_cols = {
        f"given_{name}": F.col(name) for name in ("time_of_stop", *DERIVED_TYPES)
    }
    recomputed = with_time_features(
        df.withColumns(
            {
                **original_cols,
                "time_of_stop": null_if_invalid_time(F.col("time_of_stop")),
            }
        )
    )
    check_results = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(is_invalid).alias("failing_rows"),
            F.min(F.when(is_invalid, F.col("id"))).alias("first_id"),
        )
        for name, is_invalid in _build_integrity_conditions().items()
    )
    return recomputed.agg(F.array(*check_results).alias("findings")).select(
        F.inline("findings")
    )


def find_conflicting_stops(
    df: DataFrame, columns: Sequence[str] = STOP_ATTRIBUTES
) -> DataFrame:
    """Find stop keys with conflicting values in any of ``columns``, for example because a key was reused."""
    conflicts = F.array_compact(
        F.array(*(F.when(F.min(name) != F.max(name), name) for name in columns))
    )
    return (
        filter_not_null(df, "seq_id")
        .groupBy("seq_id")
        .agg(F.count("*").alias("row_count"), conflicts.alias("conflicts"))
        .filter(F.size("conflicts") > 0)
    )


def find_low_volume_days(
    df: DataFrame, weeks: int = 4, drop_factor: int = 5, min_baseline: int = 5
) -> DataFrame:
    """Find dates with no rows or fewer than ``1 / drop_factor`` of their baseline, which may indicate a lost delivery.

    A day is healthy (``sound``) if it has at least ``1 / drop_factor`` of the median daily count. The baseline
    (``usual``) is the lower median of the nearest ``weeks`` healthy days on the same weekday, before or after the date,
    whichever is smaller. This detects outages of any length without flagging days next to an enforcement campaign.
    Dates with a baseline below ``min_baseline`` are skipped. The calendar spans the first to the last date, excluding
    outlier dates separated from all healthy days by a gap of more than ``weeks`` weeks.
    """
    date = F.col("date_of_stop")
    total = F.col("total")
    counts = materialize(count_by(df, "date_of_stop"), "daily-counts")
    # Unpartitioned windows are safe here because there is only one row per date.
    global_window = Window.partitionBy()
    date_window = Window.orderBy(date)
    flagged_days = counts.withColumns(
        {
            "sound": total * drop_factor >= F.median(total).over(global_window),
            "after_gap": F.datediff(date, F.lag(date).over(date_window)) > 7 * weeks,
        }
    ).withColumn("run", F.count_if("after_gap").over(date_window))
    runs = (
        flagged_days.groupBy("run")
        .agg(F.min(date), F.max(date), F.bool_or("sound"))
        .toDF("run", "first", "last", "real")
    )
    calendar = runs.filter("real").agg(
        F.sequence(F.min("first"), F.max("last")).alias("dates")
    )
    daily_df = calendar.select(F.explode("dates").alias("date_of_stop")).join(
        flagged_days, "date_of_stop", "left"
    )

    baselines = []
    for name, order in (("before", date.asc()), ("after", date.desc())):
        median_window = (
            Window.partitionBy(F.weekday(date), "sound")
            .orderBy(order)
            .rowsBetween(1 - weeks, 0)
        )
        daily_df = daily_df.withColumn(
            name,
            F.when(F.col("sound"), F.percentile_approx(total, 0.5).over(median_window)),
        )
        fill_window = (
            Window.partitionBy(F.weekday(date))
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        baselines.append(F.last(name, ignorenulls=True).over(fill_window))
    with_baseline = daily_df.select(
        date, F.zeroifnull(total).alias("total"), F.least(*baselines).alias("usual")
    )
    return with_baseline.filter(
        (F.col("usual") >= min_baseline) & (total * drop_factor < F.col("usual"))
    )


def _build_integrity_conditions() -> dict[str, Column]:
    flags = [F.col(flag).cast("int") for flag in FLAGS]
    hour = F.coalesce("stop_hour", "given_stop_hour")
    return {
        **{
            f"wrong_{name}": F.col(f"given_{name}") != F.col(name)
            for name in DERIVED_TYPES
        },
        "wrong_time_of_day": hour.isNotNull()
        & (F.col("given_time_of_day") != time_of_day(hour)),
        "unreadable_time": F.isnotnull("given_time_of_stop") & F.isnull("time_of_stop"),
        "flag_not_0_or_1": (F.least(*flags) < 0) | (F.greatest(*flags) > 1),
        "one_coordinate_only": F.isnull("latitude") != F.isnull("longitude"),
        "implausible_position": ~has_valid_coordinates(),
        # A vehicle's model year can be one year ahead of the calendar year.
        "vehicle_newer_than_stop": F.col("vehicle_year") > F.year("date_of_stop") + 1,
        "fatal_without_accident": is_set("fatal") & ~is_set("accident"),
        "outcome_without_search": (F.col("search_outcome") != NOT_APPLICABLE)
        & ~is_set("search_conducted"),
    }
