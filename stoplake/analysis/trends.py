"""Time series analysis. Rows are pre-aggregated by day or month, so window sizes are bounded by the date range."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplake.functions.measures import count_flagged, is_set
from stoplake.operators.counting import count_by, ranking_order, top_per_group
from stoplake.operators.frames import filter_not_null

MOVING_AVERAGE_DAYS = 7
BASELINE_DAYS = 28
SPIKE_THRESHOLD_STDDEVS = 3


def detect_daily_spikes(df: DataFrame) -> DataFrame:
    """Return gap-filled daily counts per sub-agency, with a 7-day moving average and a spike flag.

    A day is a spike if its count exceeds the mean of the previous 28 days by more than three standard deviations. The
    inequality is squared and cross-multiplied so that it uses exact integer arithmetic.
    """
    agency_window = Window.partitionBy("sub_agency").orderBy("date_of_stop")
    avg_window = agency_window.rowsBetween(1 - MOVING_AVERAGE_DAYS, 0)
    baseline_window = agency_window.rowsBetween(-BASELINE_DAYS, -1)
    total = F.col("total")
    row_num = F.row_number().over(agency_window)

    baseline_sum = F.sum(total).over(baseline_window)
    scaled_deviation = BASELINE_DAYS * total - baseline_sum
    scaled_variance = BASELINE_DAYS * F.sum(_squared(total)).over(
        baseline_window
    ) - _squared(baseline_sum)
    is_spike = (scaled_deviation > 0) & (
        _squared(scaled_deviation) > SPIKE_THRESHOLD_STDDEVS**2 * scaled_variance
    )
    return _fill_date_gaps(count_by(df, "sub_agency", "date_of_stop")).withColumns(
        {
            "avg_7d": F.when(
                row_num >= MOVING_AVERAGE_DAYS,
                F.sum(total).over(avg_window) / MOVING_AVERAGE_DAYS,
            ),
            "baseline": F.when(row_num > BASELINE_DAYS, baseline_sum / BASELINE_DAYS),
            "spike": F.when(row_num > BASELINE_DAYS, is_spike),
        }
    )


def compute_year_over_year(df: DataFrame) -> DataFrame:
    """Compute monthly counts, year-over-year change and year-to-date totals per sub-agency and violation type."""
    group_cols = ("sub_agency", "violation_type")
    monthly_counts = count_by(
        _with_month_start(df), *group_cols, "month_start", keep_nulls=True
    )
    prior_year_window = (
        Window.partitionBy(*group_cols).orderBy(_month_index()).rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy(*group_cols, F.year("month_start")).orderBy(
        "month_start"
    )
    total = F.col("total")
    prior_total = F.col("prior_total")
    return (
        monthly_counts.withColumn(
            "prior_total", F.zeroifnull(F.sum(total).over(prior_year_window))
        )
        .withColumn(
            "change_pct", F.try_divide(100 * (total - prior_total), prior_total)
        )
        .withColumn("year_to_date", F.sum(total).over(ytd_window))
    )


def find_peak_hour_windows(df: DataFrame, hours: int = 3) -> DataFrame:
    """Find the window of ``hours`` consecutive hours with the most rows per location. It may wrap past midnight."""
    hour, hours_of_day = F.col("stop_hour"), range(24)
    hourly_counts = (
        filter_not_null(df, "location")
        .filter(hour.between(0, 23))
        .groupBy("location")
        .agg(
            F.count("*").alias("total"),
            *(F.count_if(hour == h).alias(f"at_{h}") for h in hours_of_day),
        )
    )
    count_cols = [hourly_counts[f"at_{h}"] for h in hours_of_day]
    window_totals = F.array(
        *(
            reduce(add, (count_cols * 2)[start : start + hours])
            for start in hours_of_day
        )
    )
    peak_total = F.array_max("windows")
    return hourly_counts.withColumn("windows", window_totals).select(
        "location",
        (F.array_position("windows", peak_total) - 1).cast("int").alias("start_hour"),
        peak_total.alias("window_total"),
        "total",
        (peak_total / F.col("total")).alias("share"),
    )


def find_persistent_hotspots(df: DataFrame, top_n: int = 15) -> DataFrame:
    """Return locations in any month's ``top_n`` by row count, with their months ranked, best rank and longest streak."""
    monthly_counts = count_by(_with_month_start(df), "location", "month_start")
    hotspots = top_per_group(
        monthly_counts, ["month_start"], ranking_order("total", "location"), top_n
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    streak_id = _month_index() - F.row_number().over(
        Window.partitionBy("location").orderBy("month_start")
    )
    streaks = (
        hotspots.withColumn("run", streak_id)
        .groupBy("location", "run")
        .agg(
            F.count("*").alias("months"),
            F.min("month_start").alias("start"),
            F.min("position").alias("best"),
        )
    )
    return streaks.groupBy("location").agg(
        F.sum("months").cast("int").alias("hot_months"),
        F.min("best").alias("best_rank"),
        F.max("months").cast("int").alias("longest_streak"),
        F.min_by("start", F.struct(F.negative("months"), "start")).alias(
            "streak_start"
        ),
    )


def count_enforcement_around_fatalities(df: DataFrame, days: int = 30) -> DataFrame:
    """For each location and date with a fatality, count rows and accidents there in the ``days`` before and after."""
    valid_df = filter_not_null(df, "location", "date_of_stop")
    fatal_locations = valid_df.filter(is_set("fatal")).select("location").distinct()
    daily_counts = valid_df.groupBy("location", "date_of_stop").agg(
        count_flagged("fatal").alias("fatal_rows"),
        F.count("*").alias("rows"),
        count_flagged("accident").alias("accidents"),
    )
    location_window = Window.partitionBy("location").orderBy("day_number")
    period_windows = {
        "before": location_window.rangeBetween(-days, -1),
        "after": location_window.rangeBetween(1, days),
    }
    period_totals = (
        F.zeroifnull(F.sum(measure).over(window)).alias(f"{measure}_{period}")
        for measure in ("rows", "accidents")
        for period, window in period_windows.items()
    )
    return (
        daily_counts.join(fatal_locations, "location", "left_semi")
        .withColumn("day_number", F.unix_date("date_of_stop"))
        .select("location", "date_of_stop", "fatal_rows", *period_totals)
        .filter(F.col("fatal_rows") > 0)
    )


def _fill_date_gaps(daily_counts: DataFrame) -> DataFrame:
    """Add zero-count rows for missing dates between each sub-agency's first and last date."""
    next_date = F.lead("date_of_stop").over(
        Window.partitionBy("sub_agency").orderBy("date_of_stop")
    )
    offset = F.col("offset")
    return (
        daily_counts.withColumn(
            "empty_days", F.zeroifnull(F.datediff(next_date, "date_of_stop") - 1)
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "empty_days")))
        .select(
            "sub_agency",
            F.date_add("date_of_stop", offset).alias("date_of_stop"),
            F.when(offset == 0, F.col("total")).otherwise(0).alias("total"),
        )
    )


def _with_month_start(df: DataFrame) -> DataFrame:
    return filter_not_null(df, "date_of_stop").withColumn(
        "month_start", F.trunc("date_of_stop", "month")
    )


def _month_index() -> Column:
    return F.year("month_start") * 12 + F.month("month_start")


def _squared(count: Column) -> Column:
    decimal_count = count.cast("decimal(16,0)")
    return decimal_count * decimal_count
