"""Forecast each sub-agency's daily volume from its recent level and day-of-week seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.functions.measures import sum_or_zero
from stoplake.operators.counting import count_by, with_group_aggregate
from stoplake.workspace import materialize

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 180
# Prior strength: at this many weighted rows, a sub-agency's weekly pattern has the same weight as the county's.
PATTERN_PRIOR_ROWS = 5000

# Weekdays are indexed relative to the first day of the test period.
_WEEKDAYS = range(7)


def backtest_daily_volume(
    df: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast the last ``horizon_days`` days from earlier data, alongside the ``actual`` count and ``naive`` baseline.

    The level is an exponentially weighted mean over all earlier days, including days with no rows. The seasonal naive
    baseline repeats the last week before the test period.
    """
    daily_df = materialize(count_by(df, "sub_agency", "date_of_stop"), "agency-days")
    with_cutoff_df = with_group_aggregate(
        daily_df, [], "test_start", F.date_sub(F.max("date_of_stop"), horizon_days - 1)
    )
    history_df = _weighted_history(with_cutoff_df, decay=0.5 ** (1 / half_life_days))
    county_shares = (
        (F.sum(F.get("pattern", weekday)) + 1) / (F.sum("mass") + len(_WEEKDAYS))
        for weekday in _WEEKDAYS
    )
    history_df = with_group_aggregate(history_df, [], "county", F.array(*county_shares))

    weekday = F.col("ahead") % len(_WEEKDAYS)
    smoothed_count = F.get("pattern", weekday) + PATTERN_PRIOR_ROWS * F.get(
        "county", weekday
    )
    weekday_share = smoothed_count / (F.col("mass") + PATTERN_PRIOR_ROWS)
    forecasts_df = history_df.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    ).select(
        "sub_agency",
        F.date_add("test_start", "ahead").alias("date_of_stop"),
        F.get("last_week", weekday).alias("naive"),
        (F.col("level") * len(_WEEKDAYS) * weekday_share).alias("forecast"),
    )
    return forecasts_df.join(daily_df, ["sub_agency", "date_of_stop"], "left").select(
        "sub_agency",
        "date_of_stop",
        F.zeroifnull("total").alias("actual"),
        "naive",
        "forecast",
    )


def _weighted_history(daily_df: DataFrame, decay: float) -> DataFrame:
    """Aggregate decayed counts per sub-agency: total (``mass``), daily mean (``level``) and by weekday (``pattern``)."""
    total = F.col("total")
    offset = F.datediff("date_of_stop", "test_start")
    weighted_count = total * F.pow(decay, -offset - 1)
    weekday = F.pmod(offset, len(_WEEKDAYS))
    # The weights since the first day form a geometric series with a closed-form sum, so missing days need no gap filling.
    weight_sum = (1 - F.pow(decay, -F.min(offset))) / (1 - decay)
    return (
        daily_df.filter(offset < 0)
        .groupBy("sub_agency", "test_start")
        .agg(
            F.sum(weighted_count).alias("mass"),
            (F.sum(weighted_count) / weight_sum).alias("level"),
            F.array(
                *(
                    sum_or_zero(F.when(weekday == day, weighted_count))
                    for day in _WEEKDAYS
                )
            ).alias("pattern"),
            F.array(
                *(
                    sum_or_zero(F.when(offset == day - len(_WEEKDAYS), total))
                    for day in _WEEKDAYS
                )
            ).alias("last_week"),
        )
    )
