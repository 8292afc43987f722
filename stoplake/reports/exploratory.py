"""Chart datasets and summary statistics for the exploratory report.

Unlike the standard reports, these exclude null values and count an all-null flag as 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.functions.measures import (
    weighted_mode,
    count_rows,
    count_flagged,
    flag_label,
    is_set,
    percent,
    sum_or_zero,
)
from stoplake.functions.times import month_name
from stoplake.operators.counting import (
    aggregate_grouping_sets,
    count_by,
    dense_counts,
    flag_counts,
    ranking_order,
    ranked_counts,
    with_share,
)
from stoplake.operators.crosstab import top_crosstab, pivot_crosstab
from stoplake.operators.frames import filter_not_null, add_missing_columns
from stoplake.operators.histogram import histogram
from stoplake.reports import standard
from stoplake.schema import STOP_TYPES, TIMES_OF_DAY, WEEKDAYS

HISTOGRAM_BINS = 40

# Severity flags mapped to their display names.
SEVERITY_LABELS = {
    "accident": "Accident",
    "personal_injury": "Personal Injury",
    "property_damage": "Property Damage",
    "fatal": "Fatal",
    "alcohol": "Alcohol",
    "belts": "Seatbelt",
    "hazmat": "HAZMAT",
}

# Output columns mapped to their source flags or columns.
KPI_FLAGS = {
    "accidents": "accident",
    "fatalities": "fatal",
    "injuries": "personal_injury",
    "alcohol_related": "alcohol",
}
SUMMARY_FLAGS = {
    "accidents": "accident",
    "fatalities": "fatal",
    "injuries": "personal_injury",
    "property_damage": "property_damage",
    "alcohol_related": "alcohol",
}
SUMMARY_MODES = {
    "top_violation_type": "violation_type",
    "top_make": "make",
    "top_race": "race",
    "top_gender": "gender",
    "peak_hour": "stop_hour",
}


def top_violation_types(stops: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent violation types."""
    return ranked_counts(stops, "violation_type", n)


def top_descriptions(stops: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` most frequent offence descriptions, grouped by their full text."""
    return ranked_counts(stops, "description", n)


def top_races(stops: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequently recorded races."""
    return ranked_counts(stops, "race", n)


def gender_split(stops: DataFrame) -> DataFrame:
    """Return each gender's share of the rows with a non-null gender."""
    return with_share(ranked_counts(stops, "gender"))


def top_violation_type_share(stops: DataFrame, n: int = 6) -> DataFrame:
    """Return the top ``n`` violation types, each with its share of their combined count."""
    return with_share(top_violation_types(stops, n))


def top_vehicle_type_share(stops: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` vehicle types, each with its share of their combined count."""
    return with_share(ranked_counts(stops, "vehicle_type", n))


def weekday_counts_dense(stops: DataFrame) -> DataFrame:
    """Count rows for all seven days of the week, filling missing days with 0."""
    return dense_counts(stops, "day_of_week", WEEKDAYS)


def month_counts_labelled(stops: DataFrame) -> DataFrame:
    """Count rows per calendar month and add the abbreviated month name."""
    labelled_counts = standard.count_by_month(stops).select(
        "month", month_name(F.col("month")).alias("month_name"), "total"
    )
    return filter_not_null(labelled_counts, "month_name")


def time_of_day_counts(stops: DataFrame) -> DataFrame:
    """Count rows per time-of-day bucket, excluding labels that cleaning does not produce."""
    return standard.count_by_time_of_day(
        stops.filter(F.col("time_of_day").isin(*TIMES_OF_DAY))
    )


def daily_trend(stops: DataFrame) -> DataFrame:
    """Count rows for each date present in the data, sorted by date."""
    return count_by(stops, "date_of_stop").orderBy("date_of_stop")


def race_violation_matrix(
    stops: DataFrame, n_races: int = 6, n_types: int = 6
) -> DataFrame:
    """Return a crosstab of the most frequent races (rows) and violation types (columns)."""
    pair_counts = count_by(stops, "race", "violation_type", keep_nulls=True)
    return pivot_crosstab(
        top_crosstab(pair_counts, "race", "violation_type", n_races, n_types),
        "race",
        "violation_type",
    )


def vehicle_year_histogram(stops: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Return a histogram of vehicle years with equal-width bins."""
    return histogram(count_by(stops, "vehicle_year"), "vehicle_year", bins)


def severity_indicators(stops: DataFrame, display_names: bool = False) -> DataFrame:
    """Count rows with each severity flag set, most frequent first. Missing flag columns are skipped."""
    labels = {
        flag: name if display_names else flag
        for flag, name in SEVERITY_LABELS.items()
        if flag in stops.columns
    }
    return (
        flag_counts(stops, labels)
        .drop("total_records")
        .orderBy(*ranking_order("total", "indicator"))
    )


def contributed_to_accident_share(stops: DataFrame) -> DataFrame:
    """Return the share of violations for each ``contributed_to_accident`` value, labelling nulls as ``nan``."""
    labelled_stops = stops.withColumn(
        "contributed", flag_label("contributed_to_accident")
    )
    return with_share(ranked_counts(labelled_stops, "contributed"))


def summary_rates(stops: DataFrame) -> DataFrame:
    """Return the count of each severe outcome and its percentage of all rows."""
    counts = flag_counts(
        stops, {flag: flag for flag in SUMMARY_FLAGS.values() if flag in stops.columns}
    )
    return counts.withColumn("pct", percent(F.col("total"), F.col("total_records")))


def summary_statistics(stops: DataFrame) -> DataFrame:
    """Return one row with severe outcome rates, the most frequent categories and the peak hour, using a single scan.

    Statistics for missing columns are omitted.
    """
    flag_columns = {
        name: flag for name, flag in SUMMARY_FLAGS.items() if flag in stops.columns
    }
    mode_columns = {
        name: column
        for name, column in SUMMARY_MODES.items()
        if column in stops.columns
    }
    counts = aggregate_grouping_sets(
        stops.withColumn("everything", F.lit(True)),
        [(column,) for column in mode_columns.values()] or [("everything",)],
        count_rows(stops).alias("total_records"),
        *(
            count_rows(stops, is_set(flag)).alias(name)
            for name, flag in flag_columns.items()
        ),
    )
    # Every grouping set covers all rows, so the first one gives the overall totals.
    is_first_set = F.col("set_no") == 0
    stats = counts.agg(
        *(
            sum_or_zero(F.when(is_first_set, F.col(name))).alias(name)
            for name in ("total_records", *flag_columns)
        ),
        *(
            weighted_mode(column, "total_records").alias(name)
            for name, column in mode_columns.items()
        ),
    )
    rates = (
        percent(F.col(name), F.col("total_records")).alias(f"{name}_pct")
        for name in flag_columns
    )
    return stats.select("total_records", *flag_columns, *rates, *mode_columns)


def kpi_summary(stops: DataFrame) -> DataFrame:
    """Return the six KPIs. Missing flag columns count as 0, and ``top_agency`` is ``N/A`` if there are no sub-agencies."""
    return compute_kpis(aggregate_kpi_counts(add_missing_columns(stops, STOP_TYPES)))


def aggregate_kpi_counts(stops: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute partial KPI aggregates: a ``total`` and a count for each flag, per group and ``sub_agency``."""
    flag_aggs = (count_flagged(flag).alias(flag) for flag in KPI_FLAGS.values())
    return stops.groupBy(*group_by, "sub_agency").agg(
        F.count("*").alias("total"), *flag_aggs
    )


def compute_kpis(agency_counts: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the six KPIs per group from the output of ``aggregate_kpi_counts``."""
    return agency_counts.groupBy(*group_by).agg(
        sum_or_zero("total").alias("total_violations"),
        *(sum_or_zero(flag).alias(name) for name, flag in KPI_FLAGS.items()),
        F.coalesce(weighted_mode("sub_agency"), F.lit("N/A")).alias("top_agency"),
    )
