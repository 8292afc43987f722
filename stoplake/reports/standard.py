"""The 27 standard warehouse reports.

Each report counts rows, which represent charges rather than stops. Ranking ties are broken by the grouping key. A flag
total is null if all of the flag's values in the group are null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplake.functions.measures import (
    count_rows,
    is_set,
    percent,
    rounded_ratio,
    sum_flag,
)
from stoplake.operators.collation import normalize_labels, original_spelling_aggs
from stoplake.operators.counting import (
    count_by,
    sort_by_label_order,
    ranking_order,
    ranked_counts,
)
from stoplake.operators.frames import filter_not_null
from stoplake.reports.daily import (
    DAILY_INPUTS,
    aggregate_by_agency_day,
    get_latest_days,
    summarize_days,
)
from stoplake.schema import COORDINATE_TYPE, NOT_APPLICABLE, TIMES_OF_DAY, WEEKDAYS


def total_violations(stops: DataFrame) -> DataFrame:
    """Return the total row count."""
    return stops.agg(count_rows(stops).alias("total_violations"))


def severity_totals(stops: DataFrame) -> DataFrame:
    """Return the row count and the accident, fatality, injury, property damage, alcohol and hazmat totals."""
    return stops.agg(
        count_rows(stops).alias("total_violations"),
        sum_flag(stops, "accident").alias("total_accidents"),
        sum_flag(stops, "fatal").alias("total_fatalities"),
        sum_flag(stops, "personal_injury").alias("total_injuries"),
        sum_flag(stops, "property_damage").alias("total_property_damage"),
        sum_flag(stops, "alcohol").alias("alcohol_related"),
        sum_flag(stops, "hazmat").alias("hazmat_related"),
    )


def violation_type_share(stops: DataFrame) -> DataFrame:
    """Return each violation type's share of all rows. Null types form their own group."""
    return _share_of_all_rows(stops, "violation_type")


def top_sub_agencies(
    stops: DataFrame, n: int = 10, keep_nulls: bool = True
) -> DataFrame:
    """Return the top ``n`` sub-agencies by violation count."""
    return ranked_counts(
        stops, "sub_agency", n, total="total_violations", keep_nulls=keep_nulls
    )


def top_locations(stops: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` non-null locations by violation count."""
    return ranked_counts(stops, "location", n, total="incident_count")


def top_accident_locations(stops: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` locations by accident count. Null locations form their own group."""
    return ranked_counts(
        stops.filter(is_set("accident")),
        "location",
        n,
        total="accidents",
        keep_nulls=True,
    )


def count_by_hour(stops: DataFrame) -> DataFrame:
    """Count rows per hour of the day."""
    return count_by(stops, "stop_hour").orderBy("stop_hour")


def count_by_weekday(stops: DataFrame) -> DataFrame:
    """Count rows for each day of the week present in the data, Monday first."""
    return sort_by_label_order(count_by(stops, "day_of_week"), "day_of_week", WEEKDAYS)


def count_by_month(stops: DataFrame) -> DataFrame:
    """Count rows per month number across all years."""
    return count_by(stops, "month").orderBy("month")


def count_by_time_of_day(stops: DataFrame) -> DataFrame:
    """Count rows per time-of-day bucket, ordered from morning to night."""
    return sort_by_label_order(
        count_by(stops, "time_of_day"), "time_of_day", TIMES_OF_DAY
    )


def monthly_trend(stops: DataFrame) -> DataFrame:
    """Count rows by the stored year and month columns, in chronological order."""
    return count_by(stops, "year_of_stop", "month").orderBy("year_of_stop", "month")


def race_share(stops: DataFrame) -> DataFrame:
    """Return each non-null race's share of all rows. The denominator includes nulls, so shares may sum to under 100."""
    return filter_not_null(_share_of_all_rows(stops, "race"), "race")


def gender_share(stops: DataFrame) -> DataFrame:
    """Return each non-null gender's share of all rows."""
    return filter_not_null(_share_of_all_rows(stops, "gender"), "gender")


def race_by_violation_type(stops: DataFrame) -> DataFrame:
    """Count rows per race and violation type, sorted by race and then by descending count."""
    return count_by(stops, "race", "violation_type").orderBy(
        "race", *ranking_order("total", "violation_type")
    )


def accident_rate_by_gender(stops: DataFrame) -> DataFrame:
    """Return the accident percentage for men and women. The denominator includes rows with a null accident flag."""
    return (
        stops.filter(
            F.col("gender").isin(normalize_labels(stops, "gender", ["M", "F"]))
        )
        .groupBy("gender")
        .agg(
            sum_flag(stops, "accident").alias("accidents"),
            count_rows(stops).alias("total_stops"),
            *original_spelling_aggs(stops, "gender"),
        )
        .withColumn(
            "accident_rate_pct", percent(F.col("accidents"), F.col("total_stops"))
        )
    )


def top_makes(stops: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` vehicle makes by violation count."""
    return ranked_counts(stops, "make", n)


def vehicle_type_counts(stops: DataFrame) -> DataFrame:
    """Count rows per vehicle type, most frequent first."""
    return ranked_counts(stops, "vehicle_type")


def top_accident_makes(stops: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` vehicle makes by accident count."""
    return ranked_counts(
        stops.filter(is_set("accident")), "make", n, total="accident_count"
    )


def vehicle_year_counts(stops: DataFrame) -> DataFrame:
    """Count rows per vehicle year, oldest first."""
    return count_by(stops, "vehicle_year").orderBy("vehicle_year")


def severity_by_sub_agency(stops: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` sub-agencies by accident count, with fatality, injury and alcohol totals."""
    by_agency = filter_not_null(stops, "sub_agency").groupBy("sub_agency")
    totals = by_agency.agg(
        count_rows(stops).alias("total_stops"),
        sum_flag(stops, "accident").alias("accidents"),
        sum_flag(stops, "fatal").alias("fatalities"),
        sum_flag(stops, "personal_injury").alias("injuries"),
        sum_flag(stops, "alcohol").alias("alcohol_cases"),
        *original_spelling_aggs(stops, "sub_agency"),
    )
    return totals.orderBy(*ranking_order("accidents", "sub_agency")).limit(n)


def recent_fatal_incidents(stops: DataFrame, n: int = 50) -> DataFrame:
    """Return the latest ``n`` rows flagged as fatal, with location, driver, vehicle and charge. Null dates sort last."""
    detail_columns = (
        "location",
        "sub_agency",
        "race",
        "gender",
        "make",
        "model",
        "vehicle_year",
        "charge",
    )
    fatal_incidents = stops.filter(is_set("fatal")).select(
        "date_of_stop", *detail_columns
    )
    return fatal_incidents.orderBy(
        *ranking_order("date_of_stop", *detail_columns)
    ).limit(n)


def alcohol_by_hour(stops: DataFrame) -> DataFrame:
    """Count alcohol-related violations per hour of the day."""
    return count_by(
        stops.filter(is_set("alcohol")), "stop_hour", total="alcohol_violations"
    ).orderBy("stop_hour")


def search_conducted_counts(stops: DataFrame) -> DataFrame:
    """Count rows by whether a search was conducted. Nulls form their own group."""
    return count_by(stops, "search_conducted", keep_nulls=True)


def search_outcomes(stops: DataFrame) -> DataFrame:
    """Count rows per search outcome, most frequent first, excluding ``Not Applicable``."""
    is_not_applicable = F.col("search_outcome").isin(
        normalize_labels(stops, "search_outcome", [NOT_APPLICABLE])
    )
    return ranked_counts(stops.filter(~is_not_applicable), "search_outcome")


def top_arrest_types(stops: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent arrest types, which describe how a violation was detected."""
    return ranked_counts(stops, "arrest_type", n)


def high_risk_zones(stops: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` locations by geotagged accident count, with mean coordinates to six decimal places."""

    def mean_coordinate(column: str) -> Column:
        return rounded_ratio(
            F.sum(F.col(column).cast(COORDINATE_TYPE)), F.count("*"), decimals=6
        )

    geotagged_accidents = filter_not_null(
        stops.filter(is_set("accident")), "latitude", "longitude"
    )
    zones = geotagged_accidents.groupBy("location").agg(
        mean_coordinate("latitude").alias("avg_lat"),
        mean_coordinate("longitude").alias("avg_lon"),
        F.count("*").alias("total_incidents"),
        F.count("*").alias("accidents"),
        *original_spelling_aggs(stops, "location"),
    )
    return zones.orderBy(*ranking_order("accidents", "location")).limit(n)


def recent_daily_summary(stops: DataFrame, n: int = 30) -> DataFrame:
    """Return the daily summary for the latest ``n`` dates present in the data."""
    return get_latest_days(summarize_days(aggregate_by_agency_day(stops)), n)


def _share_of_all_rows(stops: DataFrame, key: str) -> DataFrame:
    """Count rows by ``key`` and add each group's percentage of all rows.

    The denominator uses a window over the small aggregated result; a subquery would rescan the input if nulls are
    filtered out downstream.
    """
    pct = percent(F.col("total"), F.sum("total").over(Window.partitionBy()))
    return (
        count_by(stops, key, keep_nulls=True)
        .withColumn("pct", pct)
        .orderBy(*ranking_order("total", key))
    )


# Reports that return a single count or one count per label, mapped to their input columns.
COUNT_REPORTS = {
    total_violations: (),
    top_sub_agencies: ("sub_agency",),
    top_locations: ("location",),
    top_accident_locations: ("location", "accident"),
    count_by_hour: ("stop_hour",),
    count_by_weekday: ("day_of_week",),
    count_by_month: ("month",),
    count_by_time_of_day: ("time_of_day",),
    top_makes: ("make",),
    vehicle_type_counts: ("vehicle_type",),
    top_accident_makes: ("make", "accident"),
    vehicle_year_counts: ("vehicle_year",),
    alcohol_by_hour: ("stop_hour", "alcohol"),
    search_conducted_counts: ("search_conducted",),
    search_outcomes: ("search_outcome",),
    top_arrest_types: ("arrest_type",),
}

# All reports that can be computed from counts pre-aggregated by their input columns.
AGGREGATE_REPORTS = {
    **COUNT_REPORTS,
    severity_totals: (
        "accident",
        "fatal",
        "personal_injury",
        "property_damage",
        "alcohol",
        "hazmat",
    ),
    violation_type_share: ("violation_type",),
    monthly_trend: ("year_of_stop", "month"),
    race_share: ("race",),
    gender_share: ("gender",),
    race_by_violation_type: ("race", "violation_type"),
    accident_rate_by_gender: ("gender", "accident"),
    severity_by_sub_agency: (
        "sub_agency",
        "accident",
        "fatal",
        "personal_injury",
        "alcohol",
    ),
    recent_daily_summary: DAILY_INPUTS,
}

REPORTS = (*AGGREGATE_REPORTS, recent_fatal_incidents, high_risk_zones)
