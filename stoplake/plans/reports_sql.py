"""DuckDB SQL equivalents of the standard report plans."""

from stoplake.plans.shared_sql import (
    TIME_OF_DAY_LIST,
    WEEKDAY_LIST,
    counts,
    flag_sum,
    normalize_text,
    percent,
    daily_summary_sql,
)


def _share(key: str, where: str | None = None) -> str:
    pct_expr = percent("total", "SELECT count(*) FROM violations")
    return f"SELECT *, {pct_expr} AS pct FROM ({counts('violations', key, where)}) ORDER BY total DESC, 1 NULLS LAST"


def _sorted_counts(key: str, order_by: str = "1", **options: str) -> str:
    return f"SELECT * FROM ({counts('violations', key, **options)}) ORDER BY {order_by}"


def _rounded_mean(column: str) -> str:
    scaled_sum = f"(sum({column}) * 10000000)::HUGEINT"
    return f"sign({scaled_sum}) * ((abs({scaled_sum}) + 5 * count(*)) // (10 * count(*))) / 1000000"


TOTAL_VIOLATIONS = "SELECT count(*) AS total_violations FROM violations"
TOP_SUB_AGENCIES = counts("violations", "sub_agency", "true", 10, "total_violations")
TOP_LOCATIONS = counts("violations", "location", limit=15, total="incident_count")
TOP_ACCIDENT_LOCATIONS = counts(
    "violations", "location", "accident = 1", 10, "accidents"
)
TOP_MAKES = counts("violations", "make", limit=15)
TOP_ACCIDENT_MAKES = counts(
    "violations", "make", "accident = 1 AND make IS NOT NULL", 10, "accident_count"
)
TOP_ARREST_TYPES = counts("violations", "arrest_type", limit=10)
VEHICLE_TYPE_COUNTS = counts("violations", "vehicle_type")
SEARCH_CONDUCTED_COUNTS = counts("violations", "search_conducted", "true")
SEARCH_OUTCOMES = counts(
    "violations", "search_outcome", "search_outcome != 'Not Applicable'"
)
COUNT_BY_HOUR = _sorted_counts("stop_hour")
COUNT_BY_MONTH = _sorted_counts("month")
COUNT_BY_WEEKDAY = _sorted_counts(
    "day_of_week", f"list_position({WEEKDAY_LIST}, day_of_week) NULLS FIRST, 1"
)
COUNT_BY_TIME_OF_DAY = _sorted_counts(
    "time_of_day", f"list_position({TIME_OF_DAY_LIST}, time_of_day) NULLS FIRST, 1"
)
VEHICLE_YEAR_COUNTS = _sorted_counts("vehicle_year")
ALCOHOL_BY_HOUR = _sorted_counts(
    "stop_hour",
    where="alcohol = 1 AND stop_hour IS NOT NULL",
    total="alcohol_violations",
)

VIOLATION_TYPE_SHARE = _share("violation_type", "true")
RACE_SHARE = _share("race")
GENDER_SHARE = _share("gender")
RACE_GENDER_SHARE = f"""
    SELECT 'race' AS dimension, race AS label, total, pct FROM ({RACE_SHARE})
    UNION ALL SELECT 'gender', * FROM ({GENDER_SHARE}) ORDER BY dimension, total DESC, label"""

SEVERITY_TOTALS = f"""
    SELECT count(*) AS total_violations, {flag_sum("accident")} AS total_accidents,
           {flag_sum("fatal")} AS total_fatalities, {flag_sum("personal_injury")} AS total_injuries,
           {flag_sum("property_damage")} AS total_property_damage, {flag_sum("alcohol")} AS alcohol_related,
           {flag_sum("hazmat")} AS hazmat_related
    FROM violations"""

MONTHLY_TREND = """
    SELECT *, count(*) AS total FROM (SELECT year_of_stop, month FROM violations)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL ORDER BY ALL"""

RACE_BY_VIOLATION_TYPE = """
    SELECT *, count(*) AS total FROM (SELECT race, violation_type FROM violations)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL ORDER BY 1, 3 DESC, 2"""

ACCIDENT_RATE_BY_GENDER = f"""
    SELECT gender, {flag_sum("accident")} AS accidents, count(*) AS total_stops,
           {percent("accidents", "total_stops")} AS accident_rate_pct
    FROM violations GROUP BY gender HAVING gender IN ('M', 'F')"""

SEVERITY_BY_SUB_AGENCY = f"""
    SELECT sub_agency, count(*) AS total_stops, {flag_sum("accident")} AS accidents, {flag_sum("fatal")} AS fatalities,
           {flag_sum("personal_injury")} AS injuries, {flag_sum("alcohol")} AS alcohol_cases
    FROM violations WHERE sub_agency IS NOT NULL GROUP BY 1 ORDER BY accidents DESC NULLS LAST, 1 LIMIT 15"""

RECENT_FATAL_INCIDENTS = """
    SELECT date_of_stop, location, sub_agency, race, gender, make, model, vehicle_year, charge
    FROM violations WHERE fatal = 1 ORDER BY 1 DESC NULLS LAST, 2, 3, 4, 5, 6, 7, 8, 9 LIMIT 50"""

HIGH_RISK_ZONES = f"""
    SELECT location, {_rounded_mean("latitude")} AS avg_lat, {_rounded_mean("longitude")} AS avg_lon,
           count(*) AS total_incidents, count(*) AS accidents
    FROM violations WHERE accident = 1 AND latitude + longitude IS NOT NULL
    GROUP BY 1 ORDER BY accidents DESC, 1 NULLS LAST LIMIT 20"""

DAILY_SUMMARY = f"{daily_summary_sql('violations')} ORDER BY 1 NULLS FIRST"
RECENT_DAILY_SUMMARY = (
    f"{daily_summary_sql('violations')} ORDER BY 1 DESC NULLS LAST LIMIT 30"
)

_LABELLED_COUNT_QUERIES = {
    "total_violations": f"SELECT NULL, * FROM ({TOTAL_VIOLATIONS})",
    "top_sub_agencies": TOP_SUB_AGENCIES,
    "top_locations": TOP_LOCATIONS,
    "top_accident_locations": TOP_ACCIDENT_LOCATIONS,
    "top_makes": TOP_MAKES,
    "top_accident_makes": TOP_ACCIDENT_MAKES,
    "top_arrest_types": TOP_ARREST_TYPES,
    "vehicle_type_counts": VEHICLE_TYPE_COUNTS,
    "search_conducted_counts": SEARCH_CONDUCTED_COUNTS,
    "search_outcomes": SEARCH_OUTCOMES,
    "count_by_hour": COUNT_BY_HOUR,
    "count_by_month": COUNT_BY_MONTH,
    "count_by_weekday": COUNT_BY_WEEKDAY,
    "count_by_time_of_day": COUNT_BY_TIME_OF_DAY,
    "vehicle_year_counts": VEHICLE_YEAR_COUNTS,
    "alcohol_by_hour": ALCOHOL_BY_HOUR,
}
COUNT_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, label::VARCHAR AS label, total FROM ({query}) AS counted(label, total)"
    for name, query in _LABELLED_COUNT_QUERIES.items()
)


def _collated_counts_sql(
    column: str, limit: int | None = None, where: str = "true", nulls: bool = False
) -> str:
    return f"""
        SELECT {normalize_text(f"{column}::VARCHAR")} AS folded, min({column}::VARCHAR) AS label, count(*) AS total
        FROM violations WHERE {where} AND ({nulls} OR {column} IS NOT NULL)
        GROUP BY 1 ORDER BY total DESC, folded NULLS LAST LIMIT {limit or "ALL"}"""


_COLLATED_COUNT_QUERIES = {
    "total_violations": "SELECT NULL::VARCHAR AS folded, NULL::VARCHAR AS label, count(*) AS total FROM violations",
    "top_sub_agencies": _collated_counts_sql("sub_agency", 10, nulls=True),
    "top_locations": _collated_counts_sql("location", 15),
    "top_accident_locations": _collated_counts_sql(
        "location", 10, "accident = 1", nulls=True
    ),
    "top_makes": _collated_counts_sql("make", 15),
    "top_accident_makes": _collated_counts_sql("make", 10, "accident = 1"),
    "top_arrest_types": _collated_counts_sql("arrest_type", 10),
    "vehicle_type_counts": _collated_counts_sql("vehicle_type"),
    "search_conducted_counts": _collated_counts_sql("search_conducted", nulls=True),
    "search_outcomes": _collated_counts_sql(
        "search_outcome", where="folded != 'not applicable'"
    ),
    "count_by_hour": _collated_counts_sql("stop_hour"),
    "count_by_month": _collated_counts_sql("month"),
    "count_by_weekday": _collated_counts_sql("day_of_week"),
    "count_by_time_of_day": _collated_counts_sql("time_of_day"),
    "vehicle_year_counts": _collated_counts_sql("vehicle_year"),
    "alcohol_by_hour": _collated_counts_sql("stop_hour", where="alcohol = 1"),
}
COLLATED_COUNT_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, * FROM ({query})"
    for name, query in _COLLATED_COUNT_QUERIES.items()
)
