"""DuckDB reference queries for the exploratory plans."""

from stoplake.plans.loading_sql import TYPED_DELIVERY
from stoplake.plans.shared_sql import (
    MONTH_LIST,
    TIME_OF_DAY_LIST,
    WEEKDAY_LIST,
    counts,
    percent,
)

_STOPS_CTE = f"WITH stops AS ({TYPED_DELIVERY})"

_OUTCOMES = {
    "accidents": "accident",
    "fatalities": "fatal",
    "injuries": "personal_injury",
    "property_damage": "property_damage",
    "alcohol_related": "alcohol",
}
_MODE_COLUMNS = {
    "top_violation_type": "violation_type",
    "top_make": "make",
    "top_race": "race",
    "top_gender": "gender",
    "peak_hour": "stop_hour",
}
_MODES = ", ".join(
    f"(SELECT {column} FROM ({counts('stops', column, limit=1)})) AS {name}"
    for name, column in _MODE_COLUMNS.items()
)


def _flag_totals(*flags: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{flag}' AS indicator, count(*) AS total FROM stops WHERE {flag}"
        for flag in flags
    )


def _with_shares(counts_query: str) -> str:
    return f"{_STOPS_CTE} SELECT *, {percent('total', 'sum(total) OVER ()')} AS pct FROM ({counts_query})"


_SEVERITY = _flag_totals(*_OUTCOMES.values(), "belts", "hazmat")
_CONTRIBUTED = counts(
    "stops", "coalesce(contributed_to_accident::VARCHAR, 'nan') AS contributed", "true"
)
_WEEKDAYS = f"""
    SELECT name AS day_of_week, (SELECT count(*) FROM stops WHERE day_of_week = name) AS total
    FROM unnest({WEEKDAY_LIST}) AS days(name)"""
_MONTHS = f"""
    SELECT month, {MONTH_LIST}[month] AS month_name, total
    FROM ({counts("stops", "month", "month BETWEEN 1 AND 12")})"""

TOP_VIOLATION_TYPES = f"{_STOPS_CTE} {counts('stops', 'violation_type', limit=10)}"
TOP_DESCRIPTIONS = f"{_STOPS_CTE} {counts('stops', 'description', limit=15)}"
TOP_RACES = f"{_STOPS_CTE} {counts('stops', 'race', limit=10)}"
DAILY_TREND = f"{_STOPS_CTE} {counts('stops', 'date_of_stop')}"
TOP_VIOLATION_TYPE_SHARE = _with_shares(counts("stops", "violation_type", limit=6))
TOP_VEHICLE_TYPE_SHARE = _with_shares(counts("stops", "vehicle_type", limit=10))
CONTRIBUTED_SHARE = _with_shares(_CONTRIBUTED)
WEEKDAY_COUNTS = f"{_STOPS_CTE} {_WEEKDAYS}"
MONTH_COUNTS = f"{_STOPS_CTE} {_MONTHS}"
SEVERITY_INDICATORS = f"{_STOPS_CTE} {_SEVERITY}"
SUMMARY_MODES = f"{_STOPS_CTE} SELECT {_MODES}"

SUMMARY_RATES = f"""{_STOPS_CTE}
    SELECT *, {percent("total", "total_records")} AS pct
    FROM (SELECT *, (SELECT count(*) FROM stops) AS total_records FROM ({_flag_totals(*_OUTCOMES.values())}))"""

SUMMARY_STATISTICS = f"""{_STOPS_CTE}
    SELECT *, {", ".join(f"{percent(name, 'total_records')} AS {name}_pct" for name in _OUTCOMES)}, {_MODES}
    FROM (SELECT count(*) AS total_records,
                 {", ".join(f"count(*) FILTER (stops.{flag}) AS {name}" for name, flag in _OUTCOMES.items())}
          FROM stops)"""

HEADLINE_FIGURES = f"""{_STOPS_CTE}
    SELECT count(*) AS total_violations, count(*) FILTER (accident) AS accidents, count(*) FILTER (fatal) AS fatalities,
           count(*) FILTER (personal_injury) AS injuries, count(*) FILTER (alcohol) AS alcohol_related,
           coalesce((SELECT sub_agency FROM ({counts("stops", "sub_agency", limit=1)})), 'N/A') AS top_agency
    FROM stops"""

_CHARTS = {
    **{
        column: counts("stops", column, limit=10)
        for column in (
            "violation_type",
            "sub_agency",
            "race",
            "vehicle_type",
            "arrest_type",
        )
    },
    **{
        column: counts("stops", column, limit=15)
        for column in ("description", "location", "make")
    },
    **{column: counts("stops", column) for column in ("gender", "stop_hour")},
    "month": f"SELECT month_name, total FROM ({_MONTHS})",
    "time_of_day": counts(
        "stops", "time_of_day", f"list_contains({TIME_OF_DAY_LIST}, time_of_day)"
    ),
    "day_of_week": _WEEKDAYS,
    "contributed_to_accident": _CONTRIBUTED,
    "severity": _SEVERITY,
}
BAR_CHARTS = _STOPS_CTE + " UNION ALL ".join(
    f" SELECT '{name}' AS chart, label::VARCHAR AS label, total FROM ({query}) AS bars(label, total)"
    for name, query in _CHARTS.items()
)
