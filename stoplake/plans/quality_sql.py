"""DuckDB reference queries for the data quality checks."""

from stoplake.plans.loading_sql import TYPED_DELIVERY
from stoplake.plans.shared_sql import HAS_VALID_COORDINATES, percent
from stoplake.schema import FLAGS


def _drift(column: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, sum(abs(d / nullif(all_d, 0) - s / nullif(all_s, 0))) / 2 AS distance,
               {percent("coalesce(sum(d) FILTER (label IS NULL), 0)", "sum(d)")} AS delivered_null_pct,
               {percent("coalesce(sum(s) FILTER (label IS NULL), 0)", "sum(s)")} AS stored_null_pct,
               count(label) FILTER (s = 0) AS new_labels,
               first(label ORDER BY d DESC, label) FILTER (s = 0 AND label IS NOT NULL) AS top_new_label
        FROM (SELECT label, sum(came) AS d, sum(1 - came) AS s,
                     sum(sum(came)) OVER () AS all_d, sum(sum(1 - came)) OVER () AS all_s
              FROM (SELECT {column} AS label, 1 AS came FROM delivered UNION ALL SELECT {column}, 0 FROM violations)
              GROUP BY label)
        HAVING count(*) > 0"""


_DRIFT_COLUMNS = (
    "sub_agency",
    "violation_type",
    "arrest_type",
    "vehicle_type",
    "make",
    "race",
    "gender",
    "time_of_day",
)
DELIVERY_DRIFT = f"WITH delivered AS ({TYPED_DELIVERY}) {' UNION ALL '.join(map(_drift, _DRIFT_COLUMNS))}"

_FAILURE_CONDITIONS = {
    "wrong_stop_hour": "stop_hour != h",
    "wrong_time_of_day": """time_of_day != CASE WHEN any_hour < 5 OR any_hour > 20 THEN 'Night'
        WHEN any_hour < 12 THEN 'Morning' WHEN any_hour < 17 THEN 'Afternoon' WHEN any_hour < 21 THEN 'Evening' END""",
    "wrong_day_of_week": "day_of_week != dayname(date_of_stop)",
    "wrong_month": "month != month(date_of_stop)",
    "wrong_year_of_stop": "year_of_stop != year(date_of_stop)",
    "unreadable_time": "time_of_stop IS NOT NULL AND h IS NULL",
    "flag_not_0_or_1": " OR ".join(f"{flag} NOT IN (0, 1)" for flag in FLAGS),
    "one_coordinate_only": "latitude + longitude IS NULL AND coalesce(latitude, longitude) IS NOT NULL",
    "implausible_position": f"NOT {HAS_VALID_COORDINATES}",
    "vehicle_newer_than_stop": "vehicle_year > year(date_of_stop) + 1",
    "fatal_without_accident": "fatal = 1 AND accident != 1",
    "outcome_without_search": "search_outcome != 'Not Applicable' AND search_conducted != 1",
}
_WITH_HOUR = r"""
    SELECT *, CASE WHEN regexp_full_match(time_of_stop, '([01]\d|2[0-3])(:[0-5]\d){2}')
                   THEN time_of_stop[:2]::INT END AS h, coalesce(h, stop_hour) AS any_hour
    FROM violations"""
INTEGRITY_FINDINGS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS failing_rows, min(id) AS first_id FROM ({_WITH_HOUR}) WHERE {condition}"
    for name, condition in _FAILURE_CONDITIONS.items()
)

_CONFLICTS = ", ".join(
    f"CASE WHEN count(DISTINCT {name}) > 1 THEN '{name}' END"
    for name in (
        "date_of_stop",
        "time_of_stop",
        "sub_agency",
        "location",
        "race",
        "gender",
        "make",
    )
)
CONFLICTING_STOPS = f"""
    SELECT * FROM (
        SELECT seq_id, count(*) AS row_count, list_filter([{_CONFLICTS}], lambda name: name IS NOT NULL) AS conflicts
        FROM violations WHERE seq_id IS NOT NULL GROUP BY seq_id)
    WHERE len(conflicts) > 0"""

LOW_VOLUME_DAYS = """
    WITH days AS (
        SELECT date_of_stop AS day, count(*) AS n, count(*) * 5 >= median(count(*)) OVER () AS sound,
               coalesce(date_of_stop - lag(date_of_stop) OVER dated > 28, true) AS opens,
               coalesce(lead(date_of_stop) OVER dated - date_of_stop > 28, true) AS closes
        FROM violations WHERE date_of_stop IS NOT NULL GROUP BY 1 WINDOW dated AS (ORDER BY date_of_stop)),
    calendar AS (
        SELECT unnest(generate_series(
            (SELECT max(day) FROM days WHERE opens AND day <= (SELECT min(day) FROM days WHERE sound)),
            (SELECT min(day) FROM days WHERE closes AND day >= (SELECT max(day) FROM days WHERE sound)),
            INTERVAL 1 DAY))::DATE AS day),
    compared AS (
        SELECT c.day AS date_of_stop, coalesce(any_value(own.n), 0) AS total,
               list_sort((list(s.n ORDER BY s.day DESC) FILTER (s.day < c.day))[:4]) AS earlier,
               list_sort((list(s.n ORDER BY s.day) FILTER (s.day > c.day))[:4]) AS later
        FROM calendar c LEFT JOIN days own USING (day) JOIN days s ON s.sound AND dayname(s.day) = dayname(c.day)
        GROUP BY c.day)
    SELECT date_of_stop, total, least(earlier[(len(earlier) + 1) // 2], later[(len(later) + 1) // 2]) AS usual
    FROM compared WHERE usual >= 5 AND total * 5 < usual"""
