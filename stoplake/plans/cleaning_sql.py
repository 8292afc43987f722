"""Reference DuckDB SQL for the cleaning plans."""

from collections.abc import Mapping

from stoplake.cleaning.aliases import COLOR_ALIASES, MAKE_ALIASES
from stoplake.plans.shared_sql import number, null_if_missing, strip_whitespace
from stoplake.schema import FLAGS, REQUIRED_COLUMNS


def _upper(column: str) -> str:
    return f"upper({strip_whitespace(column)})"


def _title(column: str) -> str:
    tokens = rf"regexp_extract_all({strip_whitespace(column)}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|^$')"
    return f"list_aggregate(list_transform({tokens}, lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', '')"


def _between(column: str, low: int, high: int) -> str:
    return (
        f"CASE WHEN {number(column)} BETWEEN {low} AND {high} THEN {number(column)} END"
    )


def _recode(column: str, aliases: Mapping[str, str], extra_cases: str = "") -> str:
    cases = " ".join(
        f"WHEN '{alias}' THEN '{canonical}'" for alias, canonical in aliases.items()
    )
    return f"CASE {_upper(column)} {cases} {extra_cases} ELSE {_upper(column)} END"


_DATE = r"""CASE WHEN regexp_full_match(date_of_stop, '\d{1,2}/\d{1,2}/\d{4}')
                 THEN try_strptime(date_of_stop, '%m/%d/%Y')
    WHEN regexp_full_match(date_of_stop, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date_of_stop, '%Y-%m-%d') END::DATE"""
_TIME_TEXT = f"replace({strip_whitespace('time_of_stop')}, '.', ':')"
_TIME_PARTS = (
    f"list_transform(string_split({_TIME_TEXT}, ':'), lambda part: lpad(part, 2, '0'))"
)

_CLEANING_EXPRS = {
    "date_of_stop": f"CASE WHEN year({_DATE}) BETWEEN 1 AND 2026 THEN {_DATE} END",
    "time_of_stop": rf"""CASE WHEN regexp_full_match({_TIME_TEXT}, '\d\d?:\d\d?:\d\d?') AND {_TIME_PARTS}[1] <= '23'
        AND {_TIME_PARTS}[2] <= '59' AND {_TIME_PARTS}[3] <= '59' THEN array_to_string({_TIME_PARTS}, ':') END""",
    "latitude": _between("latitude", 24, 50),
    "longitude": _between("longitude", -125, -65),
    "vehicle_year": f"round({_between('vehicle_year', 1960, 2026)})::SMALLINT",
    "make": _recode("make", MAKE_ALIASES),
    "color": _recode(
        "color", COLOR_ALIASES, "WHEN 'N/A' THEN NULL WHEN 'UN' THEN NULL"
    ),
    "race": f"CASE WHEN {_upper('race')} NOT IN ('', 'NAN', 'UNKNOWN', 'U') THEN {_upper('race')} END",
    "gender": f"CASE {_upper('gender')} WHEN 'M' THEN 'M' WHEN 'F' THEN 'F' ELSE 'Unknown' END",
    **{
        name: f"""CASE WHEN lower({strip_whitespace(name)}) IN ('yes', 'y', 'true', '1') THEN true
                       WHEN lower({strip_whitespace(name)}) IN ('no', 'n', 'false', '0') THEN false END"""
        for name in FLAGS
    },
    **{
        name: f"CASE WHEN length({_upper(name)}) = 2 THEN {_upper(name)} END"
        for name in ("state", "driver_state", "dl_state")
    },
    **{name: _upper(name) for name in ("agency", "sub_agency", "model")},
    **{
        name: _title(name)
        for name in ("violation_type", "description", "location", "driver_city")
    },
    **{name: strip_whitespace(name) for name in ("charge", "article")},
    **{
        name: f"coalesce(nullif(nullif({strip_whitespace(name)}, ''), 'nan'), 'Not Applicable')"
        for name in ("search_disposition", "search_outcome", "search_type")
    },
}


def clean_sql(subquery: str) -> str:
    """Build SQL to clean a subquery that already has canonical column names and nulls for missing values."""
    replacements = ", ".join(
        f"{expr} AS {name}" for name, expr in _CLEANING_EXPRS.items()
    )
    return f"""
        SELECT *, hour(time_of_stop::TIME)::TINYINT AS stop_hour,
               CASE WHEN stop_hour < 5 OR stop_hour > 20 THEN 'Night' WHEN stop_hour < 12 THEN 'Morning'
                    WHEN stop_hour < 17 THEN 'Afternoon' WHEN stop_hour < 21 THEN 'Evening'
                    ELSE 'Unknown' END AS time_of_day,
               dayname(date_of_stop) AS day_of_week, month(date_of_stop)::TINYINT AS month,
               year(date_of_stop)::SMALLINT AS year_of_stop
        FROM (SELECT * EXCLUDE (geolocation) REPLACE ({replacements}) FROM {subquery})"""


def canonicalize_sql(table: str) -> str:
    """Build a subquery that gives an all-string table canonical column names and nulls out missing-value tokens."""
    return f"""(
        SELECT * RENAME (seqid AS seq_id, subagency AS sub_agency, vehicletype AS vehicle_type, year AS vehicle_year)
        FROM (SELECT {null_if_missing("COLUMNS(*)")} FROM {table}))"""


def _preview(columns: str) -> str:
    subquery = f"""(
        SELECT * RENAME (subagency AS sub_agency, year AS vehicle_year)
        FROM (SELECT seqid, date_of_stop AS raw_date, time_of_stop AS raw_time, make AS raw_make, color AS raw_color,
                     {null_if_missing("COLUMNS(* EXCLUDE (seqid))")} FROM raw_stops))"""
    return f"SELECT seqid, {columns} FROM ({clean_sql(subquery)})"


def _column_losses(header: str, name: str) -> str:
    is_rejected = f"{name} IS NOT NULL AND ({_CLEANING_EXPRS[name]}) IS NULL"
    return f"""
        SELECT '{header}' AS column_name, count(*) - count({name}) AS missing, count(*) FILTER ({is_rejected}) AS rejected,
               count({_CLEANING_EXPRS[name]}) AS kept,
               (SELECT {name} FROM cells WHERE {is_rejected} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_rejected
        FROM cells"""


CLEAN_STOPS = clean_sql(f"(SELECT DISTINCT * FROM {canonicalize_sql('raw_stops')})")

DISTINCT_RAW_ROWS = f"SELECT *, count(*) AS copies FROM (SELECT {null_if_missing('COLUMNS(*)')} FROM raw_stops) GROUP BY ALL"

NULL_PROFILE = f"""
    SELECT *, (row_number() OVER (ORDER BY null_count DESC, column_name))::INT AS position
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({CLEAN_STOPS}))
          ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    QUALIFY position <= 15"""

CLEANING_AUDIT = f"""
    WITH cleaned AS ({CLEAN_STOPS})
    SELECT (SELECT count(*) FROM raw_stops) AS rows_in, 43 AS cols_in,
           (SELECT count(*) FROM raw_stops) - count(*) AS duplicates_dropped, count(*) AS rows_out, 47 AS cols_out,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS repeats_left
    FROM cleaned"""

_VALIDATED_COLUMNS = (
    *REQUIRED_COLUMNS,
    "state",
    "driver_state",
    "dl_state",
    "race",
    "color",
)
CLEANING_LOSSES = (
    f"WITH cells AS {canonicalize_sql('raw_stops')} "
    + " UNION ALL ".join(
        [
            _column_losses("year", "vehicle_year"),
            *(_column_losses(name, name) for name in (*_VALIDATED_COLUMNS, *FLAGS)),
        ]
    )
)

DATES_AND_TIMES = _preview(
    "raw_date, raw_time, date_of_stop, time_of_stop, stop_hour, time_of_day, day_of_week, month, year_of_stop"
)
STANDARD_FLAGS = _preview(", ".join(FLAGS))
NUMERIC_FIELDS = _preview("latitude, longitude, vehicle_year")
PERSON_FIELDS = _preview("state, driver_state, dl_state, race, gender")
TEXT_FIELDS = _preview(
    "agency, sub_agency, model, violation_type, description, location, driver_city, charge, article, "
    "search_disposition, search_outcome, search_type"
)
FULL_MAKES = _preview("raw_make, make")
FULL_COLORS = _preview("raw_color, color")
DATES = _preview("date_of_stop")
CALENDAR_FEATURES = _preview("date_of_stop, day_of_week, month, year_of_stop")
TIMES = _preview("time_of_stop")
HOURS = _preview("time_of_stop, stop_hour")
TIMES_OF_DAY = _preview("time_of_stop, stop_hour, time_of_day")
COORDINATES = _preview("latitude, longitude")
PLACE_FIELDS = _preview("location, latitude, longitude")
VEHICLE_YEARS = _preview("vehicle_year")
SMALL_INTEGERS = _preview("vehicle_year, stop_hour, month, year_of_stop")
UPPER_CASE_FIELDS = _preview("agency, sub_agency, model")
TITLE_CASE_FIELDS = _preview("violation_type, description, location, driver_city")
STRIPPED_FIELDS = _preview("charge, article")
SEARCH_FIELDS = _preview("search_disposition, search_outcome, search_type")
STATE_CODES = _preview("state, driver_state, dl_state")
RACES = _preview("race")
GENDERS = _preview("gender")
