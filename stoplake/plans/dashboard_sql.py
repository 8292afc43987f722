"""Reference DuckDB SQL for the dashboard plans."""

from stoplake.dashboard.filters import DEFAULT_DISPLAY_COLUMNS, FILTER_LIST_FIELDS
from stoplake.plans.shared_sql import (
    MONTH_LIST,
    HAS_VALID_COORDINATES,
    TIME_OF_DAY_LIST,
    WEEKDAY_LIST,
    flag_count,
    percent,
    quoted,
)
from stoplake.schema import WAREHOUSE_TYPES

_FILTER_PREDICATES = [
    "(start_date IS NULL OR end_date IS NULL OR date_of_stop BETWEEN start_date AND end_date)",
    *(
        f"(coalesce(len({field}), 0) = 0 OR list_contains({field}, {column}))"
        for column, field in FILTER_LIST_FIELDS.items()
    ),
]


def _filtered_rows(predicates: list[str]) -> str:
    return f"(SELECT filter_id, v.* FROM filter_states JOIN violations v ON {' AND '.join(predicates)})"


_MATCHED_CTE = f"WITH matched AS {_filtered_rows(_FILTER_PREDICATES)}"


def _ranking(
    panel: str,
    column: str,
    limit: int | None,
    where: str = "true",
    rows: str = "matched",
) -> str:
    return f"""
        SELECT filter_id, '{panel}' AS panel, {column} AS label,
               (row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, {column}))::INT AS position,
               count(*) AS total, {flag_count("accident")} AS accidents
        FROM {rows} WHERE {column} IS NOT NULL AND {where} GROUP BY filter_id, {column}
        QUALIFY position <= {limit or "position"}"""


def _tab(*panels: tuple[str, str]) -> str:
    return _MATCHED_CTE + " UNION ALL ".join(
        f" SELECT * EXCLUDE (accidents), {pct_expr} AS pct FROM ({ranking_sql})"
        for ranking_sql, pct_expr in panels
    )


def _series(panel: str, label_expr: str, sort_expr: str) -> str:
    return f"""
        SELECT filter_id, '{panel}' AS panel, label,
               (row_number() OVER (PARTITION BY filter_id ORDER BY place))::INT AS position, count(*) AS total
        FROM (SELECT filter_id, ({label_expr})::VARCHAR AS label, {sort_expr} AS place FROM matched)
        WHERE place IS NOT NULL GROUP BY filter_id, label, place"""


_NO_SHARE = "NULL::DOUBLE"
_PANEL_SHARE = percent("total", "sum(total) OVER (PARTITION BY filter_id)")

MATCHING_ROWS = f"{_MATCHED_CTE} SELECT filter_id, id, date_of_stop FROM matched"
ROWS_IN_DATE_RANGE = (
    f"SELECT filter_id, id, date_of_stop FROM {_filtered_rows(_FILTER_PREDICATES[:1])}"
)
ROWS_IN_VALUE_LISTS = f"SELECT filter_id, id, {', '.join(FILTER_LIST_FIELDS)} FROM {_filtered_rows(_FILTER_PREDICATES[1:])}"
DATE_BOUNDS = "SELECT min(date_of_stop) AS min_date, max(date_of_stop) AS max_date FROM violations"
GEOTAGGED_ROWS = (
    f"SELECT seq_id, latitude, longitude FROM violations WHERE {HAS_VALID_COORDINATES}"
)
ELIGIBLE_POINTS = f"{_MATCHED_CTE} SELECT * FROM matched WHERE {HAS_VALID_COORDINATES}"
DEFAULT_COLUMNS = f"SELECT {', '.join(DEFAULT_DISPLAY_COLUMNS)} FROM violations"

FIRST_PAGE = f"""
    SELECT id, {", ".join(DEFAULT_DISPLAY_COLUMNS)}, 1::BIGINT AS page, (count(*) OVER () + 49) // 50 AS total_pages,
           count(*) OVER () AS total_rows, row_number() OVER (ORDER BY id) AS row_no
    FROM violations QUALIFY row_no <= 50 ORDER BY id"""

SUMMARY_METRICS = f"""{_MATCHED_CTE}
    SELECT filter_id, count(id) AS total_violations, {flag_count("accident")} AS accidents,
           {flag_count("fatal")} AS fatalities, {flag_count("personal_injury")} AS injuries,
           {flag_count("alcohol")} AS alcohol_related, coalesce(any_value(label), 'N/A') AS top_agency
    FROM filter_states LEFT JOIN matched USING (filter_id)
         LEFT JOIN ({_ranking("agency", "sub_agency", 1)}) USING (filter_id)
    GROUP BY filter_id"""

MAKE_OPTIONS = f"""
    SELECT filter_id, position, label AS make, total FROM ({_ranking("make", "make", 30, rows=_filtered_rows(_FILTER_PREDICATES[:5]))})"""

_LISTED_OPTIONS = " UNION ALL ".join(
    f"""SELECT filter_id, '{facet}', (row_number() OVER (PARTITION BY filter_id ORDER BY {facet}))::INT, {facet}
        FROM {_filtered_rows(_FILTER_PREDICATES[:num_predicates])} WHERE {facet} IS NOT NULL GROUP BY filter_id, {facet}"""
    for num_predicates, facet in enumerate(
        ("sub_agency", "violation_type", "gender", "race"), start=1
    )
)
FACET_OPTIONS = f"""
    SELECT filter_id, 'make' AS facet, position, make AS value FROM ({MAKE_OPTIONS})
    UNION ALL {_LISTED_OPTIONS}
    UNION ALL SELECT filter_id, 'date', unnest([1, 2]), unnest([min_date, max_date])::VARCHAR
              FROM filter_states JOIN ({DATE_BOUNDS}) ON min_date IS NOT NULL
    UNION ALL SELECT filter_id, 'time_of_day', unnest([1, 2, 3, 4]), unnest({TIME_OF_DAY_LIST}[:4])
              FROM filter_states"""

OVERVIEW_TAB = _tab(
    (_ranking("types", "violation_type", 10), _NO_SHARE),
    (_ranking("type_share", "violation_type", 6), _PANEL_SHARE),
    (_ranking("descriptions", "description", 15), _NO_SHARE),
)

DEMOGRAPHICS_TAB = _tab(
    (_ranking("race", "race", 10), _NO_SHARE),
    (_ranking("gender", "gender", None), _PANEL_SHARE),
    (
        _ranking("accident_rate", "gender", None, "gender IN ('M', 'F')"),
        percent("accidents", "total"),
    ),
)

VEHICLES_TAB = _tab(
    (_ranking("makes", "make", 15), _NO_SHARE),
    (_ranking("vehicle_types", "vehicle_type", 10), _PANEL_SHARE),
    (_ranking("accident_makes", "make", 10, "accident = 1"), _NO_SHARE),
)

TEMPORAL_TAB = f"""{_MATCHED_CTE}
    {_series("hour", "stop_hour", "stop_hour")}
    UNION ALL {_series("time_of_day", "time_of_day", f"list_position({TIME_OF_DAY_LIST}, time_of_day)")}
    UNION ALL {_series("month", f"{MONTH_LIST}[month]", "CASE WHEN month BETWEEN 1 AND 12 THEN month END")}
    UNION ALL {_series("date", "date_of_stop", "date_of_stop")}
    UNION ALL
    SELECT filter_id, 'weekday', day_of_week, list_position({WEEKDAY_LIST}, day_of_week), count(id)
    FROM (SELECT filter_id, unnest({WEEKDAY_LIST}) AS day_of_week FROM filter_states)
         LEFT JOIN matched USING (filter_id, day_of_week)
    GROUP BY filter_id, day_of_week"""

RACE_BY_TYPE_CELLS = f"""{_MATCHED_CTE},
    kept AS (
        SELECT filter_id, race, violation_type, id FROM matched m
        WHERE race IN (SELECT label FROM ({_ranking("race", "race", 7)}) r WHERE r.filter_id = m.filter_id)
          AND violation_type IN (SELECT label FROM ({_ranking("type", "violation_type", 6)}) t
                                 WHERE t.filter_id = m.filter_id))
    SELECT filter_id, race, violation_type, count(id) AS total
    FROM (SELECT DISTINCT filter_id, race FROM kept)
         JOIN (SELECT DISTINCT filter_id, violation_type FROM kept) USING (filter_id)
         LEFT JOIN kept USING (filter_id, race, violation_type)
    GROUP BY ALL"""

VEHICLE_YEAR_BINS = f"""{_MATCHED_CTE},
    bins AS (
        SELECT filter_id, unnest(range(40))::INT AS bin,
               min(vehicle_year) - if(min(vehicle_year) = max(vehicle_year), 0.5, 0) AS a,
               max(vehicle_year) + if(min(vehicle_year) = max(vehicle_year), 0.5, 0) AS b
        FROM matched WHERE vehicle_year IS NOT NULL GROUP BY filter_id)
    SELECT bins.filter_id, bin, a + bin * (b - a) / 40 AS lo, a + (bin + 1) * (b - a) / 40 AS hi, count(id) AS total
    FROM bins LEFT JOIN matched m ON m.filter_id = bins.filter_id AND 40 * (vehicle_year - a) >= bin * (b - a)
         AND (bin = 39 OR 40 * (vehicle_year - a) < (bin + 1) * (b - a))
    GROUP BY bins.filter_id, bin, a, b"""

_INDICATORS = {
    "Accident": "accident",
    "Personal Injury": "personal_injury",
    "Property Damage": "property_damage",
    "Fatal": "fatal",
    "Alcohol": "alcohol",
    "Seatbelt": "belts",
    "HAZMAT": "hazmat",
}
SEVERITY_TAB = f"""{_MATCHED_CTE}
    (SELECT filter_id, 'sub_agencies' AS panel, sub_agency AS label, count(*) AS total, {_NO_SHARE} AS pct,
            {flag_count("accident")} AS accidents, {flag_count("fatal")} AS fatalities,
            {flag_count("personal_injury")} AS injuries
     FROM matched WHERE sub_agency IS NOT NULL GROUP BY filter_id, sub_agency
     QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY accidents DESC, sub_agency) <= 15)
    UNION ALL BY NAME
    SELECT filter_id, 'indicators' AS panel, unnest([{quoted(_INDICATORS)}]) AS label,
           unnest([{", ".join(map(flag_count, _INDICATORS.values()))}]) AS total
    FROM filter_states LEFT JOIN matched USING (filter_id) GROUP BY filter_id
    UNION ALL BY NAME
    SELECT *, {_PANEL_SHARE} AS pct
    FROM (SELECT filter_id, 'contributed' AS panel, count(*) AS total,
                 CASE contributed_to_accident WHEN 1 THEN 'true' WHEN 0 THEN 'false' ELSE 'nan' END AS label
          FROM matched GROUP BY ALL)
    UNION ALL BY NAME
    SELECT filter_id, 'alcohol_by_hour' AS panel, stop_hour::VARCHAR AS label, count(*) AS total
    FROM matched WHERE alcohol = 1 AND stop_hour IS NOT NULL GROUP BY ALL"""

DENSITY_GRID = f"""
    SELECT filter_id, floor(latitude * 100)::INT AS lat_cell, floor(longitude * 100)::INT AS lon_cell, count(*) AS total
    FROM ({ELIGIBLE_POINTS}) GROUP BY ALL"""

_ALL_COLUMNS = f"[{quoted(WAREHOUSE_TYPES)}]"
_ALL_COLUMNS_AS_TEXT = f"[{', '.join(f'{name}::VARCHAR' for name in WAREHOUSE_TYPES)}]"
_SHOWN_COLUMNS = f"""list_filter(coalesce(shown_columns, []),
    lambda name, i: list_contains({_ALL_COLUMNS}, name) AND list_position(shown_columns, name) = i)"""

EXPLORER_PAGES = f"""{_MATCHED_CTE},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY id) AS row_no,
               count(*) OVER (PARTITION BY filter_id) AS total_rows FROM matched),
    paged AS (
        SELECT *, if(page_size < 1, 50, page_size)::BIGINT AS size, (total_rows + size - 1) // size AS total_pages,
               greatest(1, least(page_number, total_pages)) AS page
        FROM numbered JOIN filter_states USING (filter_id))
    SELECT filter_id, row_no, id, page, total_pages, total_rows,
           list_transform({_SHOWN_COLUMNS}, lambda name: {_ALL_COLUMNS_AS_TEXT}[list_position({_ALL_COLUMNS}, name)]) AS cells
    FROM paged WHERE (row_no - 1) // size + 1 = page"""

EXPORTED_COLUMNS = f"""{_MATCHED_CTE},
    exported AS (
        SELECT filter_id, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
        FROM (SELECT filter_id, {_SHOWN_COLUMNS} AS shown, if(len(shown) = 0, {_ALL_COLUMNS}, shown) AS names
              FROM filter_states)),
    cells AS (SELECT filter_id, id, unnest({_ALL_COLUMNS}) AS column_name, unnest({_ALL_COLUMNS_AS_TEXT}) AS cell FROM matched)
    SELECT filter_id, column_name, position, count(id) AS row_count, count(*) FILTER (cell != '') AS filled,
           CASE WHEN column_name IN ({quoted(name for name, dtype in WAREHOUSE_TYPES.items() if dtype == "string")})
                THEN coalesce(sum(length(cell)), 0)::BIGINT END AS characters
    FROM exported LEFT JOIN cells USING (filter_id, column_name) GROUP BY filter_id, column_name, position"""
