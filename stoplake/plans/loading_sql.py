"""DuckDB reference queries for the loading plans. Nondeterministic ids are omitted from the results."""

from stoplake.plans.cleaning_sql import CLEAN_STOPS, canonicalize_sql, clean_sql
from stoplake.plans.shared_sql import (
    flag_count,
    normalize_text,
    number,
    null_if_missing,
    strip_whitespace,
    daily_summary_sql,
)
from stoplake.schema import (
    DERIVED_TYPES,
    FLAGS,
    COLUMN_ALIASES,
    STOP_TYPES,
    TEXT_WIDTHS,
    WAREHOUSE_TYPES,
)

_CAST_EXPRS = {
    "date_of_stop": r"""CASE WHEN regexp_full_match(date_of_stop, '\d{4}-\d{2}-\d{2}') AND date_of_stop >= '0001'
                             THEN TRY_CAST(date_of_stop AS DATE) END""",
    **{
        axis: f"CASE WHEN isfinite({number(axis)}) THEN {number(axis)} END"
        for axis in ("latitude", "longitude")
    },
    **{
        name: f"""CASE WHEN lower({strip_whitespace(name)}) IN ('true', '1') THEN true
                       WHEN lower({strip_whitespace(name)}) IN ('false', '0') THEN false END"""
        for name in FLAGS
    },
    **{
        name: f"TRY_CAST(round({number(name)}) AS {STOP_TYPES[name]})"
        for name in ("vehicle_year", "stop_hour", "month", "year_of_stop")
    },
}
_ENCODING_EXPRS = {
    **_CAST_EXPRS,
    "time_of_stop": r"nullif(regexp_extract(time_of_stop, '\d{2}:\d{2}:\d{2}'), '')",
    **{
        axis: f"TRY_CAST(round({number(axis, 'DECIMAL(38,20)')}, 7) AS DECIMAL(10,7))"
        for axis in ("latitude", "longitude")
    },
    **{name: f"({_CAST_EXPRS[name]})::TINYINT" for name in FLAGS},
}
_SOURCE_COLUMN_NAMES = {name: alias for alias, name in COLUMN_ALIASES.items()}
_TEXT_COLUMNS = [
    name for name, data_type in STOP_TYPES.items() if data_type == "string"
]


def _delivery_sql(column_exprs: dict[str, str]) -> str:
    columns = ", ".join(
        f"{column_exprs.get(name, name)} AS {name}" for name in STOP_TYPES
    )
    return f"SELECT {columns} FROM {canonicalize_sql('handoff_stops')}"


TYPED_DELIVERY = _delivery_sql(_CAST_EXPRS)
ENCODED_DELIVERY = _delivery_sql(_ENCODING_EXPRS)
CONFORMED_DELIVERY = f"SELECT {', '.join(f'{_SOURCE_COLUMN_NAMES.get(name, name)} AS {name}' for name in STOP_TYPES)} FROM handoff_stops"
WAREHOUSE_ROWS = "SELECT * FROM violations"

HANDOFF_STOPS = f"SELECT * REPLACE ({', '.join(f'{null_if_missing(name)} AS {name}' for name in _TEXT_COLUMNS)}) FROM ({CLEAN_STOPS})"
DAILY_SUMMARY_OF_EXPORT = daily_summary_sql(f"({HANDOFF_STOPS})")

NUMBERED_DELIVERY = """
    SELECT (SELECT coalesce(max(id), 0) FROM violations) + row_number() OVER (
               ORDER BY date_of_stop NULLS LAST, time_of_stop NULLS LAST, seqid NULLS LAST, charge NULLS LAST) AS id,
           date_of_stop, time_of_stop, seqid, charge
    FROM handoff_stops"""

LOAD_COUNTS = """
    SELECT (SELECT count(*) FROM violations) AS rows_before, count(*) AS source_rows,
           (SELECT count(*) FROM violations) + count(*) AS target_rows, true AS ok
    FROM handoff_stops"""

OVERSIZE_VALUES = " UNION ALL ".join(
    f"""SELECT seqid, '{name}' AS column_name, value, length(value)::INT AS value_length, {max_length} AS max_length
        FROM (SELECT seqid, {null_if_missing(_SOURCE_COLUMN_NAMES.get(name, name))} AS value FROM handoff_stops)
        WHERE length(value) > {max_length}"""
    for name, max_length in TEXT_WIDTHS.items()
)

_EXCEEDS_MAX_LENGTH = " OR ".join(
    f"length({name}) > {max_length}" for name, max_length in TEXT_WIDTHS.items()
)
DATABASE_RECONCILIATION = f"""
    SELECT year_of_stop, count(*) AS source_rows, count(*) FILTER (refused) AS refused_rows,
           count(*) FILTER (NOT refused) AS target_rows, {flag_count("NOT refused AND accident")} AS target_accidents,
           true AS ok
    FROM (SELECT *, coalesce({_EXCEEDS_MAX_LENGTH}, false) AS refused FROM ({ENCODED_DELIVERY}))
    GROUP BY year_of_stop"""

DELIVERED_STOP_CHANGES = f"""
    WITH delivered AS (
        SELECT seq_id, count(*) AS n, list(DISTINCT (date_of_stop, charge, violation_type)) AS entries
        FROM ({TYPED_DELIVERY}) WHERE seq_id IS NOT NULL GROUP BY seq_id),
    held AS (
        SELECT seq_id, count(*) AS n, list(DISTINCT (date_of_stop, charge, violation_type)) AS entries
        FROM violations GROUP BY seq_id),
    compared AS (
        SELECT seq_id, d.n AS delivered_rows, coalesce(h.n, 0) AS stored_rows,
               len(list_distinct(list_concat(d.entries, h.entries))) AS together,
               together - coalesce(len(h.entries), 0) AS added, together - len(d.entries) AS removed
        FROM delivered d LEFT JOIN held h USING (seq_id))
    SELECT * EXCLUDE (together),
           CASE WHEN stored_rows = 0 THEN 'new' WHEN added = 0 AND removed = 0 THEN 'unchanged'
                ELSE 'changed' END AS status
    FROM compared"""

MERGED_ROWS = f"""
    WITH delivered AS (SELECT DISTINCT * FROM ({ENCODED_DELIVERY}) WHERE seq_id IS NOT NULL)
    SELECT * EXCLUDE (id), 'kept' AS origin FROM violations ANTI JOIN delivered USING (seq_id)
    UNION ALL
    SELECT *, CASE WHEN seq_id IN (SELECT seq_id FROM violations) THEN 'replaced' ELSE 'inserted' END FROM delivered"""

RELOADED_ROWS = f"""
    SELECT id, min(id) OVER same AS kept_id, count(*) OVER same AS copies FROM violations
    WINDOW same AS (PARTITION BY {", ".join(STOP_TYPES)}) QUALIFY id != kept_id"""

REFRESHED_DAILY_SUMMARY = f"""
    WITH delivered AS ({ENCODED_DELIVERY})
    SELECT *, EXISTS (FROM delivered d WHERE d.date_of_stop IS NOT DISTINCT FROM s.date_of_stop) AS touched
    FROM ({daily_summary_sql("(FROM violations UNION ALL BY NAME FROM delivered)")}) s"""

# JDBC's calendar omits the ten days skipped at the Gregorian cutover, so those dates are stored as 1582-10-15.
_JDBC_DATE = "if(date_of_stop BETWEEN '1582-10-05' AND '1582-10-14', DATE '1582-10-15', date_of_stop)"
DATABASE_DAILY_SUMMARY = daily_summary_sql(f"""(
    SELECT * REPLACE ({normalize_text("sub_agency")} AS sub_agency, {_JDBC_DATE} AS date_of_stop) FROM ({ENCODED_DELIVERY})
    WHERE NOT coalesce({_EXCEEDS_MAX_LENGTH}, false))""")

PUBLISHED_DAYS = f"""
    WITH delivered AS ({ENCODED_DELIVERY}),
    merged AS (
        SELECT DISTINCT * FROM delivered ANTI JOIN (SELECT seq_id FROM delivered WHERE {_EXCEEDS_MAX_LENGTH}) USING (seq_id)
        WHERE seq_id IS NOT NULL),
    afterwards AS (FROM violations ANTI JOIN merged USING (seq_id) UNION ALL BY NAME FROM merged),
    movements AS (
        SELECT date_of_stop, count(*) FILTER (stored) AS rows_before,
               count(*) FILTER (stored AND seq_id IN (SELECT seq_id FROM merged)) AS rows_removed,
               count(*) FILTER (NOT stored) AS rows_added
        FROM (SELECT date_of_stop, seq_id, true AS stored FROM violations
              UNION ALL SELECT date_of_stop, seq_id, false FROM merged)
        GROUP BY date_of_stop)
    SELECT m.*, s.* EXCLUDE (date_of_stop)
    FROM movements m LEFT JOIN ({daily_summary_sql("afterwards")}) s
        ON m.date_of_stop IS NOT DISTINCT FROM s.date_of_stop"""

_NULL_PLACEHOLDERS = {
    **dict.fromkeys(("agency", "sub_agency", "make", "model", "color"), "NAN"),
    **dict.fromkeys(
        ("violation_type", "description", "location", "driver_city"), "Nan"
    ),
}
_STORED_CELLS = ", ".join(
    null_if_missing(f"nullif({name}::VARCHAR, '{_NULL_PLACEHOLDERS.get(name, '')}')")
    + f" AS {name}"
    for name in STOP_TYPES
    if name not in DERIVED_TYPES
)
RECLEANED_VALUES = f"""
    SELECT * FROM (
        SELECT id, unnest({list(STOP_TYPES)}) AS column_name,
               unnest([{", ".join(f"o.{name}::VARCHAR" for name in STOP_TYPES)}]) AS old_value,
               unnest([{", ".join(f"n.{name}::{WAREHOUSE_TYPES[name]}::VARCHAR" for name in STOP_TYPES)}]) AS new_value
        FROM violations o
        JOIN ({clean_sql(f"(SELECT id, NULL AS geolocation, {_STORED_CELLS} FROM violations)")}) n USING (id))
    WHERE old_value IS DISTINCT FROM new_value"""

MONTH_EXTENTS = """
    SELECT date_trunc('month', date_of_stop)::DATE AS month_start, count(*) AS row_count,
           min(date_of_stop) AS first_date, max(date_of_stop) AS last_date, min(id) AS min_id, max(id) AS max_id
    FROM violations GROUP BY 1"""
