"""DuckDB reference queries for the export file plans. The queries assume well-formed CSV quoting."""

from stoplake.plans.cleaning_sql import clean_sql
from stoplake.plans.shared_sql import (
    WHITESPACE_PATTERN,
    null_if_missing,
    quoted,
    strip_whitespace,
)
from stoplake.schema import RAW_COLUMNS

_NORMALIZED_HEADER = f"regexp_replace(regexp_replace(lower({strip_whitespace('h')}), '({WHITESPACE_PATTERN}|/)+', '_', 'g'), '[^a-z0-9_]', '', 'g')"

_FILES_CTE = rf"""
    WITH texts AS (
        SELECT file_name, list_filter(
            list_transform(regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\n])+'),
                           lambda line: regexp_replace(line, '\r$', '')),
            lambda line: line != '') AS lines
        FROM raw_files),
    records AS (
        SELECT file_name, line_no, list_transform(
            regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
        FROM (SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts)),
    headers AS (
        SELECT file_name, fields AS headers,
               list_transform(list_transform(fields, lambda h: {_NORMALIZED_HEADER}), lambda n: CASE n
                   WHEN 'seqid' THEN 'seq_id' WHEN 'subagency' THEN 'sub_agency'
                   WHEN 'vehicletype' THEN 'vehicle_type' WHEN 'year' THEN 'vehicle_year' ELSE n END) AS names,
               CASE WHEN list_unique(names) < len(names) THEN 'name_collision'
                    WHEN NOT list_has_all(names, ['date_of_stop', 'time_of_stop', 'latitude', 'longitude'])
                    THEN 'missing_required' ELSE 'accepted' END AS file_status
        FROM records WHERE line_no = 1),
    usable AS (
        SELECT file_name, names, list_resize(list_transform(fields, lambda f: {null_if_missing("f")}), len(names)) AS cells
        FROM records JOIN headers USING (file_name)
        WHERE line_no > 1 AND file_status = 'accepted' AND len(fields) <= len(names))"""

_COLUMNS_BY_NAME = ", ".join(
    f"cells[list_position(names, '{name}')] AS {name}" for name in RAW_COLUMNS
)
_WITHOUT_DEFAULTS = ", ".join(
    f"CASE WHEN list_contains(names, '{name}') THEN {name} END AS {name}"
    for name in ("gender", "search_disposition", "search_outcome", "search_type")
)

HEADER_FIELDS = f"""{_FILES_CTE}
    SELECT file_name, position::INT AS position, header, column_name,
           column_name IN ({quoted(RAW_COLUMNS)}) AS known, file_status
    FROM (SELECT *, generate_subscripts(names, 1) AS position, unnest(headers) AS header, unnest(names) AS column_name
          FROM headers)"""

RAW_RECORDS = f"{_FILES_CTE} SELECT file_name, {_COLUMNS_BY_NAME} FROM usable"

CLEAN_FILE_RECORDS = f"""{_FILES_CTE}
    SELECT * EXCLUDE (names) REPLACE ({_WITHOUT_DEFAULTS})
    FROM ({clean_sql(f"(SELECT file_name, names, {_COLUMNS_BY_NAME} FROM (SELECT DISTINCT * FROM usable))")})"""
