"""DuckDB SQL for the final output of the windowed streaming plans. The other streaming plans match batch plans."""

from stoplake.plans.shared_sql import flag_count

_TIMESTAMPED_VIOLATIONS = r"""(
    SELECT *, date_of_stop + TRY_CAST(time_of_stop AS TIME) AS moment FROM violations
    WHERE date_of_stop IS NOT NULL AND regexp_full_match(time_of_stop, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'))"""

ACTIVITY_WINDOWS = f"""
    SELECT sub_agency, window_start, count(*) AS total, {flag_count("accident")} AS accidents,
           {flag_count("alcohol")} AS alcohol_related
    FROM (SELECT *, date_trunc('hour', moment) - to_hours(unnest([0, 1, 2])) AS window_start FROM {_TIMESTAMPED_VIOLATIONS})
    GROUP BY ALL"""

PATROL_SESSIONS = f"""
    WITH marked AS (
        SELECT *, coalesce(moment >= lag(moment) OVER in_order + INTERVAL 30 MINUTE, true) AS opens FROM {_TIMESTAMPED_VIOLATIONS}
        WHERE location IS NOT NULL WINDOW in_order AS (PARTITION BY location ORDER BY moment, id))
    SELECT location, min(moment) AS first_at, max(moment) AS last_at, count(*) AS total, count(DISTINCT seq_id) AS stops
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY location ORDER BY moment, id) AS session_no FROM marked)
    GROUP BY location, session_no"""
