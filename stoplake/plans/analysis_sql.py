"""Reference DuckDB SQL for the analysis plans that have exact results. Intended for small tables."""

from stoplake.plans.shared_sql import (
    HAS_VALID_COORDINATES,
    WHITESPACE_PATTERN,
    counts,
    flag_count,
)


def _lower_median(column: str) -> str:
    return f"list({column} ORDER BY {column})[(count(*) + 1) // 2]"


HEAT_MAP_CELLS = f"""
    WITH cells AS (
        SELECT zoom, floor(n * (longitude::DOUBLE + 180) / 360)::INT AS cell_x,
               floor(n * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2)::INT AS cell_y,
               count(*) AS total
        FROM (SELECT *, 32 * 2 ** zoom AS n FROM (SELECT *, unnest([10, 11, 12, 13]) AS zoom FROM violations))
        WHERE {HAS_VALID_COORDINATES} GROUP BY ALL)
    SELECT zoom, cell_x, cell_y, cell_x // 32 AS tile_x, cell_y // 32 AS tile_y, total,
           total / max(total) OVER (PARTITION BY zoom) AS intensity
    FROM cells"""

ACCIDENT_CLUSTERS = f"""
    WITH RECURSIVE dense AS (
        SELECT floor(latitude * 200)::INT AS lat_cell, floor(longitude * 200)::INT AS lon_cell, count(*) AS accidents
        FROM violations WHERE accident = 1 AND {HAS_VALID_COORDINATES} GROUP BY 1, 2 QUALIFY accidents > avg(accidents) OVER ()),
    reached(origin, lat_cell, lon_cell) AS (
        SELECT [lat_cell, lon_cell], lat_cell, lon_cell FROM dense
        UNION SELECT origin, d.lat_cell, d.lon_cell FROM reached r
              JOIN dense d ON abs(d.lat_cell - r.lat_cell) <= 1 AND abs(d.lon_cell - r.lon_cell) <= 1)
    SELECT lat_cell, lon_cell, accidents, cluster[1] AS cluster_lat_cell, cluster[2] AS cluster_lon_cell,
           count(*) OVER whole AS cluster_cells, (sum(accidents) OVER whole)::BIGINT AS cluster_accidents
    FROM dense JOIN (SELECT lat_cell, lon_cell, min(origin) AS cluster FROM reached GROUP BY ALL)
         USING (lat_cell, lon_cell)
    WINDOW whole AS (PARTITION BY cluster)"""

RISK_ZONE_SURROUNDINGS = f"""
    WITH points AS (SELECT * FROM violations WHERE {HAS_VALID_COORDINATES}),
    zones AS (
        SELECT location AS zone_name, {_lower_median("latitude")}::DOUBLE AS center_lat,
               {_lower_median("longitude")}::DOUBLE AS center_lon
        FROM points WHERE accident = 1 AND location IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 20)
    SELECT zone_name AS location, center_lat, center_lon, count(id) AS nearby_rows,
           {flag_count("accident")} AS nearby_accidents, count(DISTINCT points.location) AS nearby_locations
    FROM zones LEFT JOIN points ON 2 * 6371000 * asin(sqrt(sin(radians(latitude - center_lat) / 2) ** 2
         + cos(radians(latitude)) * cos(radians(center_lat)) * sin(radians(longitude - center_lon) / 2) ** 2)) <= 500
    GROUP BY zone_name, center_lat, center_lon"""

FILLED_COORDINATES = f"""
    SELECT id, location, typical.latitude, typical.longitude, coalesce(donors, 0) AS donors
    FROM (SELECT id, location FROM violations WHERE {HAS_VALID_COORDINATES} IS NOT TRUE)
    LEFT JOIN (SELECT location, {_lower_median("latitude")} AS latitude, {_lower_median("longitude")} AS longitude,
                      count(*) AS donors
               FROM violations WHERE {HAS_VALID_COORDINATES} GROUP BY 1) typical USING (location)"""

LOCATION_ACCIDENT_RISK = f"""
    SELECT * EXCLUDE (p, z), (row_number() OVER (PARTITION BY sub_agency ORDER BY risk DESC, location))::INT AS position
    FROM (SELECT *, accidents / total AS p, 1.96::DOUBLE AS z,
                 (p + z * z / (2 * total) - z * sqrt(p * (1 - p) / total + z * z / (4 * total * total)))
                 / (1 + z * z / total) AS risk
          FROM (SELECT sub_agency, location, count(*) AS total, {flag_count("accident")} AS accidents FROM violations
                WHERE sub_agency IS NOT NULL AND location IS NOT NULL GROUP BY ALL HAVING accidents > 0))
    QUALIFY position <= 20"""

JUNCTION_COUNTS = f"""
    WITH halves AS (
        SELECT location, accident, regexp_replace(upper(location), '{WHITESPACE_PATTERN}+', ' ', 'g') AS text,
               trim(regexp_extract(text, '^(.*?)([/@&]| AT )(.*)$', 1), ' ') AS one,
               trim(regexp_extract(text, '^(.*?)([/@&]| AT )(.*)$', 3), ' ') AS other
        FROM violations)
    SELECT least(one, other) AS road_a, greatest(one, other) AS road_b, count(*) AS total,
           {flag_count("accident")} AS accidents, count(DISTINCT location) AS spellings
    FROM halves WHERE one != '' AND other != '' GROUP BY ALL"""

PERSISTENT_HOTSPOTS = """
    WITH hot AS (
        SELECT location, date_trunc('month', date_of_stop)::DATE AS first_day,
               row_number() OVER (PARTITION BY first_day ORDER BY count(*) DESC, location) AS place
        FROM violations WHERE location IS NOT NULL AND date_of_stop IS NOT NULL GROUP BY 1, 2 QUALIFY place <= 15),
    starts AS (
        SELECT * FROM hot h WHERE NOT EXISTS (
            FROM hot p WHERE p.location = h.location AND p.first_day = h.first_day - INTERVAL 1 MONTH)),
    streaks AS (
        SELECT h.location, s.first_day, count(*) AS months, min(h.place) AS best
        FROM hot h ASOF JOIN starts s ON h.location = s.location AND h.first_day >= s.first_day GROUP BY ALL)
    SELECT location, sum(months)::INT AS hot_months, min(best)::INT AS best_rank, max(months)::INT AS longest_streak,
           first(first_day ORDER BY months DESC, first_day) AS streak_start
    FROM streaks GROUP BY location"""

DAILY_SPIKES = """
    WITH days AS (
        SELECT sub_agency, date_of_stop, count(*) AS n FROM violations
        WHERE sub_agency IS NOT NULL AND date_of_stop IS NOT NULL GROUP BY ALL),
    calendar AS (
        SELECT sub_agency, min(date_of_stop) + unnest(range(max(date_of_stop) - min(date_of_stop) + 1))::INT
               AS date_of_stop
        FROM days GROUP BY sub_agency),
    series AS (
        SELECT sub_agency, date_of_stop, coalesce(n, 0) AS total,
               CASE WHEN count(*) OVER recent = 7 THEN avg(total) OVER recent END AS avg_7d,
               CASE WHEN count(*) OVER earlier = 28 THEN sum(total) OVER earlier END AS s,
               sum(total * total) OVER earlier AS q
        FROM calendar LEFT JOIN days USING (sub_agency, date_of_stop)
        WINDOW recent AS (PARTITION BY sub_agency ORDER BY date_of_stop ROWS 6 PRECEDING),
               earlier AS (PARTITION BY sub_agency ORDER BY date_of_stop ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
    SELECT * EXCLUDE (s, q), s / 28 AS baseline,
           (28 * total - s) * abs(28 * total - s) > 9 * (28 * q - s * s) AS spike
    FROM series"""

YEAR_OVER_YEAR = """
    WITH months AS (
        SELECT sub_agency, violation_type, date_trunc('month', date_of_stop)::DATE AS month_start, count(*) AS total
        FROM violations WHERE date_of_stop IS NOT NULL GROUP BY ALL)
    SELECT m.*, coalesce(p.total, 0) AS prior_total, 100 * (m.total - p.total) / p.total AS change_pct,
           (sum(m.total) OVER (PARTITION BY m.sub_agency, m.violation_type, year(m.month_start)
                               ORDER BY m.month_start))::BIGINT AS year_to_date
    FROM months m LEFT JOIN months p ON p.sub_agency IS NOT DISTINCT FROM m.sub_agency
         AND p.violation_type IS NOT DISTINCT FROM m.violation_type
         AND p.month_start = m.month_start - INTERVAL 1 YEAR"""

PEAK_HOUR_WINDOWS = """
    SELECT location, start_hour, count(*) AS window_total,
           (sum(count(*)) OVER (PARTITION BY location) // 3)::BIGINT AS total, window_total / total AS share
    FROM (SELECT location, (stop_hour::INT + unnest([22, 23, 24])) % 24 AS start_hour FROM violations
          WHERE location IS NOT NULL AND stop_hour BETWEEN 0 AND 23)
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, start_hour) = 1"""

ENFORCEMENT_AROUND_FATALITIES = """
    SELECT location, f.date_of_stop, fatal_rows,
           count(*) FILTER (f.date_of_stop - v.date_of_stop BETWEEN 1 AND 30) AS rows_before,
           count(*) FILTER (v.date_of_stop - f.date_of_stop BETWEEN 1 AND 30) AS rows_after,
           count(*) FILTER (f.date_of_stop - v.date_of_stop BETWEEN 1 AND 30 AND accident = 1) AS accidents_before,
           count(*) FILTER (v.date_of_stop - f.date_of_stop BETWEEN 1 AND 30 AND accident = 1) AS accidents_after
    FROM (SELECT location, date_of_stop, count(*) AS fatal_rows FROM violations
          WHERE fatal = 1 AND date_of_stop IS NOT NULL GROUP BY ALL) f JOIN violations v USING (location)
    GROUP BY ALL"""

STOPS = """
    SELECT seq_id, min(id) AS first_id, first(date_of_stop ORDER BY id) AS date_of_stop,
           first(sub_agency ORDER BY id) AS sub_agency, first(location ORDER BY id) AS location, count(*) AS row_count,
           list_sort(list_distinct(list(charge))) AS charges,
           count(*) FILTER (violation_type = 'Citation') > 0 AS cited,
           bool_or(accident = 1) AS accident, bool_or(search_conducted = 1) AS searched
    FROM violations WHERE seq_id IS NOT NULL GROUP BY seq_id"""

SEARCH_RATES = """
    WITH stops AS (
        SELECT first(sub_agency ORDER BY id) AS sub_agency, first(race ORDER BY id) AS race,
               count(*) FILTER (search_conducted = 1) > 0 AS searched,
               count(*) FILTER (search_outcome ILIKE 'arrest') > 0 AS arrested
        FROM violations WHERE seq_id IS NOT NULL GROUP BY seq_id)
    SELECT sub_agency, race, count(*) AS stops, count(*) FILTER (searched) AS searches,
           count(*) FILTER (searched AND arrested) AS arrests, avg(searched::INT) AS search_rate,
           arrests / nullif(searches, 0) AS arrest_rate, search_rate / nullif(any_value(usual), 0) AS rate_ratio
    FROM (SELECT *, avg(searched::INT) OVER (PARTITION BY sub_agency) AS usual FROM stops) GROUP BY 1, 2"""

_STOP_CHARGES = "SELECT DISTINCT seq_id, charge FROM violations WHERE seq_id IS NOT NULL AND charge IS NOT NULL"

CO_CHARGED_PAIRS = f"""
    WITH items AS (SELECT *, count(*) OVER (PARTITION BY charge) AS stops FROM ({_STOP_CHARGES}))
    SELECT a.charge AS charge_a, b.charge AS charge_b, count(*) AS together, a.stops AS stops_a, b.stops AS stops_b,
           count(*) * (SELECT count(DISTINCT seq_id) FROM items) / (a.stops * b.stops) AS lift
    FROM items a JOIN items b ON a.seq_id = b.seq_id AND a.charge < b.charge
    GROUP BY a.charge, b.charge, a.stops, b.stops"""

FREQUENT_CHARGE_SETS = f"""
    WITH RECURSIVE items AS ({_STOP_CHARGES}),
    everything AS (SELECT count(DISTINCT seq_id) AS n FROM items),
    grown(seq_id, charges) AS (
        SELECT DISTINCT seq_id, []::VARCHAR[] FROM items
        UNION ALL
        SELECT g.seq_id, list_append(g.charges, charge) FROM grown g
        JOIN items i ON i.seq_id = g.seq_id AND (len(g.charges) = 0 OR charge > g.charges[-1])
        QUALIFY count(*) OVER (PARTITION BY g.charges, charge) >= (SELECT greatest(5, n / 2000) FROM everything))
    SELECT charges, len(charges)::INT AS set_size, count(*) AS stops, count(*) / (SELECT n FROM everything) AS support
    FROM grown WHERE len(charges) > 0 GROUP BY charges"""

TYPE_ASSOCIATION = " UNION ALL ".join(
    f"""(
    WITH used AS (SELECT {dimension} AS level, violation_type AS kind FROM violations WHERE level || kind IS NOT NULL),
    sizes AS (SELECT count(*) AS total, count(DISTINCT level) AS levels, count(DISTINCT kind) AS types FROM used),
    cells AS (
        SELECT coalesce(o, 0) AS observed, r * c / (SELECT total FROM sizes) AS expected
        FROM (SELECT level, count(*) AS r, unnest((SELECT list(DISTINCT kind) FROM used)) AS kind FROM used GROUP BY 1)
             JOIN (SELECT kind, count(*) AS c FROM used GROUP BY 1) USING (kind)
             LEFT JOIN (SELECT level, kind, count(*) AS o FROM used GROUP BY ALL) USING (level, kind))
    SELECT *, sqrt(chi_square / (total * (least(levels, types) - 1))) AS cramers_v
    FROM (SELECT '{dimension}' AS dimension, *, CASE WHEN least(levels, types) >= 2
                 THEN (SELECT sum((observed - expected) ** 2 / expected) FROM cells) END AS chi_square FROM sizes))"""
    for dimension in (
        "race",
        "gender",
        "vehicle_type",
        "make",
        "sub_agency",
        "time_of_day",
    )
)

_CUBE_COLUMNS = (
    "sub_agency",
    "violation_type",
    "gender",
    "race",
    "make",
    "time_of_day",
)
FILTER_CUBE = f"""
    SELECT concat_ws(',', {", ".join(f"CASE grouping({name}) WHEN 0 THEN '{name}' END" for name in _CUBE_COLUMNS)})
           AS grouped_by, {", ".join(_CUBE_COLUMNS)}, count(*) AS total, {flag_count("accident")} AS accidents,
           {flag_count("fatal")} AS fatalities, {flag_count("personal_injury")} AS injuries,
           {flag_count("alcohol")} AS alcohol_related
    FROM violations GROUP BY CUBE ({", ".join(_CUBE_COLUMNS)}) HAVING count(*) > 0"""

FOLDED_LABEL_COUNTS = """
    SELECT column_name, rtrim(lower(strip_accents(text)), ' ') AS folded, first(text ORDER BY n DESC, text) AS label,
           sum(n)::BIGINT AS total, count(*) AS spellings
    FROM (SELECT *, count(*) AS n
          FROM (UNPIVOT (SELECT vehicle_type, search_outcome, arrest_type FROM violations)
                ON COLUMNS(*) INTO NAME column_name VALUE text) GROUP BY ALL)
    GROUP BY 1, 2 HAVING NOT (column_name = 'search_outcome' AND folded = 'not applicable')"""

# DuckDB computes edit distance in bytes, so also encode each make with one ASCII character per code point.
_MAKES = f"""
    counted AS ({counts("violations", "make")}),
    makes AS (
        SELECT make, total, array_to_string(list_transform(
            regexp_extract_all(make, '(?s).'), lambda c: chr(list_position(alphabet, c))), '') AS letters
        FROM (SELECT *, list_sort(list_distinct(flatten(list(regexp_extract_all(make, '(?s).')) OVER ()))) AS alphabet
              FROM counted))"""

MAKE_ALIAS_CANDIDATES = f"""
    WITH {_MAKES}, common AS (SELECT * FROM makes ORDER BY total DESC, make LIMIT 30)
    SELECT m.make, m.total, c.make AS suggested, levenshtein(m.letters, c.letters)::INT AS distance
    FROM (FROM makes ANTI JOIN common USING (make)) m JOIN common c ON levenshtein(m.letters, c.letters) <= 2
    QUALIFY row_number() OVER (PARTITION BY m.make ORDER BY distance, c.total DESC, c.make) = 1"""

MAKE_SPELLING_GROUPS = f"""
    WITH RECURSIVE {_MAKES},
    links AS (
        SELECT a.make AS a, b.make AS b FROM makes a
        JOIN makes b ON least(length(a.make), length(b.make)) >= 4 AND levenshtein(a.letters, b.letters) = 1),
    reached(make, other) AS (SELECT make, make FROM makes UNION SELECT make, b FROM reached JOIN links ON a = other)
    SELECT m.make, m.total, first(o.make ORDER BY o.total DESC, o.make) AS group_make, count(*) AS group_size,
           sum(o.total)::BIGINT AS group_total
    FROM makes m JOIN reached r ON r.make = m.make JOIN makes o ON o.make = r.other GROUP BY 1, 2"""
