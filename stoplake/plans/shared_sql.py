"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable

from stoplake.schema import MISSING_TOKENS

HAS_VALID_COORDINATES = (
    "(latitude BETWEEN 24 AND 50 AND longitude BETWEEN -125 AND -65)"
)
WEEKDAY_LIST = (
    "['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']"
)
MONTH_LIST = "['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']"
TIME_OF_DAY_LIST = "['Morning', 'Afternoon', 'Evening', 'Night', 'Unknown']"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def quoted(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def null_if_missing(expr: str) -> str:
    """Build SQL that replaces CSV missing-value tokens with null."""
    return f"CASE WHEN {expr} NOT IN ({quoted(MISSING_TOKENS)}) THEN {expr} END"


def strip_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(expr: str) -> str:
    """Build SQL that lowercases a string and strips accents and trailing spaces."""
    return f"rtrim(lower(strip_accents({expr})), ' ')"


def number(expr: str, data_type: str = "DOUBLE") -> str:
    """Build SQL that parses a string as a decimal number, returning null for invalid input."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({strip_whitespace(expr)}, '{pattern}') THEN TRY_CAST({strip_whitespace(expr)} AS {data_type}) END"


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage, rounded half up to two decimal places using integer arithmetic."""
    return f"(({numerator}) * 20000 + ({denominator})) // nullif(2 * ({denominator}), 0) / 100"


def flag_sum(flag: str) -> str:
    """Build SQL that counts rows with the flag set, returning null if the flag has no non-null values."""
    return f"sum(({flag} = 1)::INT)::BIGINT"


def flag_count(flag: str) -> str:
    """Build SQL that counts rows with the flag set, returning 0 if there are none."""
    return f"count(*) FILTER ({flag} = 1)"


def daily_summary_sql(rows: str) -> str:
    """Build the daily summary query for a table or subquery."""
    return f"""
        SELECT date_of_stop, count(*) AS total_violations, {flag_sum("accident")} AS total_accidents,
               {flag_sum("fatal")} AS total_fatalities, {flag_sum("personal_injury")} AS total_injuries,
               {flag_sum("alcohol")} AS alcohol_related, count(DISTINCT sub_agency) AS agencies_active
        FROM {rows} GROUP BY date_of_stop"""


def counts(
    rows: str,
    key: str,
    where: str | None = None,
    limit: int | None = None,
    total: str = "total",
) -> str:
    """Build a query counting rows by ``key``, most frequent first. Without ``where``, null keys are excluded."""
    return f"""
        SELECT {key}, count(*) AS {total} FROM {rows} WHERE {where or f"{key} IS NOT NULL"}
        GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT {limit or "ALL"}"""
