"""Clean raw exports. Only exact duplicate rows are dropped; invalid values are set to null."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.cleaning import aliases
from stoplake.cleaning.cells import (
    Rule,
    apply_rules,
    normalize_column_names,
    nullify_missing_values,
)
from stoplake.functions import parsing, text, times
from stoplake.operators.duplicates import distinct_rows, with_duplicate_counts
from stoplake.schema import (
    FLAGS,
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    NOT_APPLICABLE,
    REQUIRED_COLUMNS,
    UNKNOWN,
)

UPPER_CASE_COLUMNS = ("agency", "sub_agency", "model")
TITLE_CASE_COLUMNS = ("violation_type", "description", "location", "driver_city")
STRIPPED_COLUMNS = ("charge", "article")
SEARCH_COLUMNS = ("search_disposition", "search_outcome", "search_type")
STATE_COLUMNS = ("state", "driver_state", "dl_state")

# First pass: trim whitespace and normalize case.
_NORMALIZATION_RULES: dict[str, Rule] = {
    **dict.fromkeys(
        ("time_of_stop", "latitude", "longitude", "vehicle_year"), text.strip
    ),
    **dict.fromkeys((*STRIPPED_COLUMNS, *SEARCH_COLUMNS), text.strip),
    **dict.fromkeys(
        (*UPPER_CASE_COLUMNS, *STATE_COLUMNS, "make", "color", "race", "gender"),
        text.upper,
    ),
    **dict.fromkeys(TITLE_CASE_COLUMNS, text.title),
}

# Placeholders that replace null strings when ``missing_as_text`` is enabled.
MISSING_PLACEHOLDERS = {
    **dict.fromkeys((*UPPER_CASE_COLUMNS, "make", "color"), "NAN"),
    **dict.fromkeys(TITLE_CASE_COLUMNS, "Nan"),
}


@dataclass(frozen=True)
class CleanConfig:
    """Configuration for the cleaning rules.

    Attributes:
        max_year: Latest valid year for stop dates and vehicles; later years are treated as typos. Raise for newer data.
        min_vehicle_year: Earliest valid vehicle year; earlier years are treated as typos.
        extra_date_formats: Spark date patterns to try after month/day/year and ISO.
        missing_as_text: Write ``NAN`` or ``Nan`` for missing names, for consistency with data that uses them.
    """

    max_year: int = 2026
    min_vehicle_year: int = 1960
    extra_date_formats: tuple[str, ...] = ()
    missing_as_text: bool = False


DEFAULT_CONFIG = CleanConfig()


def clean(raw_df: DataFrame, config: CleanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deduplicate, clean and cast a raw export of string columns.

    Deduplication is the only shuffle. It runs first, so rows that become identical only after cleaning are retained.
    Unknown columns pass through.
    """
    return clean_values(distinct_rows(normalize_raw_export(raw_df)), config)


def normalize_raw_export(raw_df: DataFrame) -> DataFrame:
    """Normalize column names and nulls for deduplication. Raises ``ValueError`` if required columns are missing."""
    renamed_df = normalize_column_names(raw_df)
    missing_columns = [
        name for name in REQUIRED_COLUMNS if name not in renamed_df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"The export lacks required columns: {', '.join(missing_columns)}."
        )
    return nullify_missing_values(renamed_df)


def deduplicate_with_counts(raw_df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null and deduplicate, recording each row's occurrence count in ``copies``."""
    return with_duplicate_counts(nullify_missing_values(raw_df))


def clean_values(df: DataFrame, config: CleanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Apply the value rules and add time features, skipping any that depend on a missing column.

    ``geolocation`` duplicates the coordinates and is dropped. This is a projection, so it also works on streams.
    """
    normalized_df = apply_rules(df.drop("geolocation"), _NORMALIZATION_RULES)
    if config.missing_as_text:
        normalized_df = normalized_df.fillna(
            {
                name: placeholder
                for name, placeholder in MISSING_PLACEHOLDERS.items()
                if name in normalized_df.columns
            }
        )
    return with_time_features(apply_rules(normalized_df, _build_value_rules(config)))


def with_time_features(stops: DataFrame) -> DataFrame:
    """Derive hour and time-of-day bucket from the cleaned time, and weekday, month and year from the cleaned date."""
    features = {}
    if "time_of_stop" in stops.columns:
        hour = times.extract_hour(stops["time_of_stop"])
        features |= {"stop_hour": hour, "time_of_day": times.time_of_day(hour)}
    if "date_of_stop" in stops.columns:
        date = stops["date_of_stop"]
        features |= {
            "day_of_week": times.weekday_name(date),
            "month": F.month(date).cast("tinyint"),
            "year_of_stop": F.year(date).try_cast("smallint"),
        }
    return stops.withColumns(features)


def clean_file_rows(df: DataFrame, config: CleanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean ``RawExports.rows()`` per source file, recording each record's occurrence count in ``copies``.

    Rows are deduplicated within each file, and columns missing from a file stay null instead of getting a default.
    ``date_too_late`` flags rows whose date is set to null only because it is after ``config.max_year``.
    """
    parsed_date = parsing.parse_date(F.col("date_of_stop"), config.extra_date_formats)
    deduplicated_df = with_duplicate_counts(df).withColumn(
        "date_too_late", F.year(parsed_date) > config.max_year
    )
    cleaned_df = clean_values(deduplicated_df, config)
    columns_with_defaults = (
        "gender",
        *SEARCH_COLUMNS,
        *(MISSING_PLACEHOLDERS if config.missing_as_text else ()),
    )
    null_if_absent = {
        name: F.when(~F.array_contains("absent_columns", name), cleaned_df[name])
        for name in columns_with_defaults
    }
    return cleaned_df.withColumns(null_if_absent).drop(
        "unknown_values", "absent_columns"
    )


def _build_value_rules(config: CleanConfig) -> dict[str, Rule]:
    """Build the second-pass rules that parse and validate each normalized column."""

    def parse_vehicle_year(col: Column) -> Column:
        return F.floor(
            parsing.parse_bounded_number(col, config.min_vehicle_year, config.max_year)
            + 0.5
        ).cast("smallint")

    def clean_search_result(col: Column) -> Column:
        return F.coalesce(
            text.null_if_in(col, aliases.BLANK_SEARCH_RESULTS), F.lit(NOT_APPLICABLE)
        )

    return {
        "date_of_stop": lambda col: parsing.parse_export_date(
            col, config.max_year, config.extra_date_formats
        ),
        "time_of_stop": parsing.clock_time,
        "latitude": lambda col: parsing.parse_bounded_number(col, *LATITUDE_RANGE),
        "longitude": lambda col: parsing.parse_bounded_number(col, *LONGITUDE_RANGE),
        "vehicle_year": parse_vehicle_year,
        "make": lambda col: text.replace_aliases(col, aliases.MAKE_ALIASES),
        "color": lambda col: text.replace_aliases(
            text.null_if_in(col, aliases.UNKNOWN_COLORS), aliases.COLOR_ALIASES
        ),
        "race": lambda col: text.null_if_in(col, aliases.UNKNOWN_RACES),
        "gender": lambda col: text.restrict_to_allowed(col, ("M", "F"), UNKNOWN),
        **dict.fromkeys(
            FLAGS,
            lambda col: parsing.parse_flag(
                col, aliases.TRUE_VALUES, aliases.FALSE_VALUES
            ),
        ),
        **dict.fromkeys(STATE_COLUMNS, lambda col: text.null_unless_length(col, 2)),
        **dict.fromkeys(SEARCH_COLUMNS, clean_search_result),
    }
