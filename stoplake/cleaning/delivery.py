"""Cast cleaned data delivered as strings to the cleaned or warehouse schema."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame

from stoplake.cleaning.cells import (
    Rule,
    apply_rules,
    normalize_column_name,
    normalize_column_names,
)
from stoplake.functions import parsing, text
from stoplake.operators.frames import add_missing_columns
from stoplake.schema import COORDINATE_TYPE, FLAGS, STOP_TYPES, WAREHOUSE_TYPES

_COORDINATE_COLUMNS = ("latitude", "longitude")
_INTEGER_TYPES = {
    name: dtype
    for name, dtype in STOP_TYPES.items()
    if dtype in ("tinyint", "smallint")
}


def _parse_flag(cell: Column) -> Column:
    return parsing.parse_flag(cell, yes=("true", "1"), no=("false", "0"))


# Only string columns need a rule for missing-value tokens; for other types they fail to parse and become null.
_TYPE_RULES: dict[str, Rule] = {
    **{
        name: text.null_if_missing
        for name, dtype in STOP_TYPES.items()
        if dtype == "string"
    },
    **{
        name: partial(parsing.whole_number, integer_type=dtype)
        for name, dtype in _INTEGER_TYPES.items()
    },
    **dict.fromkeys(_COORDINATE_COLUMNS, parsing.finite_number),
    **dict.fromkeys(FLAGS, _parse_flag),
    "date_of_stop": parsing.iso_date,
}

_WAREHOUSE_RULES: dict[str, Rule] = {
    **_TYPE_RULES,
    **dict.fromkeys(
        _COORDINATE_COLUMNS, partial(parsing.exact_number, decimal_type=COORDINATE_TYPE)
    ),
    **dict.fromkeys(FLAGS, lambda cell: _parse_flag(cell).cast("tinyint")),
    "time_of_stop": parsing.embedded_time,
}


def conform_to_schema(df: DataFrame) -> DataFrame:
    """Normalize column names and aliases, drop unknown columns and select the rest in schema order."""
    normalized_df = normalize_column_names(
        df.drop(
            *(
                name
                for name in df.columns
                if normalize_column_name(name) not in STOP_TYPES
            )
        )
    )
    return normalized_df.select(
        *(name for name in STOP_TYPES if name in normalized_df.columns)
    )


def cast_to_cleaned_types(df: DataFrame) -> DataFrame:
    """Cast a delivery to the cleaned schema's types. Unparseable values become null; missing columns are not added."""
    return _convert_columns(df, _TYPE_RULES)


def encode_for_warehouse(df: DataFrame) -> DataFrame:
    """Convert a delivery to the warehouse schema, without IDs. Missing columns are added as null.

    Coordinates are parsed directly from string to decimal so floating-point error cannot affect how ties are rounded.
    """
    return add_missing_columns(
        _convert_columns(df, _WAREHOUSE_RULES), WAREHOUSE_TYPES
    ).select(*STOP_TYPES)


def _convert_columns(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    conformed_df = conform_to_schema(df)
    if not conformed_df.columns:
        raise ValueError(
            f"The delivery has none of the stop columns; found {df.columns}."
        )
    string_df = conformed_df.withColumns(
        {
            name: conformed_df[name].cast("string")
            for name, dtype in conformed_df.dtypes
            if dtype != "string"
        }
    )
    trimmed_df = apply_rules(
        string_df, dict.fromkeys((*_COORDINATE_COLUMNS, *_INTEGER_TYPES), text.strip)
    )
    return apply_rules(trimmed_df, rules)
