"""Column names, types and categorical values for stop records. Each row is one charge; a stop's rows share ``seq_id``."""

from collections.abc import Mapping

FLAGS = (
    "accident",
    "belts",
    "personal_injury",
    "property_damage",
    "fatal",
    "commercial_license",
    "hazmat",
    "commercial_vehicle",
    "alcohol",
    "work_zone",
    "search_conducted",
    "contributed_to_accident",
)

# Columns derived from the stop's date and time during cleaning.
DERIVED_TYPES = {
    "stop_hour": "tinyint",
    "time_of_day": "string",
    "day_of_week": "string",
    "month": "tinyint",
    "year_of_stop": "smallint",
}

# Schema of the cleaned dataset.
STOP_TYPES = {
    "seq_id": "string",
    "date_of_stop": "date",
    "time_of_stop": "string",
    "agency": "string",
    "sub_agency": "string",
    "description": "string",
    "location": "string",
    "latitude": "double",
    "longitude": "double",
    **dict.fromkeys(FLAGS, "boolean"),
    "search_disposition": "string",
    "search_outcome": "string",
    "search_reason": "string",
    "search_reason_for_stop": "string",
    "search_type": "string",
    "search_arrest_reason": "string",
    "state": "string",
    "driver_city": "string",
    "driver_state": "string",
    "dl_state": "string",
    "vehicle_type": "string",
    "vehicle_year": "smallint",
    "make": "string",
    "model": "string",
    "color": "string",
    "violation_type": "string",
    "charge": "string",
    "article": "string",
    "arrest_type": "string",
    "race": "string",
    "gender": "string",
    **DERIVED_TYPES,
}

COORDINATE_TYPE = "decimal(10,7)"

# Schema of the warehouse table: a leading surrogate key, decimal coordinates, and flags stored as 1, 0 or null.
WAREHOUSE_TYPES = {
    "id": "bigint",
    **STOP_TYPES,
    "latitude": COORDINATE_TYPE,
    "longitude": COORDINATE_TYPE,
    **dict.fromkeys(FLAGS, "tinyint"),
}

# Warehouse partition column: the stop's year and month encoded as one integer, or 0 if the date is null.
MONTH_PARTITION = "stop_month"

_EXPORTED_COLUMNS = [name for name in STOP_TYPES if name not in DERIVED_TYPES]
_GEOLOCATION_INDEX = _EXPORTED_COLUMNS.index("longitude") + 1

# Canonical names of the string columns in a raw export.
RAW_COLUMNS = (
    *_EXPORTED_COLUMNS[:_GEOLOCATION_INDEX],
    "geolocation",
    *_EXPORTED_COLUMNS[_GEOLOCATION_INDEX:],
)

# An export missing any of these columns cannot be cleaned.
REQUIRED_COLUMNS = ("date_of_stop", "time_of_stop", "latitude", "longitude")

# Alternative column names found in exports, mapped to their canonical names.
COLUMN_ALIASES = {
    "seqid": "seq_id",
    "subagency": "sub_agency",
    "vehicletype": "vehicle_type",
    "year": "vehicle_year",
}

# Maximum lengths of the relational table's text columns, in characters. The description has no limit.
TEXT_WIDTHS = {
    "seq_id": 50,
    "agency": 50,
    "sub_agency": 120,
    "location": 255,
    "search_disposition": 100,
    "search_outcome": 100,
    "search_reason": 150,
    "search_reason_for_stop": 150,
    "search_type": 100,
    "search_arrest_reason": 150,
    "state": 2,
    "driver_city": 100,
    "driver_state": 2,
    "dl_state": 2,
    "vehicle_type": 100,
    "make": 60,
    "model": 60,
    "color": 40,
    "violation_type": 60,
    "charge": 120,
    "article": 120,
    "arrest_type": 120,
    "race": 50,
    "gender": 10,
    "time_of_day": 20,
    "day_of_week": 15,
}

# CSV values treated as null. Matching is exact: case-sensitive and without trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

UNKNOWN = "Unknown"
NOT_APPLICABLE = "Not Applicable"

DAY_PARTS = ("Morning", "Afternoon", "Evening", "Night")
TIMES_OF_DAY = (*DAY_PARTS, UNKNOWN)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Valid coordinate ranges (inclusive): a bounding box around the contiguous United States.
LATITUDE_RANGE = (24, 50)
LONGITUDE_RANGE = (-125, -65)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def warehouse_ddl(*columns: str) -> str:
    """Build a DDL schema string for the given warehouse columns."""
    return to_ddl({name: WAREHOUSE_TYPES[name] for name in columns})
