"""Small edge-case tables and their empty equivalents. All values are synthetic, and many are deliberately corrupt."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stoplake.dashboard.filters import FILTER_LIST_FIELDS
from stoplake.schema import (
    FLAGS,
    MISSING_TOKENS,
    RAW_COLUMNS,
    COLUMN_ALIASES,
    STOP_TYPES,
    WAREHOUSE_TYPES,
    WEEKDAYS,
)

_RAW_NAME_BY_COLUMN = {name: raw_name for raw_name, name in COLUMN_ALIASES.items()}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "tinyint": pa.int8(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(10,7)": pa.decimal128(10, 7),
}
SCHEMAS = {
    "violations": pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in WAREHOUSE_TYPES.items()}
    ),
    "raw_stops": pa.schema(
        {_RAW_NAME_BY_COLUMN.get(name, name): pa.string() for name in RAW_COLUMNS}
    ),
    "raw_files": pa.schema({"file_name": pa.string(), "content": pa.string()}),
    "handoff_stops": pa.schema(
        {
            _RAW_NAME_BY_COLUMN.get(name, name): pa.string()
            for name in (*STOP_TYPES, "unit_no")
        }
    ),
    "filter_states": pa.schema(
        {
            "filter_id": pa.int64(),
            "start_date": pa.date32(),
            "end_date": pa.date32(),
            **dict.fromkeys(
                (*FILTER_LIST_FIELDS.values(), "shown_columns"), pa.list_(pa.string())
            ),
            "page_size": pa.int32(),
            "page_number": pa.int32(),
        }
    ),
}

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "a",
        "A",
        "a ",
        " a",
        "\ta\u00a0",
        "é",
        "É",
        "e\u0301",
        "\ufffd",
        "🚗",
        "🚗🚗",
        "中a",
    ),
    *("Nan", "NAN", "na"),
    *(
        '"',
        '""',
        'say "hi", twice',
        "back\\slash",
        '\\"',
        "it's",
        "${env:HOME}",
        "#1",
        "a|b| c",
        "100%",
        "1st st/main",
    ),
    *("two\nlines", "two\r\nlines", "lone\rreturn", "\n", "gap\n\nhere", "long " * 70),
]
_NUMERIC_STRINGS = [
    *("0", "-0", "1e-400", "0e99", "1e999", "inf", "41d", "41,25"),
    *("0x10", "1_0", "٤١", ".", "+", "1e", " ", "-2.5"),
]
_STATES = ["md", "MD", "VQ", "é1", "🚗🚗", "M"] * 9 + [" md ", "USA"]
_RAW_VALUES_BY_COLUMN = {
    "date_of_stop": [
        *(
            "1/4/2020",
            "01/04/2020",
            "12/31/2026",
            "01/01/2027",
            "02/30/2020",
            "2/29/2024",
            "13/01/2020",
            "0/1/2020",
        ),
        *(
            "2024-02-29",
            "2023-02-29",
            "2025-12-30",
            "2025-12-31",
            "2024-2-9",
            "2031-01-01",
            "0000-01-01",
            "1500-03-01",
        ),
        *(
            "1582-10-10",
            " 1/4/2020",
            "1/4/2020\n",
            "2024-02-29T00",
            "1/4/20",
            "1.4.2020",
            "+2020-01-01",
            "1/1/0001",
        ),
    ],
    "time_of_stop": [
        *(
            "07:05:00",
            "23.11.00",
            " 7:5:3 ",
            "23:11",
            "24:00:00",
            "10:00:60",
            "10:00:00.5",
            "0 days 07:05:00",
            "NaT",
        ),
        *(
            "04:59:59",
            "5:0:0",
            "11:59:59",
            "12:00:00",
            "16:59:59",
            "17:00:00",
            "20:59:59",
            "21:00:00",
            "125:61:000",
        ),
    ],
    "latitude": [
        *(
            "41.25",
            " 41.25\u2003",
            "24",
            "50",
            "50.01",
            "4.1e1",
            "+41.",
            "41.00000005",
            "999.99999995",
        ),
        *_NUMERIC_STRINGS,
    ],
    "longitude": [
        "-99.5",
        "-125",
        "-65.0",
        "-64.9",
        "99.5",
        "-.995E2",
        "-99.12345675",
        "-1000",
        *_NUMERIC_STRINGS,
    ],
    "vehicle_year": [
        "2015",
        "2015.0",
        "2015.5",
        "1959.5",
        "1960",
        "2026",
        "2026.4",
        "32767.5",
        "-32768.4",
        *_NUMERIC_STRINGS,
    ],
    "stop_hour": ["7", "7.0", "23", "127.4", "127.5", "-128", *_NUMERIC_STRINGS],
    "month": ["1", "12.0", "13", "-1", *_NUMERIC_STRINGS],
    "year_of_stop": ["2024", "2025.0", "40000", "-3", "x"],
    "seq_id": [f"s{i}" for i in range(0, 200, 3)] + [" s3", "s" * 51],
    "make": [" toyt", "TOYOT", "merc", "Merz", "vw", "FORD", *EDGE_CASE_STRINGS],
    "color": ["blk", " n/a ", "UN", "Gry", "teal", *EDGE_CASE_STRINGS],
    "race": [" asian ", "unknown", "u", "Nan", *EDGE_CASE_STRINGS],
    "gender": ["m", " F", "Male", "U", "M", "F"],
    "time_of_day": ["Morning", "Night", "Unknown", "night"],
    "day_of_week": [*WEEKDAYS[:5], "Funday"],
    "charge": ["c1", "c2", " c3 "],
    **dict.fromkeys(("state", "driver_state", "dl_state"), _STATES),
    **dict.fromkeys(
        FLAGS,
        [
            "True",
            "False",
            " TRUE ",
            "1",
            "0",
            "1.0",
            "\u00a0YES\t",
            "y",
            "No",
            "N",
            "t",
            "maybe",
        ],
    ),
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all five tables into ``folder`` and return its path."""
    rng = random.Random(seed)
    rows_by_table = {
        "violations": _generate_violations(rng),
        "raw_stops": _generate_text_rows(rng, "raw_stops"),
        "raw_files": _generate_raw_files(rng),
        "handoff_stops": _generate_text_rows(rng, "handoff_stops"),
        "filter_states": _generate_filter_states(rng),
    }
    return write_tables(folder, rows_by_table)


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each table as Parquet with small row groups; tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
            row_group_size=200,
        )
    return str(folder)


def _warehouse_values() -> dict[str, list]:
    dates = [date(2025, 11, 1) + timedelta(days=offset) for offset in range(90)]
    times = [
        f"{h:02}:{m:02}:{s:02}"
        for h in (0, 1, 2, 23)
        for m in (0, 29, 30)
        for s in (0, 59)
    ]
    outlier_dates = [date(2025, 3, 9), date(2024, 12, 31), date(1969, 12, 31)]
    not_applicable = ["Not Applicable", "NOT APPLICABLE ", "Nót Applicable"]
    typos = ["FORT", "FART", "FOR", "FORDS", "FØRD", "F🚗RD", "OFRD", "FOORD"]
    return {
        **{
            name: EDGE_CASE_STRINGS
            for name, dtype in WAREHOUSE_TYPES.items()
            if dtype == "string"
        },
        **dict.fromkeys(FLAGS, [0, 0, 0, 1, 1, 2, -1]),
        "seq_id": ["hot"] * 60 + [f"s{i}" for i in range(120)] + [""],
        "date_of_stop": dates + [date(2025, 12, 31)] * 20 + outlier_dates * 3,
        "time_of_stop": [*times, "24:00:00", "7:05:00", "07:05:00\n", "23:59:60", ""],
        "sub_agency": ["NORTH"] * 12 + ["SOUTH"] * 6 + EDGE_CASE_STRINGS[:20],
        "location": ["A Rd / B St"] * 15
        + [
            "b st @ a rd",
            "A  Rd\nAt B St",
            "A Rd &",
            "É / b/c",
            "x at at y",
            *EDGE_CASE_STRINGS,
        ],
        "latitude": [
            Decimal(41_2300000 + 11_111 * step).scaleb(-7) for step in range(25)
        ]
        + [
            Decimal(text)
            for text in ("0", "24", "50", "50.0000001", "-999.9999999", "0.0000001")
        ],
        "longitude": [
            Decimal(-99_3400001 - 12_501 * step).scaleb(-7) for step in range(25)
        ]
        + [Decimal(text) for text in ("0", "-125", "-65", "-64.9999999", "-90")],
        "search_outcome": ["Arrest", "ARREST", "arrest ", *not_applicable, "Warning"],
        "vehicle_year": [1980, 1981, 2000, 2019, 2020, 2030] * 30 + [-32768, 32767],
        "make": ["FORD"] * 9 + [*typos, "KIA", "KIAS", *EDGE_CASE_STRINGS],
        "violation_type": ["Citation"] * 6
        + ["Warning"] * 5
        + ["citation", *EDGE_CASE_STRINGS[:12]],
        "charge": ["c1"] * 4 + ["c2"] * 3 + ["c3", "c4", "C4", "", "🚗", "\ufffd"],
        "race": ["WHITE"] * 4 + ["BLACK"] * 3 + EDGE_CASE_STRINGS[:11],
        "gender": ["M"] * 4 + ["F"] * 4 + ["Unknown", "m", "M "],
        "stop_hour": [0, 1, 2, 7, 22, 23, 24, -1, 127, -128],
        "time_of_day": ["Morning", "Afternoon", "Night", "Unknown", "night"],
        "day_of_week": [*WEEKDAYS[:5], "Funday"],
        "month": [1, 2, 11, 12, 0, 13, -1, -128],
        "year_of_stop": [2024, 2025, 2026, -3],
    }


def _generate_violations(rng: random.Random) -> list[dict]:
    values = _warehouse_values()
    rows = [
        {
            name: None if rng.random() < 0.1 else rng.choice(values[name])
            for name in values
        }
        for _ in range(700)
    ]
    rows += rng.choices(rows[:10], k=60) + [{}, {}]
    rng.shuffle(rows)
    ids = [-(2**62), 2**62, *rng.sample(range(-500, 5000), len(rows) - 2)]
    return [{**row, "id": row_id} for row, row_id in zip(rows, ids, strict=True)]


def _generate_cell(rng: random.Random, column: str) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([None, " nan ", *MISSING_TOKENS])
    return rng.choice(
        _RAW_VALUES_BY_COLUMN.get(COLUMN_ALIASES.get(column, column), EDGE_CASE_STRINGS)
    )


def _generate_text_rows(rng: random.Random, table_name: str) -> list[dict]:
    rows = [
        {column: _generate_cell(rng, column) for column in SCHEMAS[table_name].names}
        for _ in range(300)
    ]
    near_duplicates = [
        {**row, "agency": agency}
        for row in rows[:5]
        for agency in (None, "N/A", "x", " X")
    ]
    return rows + rng.choices(rows[:10], k=40) + near_duplicates + [{}, {}]


def _generate_raw_files(rng: random.Random) -> list[dict]:
    required_columns = ["date_of_stop", "time_of_stop", "latitude", "longitude"]

    def generate_csv(
        columns: list[str],
        line_ending: str = "\n",
        prefix: str = "",
        quote_all: bool = False,
    ) -> str:
        def format_field(text: str) -> str:
            return (
                '"' + text.replace('"', '""') + '"'
                if quote_all or set(text) & set(',"\r\n')
                else text
            )

        def format_line(cells: list[str | None]) -> str:
            return ",".join(format_field(cell or "") for cell in cells)

        records = [
            [_generate_cell(rng, column) for column in columns] for _ in range(15)
        ]
        records += [
            records[0],
            records[1][:2],
            records[1][:2] + ["NA"],
            records[2] + [""],
            records[3][:-1] + ["other"],
        ]
        header = [
            column.replace("_", rng.choice([" ", " / ", "\u00a0"])).title()
            for column in columns
        ]
        return (
            prefix
            + line_ending.join([format_line(header), "", *map(format_line, records)])
            + rng.choice(["", line_ending])
        )

    all_columns = SCHEMAS["raw_stops"].names
    duplicated_csv = generate_csv([*required_columns, "gender"])
    contents = {
        "plain.csv": generate_csv(all_columns),
        "windows export+1 (100%).csv": generate_csv(
            rng.sample(all_columns, len(all_columns)), "\r\n", "\ufeff\r\n"
        ),
        "_quoted[1].csv": generate_csv(
            [*required_columns, "vehicle_type", "Unit\nNo?", "?"],
            prefix="\ufeff",
            quote_all=True,
        ),
        ".hidden:é.csv.gz": duplicated_csv,
        "../a=1": duplicated_csv,
        "collision.csv": generate_csv(["year", "vehicle_year", "latitude"]),
        "incomplete.csv": generate_csv(required_columns[1:]),
        "header only.csv": ",".join(required_columns),
        "empty.csv": "",
        "blank.csv": "\ufeff\n\r\n",
    }
    return [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]


def _generate_filter_states(rng: random.Random) -> list[dict]:
    values = _warehouse_values()

    def sample_filter_values(column: str) -> list | None:
        return rng.choice(
            [None, [], [], [], [], rng.choices([*values[column], None], k=8)]
        )

    random_states = [
        {
            "start_date": rng.choice([None, date(2025, 11, 5), date(1969, 12, 31)]),
            "end_date": rng.choice([None, date(2025, 12, 31), date(9999, 12, 31)]),
            **{
                field: sample_filter_values(column)
                for column, field in FILTER_LIST_FIELDS.items()
            },
            "shown_columns": rng.choice(
                [
                    ["latitude", "ID", None, "description", "latitude", "id"],
                    ["date_of_stop"],
                ]
            ),
            "page_size": rng.choice([7, 25]),
            "page_number": rng.choice([1, 2, 3, 99]),
        }
        for _ in range(6)
    ]
    states = [
        {"page_size": 0, "page_number": -1},
        {
            "shown_columns": ["description"],
            "page_size": 2**31 - 1,
            "page_number": 2**31 - 1,
        },
        {"makes": [None], "shown_columns": ["nope"]},
        {
            "makes": ["it's", "back\\slash", "${env:HOME}", "🚗", ""],
            "shown_columns": ["make", "accident"],
        },
        {"start_date": date(2026, 1, 1), "end_date": date(2025, 1, 1)},
        {
            "start_date": date(2025, 12, 31),
            "end_date": date(2025, 12, 31),
            "genders": ["m"],
            "races": ["BLACK"],
        },
        *random_states,
    ]
    ids = [-(2**63), 2**63 - 1, *range(-1, len(states) - 3)]
    return [
        {"filter_id": i, "page_size": 50, "page_number": 1, **state}
        for i, state in zip(ids, states, strict=True)
    ]
