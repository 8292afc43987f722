"""Tests for the cleaning rules, using synthetic and deliberately corrupt values with hand-computed expected results."""

from datetime import date
from uuid import uuid4

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stoplake.cleaning.cells import (
    normalize_column_name,
    normalize_column_names,
    nullify_missing_values,
)
from stoplake.cleaning.raw import CleanConfig, clean, clean_file_rows, clean_values
from stoplake.functions import text
from stoplake.functions.quoting import literal
from stoplake.jobs.clean import clean_exports, clean_table
from stoplake.session import SMALL_PARTITION_SETTINGS
from stoplake.sources import raw_exports
from tests.support import collect_sorted_tuples, make_string_df, collect_tuples

REQUIRED_VALUES = {
    "date_of_stop": "1/6/2020",
    "time_of_stop": "07:05:00",
    "latitude": "41",
    "longitude": "-99",
}

CASES = {
    "date_of_stop": {
        "1/4/2020": date(2020, 1, 4),
        "12/31/2026": date(2026, 12, 31),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "01/01/2027",
                "02/30/2020",
                "2024-2-9",
                " 1/4/2020",
                "1/4/20",
                "junk",
                None,
            ]
        ),
    },
    "time_of_stop": {
        "23.11.00": "23:11:00",
        " 7:5:3 ": "07:05:03",
        **dict.fromkeys(["23:11", "24:00:00", "10:00:60", "10:00:00.5", None]),
    },
    "fatal": {
        **dict.fromkeys([" YES ", "y", "True", "\xa01"], True),
        **dict.fromkeys(["No", "N", "false", "0"], False),
        **dict.fromkeys(["t", "1.0", "maybe", "", None]),
    },
    "latitude": {
        "24": 24,
        "50": 50,
        " 4.1e1": 41,
        **dict.fromkeys(["0", "23.99", "50.01", "39d", "41,25", "inf"]),
    },
    "longitude": {"-125": -125, "-65": -65, "77.1": None},
    "vehicle_year": {
        "1960": 1960,
        "2026": 2026,
        "2015.0": 2015,
        "2015.5": 2016,
        "1959.9": None,
        "2027": None,
    },
    "sub_agency": {" district 1 ": "DISTRICT 1", " ": "", "N/A": None, None: None},
    "state": {" md ": "MD", "XX": "XX", "M": None, "USA": None, "NA": None, "na": "NA"},
    "race": {" asian ": "ASIAN", **dict.fromkeys(["unknown", "u", " ", "Nan"])},
    "gender": {"m": "M", " F": "F", **dict.fromkeys(["Male", "U", None], "Unknown")},
    "description": {
        "DRIVER'S LIC": "Driver'S Lic",
        "1ST ST/MAIN-RD": "1St St/Main-Rd",
        "I-270 @ MD355A": "I-270 @ Md355A",
        " RÍO  ñu\nend| a\t": "Río  Ñu\nEnd| A",
    },
    "make": {
        " toyt": "TOYOTA",
        "MERC": "MERCURY",
        "MERZ": "MERCEDES-BENZ",
        "vw": "VOLKSWAGEN",
        "TOYOT": "TOYOT",
    },
    "color": {"blk": "BLACK", "UN": None, " n/a ": None, "teal": "TEAL"},
    "charge": {"\t21-801(a) ": "21-801(a)"},
    "search_outcome": {
        **dict.fromkeys([None, " ", " nan "], "Not Applicable"),
        " Arrest ": "Arrest",
        " NaN": "NaN",
    },
    "arrest_type": {" as given ": " as given ", "null": None},
}


@pytest.mark.parametrize("column", CASES)
def test_column_cleaning_rule(spark, column):
    raw_df = make_string_df(
        spark, [{"given": value, column: value} for value in CASES[column]]
    )
    assert (
        dict(
            collect_tuples(
                clean_values(nullify_missing_values(raw_df, [column])).select(
                    "given", column
                )
            )
        )
        == CASES[column]
    )


def test_time_features(spark):
    rows = [{**REQUIRED_VALUES, "time_of_stop": f"{hour}:00:00"} for hour in range(25)]
    cleaned_df = clean(make_string_df(spark, rows))
    time_of_day_labels = (
        ["Night"] * 5
        + ["Morning"] * 7
        + ["Afternoon"] * 5
        + ["Evening"] * 4
        + ["Night"] * 3
    )
    assert collect_sorted_tuples(cleaned_df.select("stop_hour", "time_of_day")) == [
        *enumerate(time_of_day_labels),
        (None, "Unknown"),
    ]
    assert set(
        collect_tuples(cleaned_df.select("day_of_week", "month", "year_of_stop"))
    ) == {("Monday", 1, 2020)}


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("abZ éÑßǆİ中1'-/|$\\\t\n\xa0́", max_size=12), min_size=40, max_size=40
    )
)
def test_title_case_matches_python(spark, texts):
    title_case_df = make_string_df(spark, [{"given": value} for value in texts]).select(
        "given", text.title(F.col("given"))
    )
    assert collect_tuples(title_case_df) == [
        (value, value.strip().title()) for value in texts
    ]


def test_corrects_partially_title_cased_text(spark):
    latin1_chars = [chr(code) for code in range(256)]
    texts = [
        template.format(c)
        for c in latin1_chars
        if c != "ß"
        for template in ("{}", "{}a", "{}Ab", "Ab{}", "Ab{}c", "Ab{}Cd")
    ]
    texts.append("Elm St, " * 20_000 + "End")
    title_case_df = make_string_df(spark, [{"given": value} for value in texts]).select(
        "given", text.title(F.col("given"))
    )
    assert collect_tuples(title_case_df) == [
        (value, value.strip(text.WHITE_SPACE).title()) for value in texts
    ]


def test_sql_literals_round_trip_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "\\u0041",
        "two\nlines",
        "-- ;",
        "100\\%",
    ]
    assert collect_tuples(spark.range(1).selectExpr(*map(literal, texts))) == [
        tuple(texts)
    ]


def test_header_normalization_matches_in_python_and_spark(spark):
    expected = {
        " Date  Of Stop\xa0": "date_of_stop",
        "SubAgency": "sub_agency",
        "Vehicle / Type": "vehicle_type",
        "Work-Zone?": "workzone",
        "D.L. State": "dl_state",
        "YEAR": "vehicle_year",
        "/é/": "__",
    }
    assert {header: normalize_column_name(header) for header in expected} == expected
    headers_df = make_string_df(spark, [{"header": header} for header in expected])
    assert (
        dict(
            collect_tuples(
                headers_df.select("header", text.column_name(F.col("header")))
            )
        )
        == expected
    )


def test_rejects_colliding_column_names(spark):
    with pytest.raises(ValueError, match="sub_agency"):
        normalize_column_names(
            make_string_df(spark, [{"SubAgency": "a", "Sub Agency": "b"}])
        )


def test_rejects_missing_required_column(spark):
    with pytest.raises(ValueError, match="latitude"):
        clean(make_string_df(spark, [REQUIRED_VALUES]).drop("latitude"))


def test_skips_missing_optional_columns_and_preserves_unknown_columns(spark):
    cleaned_df = clean(make_string_df(spark, [{**REQUIRED_VALUES, "Unit No": " 7 "}]))
    assert cleaned_df.columns == [
        *REQUIRED_VALUES,
        "unit_no",
        "stop_hour",
        "time_of_day",
        "day_of_week",
        "month",
        "year_of_stop",
    ]
    assert cleaned_df.first().unit_no == " 7 "


def test_deduplicates_before_cleaning_values(spark):
    variants = [{"make": "TOYT"}] * 2 + [
        {"make": "toyt"},
        {"make": "TOYT", "geolocation": "x"},
        {"make": "NA"},
        {},
    ]
    cleaned_df = clean(
        make_string_df(spark, [{**REQUIRED_VALUES, **variant} for variant in variants])
    )
    assert collect_sorted_tuples(cleaned_df.select("make")) == [("TOYOTA",)] * 3 + [
        (None,)
    ]


def test_applies_custom_config(spark):
    row = {
        **REQUIRED_VALUES,
        "date_of_stop": "31.1.2030",
        "year": "2029",
        "make": None,
        "location": None,
        "charge": None,
    }
    config = CleanConfig(
        max_year=2030, extra_date_formats=("d.M.yyyy",), missing_as_text=True
    )
    cleaned_df = clean(
        make_string_df(spark, [{**row, "color": None}, {**row, "color": "UN"}]), config
    )
    expected = (date(2030, 1, 31), 2029, "NAN", "Nan", None)
    actual = collect_sorted_tuples(
        cleaned_df.select(
            "date_of_stop", "vehicle_year", "make", "location", "charge", "color"
        )
    )
    assert actual == [(*expected, "NAN"), (*expected, None)]


def test_clean_table_overwrites_previous_output(spark, tmp_path):
    clean_table(
        make_string_df(
            spark, [{**REQUIRED_VALUES, "make": "a"}, {**REQUIRED_VALUES, "make": "b"}]
        ),
        str(tmp_path),
    )
    clean_table(
        make_string_df(spark, [{**REQUIRED_VALUES, "make": "c"}]), str(tmp_path)
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path)).select("make", "date_of_stop")
    ) == [("C", date(2020, 1, 6))]


def test_partition_size_stays_bounded_for_large_input(spark, tmp_path, monkeypatch):
    # Scale down the settings so a few hundred kilobytes simulate an input that already saturates all cores.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    for key in SMALL_PARTITION_SETTINGS:
        monkeypatch.setitem(SMALL_PARTITION_SETTINGS, key, "64k")
    records = "".join(f"\n{uuid4()}" for _ in range(8_000))
    (tmp_path / "a.csv").write_text(",".join(["seqid", *REQUIRED_VALUES]) + records)
    stops_df = clean_exports(
        session, f"{tmp_path}/a.csv", f"{tmp_path}/cleaned", f"{tmp_path}/reports"
    ).stops
    rows_per_task = [
        total
        for _, total in collect_tuples(stops_df.groupBy(F.input_file_name()).count())
    ]
    assert sum(rows_per_task) == 8_000 and max(rows_per_task) < 3_000


def test_highly_compressible_records_do_not_cause_partition_skew(
    spark, tmp_path, monkeypatch
):
    # Scale down the settings so each export fills one input partition and no core is idle.
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    monkeypatch.setitem(
        raw_exports._SMALL_FILE_SETTINGS, "spark.sql.files.maxPartitionBytes", "64k"
    )
    (tmp_path / "exports").mkdir()
    records = "".join(f"\n{seq_id},1/6/2020,07:05:00,41,-99" for seq_id in range(2_000))
    for file_index in range(8):
        (tmp_path / "exports" / f"{file_index}.csv").write_text(
            ",".join(["seqid", *REQUIRED_VALUES]) + records
        )
    rows_per_task = []

    def count_and_clean(df, config):
        rows_per_task.extend(
            total
            for _, total in collect_tuples(df.groupBy(F.spark_partition_id()).count())
        )
        return clean_file_rows(df, config)

    monkeypatch.setattr("stoplake.jobs.clean.clean_file_rows", count_and_clean)
    original_conf = session.conf.getAll
    stops_df = clean_exports(
        session, f"{tmp_path}/exports", f"{tmp_path}/cleaned", f"{tmp_path}/reports"
    ).stops
    assert rows_per_task == [2_000] * 8 and stops_df.count() == 16_000
    assert session.conf.getAll == original_conf
