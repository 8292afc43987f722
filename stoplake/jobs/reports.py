"""The two report jobs: the standard warehouse reports, and the exploratory report on a delivery."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplake.concurrency import run_concurrently
from stoplake.operators.collation import restore_original_spellings, apply_collation
from stoplake.operators.frames import local_frame, union_all
from stoplake.operators.tallies import Tallies
from stoplake.reports import exploratory, standard
from stoplake.reports.daily import DAILY_INPUTS, register_views
from stoplake.sources.datasets import Format, store_all
from stoplake.sources.handoff import read_cleaned

# The sets of columns that each scan tallies. A scan visits every row once per set, with all its sets' columns, so
# columns with few values share a set, and sets with next to no column in common go to different scans.
_STANDARD_SCANS = (
    (
        (
            "year_of_stop",
            "month",
            "accident",
            "fatal",
            "personal_injury",
            "property_damage",
            "alcohol",
            "hazmat",
        ),
        DAILY_INPUTS,
    ),
    (("location", "accident"), ("make", "accident"), ("vehicle_type", "vehicle_year")),
    (
        ("stop_hour", "time_of_day", "day_of_week", "alcohol"),
        ("race", "gender", "violation_type", "accident"),
        ("search_conducted", "search_outcome", "arrest_type"),
    ),
)
_SUMMARY_COLUMNS = (
    *exploratory.SUMMARY_MODES.values(),
    *exploratory.SUMMARY_FLAGS.values(),
)
_EXPLORATORY_GROUPING_SETS = (
    ("month", "day_of_week", "time_of_day"),
    (*exploratory.SEVERITY_LABELS, "contributed_to_accident"),
    ("sub_agency", "arrest_type"),
    ("vehicle_type", "vehicle_year"),
    _SUMMARY_COLUMNS,
    ("location",),
    ("description",),
)


def write_standard_reports(
    stops: DataFrame,
    folder: str,
    file_format: Format = "parquet",
    fold_text: bool = False,
) -> dict[str, DataFrame]:
    """Register the SQL views, write each standard report in row order to ``folder/<name>``, and return them by name.

    The stops are scanned five times, side by side: thrice for the tallies behind 25 reports, once for fatal rows and
    once for accidents. With ``fold_text``, texts that differ only in case, accents or trailing spaces count as one, in
    the daily view too.
    """
    spark = stops.sparkSession

    def made_from(
        rows: DataFrame, report: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return (
            restore_original_spellings(report(apply_collation(rows)))
            if fold_text
            else report(rows)
        )

    def write_tallied_reports(sets: Sequence[Sequence[str]]) -> dict[str, DataFrame]:
        tallies = Tallies.count(stops, sets)
        builders = {
            report.__name__: lambda report=report, columns=columns: made_from(
                tallies.of(columns), report
            )
            for report, columns in standard.AGGREGATE_REPORTS.items()
            if _find_grouping_sets(columns) is sets
        }
        return store_all(spark, builders, folder, file_format)

    register_views(stops, fold_text)
    places = stops.select("location", "accident", "latitude", "longitude")
    row_reports = {
        "recent_fatal_incidents": partial(standard.recent_fatal_incidents, stops),
        "high_risk_zones": partial(made_from, places, standard.high_risk_zones),
    }
    writers = [partial(write_tallied_reports, sets) for sets in _STANDARD_SCANS]
    written = run_concurrently(
        spark, *writers, partial(store_all, spark, row_reports, folder, file_format)
    )
    return {name: report for reports in written for name, report in reports.items()}


def combine_count_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """The plain count reports among the standard ones as one table of ``report``, ``label`` and ``total``."""
    names = [report.__name__ for report in standard.COUNT_REPORTS]
    return union_all(_to_long_format("report", name, reports[name]) for name in names)


@dataclass(frozen=True)
class Chart:
    """One chart of the exploratory report.

    Attributes:
        table: Makes the chart's table from the stops.
        columns: The columns that it reads.
        bars: The table's label and count columns, if the chart is one count per label.
        needs: Whether ``all`` of the columns must be there, or ``any`` will do.
    """

    table: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    bars: tuple[str, str] | None = None
    needs: Callable[[Iterable[bool]], bool] = all

    def fits(self, available: Collection[str]) -> bool:
        """Whether the chart can be drawn from these columns."""
        return self.needs(column in available for column in self.columns)


def _make_bar_chart(
    table: Callable[[DataFrame], DataFrame],
    column: str,
    label: str = "",
    total: str = "total",
) -> Chart:
    return Chart(table, (column,), (label or column, total))


CHARTS = {
    "violation_type": _make_bar_chart(
        exploratory.top_violation_types, "violation_type"
    ),
    "description": _make_bar_chart(exploratory.top_descriptions, "description"),
    "sub_agency": _make_bar_chart(
        partial(standard.top_sub_agencies, keep_nulls=False),
        "sub_agency",
        total="total_violations",
    ),
    "location": _make_bar_chart(
        standard.top_locations, "location", total="incident_count"
    ),
    "race": _make_bar_chart(exploratory.top_races, "race"),
    "gender": _make_bar_chart(exploratory.gender_split, "gender"),
    "race_by_violation_type": Chart(
        exploratory.race_violation_matrix, ("race", "violation_type")
    ),
    "stop_hour": _make_bar_chart(standard.count_by_hour, "stop_hour"),
    "day_of_week": _make_bar_chart(exploratory.weekday_counts_dense, "day_of_week"),
    "month": _make_bar_chart(
        exploratory.month_counts_labelled, "month", label="month_name"
    ),
    "time_of_day": _make_bar_chart(exploratory.time_of_day_counts, "time_of_day"),
    "make": _make_bar_chart(standard.top_makes, "make"),
    "vehicle_type": _make_bar_chart(exploratory.top_vehicle_type_share, "vehicle_type"),
    "vehicle_year": Chart(exploratory.vehicle_year_histogram, ("vehicle_year",)),
    "severity": Chart(
        exploratory.severity_indicators,
        tuple(exploratory.SEVERITY_LABELS),
        ("indicator", "total"),
        any,
    ),
    "contributed_to_accident": _make_bar_chart(
        exploratory.contributed_to_accident_share,
        "contributed_to_accident",
        label="contributed",
    ),
    "arrest_type": _make_bar_chart(standard.top_arrest_types, "arrest_type"),
}


def write_exploratory_report(
    spark: SparkSession, source: str, folder: str, file_format: Format = "parquet"
) -> dict[str, DataFrame]:
    """Write the ``summary`` and one table per chart for the cleaned CSV at ``source``, and return them by name.

    Charts whose columns the delivery lacks are skipped. One pass over its rows tallies what all the tables need.
    """
    delivery = read_cleaned(spark, source)
    charts = {
        name: chart for name, chart in CHARTS.items() if chart.fits(delivery.columns)
    }
    tallies = Tallies.count(delivery, _EXPLORATORY_GROUPING_SETS)
    tables = {
        "summary": lambda: exploratory.summary_statistics(tallies.of(_SUMMARY_COLUMNS))
    }
    tables |= {
        name: lambda chart=chart: chart.table(tallies.of(chart.columns))
        for name, chart in charts.items()
    }
    return store_all(spark, tables, folder, file_format)


def combine_bar_charts(report: Mapping[str, DataFrame]) -> DataFrame:
    """The charts of an exploratory report that are one count per label, as ``chart``, ``label`` and ``total``."""
    bars = [
        _to_long_format("chart", name, report[name].select(*chart.bars))
        for name, chart in CHARTS.items()
        if chart.bars and name in report
    ]
    if not bars:
        return local_frame(
            report["summary"].sparkSession,
            [],
            "chart string, label string, total bigint",
        )
    return union_all(bars)


def _find_grouping_sets(columns: Collection[str]) -> Sequence[Sequence[str]]:
    return next(
        sets
        for sets in _STANDARD_SCANS
        if any(set(columns) <= set(names) for names in sets)
    )


def _to_long_format(kind: str, name: str, counts: DataFrame) -> DataFrame:
    """A table of a label and a count, or of just a count, with ``name`` in a first column called ``kind``."""
    *labels, total = counts.columns
    label = counts[labels[0]] if labels else F.lit(None)
    return counts.select(F.lit(name), label.cast("string"), total).toDF(
        kind, "label", "total"
    )
