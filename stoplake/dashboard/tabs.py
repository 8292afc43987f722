"""Headline KPIs and the five chart tabs for each filter, in long format: one row per panel and label."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.dashboard.breakdowns import Breakdowns, CountedTable
from stoplake.functions.constants import literal_array, literal_map
from stoplake.functions.measures import flag_label, percent, sum_or_zero, sum_columns
from stoplake.functions.times import month_name
from stoplake.operators.counting import (
    counts_by_label,
    ranking_order,
    top_per_group,
    with_position,
    with_share,
)
from stoplake.operators.crosstab import top_crosstab, pivot_crosstab
from stoplake.operators.frames import filter_not_null, union_all
from stoplake.operators.histogram import histogram
from stoplake.reports.exploratory import (
    KPI_FLAGS,
    HISTOGRAM_BINS,
    SEVERITY_LABELS,
    compute_kpis,
)
from stoplake.schema import TIMES_OF_DAY, WEEKDAYS

_FILTER_KEYS = ["filter_id"]
_PANEL_KEYS = ["filter_id", "panel"]


def _build_headline(counts: Breakdowns) -> DataFrame:
    """Compute the headline KPIs: row count, counts of four severe outcomes and the busiest sub-agency."""
    return compute_kpis(counts.padded("sub_agency"), _FILTER_KEYS)


def _build_overview(counts: Breakdowns) -> DataFrame:
    """Return the top violation types, their shares of the top-N total, and the top descriptions."""
    panels = [
        _build_panel(counts, "types", "violation_type"),
        _build_panel(counts, "type_share", "violation_type"),
        _build_panel(counts, "descriptions", "description"),
    ]
    ranked = with_share(
        _get_top_labels(
            union_all(panels), {"types": 10, "type_share": 6, "descriptions": 15}
        ),
        _PANEL_KEYS,
    )
    return _select_ranking_columns(
        ranked, pct=F.when(F.col("panel") == "type_share", F.col("pct"))
    )


def _build_temporal(counts: Breakdowns) -> DataFrame:
    """Return row counts by hour, time of day, weekday, month and date, each in chronological order."""

    def build_series(
        panel: str, column: str, sort_key: Column, label: Column | None = None
    ) -> DataFrame:
        label = F.col(column).cast("string") if label is None else label
        series_df = counts.by(column).select(
            "filter_id", F.lit(panel), label, sort_key, "total"
        )
        return filter_not_null(
            series_df.toDF(*_PANEL_KEYS, "label", "place", "total"), "label", "place"
        )

    time_of_day_order = F.nullifzero(
        F.array_position(literal_array(TIMES_OF_DAY), F.col("time_of_day"))
    )
    weekday = F.col("day_of_week")
    month = F.col("month")
    total = F.col("total")
    panels = [
        build_series("hour", "stop_hour", sort_key=F.col("stop_hour")),
        build_series("time_of_day", "time_of_day", sort_key=time_of_day_order),
        _build_fixed_panel(
            counts.padded("day_of_week"),
            "weekday",
            {day: F.when(weekday == day, total) for day in WEEKDAYS},
        ),
        build_series("month", "month", sort_key=month, label=month_name(month)),
        build_series("date", "date_of_stop", sort_key=F.unix_date("date_of_stop")),
    ]
    return with_position(union_all(panels), _PANEL_KEYS, ["place"]).select(
        *_PANEL_KEYS, "label", "position", "total"
    )


def _build_demographics(counts: Breakdowns) -> DataFrame:
    """Return the top races, each gender's share, and the accident rates for men and women."""

    def rank_panel(panel: str, df: DataFrame) -> DataFrame:
        return with_position(
            df.withColumn("panel", F.lit(panel)),
            _FILTER_KEYS,
            ranking_order("total", "label"),
        )

    genders = with_share(
        filter_not_null(counts.by("gender"), "gender"), _FILTER_KEYS
    ).withColumnRenamed("gender", "label")
    men_and_women = genders.filter(F.col("label").isin("M", "F"))
    return union_all(
        [
            _select_ranking_columns(
                _get_top_labels(_build_panel(counts, "race", "race"), {"race": 10}),
                pct=F.lit(None),
            ),
            _select_ranking_columns(rank_panel("gender", genders), pct=F.col("pct")),
            _select_ranking_columns(
                rank_panel("accident_rate", men_and_women),
                pct=percent(F.col("accident"), F.col("total")),
            ),
        ]
    )


def _build_race_by_type(counts: Breakdowns) -> DataFrame:
    """Return a long-format crosstab of the top seven races by the top six violation types."""
    return top_crosstab(
        counts.by("race", "violation_type"),
        "race",
        "violation_type",
        7,
        6,
        _FILTER_KEYS,
    )


def _build_vehicles(counts: Breakdowns) -> DataFrame:
    """Return the top makes, top vehicle types with their shares of the top-N total, and top makes by accidents."""
    panels = [
        _build_panel(counts, "makes", "make"),
        _build_panel(counts, "vehicle_types", "vehicle_type"),
        _build_panel(counts, "accident_makes", "make", measure="accident"),
    ]
    ranked = with_share(
        _get_top_labels(
            union_all(panels), {"makes": 15, "vehicle_types": 10, "accident_makes": 10}
        ),
        _PANEL_KEYS,
    )
    return _select_ranking_columns(
        ranked, pct=F.when(F.col("panel") == "vehicle_types", F.col("pct"))
    )


def _build_vehicle_years(counts: Breakdowns) -> DataFrame:
    """Return a histogram of vehicle years with equal-width bins."""
    return histogram(
        counts.by("vehicle_year"), "vehicle_year", HISTOGRAM_BINS, _FILTER_KEYS
    )


def _build_severity(counts: Breakdowns) -> DataFrame:
    """Build the panels for severity flags, accident contribution, alcohol cases by hour and outcomes by sub-agency."""
    flags = {label: F.col(flag) for flag, label in SEVERITY_LABELS.items()}
    indicators = _build_fixed_panel(
        counts.padded("contributed_to_accident"), "indicators", flags
    )

    contributed_label = flag_label("contributed_to_accident").alias("label")
    contributed_counts = (
        counts.by("contributed_to_accident")
        .groupBy("filter_id", contributed_label)
        .agg(*sum_columns("total"))
    )
    contributed = with_share(contributed_counts, _FILTER_KEYS).withColumn(
        "panel", F.lit("contributed")
    )

    alcohol = _build_panel(counts, "alcohol_by_hour", "stop_hour", measure="alcohol")

    column_renames = {
        "sub_agency": "label",
        "accident": "accidents",
        "fatal": "fatalities",
        "personal_injury": "injuries",
    }
    agencies = filter_not_null(
        counts.by("sub_agency"), "sub_agency"
    ).withColumnsRenamed(column_renames)
    top_agencies = top_per_group(
        agencies, _FILTER_KEYS, ranking_order("accidents", "label"), 15
    )

    panels = union_all(
        [
            indicators,
            contributed,
            alcohol,
            top_agencies.withColumn("panel", F.lit("sub_agencies")),
        ]
    )
    return panels.select(
        *_PANEL_KEYS, "label", "total", "pct", "accidents", "fatalities", "injuries"
    )


def race_by_type_matrix(crosstab_df: DataFrame) -> DataFrame:
    """Pivot ``RACE_BY_TYPE`` to wide format: one row per filter and race, and one column per type, both sorted."""
    return pivot_crosstab(crosstab_df, "race", "violation_type", _FILTER_KEYS)


def _build_panel(
    counts: Breakdowns, name: str, column: str, measure: str = "total"
) -> DataFrame:
    """Build a panel whose labels are the non-null values of ``column`` with a positive ``measure``."""
    value_counts = filter_not_null(counts.by(column), column).filter(F.col(measure) > 0)
    label = F.col(column).cast("string")
    return value_counts.select("filter_id", F.lit(name), label, measure).toDF(
        *_PANEL_KEYS, "label", "total"
    )


def _build_fixed_panel(
    padded_counts: DataFrame, name: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Build a panel with fixed labels, each with the sum of its measure and its index in the ``place`` column."""
    totals = counts_by_label(
        {label: sum_or_zero(measure) for label, measure in measures.items()}
    )
    return (
        padded_counts.groupBy("filter_id")
        .agg(totals.alias("totals"))
        .select(
            "filter_id",
            F.lit(name).alias("panel"),
            F.posexplode("totals").alias("place", "label", "total"),
        )
    )


def _get_top_labels(panels: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    ranked = top_per_group(
        panels, _PANEL_KEYS, ranking_order("total", "label"), max(limits.values())
    )
    return ranked.filter(F.col("position") <= literal_map(limits)[F.col("panel")])


def _select_ranking_columns(ranked: DataFrame, pct: Column) -> DataFrame:
    return ranked.select(*_PANEL_KEYS, "label", "position", "total", pct.alias("pct"))


HEADLINE = CountedTable(_build_headline, (("sub_agency",),), tuple(KPI_FLAGS.values()))
OVERVIEW = CountedTable(_build_overview, (("violation_type",), ("description",)))
TEMPORAL = CountedTable(
    _build_temporal,
    (("stop_hour",), ("time_of_day",), ("day_of_week",), ("month",), ("date_of_stop",)),
)
DEMOGRAPHICS = CountedTable(
    _build_demographics, (("race",), ("gender",)), ("accident",)
)
RACE_BY_TYPE = CountedTable(_build_race_by_type, (("race", "violation_type"),))
VEHICLES = CountedTable(_build_vehicles, (("make",), ("vehicle_type",)), ("accident",))
VEHICLE_YEARS = CountedTable(_build_vehicle_years, (("vehicle_year",),))
SEVERITY = CountedTable(
    _build_severity,
    (("contributed_to_accident",), ("stop_hour",), ("sub_agency",)),
    tuple(SEVERITY_LABELS),
)

COUNTED_TABLES = {
    "headline": HEADLINE,
    "overview": OVERVIEW,
    "temporal": TEMPORAL,
    "demographics": DEMOGRAPHICS,
    "race_by_type": RACE_BY_TYPE,
    "vehicles": VEHICLES,
    "vehicle_years": VEHICLE_YEARS,
    "severity": SEVERITY,
}
