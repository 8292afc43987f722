"""Cascading facet options for the filter controls. Each facet is narrowed only by the controls before it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.dashboard.filters import FILTERABLE_COLUMNS, FilterSet
from stoplake.functions.constants import literal_array
from stoplake.functions.measures import sum_columns
from stoplake.operators.counting import ranking_order, top_per_group, with_position
from stoplake.operators.frames import filter_not_null, union_all
from stoplake.schema import DAY_PARTS
from stoplake.workspace import materialize

UNLIMITED_FACETS = ("sub_agency", "violation_type", "gender", "race")
MAX_MAKE_OPTIONS = 30


def get_date_bounds(stops: DataFrame) -> DataFrame:
    """Return the earliest and latest stop dates, which bound the selectable date range."""
    return stops.agg(*_date_bound_aggregates())


def top_makes(stops: DataFrame, filters: FilterSet) -> DataFrame:
    """Return each filter's most frequent makes with counts, applying only the predicates that precede ``make``."""
    makes = _get_top_makes(
        _sum_counts_by_filter(_count_by_mask(stops, filters, ["make"]), filters)
    )
    return makes.select("filter_id", "position", F.col("value").alias("make"), "total")


def options(stops: DataFrame, filters: FilterSet) -> DataFrame:
    """Return the facet options, with one ``value`` per filter, ``facet`` and ``position``."""
    mask_counts = materialize(
        _count_by_mask(stops, filters, [*UNLIMITED_FACETS, "make"]), "facet-counts"
    )
    counts = _sum_counts_by_filter(mask_counts, filters)
    is_make = F.col("facet") == "make"
    alphabetical_options = with_position(
        counts.filter(~is_make), ["filter_id", "facet"], ["value"]
    )
    all_options = union_all(
        [
            alphabetical_options,
            _get_top_makes(counts.filter(is_make)),
            _build_static_facets(mask_counts, filters),
        ]
    )
    return all_options.select("filter_id", "facet", "position", "value")


def _build_static_facets(mask_counts: DataFrame, filters: FilterSet) -> DataFrame:
    """Build the date bounds and time-of-day options, which are the same for every filter."""
    date_bounds = F.array(F.min("min_date"), F.max("max_date")).cast("array<string>")
    options_by_facet = F.create_map(
        F.lit("date"), date_bounds, F.lit("time_of_day"), literal_array(DAY_PARTS)
    )
    return (
        mask_counts.agg(options_by_facet.alias("lists"))
        .select(F.explode("lists").alias("facet", "choices"))
        .select("facet", F.posexplode("choices").alias("index", "value"))
        .filter(F.isnotnull("value"))
        .withColumn("position", F.col("index") + 1)
        .withColumn("filter_id", F.explode(filters.id_array))
    )


def _count_by_mask(
    stops: DataFrame, filters: FilterSet, facets: Sequence[str]
) -> DataFrame:
    """Count all facet values in a single scan, grouped by the bitmask of each facet's preceding predicates.

    No rows are filtered out, so the same aggregation also provides the overall date bounds.
    """
    masks = {
        facet: filters.mask(FILTERABLE_COLUMNS[: FILTERABLE_COLUMNS.index(facet)])
        for facet in facets
    }
    facet_structs = (
        F.struct(masks[facet].alias("mask"), stops[facet].alias("value")).alias(facet)
        for facet in facets
    )
    unpivoted_df = stops.select("date_of_stop", *facet_structs).unpivot(
        "date_of_stop", list(facets), "facet", "entry"
    )
    return unpivoted_df.groupBy("facet", "entry.mask", "entry.value").agg(
        F.count("*").alias("total"), *_date_bound_aggregates()
    )


def _date_bound_aggregates() -> list[Column]:
    return [
        F.min("date_of_stop").alias("min_date"),
        F.max("date_of_stop").alias("max_date"),
    ]


def _sum_counts_by_filter(mask_counts: DataFrame, filters: FilterSet) -> DataFrame:
    counts = filters.expand(filter_not_null(mask_counts, "value"))
    return counts.groupBy("filter_id", "facet", "value").agg(*sum_columns("total"))


def _get_top_makes(make_counts: DataFrame) -> DataFrame:
    return top_per_group(
        make_counts, ["filter_id"], ranking_order("total", "value"), MAX_MAKE_OPTIONS
    )
