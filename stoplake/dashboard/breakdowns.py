"""Per-filter row counts for every dashboard chart dimension, computed in a single scan."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.dashboard.filters import FilterSet
from stoplake.functions.measures import count_flagged, sum_columns
from stoplake.operators.counting import aggregate_grouping_sets
from stoplake.operators.frames import union_all
from stoplake.operators.paging import key_range_label
from stoplake.workspace import materialize

type Split = tuple[str, ...]


@dataclass(frozen=True)
class Breakdowns:
    """Materialized row and flag counts per filter and grouping set (``splits``). Nulls form their own group."""

    filters: FilterSet
    splits: tuple[Split, ...]
    flags: tuple[str, ...]
    counts: DataFrame

    @classmethod
    def count(
        cls,
        stops: DataFrame,
        filters: FilterSet,
        tables: Iterable["CountedTable"],
        for_paging: bool = False,
    ) -> "Breakdowns":
        """Compute the counts required by ``tables``, plus ``id_ranges`` if ``for_paging`` is set.

        Rows are pre-aggregated by bitmask, so only the counts are exploded per filter.
        """
        tables, masked_df = list(tables), filters.with_mask(stops)
        grouping_sets = tuple(
            dict.fromkeys(group_cols for table in tables for group_cols in table.splits)
        )
        flags = tuple(dict.fromkeys(flag for table in tables for flag in table.flags))
        bound_exprs = (
            [F.min("low").alias("low"), F.max("high").alias("high")]
            if for_paging
            else []
        )
        if for_paging:
            masked_df = masked_df.withColumns(
                {
                    "id_range": key_range_label("id"),
                    "low": F.col("id"),
                    "high": F.col("id"),
                }
            )
            grouping_sets += (("id_range",),)
        mask_counts = aggregate_grouping_sets(
            masked_df,
            [("mask", *group_cols) for group_cols in grouping_sets],
            F.count("*").alias("total"),
            *(count_flagged(flag).alias(flag) for flag in flags),
            *bound_exprs,
        )
        columns = dict.fromkeys(
            column for group_cols in grouping_sets for column in group_cols
        )
        grouped_by_filter = filters.expand(mask_counts).groupBy(
            "filter_id", "set_no", *columns
        )
        return cls(
            filters,
            grouping_sets,
            flags,
            materialize(
                grouped_by_filter.agg(*sum_columns("total", *flags), *bound_exprs),
                "breakdowns",
            ),
        )

    def id_ranges(self) -> DataFrame:
        """Return the row count (``total``) and min/max matching ID (``low``, ``high``) per filter and ID range."""
        return self.counts.filter(F.col("set_no") == self.splits.index(("id_range",)))

    def by(self, *group_cols: str) -> DataFrame:
        """Return ``filter_id``, the grouping columns, ``total`` and one count per flag, named after the flag."""
        group_counts = self.counts.filter(
            F.col("set_no") == self.splits.index(group_cols)
        )
        return group_counts.select("filter_id", *group_cols, "total", *self.flags)

    def padded(self, *group_cols: str) -> DataFrame:
        """Return ``by()`` plus a null-filled row per filter, so aggregations include filters with no matches."""
        return union_all(
            [self.by(*group_cols), self.filters.ids(self.counts.sparkSession)]
        )


@dataclass(frozen=True)
class CountedTable:
    """A dashboard table that ``build`` derives solely from the counts for ``splits`` and ``flags``."""

    build: Callable[[Breakdowns], DataFrame]
    splits: tuple[Split, ...]
    flags: tuple[str, ...] = ()

    def __call__(self, stops: DataFrame, filters: FilterSet) -> DataFrame:
        """Compute this table independently, reading only the required columns."""
        return self.build(Breakdowns.count(stops, filters, [self]))
