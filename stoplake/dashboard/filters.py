"""Dashboard filters, applied individually or batched into a single scan."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, reduce
from itertools import batched
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stoplake.functions.times import literal_date, month_number
from stoplake.operators.frames import union_all
from stoplake.operators.paging import DEFAULT_PAGE_SIZE, PageRequest
from stoplake.schema import MONTH_PARTITION

# Maps each value-filtered column to its field in the filter state table, in facet cascade order.
FILTER_LIST_FIELDS = {
    "sub_agency": "sub_agencies",
    "violation_type": "violation_types",
    "gender": "genders",
    "race": "races",
    "make": "makes",
    "time_of_day": "times_of_day",
}
FILTERABLE_COLUMNS = ("date_of_stop", *FILTER_LIST_FIELDS)

DEFAULT_DISPLAY_COLUMNS = (
    "date_of_stop",
    "time_of_stop",
    "sub_agency",
    "description",
    "location",
    "violation_type",
    "race",
    "gender",
    "make",
    "model",
    "accident",
    "fatal",
    "arrest_type",
)

# Each filter uses one bit of a signed 64-bit mask.
FILTERS_PER_SCAN = 63


@dataclass(frozen=True)
class FilterState:
    """A dashboard filter: a date range, allowed values per column and explorer display settings.

    The date range is inclusive and applies only if both bounds are set. Empty value lists are ignored. Strings must
    match exactly, and null never satisfies an active predicate.
    """

    filter_id: int = 0
    start_date: date | None = None
    end_date: date | None = None
    values: Mapping[str, Sequence[str | None]] = field(default_factory=dict)
    shown_columns: Sequence[str | None] = DEFAULT_DISPLAY_COLUMNS
    page: PageRequest = field(default_factory=PageRequest)

    def __post_init__(self):
        if unknown_columns := sorted(set(self.values) - set(FILTER_LIST_FIELDS)):
            raise ValueError(
                f"No value filter exists for {', '.join(unknown_columns)}; choose from {', '.join(FILTER_LIST_FIELDS)}."
            )

    @classmethod
    def from_row(cls, row: Row) -> "FilterState":
        """Create a filter from a row of the filter state table."""
        return cls(
            row.filter_id,
            row.start_date,
            row.end_date,
            {column: row[name] or () for column, name in FILTER_LIST_FIELDS.items()},
            row.shown_columns or (),
            PageRequest(row.page_number or 1, row.page_size or DEFAULT_PAGE_SIZE),
        )

    def tests(self, column: str) -> bool:
        """Return whether this filter has an active predicate on ``column``."""
        if column == "date_of_stop":
            return self.start_date is not None and self.end_date is not None
        return bool(self.values.get(column))

    def allowed(self, column: str) -> list[str]:
        """Return the sorted, distinct, non-null values allowed for ``column``."""
        return sorted(set(self.values[column]) - {None})

    def apply(self, stops: DataFrame) -> DataFrame:
        """Return the matching rows, skipping predicates on columns missing from ``stops``.

        All predicates are pushed down to the scan, and a date range prunes the warehouse's month partitions.
        """
        predicates = [
            self._test(column)
            for column in FILTERABLE_COLUMNS
            if self.tests(column) and column in stops.columns
        ]
        if self.tests("date_of_stop") and MONTH_PARTITION in stops.columns:
            predicates.append(
                F.col(MONTH_PARTITION).between(
                    *map(
                        month_number,
                        (literal_date(self.start_date), literal_date(self.end_date)),
                    )
                )
            )
        return stops.filter(reduce(and_, predicates)) if predicates else stops

    def columns_in(self, available_columns: Sequence[str]) -> list[str]:
        """Return the display columns present in ``available_columns``, deduplicated with order preserved."""
        return [
            name
            for name in dict.fromkeys(self.shown_columns)
            if name in available_columns
        ]

    def _test(self, column: str) -> Column:
        if column == "date_of_stop":
            return _in_date_range(self.start_date, self.end_date)
        return F.col(column).isin(self.allowed(column))


@dataclass(frozen=True)
class FilterSet:
    """A batch of up to 63 filters evaluated together, without joining filters to rows.

    Each filtered column is evaluated once to get a bitmask of matching filters; the row's mask is their bitwise AND.
    Grouping by mask first aggregates each row only once, regardless of how many filters it matches.
    """

    states: tuple[FilterState, ...]

    def __post_init__(self):
        if len(self.states) > FILTERS_PER_SCAN:
            raise ValueError(
                f"A filter set holds at most {FILTERS_PER_SCAN} filters; use filter_sets for more."
            )

    def ids(self, spark: SparkSession) -> DataFrame:
        """Return one ``filter_id`` row per filter, for results that must include filters with no matches."""
        return spark.range(1, numPartitions=1).select(
            F.explode(self.id_array).alias("filter_id")
        )

    @cached_property
    def id_array(self) -> Column:
        """The array of filter IDs, in bit order."""
        return F.lit([state.filter_id for state in self.states]).cast("array<bigint>")

    def mask(self, columns: Sequence[str]) -> Column:
        """Return the bitmask of filters that a row matches, evaluating only the predicates on ``columns``."""
        column_masks = [
            bitmask for column, bitmask in self._passes.items() if column in columns
        ]
        return reduce(
            lambda left, right: left.bitwiseAND(right),
            column_masks,
            F.lit(self._all_bits).cast("bigint"),
        )

    def with_mask(self, stops: DataFrame) -> DataFrame:
        """Add ``mask``, pushing down a pre-filter to skip rows that no filter could match."""
        return self._envelope.apply(stops).withColumn("mask", self.mask(stops.columns))

    def expand(self, masked_df: DataFrame) -> DataFrame:
        """Explode each row into one row per matching filter, replacing ``mask`` with ``filter_id``."""
        exploded_df = masked_df.select(
            F.posexplode(self.id_array).alias("bit", "filter_id"), "*"
        )
        return exploded_df.filter(F.getbit("mask", "bit") == 1).drop("mask", "bit")

    @property
    def _all_bits(self) -> int:
        return (1 << len(self.states)) - 1

    @cached_property
    def _passes(self) -> dict[str, Column]:
        """A mapping from each filtered column to the bitmask of filters that its value satisfies."""
        masks_by_column = {}
        for column in FILTERABLE_COLUMNS:
            states_by_bit = {
                1 << index: state
                for index, state in enumerate(self.states)
                if state.tests(column)
            }
            if states_by_bit:
                match_mask = (
                    _date_bitmask(states_by_bit)
                    if column == "date_of_stop"
                    else _value_bitmask(column, states_by_bit)
                )
                masks_by_column[column] = match_mask.bitwiseOR(
                    self._all_bits - sum(states_by_bit)
                )
        return masks_by_column

    @cached_property
    def _envelope(self) -> FilterState:
        """The most selective single filter that retains every row matched by any filter in the set."""
        common_columns = [
            column
            for column in FILTERABLE_COLUMNS
            if self.states and all(s.tests(column) for s in self.states)
        ]
        values = {
            column: [value for state in self.states for value in state.values[column]]
            for column in common_columns
            if column in FILTER_LIST_FIELDS
        }
        if "date_of_stop" not in common_columns:
            return FilterState(values=values)
        start = min(state.start_date for state in self.states)
        end = max(state.end_date for state in self.states)
        return FilterState(start_date=start, end_date=end, values=values)


type PerFilterTable = Callable[[DataFrame, FilterSet], DataFrame]


def matching_rows(stops: DataFrame, filters: FilterSet) -> DataFrame:
    """Return one row per matching (filter, stop) pair."""
    return filters.expand(filters.with_mask(stops))


def iter_filter_sets(saved_filters: DataFrame) -> Iterator[FilterSet]:
    """Iterate over a filter state table in batches of ``FILTERS_PER_SCAN``. An empty table yields one empty set."""
    first_rows = saved_filters.limit(FILTERS_PER_SCAN + 1).collect()
    batches = (
        [first_rows]
        if len(first_rows) <= FILTERS_PER_SCAN
        else batched(saved_filters.toLocalIterator(), FILTERS_PER_SCAN)
    )
    return (FilterSet(tuple(map(FilterState.from_row, rows))) for rows in batches)


def build_for_all_filters(
    stops: DataFrame, saved_filters: DataFrame, build_table: PerFilterTable
) -> DataFrame:
    """Build a per-filter table for each batch of saved filters and union the results."""
    return union_all(
        build_table(stops, filters) for filters in iter_filter_sets(saved_filters)
    )


def _date_bitmask(states_by_bit: Mapping[int, FilterState]) -> Column:
    """Return the bitmask of filters whose date range contains the row's date."""
    masks_by_range = defaultdict(int)
    for bit, state in states_by_bit.items():
        masks_by_range[state.start_date, state.end_date] |= bit
    mask_exprs = (
        F.when(_in_date_range(*date_range), bitmask).otherwise(0)
        for date_range, bitmask in masks_by_range.items()
    )
    return reduce(lambda left, right: left.bitwiseOR(right), mask_exprs)


def _value_bitmask(column: str, states_by_bit: Mapping[int, FilterState]) -> Column:
    """Return the bitmask of filters that allow the row's value. Values with the same mask share one predicate."""
    masks_by_value = defaultdict(int)
    values_by_mask = defaultdict(list)
    for bit, state in states_by_bit.items():
        for value in state.allowed(column):
            masks_by_value[value] |= bit
    for value, bitmask in masks_by_value.items():
        values_by_mask[bitmask].append(value)

    value_col = F.col(column)
    mask_expr = F.when(value_col.isNull(), 0)
    for bitmask, values in values_by_mask.items():
        mask_expr = mask_expr.when(value_col.isin(values), bitmask)
    return mask_expr.otherwise(0)


def _in_date_range(start: date, end: date) -> Column:
    return F.col("date_of_stop").between(literal_date(start), literal_date(end))
