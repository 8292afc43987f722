"""Pagination in key order. Deep pages cost the same as the first because preceding rows are counted, not sorted."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplake.operators.frames import local_frame

DEFAULT_PAGE_SIZE = 50

# Maximum number of extra rows sorted at each page boundary, and the key bucket resolution of each counting scan.
SORT_LIMIT = 15_000
_BUCKET_BITS = 12


@dataclass(frozen=True)
class Page:
    """A resolved page and the 1-based row range it covers."""

    number: int
    total_pages: int
    total_rows: int
    first_row: int
    last_row: int


@dataclass(frozen=True)
class PageRequest:
    """A 1-based page number, clamped to the valid range, and a page size. Sizes below 1 fall back to the default."""

    number: int = 1
    size: int = DEFAULT_PAGE_SIZE

    def resolve(self, total_rows: int) -> Page:
        """Resolve this request against ``total_rows`` rows. An empty result has a single empty page."""
        size = self.size if self.size >= 1 else DEFAULT_PAGE_SIZE
        total_pages = max(1, (total_rows + size - 1) // size)
        number = min(max(self.number, 1), total_pages)
        return Page(
            number,
            total_pages,
            total_rows,
            (number - 1) * size + 1,
            min(number * size, total_rows),
        )


class _KeyRange(NamedTuple):
    """A group's key range ``[low, high]`` containing row ``row_no``. It has ``size`` rows at offset ``before``."""

    group: int
    low: int
    high: int
    size: int
    before: int
    row_no: int


def key_range_label(key: str) -> Column:
    """Return a range bucket label for an integer key, without needing to know the key distribution.

    Keys with the same sign, bit length and five leading bits share a range, so there are fewer than 2,000 ranges.
    """
    value = F.col(key).cast("bigint")
    shift = F.greatest(
        F.length(F.bin(F.when(value < 0, F.bitwise_not(value)).otherwise(value))) - 5,
        F.lit(0),
    )
    return F.call_function(
        "shiftleft", F.call_function("shiftright", value, shift), shift
    )


def page(df: DataFrame, key: str, request: PageRequest) -> DataFrame:
    """Return one page of ``df`` ordered by the unique integer ``key``, with the columns added by ``paginate``."""
    # Put every row in group 0. A plain literal would be constant-folded, leaving the group joins without a join key.
    grouped_df = df.withColumn("_all", F.explode(F.lit([0])))
    return (
        paginate(grouped_df, "_all", key, {0: request}).drop("_all").orderBy("row_no")
    )


def paginate(
    df: DataFrame,
    group_col: str,
    key: str,
    requests: Mapping[int, PageRequest],
    sort_limit: int = SORT_LIMIT,
    key_ranges: DataFrame | None = None,
) -> DataFrame:
    """Return the requested page of each group, adding ``row_no``, ``page``, ``total_pages`` and ``total_rows``.

    ``group_col`` is an integer column with a request for each of its values, and ``key`` is an integer column that is
    unique within a group. Counting scans over these two columns narrow down each page's boundary keys; the other
    columns are read only for that key range. No scan returns more than two rows per request.

    Pass ``key_ranges`` to reuse precomputed counts: disjoint ranges covering each group's keys, with the group column,
    the ``low`` and ``high`` keys, and the ``total`` row count. Finer ranges require fewer additional scans.
    """
    if key_ranges is None:
        range_aggs = (
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.count("*").alias("total"),
        )
        key_ranges = df.groupBy(group_col).agg(*range_aggs)
    pages, boundaries = [], []
    for group_id, ranges in groupby(
        sorted(key_ranges.select(group_col, "low", "high", "total").collect()),
        itemgetter(0),
    ):
        ranges = list(ranges)
        offsets = list(accumulate((size for *_, size in ranges), initial=0))
        pages.append(requests[group_id].resolve(offsets[-1]))
        for row_no in (pages[-1].first_row, pages[-1].last_row):
            range_index = bisect_left(offsets, row_no) - 1
            boundaries.append(
                _KeyRange(*ranges[range_index], offsets[range_index], row_no)
            )
    while any(
        boundary.size > sort_limit and boundary.low < boundary.high
        for boundary in boundaries
    ):
        boundaries = _narrow_key_ranges(df, group_col, key, boundaries)

    range_rows = [
        (
            start.group,
            start.low,
            end.high,
            start.before,
            start.row_no,
            end.row_no,
            p.number,
            p.total_pages,
            p.total_rows,
        )
        for start, end, p in zip(boundaries[::2], boundaries[1::2], pages, strict=True)
    ]
    row_no = F.col("_before") + F.row_number().over(
        Window.partitionBy(group_col).orderBy(key)
    )
    return (
        _join_key_ranges(
            df,
            group_col,
            key,
            range_rows,
            ("_before", "_first_row", "_last_row", "page", "total_pages", "total_rows"),
        )
        .withColumn("row_no", row_no)
        .filter(F.col("row_no").between(F.col("_first_row"), F.col("_last_row")))
        .drop("_before", "_first_row", "_last_row")
    )


def _narrow_key_ranges(
    df: DataFrame, group_col: str, key: str, boundaries: Sequence[_KeyRange]
) -> list[_KeyRange]:
    """Split each key range into at most 4,097 buckets, count them in one scan, and keep the target row's bucket."""
    # Both boundaries of a page usually share a key range, so deduplicate the ranges before counting.
    ranges = list(dict.fromkeys((b.group, b.low, b.high) for b in boundaries))
    range_rows = [
        (group_id, low, high, index, max(0, (high - low).bit_length() - _BUCKET_BITS))
        for index, (group_id, low, high) in enumerate(ranges)
    ]
    bucket = F.call_function(
        "shiftright", F.col(key).cast("bigint"), F.col("_shift").cast("int")
    )
    buckets = (
        _join_key_ranges(df, group_col, key, range_rows, ("_range", "_shift"))
        .groupBy("_range", bucket)
        .agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.count("*").alias("size"),
        )
        .withColumn(
            "earlier",
            F.sum("size").over(Window.partitionBy("_range").orderBy("low"))
            - F.col("size"),
        )
    )

    targets = [
        (index, ranges.index((b.group, b.low, b.high)), b.row_no - b.before)
        for index, b in enumerate(boundaries)
    ]
    targets_df = F.broadcast(
        local_frame(df.sparkSession, targets, "bracket int, _range bigint, rank bigint")
    )
    matched_df = buckets.join(targets_df, "_range").filter(
        (F.col("rank") - F.col("earlier")).between(1, F.col("size"))
    )
    matched_rows = sorted(
        matched_df.select("bracket", "low", "high", "size", "earlier").collect()
    )
    if len(matched_rows) != len(boundaries):
        raise RuntimeError("The rows changed while a page was being located.")
    return [
        boundary._replace(
            low=low, high=high, size=size, before=boundary.before + offset
        )
        for boundary, (_, low, high, size, offset) in zip(
            boundaries, matched_rows, strict=True
        )
    ]


def _join_key_ranges(
    df: DataFrame,
    group_col: str,
    key: str,
    range_rows: Sequence[tuple],
    extra_cols: Sequence[str],
) -> DataFrame:
    """Range-join ``df`` to ``(group, low, high, *extra values)`` tuples, of which there are at most two per request."""
    schema = ", ".join(
        f"{name} bigint" for name in (group_col, "_low", "_high", *extra_cols)
    )
    # Literal range predicates are pushed down to the scan, allowing it to skip entire row groups.
    predicates = [
        df[key].between(low, high)
        for low, high in sorted({row[1:3] for row in range_rows})
    ]
    return (
        df.filter(reduce(lambda left, right: left | right, predicates, F.lit(False)))
        .join(F.broadcast(local_frame(df.sparkSession, range_rows, schema)), group_col)
        .filter(F.col(key).between(F.col("_low"), F.col("_high")))
        .drop("_low", "_high")
    )
