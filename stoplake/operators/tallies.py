"""Pre-aggregated counts shared across reports: one scan counts rows per grouping set, and reports sum the counts."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.functions.measures import ROW_WEIGHT_COLUMN
from stoplake.operators.counting import aggregate_grouping_sets
from stoplake.sources import files
from stoplake.sources.datasets import overwrite_partitioned
from stoplake.workspace import scratch_path

# Up to this size on disk, grouping and sorting the counts in a single task is faster than two shuffles.
_SINGLE_TASK_BYTES = 4 << 20


@dataclass(frozen=True)
class Tallies:
    """Materialized row counts for every distinct value combination in each of the grouping ``sets``."""

    sets: tuple[tuple[str, ...], ...]
    counts: DataFrame
    path: str

    @classmethod
    def count(cls, df: DataFrame, grouping_sets: Sequence[Sequence[str]]) -> "Tallies":
        """Compute and store the counts for all grouping sets in one scan, ignoring columns missing from ``df``."""
        filtered_sets = (
            tuple(name for name in names if name in df.columns)
            for names in grouping_sets
        )
        valid_sets = tuple(filter(None, dict.fromkeys(filtered_sets))) or (
            tuple(df.columns[:1]),
        )
        path = scratch_path(df.sparkSession, "tallies")
        counts = aggregate_grouping_sets(
            df, valid_sets, F.count("*").alias(ROW_WEIGHT_COLUMN)
        )
        return cls(valid_sets, overwrite_partitioned(counts, path, "set_no"), path)

    def of(self, columns: Collection[str]) -> DataFrame:
        """Return weighted rows for a report that counts only by ``columns``. One grouping set must contain them all."""
        selected_cols = [name for name in columns if name in self.counts.columns]
        set_no = next(
            index
            for index, names in enumerate(self.sets)
            if set(selected_cols) <= set(names)
        )
        counts = self.counts.filter(F.col("set_no") == set_no).select(
            *selected_cols, ROW_WEIGHT_COLUMN
        )
        size_bytes = files.total_bytes(
            counts.sparkSession, f"{self.path}/set_no={set_no}"
        )
        return counts.coalesce(1) if size_bytes <= _SINGLE_TASK_BYTES else counts
