"""Datasets for the map tab: sampled points, map centres and a density grid of all points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.dashboard.filters import FilterSet, matching_rows
from stoplake.functions.geo import degrees, has_valid_coordinates, grid_cell_columns
from stoplake.functions.measures import sum_columns
from stoplake.operators.counting import aggregate_grouping_sets
from stoplake.operators.frames import filter_not_null, union_all
from stoplake.operators.sampling import sampling_band, sample_per_group
from stoplake.workspace import materialize

SAMPLE_SIZE = 15_000
SAMPLE_SEED = 42
CELLS_PER_DEGREE = 100


def filter_valid_coordinates(stops: DataFrame) -> DataFrame:
    """Return the rows with valid coordinates."""
    return stops.filter(has_valid_coordinates())


def point_sample(
    stops: DataFrame,
    filters: FilterSet,
    n: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    band_sizes: DataFrame | None = None,
) -> DataFrame:
    """Sample up to ``n`` points per filter, keyed on ``id``. ``population`` is the count before sampling."""
    sample_df = sample_per_group(
        matching_rows(filter_valid_coordinates(stops), filters),
        ["filter_id"],
        "id",
        n,
        seed,
        band_sizes,
    )
    return sample_df.select(
        "filter_id", "id", degrees("latitude"), degrees("longitude"), "population"
    )


def compute_map_centers(sample_df: DataFrame, filters: FilterSet) -> DataFrame:
    """Compute each filter's centroid from a ``point_sample`` result, with sampled and eligible point counts."""
    padded_df = union_all([sample_df, filters.ids(sample_df.sparkSession)])
    return padded_df.groupBy("filter_id").agg(
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"),
        F.count("id").alias("sampled"),
        F.zeroifnull(F.max("population")).alias("eligible"),
    )


def density_grid(
    stops: DataFrame, filters: FilterSet, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Count points per filter in each non-empty grid cell."""
    masked_df = filters.with_mask(filter_valid_coordinates(stops))
    mask_counts = masked_df.groupBy("mask", *grid_cell_columns(cells_per_degree)).agg(
        F.count("*").alias("total")
    )
    return (
        filters.expand(mask_counts)
        .groupBy("filter_id", "lat_cell", "lon_cell")
        .agg(*sum_columns("total"))
    )


def build_grid_and_sample(
    stops: DataFrame, filters: FilterSet
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``density_grid`` and ``point_sample``, using one scan for counts and another to fetch the points."""
    points = filters.with_mask(filter_valid_coordinates(stops)).select(
        "mask", *grid_cell_columns(CELLS_PER_DEGREE), sampling_band("id", SAMPLE_SEED)
    )
    mask_col, *cell_cols, band_col = points.columns
    mask_counts = aggregate_grouping_sets(
        points,
        [(mask_col, *cell_cols), (mask_col, band_col)],
        F.count("*").alias("total"),
    )
    filter_counts = (
        filters.expand(mask_counts)
        .groupBy("filter_id", *cell_cols, band_col)
        .agg(*sum_columns("total"))
    )
    counts = materialize(filter_counts, "map-counts")
    sample_df = point_sample(
        stops, filters, band_sizes=filter_not_null(counts, band_col)
    )
    return filter_not_null(counts, *cell_cols).drop(band_col), materialize(
        sample_df, "map-sample"
    )
