"""Geospatial analysis of violations and accidents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.functions.geo import (
    degrees,
    has_valid_coordinates,
    grid_cell_columns,
    mercator_x,
    mercator_y,
)
from stoplake.functions.measures import (
    count_flagged,
    is_set,
    integer_divide,
    sum_columns,
)
from stoplake.operators.components import with_components
from stoplake.operators.counting import (
    ranking_order,
    ranked_counts,
    top_per_group,
    with_group_aggregate,
)
from stoplake.operators.frames import filter_not_null
from stoplake.operators.geometric_median import geometric_medians
from stoplake.operators.medians import median_positions
from stoplake.operators.proximity import join_within_distance
from stoplake.workspace import materialize

ZOOM_LEVELS = (10, 11, 12, 13)
CELLS_PER_TILE = 32
CLUSTER_CELLS_PER_DEGREE = 200

# Row stride used to encode a grid cell as a single row-major ID.
_GRID_ROW_STRIDE = 1 << 32


def build_heat_map_tiles(
    stops: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Count points per 8-pixel web map tile cell, with ``intensity`` normalized to 0-1 per zoom level.

    Points are projected and counted once at the highest zoom level, then rolled up to the lower levels.
    """
    max_zoom = max(zoom_levels)
    grid_size = CELLS_PER_TILE << max_zoom
    max_zoom_counts = (
        stops.filter(has_valid_coordinates())
        .groupBy(
            mercator_x("longitude", grid_size).alias("x"),
            mercator_y("latitude", grid_size).alias("y"),
        )
        .agg(F.count("*").alias("total"))
    )
    scale_factor = F.pow(2.0, max_zoom - F.col("zoom"))
    cell_counts = (
        max_zoom_counts.withColumn("zoom", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            "zoom",
            *(
                F.floor(F.col(axis) / scale_factor).cast("int").alias(f"cell_{axis}")
                for axis in "xy"
            ),
        )
        .agg(*sum_columns("total"))
    )
    max_total_by_zoom = F.broadcast(
        cell_counts.groupBy("zoom").agg(F.max("total").alias("highest"))
    )
    return cell_counts.join(max_total_by_zoom, "zoom").select(
        "zoom",
        "cell_x",
        "cell_y",
        *(
            integer_divide(F.col(f"cell_{axis}"), CELLS_PER_TILE)
            .cast("int")
            .alias(f"tile_{axis}")
            for axis in "xy"
        ),
        "total",
        (F.col("total") / F.col("highest")).alias("intensity"),
    )


def find_accident_clusters(
    stops: DataFrame, cells_per_degree: int = CLUSTER_CELLS_PER_DEGREE
) -> DataFrame:
    """Cluster adjacent grid cells whose accident count exceeds the mean across cells with accidents."""
    accidents = stops.filter(is_set("accident") & has_valid_coordinates())
    cell_counts = accidents.groupBy(*grid_cell_columns(cells_per_degree)).agg(
        F.count("*").alias("accidents")
    )
    # Integer division is safe: an integer exceeds the mean if and only if it exceeds the floor of the mean.
    dense_cells = (
        with_group_aggregate(
            cell_counts, [], "usual", integer_divide(F.sum("accidents"), F.count("*"))
        )
        .filter(F.col("accidents") > F.col("usual"))
        .withColumn("cell", F.col("lat_cell") * _GRID_ROW_STRIDE + F.col("lon_cell"))
    )
    dense_cells = materialize(dense_cells, "dense-cells")

    forward_neighbours = (
        F.col("cell") + offset
        for offset in (1, _GRID_ROW_STRIDE - 1, _GRID_ROW_STRIDE, _GRID_ROW_STRIDE + 1)
    )
    candidate_edges = dense_cells.select(
        F.col("cell").alias("origin"),
        F.explode(F.array(*forward_neighbours)).alias("cell"),
    )
    clustered_cells = with_components(
        dense_cells, "cell", candidate_edges.join(dense_cells, "cell", "left_semi")
    )

    min_cell = F.min(F.struct("lat_cell", "lon_cell"))
    agg_exprs = {
        "cluster_lat_cell": min_cell["lat_cell"],
        "cluster_lon_cell": min_cell["lon_cell"],
        "cluster_cells": F.count("*"),
        "cluster_accidents": F.sum("accidents"),
    }
    cluster_stats = clustered_cells.groupBy("component").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return clustered_cells.join(cluster_stats, "component").select(
        "lat_cell", "lon_cell", "accidents", *agg_exprs
    )


def summarize_risk_zones(
    stops: DataFrame, n: int = 20, radius_metres: float = 500
) -> DataFrame:
    """Aggregate stops near the top ``n`` accident locations, matching by distance regardless of location name."""
    points = stops.filter(has_valid_coordinates())
    accidents = points.filter(is_set("accident"))
    top_locations = F.broadcast(ranked_counts(accidents, "location", n))
    medians = median_positions(
        accidents.join(top_locations, "location", "left_semi"), "location"
    )
    zones = medians.select("location", degrees("latitude"), degrees("longitude"))
    zones = materialize(zones.toDF("zone", "center_lat", "center_lon"), "zones")

    agg_exprs = {
        "nearby_rows": F.count("*"),
        "nearby_accidents": count_flagged("accident"),
        "nearby_locations": F.count_distinct("location"),
    }
    nearby_points = join_within_distance(points, zones, radius_metres, few_centres=True)
    counts = nearby_points.groupBy("zone").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return (
        zones.join(counts, "zone", "left")
        .fillna(0, list(agg_exprs))
        .withColumnRenamed("zone", "location")
    )


def fill_missing_coordinates(stops: DataFrame) -> DataFrame:
    """Return rows with missing or invalid coordinates, imputed with their location's median where available."""
    invalid_rows = stops.filter(~has_valid_coordinates().eqNullSafe(True)).select(
        "id", "location"
    )
    locations_to_impute = materialize(
        filter_not_null(invalid_rows, "location").select("location").distinct(),
        "unplaced-locations",
    )
    valid_points = stops.filter(has_valid_coordinates()).join(
        locations_to_impute, "location", "left_semi"
    )
    medians = materialize(
        median_positions(valid_points, "location"), "typical-positions"
    )
    return invalid_rows.join(medians, "location", "left").select(
        "id",
        "location",
        "latitude",
        "longitude",
        F.zeroifnull("points").alias("donors"),
    )


def compute_location_medians(stops: DataFrame) -> DataFrame:
    """Compute each location's geometric median in unprojected degrees. Unlike the mean, it is robust to outliers."""
    return geometric_medians(
        stops.filter(has_valid_coordinates()), "location", "latitude", "longitude"
    )


def rank_locations_by_accident_risk(
    stops: DataFrame, n: int = 20, z: float = 1.96
) -> DataFrame:
    """Return the top ``n`` locations by accident risk for each sub-agency.

    ``risk`` is the Wilson lower bound of the accident rate, which keeps small samples from ranking first by chance.
    """
    total = F.col("total").cast("double")
    rate = F.col("accidents") / total
    margin = z * F.sqrt(rate * (1 - rate) / total + z * z / (4 * total * total))
    scored_locations = (
        filter_not_null(stops, "sub_agency", "location")
        .groupBy("sub_agency", "location")
        .agg(F.count("*").alias("total"), count_flagged("accident").alias("accidents"))
        .filter(F.col("accidents") > 0)
        .withColumn("risk", (rate + z * z / (2 * total) - margin) / (1 + z * z / total))
    )
    return top_per_group(
        scored_locations, ["sub_agency"], ranking_order("risk", "location"), n
    )
