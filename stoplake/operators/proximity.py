"""Spatial distance joins implemented as equi-joins on grid cells."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.functions.geo import (
    EARTH_RADIUS_METRES,
    degrees,
    distance_metres,
    grid_cell,
    grid_cell_columns,
)
from stoplake.operators.frames import with_shuffle_hint
from stoplake.schema import LATITUDE_RANGE


def join_within_distance(
    points: DataFrame,
    centres: DataFrame,
    radius_metres: float,
    *join_keys: str,
    few_centres: bool = False,
) -> DataFrame:
    """Join points to the centres within ``radius_metres`` that also match on ``join_keys``.

    Points need ``latitude`` and ``longitude``; centres need ``center_lat`` and ``center_lon``. The result has the
    columns of both plus ``distance``. Cells are wider than the radius at every plausible latitude, so each centre is
    compared only with points in its own cell and the eight adjacent ones. Both sides are shuffled by default; set
    ``few_centres`` to broadcast the centres when they are known to be few.
    """
    max_radius_degrees = math.degrees(radius_metres / EARTH_RADIUS_METRES) / math.cos(
        math.radians(max(LATITUDE_RANGE) + 1)
    )
    cells_per_degree = math.floor(1 / max_radius_degrees)
    if cells_per_degree < 1:
        raise ValueError(
            f"A reach of {radius_metres} metres is wider than a map cell can be."
        )

    def explode_nearby_cells(coordinate: str) -> Column:
        cell = grid_cell(coordinate, cells_per_degree)
        return F.explode(F.array(cell - 1, cell, cell + 1))

    search_cells = centres.withColumn("lat_cell", explode_nearby_cells("center_lat"))
    search_cells = search_cells.withColumn(
        "lon_cell", explode_nearby_cells("center_lon")
    )
    return (
        points.select("*", *grid_cell_columns(cells_per_degree))
        .join(
            (
                F.broadcast(search_cells)
                if few_centres
                else with_shuffle_hint(search_cells)
            ),
            [*join_keys, "lat_cell", "lon_cell"],
        )
        .withColumn(
            "distance",
            distance_metres(
                *map(degrees, ("latitude", "longitude", "center_lat", "center_lon"))
            ),
        )
        .filter(F.col("distance") <= radius_metres)
        .drop("lat_cell", "lon_cell")
    )
