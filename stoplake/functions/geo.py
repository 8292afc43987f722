"""Geospatial expressions for coordinates, grid cells and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stoplake.schema import COORDINATE_TYPE, LATITUDE_RANGE, LONGITUDE_RANGE

EARTH_RADIUS_METRES = 6_371_000


def has_valid_coordinates() -> Column:
    """Check that both coordinates are in range. Returns null if one is null and neither is out of range."""
    return F.col("latitude").between(*LATITUDE_RANGE) & F.col("longitude").between(
        *LONGITUDE_RANGE
    )


def degrees(coordinate: str) -> Column:
    """Cast a coordinate to double, keeping its column name."""
    return F.col(coordinate).cast("double").alias(coordinate)


def grid_cell(coordinate: str, cells_per_degree: int) -> Column:
    """Return the grid cell index along one axis. Decimal arithmetic keeps boundary points in the correct cell."""
    return F.floor(F.col(coordinate).cast(COORDINATE_TYPE) * cells_per_degree).cast(
        "int"
    )


def grid_cell_columns(cells_per_degree: int) -> list[Column]:
    """Return the ``lat_cell`` and ``lon_cell`` columns for a row's coordinates."""
    return [
        grid_cell("latitude", cells_per_degree).alias("lat_cell"),
        grid_cell("longitude", cells_per_degree).alias("lon_cell"),
    ]


def mercator_x(longitude: str, grid_size: int) -> Column:
    """Return the Web Mercator x index in a global grid that is ``grid_size`` cells wide."""
    return F.floor(grid_size * (degrees(longitude) + 180) / 360).cast("int")


def mercator_y(latitude: str, grid_size: int) -> Column:
    """Return the Web Mercator y index, increasing from north to south."""
    lat_radians = F.radians(latitude)
    return F.floor(
        grid_size
        * (1 - F.ln(F.tan(lat_radians) + 1 / F.cos(lat_radians)) / math.pi)
        / 2
    ).cast("int")


def distance_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat_term = F.sin(F.radians(lat_a - lat_b) / 2) ** 2
    lon_term = (
        F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * F.sin(F.radians(lon_a - lon_b) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(lat_term + lon_term))
