"""Cluster accidents into compact geographic zones using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.functions.geo import degrees, has_valid_coordinates
from stoplake.functions.measures import is_set
from stoplake.operators.frames import local_frame
from stoplake.operators.medians import median_positions
from stoplake.workspace import materialize

# Points further than this from the median on either axis are data entry errors and would each form their own cluster.
OUTLIER_THRESHOLD_DEGREES = 1

type Position = tuple[float, float]


def assign_accident_zones(
    df: DataFrame, num_zones: int = 20, seed: int = 42
) -> DataFrame:
    """Return the nearest cluster's zone number and center for each accident with valid, non-outlier coordinates."""
    accidents_df = df.filter(is_set("accident") & has_valid_coordinates()).select(
        "id", "latitude", "longitude"
    )
    median = median_positions(
        accidents_df.withColumn("county", F.lit(0)), "county"
    ).first()
    centers = []
    if median:
        for axis in ("latitude", "longitude"):
            accidents_df = accidents_df.filter(
                F.abs(F.col(axis) - median[axis]) <= OUTLIER_THRESHOLD_DEGREES
            )
        centers = fit_centers(accidents_df, num_zones, seed)
    if not centers:
        return local_frame(
            df.sparkSession,
            [],
            "id bigint, zone int, center_lat double, center_lon double",
        )
    assigned_df = accidents_df.withColumn("nearest", _nearest_center(centers))
    return assigned_df.select(
        "id", "nearest.zone", "nearest.center_lat", "nearest.center_lon"
    )


def fit_centers(points_df: DataFrame, k: int, seed: int) -> list[Position]:
    """Return ``k`` cluster centers sorted south to north, or all distinct positions if there are at most ``k``."""
    positions_df = points_df.groupBy(degrees("latitude"), degrees("longitude")).agg(
        F.count("*").alias("weight")
    )
    positions_df = materialize(positions_df, "positions")
    centers = [
        (row.latitude, row.longitude) for row in positions_df.limit(k + 1).collect()
    ]
    if len(centers) > k:
        features_df = positions_df.withColumn(
            "features", array_to_vector(F.array("latitude", "longitude"))
        )
        kmeans = KMeans(
            k=k, weightCol="weight", seed=seed, initSteps=3, maxIter=50, tol=1e-7
        )
        centers = [
            tuple(map(float, center))
            for center in kmeans.fit(features_df).clusterCenters()
        ]
        # Initialization favours distant points, so a few extreme ones can result in fewer than k centers.
        while len(centers) < k:
            farthest = positions_df.orderBy(
                _nearest_center(centers)["distance"].desc(), "latitude", "longitude"
            ).first()
            centers.append((farthest.latitude, farthest.longitude))
    return sorted(centers)


def _nearest_center(centers: list[Position]) -> Column:
    latitude = degrees("latitude")
    longitude = degrees("longitude")
    candidates = (
        F.struct(
            F.hypot(latitude - lat, longitude - lon),
            F.lit(zone),
            F.lit(lat),
            F.lit(lon),
        )
        for zone, (lat, lon) in enumerate(centers)
    )
    nearest = F.array_min(F.array(*candidates))
    return nearest.cast(
        "struct<distance: double, zone: int, center_lat: double, center_lon: double>"
    )
