"""Per-group geometric medians (the position minimizing mean distance to the points) with a guaranteed error bound.

Small groups are solved within tasks, in batches of thousands. Large groups are never collected into one task: their
points are aggregated to the centroids of a polar grid around the current estimate, and the solver runs on those.
Centroids can only underestimate mean distance, so their optimum is a lower bound for checking the estimate. Both paths
share one convergence check, and groups that fail it are refined in another iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.functions.measures import sum_columns
from stoplake.operators.counting import count_by
from stoplake.operators.frames import union_all
from stoplake.workspace import materialize

# Maximum relative error of the returned mean distance against the optimum, apart from rounding error.
TOLERANCE = 9e-4
_ROUNDING_EPSILON = 1e-12
# Maximum number of distinct positions per group to solve in a single task.
TASK_POINT_LIMIT = 50_000

_INITIAL_CELL_ANGLE = 0.04
_SOLVER_TOLERANCE = 1e-5
_SOLVER_STEPS = 300
_FINEST_CELL_ANGLE = 1e-3


def geometric_medians(
    points: DataFrame,
    key: str,
    x: str,
    y: str,
    task_point_limit: int = TASK_POINT_LIMIT,
) -> DataFrame:
    """Compute the geometric median ``x`` and ``y`` per non-null ``key``, with ``points`` (count) and ``mean_distance``."""
    coordinates = points.select(
        key, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    weighted_points = materialize(
        count_by(coordinates, key, "x", "y", total="weight"), "weighted-points"
    )
    groups = weighted_points.groupBy(key).agg(
        F.count("*").alias("positions"),
        _weighted_mean("x").alias("guess_x"),
        _weighted_mean("y").alias("guess_y"),
    )
    large_groups = materialize(
        groups.filter(F.col("positions") > task_point_limit).drop("positions"),
        "crowded-groups",
    )

    small_groups = _solve(
        weighted_points.join(large_groups, key, "left_anti"), [key]
    ).select("*", "best.mean_distance")
    small_groups = materialize(small_groups, "medians")
    has_converged = (
        F.col("mean_distance")
        <= F.col("best.bound") * (1 + TOLERANCE) + _ROUNDING_EPSILON
    )
    results = [
        small_groups.filter(has_converged).select(
            key, "points", "best.x", "best.y", "mean_distance"
        )
    ]
    estimates = large_groups.union(
        small_groups.filter(~has_converged).select(key, "best.x", "best.y")
    )
    cell_angle = _INITIAL_CELL_ANGLE
    while not estimates.isEmpty():
        if cell_angle < _FINEST_CELL_ANGLE:
            raise ArithmeticError(
                f"No position could be proven to be the median of {estimates.first()[key]!r}."
            )
        cells = _polar_cells(weighted_points.join(estimates, key), key, cell_angle)
        iteration_df = _solve(
            cells,
            [key, "guess_x", "guess_y"],
            _weighted_mean("radius").alias("mean_distance"),
        )
        iteration_df = materialize(iteration_df, "medians")
        results.append(
            iteration_df.filter(has_converged).select(
                key, "points", "guess_x", "guess_y", "mean_distance"
            )
        )
        estimates = (
            iteration_df.filter(~has_converged)
            .select(key, "best.x", "best.y")
            .toDF(key, "guess_x", "guess_y")
        )
        # Smaller cells tighten the lower bound, so every group eventually converges, usually on the second estimate.
        cell_angle *= 0.7
    return union_all(df.toDF(key, "points", x, y, "mean_distance") for df in results)


def _weighted_mean(column: str) -> Column:
    return F.sum(F.col(column) * F.col("weight")) / F.sum("weight")


def _polar_cells(points: DataFrame, key: str, cell_angle: float) -> DataFrame:
    """Compute each polar cell's centroid and mean radius. Width is ``cell_angle`` times distance from the estimate."""
    dx = F.col("x") - F.col("guess_x")
    dy = F.col("y") - F.col("guess_y")
    ring = F.floor(F.ln("radius") / cell_angle)
    sector = F.floor(F.atan2(dy, dx) / cell_angle)
    return (
        points.withColumn("radius", F.hypot(dx, dy))
        .groupBy(key, "guess_x", "guess_y", ring.alias("ring"), sector.alias("sector"))
        .agg(
            *(_weighted_mean(name).alias(name) for name in ("x", "y", "radius")),
            *sum_columns("weight"),
        )
    )


def _solve(points: DataFrame, group_cols: list[str], *measures: Column) -> DataFrame:
    """Collect each group's points and add ``best``: the best position, its mean distance and a lower ``bound`` on it."""

    @F.arrow_udf("x double, y double, mean_distance double, bound double")
    def ellipsoid_method(groups: pa.Array) -> pa.Array:
        # Unlike Weiszfeld's algorithm, this converges at a fixed rate even when the optimum is one of the points.
        sizes = groups.value_lengths().to_numpy()
        flat_points = groups.flatten()
        starts = np.cumsum(sizes) - sizes
        position = np.column_stack(
            [flat_points.field("x").to_numpy(), flat_points.field("y").to_numpy()]
        )
        origin = position[starts]
        position = position - np.repeat(origin, sizes, axis=0)
        weight = flat_points.field("weight").to_numpy()
        norm_weight = weight / np.repeat(np.add.reduceat(weight, starts), sizes)

        def compute_cost_and_gradient(centre):
            offset = np.repeat(centre, sizes, axis=0) - position
            distance = np.hypot(*offset.T)
            scale = np.divide(
                norm_weight,
                distance,
                out=np.zeros_like(norm_weight),
                where=distance > 0,
            )
            return np.add.reduceat(norm_weight * distance, starts), np.add.reduceat(
                scale[:, None] * offset, starts
            )

        best = centre = np.add.reduceat(norm_weight[:, None] * position, starts)
        best_cost, _ = compute_cost_and_gradient(centre)
        lower_bound = np.zeros_like(best_cost)
        # The optimum lies within twice the mean distance of any position.
        axes = 2 * best_cost[:, None, None] * np.eye(2)
        for _ in range(_SOLVER_STEPS):
            cost, gradient = compute_cost_and_gradient(centre)
            best = np.where((cost < best_cost)[:, None], centre, best)
            best_cost = np.minimum(cost, best_cost)
            normal = np.einsum("gij,gi->gj", axes, gradient)
            max_decrease = np.hypot(*normal.T)
            lower_bound = np.maximum(lower_bound, cost - max_decrease)
            unconverged = best_cost - lower_bound > _SOLVER_TOLERANCE * best_cost
            if not unconverged.any():
                break
            normal = np.divide(
                normal,
                max_decrease[:, None],
                out=np.zeros_like(normal),
                where=unconverged[:, None],
            )
            step = np.einsum("gij,gj->gi", axes, normal)
            centre = centre - step / 3
            updated_axes = (
                (axes + (3**-0.5 - 1) * step[:, :, None] * normal[:, None, :])
                * 2
                * 3**-0.5
            )
            axes = np.where(unconverged[:, None, None], updated_axes, axes)
        return pa.StructArray.from_arrays(
            [*(origin + best).T, best_cost, lower_bound],
            ["x", "y", "mean_distance", "bound"],
        )

    members = F.collect_list(F.struct("x", "y", "weight"))
    grouped_df = points.groupBy(*group_cols).agg(
        F.sum("weight").alias("points"), members.alias("members"), *measures
    )
    return grouped_df.withColumn("best", ellipsoid_method("members")).drop("members")
