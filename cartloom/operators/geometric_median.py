"""Compute per-group geometric medians to a guaranteed tolerance, typically in two or three scans.

Each pass aggregates a group's points into the cells of a polar grid around its current centre.
Cells widen with distance, so their number is bounded regardless of group size. From the cells, a
task computes an improved centre and a lower bound on the minimum sum of distances. The bound holds
because replacing points with their centroid never increases that sum. A group has converged once
the exact sum at its centre is within tolerance of the bound; only unconverged groups are rescanned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
)

from cartloom.operators.relational import union_all
from cartloom.runtime.scratch import materialize
from cartloom.runtime.session import recommended_settings
from cartloom.runtime.shipping import runs_in_tasks

# Cell width as a fraction of the cell's distance from the centre.
_CELL_WIDTH = 2 * np.pi / 256
# Distances below this threshold are negligible.
_EPSILON = 1e-7
_SOLVER_TOLERANCE = 5e-5
_MAX_SOLVER_STEPS = 400
# Groups are solved together in chunks sized to fit the CPU cache.
_CELLS_PER_CHUNK = 20_000


def compute_geometric_medians(
    points: DataFrame,
    key: str,
    x: str,
    y: str,
    tolerance: float = 0.0005,
    max_passes: int = 100,
) -> DataFrame:
    """Return ``n_points``, the median ``x`` and ``y``, and the ``mean_distance`` to it per ``key``.

    The mean distance is within relative ``tolerance`` of the optimum, plus an absolute error below
    1e-6. Coordinates are treated as planar and must be finite. Raises ``ArithmeticError`` if any
    group fails to converge within ``max_passes``.
    """
    points = points.select(key, x, y).toDF("key", "x", "y")
    centres = materialize(
        points.groupBy("key").agg(
            percentile_approx("x", 0.5, 100).alias("centre_x"),
            percentile_approx("y", 0.5, 100).alias("centre_y"),
            lit(0.0).alias("bound"),
        )
    )
    is_converged = col("bound") >= col("needed_bound")
    results = []
    for _ in range(max_passes):
        with recommended_settings(points.sparkSession):
            evaluated = materialize(_evaluate_centres(points, centres, tolerance))
        results.append(evaluated.filter(is_converged))
        unconverged = evaluated.filter(~is_converged)
        if unconverged.isEmpty():
            break
        centres = unconverged.select("key", "next_x", "next_y", "bound").toDF(
            *centres.columns
        )
    else:
        raise ArithmeticError(
            f"{unconverged.count()} medians are unproven after the last pass"
        )
    medians = union_all(results).select(
        "key", "n_points", "centre_x", "centre_y", "mean_distance"
    )
    return medians.toDF(key, "n_points", x, y, "mean_distance")


def _evaluate_centres(
    points: DataFrame, centres: DataFrame, tolerance: float
) -> DataFrame:
    """Compute each centre's exact ``mean_distance``, a lower ``bound`` and the next candidate."""
    dx = col("dx")
    dy = col("dy")
    distance = col("distance")
    ring = floor(log(greatest(distance, lit(_EPSILON))) / _CELL_WIDTH)
    sector = floor(atan2(dy, dx) / _CELL_WIDTH)
    summaries = (
        points.join(centres, "key")
        .withColumns(
            {"dx": col("x") - col("centre_x"), "dy": col("y") - col("centre_y")}
        )
        .withColumn("distance", sqrt(dx * dx + dy * dy))
        .groupBy(*centres.columns, ring.alias("ring"), sector.alias("sector"))
        .agg(
            count("*").alias("n"),
            F.sum(distance).alias("distance"),
            avg(dx).alias("dx"),
            avg(dy).alias("dy"),
            avg(distance * distance).alias("mean_square"),
        )
        .groupBy(*centres.columns)
        .agg(
            F.sum("n").alias("n_points"),
            (F.sum(distance) / F.sum("n")).alias("mean_distance"),
            collect_list(struct("n", "dx", "dy", "mean_square")).alias("cells"),
        )
        .withColumn(
            "needed_bound", (col("mean_distance") - 5 * _EPSILON) / (1 + tolerance)
        )
    )
    passthrough_ddl = summaries.drop("cells").schema.toNullable().toDDL()
    return summaries.mapInArrow(
        _solve_batches, f"{passthrough_ddl}, next_x double, next_y double"
    )


@runs_in_tasks
def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = np.cumsum(batch["cells"].value_lengths()) // _CELLS_PER_CHUNK
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(_refine_centres, map(batch.slice, starts, lengths))


def _refine_centres(groups: pa.RecordBatch) -> pa.RecordBatch:
    """Tighten each group's lower ``bound`` and compute its next candidate centre."""
    stats = {
        name: groups[name].to_numpy() for name in ("n_points", "bound", "needed_bound")
    }
    sizes = groups["cells"].value_lengths().to_numpy()
    n, dx, dy, mean_square = (
        field.to_numpy() for field in groups["cells"].flatten().flatten()
    )
    cells = np.stack([dx, dy])
    weights = n / np.repeat(stats["n_points"], sizes)
    _, bound = _minimize_mean_distance(
        cells, weights, sizes, 0.0, enough=stats["needed_bound"]
    )

    # Including cell variance gives an upper bound on the distances, so the step is conservative.
    variances = np.maximum(mean_square - dx * dx - dy * dy, 0)
    stop_threshold = np.where(bound >= stats["needed_bound"], 0, np.inf)
    step, _ = _minimize_mean_distance(
        cells, weights, sizes, variances, enough=stop_threshold
    )

    columns = {name: groups[name] for name in groups.column_names if name != "cells"}
    columns["bound"] = np.maximum(bound, stats["bound"])
    columns["next_x"], columns["next_y"] = step + [
        groups["centre_x"],
        groups["centre_y"],
    ]
    return pa.record_batch(columns)


def _minimize_mean_distance(
    cells: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    variance: np.ndarray | float,
    enough: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the weighted mean of ``sqrt(distance**2 + variance)`` per contiguous group of cells.

    Returns each group's best location and a lower bound on its minimum; a group stops early once
    that bound reaches the threshold ``enough``. Uses the ellipsoid method, which maintains an
    ellipse containing the optimum and bisects it at every step. Unlike Weiszfeld's algorithm, it
    doesn't slow down when the optimum coincides with an input point.
    """
    starts = np.cumsum(sizes) - sizes

    def compute_cost_and_gradient(
        location: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.repeat(location, sizes, axis=1) - cells
        distances = np.sqrt(offsets[0] ** 2 + offsets[1] ** 2 + variance)
        grads = offsets * (weights / np.where(distances > 0, distances, 1))
        return np.add.reduceat(weights * distances, starts), np.add.reduceat(
            grads, starts, axis=1
        )

    best = location = np.zeros((2, len(sizes)))
    min_cost, _ = compute_cost_and_gradient(location)
    bound = np.zeros(len(sizes))
    # By the triangle inequality, the optimum lies within twice the mean distance.
    ellipse = np.eye(2)[:, :, None] * 2 * min_cost
    for _ in range(_MAX_SOLVER_STEPS):
        cost, gradient = compute_cost_and_gradient(location)
        scaled_grad = np.einsum("ijg,ig->jg", ellipse, gradient)
        max_improvement = np.hypot(*scaled_grad)
        best = np.where(cost < min_cost, location, best)
        min_cost = np.minimum(cost, min_cost)
        bound = np.maximum(bound, cost - max_improvement)
        is_active = (min_cost - bound > _SOLVER_TOLERANCE * min_cost) & (bound < enough)
        if not is_active.any():
            break
        direction = np.divide(
            scaled_grad,
            max_improvement,
            out=np.zeros_like(scaled_grad),
            where=is_active,
        )
        boundary_offset = np.einsum("ijg,jg->ig", ellipse, direction)
        location = location - boundary_offset / 3
        next_ellipse = (
            2
            / 3**0.5
            * (ellipse + (3**-0.5 - 1) * boundary_offset[:, None] * direction[None])
        )
        ellipse = np.where(is_active, next_ellipse, ellipse)

    min_xy, max_xy = (
        ufunc.reduceat(cells, starts, axis=1) for ufunc in (np.minimum, np.maximum)
    )
    return np.clip(best, min_xy, max_xy), bound
