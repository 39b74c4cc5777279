"""Ridge regression on two crossed factors whose cardinalities both grow with the data."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, try_divide

from assaygrid.operators.joins import plan_salted_join, repeated_join
from assaygrid.operators.skew import Transform
from assaygrid.workspace import ParquetStagingTable, checkpoint, staged

# Residuals do not decrease monotonically, so allow at least this many iterations without
# improvement before treating the solver as stalled.
_MAX_ITERATIONS = 200


def fit_two_way_effects(
    rows: DataFrame, factor: str, other: str, value: str, tolerance: float = 1e-7
) -> DataFrame:
    """Return the ``row_count`` and ``effect`` of each ``factor`` level, controlling for ``other``.

    Fits ``value - mean = a[factor] + b[other]`` by least squares with an L2 penalty on all
    effects. Eliminating ``b`` leaves a sparse system for ``a``, solved by preconditioned conjugate
    gradients on a table with one row per level. Each row of that system sums to at least 1, so the
    error in any effect is bounded by the largest residual, which is at most ``tolerance``.
    Each iteration collects only a few aggregates to the driver.
    """
    with (
        _materialize_cells(rows, factor, other, value) as cells,
        repeated_join(
            cells.select(factor, "level", "share"), [factor]
        ) as join_on_factor,
        repeated_join(cells.select(factor, "level", "n"), ["level"]) as join_on_level,
    ):
        n = col("n")
        share = col("share")
        direction = col("direction")

        def apply_matrix(state: DataFrame) -> DataFrame:
            """Add ``image``, the product of the system matrix and the search direction."""
            level_sums = (
                join_on_factor(state.select(factor, "direction"))
                .groupBy("level")
                .agg(F.sum(share * direction).alias("pull"))
            )
            factor_sums = (
                join_on_level(level_sums)
                .groupBy(factor)
                .agg(F.sum(n * col("pull")).alias("image"))
            )
            return state.join(factor_sums.hint("merge"), factor).withColumn(
                "image", (col("row_count") + 1) * direction - col("image")
            )

        initial_state = (
            cells.groupBy(factor)
            .agg(
                F.sum(n).alias("row_count"),
                (1 + F.sum(n - share * n)).alias("diagonal"),
                F.sum("y").alias("residual"),
            )
            .withColumns(
                {"effect": lit(0.0), "direction": col("residual") / col("diagonal")}
            )
        )
        return _solve(initial_state, factor, apply_matrix, tolerance)


@contextmanager
def _materialize_cells(
    rows: DataFrame, factor: str, other: str, value: str
) -> Iterator[DataFrame]:
    """Yield a staged table with one row per observed combination of ``factor`` and ``other``.

    ``level`` is a surrogate key for ``other``. ``n`` is the cell's row count, ``share`` is its
    weight in that level's effect, and ``y`` is the sum of its centred values minus that share of
    the level's sum.
    """
    staging, n = ParquetStagingTable(), col("n")
    try:
        cells = staging.pass_on(
            rows.groupBy(factor, other).agg(
                F.count("*").alias("n"), F.sum(value).alias("y")
            )
        )
        (mean,) = cells.agg(try_divide(F.sum("y"), F.sum(n))).first()
        cells = cells.withColumn("y", col("y") - n * (mean or 0.0))
        with staged(
            cells.groupBy(other)
            .agg((1 / (F.sum(n) + 1)).alias("weight"), F.sum("y").alias("level_y"))
            .withColumn("level", monotonically_increasing_id())
        ) as levels:
            joined = plan_salted_join(cells, [other]).join(cells, levels)
            share = n * col("weight")
            adjusted_y = (col("y") - share * col("level_y")).alias("y")
            cells = staging.pass_on(
                joined.select(factor, "level", n, share.alias("share"), adjusted_y)
            )
        yield cells
    finally:
        staging.release()


def _solve(
    state: DataFrame, factor: str, apply_matrix: Transform, tolerance: float
) -> DataFrame:
    staging = ParquetStagingTable()
    best_norm = math.inf
    best_step = 0
    agg_exprs = [expr.alias(name) for name, expr in _step_aggregates().items()]
    try:
        for step in count():
            state = staging.pass_on(apply_matrix(state))
            stats = state.agg(*agg_exprs).first().asDict()
            if (stats["largest_residual"] or 0.0) <= tolerance:
                return checkpoint(state.select(factor, "row_count", "effect"))
            if stats["residual_residual"] < best_norm:
                best_norm, best_step = stats["residual_residual"], step
            elif step - best_step > max(_MAX_ITERATIONS, best_step):
                raise RuntimeError(
                    f"The residuals have not fallen since step {best_step}"
                )
            state = _take_step(state, stats)
    finally:
        staging.release()


def _step_aggregates() -> dict[str, Column]:
    """Return all the aggregates an iteration needs, so they can be computed in a single pass."""
    residual = col("residual")
    image = col("image")
    diagonal = col("diagonal")
    return {
        "largest_residual": F.max(F.abs(residual)),
        "curvature": F.sum(col("direction") * image),
        "residual_residual": F.sum(residual * residual / diagonal),
        "residual_image": F.sum(residual * image / diagonal),
        "image_image": F.sum(image * image / diagonal),
    }


def _take_step(state: DataFrame, stats: dict[str, float]) -> DataFrame:
    norm = stats["residual_residual"]
    step_size = norm / stats["curvature"]
    next_norm = (
        norm
        - 2 * step_size * stats["residual_image"]
        + step_size**2 * stats["image_image"]
    )
    residual = col("residual") - step_size * col("image")
    scaled_direction = max(next_norm / norm, 0.0) * col("direction")
    return state.withColumns(
        {
            "effect": col("effect") + step_size * col("direction"),
            "residual": residual,
            "direction": residual / col("diagonal") + scaled_direction,
        }
    ).drop("image")
