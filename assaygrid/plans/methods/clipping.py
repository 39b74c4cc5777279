"""Outlier-resistant means by sigma clipping: iterative removal of rows with a large z-score."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from assaygrid.functions.literals import constant
from assaygrid.plans.core import read_labelled_items
from assaygrid.sources.tables import create_local_df
from assaygrid.workspace import checkpoint

_RESULT_SCHEMA = (
    "cooking_method string, item_count bigint, kept_rows bigint, rounds int,"
    " clipped_mean double, clipped_sd double"
)


@dataclass
class _ClippingState:
    """Sigma-clipping state for one method. The retained totals always form an interval."""

    item_count: int
    mean: float
    low: float = -math.inf
    high: float = math.inf
    rows: int = 0
    deviation: float | None = None
    clippings: int = 0
    settled: bool = False

    def update(self, stats: Row, max_zscore: float) -> None:
        """Update the state from sums centred on ``mean``, narrowing the bounds to clip outliers."""
        self.rows = stats.rows
        if stats.least == stats.greatest:
            self.mean, self.settled = stats.least, True
            self.deviation = 0.0 if stats.rows > 1 else None
            return
        mean_shift = stats.offsets / stats.rows
        sum_of_squares = stats.squares - stats.offsets * mean_shift
        previous_mean, self.mean = self.mean, min(
            max(self.mean + mean_shift, stats.least), stats.greatest
        )
        # Sums centred far from the mean suffer catastrophic cancellation, so the next iteration
        # recomputes them around the new mean.
        if sum_of_squares <= 1e-3 * stats.squares and self.mean != previous_mean:
            return
        self.deviation = math.sqrt(max(sum_of_squares, 0.0) / (stats.rows - 1))
        half_width = max_zscore * self.deviation
        if (
            stats.least < self.mean - half_width
            or stats.greatest > self.mean + half_width
        ):
            self.low = max(stats.least, self.mean - half_width)
            self.high = min(stats.greatest, self.mean + half_width)
            self.clippings += 1
        else:
            self.settled = True


def compute_sigma_clipped_means(
    labelled_df: DataFrame, max_zscore: float = 3.0
) -> DataFrame:
    """Sigma-clip each method's totals at ``max_zscore`` until convergence and summarize the rest.

    Rows are pre-aggregated once into counts per method and distinct total. Each iteration then runs
    one aggregation over those counts for all unconverged methods, and the driver holds only a few
    numbers per method.
    """
    if max_zscore < 1:
        raise ValueError("A limit below one deviation could remove every row")
    counts_df = checkpoint(labelled_df.groupBy("cooking_method", "total").count())
    initial_stats_df = counts_df.groupBy("cooking_method").agg(
        F.sum("count"), F.sum(col("count") * col("total")) / F.sum("count")
    )
    states = {
        method: _ClippingState(row_count, mean)
        for method, row_count, mean in initial_stats_df.collect()
    }
    while unconverged := {
        method: state for method, state in states.items() if not state.settled
    }:
        for stats in _aggregate_within_bounds(counts_df, unconverged):
            states[stats.cooking_method].update(stats, max_zscore)
    rows = [
        (m, s.item_count, s.rows, s.clippings, s.mean, s.deviation)
        for m, s in states.items()
    ]
    return create_local_df(labelled_df.sparkSession, rows, _RESULT_SCHEMA)


def _aggregate_within_bounds(
    counts_df: DataFrame, states: dict[str, _ClippingState]
) -> list[Row]:
    params_by_method = {
        method: [state.low, state.high, state.mean] for method, state in states.items()
    }
    params = constant(params_by_method, "map<string, array<double>>")[
        col("cooking_method")
    ]
    total, count = col("total"), col("count")
    offset = total - params[2]
    return (
        counts_df.filter(total.between(params[0], params[1]))
        .groupBy("cooking_method")
        .agg(
            F.sum(count).alias("rows"),
            F.sum(count * offset).alias("offsets"),
            F.sum(count * offset * offset).alias("squares"),
            F.min(total).alias("least"),
            F.max(total).alias("greatest"),
        )
        .collect()
    )


def clipped_method_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean total per method after iterative 3-sigma clipping."""
    return compute_sigma_clipped_means(read_labelled_items(spark, sf_dir))
