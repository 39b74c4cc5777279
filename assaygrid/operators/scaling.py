"""Whole-table value ranges, min-max scaling and approximate percentiles, without shuffling rows."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from assaygrid.functions.literals import constant
from assaygrid.functions.numbers import finite_or_null, require_between, min_max_scale
from assaygrid.operators.columns import nullify_non_finite

Range = tuple[float | None, float | None]

# Per-task sketches are merged down to at most this many on the executors before being collected.
_MERGE_TASKS = 256


def compute_value_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, Range]:
    """Return the minimum and maximum finite value of each column, computed in one pass."""
    finite_values = [finite_or_null(col(column)) for column in columns]
    min_max_row = df.agg(
        *(array(F.min(value), F.max(value)) for value in finite_values)
    ).first()
    return {column: (low, high) for column, (low, high) in zip(columns, min_max_row)}


def scale_to_unit(df: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Min-max scale each column to [0, 1], and fail if a result is outside that interval.

    A constant column becomes 0, and missing values become null.
    """
    scaled_cols, validated_cols = {}, {}
    for column, (low, high) in ranges.items():
        value = col(column)
        scaled_cols[column] = min_max_scale(value, low, high)
        validated_cols[column] = when(
            value.isNotNull(), require_between(value, 0, 1, column)
        )
    return (
        nullify_non_finite(df, list(ranges))
        .withColumns(scaled_cols)
        .withColumns(validated_cols)
    )


def with_approx_percentile(
    df: DataFrame, column: str, output_col: str, tolerance: float = 0.5
) -> DataFrame:
    """Add a percentile that is within ``tolerance`` points of the exact one, even with ties.

    Evenly spaced quantiles are sketched in one pass. A value's estimate is the fraction of
    quantiles below it plus half the fraction equal to it, so estimates are monotonic in the value.
    """
    num_quantiles = int(np.ceil(200 / tolerance))
    value_count, quantiles = _sketch_quantiles(df, column, num_quantiles)
    if value_count == 0:
        return df.withColumn(output_col, lit(None).cast("double"))
    # Each quantile gets its own bucket, which ends at the next representable float.
    splits = (
        np.unique([-np.inf, *quantiles, *np.nextafter(quantiles, np.inf), 0.0, np.inf])
        + 0.0
    )
    below = np.searchsorted(quantiles, splits, "left")
    at_or_below = np.searchsorted(quantiles, splits, "right")
    estimates = np.minimum(
        50 * (below + at_or_below) / num_quantiles + 50 / value_count, 100.0
    )
    bucketizer = Bucketizer(
        splits=splits.tolist(),
        inputCol="_value",
        outputCol=output_col,
        handleInvalid="keep",
    )
    bucketed_df = bucketizer.transform(df.withColumn("_value", col(column) + 0.0))
    estimate = constant(estimates.tolist(), "array<double>")[
        col(output_col).cast("int")
    ]
    return bucketed_df.withColumn(output_col, estimate).drop("_value")


def _sketch_quantiles(
    df: DataFrame, column: str, num_quantiles: int
) -> tuple[int, np.ndarray]:
    """Return the non-null count and approximate medians of ``num_quantiles`` equal-count bins."""
    fractions = (np.arange(num_quantiles) + 0.5) / num_quantiles
    sketch = percentile_approx(
        column, constant(fractions.tolist(), "array<double>"), 5 * num_quantiles
    )
    partial_sketches = (
        df.filter(isnotnull(column))
        .groupBy((spark_partition_id() % _MERGE_TASKS).alias("part"))
        .agg(count("*").alias("size"), sketch.alias("marks"))
        .collect()
    )
    if not partial_sketches:
        return 0, np.empty(0)
    sizes = [row.size for row in partial_sketches]
    quantiles = np.ravel([row.marks for row in partial_sketches])
    weights = np.repeat(sizes, num_quantiles)
    return sum(sizes), np.quantile(
        quantiles, fractions, method="inverted_cdf", weights=weights
    )
