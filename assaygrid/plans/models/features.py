"""Shared model utilities: the train/test split and log-scale features.

Row-wise arithmetic across all measures runs on Arrow batches, because the equivalent column
expressions generate methods too large for the JVM to JIT-compile.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    when,
)

from assaygrid.functions.numbers import is_finite
from assaygrid.operators.arrays import to_matrix
from assaygrid.operators.joins import join_lookup

# Added before the log transform so that zero amounts stay finite and are not extreme outliers.
LOG_OFFSET = 0.05
# Prior weight, in rows, for smoothing per-category statistics towards the global ones.
PRIOR_ROWS = 5
_NUM_FOLDS = 5


def is_held_out(id_col: Column) -> Column:
    """Return whether an ID belongs to the held-out test fold (one of five)."""
    return id_col % _NUM_FOLDS == 0


def with_log_features(
    df: DataFrame, is_training: Column, measures: Sequence[str]
) -> DataFrame:
    """Add the array columns ``logs`` and ``expected``, with one element per measure.

    ``logs`` holds the row's log amounts, null where missing. ``expected`` holds the smoothed mean
    log amounts of its category in the training set, null for measures with no training values.
    """
    log_cols = [_log_amount(col(measure)) for measure in measures]
    train_df = df.filter(is_training)
    global_means = [
        lit(mean).cast("double") for mean in train_df.agg(*map(avg, log_cols)).first()
    ]
    smoothed_means = (
        (coalesce(F.sum(log_col), lit(0.0)) + PRIOR_ROWS * mean)
        / (count(log_col) + PRIOR_ROWS)
        for log_col, mean in zip(log_cols, global_means)
    )
    category_means_df = train_df.groupBy("food").agg(
        array(*smoothed_means).alias("expected")
    )
    return join_lookup(df, category_means_df, ["food"], "left").withColumns(
        {
            "logs": array(*log_cols),
            "expected": coalesce("expected", array(*global_means)),
        }
    )


def compute_residuals(logs: pa.Array, expected: pa.Array) -> np.ndarray:
    """Return observed minus expected log amounts per row and measure, with NaN where missing."""
    return to_matrix(logs) - to_matrix(expected)


def compute_leave_one_out_means(residuals: np.ndarray) -> np.ndarray:
    """For each row and measure, return the mean residual of the other measures, or 0 if none."""
    off_diagonal = 1 - np.eye(residuals.shape[1])
    totals = np.einsum("rm,mo->ro", np.nan_to_num(residuals), off_diagonal)
    return totals / np.maximum(~np.isnan(residuals) @ off_diagonal, 1)


def _log_amount(amount: Column) -> Column:
    return when(is_finite(amount), log(greatest(amount, lit(0.0)) + LOG_OFFSET))
