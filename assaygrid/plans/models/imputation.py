"""Impute missing measures, since treating them as 0 biases the sums downwards.

A row whose other measures are above its category's mean is likely to be above it on the missing
measure too. This is modelled with one slope per measure, fitted by least squares on the log scale.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from assaygrid.catalog import GLYCATION_CATALOG
from assaygrid.operators.arrays import to_matrix, to_vectors
from assaygrid.operators.columns import nullify_non_finite
from assaygrid.plans.models.features import (
    LOG_OFFSET,
    is_held_out,
    compute_leave_one_out_means,
    compute_residuals,
    with_log_features,
)
from assaygrid.reporting import JobResult
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_table
from assaygrid.workspace import checkpoint, new_output_path

# Cap on log amounts, to prevent overflow in exp().
_MAX_LOG = 700.0


def impute_measures(
    measurements: DataFrame, measures: Sequence[str], output_folder: str
) -> JobResult:
    """Write the imputed ``completed`` table and report each measure's MAE on held-out studies.

    The table's ``estimated`` column lists the imputed measures. Returns one row per missing
    value and one per observed value in the held-out studies.
    """
    is_test = is_held_out(col("study_id"))
    features_df = with_log_features(measurements, ~is_test, measures)
    slopes = _fit_slopes(features_df.filter(~is_test), len(measures))
    scored_df = features_df.select(
        *measurements.columns, _build_estimates(slopes).alias("estimates")
    )
    scored_df = nullify_non_finite(checkpoint(scored_df), measures)
    estimates = {measure: col("estimates")[i] for i, measure in enumerate(measures)}

    imputed_cols = {m: coalesce(m, estimate) for m, estimate in estimates.items()}
    imputed_names = (
        when(isnull(m) & estimate.isNotNull(), m) for m, estimate in estimates.items()
    )
    mae_aggs = (
        avg(F.abs(col(m) - estimate)).alias(m) for m, estimate in estimates.items()
    )
    imputed_df = scored_df.withColumns(
        imputed_cols | {"estimated": array_compact(array(*imputed_names))}
    )
    with VersionedOutput(
        measurements.sparkSession, output_folder
    ).new_version() as version:
        version.replace("completed", imputed_df.drop("estimates"))
        version.report["mean_absolute_error"] = (
            scored_df.filter(is_test).agg(*mae_aggs).first().asDict()
        )

    measure_structs = arrays_zip(
        lit(list(measures)).alias("measure"),
        array(*measures).alias("known_amount"),
        col("estimates").alias("predicted_amount"),
    )
    row_set = (
        when(isnull("known_amount"), "missing").when(is_test, "test").alias("row_set")
    )
    unpivoted_df = (
        scored_df.select("row_id", "study_id", inline(measure_structs))
        .select("row_id", "measure", row_set, "known_amount", "predicted_amount")
        .filter(isnotnull("row_set"))
    )
    return JobResult(unpivoted_df, version.report)


def _fit_slopes(train_df: DataFrame, num_measures: int) -> np.ndarray:
    @arrow_udf("array<double>")
    def compute_regression_terms(logs: pa.Array, expected: pa.Array) -> pa.Array:
        residuals = compute_residuals(logs, expected)
        predictors = np.where(
            np.isnan(residuals), np.nan, compute_leave_one_out_means(residuals)
        )
        return to_vectors(np.hstack([predictors * residuals, predictors * predictors]))

    terms_df = train_df.select(
        compute_regression_terms("logs", "expected").alias("terms")
    )
    sums = terms_df.agg(
        *(F.sum(col("terms")[i]) for i in range(2 * num_measures))
    ).first()
    # Add 1 to the numerator and denominator to shrink slopes towards 1 when data is sparse.
    sum_xy, sum_xx = 1 + np.nan_to_num(np.array(sums, dtype=float)).reshape(
        2, num_measures
    )
    return sum_xy / sum_xx


def _build_estimates(slopes: np.ndarray) -> Column:
    """Build an array column that predicts each measure without using its observed value."""

    @arrow_udf("array<double>")
    def predict_amounts(logs: pa.Array, expected: pa.Array) -> pa.Array:
        fitted = to_matrix(expected) + slopes * compute_leave_one_out_means(
            compute_residuals(logs, expected)
        )
        return to_vectors(
            np.maximum(np.exp(np.minimum(fitted, _MAX_LOG)) - LOG_OFFSET, 0.0)
        )

    return predict_amounts("logs", "expected")


def impute_missing_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every missing measure and the observed measures of the test set."""
    measurements = read_table(spark, sf_dir, "measurements")
    return impute_measures(
        measurements, GLYCATION_CATALOG.columns, new_output_path(spark, "imputed")
    ).rows
