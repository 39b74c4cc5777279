"""Predict the cooking method of rows whose name does not specify one.

Each method scales the compounds by its own factors. After a log transform and subtracting the
category means, methods therefore differ by a mean shift and share a covariance matrix. This fits
linear discriminant analysis (LDA), which needs only the class means and that covariance.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    when,
)

from assaygrid.catalog import GLYCATION_CATALOG
from assaygrid.operators.arrays import to_matrix, to_vectors
from assaygrid.operators.joins import join_lookup
from assaygrid.operators.moments import Moments, compute_moments
from assaygrid.plans.core import with_cooking_method
from assaygrid.plans.models.features import (
    PRIOR_ROWS,
    is_held_out,
    compute_leave_one_out_means,
    compute_residuals,
    with_log_features,
)
from assaygrid.reporting import JobResult, log_report
from assaygrid.sources.tables import read_table, read_vocabulary
from assaygrid.workspace import checkpoint, checkpoint_with_metrics

_RIDGE_PENALTY = 1e-3


def predict_methods(
    measurements: DataFrame, vocabulary: Sequence[str], measures: Sequence[str]
) -> JobResult:
    """Predict the method of unlabelled rows and held-out studies, and report test accuracy."""
    df = with_cooking_method(measurements, vocabulary)
    is_labelled = isnotnull("cooking_method")
    df = df.withColumn("trains", is_labelled & ~is_held_out(col("study_id")))
    features_df = checkpoint(
        with_log_features(df, col("trains"), measures).select(
            "row_id",
            "food",
            "cooking_method",
            "trains",
            _build_features().alias("features"),
        )
    )
    predictions_df = _classify(
        features_df.filter(~col("trains")), features_df.filter("trains")
    ).select(
        "row_id",
        when(is_labelled, "test").otherwise("unlabelled").alias("row_set"),
        col("cooking_method").alias("known_method"),
        "predicted_method",
    )
    is_correct = col("known_method") == col("predicted_method")
    predictions_df, metrics = checkpoint_with_metrics(
        predictions_df,
        test_rows=count("known_method"),
        accuracy=avg(is_correct.cast("int")),
    )
    return JobResult(predictions_df, log_report("cooking method model", metrics))


def _build_features() -> Column:
    """Build the residual feature vector, imputing missing values with the row's mean residual."""

    @arrow_udf("array<double>")
    def impute_residuals(logs: pa.Array, expected: pa.Array) -> pa.Array:
        residuals = compute_residuals(logs, expected)
        return to_vectors(
            np.where(
                np.isnan(residuals), compute_leave_one_out_means(residuals), residuals
            )
        )

    return impute_residuals("logs", "expected")


def _classify(df: DataFrame, train_df: DataFrame) -> DataFrame:
    moments = compute_moments(train_df, col("features"))
    if moments is None:
        return df.withColumn("predicted_method", lit(None).cast("string"))
    class_mean = array(*(avg(col("features")[i]) for i in range(len(moments.mean))))
    by_method = train_df.groupBy("cooking_method")
    classes = sorted(
        by_method.agg(count("*").alias("rows"), class_mean.alias("centre")).collect()
    )

    def log_prior(category_count: Column, class_row: Row) -> Column:
        return log(category_count + PRIOR_ROWS * class_row.rows / moments.count)

    prior_aggs = (
        log_prior(count_if(col("cooking_method") == c.cooking_method), c)
        for c in classes
    )
    priors_df = train_df.groupBy("food").agg(array(*prior_aggs).alias("priors"))
    default_priors = array(*(log_prior(lit(0), class_row) for class_row in classes))
    methods = pa.array([class_row.cooking_method for class_row in classes])
    weights, intercepts = _fit_lda(classes, moments)

    @arrow_udf("string")
    def predict_method(features: pa.Array, log_priors: pa.Array) -> pa.Array:
        scores = to_matrix(features) @ weights + intercepts + to_matrix(log_priors)
        return methods.take(scores.argmax(axis=1))

    prediction = predict_method("features", coalesce("priors", default_priors))
    return join_lookup(df, priors_df, ["food"], "left").withColumn(
        "predicted_method", prediction
    )


def _fit_lda(classes: Sequence[Row], moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the LDA weight matrix (features by classes) and the per-class intercepts."""
    class_means = np.array([class_row.centre for class_row in classes])
    deviations = class_means - moments.mean
    between_scatter = (
        deviations.T * [class_row.rows for class_row in classes]
    ) @ deviations
    cov = (moments.scatter - between_scatter) / moments.count + _RIDGE_PENALTY * np.eye(
        len(moments.mean)
    )
    weights = np.linalg.solve(cov, class_means.T)
    return weights, -(weights * class_means.T).sum(axis=0) / 2


def predict_cooking_method(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the cooking method for rows excluded from the summary and for the test set."""
    measurements = read_table(spark, sf_dir, "measurements")
    return predict_methods(
        measurements, read_vocabulary(spark, sf_dir), GLYCATION_CATALOG.columns
    ).rows
