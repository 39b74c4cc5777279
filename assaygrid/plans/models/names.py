"""Predict an item's category and typical total from its name embedding alone.

The train/test split is by name, so the reported metrics cover only names unseen in training.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    log,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from assaygrid.functions.literals import constant
from assaygrid.functions.vectors import dot, unit_vector
from assaygrid.operators.embedding import LARGE_MODEL, EmbeddingModel
from assaygrid.operators.joins import join_lookup
from assaygrid.operators.moments import compute_moments
from assaygrid.operators.neighbours import exact_neighbours
from assaygrid.plans.embeddings.names import (
    get_distinct_item_names,
    read_items_and_cache,
    get_unit_vectors,
)
from assaygrid.plans.models.features import is_held_out
from assaygrid.reporting import JobResult, log_report
from assaygrid.workspace import checkpoint, checkpoint_with_metrics

_RIDGE_PENALTY = 0.5


def predict_categories(
    df: DataFrame, cache_df: DataFrame, model: EmbeddingModel = LARGE_MODEL
) -> JobResult:
    """Predict the category of uncategorised rows and held-out names, and report test accuracy.

    Each training name is labelled with its most frequent category, which limits the effect of
    mislabelled rows. Names are then assigned to the nearest category centroid by cosine similarity.
    """
    has_category = coalesce(col("food") != "", lit(False))
    is_test = is_held_out(F.min("row_id")).alias("held_out")
    names_df = get_distinct_item_names(
        df, is_test, bool_or(~has_category).alias("has_gaps")
    )
    names_df = names_df.join(get_unit_vectors(cache_df, model), "text")
    names_df = checkpoint(names_df.withColumnRenamed("text", "specification"))
    labels_df = (
        df.filter(has_category)
        .groupBy("specification", "food")
        .count()
        .groupBy("specification")
        .agg(min_by("food", struct(-col("count"), "food")).alias("neighbour"))
    )
    centroids_df = _compute_centroids(
        names_df.filter(~col("held_out")).join(labels_df, "specification")
    )

    to_predict_df = names_df.filter(col("held_out") | col("has_gaps"))
    queries_df = to_predict_df.select(col("specification").alias("query"), "vector")
    nearest_df = exact_neighbours(queries_df, centroids_df, 1).select(
        col("query").alias("specification"),
        col("neighbour").alias("predicted_category"),
    )
    lookup_df = to_predict_df.select("specification", "held_out").join(
        nearest_df, "specification", "left"
    )
    predictions_df = checkpoint(
        join_lookup(
            df.select("row_id", "specification", "food"), lookup_df, ["specification"]
        )
        .filter(col("held_out") | ~has_category)
        .withColumn("row_set", when(has_category, "test").otherwise("missing"))
        .withColumnRenamed("food", "known_category")
    )
    output_cols = ["row_id", "row_set", "known_category", "predicted_category"]
    return JobResult(
        predictions_df.select(*output_cols),
        log_report("category model", _compute_accuracy(predictions_df)),
    )


def _compute_centroids(train_df: DataFrame) -> DataFrame:
    ordered_components = sort_array(collect_list(struct("position", "amount")))[
        "amount"
    ]
    return (
        train_df.select("neighbour", posexplode("vector").alias("position", "amount"))
        .groupBy("neighbour", "position")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("neighbour")
        .agg(ordered_components.alias("vector"))
        .withColumn("vector", unit_vector(col("vector")))
    )


def _compute_accuracy(predictions_df: DataFrame) -> dict:
    """Compute test accuracy, macro-averaged over names so that frequent items do not dominate."""
    is_correct = col("known_category") == col("predicted_category")
    return (
        predictions_df.filter(col("row_set") == "test")
        .groupBy("specification")
        .agg(avg(is_correct.cast("int")).alias("accuracy"))
        .agg(count("*").alias("test_names"), avg("accuracy").alias("accuracy"))
        .first()
        .asDict()
    )


def predict_totals(
    items: DataFrame, cache_df: DataFrame, model: EmbeddingModel = LARGE_MODEL
) -> JobResult:
    """Predict the mean log total of held-out names with ridge regression and report the MSE."""
    names_df = get_distinct_item_names(
        items.filter(col("total") > 0),
        avg(log("total")).alias("mean_log_total"),
        is_held_out(F.min("row_id")).alias("held_out"),
    )
    names_df = checkpoint(names_df.join(get_unit_vectors(cache_df, model), "text"))
    prediction = _fit_ridge(names_df.filter(~col("held_out")), col("mean_log_total"))
    predictions_df = names_df.filter("held_out").select(
        col("text").alias("specification"),
        "mean_log_total",
        prediction.alias("predicted_log_total"),
    )
    error = col("predicted_log_total") - col("mean_log_total")
    predictions_df, metrics = checkpoint_with_metrics(
        predictions_df, test_names=count("*"), mean_squared_error=avg(error * error)
    )
    return JobResult(predictions_df, log_report("total model", metrics))


def _fit_ridge(train_df: DataFrame, target: Column) -> Column:
    """Fit a ridge regression on ``vector`` and return the prediction column (null if no data)."""
    moments = compute_moments(train_df, array_append("vector", target))
    if moments is None:
        return lit(None).cast("double")
    regularised_scatter = moments.scatter[:-1, :-1] + _RIDGE_PENALTY * np.eye(
        len(moments.mean) - 1
    )
    weights = np.linalg.solve(regularised_scatter, moments.scatter[:-1, -1])
    intercept = float(moments.mean[-1] - weights @ moments.mean[:-1])
    return dot(col("vector"), constant(weights.tolist(), "array<double>")) + intercept


def predict_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the food category for uncategorised rows and for the test set."""
    return predict_categories(*read_items_and_cache(spark, sf_dir)).rows


def predict_total_from_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the mean log total of each test-set name from its embedding."""
    return predict_totals(*read_items_and_cache(spark, sf_dir)).rows
