"""Cosine distances from item names to an anchor text, and their conversion to centrality scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from assaygrid.functions import vectors
from assaygrid.functions.literals import constant
from assaygrid.functions.numbers import require_between
from assaygrid.operators.embedding import (
    LARGE_MODEL,
    EmbeddingModel,
    get_latest_vectors,
    lookup_vector,
)
from assaygrid.operators.joins import join_lookup
from assaygrid.plans.embeddings.names import (
    DEFAULT_ANCHOR,
    get_distinct_item_names,
    read_items_and_cache,
)
from assaygrid.reporting import JobResult, log_report
from assaygrid.workspace import checkpoint_with_metrics


def with_anchor_vector(
    df: DataFrame,
    cache_df: DataFrame,
    model: EmbeddingModel = LARGE_MODEL,
    anchor: str = DEFAULT_ANCHOR,
) -> DataFrame:
    """Return each cached item name with its entry ID, its embedding and the ``anchor`` vector.

    The anchor vector is added to the plan as a literal, which is null if the anchor is not cached.
    """
    names_df = (
        get_distinct_item_names(df)
        .select("text")
        .join(get_latest_vectors(cache_df, model), "text")
    )
    anchor_vector = constant(lookup_vector(cache_df, model, anchor), "array<double>")
    return names_df.select(
        "text", "entry_id", "embedding", anchor_vector.alias("anchor")
    )


def compute_anchor_distances(
    df: DataFrame,
    cache_df: DataFrame,
    model: EmbeddingModel = LARGE_MODEL,
    anchor: str = DEFAULT_ANCHOR,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Compute each cached item name's cosine ``distance`` to the anchor.

    The distance is null only if the anchor has no vector.
    """
    distance = vectors.cosine_distance(col("embedding"), col("anchor"))
    validated_distance = when(
        isnotnull("anchor"), require_between(distance, 0, 2, "A distance")
    )
    pairs_df = with_anchor_vector(df, cache_df, model, anchor)
    return pairs_df.select("text", *extra_cols, validated_distance.alias("distance"))


def distance_range_aggs() -> dict[str, Column]:
    """Return aggregate expressions for the minimum and maximum distance."""
    return {"min_distance": F.min("distance"), "max_distance": F.max("distance")}


def centrality_range_aggs() -> dict[str, Column]:
    """Return aggregate expressions for the minimum and maximum centrality."""
    return {
        "min_centrality": F.min("centrality"),
        "max_centrality": F.max("centrality"),
    }


def scale_centrality(distances_df: DataFrame) -> JobResult:
    """Min-max scale distances to [0, 1] as ``scaled`` and convert them to scores from 100 to 0.

    Values are not clamped: the job fails if only some distances are null, or if a scaled distance
    or a score is out of range. If all distances are null, as when the anchor has no vector, the
    result is empty. The report contains the distance and centrality ranges.
    """
    distances_df, report = checkpoint_with_metrics(
        distances_df, **distance_range_aggs()
    )
    min_distance = report["min_distance"]
    max_distance = report["max_distance"]
    if min_distance is None:
        distances_df = distances_df.filter(isnotnull("distance"))
        min_distance = 0.0
        max_distance = 0.0
    normalized = (col("distance") - min_distance) / (max_distance - min_distance or 1.0)
    scaled = require_between(normalized, 0, 1, "A scaled distance")
    score = require_between(vectors.centrality(col("scaled")), 0, 100, "Centrality")
    scored_df, score_range = checkpoint_with_metrics(
        distances_df.withColumn("scaled", scaled).withColumn("centrality", score),
        **centrality_range_aggs()
    )
    return JobResult(scored_df, log_report("centrality", report | score_range))


def with_centrality(
    df: DataFrame,
    cache_df: DataFrame,
    model: EmbeddingModel = LARGE_MODEL,
    anchor: str = DEFAULT_ANCHOR,
) -> DataFrame:
    """Add each row's scaled ``food_centrality``, or null where its name has no score."""
    scores_df = scale_centrality(
        compute_anchor_distances(df, cache_df, model, anchor)
    ).rows.select(
        col("text").alias("specification"), col("centrality").alias("food_centrality")
    )
    return join_lookup(df, scores_df, ["specification"], "left")


def anchor_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each name's vector with the anchor vector and return their norms and dot product."""
    pairs_df = with_anchor_vector(*read_items_and_cache(spark, sf_dir)).filter(
        isnotnull("anchor")
    )
    name_vector = col("embedding")
    anchor_vector = col("anchor")
    return pairs_df.select(
        "text",
        vectors.vector_length(name_vector).alias("vector_length"),
        vectors.vector_length(anchor_vector).alias("anchor_length"),
        vectors.dot(name_vector, anchor_vector).alias("dot_product"),
    )


def cosine_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cached item name's cosine distance to the anchor."""
    return compute_anchor_distances(*read_items_and_cache(spark, sf_dir))


def value_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum and maximum distance from any item name to the anchor."""
    range_aggs = (agg.alias(name) for name, agg in distance_range_aggs().items())
    return cosine_distance(spark, sf_dir).agg(*range_aggs)


def range_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each name's scaled distance, after validating that all are within [0, 1]."""
    scaled_df = scale_centrality(cosine_distance(spark, sf_dir)).rows
    return scaled_df.select("text", col("scaled").alias("scaled_distance"))


def centrality_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cached item name's scaled centrality."""
    return scale_centrality(cosine_distance(spark, sf_dir)).rows.select(
        "text", "centrality"
    )


def score_lookup_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join every stored row to the centrality score of its name."""
    items_df, cache_df = read_items_and_cache(spark, sf_dir)
    return with_centrality(items_df.select("row_id", "specification"), cache_df)
