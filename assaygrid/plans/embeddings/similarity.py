"""Embedding similarity search between item names and categories, search queries or other names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, min_by, struct, when

from assaygrid.operators.embedding import LARGE_MODEL, EmbeddingModel
from assaygrid.operators.joins import join_lookup
from assaygrid.operators.links import connected_components, find_similarity_edges
from assaygrid.operators.neighbours import approximate_neighbours, exact_neighbours
from assaygrid.plans.embeddings.names import (
    count_distinct_values,
    get_distinct_item_names,
    read_items_and_cache,
    get_unit_vectors,
)
from assaygrid.sources.tables import read_table
from assaygrid.workspace import checkpoint

# Prevents floating-point error from qualifying an item at exactly half the total as a substitute.
_THRESHOLD_MARGIN = 1e-9


def find_nearest_categories(
    df: DataFrame, cache_df: DataFrame, model: EmbeddingModel = LARGE_MODEL
) -> DataFrame:
    """Find each name's most similar category and count its rows assigned to other categories."""
    vectors_df = checkpoint(get_unit_vectors(cache_df, model))
    counts_df = checkpoint(df.groupBy("specification", "food").count())
    names_df = get_distinct_item_names(counts_df).join(vectors_df, "text")
    categories_df = count_distinct_values(counts_df, "food").join(vectors_df, "text")
    nearest_df = exact_neighbours(
        _to_queries(names_df), _to_candidates(categories_df), 1
    ).select(
        col("query").alias("specification"),
        col("neighbour").alias("nearest_category"),
        "similarity",
    )
    mismatch_count = when(
        col("food") != col("nearest_category"), col("count")
    ).otherwise(0)
    return (
        join_lookup(counts_df, nearest_df, ["specification"])
        .groupBy(*nearest_df.columns)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(mismatch_count).alias("disagreeing_rows"),
        )
    )


def run_semantic_search(
    items: DataFrame,
    cache_df: DataFrame,
    requests_df: DataFrame,
    count: int = 10,
    model: EmbeddingModel = LARGE_MODEL,
) -> DataFrame:
    """Find the ``count`` nearest item names for each cached search query, using exact search."""
    vectors_df = checkpoint(get_unit_vectors(cache_df, model))
    names_df = checkpoint(
        get_distinct_item_names(items, avg("total").alias("avg_total"))
    )
    queries_df = count_distinct_values(requests_df, "search_text").join(
        vectors_df, "text"
    )
    neighbours_df = exact_neighbours(
        _to_queries(queries_df),
        _to_candidates(names_df.join(vectors_df, "text")),
        count,
    )
    totals_df = names_df.select(col("text").alias("neighbour"), "avg_total")
    return join_lookup(neighbours_df, totals_df, ["neighbour"]).select(
        col("query").alias("search_text"),
        "slot",
        col("neighbour").alias("specification"),
        "similarity",
        "avg_total",
    )


def find_similar_names(
    df: DataFrame,
    cache_df: DataFrame,
    count: int = 5,
    model: EmbeddingModel = LARGE_MODEL,
) -> DataFrame:
    """Find each name's ``count`` approximate nearest neighbours among the other names."""
    names_df = checkpoint(
        get_distinct_item_names(df).join(get_unit_vectors(cache_df, model), "text")
    )
    neighbours_df = approximate_neighbours(
        _to_queries(names_df), _to_candidates(names_df), count
    )
    return neighbours_df.select(
        col("query").alias("specification"), "slot", "neighbour", "similarity"
    )


def find_substitutes(
    items: DataFrame,
    cache_df: DataFrame,
    max_ratio: float = 0.5,
    model: EmbeddingModel = LARGE_MODEL,
) -> DataFrame:
    """Find each item's approximate nearest neighbour among items with a lower mean total.

    A substitute's mean total must be less than ``max_ratio`` times that of the item.
    """
    avg_total = col("avg_total")
    names_df = get_distinct_item_names(items, avg("total").alias("avg_total")).filter(
        avg_total > 0
    )
    names_df = checkpoint(names_df.join(get_unit_vectors(cache_df, model), "text"))
    queries_df = _to_queries(
        names_df, (max_ratio * avg_total - _THRESHOLD_MARGIN).alias("ceiling")
    )
    neighbours_df = approximate_neighbours(
        queries_df, _to_candidates(names_df, avg_total.alias("level")), 1
    )
    totals_df = names_df.select(
        col("text").alias("neighbour"), avg_total.alias("substitute_avg_total")
    )
    neighbours_df = join_lookup(
        neighbours_df, totals_df, ["neighbour"]
    ).withColumnRenamed("query", "text")
    return names_df.join(neighbours_df, "text", "left").select(
        col("text").alias("specification"),
        "avg_total",
        col("neighbour").alias("substitute"),
        "substitute_avg_total",
        "similarity",
    )


def group_synonyms(
    df: DataFrame,
    cache_df: DataFrame,
    threshold: float = 0.98,
    model: EmbeddingModel = LARGE_MODEL,
) -> DataFrame:
    """Cluster names into connected components of near-duplicate vectors.

    Each group is labelled with its most frequent spelling.
    """
    names_df = checkpoint(get_distinct_item_names(df).withColumnRenamed("text", "name"))
    vectors_df = get_unit_vectors(cache_df, model).withColumnRenamed("text", "name")
    components_df = connected_components(
        find_similarity_edges(vectors_df.join(names_df, "name", "semi"), threshold)
    )
    members_df = checkpoint(
        names_df.join(components_df, "name", "left").withColumn(
            "group", coalesce("group", "name")
        )
    )
    group_stats_df = members_df.groupBy("group").agg(
        min_by("name", struct(-col("row_count"), "name")).alias("group_name"),
        F.count("*").alias("group_names"),
        F.sum("row_count").alias("group_rows"),
    )
    return join_lookup(members_df, group_stats_df, ["group"]).select(
        col("name").alias("specification"), "group_name", "group_names", "group_rows"
    )


def _to_queries(df: DataFrame, *extra_cols: Column) -> DataFrame:
    return df.select(col("text").alias("query"), "vector", *extra_cols)


def _to_candidates(df: DataFrame, *extra_cols: Column) -> DataFrame:
    return df.select(col("text").alias("neighbour"), "vector", *extra_cols)


def nearest_category_anchor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nearest category for each item name, to detect misclassified rows."""
    return find_nearest_categories(*read_items_and_cache(spark, sf_dir))


def semantic_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten item names most similar to each search query, with their average totals."""
    requests_df = read_table(spark, sf_dir, "view_requests")
    return run_semantic_search(*read_items_and_cache(spark, sf_dir), requests_df)


def approx_similar_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours of each item name."""
    return find_similar_names(*read_items_and_cache(spark, sf_dir))


def lower_total_substitutes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's approximate nearest neighbour with less than half its average total."""
    return find_substitutes(*read_items_and_cache(spark, sf_dir))


def synonym_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group spelling variants of item names so that their rows can be pooled."""
    return group_synonyms(*read_items_and_cache(spark, sf_dir))
