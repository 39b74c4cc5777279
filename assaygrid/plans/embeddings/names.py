"""Distinct item names and their vectors, the shared inputs of all embedding jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from assaygrid.functions.vectors import unit_vector
from assaygrid.operators.embedding import EmbeddingModel, get_latest_vectors
from assaygrid.plans.core import read_items
from assaygrid.sources.tables import read_table

DEFAULT_ANCHOR = "Food"


def count_distinct_values(df: DataFrame, column: str, *aggs: Column) -> DataFrame:
    """Return a column's distinct non-null values as ``text``, with ``row_count`` and ``aggs``."""
    return (
        df.filter(isnotnull(column))
        .groupBy(col(column).alias("text"))
        .agg(count("*").alias("row_count"), *aggs)
    )


def get_distinct_item_names(df: DataFrame, *aggs: Column) -> DataFrame:
    """Return each distinct item name as ``text``, with its ``row_count`` and ``aggs``."""
    return count_distinct_values(df, "specification", *aggs)


def get_unit_vectors(cache_df: DataFrame, model: EmbeddingModel) -> DataFrame:
    """Return each cached ``text`` with its latest ``vector``, normalized to unit length."""
    vector = unit_vector(col("embedding")).alias("vector")
    return get_latest_vectors(cache_df, model).select("text", vector)


def read_items_and_cache(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the measurements with their computed sums, and the embedding cache table."""
    return read_items(spark, data_dir), read_table(spark, data_dir, "embedding_cache")


def distinct_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct item names to embed, each with its row count."""
    return get_distinct_item_names(read_table(spark, sf_dir, "measurements"))
