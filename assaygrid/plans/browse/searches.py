"""Batch evaluation of user searches against the full measurement table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, sort_array

from assaygrid.functions.text import fold_case, search_terms
from assaygrid.operators.joins import join_lookup
from assaygrid.operators.search import find_matches
from assaygrid.sources.tables import read_table
from assaygrid.workspace import checkpoint_with_metrics


def count_substring_matches(measurements: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the rows and item names matching each distinct search as a case-insensitive substring."""
    terms = array(fold_case(col("search_text")))
    return _count_matches(measurements, ["specification"], requests, terms)


def count_all_terms_matches(measurements: DataFrame, requests: DataFrame) -> DataFrame:
    """Count, per distinct search, the rows containing every term in their category, name or note."""
    columns = ["food", "specification", "note"]
    terms = search_terms(col("search_text"))
    return _count_matches(measurements, columns, requests, terms).drop("matched_names")


def _count_matches(
    measurements: DataFrame, columns: Sequence[str], requests: DataFrame, terms: Column
) -> DataFrame:
    """Count matches per search, deduplicating texts and term lists so each is matched once."""
    distinct_texts, metrics = checkpoint_with_metrics(
        measurements.groupBy(*columns).agg(
            count("*").alias("rows"), F.min("row_id").alias("first_row_id")
        ),
        total_rows=F.sum("rows"),
    )
    searches = requests.select("search_text").dropna().distinct()
    searches = searches.withColumn("terms", sort_array(terms))
    match_counts = (
        find_matches(distinct_texts, columns, searches.select("terms").distinct())
        .groupBy("terms")
        .agg(
            F.sum("rows").alias("matched_rows"),
            count("specification").alias("matched_names"),
            F.min("first_row_id").alias("first_row_id"),
        )
    )
    return (
        join_lookup(searches, match_counts, ["terms"], "left")
        .drop("terms")
        .fillna(0, ["matched_rows", "matched_names"])
        .withColumn("total_rows", lit(metrics["total_rows"] or 0).cast("long"))
    )


def substring_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the measurements whose item name contains each user search."""
    requests = read_table(spark, sf_dir, "view_requests")
    return count_substring_matches(read_table(spark, sf_dir, "measurements"), requests)


def all_terms_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the measurements matching each user search, parsed into words and quoted phrases."""
    requests = read_table(spark, sf_dir, "view_requests")
    return count_all_terms_matches(read_table(spark, sf_dir, "measurements"), requests)
