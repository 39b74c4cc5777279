"""Distribution of totals within each cooking method, as a sanity check on the simple means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    percentile_approx,
    posexplode,
    struct,
)

from assaygrid.functions.literals import constant
from assaygrid.operators.ordering import add_running_totals
from assaygrid.operators.ranking import compute_exact_quantiles
from assaygrid.operators.resampling import bootstrap_means
from assaygrid.plans.core import labelled, read_items, read_labelled_items
from assaygrid.sources.tables import read_vocabulary, create_local_df

_QUANTILES = {
    "min_total": 0,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "max_total": 1,
}
_APPROX_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 500
_COMPARISON_SCHEMA = "method_a string, method_b string, rows_a bigint, rows_b bigint, chance_higher double"


def compare_methods(items: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """For each pair of methods, compute the probability that the first's item has the higher total.

    This is the normalized Mann-Whitney U statistic, with ties counted as half. To avoid a cross
    join, a running count per method gives the number of its rows below each distinct total.
    """
    if not vocabulary:
        return create_local_df(items.sparkSession, [], _COMPARISON_SCHEMA)
    method_filters = {
        f"rows_{i}": col("cooking_method") == m for i, m in enumerate(vocabulary)
    }
    counts_df = (
        labelled(items, vocabulary)
        .groupBy("total")
        .agg(
            *(
                count_if(is_method).alias(name)
                for name, is_method in method_filters.items()
            )
        )
    )
    counts_below = {
        name: col(f"{name}_before") + col(name) / 2 for name in method_filters
    }
    comparison_aggs = (
        struct(
            F.max(f"{name}_overall").alias("rows"),
            F.sum(col("rows") * count_below).alias("wins"),
        )
        for name, count_below in counts_below.items()
    )
    method_names = constant(list(vocabulary), "array<string>")
    return (
        add_running_totals(counts_df, [], ["total"], list(method_filters))
        .select("*", posexplode(array(*method_filters)).alias("a", "rows"))
        .filter(col("rows") > 0)
        .groupBy("a")
        .agg(F.sum("rows").alias("rows_a"), array(*comparison_aggs).alias("rivals"))
        .select("a", "rows_a", posexplode("rivals").alias("b", "rival"))
        .filter((col("a") != col("b")) & (col("rival.rows") > 0))
        .select(
            method_names[col("a")].alias("method_a"),
            method_names[col("b")].alias("method_b"),
            "rows_a",
            col("rival.rows").alias("rows_b"),
            (col("rival.wins") / col("rows_a") / col("rival.rows")).alias(
                "chance_higher"
            ),
        )
    )


def method_rank_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact probability that one method's item has a higher total than another's."""
    return compare_methods(read_items(spark, sf_dir), read_vocabulary(spark, sf_dir))


def method_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact min, quartiles, 95th percentile and max of the total per method."""
    items_df = read_labelled_items(spark, sf_dir)
    quantiles_df = compute_exact_quantiles(
        items_df, "total", ["cooking_method"], _QUANTILES
    )
    return quantiles_df.withColumnRenamed("size", "item_count")


def approx_method_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 of the total per category and method."""
    quantiles = percentile_approx(
        "total", list(_APPROX_QUANTILES.values()), _SKETCH_ACCURACY
    )
    return (
        read_labelled_items(spark, sf_dir)
        .filter(isnotnull("food"))
        .groupBy(col("food").alias("category"), "cooking_method")
        .agg(
            count("*").alias("item_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_APPROX_QUANTILES)
            ),
        )
    )


def bootstrap_method_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 95% bootstrap confidence interval for each method's mean total.

    Whole studies are resampled (a cluster bootstrap), because rows from the same study share its
    laboratory's bias.
    """
    items_df = read_labelled_items(spark, sf_dir)
    return bootstrap_means(
        items_df, "cooking_method", "study_id", "total"
    ).withColumnsRenamed(
        {
            "clusters": "study_count",
            "size": "item_count",
            "mean": "avg_total",
            "low": "low_total",
            "high": "high_total",
        }
    )
