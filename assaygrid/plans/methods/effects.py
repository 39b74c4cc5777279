"""Estimate the effect of each cooking method, controlling for the base food.

The per-method summary confounds the effect of a method with the mix of foods cooked that way.
These jobs only compare items with the same *base name*: the name without its method suffix.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    log,
    struct,
    when,
)

from assaygrid.functions.labels import base_name
from assaygrid.plans.core import labelled, read_items
from assaygrid.sources.tables import read_vocabulary, create_local_df

RAW_METHOD = "raw"
# Means within this tolerance are ranked as ties.
_TIE_TOLERANCE = 1e-9
_EFFECTS_SCHEMA = (
    "cooking_method string, item_count bigint, base_count bigint, factor_vs_raw double"
)


def compare_with_raw(items: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Compare each method's mean total with the raw mean and rank the methods per base name."""
    base_window = Window.partitionBy("base_name")
    is_raw = col("cooking_method") == RAW_METHOD
    mean, raw_mean = col("mean"), col("raw.mean")
    lower_means = F.filter("cooked_means", lambda x: x < mean - _TIE_TOLERANCE)
    return (
        _aggregate_by_base_and_method(items, vocabulary, "total")
        .withColumn(
            "raw", F.max(when(is_raw, struct("rows", "mean"))).over(base_window)
        )
        .withColumn("cooked_means", collect_list(when(~is_raw, mean)).over(base_window))
        .filter(~is_raw & isnotnull("raw"))
        .select(
            "base_name",
            "cooking_method",
            col("rows").alias("cooked_rows"),
            col("raw.rows").alias("raw_rows"),
            mean.alias("cooked_mean"),
            raw_mean.alias("raw_mean"),
            when(raw_mean > 0, mean / raw_mean).alias("ratio"),
            (array_size(lower_means) + 1).alias("method_rank"),
        )
    )


def fit_method_effects(items: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Fit ``ln(total) = base effect + method effect`` and return each method's factor vs. raw.

    The number of base fixed effects grows with the data, so they are eliminated in Spark by
    demeaning within each base name. That leaves one equation per method. The factor is null for
    methods that are not connected to raw, directly or transitively, through shared base names.
    """
    log_df = items.filter(col("total") > 0).withColumn("log_total", log("total"))
    pairs = _build_normal_equations(
        _aggregate_by_base_and_method(log_df, vocabulary, "log_total")
    ).collect()
    diagonal = {pair.method: pair for pair in pairs if pair.method == pair.other}
    methods = sorted(diagonal)
    overlap = np.zeros((len(methods), len(methods)))
    for pair in pairs:
        overlap[methods.index(pair.method), methods.index(pair.other)] = pair.overlap
    factors = _solve_method_factors(
        methods, overlap, np.array([diagonal[m].surplus for m in methods])
    )
    rows = [(m, diagonal[m].rows, diagonal[m].bases, factors.get(m)) for m in methods]
    return create_local_df(items.sparkSession, rows, _EFFECTS_SCHEMA)


def _aggregate_by_base_and_method(
    items: DataFrame, vocabulary: Sequence[str], value_col: str
) -> DataFrame:
    """Aggregate by base name and method, which bounds the rows per base by the vocabulary size."""
    base = base_name(col("specification"), col("cooking_method")).alias("base_name")
    return (
        labelled(items, vocabulary)
        .groupBy(base, "cooking_method")
        .agg(count("*").alias("rows"), avg(value_col).alias("mean"))
    )


def _build_normal_equations(stats_df: DataFrame) -> DataFrame:
    """Build the normal equations, with one row per pair of methods that share a base name."""
    base_window = Window.partitionBy("base_name")
    row_count = col("rows")
    base_count = F.sum(row_count).over(base_window)
    base_mean = F.sum(row_count * col("mean")).over(base_window) / base_count
    return (
        stats_df.select(
            col("cooking_method").alias("method"),
            row_count,
            (row_count / base_count).alias("share"),
            (row_count * (col("mean") - base_mean)).alias("surplus"),
            collect_list(struct("cooking_method", row_count))
            .over(base_window)
            .alias("siblings"),
        )
        .withColumn("sibling", explode("siblings"))
        .groupBy("method", col("sibling.cooking_method").alias("other"))
        .agg(
            F.sum(col("share") * col("sibling.rows")).alias("overlap"),
            F.sum("surplus").alias("surplus"),
            F.sum(row_count).alias("rows"),
            count("*").alias("bases"),
        )
    )


def _solve_method_factors(
    methods: list[str], overlap: np.ndarray, demeaned_sums: np.ndarray
) -> dict[str, float]:
    is_raw = np.array([method == RAW_METHOD for method in methods], dtype=bool)
    is_connected = is_raw
    for _ in methods:
        is_connected = is_connected | (overlap[is_connected] > 0).any(axis=0)
    is_free = is_connected & ~is_raw
    laplacian = np.diag(overlap.sum(axis=1)) - overlap
    effects = np.zeros(len(methods))
    effects[is_free] = np.linalg.solve(
        laplacian[np.ix_(is_free, is_free)], demeaned_sums[is_free]
    )
    return {
        methods[index]: np.exp(effects[index]) for index in np.flatnonzero(is_connected)
    }


def cooking_effect_vs_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each cooked variant of a food with its raw baseline."""
    return compare_with_raw(read_items(spark, sf_dir), read_vocabulary(spark, sf_dir))


def adjusted_method_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each cooking method's multiplicative effect on the total, relative to raw."""
    return fit_method_effects(read_items(spark, sf_dir), read_vocabulary(spark, sf_dir))
