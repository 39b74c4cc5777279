"""Arrival rate of new item names, used to size embedding workloads and the cache."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    trunc,
    xxhash64,
)

from assaygrid.sources.tables import read_table

# Sketches of 2^14 registers have a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def count_names_by_month(measurements_df: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative distinct name counts by month of arrival.

    A single pass builds one HyperLogLog sketch per month. The cumulative count is a running union
    of those sketches, so the unpartitioned window only processes one row per calendar month.
    """
    # Hash the names first: sketches ignore empty strings, which are valid names here.
    sketch = hll_sketch_agg(xxhash64("specification"), _HLL_LG_CONFIG_K)
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return (
        measurements_df.filter(isnotnull("specification"))
        .groupBy(trunc("received_at", "month").alias("month_start"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
        .select(
            "month_start",
            "row_count",
            hll_sketch_estimate("sketch").alias("names_in_month"),
            hll_sketch_estimate(cumulative_sketch).alias("names_so_far"),
        )
    )


def approx_distinct_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate monthly and cumulative counts of distinct item names."""
    return count_names_by_month(read_table(spark, sf_dir, "measurements"))
