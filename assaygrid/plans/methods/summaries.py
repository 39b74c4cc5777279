"""Counts and means per cooking method. Each job scans once and shuffles only partial aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
    try_divide,
)

from assaygrid.catalog import SUM_COLUMNS, Catalog, Measure
from assaygrid.functions.labels import label_suffix
from assaygrid.functions.numbers import finite_or_null
from assaygrid.plans.core import (
    count_and_mean_aggs,
    sort_by_method,
    labelled,
    read_items,
    read_labelled_items,
    summarise_methods,
)
from assaygrid.sources.tables import read_catalog, read_vocabulary

# Grain labels for the (category, method) cube, indexed by grouping ID.
_GRAINS = ["both", "category", "method", "all"]
_BREAKDOWN_SCHEMA = (
    "array<struct<measure: string, crosslinking: boolean, present_rows: bigint,"
    " mean_amount: double, share: double>>"
)


def summarise_with_subtotals(labelled_df: DataFrame) -> DataFrame:
    """Summarise by category and method, with subtotals for each and a grand total."""
    aggregated_df = labelled_df.groupBy(
        col("food").alias("category"), "cooking_method"
    ).agg(
        F.count("*").alias("rows"), *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    cube_df = aggregated_df.cube("category", "cooking_method").agg(
        lit(_GRAINS)[grouping_id().cast("int")].alias("grain"),
        F.sum("rows").alias("item_count"),
        *((F.sum(name) / F.sum("rows")).alias(f"avg_{name}") for name in SUM_COLUMNS),
    )
    return cube_df.select("grain", *cube_df.drop("grain").columns)


def break_down_by_measure(labelled_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each measure's mean per method and its share of the method's total amount."""
    amounts = {
        c: coalesce(F.sum(finite_or_null(col(c))), lit(0.0)) for c in catalog.columns
    }
    total_amount = sum(amounts.values(), lit(0.0))

    def build_measure_stats(measure: Measure) -> Column:
        amount = amounts[measure.column]
        finite_count = F.count(finite_or_null(col(measure.column)))
        mean = try_divide(amount, finite_count)
        share = try_divide(amount, total_amount)
        return struct(
            lit(measure.column), lit(measure.crosslinking), finite_count, mean, share
        )

    return (
        labelled_df.groupBy("cooking_method")
        .agg(
            array(*map(build_measure_stats, catalog.measures))
            .cast(_BREAKDOWN_SCHEMA)
            .alias("parts")
        )
        .select("cooking_method", inline("parts"))
    )


def label_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and average sums per cooking method, in published order."""
    return summarise_methods(read_labelled_items(spark, sf_dir))


def label_summary_qualified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The summary when endings such as ``(lean, boiled)`` count too, and the rows that gains."""
    items = labelled(
        read_items(spark, sf_dir), read_vocabulary(spark, sf_dir), qualified=True
    )
    is_recovered = ~col("specification").endswith(label_suffix(col("cooking_method")))
    count, *averages = count_and_mean_aggs()
    recovered_count = count_if(is_recovered).alias("recovered_count")
    return sort_by_method(
        items.groupBy("cooking_method").agg(count, recovered_count, *averages)
    )


def grouped_count_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and average sums per study and cooking method."""
    items = read_labelled_items(spark, sf_dir)
    return items.groupBy("study_id", "cooking_method").agg(*count_and_mean_aggs())


def category_method_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return average sums by category and cooking method, with subtotals and a grand total."""
    return summarise_with_subtotals(read_labelled_items(spark, sf_dir))


def method_composition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each cooking method's total by compound."""
    return break_down_by_measure(
        read_labelled_items(spark, sf_dir), read_catalog(spark, sf_dir)
    )
