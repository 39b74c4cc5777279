"""Label rows with their cooking method and report on unlabelled rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lower, when

from assaygrid.catalog import GLYCATION_CATALOG
from assaygrid.functions.labels import base_name, parenthesised_ending
from assaygrid.functions.numbers import count_finite
from assaygrid.plans.core import (
    labelled,
    read_items,
    read_labelled_items,
    with_cooking_method,
    with_published_names,
)
from assaygrid.reporting import JobResult
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_table, read_vocabulary
from assaygrid.workspace import new_output_path


def write_partitioned_by_method(
    items: DataFrame, vocabulary: Sequence[str], output_folder: str
) -> JobResult:
    """Write the ``labelled`` table partitioned by method and report the dropped row count."""
    base = base_name(col("specification"), col("cooking_method")).alias("base_name")
    labelled_df = labelled(items, vocabulary).select(
        "row_id", "food", "specification", base, "cooking_method", "total"
    )
    output = VersionedOutput(items.sparkSession, output_folder)
    with output.new_version() as version:
        version.replace(
            "labelled",
            with_published_names(labelled_df),
            partition_by=["cooking_method"],
        )
        version.report["rows_dropped"] = (
            items.count() - version.report["written"]["labelled"]
        )
    return JobResult(output.read("labelled"), output.report)


def count_rows_by_stage(
    df: DataFrame, vocabulary: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Count each study's input, named, labelled and dropped rows, and rows with no finite measure."""
    name_counts_df = df.groupBy("study_id", "specification").agg(
        count("*").alias("rows"),
        count_if(count_finite(measures) == 0).alias("empty_rows"),
    )
    is_named = col("specification") != ""
    is_labelled = isnotnull("cooking_method")

    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        with_cooking_method(name_counts_df, vocabulary)
        .groupBy("study_id")
        .agg(
            F.sum("rows").alias("rows_read"),
            count_rows_if(is_named).alias("rows_named"),
            count_rows_if(is_labelled).alias("rows_labelled"),
            count_rows_if(~is_labelled).alias("rows_dropped"),
            F.sum("empty_rows").alias("rows_without_values"),
            count_if(is_named).alias("distinct_names"),
        )
    )


def find_unmatched_suffixes(items: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Aggregate unlabelled names by parenthesised suffix.

    ``in_vocabulary`` flags suffixes that match the vocabulary once normalised and lowercased.
    """
    name_stats_df = items.groupBy("specification").agg(
        count("*").alias("rows"), F.sum("total").alias("total")
    )
    suffix = lower(parenthesised_ending(col("specification")))
    return (
        with_cooking_method(name_stats_df, vocabulary)
        .filter(isnull("cooking_method") & suffix.isNotNull())
        .groupBy(suffix.alias("suffix"))
        .agg(
            F.sum("rows").alias("item_count"),
            count("*").alias("distinct_names"),
            (F.sum("total") / F.sum("rows")).alias("avg_total"),
        )
        .withColumn(
            "in_vocabulary", col("suffix").isin([m.lower() for m in vocabulary])
        )
    )


def drop_unlabelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows included in the summary, with their cooking method."""
    return read_labelled_items(spark, sf_dir).select(
        "row_id", "specification", "cooking_method"
    )


def suffix_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the labelled rows, partitioned by method to allow partition pruning."""
    items = read_items(spark, sf_dir)
    vocabulary = read_vocabulary(spark, sf_dir)
    return write_partitioned_by_method(
        items, vocabulary, new_output_path(spark, "labelled")
    ).rows


def stage_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each study's row counts at each stage of the summary pipeline."""
    measurements = read_table(spark, sf_dir, "measurements")
    return count_rows_by_stage(
        measurements, read_vocabulary(spark, sf_dir), GLYCATION_CATALOG.columns
    )


def unlabelled_suffixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spelling variants and methods that the vocabulary does not match."""
    return find_unmatched_suffixes(
        read_items(spark, sf_dir), read_vocabulary(spark, sf_dir)
    )
