"""Row sums and projections of the measurements for publishing. None of these queries shuffle."""

from pyspark.sql import DataFrame, SparkSession

from assaygrid.catalog import GLYCATION_CATALOG, SUM_COLUMNS
from assaygrid.functions.numbers import count_finite
from assaygrid.operators.columns import move_columns_to_end, nullify_non_finite
from assaygrid.plans.core import read_items, with_published_names, with_sums
from assaygrid.sources.tables import read_catalog, read_table


def measure_group_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's sums per configured catalog group and its count of missing measures."""
    catalog = read_catalog(spark, sf_dir)
    missing_count = len(catalog.columns) - count_finite(catalog.columns)
    items_df = with_sums(read_table(spark, sf_dir, "measurements"), catalog)
    return items_df.select(
        "row_id", *SUM_COLUMNS, missing_count.alias("missing_measures")
    )


def rename_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's IDs and text columns under their published names."""
    measurements_df = read_table(spark, sf_dir, "measurements")
    return with_published_names(measurements_df).select(
        "row_id", "study_id", "category", "food"
    )


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the items with columns in display order: names, sums, then individual measures."""
    items_df = read_items(spark, sf_dir).drop(
        "study_id", "reported_at", "received_at", "note"
    )
    return move_columns_to_end(
        nullify_non_finite(items_df, GLYCATION_CATALOG.columns),
        GLYCATION_CATALOG.columns,
    )
