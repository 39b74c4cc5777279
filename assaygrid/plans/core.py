"""Transformations shared by most jobs: row sums, labelling, scoring and aggregation by label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count_if,
    isnotnull,
    lower,
    posexplode,
    sort_array,
    struct,
    when,
)

from assaygrid.catalog import GLYCATION_CATALOG, SCORE_PREFIXES, SUM_COLUMNS, Catalog
from assaygrid.functions.labels import extract_label
from assaygrid.operators.columns import (
    nullify_non_finite,
    rename_columns,
    with_group_sums,
)
from assaygrid.operators.ordering import RangePartitioner
from assaygrid.operators.ranking import ColumnDistributions
from assaygrid.sources.tables import read_table, read_vocabulary


def with_sums(df: DataFrame, catalog: Catalog = GLYCATION_CATALOG) -> DataFrame:
    """Add the total and two subtotal columns. Rows with these columns are called *items*."""
    return with_group_sums(df, catalog.groups)


def with_cooking_method(
    df: DataFrame, vocabulary: Sequence[str], qualified: bool = False
) -> DataFrame:
    """Add ``cooking_method``, extracted from the end of the item name, or null if none matches."""
    method = extract_label(col("specification"), vocabulary, qualified)
    return df.withColumn("cooking_method", method)


def labelled(
    df: DataFrame, vocabulary: Sequence[str], qualified: bool = False
) -> DataFrame:
    """Add ``cooking_method`` and drop rows where it is null."""
    return with_cooking_method(df, vocabulary, qualified).filter(
        isnotnull("cooking_method")
    )


def with_published_names(df: DataFrame) -> DataFrame:
    """Rename source columns ``food`` and ``specification`` to ``category`` and ``food``."""
    return rename_columns(df, {"food": "category", "specification": "food"})


def to_items(df: DataFrame, catalog: Catalog = GLYCATION_CATALOG) -> DataFrame:
    """Add sums, replace non-finite measures with null and apply the published column names."""
    return with_published_names(
        nullify_non_finite(with_sums(df, catalog), catalog.columns)
    )


def score_items(
    df: DataFrame, key_columns: Sequence[str], catalog: Catalog = GLYCATION_CATALOG
) -> DataFrame:
    """Build the item table in publication order, with a global percentile and z-score per sum.

    The measures are scanned twice: once to compute the distributions and once to sort. If the
    ranks can be broadcast, scores are added after the sort to avoid shuffling them.
    """
    items = to_items(df, catalog)
    distributions = ColumnDistributions(items, SCORE_PREFIXES)
    partitioner = RangePartitioner(
        items,
        ["category", "food", *key_columns],
        distributions.value_count // len(SUM_COLUMNS),
    )
    if distributions.are_broadcast:
        scored_df = partitioner.number(items, widen=distributions.add_scores)
    else:
        scored_df = partitioner.number(distributions.add_scores(items))
    leading_columns = [
        *key_columns,
        "sort_no",
        *(field.column for field in catalog.item_fields),
    ]
    return scored_df.select(*leading_columns, *scored_df.drop(*leading_columns).columns)


def diff_items(
    df: DataFrame, item: Sequence[str], is_after: Column, compared: Sequence[str] = ()
) -> DataFrame:
    """Return added, removed and changed items, with row counts and mean totals before and after.

    ``is_after`` assigns each row to the "before" or "after" side. An item has changed if the row
    counts differ for any combination of ``total`` and ``compared`` values, so individual rows
    never need to be matched.
    """
    count_before = col("before")
    count_after = col("after")
    total = col("total")
    change_kind = (
        when(F.sum(count_before) == 0, "added")
        .when(F.sum(count_after) == 0, "removed")
        .when(bool_or(count_before != count_after), "changed")
    )

    def weighted_mean(count: Column) -> Column:
        weight = when((count > 0) & total.isNotNull(), count)
        return F.sum(weight * total) / F.sum(weight)

    return (
        df.groupBy(*item, "total", *compared)
        .agg(count_if(~is_after).alias("before"), count_if(is_after).alias("after"))
        .groupBy(*item)
        .agg(
            change_kind.alias("change_kind"),
            F.sum(count_before).alias("rows_before"),
            F.sum(count_after).alias("rows_after"),
            weighted_mean(count_before).alias("avg_total_before"),
            weighted_mean(count_after).alias("avg_total_after"),
        )
        .filter(isnotnull("change_kind"))
    )


def count_and_mean_aggs() -> list[Column]:
    """Return aggregate expressions for ``item_count`` and the unweighted mean of each sum column."""
    return [
        F.count("*").alias("item_count"),
        *(avg(s).alias(f"avg_{s}") for s in SUM_COLUMNS),
    ]


def summarise_methods(labelled_items: DataFrame) -> DataFrame:
    """Aggregate items by cooking method and return the summary in publication order."""
    return sort_by_method(
        labelled_items.groupBy("cooking_method").agg(*count_and_mean_aggs())
    )


def sort_by_method(summary: DataFrame) -> DataFrame:
    """Sort a summary with one row per cooking method case-insensitively and add ``sort_no``."""
    metric_columns = summary.drop("cooking_method").columns
    sortable_row = struct(lower("cooking_method"), "cooking_method", *metric_columns)
    return (
        summary.agg(sort_array(collect_list(sortable_row)).alias("entries"))
        .select(posexplode("entries"))
        .select(
            "col.cooking_method",
            (col("pos") + 1).cast("long").alias("sort_no"),
            *(f"col.{column}" for column in metric_columns),
        )
    )


def read_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the measurement table and add the sum columns."""
    return with_sums(read_table(spark, folder, "measurements"))


def read_labelled_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the items that have a cooking method."""
    return labelled(read_items(spark, folder), read_vocabulary(spark, folder))
