"""Pool, audit and diff the releases published by each site."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from assaygrid.catalog import (
    NAME_FIELDS,
    SCORE_FIELDS,
    SUMMARY_FIELDS,
    SUM_COLUMNS,
    Field,
)
from assaygrid.functions.labels import extract_label
from assaygrid.operators.joins import join_lookup
from assaygrid.operators.ordering import asc_case_insensitive, add_row_numbers
from assaygrid.plans.core import diff_items
from assaygrid.reporting import JobResult
from assaygrid.sources.json_records import (
    ParsedFiles,
    parse_files,
    build_published_columns,
    read_published_files,
)
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_vocabulary
from assaygrid.workspace import checkpoint, new_output_path

_RELEASE_KEY = ["site_id", "release_no"]
_FIELDS_BY_KIND = {
    "items": (*NAME_FIELDS, Field("total", SCORE_FIELDS["total"])),
    "summary": SUMMARY_FIELDS,
}
# Maximum difference between two means caused by rounding each to two decimal places.
_ROUNDING_TOLERANCE = 0.0101
_RELEASE_BUCKET_BITS = 16


def pool_summaries(files_df: DataFrame, output_folder: str) -> JobResult:
    """Combine every site's latest readable summary, weighted by count, and publish the result.

    Files that cannot be parsed are written to ``unreadable``.
    """
    parsed = _parse_files_of_kind(files_df, "summary")
    latest_df = parsed.readable.groupBy("site_id").agg(
        F.max("release_no").alias("release_no")
    )
    count = col("item_count")
    avg_cols = [f"avg_{name}" for name in SUM_COLUMNS]
    pooled_df = (
        join_lookup(
            parsed.records.dropna().filter(count > 0), latest_df, _RELEASE_KEY, "semi"
        )
        .groupBy("cooking_method")
        .agg(
            count_distinct("site_id").alias("site_count"),
            F.sum(count).alias("item_count"),
            *(
                (F.sum(count * col(name)) / F.sum(count)).alias(name)
                for name in avg_cols
            ),
        )
    )
    pooled_df = add_row_numbers(pooled_df, asc_case_insensitive("cooking_method"))
    with VersionedOutput(files_df.sparkSession, output_folder).new_version() as version:
        version.publish("summary", pooled_df, build_published_columns(SUMMARY_FIELDS))
        version.replace("unreadable", parsed.unreadable)
    output_cols = ["cooking_method", "sort_no", "site_count", "item_count", *avg_cols]
    return JobResult(pooled_df.select(*output_cols), version.report)


def audit_releases(
    files_df: DataFrame, vocabulary: Sequence[str], output_folder: str
) -> JobResult:
    """Recompute each release's summary from its items and reconcile it with the published one.

    Releases with a missing or unreadable file are skipped and written to ``incomplete``.
    """
    items = _parse_files_of_kind(files_df, "items")
    summaries = _parse_files_of_kind(files_df, "summary")
    releases_df = checkpoint(
        _get_file_states(items, "items_file")
        .join(_get_file_states(summaries, "summary_file"), _RELEASE_KEY, "full")
        .fillna("missing")
    )
    is_complete = (col("items_file") == "readable") & (
        col("summary_file") == "readable"
    )
    with VersionedOutput(files_df.sparkSession, output_folder).new_version() as version:
        version.replace("incomplete", releases_df.filter(~is_complete))

    join_keys = [*_RELEASE_KEY, "cooking_method"]
    recomputed_df = (
        items.records.withColumn(
            "cooking_method", extract_label(col("food"), vocabulary)
        )
        .filter(isnotnull("cooking_method"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("item_count"), avg("total").alias("item_avg"))
    )
    published_df = (
        summaries.records.filter(isnotnull("cooking_method"))
        .groupBy(*join_keys)
        .agg(min_by(struct("item_count", "avg_total"), "record_no").alias("stated"))
    )
    compared_df = recomputed_df.join(published_df, join_keys, "full").select(
        *join_keys,
        coalesce("item_count", lit(0)).alias("item_count"),
        "item_avg",
        col("stated.item_count").alias("stated_count"),
        col("stated.avg_total").alias("stated_avg"),
        _audit_status().alias("status"),
    )
    audit_df = join_lookup(
        compared_df,
        releases_df.filter(is_complete).select(*_RELEASE_KEY),
        _RELEASE_KEY,
        "semi",
    )
    return JobResult(audit_df, version.report)


def diff_releases(files_df: DataFrame) -> DataFrame:
    """Return the items added, removed or changed between consecutive readable releases."""
    parsed = _parse_files_of_kind(files_df, "items")
    release_pair = struct("release_no", "previous_release_no")
    pairs_df = _with_previous_release(parsed.readable).select(
        "site_id",
        explode(array("release_no", "previous_release_no")).alias("release_no"),
        release_pair.alias("pair"),
    )
    item_keys = ["site_id", "pair", "category", "food"]
    is_after = col("release_no") == col("pair.release_no")
    changes_df = diff_items(
        join_lookup(parsed.records, pairs_df, _RELEASE_KEY), item_keys, is_after
    )
    leading_cols = [
        "site_id",
        "pair.release_no",
        "category",
        "food",
        "pair.previous_release_no",
    ]
    return changes_df.select(*leading_cols, *changes_df.drop(*item_keys).columns)


def _parse_files_of_kind(files_df: DataFrame, kind: str) -> ParsedFiles:
    filtered_df = files_df.filter(col("kind") == kind).select(
        "export_id", *_RELEASE_KEY, "body"
    )
    return parse_files(filtered_df, _FIELDS_BY_KIND[kind])


def _get_file_states(parsed: ParsedFiles, state_col: str) -> DataFrame:
    readable_df = parsed.readable.select(
        *_RELEASE_KEY, lit("readable").alias(state_col)
    )
    return readable_df.union(parsed.unreadable.select(*_RELEASE_KEY, lit("unreadable")))


def _audit_status() -> Column:
    published = col("stated")
    return (
        when(published.isNull(), "only_items")
        .when(isnull("item_count"), "only_summary")
        .when(~col("item_count").eqNullSafe(published["item_count"]), "count_differs")
        .when(
            F.abs(col("item_avg") - published["avg_total"]) <= _ROUNDING_TOLERANCE, "ok"
        )
        .otherwise("mean_differs")
    )


def _with_previous_release(releases_df: DataFrame) -> DataFrame:
    """Return each release with its ``previous_release_no``, excluding each site's first release.

    The 32-bit release numbers are bucketed by their upper 16 bits (``era``). This limits both the
    within-bucket and the cross-bucket window to 65,536 rows per partition.
    """
    bucketed_df = releases_df.withColumn(
        "era", shiftright("release_no", _RELEASE_BUCKET_BITS)
    )
    bucket_window = Window.partitionBy("site_id", "era").orderBy("release_no")
    within_bucket_df = bucketed_df.select(
        *_RELEASE_KEY, lag("release_no").over(bucket_window)
    )
    site_window = Window.partitionBy("site_id").orderBy("era")
    cross_bucket_df = (
        bucketed_df.groupBy("site_id", "era")
        .agg(F.min("release_no").alias("first"), F.max("release_no").alias("last"))
        .select("site_id", "first", lag("last").over(site_window))
    )
    return (
        within_bucket_df.union(cross_bucket_df)
        .toDF(*_RELEASE_KEY, "previous_release_no")
        .dropna()
    )


def pool_published_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weighted averages per cooking method across the latest summaries of all sites."""
    files_df = read_published_files(spark, sf_dir)
    return pool_summaries(files_df, new_output_path(spark, "pooled")).rows


def audit_published_releases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each release's item and summary files to detect stale summaries."""
    files_df = read_published_files(spark, sf_dir)
    vocabulary = read_vocabulary(spark, sf_dir)
    return audit_releases(files_df, vocabulary, new_output_path(spark, "audit")).rows


def release_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the items that each published release added, removed or changed."""
    return diff_releases(read_published_files(spark, sf_dir))
