"""Batch processing of page requests for the item and summary views.

Requests that differ only in pagination share a *listing*: a combination of file, search and sort
order. Each listing is filtered, sorted and ranked once, regardless of how many requests use it.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    lower,
    sequence,
    when,
)

from assaygrid.catalog import GLYCATION_CATALOG, SUMMARY_FIELDS, Field
from assaygrid.functions.text import fold_case
from assaygrid.operators.joins import join_lookup, plan_join
from assaygrid.operators.ordering import (
    asc_nulls_last,
    top_n_per_group,
    add_group_row_numbers,
)
from assaygrid.operators.search import find_matches
from assaygrid.reporting import JobResult
from assaygrid.sources.json_records import parse_files, read_published_files
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_table
from assaygrid.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    new_output_path,
    size_in_bytes,
)

_FILE_KEY = ["export_id"]
_SEARCH_KEY = [*_FILE_KEY, "search"]
_LISTING_KEY = [*_SEARCH_KEY, "sort_field", "descending"]
# Largest per-group limit that Spark will push down before the shuffle.
_MAX_TOP_K_DEPTH = 1000


@dataclass(frozen=True)
class ViewConfig:
    """Source file kind, columns, and search and pagination settings for a table view."""

    kind: str
    fields: tuple[Field, ...]
    shown: tuple[str, ...]
    page_sizes: tuple[int, ...]
    default_page_size: int
    searched: str | None = None


ITEM_VIEW = ViewConfig(
    kind="items",
    fields=GLYCATION_CATALOG.item_fields,
    shown=("category", "food", "total", "total_percentile"),
    page_sizes=(25, 50, 100, 200),
    default_page_size=50,
    searched="food",
)
SUMMARY_VIEW = ViewConfig(
    kind="summary",
    fields=SUMMARY_FIELDS,
    shown=tuple(field.column for field in SUMMARY_FIELDS),
    page_sizes=(10,),
    default_page_size=10,
)


def serve_pages(
    requests: DataFrame, files: DataFrame, view: ViewConfig, output_folder: str
) -> JobResult:
    """Return one row per record on each requested page, with values exactly as published.

    Requests for an unknown or unreadable file are written to ``unanswered``.
    """
    page_requests = checkpoint(_apply_request_defaults(requests, view))
    parsed = parse_files(
        _filter_requested_files(files, page_requests, view), view.fields
    )
    with VersionedOutput(requests.sparkSession, output_folder).new_version() as version:
        version.replace(
            "unanswered",
            _find_unanswered_requests(page_requests, files, parsed.unreadable),
        )

    page_requests = plan_join(page_requests, _FILE_KEY, parsed.size).join(
        page_requests, parsed.readable
    )
    page_requests = page_requests.filter(col("skipped") < col("record_count"))
    matches = _search_records(parsed.records.drop("record_count"), page_requests, view)
    page_slots = _paginate_requests(
        page_requests, _rank_listing_records(matches, page_requests, view), view
    )
    match_counts = matches.groupBy(*_SEARCH_KEY).agg(count("*").alias("matched_rows"))
    slots_with_counts = join_lookup(page_slots, match_counts, _SEARCH_KEY)
    join_key = [*_FILE_KEY, "record_no"]
    display_records = parsed.records.select(*join_key, *view.shown)
    pages = plan_join(slots_with_counts, join_key, parsed.size).join(
        slots_with_counts, display_records
    )
    count_columns = "matched_rows", col("record_count").alias("total_rows")
    output_columns = ["request_id", "slot", "record_no", *view.shown, *count_columns]
    return JobResult(pages.select(*output_columns), version.report)


def count_matches(
    requests: DataFrame, files: DataFrame, view: ViewConfig = ITEM_VIEW
) -> DataFrame:
    """Count matched and total records for each request to a readable file, without sorting."""
    text_fields = [field for field in view.fields if field.type == "string"]
    parsed = parse_files(_filter_requested_files(files, requests, view), text_fields)
    page_requests = checkpoint(
        join_lookup(_apply_request_defaults(requests, view), parsed.readable, _FILE_KEY)
    )
    match_counts = (
        _search_records(parsed.records, page_requests, view)
        .groupBy(*_SEARCH_KEY)
        .count()
    )
    return join_lookup(page_requests, match_counts, _SEARCH_KEY, "left").select(
        "request_id",
        coalesce("count", lit(0)).alias("matched_rows"),
        col("record_count").alias("total_rows"),
    )


def _filter_requested_files(
    files: DataFrame, requests: DataFrame, view: ViewConfig
) -> DataFrame:
    """Keep only the view's requested files, to avoid parsing the rest."""
    view_files = files.filter(col("kind") == view.kind).select("export_id", "body")
    return join_lookup(
        view_files, requests.select("export_id").distinct(), _FILE_KEY, "semi"
    )


def _apply_request_defaults(requests: DataFrame, view: ViewConfig) -> DataFrame:
    """Deduplicate requests and replace null or invalid parameters with the view's defaults."""
    sort_field = col("sort_field")
    sort_dir = col("sort_dir")
    page_size = col("page_size")
    is_valid_field = sort_field.isin([f.name for f in view.fields])
    is_numeric = sort_field.isin([f.name for f in view.fields if f.type != "string"])
    descending = when(sort_dir.isin("asc", "desc"), sort_dir == "desc").otherwise(
        is_numeric
    )
    page_size = when(page_size.isin(*view.page_sizes), page_size).otherwise(
        view.default_page_size
    )
    offset = greatest("page_no", lit(0)).cast("long") * page_size
    return requests.dropDuplicates(["request_id"]).select(
        "request_id",
        "export_id",
        (fold_case(col("search_text")) if view.searched else lit("")).alias("search"),
        when(is_valid_field, sort_field).alias("sort_field"),
        when(is_valid_field, descending).alias("descending"),
        offset.alias("skipped"),
        (offset + page_size).alias("page_end"),
    )


def _find_unanswered_requests(
    page_requests: DataFrame, files: DataFrame, unreadable: DataFrame
) -> DataFrame:
    file_status = (
        files.select("export_id")
        .join(unreadable.withColumn("readable", lit(False)), "export_id", "left")
        .fillna(True)
    )
    is_readable = col("readable")
    reason = when(is_readable.isNull(), "unknown_file").when(
        ~is_readable, "unreadable_file"
    )
    return (
        join_lookup(page_requests, file_status, _FILE_KEY, "left")
        .select("request_id", "export_id", reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def _search_records(
    records: DataFrame, page_requests: DataFrame, view: ViewConfig
) -> DataFrame:
    """Return one row per record and matching ``search`` requested for that record's file."""
    if not view.searched:
        return records.withColumn("search", lit(""))
    searches = (
        page_requests.select(*_SEARCH_KEY)
        .distinct()
        .withColumn("terms", array("search"))
    )
    return find_matches(records, [view.searched], searches, within=_FILE_KEY).drop(
        "terms"
    )


def _rank_listing_records(
    matches: DataFrame, page_requests: DataFrame, view: ViewConfig
) -> DataFrame:
    """Assign ``sort_no`` to each listing's records, up to the end of its deepest requested page.

    Only the sort keys are ranked, not full records. Shallow listings, the common case, use a top-k
    limit in each task before the shuffle; deep listings fall back to a full sort.
    """
    depth = col("depth")
    listings = page_requests.groupBy(*_LISTING_KEY).agg(
        F.max("page_end").alias("depth")
    )
    is_deep = depth > _MAX_TOP_K_DEPTH
    listings, metrics = checkpoint_with_metrics(
        listings,
        size=size_in_bytes(listings),
        deep=count_if(is_deep),
        depth=F.max(when(~is_deep, depth)),
    )
    join_plan = plan_join(matches, _SEARCH_KEY, metrics["size"])

    def select_sort_keys(listing_filter: Column) -> DataFrame:
        joined_df = join_plan.join(matches, listings.filter(listing_filter))
        return joined_df.select(
            *_LISTING_KEY, "depth", "record_no", *_build_sort_keys(view)
        )

    sort_order = [
        *asc_nulls_last("amount", "text_up"),
        desc_nulls_last("text_down"),
        "record_no",
    ]
    ranked_df = top_n_per_group(
        select_sort_keys(~is_deep), _LISTING_KEY, sort_order, metrics["depth"] or 1
    )
    ranked_df = ranked_df.withColumnRenamed("slot", "sort_no")
    if metrics["deep"]:
        deep_ranked_df = add_group_row_numbers(
            checkpoint(select_sort_keys(is_deep)), _LISTING_KEY, sort_order
        )
        ranked_df = ranked_df.unionByName(deep_ranked_df.drop("group_rows"))
    return ranked_df.filter(col("sort_no") <= depth).select(
        *_LISTING_KEY, "sort_no", "record_no"
    )


def _build_sort_keys(view: ViewConfig) -> list[Column]:
    """Build three sort keys so that one ordering handles every listing's field and direction."""
    text_keys = [lit(None).cast("string")]
    numeric_keys = [lit(None).cast("double")]
    for field in view.fields:
        sort_value = when(col("sort_field") == field.name, col(field.column))
        (text_keys if field.type == "string" else numeric_keys).append(sort_value)
    text_key = lower(coalesce(*text_keys))
    descending = col("descending")
    return [
        (coalesce(*numeric_keys) * when(descending, -1).otherwise(1)).alias("amount"),
        when(~descending, text_key).alias("text_up"),
        when(descending, text_key).alias("text_down"),
    ]


def _paginate_requests(
    page_requests: DataFrame, ranked_df: DataFrame, view: ViewConfig
) -> DataFrame:
    """Match requests to their records, splitting pages into fixed-size blocks for an equi-join."""
    block_size = math.gcd(*view.page_sizes)

    def get_block_index(position: Column) -> Column:
        return floor((position - 1) / block_size)

    blocks = sequence(
        get_block_index(col("skipped") + 1), get_block_index(col("page_end"))
    )
    records = ranked_df.withColumn("block", get_block_index(col("sort_no")))
    slot = (col("sort_no") - col("skipped")).cast("int").alias("slot")
    pages = join_lookup(
        page_requests.withColumn("block", explode(blocks)),
        records,
        [*_LISTING_KEY, "block"],
    )
    return pages.select("request_id", slot, *_SEARCH_KEY, "record_no", "record_count")


def _read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "view_requests"), read_published_files(
        spark, folder
    )


def item_view_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the item view page for each request."""
    output_folder = new_output_path(spark, "item-view")
    return serve_pages(*_read_inputs(spark, sf_dir), ITEM_VIEW, output_folder).rows


def summary_view_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cooking-method summary page for each request."""
    output_folder = new_output_path(spark, "summary-view")
    pages = serve_pages(*_read_inputs(spark, sf_dir), SUMMARY_VIEW, output_folder).rows
    return pages.drop("record_no", "matched_rows")


def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the item view's "m of n entries" counts per request, including those with no matches."""
    return count_matches(*_read_inputs(spark, sf_dir))
