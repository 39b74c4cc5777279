"""Sorted and paginated listings of the full measurement table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from assaygrid.catalog import GLYCATION_CATALOG, SUM_COLUMNS
from assaygrid.functions.literals import constant
from assaygrid.operators.columns import nullify_non_finite
from assaygrid.operators.ordering import (
    SortOrder,
    asc_nulls_last,
    top_n_per_group,
    asc_case_insensitive,
    add_row_numbers,
    get_page,
)
from assaygrid.operators.search import filter_by_substring
from assaygrid.plans.browse.views import ITEM_VIEW
from assaygrid.plans.core import read_items, with_published_names
from assaygrid.reporting import JobResult
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_table
from assaygrid.workspace import new_output_path

PAGE_SIZE = ITEM_VIEW.default_page_size
# Partition the output by page range so that reading one page opens only a few files.
_PAGES_PER_PARTITION = 1_000_000
_BUCKETS_PER_SLOT = 8


def browse_rows(
    df: DataFrame,
    sort_order: SortOrder,
    search: str = "",
    search_column: str = "food",
    page_no: int = 0,
    page_size: int = PAGE_SIZE,
) -> JobResult:
    """Return one page of rows whose ``search_column`` contains ``search``, plus row counts.

    Scores are returned as stored and are not recomputed for the filtered rows.
    """
    matches = filter_by_substring(df, search_column, search)
    counts = {"matched_rows": matches.count(), "total_rows": df.count()}
    return JobResult(get_page(matches, sort_order, page_no, page_size), counts)


def write_pages(
    measurements: DataFrame, output_folder: str, page_size: int = PAGE_SIZE
) -> JobResult:
    """Sort measurements case-insensitively by item name and write the paginated ``pages`` table."""
    if page_size not in ITEM_VIEW.page_sizes:
        raise ValueError(f"The page size must be one of {ITEM_VIEW.page_sizes}")
    df = with_published_names(measurements.select("row_id", "food", "specification"))
    position = col("sort_no") - 1
    pages = add_row_numbers(df, [*asc_case_insensitive("food"), "row_id"]).select(
        "row_id",
        floor(position / page_size).alias("page_no"),
        (position % page_size + 1).cast("int").alias("slot"),
        "category",
        "food",
        floor(position / (page_size * _PAGES_PER_PARTITION)).alias("volume"),
    )
    output = VersionedOutput(measurements.sparkSession, output_folder)
    with output.new_version() as version:
        sorted_pages = pages.sortWithinPartitions("volume", "page_no", "slot")
        version.replace("pages", sorted_pages, partition_by=["volume"])
        version.report["page_size"] = page_size
    return JobResult(output.read("pages").drop("volume"), output.report)


def read_page(spark: SparkSession, output_folder: str, page_no: int) -> DataFrame:
    """Read one stored page, using partition pruning and Parquet statistics to skip other data."""
    page_filter = (col("volume") == page_no // _PAGES_PER_PARTITION) & (
        col("page_no") == page_no
    )
    return (
        VersionedOutput(spark, output_folder)
        .read("pages")
        .filter(page_filter)
        .drop("volume")
    )


def get_top_and_bottom_rows(
    items: DataFrame, columns: Sequence[str], count: int = PAGE_SIZE
) -> DataFrame:
    """Return the top and bottom ``count`` rows per column, breaking ties by lowest ``row_id``.

    A first pass finds a threshold that at least ``count`` rows meet for each column and direction.
    Only those candidates are sorted, which avoids a full table sort per column and direction.
    """
    df = nullify_non_finite(items.select("row_id", "specification", *columns), columns)
    amount = col("amount")
    position = col("position")
    low, high = (
        constant(bounds, "array<double>")[position]
        for bounds in _estimate_thresholds(df, columns, count)
    )
    directions = array(when(amount <= low, "asc"), when(amount >= high, "desc"))
    candidates = (
        df.select("*", posexplode(array(*columns)).alias("position", "amount"))
        .filter((amount <= low) | (amount >= high))
        .withColumn("sort_column", lit(list(columns))[position])
        .withColumn("sort_dir", explode(array_compact(directions)))
    )
    group_by = ["sort_column", "sort_dir"]
    sort_key = when(col("sort_dir") == "asc", amount).otherwise(-amount)
    pages = top_n_per_group(candidates, group_by, [sort_key, "row_id"], count)
    return pages.select(*group_by, "slot", "row_id", "specification", "amount")


def _estimate_thresholds(
    df: DataFrame, columns: Sequence[str], count: int
) -> tuple[list[float], list[float]]:
    """Return each column's ``count``-th lowest minimum and highest maximum across hash buckets."""
    bucket = pmod(xxhash64("row_id"), lit(_BUCKETS_PER_SLOT * count))
    minimums = array(*map(F.min, columns))
    maximums = array(*map(F.max, columns))
    bucket_stats = (
        df.groupBy(bucket)
        .agg(minimums.alias("least"), maximums.alias("greatest"))
        .collect()
    )

    def get_threshold(stat_name: str, position: int, sign: int) -> float:
        values = (row[stat_name][position] for row in bucket_stats)
        ranked = sorted(sign * value for value in values if value is not None)
        return sign * (ranked[count - 1] if len(ranked) >= count else float("inf"))

    positions = range(len(columns))
    return [get_threshold("least", p, 1) for p in positions], [
        get_threshold("greatest", p, -1) for p in positions
    ]


def _read_listing(spark: SparkSession, folder: str) -> DataFrame:
    items = with_published_names(read_items(spark, folder))
    return items.select("row_id", "category", "food", "total")


def multi_key_sort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number all items in publication order: by category, then name, case-sensitively."""
    return add_row_numbers(
        _read_listing(spark, sf_dir), asc_nulls_last("category", "food", "row_id")
    )


def case_insensitive_sort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return distinct item names and their row counts, numbered in case-insensitive order."""
    name_counts = (
        _read_listing(spark, sf_dir)
        .groupBy("food")
        .agg(F.count("*").alias("row_count"))
    )
    return add_row_numbers(name_counts, asc_case_insensitive("food"))


def column_sort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number all items in descending order of ``total``."""
    return add_row_numbers(_read_listing(spark, sf_dir), [desc("total"), "row_id"])


def paginate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the default first page of the item view without a full table sort."""
    sort_order = asc_nulls_last("category", "food", "row_id")
    return get_page(_read_listing(spark, sf_dir), sort_order, 0, PAGE_SIZE)


def paginate_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paginate all items, sorted case-insensitively by name."""
    return write_pages(
        read_table(spark, sf_dir, "measurements"), new_output_path(spark, "pages")
    ).rows


def top_items_per_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first page for each numeric sort column, both ascending and descending."""
    return get_top_and_bottom_rows(
        read_items(spark, sf_dir), [*GLYCATION_CATALOG.columns, *SUM_COLUMNS]
    )
