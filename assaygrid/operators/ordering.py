"""Sorting, pagination, row numbering and running totals.

A window over a whole table, or over a hot key, runs in a single task. These operators
range-partition the data instead, process each range independently, and pass only totals between
ranges.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    get,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from assaygrid.functions.literals import constant
from assaygrid.operators.arrays import collect_sample
from assaygrid.operators.skew import Transform, apply_with_skew_handling
from assaygrid.session import MAX_ROWS_PER_KEY, get_shuffle_partitions
from assaygrid.workspace import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33
_SAMPLES_PER_RANGE = 40


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return an ascending sort order with nulls last. Strings sort by code point."""
    return [F.asc_nulls_last(column) for column in columns]


def asc_case_insensitive(column: str) -> list[Column]:
    """Return an ascending sort order by lower-cased, then original text, with nulls last."""
    return [lower(column).asc_nulls_last(), F.asc_nulls_last(column)]


def get_page(
    rows: DataFrame, order: SortOrder, page_no: int, page_size: int
) -> DataFrame:
    """Return one page (0-based). Runs as a top-k query, so cost grows with the page number."""
    if page_no < 0 or page_size < 1:
        raise ValueError(f"There is no page {page_no} of size {page_size}")
    return rows.orderBy(*order).offset(page_no * page_size).limit(page_size)


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``slot``.

    For counts up to 1,000, Spark applies the group limit in every map task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("slot", row_number).filter(col("slot") <= count)


def add_row_numbers(
    rows: DataFrame, order: SortOrder, output_col: str = "sort_no"
) -> DataFrame:
    """Sort a table and add 1-based row numbers, using one shuffle.

    ``order`` must end in a unique key, which also lets a hot value span several ranges. The
    result is physically sorted, so files written from it are too.
    """
    # The checkpoint fixes the sampled range bounds, which the offsets depend on.
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(i, 0) for i in range(max(sizes, default=0)))
    offsets = constant(list(accumulate(ordered_sizes, initial=1)), "array<bigint>")
    return sorted_df.withColumn(
        output_col, offsets[partition_id] + col(output_col) % 2**_ROW_INDEX_BITS
    )


class RangePartitioner:
    """Range partitioner for numbering wide rows, with bounds computed from the sort keys alone.

    :func:`add_row_numbers` evaluates whole rows to sample them, and checkpoints them to count
    them. This class samples and counts only the keys, so the rows are read once and shuffled once.
    The sort columns must be strings or integers that together form a unique key. The order is
    ascending with nulls last.
    """

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], row_count: int | None = None
    ):
        spark = rows.sparkSession
        key_fields = [
            field
            for name in columns
            for field in (isnull(name).alias(f"no_{name}"), name)
        ]
        key = struct(*key_fields)
        keys_df = rows.select(key.alias("key"))
        total_rows = row_count or rows.count()
        target_ranges = max(
            total_rows // MAX_ROWS_PER_KEY.of(spark),
            spark.sparkContext.defaultParallelism,
        )
        sample_size = _SAMPLES_PER_RANGE * min(
            target_ranges, get_shuffle_partitions(spark)
        )
        sample = (
            collect_sample(keys_df, "key", sample_size, row_count=total_rows)["key"]
            .combine_chunks()
            .sort()
        )
        bounds = sample.to_pylist()[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
        self._order = asc_nulls_last(*columns)
        self._count = len(bounds) + 1
        self._range = _find_range_index(
            key, bounds, keys_df.schema["key"].dataType.simpleString()
        )
        sizes = dict(rows.groupBy(self._range).count().collect())
        offsets = accumulate((sizes.get(i, 0) for i in range(len(bounds))), initial=0)
        self._starts = constant(list(offsets), "array<bigint>")

    def number(
        self, rows: DataFrame, widen: Transform = lambda rows: rows
    ) -> DataFrame:
        """Sort ``rows`` and add a 1-based ``sort_no``.

        ``rows`` must have exactly the keys this partitioner was built from. ``widen`` adds columns
        after the shuffle and must not shuffle itself. The result is physically sorted, so files
        written from it are too.
        """
        partitioned_df = rows.withColumn("_range", self._range).repartitionById(
            self._count, "_range"
        )
        row_number = F.row_number().over(
            Window.partitionBy("_range").orderBy(*self._order)
        )
        numbered_df = widen(
            partitioned_df.withColumn(
                "sort_no", self._starts[col("_range")] + row_number
            )
        )
        # This sort is free after the window's, and needed when Spark prunes the window as unused.
        return numbered_df.sortWithinPartitions("_range", *self._order).drop("_range")


def _find_range_index(key: Column, bounds: list[dict], key_type: str) -> Column:
    """Return the number of sorted bounds less than or equal to ``key``, using binary search."""
    bounds_array = constant(bounds, f"array<{key_type}>")
    steps = constant(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def add_running_totals(
    rows: DataFrame, by: Sequence[str], order: SortOrder, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_overall`` for each column in ``count_cols``.

    These are the column's sums over the group's preceding rows and over the whole group.
    ``order`` must be unique within a group. Supports any number of groups of any size.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*by, *order).withColumns(
            {"_range": spark_partition_id(), "_group": struct(*by)}
        )
    )
    range_window = Window.partitionBy("_range", "_group").orderBy(*order)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = _unbounded_window(range_window)
    totals = {}
    for column in count_cols:
        offset = coalesce(f"{column}_before", lit(0))
        totals[f"{column}_before"] = (
            offset + F.sum(column).over(running_window) - col(column)
        )
        totals[f"{column}_overall"] = coalesce(
            f"{column}_overall", F.sum(column).over(full_window)
        )
    return (
        partitioned_df.join(
            broadcast(_get_boundary_totals(partitioned_df, count_cols)),
            ["_range", "_group"],
            "left",
        )
        .withColumns(totals)
        .drop("_range", "_group")
    )


def _get_boundary_totals(
    partitioned_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Return totals for the groups that cross a range boundary (at most two rows per range)."""
    group_window = Window.partitionBy("_group").orderBy("_range")
    full_window = _unbounded_window(group_window)
    return (
        partitioned_df.groupBy("_range", "_group")
        .agg(*(F.sum(column).alias(column) for column in count_cols))
        .select(
            "_range",
            "_group",
            F.count("*").over(full_window).alias("_ranges"),
            *(
                (F.sum(c).over(group_window) - col(c)).alias(f"{c}_before")
                for c in count_cols
            ),
            *(F.sum(c).over(full_window).alias(f"{c}_overall") for c in count_cols),
        )
        .filter(col("_ranges") > 1)
        .drop("_ranges")
    )


def add_group_row_numbers(
    rows: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add the 1-based row number per group as ``sort_no`` and the group size as ``group_rows``."""

    def number_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(*order)
        sort_no = F.row_number().over(window)
        size = F.count("*").over(_unbounded_window(window))
        return df.withColumns({"sort_no": sort_no.cast("long"), "group_rows": size})

    def number_with_running_totals(df: DataFrame) -> DataFrame:
        totals_df = add_running_totals(
            df.withColumn("_one", lit(1)), by, order, ["_one"]
        )
        sort_no = col("_one_before") + 1
        size = col("_one_overall")
        return totals_df.select(
            *df.columns, sort_no.alias("sort_no"), size.alias("group_rows")
        )

    return apply_with_skew_handling(
        rows, by, number_with_window, number_with_running_totals
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
