"""Exact percentiles, quantiles and z-scores, over a whole table or within groups of any size.

Ranks are computed from a table of distinct values and their counts. Equal values are aggregated
before the shuffle, so ties reduce the work instead of causing skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from assaygrid.functions.numbers import sample_stddev
from assaygrid.operators.joins import join_lookup, plan_join
from assaygrid.operators.ordering import add_running_totals
from assaygrid.operators.skew import apply_with_skew_handling
from assaygrid.session import MAX_BROADCAST_BYTES
from assaygrid.workspace import checkpoint, checkpoint_with_metrics, size_in_bytes


def percentile(below: Column, ties: Column, size: Column) -> Column:
    """Return the mean rank of ``ties`` equal values as a percentage of the number of values.

    10, 20, 20, 40 score 25, 62.5, 62.5, 100, which is neither ``percent_rank`` nor ``cume_dist``.
    """
    return 100 * (below + (ties + 1) / 2) / size


def compute_distribution(
    rows: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct non-null value of ``column``.

    ``ties`` counts the rows with that value, ``below`` those with a lower value, and ``size`` all
    non-null values in the group.
    """
    counts_df = (
        rows.dropna(subset=[column]).groupBy(*by, column).agg(count("*").alias("ties"))
    )
    return add_running_totals(counts_df, by, [column], ["ties"]).withColumnsRenamed(
        {"ties_before": "below", "ties_overall": "size"}
    )


def with_percentiles(
    rows: DataFrame, prefixes: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<prefix>_percentile`` for each column in ``prefixes``. Nulls are preserved.

    All columns are counted in one pass, and ``rows`` is read again to look up the ranks. If the
    rank table is too large to broadcast, the most frequent values are still broadcast, and only
    rows with a rarer value are shuffled. Measurements have few decimal places, so such rows are
    the minority.
    """
    return ColumnDistributions(rows, prefixes, by).add_percentiles(rows)


class ColumnDistributions:
    """Value distributions of the columns in ``prefixes``, computed in one pass over ``rows``."""

    def __init__(
        self, rows: DataFrame, prefixes: Mapping[str, str], by: Sequence[str] = ()
    ):
        self._prefixes, self._by = prefixes, by
        self._limit = MAX_BROADCAST_BYTES.of(rows.sparkSession)
        unpivoted_df = rows.select(
            *by, posexplode(array(*prefixes)).alias("_column", "_value")
        )
        rank = percentile(col("below"), col("ties"), col("size")).alias("_percentile")
        counts_df = compute_distribution(unpivoted_df, "_value", [*by, "_column"])
        self._ranks = _Ranks.measure(
            counts_df.select(*by, "_column", "_value", "ties", rank)
        )

    @property
    def value_count(self) -> int:
        """Total number of non-null values across all columns."""
        return self._ranks.coverage

    @property
    def are_broadcast(self) -> bool:
        """Whether the ranks are broadcast, so lookups need no shuffle and preserve row order."""
        return self._ranks.size <= self._limit

    def add_percentiles(self, rows: DataFrame) -> DataFrame:
        """See :func:`with_percentiles`."""
        ranks = self._ranks
        prefixes = self._prefixes
        by = self._by
        frequent_ranks = None if self.are_broadcast else ranks.commonest(self._limit)
        if frequent_ranks is None or frequent_ranks.coverage < ranks.coverage / 2:
            return ranks.add_to(rows, prefixes, by)

        joined_df = frequent_ranks.add_to(rows, prefixes, by)
        conditions = (
            isnull(c) | isnotnull(f"{name}_percentile") for c, name in prefixes.items()
        )
        is_ranked = reduce(and_, conditions)
        unmatched_df = checkpoint(joined_df.filter(~is_ranked).select(*rows.columns))
        return joined_df.filter(is_ranked).union(
            ranks.add_to(unmatched_df, prefixes, by)
        )

    def add_scores(self, rows: DataFrame) -> DataFrame:
        """Add percentiles and z-scores. Ungrouped statistics are derived from the value counts."""
        if self._by:
            return self.add_percentiles(with_zscores(rows, self._prefixes, self._by))
        scores, stats = {}, self._spreads()
        for index, (column, prefix) in enumerate(self._prefixes.items()):
            mean, stddev = (lit(x).cast("double") for x in stats.get(index, [None] * 2))
            scores[f"{prefix}_zscore"] = try_divide(col(column) - mean, stddev)
        return self.add_percentiles(rows.withColumns(scores))

    def _spreads(self) -> dict[int, tuple[float, float]]:
        """Return the mean and sample standard deviation of each non-constant column, by index."""
        grouped = self._ranks.table.groupBy("_column")
        value = col("_value")
        ties = col("ties")
        mean_if_varying = when(count("*") > 1, F.sum(ties * value) / F.sum(ties))
        means = dict(grouped.agg(mean_if_varying).collect())
        means_array = array(
            *(lit(means.get(i)).cast("double") for i in range(len(self._prefixes)))
        )
        sum_of_squares = F.sum(ties * (value - means_array[col("_column")]) ** 2)
        stddevs = grouped.agg(
            sqrt(try_divide(sum_of_squares, F.sum(ties) - 1))
        ).collect()
        return {index: (means[index], stddev) for index, stddev in stddevs}


@dataclass(frozen=True)
class _Ranks:
    """Percentile lookup table keyed by column and value.

    ``size`` is its size in bytes, and ``coverage`` is the number of source values it covers.
    """

    table: DataFrame
    entries: int
    size: int
    coverage: int

    @classmethod
    def measure(cls, table: DataFrame) -> "_Ranks":
        coverage = coalesce(F.sum("ties"), lit(0))
        table, metrics = checkpoint_with_metrics(
            table, entries=count("*"), size=size_in_bytes(table), coverage=coverage
        )
        return cls(table, **metrics)

    def commonest(self, max_bytes: int) -> "_Ranks":
        """Return the most frequent entries, limited to ``max_bytes``.

        A frequency threshold bounds the size: at most n entries can each cover 1/n of the values.
        """
        max_entries = self.entries * max_bytes / self.size
        return self.measure(
            self.table.filter(col("ties") * max_entries >= self.coverage)
        )

    def add_to(
        self, rows: DataFrame, prefixes: Mapping[str, str], by: Sequence[str]
    ) -> DataFrame:
        join_key, ranked_df = [*by, "_value"], rows
        for index, (column, prefix) in enumerate(prefixes.items()):
            lookup_df = self.table.filter(col("_column") == index)
            lookup_df = lookup_df.select(
                *join_key, col("_percentile").alias(f"{prefix}_percentile")
            )
            plan = plan_join(
                rows.withColumn("_value", col(column)), join_key, self.size, nullable=by
            )
            ranked_df = plan.join(
                ranked_df.withColumn("_value", col(column)), lookup_df, "left"
            )
        return ranked_df.drop("_value")


def with_zscores(
    rows: DataFrame,
    prefixes: Mapping[str, str],
    by: Sequence[str] = (),
    size_column: str | None = None,
) -> DataFrame:
    """Add ``<prefix>_zscore``: the distance from the mean in sample standard deviations.

    The z-score is null if the value is null or all values in the group are equal. If
    ``size_column`` is given, the group's row count is added under that name at no extra cost.
    """
    aggregates = {"_size": count("*")}
    scores = {size_column: col("_size").cast("long")} if size_column else {}
    for column, prefix in prefixes.items():
        mean_col = f"_{prefix}_mean"
        stddev_col = f"_{prefix}_deviation"
        aggregates[mean_col] = avg(column)
        aggregates[stddev_col] = sample_stddev(col(column))
        scores[f"{prefix}_zscore"] = try_divide(col(column) - col(mean_col), stddev_col)
    stats_df = rows.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    if by:
        joined_df = join_lookup(rows, stats_df, by, "left")
    else:
        stats = stats_df.first().asDict()
        joined_df = rows.withColumns(
            {name: lit(v).cast("double") for name, v in stats.items()}
        )
    return joined_df.withColumns(scores).drop(*aggregates)


def with_scores(
    rows: DataFrame, prefixes: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add both the percentile and the z-score of each column in ``prefixes``."""
    return ColumnDistributions(rows, prefixes, by).add_scores(rows)


def with_scores_in_small_groups(
    rows: DataFrame, prefixes: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Like :func:`with_scores`, but with one shuffle. Each group must fit in a single task."""
    window = Window.partitionBy(*by)
    scores = {}
    for column, prefix in prefixes.items():
        value = col(column)
        ordered_window = window.orderBy(value.asc_nulls_last())
        below = F.rank().over(ordered_window) - 1
        rank = percentile(
            below, count(value).over(ordered_window) - below, count(value).over(window)
        )
        zscore = try_divide(
            value - avg(value).over(window), stddev_samp(value).over(window)
        )
        has_variance = F.min(value).over(window) < F.max(value).over(window)
        scores[f"{prefix}_percentile"] = when(value.isNotNull(), rank)
        scores[f"{prefix}_zscore"] = when(has_variance, zscore)
    return rows.withColumns(scores)


def compute_exact_quantiles(
    rows: DataFrame, column: str, by: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with its ``size`` and the named, linearly interpolated quantiles."""

    def value_at(position: Column) -> Column:
        return F.max(when(col("below") <= position, col(column)))

    def quantile(fraction: float) -> Column:
        position = (col("size") - 1) * float(fraction)
        low = value_at(floor(position))
        high = value_at(ceil(position))
        weight = F.max(position - floor(position))
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    def compute_from_counts(df: DataFrame) -> DataFrame:
        quantiles = (
            quantile(fraction).alias(name) for name, fraction in fractions.items()
        )
        counts_df = compute_distribution(df, column, by)
        return counts_df.groupBy(*by).agg(F.max("size").alias("size"), *quantiles)

    def compute_from_values(df: DataFrame) -> DataFrame:
        percentiles = F.percentile(
            column, [float(fraction) for fraction in fractions.values()]
        )
        quantiles = (
            percentiles[index].alias(name) for index, name in enumerate(fractions)
        )
        # Shuffling raw values is cheaper than shuffling partially aggregated counts per group.
        return (
            df.repartition(*by).groupBy(*by).agg(count("*").alias("size"), *quantiles)
        )

    values_df = rows.select(*by, column).dropna(subset=[column])
    return apply_with_skew_handling(
        values_df, by, compute_from_values, compute_from_counts
    )


def add_rank_counts(rows: DataFrame, counts_df: DataFrame, column: str) -> DataFrame:
    """Add ``below`` and ``ties``: the counts of values less than and equal to each row's value.

    ``counts_df`` has ``column`` and ``ties``. The values in ``rows`` are included in the running
    total with a count of 0, which avoids an inequality join.
    """
    requested_df = rows.select(column, lit(0).alias("ties"), lit(True).alias("_asked"))
    merged_df = (
        counts_df.select(column, "ties", lit(False).alias("_asked"))
        .unionByName(requested_df)
        .groupBy(column)
        .agg(F.sum("ties").alias("ties"), F.max("_asked").alias("_asked"))
    )
    ranks_df = add_running_totals(merged_df, [], [column], ["ties"]).filter("_asked")
    ranks_df = ranks_df.select(column, col("ties_before").alias("below"), "ties")
    return join_lookup(rows, ranks_df, [column])
