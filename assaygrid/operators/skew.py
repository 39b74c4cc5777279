"""Hot key detection and repartitioning helpers for skewed data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    least,
    lit,
    xxhash64,
)

from assaygrid.session import MAX_ROWS_PER_KEY, get_shuffle_partitions
from assaygrid.workspace import checkpoint_with_metrics

Transform = Callable[[DataFrame], DataFrame]

# Caps the size of the broadcast hot key table. Keys beyond the cap are processed unsalted in a
# single task; each holds at most about 1 / _MAX_HOT_KEYS of the input rows.
_MAX_HOT_KEYS = 100_000
_SAMPLED_ROWS_PER_SALT = 50
# Approximate maximum number of rows per salt bucket ahead of a fan-out.
_FAN_OUT_ROWS_PER_SALT = 1000


def find_hot_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each hot key, or None if there are no hot keys.

    Row counts are estimated from a sample. They affect only partitioning, never the results.
    """
    max_rows = MAX_ROWS_PER_KEY.of(df.sparkSession)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / max_rows)
    salt_count = least(
        ceil(F.count("*") / fraction / max_rows), lit(4 * num_partitions)
    )
    hot_keys, metrics = checkpoint_with_metrics(
        df.select(*key_columns)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*key_columns).alias("_key_hash"))
        .agg(salt_count.alias("_pieces"))
        .filter(col("_pieces") > 1)
        .orderBy(desc("_pieces"), "_key_hash")
        .limit(_MAX_HOT_KEYS),
        count=F.count("*"),
    )
    return hot_keys if metrics["count"] else None


def find_fan_out_hot_keys(
    key_counts: DataFrame, key_columns: Sequence[str], count: str
) -> DataFrame | None:
    """Like :func:`find_hot_keys`, but use a precomputed ``count`` column and smaller salt buckets."""
    max_rows = min(MAX_ROWS_PER_KEY.of(key_counts.sparkSession), _FAN_OUT_ROWS_PER_SALT)
    hot_keys, metrics = checkpoint_with_metrics(
        key_counts.filter(col(count) > max_rows)
        .groupBy(xxhash64(*key_columns).alias("_key_hash"))
        .agg(ceil(F.sum(count) / max_rows).alias("_pieces"))
        .orderBy(desc("_pieces"), "_key_hash")
        .limit(_MAX_HOT_KEYS),
        count=F.count("*"),
    )
    return hot_keys if metrics["count"] else None


def with_salt_count(
    df: DataFrame, key_columns: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add ``_pieces``, the number of salt buckets for each row's key (1 unless the key is hot)."""
    is_hot = xxhash64(*key_columns) == col("_key_hash")
    joined_df = df.join(broadcast(hot_keys), is_hot, "left").drop("_key_hash")
    return joined_df.withColumn("_pieces", coalesce("_pieces", lit(1)))


def apply_with_skew_handling(
    df: DataFrame,
    group_by: Sequence[str],
    default_transform: Transform,
    hot_transform: Transform,
) -> DataFrame:
    """Apply the more expensive ``hot_transform`` to hot keys and ``default_transform`` to the rest.

    Both transforms must produce equivalent results. ``df`` is scanned up to three times.
    """
    hot_keys = find_hot_keys(df, group_by)
    if hot_keys is None:
        return default_transform(df)
    flagged_df = with_salt_count(df, group_by, hot_keys)
    is_hot = col("_pieces") > 1
    regular_df = flagged_df.filter(~is_hot).drop("_pieces")
    hot_df = flagged_df.filter(is_hot).drop("_pieces")
    return default_transform(regular_df).unionByName(hot_transform(hot_df))


def repartition_for_fan_out(df: DataFrame, *key_columns: str) -> DataFrame:
    """Spread rows across all shuffle partitions before a step with a high per-row cost.

    Otherwise Spark would coalesce them into a few partitions based on byte size, or keep each
    input file's rows in one partition.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key_columns)
