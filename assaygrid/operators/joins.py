"""Skew-aware joins between a large fact table and a lookup table.

A lookup is broadcast only after its size has been measured. Above the broadcast threshold both
sides are shuffled, and each hot key is salted in proportion to its row count.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from assaygrid.operators.skew import (
    Transform,
    repartition_for_fan_out,
    find_hot_keys,
    find_fan_out_hot_keys,
    with_salt_count,
)
from assaygrid.session import MAX_BROADCAST_BYTES, MAX_IN_FILTER_KEYS
from assaygrid.workspace import checkpoint_with_metrics, size_in_bytes

# Target rows per partition for a table that is cached for repeated joins.
_MAX_IN_MEMORY_ROWS = 2_000_000


@dataclass(frozen=True)
class JoinPlan:
    """A strategy for joining lookups of a known size to a fact table, reusable across iterations."""

    on: Sequence[str]
    nullable: Collection[str]
    broadcast: bool
    hot_keys: DataFrame | None

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join lazily; see :func:`join_lookup` for the output columns."""
        keys = list(self.on)
        if self.broadcast:
            lookup = F.broadcast(lookup)
        elif self.hot_keys is not None:
            facts = self._with_own_salt(facts)
            lookup = self._with_every_salt(lookup)
            keys.append("_salt")
        aliases = {key: f"_lookup_{key}" for key in keys}
        conditions = [
            equal_null(key, alias) if key in self.nullable else col(key) == col(alias)
            for key, alias in aliases.items()
        ]
        joined = facts.join(lookup.withColumnsRenamed(aliases), conditions, how)
        return joined.drop("_salt", *aliases.values())

    def _with_own_salt(self, facts: DataFrame) -> DataFrame:
        # The salt depends only on row content, so a retried task sends rows to the same partition.
        return self._salted(facts, pmod(xxhash64(*facts.columns), col("_pieces")))

    def _with_every_salt(self, lookup: DataFrame) -> DataFrame:
        salts = sequence(lit(0).cast("long"), col("_pieces") - 1)
        return self._salted(lookup, explode(salts))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        salt_count_df = with_salt_count(df, self.on, self.hot_keys)
        return salt_count_df.withColumn("_salt", salt).drop("_pieces")


def plan_join(
    facts: DataFrame,
    on: Sequence[str],
    lookup_bytes: int,
    nullable: Collection[str] = (),
) -> JoinPlan:
    """Choose a broadcast or salted shuffle join. Keys in ``nullable`` use null-safe equality."""
    broadcast = lookup_bytes <= MAX_BROADCAST_BYTES.of(facts.sparkSession)
    return JoinPlan(
        on, nullable, broadcast, None if broadcast else find_hot_keys(facts, on)
    )


def plan_salted_join(facts: DataFrame, on: Sequence[str]) -> JoinPlan:
    """Plan a salted shuffle join for lookups that grow with ``facts``. Null keys never match."""
    return JoinPlan(on, (), False, find_hot_keys(facts, on))


def copartition(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], count: str
) -> tuple[DataFrame, DataFrame]:
    """Repartition both tables by a null-safe ``_hash`` of the join key.

    Derived DataFrames can be grouped and joined on that hash without another shuffle.
    ``lookup`` has one row per key, with its number of fact rows in ``count``. A hot key's fact rows
    are salted across several hashes, and its lookup row is replicated to each.
    """
    keys = list(on)
    hot_keys = find_fan_out_hot_keys(lookup, on, count)
    if hot_keys is not None:
        plan = JoinPlan(on, nullable=on, broadcast=False, hot_keys=hot_keys)
        facts = plan._with_own_salt(facts)
        lookup = plan._with_every_salt(lookup)
        keys.append("_salt")

    def repartition_by_hash(df: DataFrame) -> DataFrame:
        return repartition_for_fan_out(
            df.withColumn("_hash", xxhash64(*keys)).drop("_salt"), "_hash"
        )

    return repartition_by_hash(facts), repartition_by_hash(lookup)


@contextmanager
def repeated_join(facts: DataFrame, on: Sequence[str]) -> Iterator[Transform]:
    """Yield a function that inner-joins a materialized table to successive lookups.

    Broadcasting in a loop would collect every iteration's lookup on the driver. Instead, ``facts``
    is shuffled once and cached until the context exits, and each lookup is shuffled to match its
    partitioning. Null keys never match.
    """
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(facts.count() / _MAX_IN_MEMORY_ROWS))
    plan = plan_salted_join(facts, on)
    is_salted = plan.hot_keys is not None
    keys = [*on, "_salt"] if is_salted else list(on)
    cached_facts = (
        (plan._with_own_salt(facts) if is_salted else facts)
        .repartition(num_partitions, *keys)
        .persist()
    )

    def join(lookup: DataFrame) -> DataFrame:
        partitioned = (
            plan._with_every_salt(lookup) if is_salted else lookup
        ).repartition(num_partitions, *keys)
        return cached_facts.join(partitioned.hint("shuffle_hash"), keys).drop("_salt")

    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        cached_facts.count()
        yield join
    finally:
        cached_facts.unpersist()


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on the shared ``on`` columns, using null-safe equality.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The result has the columns of ``facts``
    followed by the lookup's non-key columns. The lookup is evaluated eagerly to measure its size.
    Hot keys are salted by row content, so ``facts`` should include a column that distinguishes
    otherwise identical rows.
    """
    null_counts = {f"null_{key}": count_if(isnull(key)) for key in on}
    lookup, metrics = checkpoint_with_metrics(
        lookup, size=size_in_bytes(lookup), **null_counts
    )
    nullable = [key for key in on if metrics[f"null_{key}"]]
    return plan_join(facts, on, metrics["size"], nullable).join(facts, lookup, how)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a stored table to the keys in ``keys``, a single column of distinct values.

    The keys are pushed down to the scan as an IN list if there are few, otherwise as a range. This
    enables data skipping on Parquet files sorted by key. Null keys never match.
    """
    (key,) = keys.columns
    keys, metrics = checkpoint_with_metrics(
        keys.dropna(),
        size=size_in_bytes(keys),
        count=F.count("*"),
        low=F.min(key),
        high=F.max(key),
    )
    if metrics["count"] <= MAX_IN_FILTER_KEYS and metrics[
        "size"
    ] <= MAX_BROADCAST_BYTES.of(keys.sparkSession):
        return df.filter(col(key).isin([value for (value,) in keys.collect()]))
    in_range = df.filter(col(key).between(metrics["low"], metrics["high"]))
    return plan_join(in_range, [key], metrics["size"]).join(in_range, keys, "semi")
