"""Cluster bootstrap confidence intervals for group means."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    percentile,
    try_divide,
    xxhash64,
)

from assaygrid.functions.numbers import clamp
from assaygrid.operators.arrays import row_chunks
from assaygrid.operators.skew import repartition_for_fan_out
from assaygrid.workspace import checkpoint

_RESAMPLE_SCHEMA = "label string, resample bigint, amount double, weight double"
# Inverse CDF lookup table that maps each 16-bit random number to a Poisson(1) count.
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def bootstrap_means(
    df: DataFrame,
    label_col: str,
    cluster_col: str,
    value_col: str,
    resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return ``clusters``, ``size``, ``mean`` and the interval ``low`` to ``high`` per label.

    Uses the Poisson bootstrap: each resample gives each cluster a Poisson(1) weight. The weight is
    derived from a hash of cluster, resample and seed, so tasks need no coordination, no rows are
    duplicated, and results are reproducible. Labels should have low cardinality, as each task
    keeps totals per label and resample.
    """
    clusters_df = checkpoint(
        df.groupBy(label_col, cluster_col).agg(
            count("*").alias("size"),
            F.sum(value_col).alias("amount"),
            F.min(value_col).alias("least"),
            F.max(value_col).alias("greatest"),
        )
    )
    tail_prob = (1 - confidence) / 2
    cluster_seed = xxhash64(cluster_col, lit(seed)).alias("seed")
    seeded_df = clusters_df.select(
        col(label_col).alias("label"), cluster_seed, "amount", "size"
    )
    intervals_df = (
        repartition_for_fan_out(seeded_df, "seed")
        .mapInArrow(partial(_compute_resample_totals, resamples), _RESAMPLE_SCHEMA)
        .groupBy("label", "resample")
        .agg(try_divide(F.sum("amount"), F.sum("weight")).alias("mean"))
        .groupBy(col("label").alias(label_col))
        .agg(percentile("mean", [tail_prob, 1 - tail_prob]).alias("bounds"))
    )
    stats_df = clusters_df.groupBy(label_col).agg(
        count("*").alias("clusters"),
        F.sum("size").alias("size"),
        (F.sum("amount") / F.sum("size")).alias("mean"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )
    # Round to ten significant digits, since the low-order bits depend on task completion order.
    low, high = (
        format_string("%.9e", col("bounds")[i]).try_cast("double") for i in (0, 1)
    )
    min_value = col("least")
    max_value = col("greatest")
    return stats_df.join(intervals_df, label_col).select(
        label_col,
        "clusters",
        "size",
        "mean",
        clamp(low, min_value, max_value).alias("low"),
        clamp(high, min_value, max_value).alias("high"),
    )


def _compute_resample_totals(
    resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for label, clusters_pdf in batch.to_pandas().groupby("label"):
            for chunk in row_chunks(len(clusters_pdf), resamples):
                chunk_pdf = clusters_pdf.iloc[chunk]
                draws = _generate_poisson_weights(
                    chunk_pdf["seed"].to_numpy(), resamples
                )
                totals[label] = (
                    totals.get(label, 0)
                    + chunk_pdf[["amount", "size"]].to_numpy().T @ draws
                )
    for label, (amount, weight) in totals.items():
        columns = [pa.repeat(label, resamples), np.arange(resamples), amount, weight]
        yield pa.record_batch(columns, names=["label", "resample", "amount", "weight"])


def _generate_poisson_weights(seeds: np.ndarray, resamples: int) -> np.ndarray:
    """Return a Poisson(1) weight for each cluster and resample.

    Each seed starts a SplitMix64 stream, and each 64-bit word provides four 16-bit draws.
    """
    steps = np.arange(1, resamples // 4 + 2, dtype=np.uint64)
    words = seeds.astype(np.uint64)[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    words = (words ^ (words >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ (words >> 27)) * np.uint64(0x94D049BB133111EB)
    return _POISSON_LOOKUP[(words ^ (words >> 31)).view(np.uint16)[:, :resamples]]
