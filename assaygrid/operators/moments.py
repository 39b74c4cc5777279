"""Single-pass means and covariances of a vector column, for models with a closed-form solution."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from assaygrid.operators.arrays import to_matrix

# Partial aggregates are merged down to at most this many on the executors before being collected.
_MERGE_TASKS = 32
_PARTIAL_MOMENTS_DDL = "count bigint, mean array<double>, scatter array<double>"


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix (summed outer products of deviations) of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Moments":
        """Compute the moments of a matrix's rows. A constant column has a scatter of exactly 0."""
        shifted = vectors - vectors[0]
        shifted_mean = shifted.mean(axis=0)
        deviations = shifted - shifted_mean
        return cls(len(vectors), vectors[0] + shifted_mean, deviations.T @ deviations)

    def merge(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets."""
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        mean = self.mean + delta * (other.count / count)
        return Moments(count, mean, self.scatter + other.scatter + between_scatter)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with NaN for constant components."""
        scale = np.sqrt(np.diag(self.scatter))
        scale[scale == 0] = np.nan
        return np.clip(self.scatter / np.outer(scale, scale), -1, 1)


def compute_moments(df: DataFrame, vector: Column) -> Moments | None:
    """Compute the moments of a column of finite vectors, or return None if ``df`` is empty."""
    partials = (
        df.select(vector.alias("vector"))
        .mapInArrow(_compute_partial_moments, _PARTIAL_MOMENTS_DDL)
        .repartition(pmod(xxhash64("mean"), lit(_MERGE_TASKS)))
        .mapInArrow(_merge_partial_moments, _PARTIAL_MOMENTS_DDL)
        .collect()
    )
    return reduce(Moments.merge, map(_row_to_moments, partials)) if partials else None


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _merged(
        Moments.of(to_matrix(batch["vector"])) for batch in batches if len(batch)
    )


def _merge_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _merged(
        _row_to_moments(row) for batch in batches for row in batch.to_pylist()
    )


def _merged(partials: Iterable[Moments]) -> Iterator[pa.RecordBatch]:
    total = None
    for moments in partials:
        total = total.merge(moments) if total else moments
    if total:
        yield pa.record_batch(
            {
                "count": [total.count],
                "mean": [total.mean],
                "scatter": [total.scatter.ravel()],
            }
        )


def _row_to_moments(row: dict) -> Moments:
    mean = np.array(row["mean"])
    return Moments(
        row["count"], mean, np.reshape(row["scatter"], (len(mean), len(mean)))
    )
