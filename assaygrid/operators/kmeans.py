"""K-means clustering that needs only a few passes over the table.

Centroids are warm-started on a small sample, then refined by Lloyd iterations over all rows. Unlike
MLlib, this reseeds empty clusters and tests convergence on the fraction of reassigned rows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, xxhash64

from assaygrid.operators.arrays import collect_sample, row_chunks, to_matrix, to_vectors
from assaygrid.operators.ordering import top_n_per_group

_MIN_SAMPLE_SIZE = 2048
_SAMPLE_PER_CLUSTER = 4
_WARM_START_ITERATIONS = 25
_TOTALS_DDL = "cluster bigint, position bigint, amount double"


def fit_centroids(
    points: DataFrame,
    key: str,
    num_clusters: int,
    max_iterations: int | None = None,
    moving_share: float = 0.02,
) -> np.ndarray | None:
    """Fit centroids to the ``vector`` column of ``points``, or return None if it is empty.

    Iterates until no cluster is empty (given enough distinct points) and the fraction of points
    closer to another cluster's mean is at most ``moving_share``. Set ``max_iterations`` to stop
    early when approximate centroids are sufficient.
    """
    sample = collect_sample(
        points, key, max(_MIN_SAMPLE_SIZE, _SAMPLE_PER_CLUSTER * num_clusters)
    )
    if not len(sample):
        return None
    centres = _warm_start(to_matrix(sample["vector"]), num_clusters)
    previous = None
    for _ in islice(count(), max_iterations):
        means, sizes, num_reassigned = _lloyd_iteration(points, centres, previous)
        if previous is not None and num_reassigned <= moving_share * sizes.sum():
            return previous
        previous, centres = centres, means
        if (
            not sizes.all()
            and (outlier := _farthest_point(points, previous)) is not None
        ):
            centres[sizes.argmin()], previous = outlier, None
    return centres


def split_centroids(
    points: DataFrame, key: str, centres: np.ndarray, num_splits: int
) -> np.ndarray:
    """Split each centroid into up to ``num_splits``, fitted on executors from per-cluster samples."""

    def split_cluster(sample: pa.Table) -> pa.Table:
        matrix = to_matrix(sample.sort_by("slot")["vector"])
        subcentres = _warm_start(matrix, num_splits)
        non_empty = subcentres[np.unique(assign(matrix, subcentres))]
        return pa.table(
            {
                "cluster": sample["cluster"][: len(non_empty)],
                "centre": to_vectors(non_empty),
            }
        )

    assigned = points.withColumn(
        "cluster", nearest_centroid(col("vector"), centres)["index"]
    )
    samples = top_n_per_group(
        assigned, ["cluster"], [xxhash64(key)], _SAMPLE_PER_CLUSTER * num_splits
    )
    subcentres_df = samples.groupBy("cluster").applyInArrow(
        split_cluster, "cluster int, centre array<double>"
    )
    return to_matrix(subcentres_df.toArrow().sort_by("cluster")["centre"]).copy()


def nearest_centroid(vector: Column, centres: np.ndarray) -> Column:
    """Return a struct with the ``index`` of the nearest centroid and the ``distance`` to it."""

    @arrow_udf("index int, distance double")
    def nearest(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        index = assign(matrix, centres)
        distance = np.linalg.norm(matrix - centres[index], axis=1)
        return pa.StructArray.from_arrays(
            [index.astype(np.int32), distance], ["index", "distance"]
        )

    return nearest(vector)


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    half_sq_norms = np.square(centres).sum(axis=1) / 2
    chunks = row_chunks(len(points), len(centres))
    return np.concatenate(
        [(points[c] @ centres.T - half_sq_norms).argmax(axis=1) for c in chunks]
    )


def _warm_start(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run k-means++ seeding followed by Lloyd iterations on the sample only."""
    rng = np.random.default_rng(0)
    # If the sample has too few distinct points, unseeded centroids stay too far away to be assigned.
    centres = np.full((num_clusters, sample.shape[1]), 4 * np.abs(sample).max() + 1)
    centres[0] = sample[0]
    sq_distances = np.square(sample - sample[0]).sum(axis=1)
    for index in range(1, num_clusters):
        if sq_distances.any():
            centres[index] = rng.choice(sample, p=sq_distances / sq_distances.sum())
            sq_distances = np.minimum(
                sq_distances, np.square(sample - centres[index]).sum(axis=1)
            )
    for _ in range(_WARM_START_ITERATIONS):
        centres = _cluster_means(_cluster_totals(sample, centres, None), centres)
    return centres


def _lloyd_iteration(
    points: DataFrame, centres: np.ndarray, previous: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the cluster means and sizes, and the number of points reassigned since ``previous``."""
    entries = (
        points.select("vector")
        .mapInArrow(partial(_partition_totals, centres, previous), _TOTALS_DDL)
        .groupBy("cluster", "position")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    totals = np.zeros((len(centres), centres.shape[1] + 2))
    totals[entries["cluster"].to_numpy(), entries["position"].to_numpy()] = entries[
        "amount"
    ].to_numpy()
    return _cluster_means(totals, centres), totals[:, -2], totals[:, -1].sum()


def _partition_totals(
    centres: np.ndarray, previous: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((len(centres), centres.shape[1] + 2))
    for batch in batches:
        totals += _cluster_totals(to_matrix(batch["vector"]), centres, previous)
    indices = np.nonzero(totals)
    yield pa.record_batch(
        [*indices, totals[indices]], names=["cluster", "position", "amount"]
    )


def _cluster_totals(
    points: np.ndarray, centres: np.ndarray, previous: np.ndarray | None
) -> np.ndarray:
    """Return the vector sum, point count and reassigned point count for each cluster."""
    labels = assign(points, centres)
    reassigned = (
        np.zeros(len(points))
        if previous is None
        else labels != assign(points, previous)
    )
    columns = [*points.T, np.ones(len(points)), reassigned]
    return np.column_stack(
        [np.bincount(labels, column, len(centres)) for column in columns]
    )


def _cluster_means(totals: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sizes = totals[:, -2:-1]
    return np.where(sizes > 0, totals[:, :-2] / np.maximum(sizes, 1), centres)


def _farthest_point(points: DataFrame, centres: np.ndarray) -> list[float] | None:
    """Return the point farthest from its centroid, or None if every point lies on a centroid."""
    distance = nearest_centroid(col("vector"), centres)["distance"].alias("distance")
    farthest = points.select("vector", distance).orderBy(desc("distance")).first()
    return farthest.vector if farthest.distance > 1e-9 else None
