"""Inverted file (IVF) index that partitions unit vectors into k-means cells to prune searches.

A search selects the cells to probe for each query. Queries are then equi-joined to the indexed
vectors on the cell, in blocks of bounded size, so a large cell is spread across many tasks.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from assaygrid.functions.literals import constant
from assaygrid.operators.arrays import row_chunks
from assaygrid.operators.kmeans import fit_centroids, nearest_centroid, split_centroids
from assaygrid.session import MAX_VECTORS_PER_BLOCK
from assaygrid.workspace import checkpoint

# Above this many cells, cluster in two levels: fit coarse cells, then split each in its own task.
_CELLS_AT_ONCE = 1024
# All centroids go to every task. At 64 dimensions this allows 524,288, enough for 2.7e11 vectors.
_MAX_CENTROID_BYTES = 2**28
_KMEANS_ITERATIONS = 2
# Numerical error of angles near 0. Bounds are relaxed by this amount to compensate.
ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class IndexCells:
    """Per-cell unit centroid, vector count and radius (largest centroid-to-vector angle)."""

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray

    def least_angles(self, queries: np.ndarray) -> np.ndarray:
        """Return a lower bound on the angle from each query to any vector in each cell.

        A cell's vectors lie within its radius, and on its side of the hyperplane bisecting its
        centroid and the query's nearest centroid. Each gives a bound; the tighter one is returned.
        """
        cosines = np.clip(queries @ self.centres.T, -1, 1)
        nearest = self.centres[cosines.argmax(axis=1)]
        centroid_distances = (
            np.sqrt(np.maximum(2 - 2 * nearest @ self.centres.T, 0)) + ANGLE_TOLERANCE
        )
        cosine_margins = cosines.max(axis=1, keepdims=True) - cosines
        hyperplane_angles = np.arcsin(
            np.minimum(cosine_margins / centroid_distances, 1)
        )
        angles = (
            np.maximum(np.arccos(cosines) - self.radii, hyperplane_angles)
            - ANGLE_TOLERANCE
        )
        return np.where(self.sizes > 0, angles, np.inf)


def build_index(
    vectors: DataFrame, key: str, cell_count: int
) -> tuple[DataFrame, IndexCells]:
    """Assign each checkpointed unit vector a ``cell``; return the vectors and cell statistics."""
    centroids = fit_centroids(
        vectors, key, min(cell_count, _CELLS_AT_ONCE), _KMEANS_ITERATIONS
    )
    num_splits = min(
        math.ceil(cell_count / len(centroids)), _MAX_CENTROID_BYTES // centroids.nbytes
    )
    if num_splits > 1:
        centroids = split_centroids(vectors, key, centroids, num_splits)
    centroids[~centroids.any(axis=1), 0] = 1.0
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    nearest = nearest_centroid(col("vector"), centroids)
    indexed_df = checkpoint(
        vectors.withColumns({"cell": nearest["index"], "_chord": nearest["distance"]})
    )
    sizes, max_chords = aggregate_per_cell(
        indexed_df, len(centroids), count("*"), F.max("_chord")
    )
    return indexed_df.drop("_chord"), IndexCells(
        centroids, sizes, 2 * np.arcsin(np.minimum(max_chords / 2, 1))
    )


def aggregate_per_cell(rows: DataFrame, cell_count: int, *aggs: Column) -> np.ndarray:
    """Collect one array per aggregate, indexed by ``cell``, with 0 for empty cells."""
    results = np.zeros((len(aggs), cell_count))
    for cell, *values in rows.groupBy("cell").agg(*aggs).collect():
        results[:, cell] = values
    return results


def probe_cells(
    queries: DataFrame,
    cell_count: int,
    select_cells: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Return one row per query and ``cell`` set in the query-by-cell mask from ``select_cells``."""

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in row_chunks(len(batch), cell_count):
                mask = select_cells(batch[chunk])
                offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(
                    np.int32
                )
                cells = pa.ListArray.from_arrays(
                    offsets, np.nonzero(mask)[1].astype(np.int32)
                )
                yield batch[chunk].append_column("cell", cells)

    schema = StructType(
        [*queries.schema, StructField("cell", ArrayType(IntegerType()))]
    )
    return checkpoint(queries.mapInArrow(with_cells, schema)).withColumn(
        "cell", explode("cell")
    )


def compare_in_blocks(
    probes_df: DataFrame,
    indexed_df: DataFrame,
    cell_sizes: np.ndarray,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every pair of query block and indexed vector block within each cell.

    ``probes_df`` identifies vectors by ``query``, and ``indexed_df`` by ``neighbour``.
    """
    block_size = MAX_VECTORS_PER_BLOCK.of(probes_df.sparkSession)
    (probe_counts,) = aggregate_per_cell(probes_df, len(cell_sizes), count("*"))

    def get_block_count(row_counts: np.ndarray) -> Column:
        blocks_per_cell = np.maximum(np.ceil(row_counts / block_size), 1).astype(int)
        return constant(blocks_per_cell.tolist(), "array<int>")[col("cell")]

    block_counts = {
        "query": get_block_count(probe_counts),
        "neighbour": get_block_count(cell_sizes),
    }
    left = _replicate_to_blocks(probes_df, "query", block_counts).groupBy(
        "cell", "_query", "_neighbour"
    )
    right = _replicate_to_blocks(indexed_df, "neighbour", block_counts).groupBy(
        "cell", "_query", "_neighbour"
    )
    return left.cogroup(right).applyInArrow(
        lambda queries, neighbours: compare(queries, neighbours), schema
    )


def _replicate_to_blocks(
    rows: DataFrame, key: str, block_counts: Mapping[str, Column]
) -> DataFrame:
    """Hash each row to one block on its side of the join and replicate it across the other's."""
    for side, num_blocks in block_counts.items():
        hash_block = pmod(F.hash(key), num_blocks)
        all_blocks = explode(sequence(lit(0), num_blocks - 1))
        rows = rows.withColumn(f"_{side}", hash_block if side == key else all_blocks)
    return rows
