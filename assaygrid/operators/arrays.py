"""Convert bounded batches of vectors between Spark, Arrow and NumPy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

# Maximum number of similarity scores that a task holds in memory at once (32 MB).
_MAX_MATRIX_CELLS = 2**22


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix, mapping null to NaN."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a column of vectors, mapping NaN to null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def row_chunks(n_rows: int, n_columns: int) -> list[slice]:
    """Return row slices of at most ``_MAX_MATRIX_CELLS`` cells each, but at least one row."""
    step = max(1, _MAX_MATRIX_CELLS // max(n_columns, 1))
    return [slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step)]


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: link each root to a smaller root, then compress paths."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def collect_sample(
    df: DataFrame, key: str, size: int, seed: int = 0, row_count: int | None = None
) -> pa.Table:
    """Collect a deterministic sample of up to ``size`` rows, by a hash of their unique key."""
    key_hash = xxhash64(key, lit(seed))
    # Downsample first so that each task does not send its own ``size`` rows.
    downsampled = df.where(
        key_hash % max((row_count or df.count()) // (2 * size), 1) == 0
    )
    return downsampled.orderBy(key_hash).limit(size).toArrow()
