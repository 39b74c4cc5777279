"""Run NumPy kernels in Python workers with bounded memory.

A batch is copied several times off-heap while it is transferred to Python. These helpers therefore
lower the Arrow batch size from Spark's default of 64 MB to 4 MB, unless the session already sets it.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from assaygrid.llm.ragged import chunk_slices

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def map_text(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = 2**19,
    chunk_rows: int = 4096,
) -> Column:
    """Apply ``kernel``, which returns one result per text, to chunks of whole texts.

    Null is treated as empty, and invalid UTF-8 is replaced with U+FFFD. The kernel's memory use
    scales with the chunk size or the longest text, regardless of Spark's batch size.
    """

    @arrow_udf(result_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Use the system allocator so that Arrow and NumPy can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        for texts in batches:
            for chunk in chunk_slices(
                pc.binary_length(texts).to_numpy(), chunk_bytes, chunk_rows
            ):
                yield kernel(texts[chunk])

    _set_default_batch_size(SparkSession.active())
    return apply_in_chunks(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def count_codes(
    df: DataFrame, column: str, size: int, kernel: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Count each code in ``[0, size)`` that ``kernel`` extracts from a text or binary column.

    Counts are pre-aggregated per partition, so each task emits, and the driver collects, at most
    ``size`` rows.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for values in (batch[column] for batch in batches):
            for chunk in chunk_slices(
                pc.binary_length(values).to_numpy(), 2**21, len(values)
            ):
                counts += np.bincount(kernel(values[chunk]), minlength=size)
        codes = np.flatnonzero(counts)
        yield pa.record_batch({"code": codes, "n": counts[codes]})

    _set_default_batch_size(df.sparkSession)
    partial_counts = df.select(column).mapInArrow(
        count_partition, "code bigint, n bigint"
    )
    totals = partial_counts.groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[totals["code"].to_numpy()] = totals["n"].to_numpy()
    return counts


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each group, like ``applyInArrow`` but for many groups of bounded size.

    Groups are sent to Python in regular Arrow batches, which avoids a round trip per group. Keys
    must be numeric and non-null, and the caller must put all rows of a group in the same partition.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            keys = np.column_stack([table[name].to_numpy() for name in key])
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
            results = [kernel(table[start:end]) for start, end in pairwise(starts)]
            if results:
                yield from pa.concat_tables(results).combine_chunks().to_batches()
            pending = table[starts[-1] :].to_batches()
        if pending:
            yield from kernel(pa.Table.from_batches(pending)).to_batches()

    _set_default_batch_size(df.sparkSession)
    return df.sortWithinPartitions(*key).mapInArrow(map_partition, schema)


def to_struct_array(**fields: Any) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


class WorkerSingleton:
    """An object built lazily from broadcast data, once per Python worker, and reused across tasks.

    The data must be plain values or arrays of bounded size. A new worker rebuilds the object.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., Any], *data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
