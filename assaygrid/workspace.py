"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_SLOT_BYTES = 8


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if needed.

    If none is configured, only a local-mode session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
            )
        folder = Path(tempfile.mkdtemp(prefix="assaygrid-")).as_uri()
    folder = folder.rstrip("/")
    if checkpoint_dir is None or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for runs without an explicit output folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage, preserving partitions and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute global aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_exprs)), observation.get


def checkpoint_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and estimate their uncompressed size in bytes."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, size=size_in_bytes(rows))
    return checkpointed_df, metrics["size"]


class ScratchFolder:
    """A unique temporary folder that is deleted on close or when the application exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = new_output_path(spark, prefix)
        self._root = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._system.mkdirs(self._root)
        self._system.deleteOnExit(self._root)

    def close(self) -> None:
        """Delete the folder."""
        self._system.delete(self._root, True)
        self._system.cancelDeleteOnExit(self._root)


class ParquetStagingTable:
    """Stages a DataFrame as Parquet between pipeline steps, keeping only the latest write.

    Unlike a checkpoint, a staged table supports column pruning and has accurate size statistics.
    (A loop that joined checkpoints would square their inherited size estimate on each iteration.)
    """

    def __init__(self):
        self._latest = None

    def pass_on(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, deleting the previously staged table."""
        folder = ScratchFolder(rows.sparkSession, "stage")
        rows.write.parquet(folder.path, "append", compression=compression)
        self.release()
        self._latest = folder
        return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)

    def release(self) -> None:
        """Delete the latest staged table's files. It must not be read afterwards."""
        if self._latest:
            self._latest.close()
            self._latest = None


@contextmanager
def staged(rows: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Truncate lineage by staging ``rows`` as Parquet for the duration of the ``with`` block."""
    staging = ParquetStagingTable()
    try:
        yield staging.pass_on(rows, compression)
    finally:
        staging.release()


def size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of ``rows``."""
    row_size = lit(_SLOT_BYTES * (len(rows.columns) + 1)).cast("long")
    for field in rows.schema:
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            row_size += _SLOT_BYTES * coalesce(array_size(field.name), lit(0))
        elif isinstance(
            data_type, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return coalesce(F.sum(row_size), lit(0))


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive per-row work.

    Spark divides a small table into one split per core, but with few row groups most splits are
    empty. A table with at least half the maximum split size per core is not shuffled, so large
    tables are unaffected.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_small = 2 * estimated_bytes < num_cores * spark._jconf.filesMaxPartitionBytes()
    return df.repartition(num_cores, *partition_cols) if is_small else df


def instalments(rows: DataFrame, key: str, count: int) -> list[DataFrame]:
    """Split ``rows`` into ``count`` disjoint buckets of roughly equal size by hashing ``key``."""
    bucket = pmod(xxhash64(key), lit(count))
    return [rows.filter(bucket == bucket_id) for bucket_id in range(count)]
