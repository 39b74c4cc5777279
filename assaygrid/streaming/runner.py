"""Helpers for starting streaming jobs and feeding them from a file source."""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assaygrid.sources.tables import SCHEMAS, read_table
from assaygrid.workspace import ScratchFolder, instalments

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_PARTITIONS = 4


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the given input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_job(
    stream_df: DataFrame,
    output_folder: str,
    write_batch: Callable[[DataFrame], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    With a trigger ``interval`` such as ``"1 minute"``, the job keeps running. Without one, it
    processes the available data and stops, which suits scheduled runs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_folder}/_progress")
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .start()
    )


def start_aggregation(
    aggregated_df: DataFrame,
    output_folder: str,
    write_batch: Callable[[DataFrame], object],
    interval: str | None,
    output_mode: str,
) -> StreamingQuery:
    """Like :func:`start_job`, but tuned for a low-cardinality aggregation.

    Every micro-batch commits every state store partition, so the partition count is kept low
    regardless of cluster size. Rows are partially aggregated before the shuffle, and the scan
    stays fully parallel. The query runs in its own session so the setting does not affect other
    jobs.
    """
    parent_session = aggregated_df.sparkSession
    stream_session = parent_session.newSession()
    view_name = f"stream_{uuid.uuid4().hex}"
    conf_overrides = dict(
        parent_session.conf.getAll.items() - stream_session.conf.getAll.items()
    )
    for key, value in (
        conf_overrides | {_SHUFFLE_PARTITIONS_KEY: _STATE_PARTITIONS}
    ).items():
        if stream_session.conf.isModifiable(key) or key.startswith("spark.assaygrid."):
            stream_session.conf.set(key, value)
    aggregated_df.createGlobalTempView(view_name)
    try:
        stream_df = stream_session.table(
            f"{stream_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        return start_job(stream_df, output_folder, write_batch, interval, output_mode)
    finally:
        parent_session.catalog.dropGlobalTempView(view_name)


def replay_table(
    spark: SparkSession,
    folder: str,
    table: str,
    job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job from a stored table.

    The table is written to a temporary input folder in several batches, not in event-time order.
    The job is restarted for each batch, so it resumes from its checkpoint every time.
    """
    source_df = read_table(spark, folder, table)
    with closing(ScratchFolder(spark, "inbox")) as input_folder:
        for batch_df in instalments(source_df, source_df.columns[0], num_batches):
            batch_df.write.mode("append").parquet(input_folder.path)
            job(read_parquet_stream(spark, input_folder.path, table)).awaitTermination()
