"""Streaming job that ingests Word documents."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from assaygrid.catalog import SUM_COLUMNS
from assaygrid.plans.core import labelled, with_sums
from assaygrid.plans.documents.editions import accept_editions, upsert_studies
from assaygrid.plans.documents.intake import DEFAULT_INTAKE_CONFIG, IntakeConfig
from assaygrid.plans.methods.running import update_summary
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_vocabulary
from assaygrid.streaming.runner import replay_table, start_job
from assaygrid.workspace import ParquetStagingTable, new_output_path, spread


def publish_arriving_documents(
    documents: DataFrame,
    vocabulary: Sequence[str],
    output_folder: str,
    intake: IntakeConfig = DEFAULT_INTAKE_CONFIG,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the published ``summary`` as studies and revised editions arrive.

    Only each study's counts and sums per method are stored, in ``contributions``. A new edition
    replaces them and applies the delta to the summary, so other studies are never read.
    """
    output = VersionedOutput(documents.sparkSession, output_folder)

    def write_batch(batch_df: DataFrame) -> None:
        staging = ParquetStagingTable()
        validated = intake.check(spread(batch_df, "file_id"), staging)
        contributions = (
            labelled(with_sums(validated.rows, intake.catalog), vocabulary)
            .groupBy("study_id", "file_id", "cooking_method")
            .agg(
                count("*").alias("item_count"),
                *(F.sum(name).alias(name) for name in SUM_COLUMNS)
            )
            .withColumn("study_count", lit(1))
        )
        with output.new_version() as version:
            editions, removed = accept_editions(
                validated, version
            ), contributions.limit(0)
            if "contributions" in version:
                removed = version.look_up("contributions", editions.select("study_id"))
            added = upsert_studies(version, "contributions", contributions, editions)
            update_summary(version, added, removed, ["study_count", "item_count"])
        staging.release()

    return start_job(documents, output_folder, write_batch, interval)


def stream_publish_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all documents as a stream and return the summary of each study's current edition."""
    vocabulary = read_vocabulary(spark, sf_dir)
    output_folder = new_output_path(spark, "live-release")
    job = partial(
        publish_arriving_documents, vocabulary=vocabulary, output_folder=output_folder
    )
    replay_table(spark, sf_dir, "study_files", job)
    return VersionedOutput(spark, output_folder).read("averages")
