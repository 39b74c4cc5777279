"""Ingest documents into a typed table, either as a full load or in resumable batches."""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, map_from_entries

from assaygrid.catalog import NOTE_HEADER, Catalog
from assaygrid.operators.grids import STATUS_VALID, GridValidationResult
from assaygrid.operators.ordering import add_row_numbers
from assaygrid.plans.core import with_sums
from assaygrid.plans.documents.intake import (
    DEFAULT_INTAKE_CONFIG,
    IntakeConfig,
    quarantine,
    read_study_files,
)
from assaygrid.reporting import JobResult
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.workspace import ParquetStagingTable, new_output_path

# Each batch's file IDs are broadcast, so cap the batch size to keep them under 16 MB.
_MAX_FILES_PER_BATCH = 2**20


def ingest(
    documents: DataFrame,
    output_folder: str,
    intake: IntakeConfig = DEFAULT_INTAKE_CONFIG,
) -> JobResult:
    """Write the rows of valid documents to ``rows`` and list invalid documents in ``quarantine``."""
    validation = intake.check(documents)
    output = VersionedOutput(documents.sparkSession, output_folder)
    with output.new_version() as version:
        version.replace("rows", _to_storage_rows(validation, intake.catalog))
        version.replace("quarantine", quarantine(validation))
        version.report.update(validation.report)
    return JobResult(output.read("rows"), output.report)


def ingest_with_checkpoints(
    documents: DataFrame,
    output_folder: str,
    intake: IntakeConfig = DEFAULT_INTAKE_CONFIG,
    instalment_count: int = 1,
    stop_after: int | None = None,
) -> JobResult:
    """Append documents not yet in the ``ledger`` to the ``rows`` table, and return the ledger.

    Each batch's rows and ledger entries are committed atomically, so an interruption loses at most
    one batch of work and never creates duplicates. ``stop_after`` limits the run to that many
    batches so that it fits in a time window.
    """
    output = VersionedOutput(documents.sparkSession, output_folder)
    pending_ids = documents.select("file_id")
    if "ledger" in output:
        pending_ids = pending_ids.join(output.read("ledger"), "file_id", "anti")
    files_parsed = 0
    staging_table = ParquetStagingTable()
    for batch in islice(
        _iter_pending_batches(documents, pending_ids, instalment_count), stop_after
    ):
        validation = intake.check(batch, staging_table)
        files_parsed += validation.report["grids_read"]
        if validation.report["grids_read"] or "ledger" not in output:
            ledger = validation.verdicts.select("file_id", "file_path", "status")
            with output.new_version() as version:
                version.append("rows", _to_storage_rows(validation, intake.catalog))
                version.append(
                    "ledger", ledger.replace(STATUS_VALID, "loaded", "status")
                )
                version.report.update(validation.report)
    staging_table.release()
    return JobResult(
        _reconcile_ledger(output, intake.catalog), {"files_parsed": files_parsed}
    )


def _iter_pending_batches(
    documents: DataFrame, pending_ids: DataFrame, count: int
) -> Iterator[DataFrame]:
    """Yield pending documents in batches by ID range. Only IDs are shuffled, never file content.

    Each range filter is pushed down to the scan, so a table sorted by ID is read only once overall.
    """
    numbered = add_row_numbers(pending_ids, ["file_id"])
    total = max(numbered.count(), 1)
    batch_size = min(math.ceil(total / count), _MAX_FILES_PER_BATCH)
    for offset in range(0, total, batch_size):
        batch_ids = numbered.filter(
            col("sort_no").between(offset + 1, offset + batch_size)
        ).select("file_id")
        in_range = col("file_id").between(
            *batch_ids.agg(F.min("file_id"), F.max("file_id")).first()
        )
        yield documents.filter(in_range).join(broadcast(batch_ids), "file_id", "semi")


def _to_storage_rows(validation: GridValidationResult, catalog: Catalog) -> DataFrame:
    extras = map_from_entries("extras")
    return validation.rows.select(
        "file_id",
        "row_index",
        "study_id",
        "food",
        "specification",
        *catalog.columns,
        extras[NOTE_HEADER].alias("note"),
        extras.alias("extras"),
    )


def _reconcile_ledger(output: VersionedOutput, catalog: Catalog) -> DataFrame:
    """Join the ledger with the row count and measure sum actually stored for each file."""
    file_stats = (
        with_sums(output.read("rows"), catalog)
        .groupBy("file_id")
        .agg(F.count("*").alias("rows_stored"), F.sum("total").alias("measure_sum"))
    )
    return output.read("ledger").join(file_stats, "file_id", "left").fillna(0)


def ingest_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all valid documents and return their typed rows."""
    result = ingest(read_study_files(spark, sf_dir), new_output_path(spark, "ingest"))
    return result.rows.drop("extras")


def resume_document_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop an ingestion halfway, resume it over all files, and return the ledger."""
    documents = read_study_files(spark, sf_dir)
    output_folder = new_output_path(spark, "resumed-ingest")
    ingest_with_checkpoints(documents, output_folder, instalment_count=2, stop_after=1)
    return ingest_with_checkpoints(documents, output_folder).rows
