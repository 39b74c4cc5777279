"""Maintain a table of each study's current edition, defined as its latest valid document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct

from assaygrid.operators.grids import STATUS_VALID, GridValidationResult
from assaygrid.operators.joins import join_lookup
from assaygrid.plans.core import with_sums
from assaygrid.plans.documents.intake import (
    DEFAULT_INTAKE_CONFIG,
    IntakeConfig,
    quarantine,
    read_study_files,
)
from assaygrid.reporting import JobResult
from assaygrid.sources.outputs import VersionedOutput, OutputVersion
from assaygrid.workspace import checkpoint, new_output_path, instalments

_STUDY = ["study_id"]
_STAMP = ["modified_at", "file_id"]


def merge_editions(
    documents: DataFrame,
    output_folder: str,
    intake: IntakeConfig = DEFAULT_INTAKE_CONFIG,
) -> JobResult:
    """Upsert a batch of documents into ``rows``, replacing all rows of each updated study.

    Invalid files and editions older than the stored one replace nothing, so the merge is
    idempotent and batches may arrive in any order.
    """
    validation = intake.check(documents)
    output = VersionedOutput(documents.sparkSession, output_folder)
    with output.new_version() as version:
        editions = accept_editions(validation, version)
        rows = with_sums(validation.rows, intake.catalog).drop(
            "file_path", "modified_at"
        )
        upsert_studies(version, "rows", rows, editions)
    return JobResult(output.read("rows").filter(isnotnull("row_index")), output.report)


def get_latest_editions(validation: GridValidationResult) -> DataFrame:
    """Return the timestamp and ID of each study's latest valid file; the highest ID breaks ties."""
    valid_files = validation.verdicts.filter(col("status") == STATUS_VALID)
    return valid_files.groupBy("study_id").agg(F.max(struct(*_STAMP)).alias("newest"))


def accept_editions(
    validation: GridValidationResult, version: OutputVersion
) -> DataFrame:
    """Upsert and return the editions that become current, and quarantine invalid files."""
    editions = get_latest_editions(validation)
    if "editions" in version:
        stored = version.look_up("editions", editions.select("study_id"))
        stored = stored.select("study_id", struct(*_STAMP).alias("stored"))
        editions = editions.join(stored, "study_id", "left").filter(
            isnull("stored") | (col("newest") > col("stored"))
        )
    editions = checkpoint(editions.select("study_id", "newest.*"))
    version.upsert("editions", editions, _STUDY)
    version.upsert("quarantine", quarantine(validation), ["file_id"])
    version.report.update(validation.report)
    return editions.select("study_id", "file_id")


def upsert_studies(
    version: OutputVersion, table: str, rows: DataFrame, editions: DataFrame
) -> DataFrame:
    """Upsert the ``rows`` of the new ``editions`` by study, and return those rows.

    Each edition also writes a placeholder row that is null except for its IDs, so that an empty
    edition still replaces the previous one.
    """
    current_rows = join_lookup(rows, editions.select("file_id"), ["file_id"], "semi")
    version.upsert(
        table, current_rows.unionByName(editions, allowMissingColumns=True), _STUDY
    )
    return current_rows


def upsert_study_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all files in two batches and return the rows of each study's current edition."""
    output_folder = new_output_path(spark, "editions")
    for batch in instalments(read_study_files(spark, sf_dir), "file_id", 2):
        current_rows = merge_editions(batch, output_folder).rows
    return current_rows.select(
        "study_id", "row_index", "file_id", "food", "specification", "total"
    )
