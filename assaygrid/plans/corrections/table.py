"""Merge-on-read measurement table that supports inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession

from assaygrid.catalog import GLYCATION_CATALOG
from assaygrid.operators.changes import (
    live_rows,
    revision_counts,
    compute_row_revisions,
    init_change_tracking,
    unsupported_changes,
)
from assaygrid.operators.columns import nullify_non_finite
from assaygrid.sources.outputs import VersionedOutput, OutputVersion
from assaygrid.sources.tables import read_table
from assaygrid.workspace import checkpoint_with_metrics, new_output_path


class MergeOnReadTable:
    """Versioned table where each merge writes only the changed rows, as a patch over the base data.

    ``initial_df`` is written on first use of the output folder and is ignored afterwards.
    """

    def __init__(self, initial_df: DataFrame, output_folder: str):
        self.output = VersionedOutput(initial_df.sparkSession, output_folder)
        if "rows" not in self.output:
            with self.output.new_version() as version:
                version.upsert("rows", init_change_tracking(initial_df), ["row_id"])

    def rows(self) -> DataFrame:
        """Return the non-deleted rows, each with the ``change_id`` of its latest change."""
        return live_rows(self.output.read("rows"))

    def merge(self, changes: DataFrame) -> dict:
        """Apply the latest change per row and return the insert, update and delete counts."""
        with self.output.new_version() as version:
            self.merge_within(version, changes)
        return version.report

    def merge_within(self, version: OutputVersion, changes: DataFrame) -> DataFrame:
        """Merge changes into an open output version and return the row revisions.

        Unsupported change types are written to ``quarantine``.
        """
        affected_df = version.look_up("rows", changes.select("row_id").distinct())
        revisions = compute_row_revisions(affected_df, changes)
        revisions, counts = checkpoint_with_metrics(revisions, **revision_counts())
        version.upsert("rows", revisions.select("after.*"), ["row_id"])
        version.upsert("quarantine", unsupported_changes(changes), ["change_id"])
        version.report.update(counts)
        return revisions

    def compact(self) -> None:
        """Compact the base data and patches into plain Parquet sorted by ``row_id``."""
        with self.output.new_version() as version:
            version.replace("rows", self.output.read("rows").orderBy("row_id"))


def merge_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the measurement table with all corrections merged in."""
    measurements = read_table(spark, sf_dir, "measurements")
    table = MergeOnReadTable(measurements, new_output_path(spark, "corrected"))
    table.merge(read_table(spark, sf_dir, "measurement_changes"))
    output_columns = [
        "row_id",
        "change_id",
        "study_id",
        "food",
        "specification",
        *GLYCATION_CATALOG.columns,
    ]
    return nullify_non_finite(
        table.rows().select(*output_columns), GLYCATION_CATALOG.columns
    )
