"""The first step of every document job: parse each file once and accept or reject the whole file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from assaygrid.catalog import GLYCATION_CATALOG, Catalog
from assaygrid.operators.grids import GridValidationResult, check_grids
from assaygrid.reporting import raise_if_any_invalid
from assaygrid.sources.tables import read_table
from assaygrid.sources.word import scan_tables
from assaygrid.workspace import ParquetStagingTable, spread

FILE_COLUMNS = ("file_id", "study_id", "file_path", "modified_at")
REJECTION_MESSAGE = "Document {file_path} was rejected: {fault}"


@dataclass(frozen=True)
class IntakeConfig:
    """Parsing options: the table to read, the expected measures, and whether invalid files fail the job."""

    table_index: int = 0
    catalog: Catalog = GLYCATION_CATALOG
    strict: bool = False

    def check(
        self, documents: DataFrame, staging_table: ParquetStagingTable | None = None
    ) -> GridValidationResult:
        """Validate each document's measurement table and parse the valid ones into typed rows."""
        table_rows = scan_tables(
            documents.select(*FILE_COLUMNS, "content"), self.table_index
        )
        validation = check_grids(table_rows, FILE_COLUMNS, self.catalog, staging_table)
        if self.strict:
            raise_if_any_invalid(quarantine(validation), REJECTION_MESSAGE)
        return validation


DEFAULT_INTAKE_CONFIG = IntakeConfig()


def quarantine(validation: GridValidationResult) -> DataFrame:
    """Return the ID, path and validation error of each rejected file."""
    return validation.rejected.select("file_id", "file_path", "fault")


def read_study_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``study_files`` table, partitioned for parallel parsing."""
    return spread(read_table(spark, folder, "study_files"), "file_id")
