"""Extract cells and locate tables in documents without enforcing a table schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from assaygrid.catalog import GLYCATION_CATALOG, Catalog
from assaygrid.operators.grids import count_missing_headers, is_body_row
from assaygrid.plans.documents.intake import REJECTION_MESSAGE, read_study_files
from assaygrid.reporting import JobResult, raise_if_any_invalid
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.word import scan_cells, scan_tables
from assaygrid.workspace import checkpoint, new_output_path


def extract_cells(
    documents: DataFrame,
    output_folder: str,
    table_index: int | None = None,
    strict: bool = False,
) -> JobResult:
    """Extract the text of every cell from all tables, or only from the table at ``table_index``.

    Unreadable files go to the ``quarantine`` table, or fail the job in strict mode.
    """
    files = documents.select("file_id", "file_path", "content")
    scanned = checkpoint(scan_cells(files, table_index))
    unreadable = scanned.filter(col("absence") == "unreadable").select(
        "file_id", "file_path", col("absence").alias("fault")
    )
    if strict:
        raise_if_any_invalid(unreadable, REJECTION_MESSAGE)
    with VersionedOutput(
        documents.sparkSession, output_folder
    ).new_version() as version:
        version.replace("quarantine", unreadable)
    column_index = (col("first_column") + col("place")).alias("column_index")
    cells = scanned.select("*", posexplode("cells").alias("place", "cell_text"))
    output_columns = ["file_id", "table_index", "row_index", column_index, "cell_text"]
    return JobResult(cells.select(*output_columns), version.report)


def locate_tables(
    documents: DataFrame, catalog: Catalog = GLYCATION_CATALOG
) -> DataFrame:
    """Count each file's tables that have all required headers, and report the first's index and size."""
    is_qualifying_header = ~is_body_row() & (count_missing_headers(catalog) == 0)
    column_count = least("column_count", lit(2**31 - 1)).cast("int")
    tables = (
        scan_tables(documents.select("file_id", "content"))
        .groupBy("file_id", "table_count", "table_index")
        .agg(
            count_if(is_body_row()).alias("body_rows"),
            F.max(when(is_qualifying_header, column_count)).alias("column_count"),
        )
    )
    table_metadata = struct("table_index", "body_rows", "column_count")
    qualifying_table = when(isnotnull("column_count"), table_metadata)
    is_readable = isnotnull("table_count")
    return (
        tables.groupBy("file_id", "table_count")
        .agg(
            when(is_readable, count(qualifying_table).cast("int")).alias(
                "qualifying_tables"
            ),
            F.min(qualifying_table).alias("first"),
        )
        .withColumn("readable", is_readable)
        .select("file_id", "readable", "table_count", "qualifying_tables", "first.*")
    )


def docx_table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per table cell in the study documents."""
    return extract_cells(
        read_study_files(spark, sf_dir), new_output_path(spark, "cells")
    ).rows


def locate_measurement_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each document's measurement table, so that ingestion can be configured with its index."""
    return locate_tables(read_study_files(spark, sf_dir))
