"""Export tables as published JSON records and import them back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaygrid.catalog import GLYCATION_CATALOG, NAME_FIELDS, Catalog, Field
from assaygrid.operators.ordering import asc_nulls_last
from assaygrid.plans.core import with_published_names
from assaygrid.reporting import JobResult
from assaygrid.sources.json_records import (
    parse_files,
    build_published_columns,
    read_published_files,
)
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_table
from assaygrid.workspace import new_output_path


def export_records(
    measurements: DataFrame,
    output_folder: str,
    catalog: Catalog = GLYCATION_CATALOG,
    precision: int = 2,
) -> JobResult:
    """Publish the measurements as ``records``, sorted by category and name, and read them back.

    Records are globally sorted across part files and overwrite those of any previous run.
    """
    fields = [
        Field("row_id", "row_id", "bigint"),
        *NAME_FIELDS,
        *catalog.measure_fields,
    ]
    sorted_df = with_published_names(measurements).orderBy(
        *asc_nulls_last("category", "food", "row_id")
    )
    output = VersionedOutput(measurements.sparkSession, output_folder)
    with output.new_version() as version:
        version.publish(
            "records", sorted_df, build_published_columns(fields, precision)
        )
    exported_df = output.read("records").toDF(*(field.column for field in fields))
    return JobResult(exported_df, output.report)


def import_records(
    files_df: DataFrame,
    output_folder: str,
    fields: Sequence[Field] = GLYCATION_CATALOG.item_fields,
    strict: bool = False,
) -> JobResult:
    """Parse published files, from a table or from ``read_exports``, into the ``records`` table.

    Unreadable files are written to ``quarantine``, or fail the job in strict mode.
    """
    parsed = parse_files(files_df, fields, strict)
    output_cols = ["export_id", "record_no", *(field.column for field in fields)]
    output = VersionedOutput(files_df.sparkSession, output_folder)
    with output.new_version() as version:
        version.replace("records", parsed.records.select(*output_cols))
        version.replace("quarantine", parsed.unreadable)
    return JobResult(output.read("records"), output.report)


def json_records_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the measurements as JSON and return the round-tripped records."""
    measurements = read_table(spark, sf_dir, "measurements")
    return export_records(measurements, new_output_path(spark, "export")).rows


def json_records_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all records from the readable published item files."""
    files_df = read_published_files(spark, sf_dir).filter(col("kind") == "items")
    return import_records(
        files_df.select("export_id", "body"), new_output_path(spark, "import")
    ).rows
