"""Validation of extracted grids as measurement tables, and scoring of the valid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnotnull, when

from assaygrid.catalog import GLYCATION_CATALOG, Catalog
from assaygrid.operators.grids import check_grids, compute_grid_statuses, with_headers
from assaygrid.plans.core import score_items
from assaygrid.reporting import JobResult, raise_if_any_invalid
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_table
from assaygrid.workspace import new_output_path

_SOURCE_KEY = ["source_id"]


def validate_sources(
    grid_df: DataFrame, catalog: Catalog = GLYCATION_CATALOG, table_index: int = 0
) -> DataFrame:
    """Return the validation status of each source's measurement table."""
    return compute_grid_statuses(
        _select_measurement_tables(grid_df, table_index), _SOURCE_KEY, catalog
    )


def score_sources(
    grid_df: DataFrame,
    output_folder: str,
    catalog: Catalog = GLYCATION_CATALOG,
    table_index: int = 0,
    strict: bool = False,
) -> JobResult:
    """Build the scored item table from all valid sources.

    Invalid sources are recorded in ``quarantine``, or fail the job in strict mode.
    """
    validation = check_grids(
        _select_measurement_tables(grid_df, table_index), _SOURCE_KEY, catalog
    )
    if strict:
        raise_if_any_invalid(
            validation.rejected, "Source {source_id} was rejected: {fault}"
        )
    with VersionedOutput(grid_df.sparkSession, output_folder).new_version() as version:
        version.replace("quarantine", validation.rejected)
        version.report.update(validation.report)
    valid_df = validation.rows.drop("extras")
    return JobResult(
        score_items(valid_df, ["source_id", "row_index"], catalog), version.report
    )


def _select_measurement_tables(grid_df: DataFrame, table_index: int) -> DataFrame:
    """Select each source's table with its headers, or an ``absence`` row if it is missing."""
    is_target_table = col("table_index") == table_index
    missing_df = (
        grid_df.groupBy(*_SOURCE_KEY)
        .agg(when(~bool_or(is_target_table), "no_table").alias("absence"))
        .filter(isnotnull("absence"))
    )
    with_headers_df = with_headers(
        grid_df.filter(is_target_table).drop("table_index"), _SOURCE_KEY
    )
    return with_headers_df.unionByName(missing_df, allowMissingColumns=True)


def validate_grids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the validation error, if any, that blocks publication of each extracted document."""
    return validate_sources(read_table(spark, sf_dir, "grid_rows"))


def scored_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sorted table of sums, percentiles and z-scores for all valid extracted grids."""
    return score_sources(
        read_table(spark, sf_dir, "grid_rows"), new_output_path(spark, "grids")
    ).rows
