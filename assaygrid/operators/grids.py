"""Validate grids of text cells and parse them into typed measurements.

A *grid* is a table whose row 0 is its header. These functions operate on *rows with headers*: one
row per grid row, with ``row_index``, the stripped ``cells`` and the stripped ``header`` of its
grid. Columns are resolved by heading, so column order may differ between grids.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    when,
)

from assaygrid.catalog import CATEGORY_HEADER, NAME_HEADER, Catalog
from assaygrid.functions.numbers import is_number
from assaygrid.functions.text import strip_cells
from assaygrid.operators.columns import nullify_non_finite
from assaygrid.operators.joins import join_lookup, plan_join
from assaygrid.workspace import ParquetStagingTable, checkpoint_with_metrics

STATUS_VALID = "sound"
# Size of a row containing a single numeric ID.
_ID_BYTES = 16


@dataclass(frozen=True)
class GridValidationResult:
    """The result of validating a set of grids.

    ``verdicts`` has one status row per grid. ``rows`` has the typed body rows of the valid grids,
    with any additional columns in an ``extras`` array of heading and text.
    """

    verdicts: DataFrame
    rows: DataFrame
    report: dict[str, int]

    @property
    def rejected(self) -> DataFrame:
        """The status rows of the invalid grids, with the rejection reason in ``fault``."""
        return self.verdicts.filter(col("status") != STATUS_VALID).withColumnRenamed(
            "status", "fault"
        )


def with_headers(raw_rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate raw grid rows, strip their cells and join each row to its grid's header.

    ``key`` identifies a grid. The header is null if the grid has no row 0.
    """
    stripped = strip_cells(col("cells"))
    headers = raw_rows.filter(col("row_index") == 0).dropDuplicates(list(key))
    rows = raw_rows.dropDuplicates([*key, "row_index"]).withColumn("cells", stripped)
    return join_lookup(
        rows, headers.select(*key, stripped.alias("header")), key, "left"
    )


def is_body_row() -> Column:
    """Return whether a row is a body row rather than the header."""
    return col("row_index") != 0


def is_ragged() -> Column:
    """Return whether a row and its header differ in length, or null if there is no header."""
    return array_size("cells") != array_size("header")


def has_duplicate_headers() -> Column:
    """Return whether a row's header contains duplicate headings."""
    return array_size(array_distinct("header")) < array_size("header")


def count_missing_headers(catalog: Catalog) -> Column:
    """Count the required headings missing from a row's header."""
    return array_size(array_except(lit(catalog.required_headings), "header"))


def zip_cells_with_headers() -> Column:
    """Zip a row's header and cells into an array of ``heading`` and ``cell_text`` structs."""
    return arrays_zip(col("header").alias("heading"), col("cells").alias("cell_text"))


def compute_grid_statuses(
    df: DataFrame, key: Sequence[str], catalog: Catalog
) -> DataFrame:
    """Return each grid's status (first failed check or ``sound``) and invalid row and cell counts.

    A document with no matching grid is passed in as a single row with the reason in ``absence``.
    """
    return _aggregate_statuses(df.withColumns(_row_checks(catalog)), key)


def check_grids(
    df: DataFrame,
    key: Sequence[str],
    catalog: Catalog,
    staging: ParquetStagingTable | None = None,
) -> GridValidationResult:
    """Validate every grid and parse the rows of the valid ones, evaluating ``df`` only once.

    The first ``key`` column identifies a grid; the others are passed through. The typed rows are
    written once, as Parquet. In a loop, pass a shared ``staging`` table to keep only the latest.
    """
    checks = _row_checks(catalog)
    typed_cols = _typed_columns(catalog)
    checked_df = (staging or ParquetStagingTable()).pass_on(
        df.withColumns(checks | typed_cols).select(
            *key, "row_index", "absence", *checks, *typed_cols
        )
    )
    is_valid = col("status") == STATUS_VALID
    statuses, metrics = checkpoint_with_metrics(
        _aggregate_statuses(checked_df, key),
        grids_read=count("*"),
        grids_rejected=count_if(~is_valid),
        rows_read=coalesce(F.sum("body_rows"), lit(0)),
        rows_accepted=coalesce(F.sum(when(is_valid, col("body_rows"))), lit(0)),
    )
    rows = checked_df.filter(is_body_row()).select(*key, "row_index", *typed_cols)
    if metrics["grids_rejected"]:
        plan = plan_join(rows, key[:1], _ID_BYTES * metrics["grids_rejected"])
        rows = plan.join(rows, statuses.filter(~is_valid).select(key[0]), "anti")
    return GridValidationResult(
        statuses, nullify_non_finite(rows, catalog.columns), metrics
    )


def _row_checks(catalog: Catalog) -> dict[str, Column]:
    """Build the row-level validation columns. Header checks run on row 0 only."""
    malformed = F.filter(
        zip_cells_with_headers(),
        lambda cell: cell["heading"].isin(catalog.headings)
        & ~is_number(cell["cell_text"]),
    )
    bad_cell_count = when(
        is_body_row() & ~is_ragged(), array_size(malformed)
    ).otherwise(0)
    return {
        "_repeats_heading": when(~is_body_row(), has_duplicate_headers()),
        "_missing_columns": when(~is_body_row(), count_missing_headers(catalog)),
        "_ragged": is_ragged().cast("int"),
        "_bad_cells": when(col("header").isNotNull(), bad_cell_count),
    }


def _aggregate_statuses(checked_df: DataFrame, key: Sequence[str]) -> DataFrame:
    status = (
        when(col("absence").isNotNull(), col("absence"))
        .when(F.max("_missing_columns").isNull(), "no_header")
        .when(F.max("_repeats_heading"), "duplicate_header")
        .when(F.max("_missing_columns") > 0, "missing_column")
        .when(F.sum("_ragged") > 0, "ragged_row")
        .when(F.sum("_bad_cells") > 0, "bad_number")
        .otherwise(STATUS_VALID)
    )
    return (
        checked_df.groupBy(*key, "absence")
        .agg(
            status.alias("status"),
            count_if(is_body_row()).alias("body_rows"),
            F.max("_missing_columns").alias("missing_columns"),
            F.sum("_ragged").alias("ragged_rows"),
            F.sum("_bad_cells").alias("bad_cells"),
        )
        .drop("absence")
    )


def _typed_columns(catalog: Catalog) -> dict[str, Column]:
    """Build the typed columns. Lenient casts are safe: a malformed cell rejects its whole grid."""
    required = catalog.required_headings

    def get_cell(heading: str) -> Column:
        return get("cells", (array_position("header", heading) - 1).cast("int"))

    extras = F.filter(
        zip_cells_with_headers(), lambda cell: ~cell["heading"].isin(required)
    )
    return {
        "food": get_cell(CATEGORY_HEADER),
        "specification": get_cell(NAME_HEADER),
        **{m.column: get_cell(m.heading).try_cast("double") for m in catalog.measures},
        "extras": when(array_size("header") > len(required), extras).otherwise(array()),
    }
