"""Cell-level views of extracted grids, for profiling incoming data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, inline, isnull, posexplode, when

from assaygrid.catalog import GLYCATION_CATALOG, Catalog
from assaygrid.functions.numbers import is_number, parse_amount
from assaygrid.functions.text import strip_text
from assaygrid.operators.grids import (
    is_body_row,
    is_ragged,
    zip_cells_with_headers,
    has_duplicate_headers,
    with_headers,
)
from assaygrid.operators.joins import join_lookup
from assaygrid.reporting import JobResult, raise_if_any_invalid
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_table
from assaygrid.workspace import checkpoint, new_output_path

_GRID_KEY = ["source_id", "table_index"]


def assign_cell_headers(grid_df: DataFrame, output_folder: str) -> JobResult:
    """Pair every body cell with its column header, regardless of the table's schema.

    Tables with no header row, duplicate headers or a ragged row cannot be mapped by header and
    are recorded in ``quarantine`` instead.
    """
    with_headers_df = checkpoint(with_headers(grid_df, _GRID_KEY))
    rejection_reason = (
        when(bool_or(isnull("header")), "no_header")
        .when(bool_or(~is_body_row() & has_duplicate_headers()), "duplicate_header")
        .when(bool_or(is_ragged()), "ragged_row")
    )
    output = VersionedOutput(grid_df.sparkSession, output_folder)
    with output.new_version() as version:
        version.replace(
            "quarantine",
            with_headers_df.groupBy(*_GRID_KEY)
            .agg(rejection_reason.alias("fault"))
            .dropna(),
        )
    valid_df = join_lookup(
        with_headers_df.filter(is_body_row()),
        output.read("quarantine"),
        _GRID_KEY,
        "anti",
    )
    return JobResult(
        valid_df.select(*_GRID_KEY, "row_index", inline(zip_cells_with_headers())),
        output.report,
    )


def cast_cells(
    grid_df: DataFrame,
    catalog: Catalog = GLYCATION_CATALOG,
    table_index: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Parse each measure cell into an ``amount`` and a ``status`` (ok, missing or malformed).

    Rows that do not align with a header row are skipped. In strict mode a malformed cell fails the
    job with an error that names its column.
    """
    cell_text = col("cell_text")
    status = (
        when(~is_number(cell_text), "malformed")
        .when(parse_amount(cell_text).isNull(), "missing")
        .otherwise("ok")
    )
    cells_df = (
        with_headers(grid_df.filter(col("table_index") == table_index), _GRID_KEY)
        .filter(is_body_row() & ~is_ragged())
        .select(
            "source_id",
            "row_index",
            posexplode(zip_cells_with_headers()).alias("column_index", "cell"),
        )
        .select("source_id", "row_index", "column_index", "cell.*")
        .filter(col("heading").isin(catalog.headings))
        .withColumns({"status": status, "amount": parse_amount(cell_text)})
    )
    if strict:
        raise_if_any_invalid(
            cells_df.filter(col("status") == "malformed"),
            "Column {heading} holds {cell_text!r} in row {row_index} of source {source_id}",
        )
    return cells_df


def strip_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim whitespace from every extracted cell and flag the cells that were padded."""
    raw_text = col("raw_text")
    return (
        read_table(spark, sf_dir, "grid_rows")
        .dropDuplicates([*_GRID_KEY, "row_index"])
        .select(
            *_GRID_KEY,
            "row_index",
            posexplode("cells").alias("column_index", "raw_text")
        )
        .withColumn("cell_text", strip_text(raw_text))
        .withColumn("padded", raw_text.isNotNull() & (raw_text != col("cell_text")))
        .drop("raw_text")
    )


def header_promote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the body cells of every valid extracted table with their column headers."""
    return assign_cell_headers(
        read_table(spark, sf_dir, "grid_rows"), new_output_path(spark, "headings")
    ).rows


def cast_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast every measure cell to a number, flagging the cells that would fail a strict run."""
    return cast_cells(read_table(spark, sf_dir, "grid_rows"))
