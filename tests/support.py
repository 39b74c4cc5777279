"""Helpers for building small test inputs and comparing results. All test data is synthetic."""

import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import SCHEMAS, create_local_df

NAN, INF = float("nan"), float("inf")


def make_date(day: int, month: int = 1) -> datetime:
    return datetime(2024, month, day)


def make_table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build an input table from partial rows, with sequential IDs and defaults for required fields."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    timestamp_columns = (
        "received_at",
        "modified_at",
        "changed_at",
        "published_at",
        "requested_at",
    )
    defaults = {"study_id": 1, "site_id": 1, "table_index": 0} | dict.fromkeys(
        timestamp_columns, make_date(1)
    )
    filled_rows = (
        defaults | {columns[0]: row_id} | dict(row)
        for row_id, row in enumerate(rows, 1)
    )
    return create_local_df(
        spark, [tuple(map(row.get, columns)) for row in filled_rows], SCHEMAS[name]
    )


def write_tables(
    spark: SparkSession, directory: Path, rows_by_table: Mapping[str, list]
) -> str:
    """Write every input table as Parquet and return the directory path.

    Tables missing from ``rows_by_table`` are written empty.
    """
    for name in SCHEMAS:
        table = make_table(spark, name, rows_by_table.get(name, [])).toArrow()
        parquet.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def open_database(directory: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{directory}/{name}.parquet").create_view(name)
    return connection


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance=1e-9
) -> None:
    """Assert that rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            all_close = all(
                _is_close(a, b, tolerance)
                for a, b in zip(actual_row, expected_row, strict=True)
            )
            assert all_close, f"{actual_row} differs from {expected_row}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_published_lines(output: VersionedOutput, name: str) -> list[str]:
    """Read the non-empty lines of a published table in part-file order."""
    files = [
        file
        for path in output.paths(name)
        for file in sorted(Path(path).glob("part-*"))
    ]
    return [
        line for file in files for line in file.read_text("utf-8").split("\n") if line
    ]


def read_published_records(output: VersionedOutput, name: str) -> list[dict]:
    return [json.loads(line) for line in read_published_lines(output, name)]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float columns first, since floats may differ by rounding error."""
    rows = [tuple(row) for row in rows]
    has_floats = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(has_floats)), key=has_floats.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in column_order]
    )
