"""Schemas and readers for the input tables, stored in a folder as ``<name>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaygrid.catalog import GLYCATION_CATALOG, Catalog, Measure

_MEASURES_SCHEMA = ", ".join(f"{column} double" for column in GLYCATION_CATALOG.columns)
_FILES_SCHEMA = "file_id bigint, study_id bigint, file_path string, modified_at timestamp_ntz, content binary"

SCHEMAS = {
    "study_files": _FILES_SCHEMA,
    "forwarded_files": _FILES_SCHEMA,
    "grid_rows": "source_id bigint, table_index int, row_index bigint, cells array<string>",
    "measurements": (
        "row_id bigint, study_id bigint, reported_at timestamp_ntz, received_at timestamp_ntz,"
        f" food string, specification string, {_MEASURES_SCHEMA}, note string"
    ),
    "measurement_changes": (
        "change_id bigint, row_id bigint, changed_at timestamp_ntz, kind string, study_id bigint,"
        f" food string, specification string, {_MEASURES_SCHEMA}"
    ),
    "embedding_cache": "entry_id bigint, model string, text string, embedding array<double>",
    "embedding_replies": (
        "reply_id bigint, model string, text string, status int, retry_after_ms int, body string"
    ),
    "published_files": (
        "export_id bigint, site_id bigint, release_no int, kind string,"
        " published_at timestamp_ntz, body string"
    ),
    "view_requests": (
        "request_id bigint, export_id bigint, requested_at timestamp_ntz, search_text string,"
        " sort_field string, sort_dir string, page_no int, page_size int"
    ),
    "measure_catalog": (
        "measure string, measure_order bigint, heading string, crosslinking boolean,"
        " presumed boolean"
    ),
    "cooking_methods": "cooking_method string, match_order bigint",
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_vocabulary(spark: SparkSession, folder: str) -> list[str]:
    """Collect the cooking methods in match order. They are config values inlined in query plans."""
    methods_df = read_table(spark, folder, "cooking_methods").select(
        "match_order", "cooking_method"
    )
    return [row.cooking_method for row in sorted(methods_df.collect())]


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Read the configured catalog, ignoring entries that do not match a known measure column."""
    rows = (
        read_table(spark, folder, "measure_catalog")
        .where(col("measure").isin(GLYCATION_CATALOG.columns))
        .select("measure_order", "measure", "heading", "crosslinking", "presumed")
        .collect()
    )
    return Catalog(tuple(Measure(*row[1:]) for row in sorted(rows)))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], ddl_schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients.

    The result is a local relation, so reading it does not trigger a Spark job.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl_schema))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
