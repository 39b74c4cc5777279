"""Corpus table schemas and helpers shared by all corpus operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, min_by, struct, xxhash64

from assaygrid.operators.joins import plan_join
from assaygrid.workspace import checkpoint_with_size, spread

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table with its declared schema, repartitioning small tables across all cores."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )
    return spread(df, df.columns[0])


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / filename)


def held_out() -> Column:
    """Check whether ``doc_id`` hashes into the 25% holdout set, whose labels are never trained on."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2)


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted to handle special characters in their names."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def pack_rows(df: DataFrame, **keys: Column) -> DataFrame:
    """Select ``keys`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    key_columns = [key.alias(name) for name, key in keys.items()]
    return df.select(*key_columns, struct(*quoted_columns(df)).alias("row"))


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the row with the lowest content hash for each ID. All rows with null IDs are kept.

    Only the ID column is shuffled to detect duplicates, and usually there are none.
    """
    id_counts_df = df.select(col(id_column).alias("id")).dropna().groupBy("id").count()
    duplicate_ids_df, size = checkpoint_with_size(
        id_counts_df.filter(col("count") > 1).select("id")
    )
    if not size:
        return df
    keyed_df = pack_rows(df, id=col(id_column))
    join_plan = plan_join(keyed_df, ["id"], size)
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    deduplicated_df = (
        join_plan.join(keyed_df, duplicate_ids_df, "semi")
        .groupBy("id")
        .agg(min_hash_row)
    )
    return (
        join_plan.join(keyed_df, duplicate_ids_df, "anti")
        .unionByName(deduplicated_df)
        .select("row.*")
    )
