"""Reuse of recorded responses from a hosted embedding model, to avoid duplicate paid requests."""

from collections.abc import Sequence
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from assaygrid.functions.literals import constant
from assaygrid.functions.vectors import vector_validation_error, vector_length
from assaygrid.operators.embedding import MODELS, EmbeddingModel
from assaygrid.sources.hosted import REJECTION_STATUSES
from assaygrid.sources.json_records import is_one_object
from assaygrid.sources.tables import read_table

_NUMERIC_ARRAY_PATTERN = r"^ARRAY<(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>$"


def resolve_reply_outcomes(
    replies_df: DataFrame, models: Sequence[EmbeddingModel] = MODELS
) -> DataFrame:
    """Return one row per model and text, with the ``outcome`` of all attempts to embed it.

    A text is ``embedded`` if a successful reply contains a valid vector; the first such reply
    provides its ``reply_id`` and ``embedding``. Otherwise it is ``refused`` if the service ever
    rejected it, or ``pending`` if it can be retried. ``wasted_replies`` counts HTTP 200 replies
    without a valid vector.
    """
    dimensions_by_model = constant(
        {model.name: model.dimensions for model in models}, "map<string, int>"
    )
    is_success = col("status") == HTTPStatus.OK.value
    vector = when(
        is_success & is_one_object(col("body")), _parse_embedding(col("body"))
    )
    is_valid = vector_validation_error(
        col("vector"), dimensions_by_model[col("model")]
    ).isNull()
    valid_reply_id = when(is_valid, col("reply_id"))
    rejection_count = count_if(
        col("status").isin([status.value for status in REJECTION_STATUSES])
    )
    outcome = when(count(valid_reply_id) > 0, "embedded").when(
        rejection_count > 0, "refused"
    )
    return (
        replies_df.filter(isnotnull("text"))
        .withColumn("vector", vector)
        .groupBy("model", "text")
        .agg(
            outcome.otherwise("pending").alias("outcome"),
            count("*").alias("replies"),
            count_if(is_success & ~is_valid).alias("wasted_replies"),
            F.min(valid_reply_id).alias("reply_id"),
            min_by("vector", valid_reply_id).alias("embedding"),
        )
    )


def _parse_embedding(body: Column) -> Column:
    embedding = try_variant_get(try_parse_json(body), "$.data[0].embedding", "variant")
    return when(
        schema_of_variant(embedding).rlike(_NUMERIC_ARRAY_PATTERN),
        embedding.cast("array<double>"),
    )


def embedding_reply_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each text sent to the hosted model as embedded, refused or pending a retry."""
    outcomes_df = resolve_reply_outcomes(read_table(spark, sf_dir, "embedding_replies"))
    return outcomes_df.withColumn(
        "vector_length", vector_length(col("embedding"))
    ).drop("embedding")
