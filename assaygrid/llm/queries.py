"""Queries that run each corpus operator, with production settings, on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from assaygrid.llm.corpus import held_out, read_corpus, resolve_tokenizer_path
from assaygrid.llm.language import train_language_model
from assaygrid.llm.mixing import build_mixture_schedule
from assaygrid.llm.pieces import SentencePieceModel
from assaygrid.llm.repetition import measure_repetition
from assaygrid.llm.secret_scan import scan_secrets
from assaygrid.llm.text_dedup import TextSimilarityConfig, group_similar_texts
from assaygrid.llm.token_files import read_token_files, write_token_files
from assaygrid.llm.token_ids import TokenEncoder
from assaygrid.llm.toxicity import train_toxicity_model
from assaygrid.llm.vector_dedup import group_similar_vectors
from assaygrid.workspace import new_output_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's candidate credentials, and the subset that appear to be live.

    Spans of a base kind cover the whole match, so an assignment's span starts at its keyword.
    """

    def adjust_start(span: Column) -> Column:
        return span.withField(
            "start", when(span.base, span.match_start).otherwise(span.start)
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    scanned = scan_secrets(read_corpus(spark, sf_dir))
    return scanned.withColumn(
        "spans", sort_array(transform("spans", adjust_start))
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        format_spans(F.filter("spans", lambda span: span.live)).alias("live_spans"),
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files, then read back each document's offset and checksum."""
    output_dir = new_output_path(spark, "tokens")
    encoder = TokenEncoder(spark, resolve_tokenizer_path(WORD_TOKENIZER_FILE), end_id=1)
    write_token_files(read_corpus(spark, sf_dir), output_dir, encoder)
    stored = read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return measure_repetition(read_corpus(spark, sf_dir))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_corpus(spark, sf_dir)
    predictions = train_language_model(docs.filter(~held_out())).predict(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "family"
    )


def mixture_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sampling schedule for a training mixture of the sources."""
    return build_mixture_schedule(read_corpus(spark, sf_dir))


def similar_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group and its number of direct neighbours."""
    return group_similar_vectors(read_corpus(spark, sf_dir, "embeddings"))


def similar_text_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on four-word shingles."""
    return group_similar_texts(
        read_corpus(spark, sf_dir), TextSimilarityConfig(shingle_words=4)
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    model = SentencePieceModel(spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    round_tripped = read_corpus(spark, sf_dir).select(
        "doc_id", model.round_trip("text").alias("trip")
    )
    ids = col("trip.ids")
    return round_tripped.select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout set's labels."""
    docs = read_corpus(spark, sf_dir)
    labels = read_corpus(spark, sf_dir, "labels")
    scored = train_toxicity_model(docs, labels.filter(~held_out())).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
