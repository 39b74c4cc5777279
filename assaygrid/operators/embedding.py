"""Batch inference with a user-supplied encoder, and lookups in the embedding cache."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, max_by
from pyspark.sql.types import StructType

from assaygrid.functions.vectors import vector_validation_error
from assaygrid.operators.arrays import to_vectors

Encoder = Callable[[list[str]], Sequence[Sequence[float]]]


class TransientEncodingError(RuntimeError):
    """Raised when an encoder fails on a batch that may succeed in a later run."""


class TextRejectedError(TransientEncodingError):
    """Raised when an encoder rejects a batch because of its content."""


@dataclass(frozen=True)
class EmbeddingModel:
    """An embedding model. Vectors from different models are never compared."""

    name: str
    dimensions: int


LARGE_MODEL = EmbeddingModel("enc-large", 64)
SMALL_MODEL = EmbeddingModel("enc-small", 8)
MODELS = (LARGE_MODEL, SMALL_MODEL)


def digest_encoder(
    texts: list[str], dimensions: int = SMALL_MODEL.dimensions
) -> list[list[float]]:
    """Stub encoder that derives deterministic, non-semantic vectors from MD5 digests."""

    def hash_component(index: int, text: str) -> float:
        digest = hashlib.md5(f"{index}:{text}".encode(), usedforsecurity=False).digest()
        return (1 + int.from_bytes(digest[:2])) / 65536

    return [
        [hash_component(index, text) for index in range(dimensions)] for text in texts
    ]


def embed(
    texts: DataFrame,
    model: EmbeddingModel,
    encoder: Encoder,
    batch_size: int = 256,
    skip_failures: bool = False,
) -> DataFrame:
    """Add an ``embedding`` for each ``text``. Materialize the result before reusing it.

    The job fails unless the encoder returns one finite, non-zero vector of the model's dimensions
    per text. With ``skip_failures``, texts that yield invalid output or raise
    :class:`TransientEncodingError` get a null embedding and an ``error`` instead. A batch with a
    rejected text or an invalid vector is bisected to isolate the failing texts.
    """
    added_fields = StructType.fromDDL("embedding array<double>, error string")
    encode = partial(_encode_batch, model, encoder, skip_failures)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield from encode(batch.slice(start, batch_size))

    embedded = texts.mapInArrow(
        encode_batches, StructType([*texts.schema, *added_fields])
    )
    return embedded if skip_failures else embedded.drop("error")


def filter_valid_entries(entries: DataFrame, model: EmbeddingModel) -> DataFrame:
    """Return the model's cache entries that have a non-null text and a valid vector."""
    error = vector_validation_error(col("embedding"), lit(model.dimensions))
    return entries.filter(
        (col("model") == model.name) & isnotnull("text") & error.isNull()
    )


def get_latest_vectors(entries: DataFrame, model: EmbeddingModel) -> DataFrame:
    """Return the ``entry_id`` and ``embedding`` of the latest valid entry for each ``text``."""
    latest_cols = (
        max_by(column, "entry_id").alias(column) for column in ("entry_id", "embedding")
    )
    return filter_valid_entries(entries, model).groupBy("text").agg(*latest_cols)


def lookup_vector(
    entries: DataFrame, model: EmbeddingModel, text: str
) -> list[float] | None:
    """Return the latest valid vector for ``text``, or None on a cache miss."""
    row = get_latest_vectors(entries.filter(col("text") == text), model).first()
    return row and row.embedding


def _encode_batch(
    model: EmbeddingModel, encoder: Encoder, skip_failures: bool, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    try:
        vectors = _validate_vectors(
            encoder(batch["text"].to_pylist()), len(batch), model
        )
        errors = pa.nulls(len(batch), pa.string())
    except TransientEncodingError as exc:
        if not skip_failures:
            raise
        if isinstance(exc, TextRejectedError) and len(batch) > 1:
            for half in (batch[: len(batch) // 2], batch[len(batch) // 2 :]):
                yield from _encode_batch(model, encoder, skip_failures, half)
            return
        vectors = pa.nulls(len(batch), pa.list_(pa.float64()))
        errors = pa.repeat(str(exc), len(batch))
    yield batch.append_column("embedding", vectors).append_column("error", errors)


def _validate_vectors(
    vectors: Sequence[Sequence[float]], num_texts: int, model: EmbeddingModel
) -> pa.Array:
    if len(vectors) != num_texts:
        raise TransientEncodingError(
            f"The encoder returned {len(vectors)} vectors for {num_texts} texts"
        )
    try:
        matrix = np.asarray(vectors, dtype=float).reshape(num_texts, model.dimensions)
    except (TypeError, ValueError) as exc:
        message = (
            f"The encoder returned a vector that is not {model.dimensions} numbers"
        )
        raise TextRejectedError(message) from exc
    if not np.isfinite(matrix).all() or not matrix.any(axis=1).all():
        raise TextRejectedError(
            "The encoder returned a vector that is zero or not finite"
        )
    return to_vectors(matrix)
