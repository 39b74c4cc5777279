"""Arithmetic on embeddings held as ``array<double>``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    exists,
    greatest,
    isnull,
    lit,
    raise_error,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from assaygrid.functions.numbers import clamp, is_finite

# Magnitudes between this and its reciprocal can be squared and summed without overflow or underflow.
_MAX_SAFE_MAGNITUDE = 1e100


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def vector_length(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm."""
    return _scale_factor(vector) * _l2_norm(_rescale(vector))


def unit_vector(vector: Column) -> Column:
    """Normalize the vector to unit length, leaving a zero vector unchanged."""
    return _safe_divide(_rescale(vector), _l2_norm(_rescale(vector)))


def cosine_similarity(left: Column, right: Column) -> Column:
    """Compute cosine similarity. Returns null for a zero vector; fails on a dimension mismatch."""
    scaled_left = _rescale(left)
    scaled_right = _rescale(right)
    return when(
        array_size(left) != array_size(right),
        raise_error("Vectors of different dimensions cannot be compared"),
    ).otherwise(
        try_divide(
            dot(scaled_left, scaled_right),
            _l2_norm(scaled_left) * _l2_norm(scaled_right),
        )
    )


def cosine_distance(left: Column, right: Column) -> Column:
    """Compute one minus cosine similarity, clamped to [0, 2] to absorb floating-point error."""
    return clamp(1 - cosine_similarity(left, right), 0.0, 2.0)


def centrality(distance: Column) -> Column:
    """Convert a distance from 0 to 1 into a score from 100 to 0."""
    return (1 - distance) * 100


def vector_validation_error(vector: Column, dimensions: Column) -> Column:
    """Return an error code, or null if the vector is valid. Null ``dimensions`` allows any size."""
    size = array_size(vector)
    min_value = array_min(vector)
    max_value = array_max(vector)
    return (
        when(vector.isNull() | (size == 0), "no_vector")
        .when(size != dimensions, "wrong_dimensions")
        .when(
            exists(vector, isnull) | ~is_finite(min_value) | ~is_finite(max_value),
            "not_finite",
        )
        .when((min_value == 0) & (max_value == 0), "zero_vector")
    )


def vector_to_columns(vector: Column, dimensions: int) -> list[Column]:
    """Split the vector into scalar columns ``e0``, ``e1`` and so on."""
    return [vector[i].alias(f"e{i}") for i in range(dimensions)]


def _scale_factor(vector: Column) -> Column:
    """Return the largest component magnitude if it is outside the safe range, otherwise 1."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    return when(
        max_abs.between(1 / _MAX_SAFE_MAGNITUDE, _MAX_SAFE_MAGNITUDE), 1.0
    ).otherwise(max_abs)


def _rescale(vector: Column) -> Column:
    """Rescale the vector, preserving direction, so that squaring does not overflow or underflow."""
    return when(_scale_factor(vector) == 1, vector).otherwise(
        _safe_divide(vector, _scale_factor(vector))
    )


def _safe_divide(vector: Column, divisor: Column) -> Column:
    divisors = array_repeat(divisor, array_size(vector))
    return zip_with(vector, divisors, lambda x, d: coalesce(try_divide(x, d), x))


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
