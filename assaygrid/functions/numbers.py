"""Parse, sum, scale and validate numeric columns. Missing values are always null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    format_string,
    greatest,
    least,
    lit,
    raise_error,
    stddev_samp,
    when,
)

# Stricter than Spark's cast, which also accepts "1d", "1f", "0x1p3" and padded strings.
_DECIMAL_PATTERN = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NON_FINITE_PATTERN = r"(?i:nan|inf|infinity)"
_IS_FINITE_SQL = "abs(`{}`) < double('infinity')"


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity); null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def is_number(text: Column) -> Column:
    """Check whether the text is an optionally signed ASCII decimal, NaN or infinity."""
    return text.rlike(rf"\A[+-]?(?:{_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN})\z")


def parse_amount(text: Column) -> Column:
    """Parse text as a double, returning null if it is malformed or non-finite."""
    return when(is_number(text), finite_or_null(text.try_cast("double")))


def parse_amount_strictly(text: Column, column_name: Column) -> Column:
    """Like :func:`parse_amount`, but raise an error naming the column on malformed text."""
    message = format_string(
        "Column %s holds '%s', which is not a number", column_name, text
    )
    return when(is_number(text), parse_amount(text)).otherwise(raise_error(message))


def row_sum(columns: Iterable[str]) -> Column:
    """Sum columns from left to right, treating null and non-finite values as 0.

    The order is fixed because it affects floating-point rounding, and therefore which rows tie.
    Spark treats reordered sums as equivalent, so this subtracts negated terms instead of adding.
    """
    terms = (
        f"if({_IS_FINITE_SQL.format(column)}, -`{column}`, 0D)" for column in columns
    )
    return expr(" - ".join(["0D", *terms]))


def count_finite(columns: Iterable[str]) -> Column:
    """Count the finite values across the given columns in each row."""
    terms = (f"if({_IS_FINITE_SQL.format(column)}, 1, 0)" for column in columns)
    return expr(" + ".join(["0", *terms]))


def clamp(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    """Scale ``[low, high]`` to ``[0, 1]``. A zero-width range maps to 0."""
    if low == high:
        return when(value.isNotNull(), 0.0)
    # Halving is exact and prevents overflow on very wide ranges.
    return clamp((value / 2 - low / 2) / (high / 2 - low / 2), 0.0, 1.0)


def require_between(value: Column, low: float, high: float, description: str) -> Column:
    """Return the value, failing the job if it is null, NaN or outside ``[low, high]``.

    The check is part of the expression, so the optimizer cannot prune it while the value is used.
    """
    message = f"{description} lies outside [{low:g}, {high:g}]"
    return when(value.between(low, high), value).otherwise(raise_error(message))


def sample_stddev(value: Column) -> Column:
    """Aggregate to the sample standard deviation; null with fewer than two distinct values."""
    return when(F.min(value) < F.max(value), stddev_samp(value))
