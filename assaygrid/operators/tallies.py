"""Incremental sums that support exact retraction.

In floating point, adding 1e18 and later subtracting it loses the smaller values added before. A
*tally* instead stores one decimal sum per magnitude bucket. A given value always converts to the
same decimal, so retracting it restores the previous sum exactly, with no accumulated drift.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    least,
    lit,
    log10,
    nanvl,
    posexplode,
    signum,
    when,
)

# Each magnitude bucket spans _STEP powers of ten, starting at _LEAST, the lowest bucket exponent
# at which a double still has full precision.
_STEP, _LEAST = 4, -304
_MAX_EXPONENT = 312
_DECIMAL_TYPE = "decimal(38, 18)"


def tally(
    df: DataFrame, group_by: str, columns: Sequence[str], sign: int = 1
) -> DataFrame:
    """Return tally entries that add the values in ``columns``, or retract them if ``sign`` is -1."""
    amount = col("amount")
    exponent = least(greatest(log10(F.abs(amount)), lit(_LEAST)), lit(_MAX_EXPONENT))
    magnitude = floor(exponent / _STEP) * _STEP
    # Encode infinity as one signed unit in a bucket beyond the range of a double.
    units = nanvl(amount / F.pow(10, magnitude), signum(amount))
    exploded = posexplode(array(*columns).cast("array<double>")).alias(
        "figure", "amount"
    )
    return df.select(group_by, exploded).select(
        group_by,
        "figure",
        magnitude.alias("magnitude"),
        (sign * units).cast(_DECIMAL_TYPE).alias("units"),
    )


def compact_tallies(entries: DataFrame) -> DataFrame:
    """Merge tally entries into one row per group, column and magnitude, dropping zero sums."""
    key_columns = entries.drop("units").columns
    return (
        entries.groupBy(*key_columns)
        .agg(F.sum("units").alias("units"))
        .filter("units != 0")
    )


def sum_tallies(entries: DataFrame, group_by: str, columns: Sequence[str]) -> DataFrame:
    """Return the sum of each tallied column, with one row per group present in ``entries``."""
    amount = col("units").cast("double") * F.pow(10, "magnitude")

    def sum_column(index: int) -> Column:
        return F.sum(when(col("figure") == index, amount).otherwise(0.0))

    return entries.groupBy(group_by).agg(
        *(sum_column(i).alias(name) for i, name in enumerate(columns))
    )
