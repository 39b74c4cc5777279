"""Row-wise transformations of wide measurement tables. None of them causes a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from assaygrid.functions.numbers import (
    count_finite,
    finite_or_null,
    parse_amount_strictly,
    row_sum,
)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that a new name may be another column's old name."""
    return df.toDF(*(mapping.get(column, column) for column in df.columns))


def move_columns_to_end(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` to the end, in the given order."""
    return df.select(
        *(column for column in df.columns if column not in columns), *columns
    )


def cast_strictly(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as amounts. A malformed value raises an error that names its column."""
    return df.withColumns({c: parse_amount_strictly(col(c), lit(c)) for c in columns})


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns({column: finite_or_null(col(column)) for column in columns})


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows in which all of ``columns`` are finite."""
    return df.filter(count_finite(columns) == len(columns))


def with_group_sums(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add one column per group with the sum of its columns, treating missing values as 0."""
    return df.withColumns({name: row_sum(group) for name, group in groups.items()})
