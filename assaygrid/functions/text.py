"""Text normalization and matching. Searches are literal and do not support wildcards."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    exists,
    forall,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)

# Unicode whitespace and the four information separators.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# The lookbehind avoids repeatedly rescanning long runs of interior whitespace.
_TRIM_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)
_SEARCH_TERM_PATTERN = r'"[^"]+"|[^ ]+'


def strip_text(text: Column) -> Column:
    """Trim leading and trailing whitespace, treating null as an empty string."""
    return regexp_replace(coalesce(text, lit("")), _TRIM_PATTERN, "")


def strip_cells(cells: Column) -> Column:
    """Trim every cell of a row, treating a null array as empty."""
    return transform(coalesce(cells, array()), strip_text)


def fold_case(text: Column) -> Column:
    """Lowercase text for case-insensitive search, treating null as an empty string."""
    return lower(coalesce(text, lit("")))


def contains_text(text: Column, search: Column) -> Column:
    """Check for a case-insensitive substring match. An empty search string always matches."""
    return fold_case(text).contains(fold_case(search))


def search_terms(search: Column) -> Column:
    """Tokenize a search string into distinct lowercase words and double-quoted phrases."""
    tokens = regexp_extract_all(coalesce(search, lit("")), lit(_SEARCH_TERM_PATTERN), 0)
    terms = transform(tokens, lambda token: lower(replace(token, lit('"'))))
    return array_distinct(array_remove(terms, ""))


def contains_all_terms(texts: Column, terms: Column) -> Column:
    """Check that every term is a substring of at least one text. Both are array columns."""
    return forall(terms, lambda term: exists(texts, lambda text: text.contains(term)))


def char_ngrams(text: Column, n: int) -> Column:
    """Extract all overlapping character n-grams of length ``n`` in a single pass."""
    return regexp_extract_all(text, lit(rf"(?s)(?=(.{{{n}}}))."), 1)
