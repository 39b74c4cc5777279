"""Labels written at the end of an item name, as in ``Rice (boiled)``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    substring,
    when,
)

_SUFFIX_PATTERN = r"\(([^()]*+)\) *+\z"
# Up to this many suffixes are checked sequentially. Larger sets use one lookup per length.
_MAX_CHAINED_SUFFIX_CHECKS = 64


def extract_label(
    name: Column, vocabulary: Sequence[str], qualified: bool = False
) -> Column:
    """Return the first vocabulary entry that ends the name, in parentheses after a space.

    Matching is case-sensitive. With ``qualified``, other words may precede the entry inside the
    parentheses, as in ``Beef (lean, boiled)``. Returns null if the name has no label.
    """
    templates = (" ({})", " {})") if qualified else (" ({})",)
    label_by_suffix = {}
    for label in vocabulary:
        for suffix in (template.format(label) for template in templates):
            # Skip a suffix that ends with an earlier one, which would always take precedence.
            if not any(
                suffix[start:] in label_by_suffix for start in range(len(suffix))
            ):
                label_by_suffix[suffix] = label
    if len(label_by_suffix) <= _MAX_CHAINED_SUFFIX_CHECKS:
        match_exprs = [
            when(name.endswith(suffix), label)
            for suffix, label in label_by_suffix.items()
        ]
    else:
        match_exprs = _match_suffixes_by_length(name, label_by_suffix)
    return coalesce(*match_exprs, lit(None).cast("string"))


def _match_suffixes_by_length(
    name: Column, label_by_suffix: dict[str, str]
) -> list[Column]:
    """Build one set lookup per length. If two suffixes match, the longer is the earlier entry."""
    suffixes_by_length = {}
    for suffix, label in label_by_suffix.items():
        suffixes_by_length.setdefault((len(suffix), len(label)), []).append(suffix)
    return [
        when(
            substring(name, -suffix_len, suffix_len).isin(suffixes),
            substring(name, -label_len - 1, label_len),
        )
        for (suffix_len, label_len), suffixes in sorted(
            suffixes_by_length.items(), reverse=True
        )
    ]


def label_suffix(label: Column) -> Column:
    """Format a label as a name suffix: a space followed by the label in parentheses."""
    return concat(lit(" ("), label, lit(")"))


def base_name(name: Column, label: Column) -> Column:
    """Return the name without its label suffix."""
    return left(name, length(name) - length(label_suffix(label)))


def parenthesised_ending(name: Column) -> Column:
    """Extract the text in trailing parentheses, ignoring spaces after them; null if absent."""
    return when(name.rlike(_SUFFIX_PATTERN), regexp_extract(name, _SUFFIX_PATTERN, 1))
