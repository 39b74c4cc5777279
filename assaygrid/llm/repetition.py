"""Repetition quality filters based on the fraction of a text in duplicate n-grams and lines.

Words are delimited by ASCII whitespace, and lengths are measured in code points. Each text is
processed whole and independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from assaygrid.llm.corpus import pack_rows
from assaygrid.llm.ragged import lengths_to_offsets, row_indices, row_sums
from assaygrid.llm.texts import HASH_BASE, splitmix64, split_words
from assaygrid.llm.workers import map_text, to_struct_array

# N-gram size used to compute ``n_repeat_words``.
_BASE_WINDOW = 5

# Maximum fraction of word characters in duplicate n-grams, keyed by n (Rae et al., 2021).
_MAX_DUP_NGRAM_FRACTIONS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Length and repetition thresholds that a text must satisfy to be kept."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=_MAX_DUP_NGRAM_FRACTIONS.copy
    )
    max_line_share: float = 0.20

    def base_failed(self, counts: Column) -> Column:
        """Return whether a text is too short or has too many words in repeated 5-grams."""
        is_repetitive = (
            100 * counts.n_repeat_words > self.max_repeat_percent * counts.n_words
        )
        return (counts.n_words < self.min_words) | is_repetitive

    def shares(self, counts: Column) -> dict[str, tuple[Column, float]]:
        """Map each metric to its fraction of word characters (0 if no words) and its threshold."""
        metrics = {"dup_line_share": ("line_chars", self.max_line_share)}
        for size, limit in sorted(self.max_ngram_shares.items()):
            metrics[f"dup_{size}gram_share"] = (f"chars_{size}", limit)
        total_chars = greatest(counts.word_chars, lit(1))
        return {
            name: (counts[key] / total_chars, limit)
            for name, (key, limit) in metrics.items()
        }

    def broken_rule(self, counts: Column) -> Column:
        """Return the first failed rule (``base`` or a metric name), or null if all rules pass."""
        violations = (
            when(fraction > limit, name)
            for name, (fraction, limit) in self.shares(counts).items()
        )
        return coalesce(when(self.base_failed(counts), "base"), *violations)


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the ``doc_id``, repetition metrics and filter result for each row of ``docs``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    covers every occurrence of a repeated 5-gram, including the first. The ``*_share`` columns
    measure redundancy, so they exclude the first occurrence. ``broken_rule`` gives the reason a
    text is not ``kept``.

    Null or blank texts have zero counts and fail the base rule. Thresholds are inclusive.
    Duplicate rows and null ids are measured like any other row; other columns are ignored.
    """
    counts = col("counts")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return docs.select("doc_id", _repetition_counts(rules).alias("counts")).select(
        "doc_id",
        *(counts[name].alias(name) for name in count_cols),
        rules.base_failed(counts).alias("base_failed"),
        rules.broken_rule(counts).isNull().alias("kept"),
        rules.broken_rule(counts).alias("broken_rule"),
        *(fraction.alias(name) for name, (fraction, _) in rules.shares(counts).items()),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`measure_repetition`, with all columns."""
    with_counts = pack_rows(docs, counts=_repetition_counts(rules))
    return with_counts.filter(rules.broken_rule(col("counts")).isNull()).select("row.*")


def _repetition_counts(rules: RepetitionRules) -> Column:
    sizes = sorted(rules.max_ngram_shares)
    if sizes and sizes[0] < 1:
        raise ValueError("An n-gram has at least one word")
    names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "line_chars",
        "n_repeat_words",
    ]
    names += [f"chars_{size}" for size in sizes]
    schema = ", ".join(f"{name} bigint" for name in names)
    return map_text("text", partial(_count_chunk, sizes), schema)


def _count_chunk(sizes: list[int], texts: pa.Array) -> pa.StructArray:
    words, offsets = split_words(texts)
    char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    ngrams = dict(_find_duplicate_ngrams(words, offsets, {*sizes, _BASE_WINDOW}))

    def sum_coverage(starts: np.ndarray, size: int, cumsum: np.ndarray) -> np.ndarray:
        # Clip each n-gram at the start of the next one so overlaps are counted only once.
        ends = np.minimum(starts + size, np.append(starts[1:], len(words)))
        return row_sums(cumsum[ends] - cumsum[starts], np.searchsorted(starts, offsets))

    duplicate_lines, line_offsets = _find_duplicate_lines(texts)
    line_words, word_offsets = split_words(duplicate_lines)
    return to_struct_array(
        n_words=np.diff(offsets),
        word_chars=np.diff(char_offsets[offsets]),
        n_symbols=pc.count_substring_regex(texts, "[#*$%&|<>]").cast(pa.int64()),
        n_dup_lines=np.diff(line_offsets),
        line_chars=row_sums(
            pc.utf8_length(line_words).to_numpy(), word_offsets[line_offsets]
        ),
        n_repeat_words=sum_coverage(
            ngrams[_BASE_WINDOW].all, _BASE_WINDOW, np.arange(len(words) + 1)
        ),
        **{
            f"chars_{size}": sum_coverage(ngrams[size].later, size, char_offsets)
            for size in sizes
        },
    )


class _WindowStarts(NamedTuple):
    """Sorted start indices of repeated n-grams. ``later`` excludes first occurrences."""

    all: np.ndarray
    later: np.ndarray


def _find_duplicate_ngrams(
    words: pa.Array, offsets: np.ndarray, sizes: set[int]
) -> Iterator[tuple[int, _WindowStarts]]:
    """Yield each size with the start indices of n-grams that repeat within their text.

    Rolling hashes are extended one word at a time. An n-gram can only repeat if its prefix does,
    so larger sizes have few positions left to check.
    """
    unigram_hashes = splitmix64(_per_text_keys(words, offsets))
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for size in range(1, max(sizes) + 1):
        in_bounds = starts + size <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * HASH_BASE + unigram_hashes[starts + size - 1]
        if size in sizes:
            _, inverse, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            is_repeated = counts[inverse] > 1
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]
            yield size, _WindowStarts(starts, starts[_is_duplicate(hashes)])


def _find_duplicate_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return non-blank lines that repeat an earlier line of their text, with per-text offsets."""
    parts = pc.split_pattern(texts, "\n")
    lines = parts.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(parts).to_numpy())
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_repeated = non_blank & _is_duplicate(_per_text_keys(lines, offsets))
    return lines.filter(is_repeated), lengths_to_offsets(is_repeated)[offsets]


def _per_text_keys(strings: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return integer keys that uniquely identify each (text, string value) pair."""
    return row_indices(offsets) << 32 | strings.dictionary_encode().indices.to_numpy()


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    seen = np.ones(len(keys), bool)
    seen[np.unique(keys, return_index=True)[1]] = False
    return seen
