"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each character of a suspicious span has several
candidate decodings, each with a channel cost; together they form a lattice. The Viterbi algorithm
finds the path with the lowest combined cost under the channel and a character n-gram model
trained on the corpus. Costs are negative natural log probabilities.
"""

from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from assaygrid.llm.texts import lowercase_letters, padded_code_points, find_true_runs
from assaygrid.llm.workers import WorkerSingleton, count_codes, map_text, sanitize_text

# Maps each leetspeak character to the letters it commonly replaces.
_LEET = {
    "!": "il",
    "$": "s",
    "+": "t",
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
}
_SEPARATORS = "*-._"
_STAR_MASKED_LETTERS = "aeiou"

_SUBSTITUTED, _INSERTED, _REPEATED = 1.0, 0.5, 1.0
# Costs of decoding a leetspeak character or separator literally. The n-gram model cannot
# distinguish between non-letters.
_PLAIN_SIGN, _PLAIN_SEPARATOR = 5.0, 1.0

# The model predicts a symbol from the previous three in the same word. Symbol 0 is any
# non-letter, 1 to 26 are a to z, and all other letters share the remaining five.
_SYMBOL_BITS, _ORDER = 5, 4
_NUM_SYMBOLS = 2**_SYMBOL_BITS
_NUM_STATES = _NUM_SYMBOLS ** (_ORDER - 1)
_CACHED_SPANS, _LONGEST_CACHED = 2**16, 64


class Deobfuscator:
    """Restores obfuscated text using a character n-gram model trained on the full corpus."""

    def __init__(self, docs_df: DataFrame):
        texts = docs_df.select(sanitize_text("text").alias("text"))
        ngram_counts = count_codes(texts, "text", _NUM_SYMBOLS**_ORDER, _encode_ngrams)
        self._decoder = WorkerSingleton(
            docs_df.sparkSession, _Decoder, _costs(ngram_counts)
        )

    def restore(self, text: Column | str) -> Column:
        """Replace obfuscated words with their lowercase decoding, leaving other text unchanged.

        Null is treated as an empty string. Spans with no letters, such as numbers, never change.
        """
        return map_text(text, self.restore_chunk, "string")

    def restore_chunk(self, texts: pa.Array) -> pa.Array:
        """Apply :meth:`restore` to an Arrow array, for use inside another kernel."""
        return self._decoder.get().restore(texts)


def _symbols(letters: np.ndarray) -> np.ndarray:
    """Map lowercase letter code points to model symbols, with 0 mapping to 0."""
    code_points = np.arange(letters.max(initial=0) + 1)
    lookup_table = np.where(
        code_points <= ord("z"),
        np.maximum(code_points - ord("a") + 1, 0),
        27 + code_points % 5,
    )
    return lookup_table.astype(np.int32).take(letters)


def _encode_ngrams(texts: pa.Array) -> np.ndarray:
    """Encode the n-gram ending at each letter and each end-of-word marker as an integer."""
    symbols = _symbols(lowercase_letters(padded_code_points(texts)[0]))
    ngrams = symbols.copy()
    for _ in range(_ORDER - 1):
        ngrams[1:] = (ngrams[:-1] * (symbols[:-1] > 0)) << _SYMBOL_BITS | symbols[1:]
    return ngrams[ngrams > 0]


def _costs(ngram_counts: np.ndarray) -> np.ndarray:
    """Compute the cost of each n-gram's last symbol given its context, with Witten-Bell smoothing."""
    probs = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
    for order in range(_ORDER):
        counts = ngram_counts.reshape(-1, _NUM_SYMBOLS**order, _NUM_SYMBOLS).sum(axis=0)
        num_distinct = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
        backoff_probs = np.tile(probs, (len(counts) // len(probs), 1))
        probs = (counts + num_distinct * backoff_probs) / (
            counts.sum(axis=1, keepdims=True) + num_distinct
        )
    return -np.log(probs).astype(np.float32).ravel()


def _find_suspicious_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of spans that may be obfuscated.

    These are words containing a leetspeak character, a separator or a tripled letter, and runs
    of three or more space-separated single characters.
    """

    def shift(values: np.ndarray, steps: int = 1) -> np.ndarray:
        return np.roll(values, steps)

    def is_one_of(chars: str) -> np.ndarray:
        return np.isin(np.arange(128), list(chars.encode())).take(
            code_points, mode="clip"
        )

    letters = lowercase_letters(code_points)
    is_letter = letters > 0
    # Treat an exclamation mark as punctuation unless a letter follows it.
    is_leet = is_one_of("".join(_LEET)) & (
        (code_points != ord("!")) | shift(is_letter, -1)
    )
    is_word_char = is_letter | is_leet
    is_isolated = is_word_char & ~shift(is_word_char) & ~shift(is_word_char, -1)
    is_gap = (code_points == ord(" ")) & shift(is_isolated) & shift(is_isolated, -1)
    is_separator = is_gap & (shift(is_gap, 2) | shift(is_gap, -2))
    is_separator |= (
        is_one_of(_SEPARATORS) & shift(is_word_char) & shift(is_word_char, -1)
    )
    is_repeat = is_letter & (letters == shift(letters))
    starts, ends = find_true_runs(is_word_char | is_separator)
    suspicious_positions = np.flatnonzero(
        is_leet | is_separator | is_repeat & shift(is_repeat)
    )
    span_indices = np.unique(np.searchsorted(starts, suspicious_positions, "right") - 1)
    return starts[span_indices], ends[span_indices]


def _candidate_decodings(char: str, run_length: int) -> list[tuple[str, float]]:
    """Return (decoding, channel cost) pairs for a run of one character, literal decoding first."""
    if char.isalpha():
        collapsed = [
            (char * count, _REPEATED) for count in (1, 2) if count < run_length
        ]
        return [(char * run_length, 0.0), *collapsed]
    if char in _LEET:
        substitutions = [
            (letter * count, _SUBSTITUTED + _REPEATED * (count < run_length))
            for letter in _LEET[char]
            for count in range(1, min(run_length, 2) + 1)
        ]
        return [(char * run_length, _PLAIN_SIGN), *substitutions]
    vowels = [(vowel, _SUBSTITUTED) for vowel in _STAR_MASKED_LETTERS if char == "*"]
    return [(char, _PLAIN_SEPARATOR * (char != " ")), ("", _INSERTED), *vowels]


class _Decoder:
    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._decode_cached = lru_cache(_CACHED_SPANS)(self._decode)
        self._edges = lru_cache(_CACHED_SPANS)(self._edges_of_run)

    def restore(self, texts: pa.Array) -> pa.Array:
        code_points, offsets = padded_code_points(texts)
        starts, ends = _find_suspicious_spans(code_points)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        text_starts = offsets[row_indices] + 1
        spans = zip(
            row_indices.tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
        )
        restored = texts.to_pylist()
        for row_index, row_spans in groupby(spans, lambda span: span[0]):
            text, parts, prev_end = restored[row_index], [], 0
            for _, start, end in row_spans:
                decode = (
                    self._decode_cached
                    if end - start <= _LONGEST_CACHED
                    else self._decode
                )
                parts += text[prev_end:start], decode(text[start:end])
                prev_end = end
            restored[row_index] = "".join([*parts, text[prev_end:]])
        return pa.array(restored, pa.string())

    def _decode(self, span: str) -> str:
        """Return the lowest-cost decoding, tracking the best path per state (n-gram context)."""
        lowered = span.lower()
        if len(lowered) != len(span) or not any(map(str.isalpha, span)):
            return span
        costs, paths = self._costs, {0: (0.0, None)}
        for char, run in groupby(lowered):
            next_paths = {}
            for decoding, symbols, channel_cost in self._edges(char, len(list(run))):
                for state, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    for symbol in symbols:
                        ngram = state << _SYMBOL_BITS | symbol
                        cost += costs[ngram] if ngram else 0.0
                        state = ngram % _NUM_STATES if symbol else 0
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (backpointer, decoding)
            paths = next_paths
        # Include the end-of-word cost for the final word.
        end_costs = {
            state: costs[state << _SYMBOL_BITS] if state else 0.0 for state in paths
        }
        _, backpointer = paths[
            min(paths, key=lambda state: paths[state][0] + end_costs[state])
        ]
        reversed_parts = []
        while backpointer:
            backpointer, decoding = backpointer
            reversed_parts.append(decoding)
        best_decoding = "".join(reversed(reversed_parts))
        return span if best_decoding == lowered else best_decoding

    @staticmethod
    def _edges_of_run(char: str, run_length: int) -> list[tuple[str, list[int], float]]:
        edges = []
        for decoding, cost in _candidate_decodings(char, run_length):
            letters = np.array(
                [ord(letter) * letter.isalpha() for letter in decoding], np.int64
            )
            edges.append((decoding, _symbols(letters).tolist(), cost))
        return edges
