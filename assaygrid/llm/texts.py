"""Vectorized word splitting, code point and hashing utilities for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaygrid.llm.ragged import Ragged, from_binary, lengths_to_offsets

# Odd multiplier for rolling hashes, which are computed modulo 2**64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(parts).to_numpy())
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return words, offsets
    return words.filter(non_empty), lengths_to_offsets(non_empty)[offsets]


def padded_code_points(texts: pa.Array) -> Ragged:
    """Return each text's code points, space-padded on both sides so words never span texts."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, texts, space, empty)
    joined = str(from_binary(padded)[0].data, "utf-8")
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(padded).to_numpy())


def lowercase_letters(code_points: np.ndarray) -> np.ndarray:
    """Map letters to their lowercase code points and all other characters to 0."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts):
        if chr(code_point).isalpha():
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup.take(code_points)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of True. The first and last values must be False."""
    boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mixer for 64-bit integers."""
    mixed = values.astype(np.uint64) + HASH_BASE
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def prefix_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return prefix sums where ``sums[i] - sums[row_start]`` hashes ``values[row_start:i]``."""
    positions = np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(splitmix64(positions << 32 | values), out=sums[1:])
    return sums


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    encoded = words.dictionary_encode()
    data, offsets = from_binary(encoded.dictionary)
    return np.diff(prefix_hashes(data, offsets)[offsets])[encoded.indices.to_numpy()]
