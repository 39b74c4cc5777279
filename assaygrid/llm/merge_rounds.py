"""Vectorised BPE merging for a batch of words stored in one flat symbol array."""

import heapq

import numpy as np
import pandas as pd

from assaygrid.llm.ragged import Ragged, lengths_to_offsets

_NO_MERGE = 2**30
_REMOVED = np.iinfo(np.int32).min

# Each round applies one merge per word, so the cost is quadratic in word length. Longer words,
# such as a run of one character, fall back to a priority queue that gives the same result.
_MAX_VECTORIZED_LENGTH = 256


class MergeTable:
    """Lookup table from a pair of adjacent symbols to their merged symbol and merge rank."""

    def __init__(self, merges: np.ndarray):
        """``merges`` has one row (left, right, merged, rank) per pair. Lower ranks merge first."""
        left, right, merged, ranks = merges.astype(np.int64).T
        self._pairs = pd.Index(left << 32 | right)
        # Unknown pairs get index -1, which selects the sentinel appended here.
        self._merged = np.append(merged, _REMOVED)
        self._ranks = np.append(ranks, _NO_MERGE)
        self._by_pair = {
            (a, b): (rank, symbol) for a, b, symbol, rank in merges.tolist()
        }

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> Ragged:
        """Apply merges within each word until none is possible. Negative symbols never merge."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        self._merge_in_rounds(
            symbols, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            symbols[start:end] = self._merge_by_queue(symbols[start:end].tolist())
        keep_mask = symbols != _REMOVED
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _merge_in_rounds(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge each word's leftmost lowest-rank pair per round, in place, dropping finished words.

        ``positions`` holds the indices of the active symbols, and ``pairs`` holds the merge table
        index for each symbol and its right neighbour.
        """
        pairs = self._find(symbols[positions], symbols[np.roll(positions, -1)])
        while len(positions):
            offsets = lengths_to_offsets(lengths)
            pairs[offsets[1:] - 1] = -1
            sort_keys = self._ranks[pairs] << 32 | np.arange(len(positions))
            min_keys = np.minimum.reduceat(sort_keys, offsets[:-1])
            has_merge = min_keys >> 32 != _NO_MERGE
            left = min_keys[has_merge] & 0xFFFFFFFF
            symbols[positions[left]], symbols[positions[left + 1]] = (
                self._merged[pairs[left]],
                _REMOVED,
            )
            # Pairs that cross a word boundary are cleared at the start of the next round.
            pairs[left - 1] = self._find(
                symbols[positions[left - 1]], symbols[positions[left]]
            )
            pairs[left] = self._find(
                symbols[positions[left]],
                symbols[positions[(left + 2) % len(positions)]],
            )
            active = np.repeat(has_merge, lengths)
            active[left + 1] = False
            positions = positions[active]
            pairs = pairs[active]
            lengths = lengths[has_merge] - 1

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _merge_by_queue(self, word: list[int]) -> list[int]:
        word = [*word, _REMOVED]
        prev_pos = list(range(-1, len(word) - 1))
        next_pos = list(range(1, len(word) + 1))
        queue = []

        def enqueue_pair(left: int) -> None:
            if left >= 0 and (
                merge := self._by_pair.get((word[left], word[next_pos[left]]))
            ):
                heapq.heappush(queue, (merge[0], left, merge[1]))

        for position in range(len(word) - 1):
            enqueue_pair(position)
        while queue:
            rank, left, merged = heapq.heappop(queue)
            right = next_pos[left]
            if self._by_pair.get((word[left], word[right])) == (rank, merged):
                word[left], word[right] = merged, _REMOVED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                enqueue_pair(prev_pos[left])
                enqueue_pair(left)
        return word[:-1]
