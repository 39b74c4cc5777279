"""Word shingling, circulant MinHash signatures, and exact Jaccard comparison of shingle sets."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from assaygrid.llm import ragged
from assaygrid.llm.texts import HASH_BASE, splitmix64, split_words, word_hashes
from assaygrid.llm.workers import to_struct_array

# Domain size of the two MinHash permutations. Shingles are hashed into this range.
_UNIVERSE_SIZE = 2**20
_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``size``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``size`` words has one shingle, and a text
    with no words has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    unigram_hashes = np.append(word_hashes(words), np.zeros(size, np.uint64))
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for pos in range(size):
        hashes = hashes * HASH_BASE + unigram_hashes[pos : pos + len(words)] * (
            pos < remaining
        )
    hashes = splitmix64(hashes).view(np.int64)
    sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles = np.sort(hashes[start : max(end - size + 1, min(start + 1, end))])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which derives a full signature from two permutations.

    The first permutation removes any structure in the input. Signature value k is the minimum,
    over the set's elements, of the second permutation circularly shifted by k positions.
    """

    def __init__(self, bands: int, rows: int, seed: int):
        rng = np.random.default_rng(seed)
        self.first = rng.permutation(_UNIVERSE_SIZE).astype(np.int32)
        self.second = rng.permutation(_UNIVERSE_SIZE).astype(np.int32)
        self._band_factors = rng.integers(2**64, size=(bands, rows), dtype=np.uint64)
        # Row i holds element i's value under every shift, so a lookup is one contiguous read.
        wrapped = np.concatenate([self.second, self.second[: bands * rows]])
        self._shifts = sliding_window_view(wrapped, bands * rows)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one shingle set."""
        elements = self.first[shingles & (_UNIVERSE_SIZE - 1)]
        min_hashes = np.full(self._shifts.shape[1], _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(elements), _SHINGLE_BATCH_SIZE):
            values = self._shifts[elements[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def sketch(self, sets: list[np.ndarray]) -> pa.StructArray:
        """Return each set's ``n_shingles``, content ``digest``, and one LSH bucket per band."""
        signatures = np.stack([self.signature(shingles) for shingles in sets])
        bands = splitmix64(signatures).reshape(len(sets), *self._band_factors.shape)
        buckets = (bands * self._band_factors).sum(axis=2).view(np.int64)
        return to_struct_array(
            n_shingles=[len(shingles) for shingles in sets],
            digest=[hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            buckets=ragged.to_lists(
                buckets.ravel(), np.arange(len(sets) + 1) * buckets.shape[1]
            ),
        )


def link_similar_sets(percent: int, tile: pa.Table) -> pa.Table:
    """Return edges between the labels of rows with a Jaccard similarity of at least ``percent``.

    Query rows (``seeks``) are compared with target rows (``offers``). Rows with the same ``label``
    are already connected and are not compared. Only a spanning forest is returned: at most one
    (``label``, ``other``) edge per label, where ``other`` is a target row's label.
    """
    eligible, sets = _filter_by_overlap(*ragged.from_lists(tile["shingles"]), percent)
    sizes, labels, is_query, is_target = (
        tile[name].to_numpy()[eligible]
        for name in ("n_shingles", "label", "seeks", "offers")
    )
    roots = labels.copy()
    for query in np.flatnonzero(is_query):
        targets = np.flatnonzero(is_target & (roots != roots[query]))
        if len(targets):
            overlap = sets.intersections(query, targets)
            matches = targets[
                100 * overlap >= percent * (sizes[query] + sizes[targets] - overlap)
            ]
            if len(matches):
                roots[np.isin(roots, roots[matches]) | (roots == roots[query])] = roots[
                    matches[0]
                ]
    _, first_indices = np.unique(labels, return_index=True)
    relabeled = first_indices[labels[first_indices] != roots[first_indices]]
    return pa.table({"label": labels[relabeled], "other": roots[relabeled]})


class _IntSets:
    """A collection of non-empty sets of small integers."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        self._elements = elements.astype(np.intp)
        self._offsets = offsets
        self._marked = np.zeros(elements.max(initial=0) + 1, bool)

    def intersections(self, query: int, targets: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``query`` with each of ``targets`` (ascending)."""
        query_elements = self._elements[self._offsets[query] : self._offsets[query + 1]]
        bounds = self._offsets[targets[0] : targets[-1] + 2]
        self._marked[query_elements] = True
        hits = self._marked.take(self._elements[bounds[0] : bounds[-1]])
        self._marked[query_elements] = False
        return np.add.reduceat(hits, bounds[:-1] - bounds[0], dtype=np.int64)[
            targets - targets[0]
        ]


def _filter_by_overlap(
    shingles: np.ndarray, offsets: np.ndarray, percent: int
) -> tuple[np.ndarray, _IntSets]:
    """Return a mask of the sets that overlap enough to match, and their shared shingles."""
    sizes = np.diff(offsets)
    elements = pa.array(shingles).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(elements)[elements] > 1
    shared_sizes = ragged.row_sums(is_shared, offsets)
    eligible = 100 * shared_sizes >= percent * sizes
    keep_mask = is_shared & np.repeat(eligible, sizes)
    return eligible, _IntSets(
        elements[keep_mask], ragged.lengths_to_offsets(shared_sizes[eligible])
    )
