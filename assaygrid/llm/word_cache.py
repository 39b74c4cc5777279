"""Cache token ids per word, since a few frequent words make up most of any corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaygrid.llm.ragged import Ragged, from_lists


class WordCache:
    """An LFU cache of token ids by word. Evicts the least-used half when over ``max_bytes``."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, words: pa.Array, offsets: np.ndarray) -> Ragged:
        """Return the token ids of each text, given the flattened words and per-text offsets."""
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        # Looking up cached words in the batch needs a far smaller hash table than the reverse.
        batch_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        all_ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        use_counts = np.append(self._uses, np.zeros(len(new_words), np.int32))
        use_counts[cache_indices] += 1
        self._remember(pa.concat_arrays([self._words, new_words]), all_ids, use_counts)
        ids, word_offsets = from_lists(
            all_ids.take(cache_indices).take(dict_encoded.indices)
        )
        return ids, word_offsets[offsets]

    def _remember(self, words: pa.Array, ids: pa.Array, use_counts: np.ndarray) -> None:
        while len(words) and words.nbytes + ids.nbytes > self._max_bytes:
            most_used = np.argsort(-use_counts, kind="stable")[: len(words) // 2]
            words = words.take(most_used)
            ids = ids.take(most_used)
            use_counts = use_counts[most_used]
        self._words, self._ids, self._uses = words, ids, use_counts
