"""Tokenize text with a Hugging Face tokenizer file and pack the ids as little-endian integers."""

import os
from collections.abc import Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from assaygrid.llm import ragged
from assaygrid.llm.plain_words import PlainWordEncoder, encode_text, is_plain_word
from assaygrid.llm.texts import split_words
from assaygrid.llm.word_cache import WordCache
from assaygrid.llm.workers import WorkerSingleton, map_text

_CACHE_BYTES = 24 * 2**20
_CHUNK_BYTES = 5 * 2**20
_WORDS_PER_CALL = 256
# Delimiter between words in a batched tokenizer call, chosen because it rarely occurs in text.
_MARKER = "\x01"

# Used to detect whether a tokenizer splits on whitespace and discards it.
_PROBE_TEXT = " It's  a probe,\tof\r\nthe 12 spaces\x0b.\x0c! "


class TokenEncoder:
    """A tokenizer that is loaded from a file on the driver and broadcast to the workers."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self.id_count = (
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        )
        self.id_type = "<u2" if self.id_count <= 2**16 else "<u4"
        self._encoder = WorkerSingleton(
            spark, _Encoder, tokenizer_json, end_id, self.id_type
        )

    def encode(self, text: Column | str) -> Column:
        """Return the token ids plus ``end_id``, packed as ``id_type``. Null is treated as empty."""
        encoder = self._encoder
        return map_text(
            text, lambda texts: encoder.get().encode(texts), "binary", _CHUNK_BYTES
        )


class _Encoder:
    def __init__(self, tokenizer_json: str, end_id: int, id_type: str):
        # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._id_type, self._mark = (
            end_id,
            np.dtype(id_type),
            self._ids(_MARKER),
        )
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        can_cache_words = (
            self._ids(_PROBE_TEXT) == per_word_ids and len(self._mark) == 1
        )
        self._cache = (
            WordCache(self._encode_words, _CACHE_BYTES) if can_cache_words else None
        )
        self._plain_words = PlainWordEncoder(self._tokenizer)

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._cache:
            ids, offsets = self._cache.encode(*split_words(texts))
        else:
            ids, offsets = ragged.from_lists(self._one_by_one(texts.to_pylist()))
        with_end_id = ragged.append_to_rows(
            ids.astype(self._id_type), offsets, self._end_id
        )
        return ragged.to_binary(*with_end_id)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = is_plain_word(words) & self._plain_words.applies
        non_plain_ids = self._in_shared_calls(words.filter(~is_plain))
        ids = pa.concat_arrays(
            [non_plain_ids, self._plain_words.encode(words.filter(is_plain))]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _in_shared_calls(self, words: pa.Array) -> pa.Array:
        """Tokenize words in marker-delimited batches to amortize the per-call overhead."""
        parts = [self._one_by_one([])]
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            ids = np.array(self._ids(f" {_MARKER} ".join(batch)), np.int32)
            marker_indices = np.flatnonzero(ids == self._mark[0])
            if len(marker_indices) == len(batch) - 1:
                ends = np.append(marker_indices, len(ids)) - np.arange(len(batch))
                parts.append(
                    ragged.to_lists(np.delete(ids, marker_indices), np.append(0, ends))
                )
            else:
                parts.append(self._one_by_one(batch))
        return pa.concat_arrays(parts)

    def _one_by_one(self, texts: Sequence[str]) -> pa.Array:
        return pa.array(map(self._ids, texts), pa.list_(pa.int32()))

    def _ids(self, text: str) -> list[int]:
        return encode_text(self._tokenizer, text)
