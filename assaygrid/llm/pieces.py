"""SentencePiece BPE encoding and decoding, producing the same ids as the sentencepiece library.

The library is only used to load the model file. Texts are split into words, and each distinct word
is merged in vectorised rounds. Each text is processed whole and independently, so no shuffle is
needed.
"""

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size
from sentencepiece import SentencePieceProcessor

from assaygrid.llm import ragged
from assaygrid.llm.merge_rounds import MergeTable
from assaygrid.llm.word_cache import WordCache
from assaygrid.llm.workers import WorkerSingleton, map_text, to_struct_array

# The character that SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_CACHE_BYTES = 2**21
_CHUNK_IDS = 2**18

# Detects models that normalise text, strip spaces or use a segmentation algorithm other than BPE.
_PROBE_TEXT = "  The ﬁrst  unsegmentable pretokenisations:\tＡ 12345 \U0001f9ea\n "


class SentencePieceModel:
    """A BPE model with byte fallback, a dummy prefix space and no normalisation.

    The model file is read on the driver, and its lookup tables are broadcast. Any other kind of
    model raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        vocabulary = _read_vocabulary(model)
        expected = model.encode([_PROBE_TEXT], add_eos=True, num_threads=1)
        if _Codec(*vocabulary).encode(pa.array([_PROBE_TEXT])).to_pylist() != expected:
            raise ValueError(
                f"{model_path} is not a BPE model that leaves its input as it is"
            )
        self._codec = WorkerSingleton(spark, _Codec, *vocabulary)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids followed by the EOS id. Null or empty text gives only EOS."""
        codec = self._codec
        return map_text(text, lambda texts: codec.get().encode(texts), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array gives an empty string.

        Control ids produce no output, each invalid UTF-8 byte becomes U+FFFD, and null or
        out-of-vocabulary ids decode as the unknown piece.
        """
        codec = self._codec

        @arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                id_lists = id_lists.fill_null([])
                lengths = pc.list_value_length(id_lists).to_numpy()
                for chunk in ragged.chunk_slices(lengths, _CHUNK_IDS, len(id_lists)):
                    yield codec.get().decode(id_lists[chunk])

        return decode_batches(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = codec.get().encode(texts)
            return to_struct_array(ids=ids, decoded=codec.get().decode(ids))

        return map_text(text, encode_and_decode, "ids array<int>, decoded string")


def encode_documents(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` for each row of ``docs``.

    Duplicate rows and null ids get no special handling. Other columns are ignored.
    """
    encoded = docs.select("doc_id", model.encode("text").alias("ids"))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def _read_vocabulary(model: SentencePieceProcessor) -> tuple:
    """Extract the constructor arguments for :class:`_Codec` from a model."""
    pieces = {}
    scores = []
    byte_ids = {}
    surfaces = []
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
        scores.append(model.get_score(piece_id))
        if model.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            surfaces.append(piece.encode())
            pieces[piece] = piece_id
    no_cross_word_pieces = all(" " not in piece.lstrip(" ") for piece in pieces)
    if (
        len(byte_ids) < 256
        or not no_cross_word_pieces
        or not set("".join(pieces)) <= pieces.keys()
    ):
        raise ValueError(
            "The model needs byte fallback, and pieces of known characters in a word"
        )
    ordered_byte_ids = [byte_ids[byte] for byte in range(256)]
    return pieces, scores, ordered_byte_ids, surfaces, model.eos_id(), model.unk_id()


class _Codec:
    """A model's lookup tables, with vectorised encode and decode kernels."""

    def __init__(
        self,
        pieces: dict[str, int],
        scores: list[float],
        byte_ids: list[int],
        surfaces: list[bytes],
        end_id: int,
        unknown_id: int,
    ):
        # Pieces with equal scores share a rank, so the leftmost one merges first.
        ranks = np.unique(-np.array(scores), return_inverse=True)[1]
        merges = [
            (pieces[piece[:split]], pieces[piece[split:]], piece_id, ranks[piece_id])
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        ]
        self._merges = MergeTable(np.array(merges).reshape(-1, 4))
        # An out-of-vocabulary character is stored as the bitwise complement of its code point.
        self._symbols = ~np.arange(sys.maxunicode + 1, dtype=np.int32)
        for character in set("".join(pieces)):
            self._symbols[ord(character)] = pieces[character]
        self._cache = WordCache(self._encode_words, _CACHE_BYTES)
        self._byte_ids = np.array(byte_ids)
        self._end_id = end_id
        self._unknown_id = unknown_id

        # Table layout: surface forms by id, their start-of-text forms (no leading space), then the
        # replacement character for invalid bytes.
        self._size = len(surfaces)
        initial_surfaces = list(surfaces)
        for piece_id in pieces.values():
            initial_surfaces[piece_id] = surfaces[piece_id].removeprefix(b" ")
        self._surfaces = pa.array([*surfaces, *initial_surfaces, "\ufffd".encode()])
        self._visible = np.array([bool(surface) for surface in surfaces])
        self._byte_of = np.full(self._size, -1, np.int16)
        self._byte_of[byte_ids] = range(256)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = ragged.from_binary(
            pc.replace_substring(texts, _SPACE_MARKER, " ")
        )
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + ragged.lengths_to_offsets(non_empty)
        # No piece has a space after a non-space character, so merges never cross these boundaries.
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[1:] &= ~is_boundary[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = ragged.to_binary(data, word_offsets)
        ids, offsets = self._cache.encode(words, np.searchsorted(word_offsets, offsets))
        return ragged.to_lists(*ragged.append_to_rows(ids, offsets, self._end_id))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        joined = str(ragged.from_binary(words)[0].data, "utf-8")
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        offsets = ragged.lengths_to_offsets(pc.utf8_length(words).to_numpy())
        symbols, offsets = self._merges.merge(self._symbols[code_points], offsets)
        is_unknown = symbols < 0
        fallback_bytes = [
            chr(~symbol).encode() for symbol in symbols[is_unknown].tolist()
        ]
        ids_per_symbol = np.ones(len(symbols), np.int64)
        ids_per_symbol[is_unknown] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(symbols, ids_per_symbol).astype(np.int32)
        ids[ids < 0] = self._byte_ids[np.frombuffer(b"".join(fallback_bytes), np.uint8)]
        return ragged.to_lists(ids, ragged.lengths_to_offsets(ids_per_symbol)[offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        offsets = ragged.lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        byte_values = self._byte_of[ids]
        visible_positions = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += self._size
        # Any non-byte piece, even one with no output, ends a UTF-8 sequence, so a continuation byte
        # after it is invalid.
        ids[1:][(byte_values[1:] >> 6 == 0b10) & (byte_values[:-1] < 0)] = (
            2 * self._size
        )
        data, piece_offsets = ragged.from_binary(self._surfaces.take(ids))
        raw = ragged.to_binary(data, piece_offsets[offsets])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped]
            )
