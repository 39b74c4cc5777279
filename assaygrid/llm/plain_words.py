"""Fast path for encoding the most common kind of word with a lowercasing BPE tokenizer.

The tokenizers library spends most of its time per word on normalisation and the pre-tokenizer
regex. For Latin letters with optional trailing punctuation, the result of both steps is known in
advance, so these words can be passed directly to the BPE model.
"""

import re
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from assaygrid.llm import ragged

# Latin-1 letters, which are already in composed form (NFC) and lowercase one-to-one.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_TRAILING_PUNCTUATION = ".,;:!?"
# The character that represents a space in a byte-level vocabulary.
_BYTE_SPACE = "Ġ"
_WORDS_PER_CALL = 256


def is_plain_word(words: pa.Array) -> np.ndarray:
    """Return a mask of the words made of Latin letters and optional trailing punctuation."""
    matches = pc.match_substring_regex(
        words, f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
    )
    return matches.to_numpy(zero_copy_only=False)


def encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    """Return the token ids for one text, skipping the library's offset computation."""
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class PlainWordEncoder:
    """Fast-path encoder for plain words.

    Use it only when ``applies`` is true, meaning that its output matches the full tokenizer's.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._bare = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        space_splitter = pre_tokenizers.CharDelimiterSplit(_BYTE_SPACE)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence([byte_level, space_splitter])
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._bare.get_vocab() if suffix else {}
        self._last_ids = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        )
        self.applies = bool(suffix) and self._agrees_with(tokenizer)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, treating letters and punctuation as separate pre-tokens."""
        ids, n_pretokens = self._flat_ids(words)
        pretoken_offsets = np.append(
            0, np.flatnonzero(np.isin(ids, self._last_ids)) + 1
        )
        return ragged.to_lists(
            ids, pretoken_offsets[ragged.lengths_to_offsets(n_pretokens)]
        )

    def _flat_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pretokenized = pc.replace_substring_regex(
            pc.utf8_lower(words), f"[{_TRAILING_PUNCTUATION}]+$", r" \0"
        )
        batches = batched(pretokenized.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = chain.from_iterable(
            encode_text(self._bare, " ".join(batch)) for batch in batches
        )
        return (
            np.fromiter(ids, np.int32),
            pc.count_substring(pretokenized, " ").to_numpy() + 1,
        )

    def _agrees_with(self, tokenizer: Tokenizer) -> bool:
        """Check that the fast path matches ``tokenizer``.

        Tests every letter at the start, middle and end of a word, and before each punctuation mark.
        """
        plain_pattern = re.compile(f"[{_LETTERS}{_TRAILING_PUNCTUATION}]+")
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(plain_pattern.fullmatch(token.content) for token in added_tokens):
            return False
        letters = re.findall(f"[{_LETTERS}]", bytes(range(256)).decode("latin-1"))
        stems = [
            stem
            for letter in letters
            for stem in (letter, f"{letter}aB{letter}c{letter}")
        ]
        words = [
            stem + suffix
            for stem in stems
            for suffix in ("", *_TRAILING_PUNCTUATION, _TRAILING_PUNCTUATION)
        ]
        ids, n_pretokens = self._flat_ids(pa.array(words))
        all_terminated = np.isin(ids, self._last_ids).sum() == n_pretokens.sum()
        return bool(all_terminated) and ids.tolist() == encode_text(
            tokenizer, " ".join(words)
        )
