"""Tests for token files: the VByte codec, and round trips checked against the tokenizers library."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from assaygrid.llm import token_files, vbyte
from assaygrid.llm.corpus import resolve_tokenizer_path
from assaygrid.llm.plain_words import PlainWordEncoder, is_plain_word
from assaygrid.llm.queries import WORD_TOKENIZER_FILE, token_file_round_trip
from assaygrid.llm.token_files import read_token_files, write_token_files
from assaygrid.llm.token_ids import TokenEncoder
from assaygrid.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_flaky_create_file,
    make_docs,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted


def encode_with_reference_tokenizer(
    texts, tokenizer_file=WORD_TOKENIZER_FILE, end_id=1
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.fixture(scope="module")
def encoder(spark):
    return TokenEncoder(spark, resolve_tokenizer_path(WORD_TOKENIZER_FILE), end_id=1)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))


def test_vbyte_encodes_known_values():
    control, data = vbyte.encode(np.array([255, 256, 65_536, 2**32 - 1]))
    assert control.tolist() == [0b11_10_01_00]
    assert data.tobytes() == bytes.fromhex("ff 0001 000001 ffffffff")


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_vbyte_round_trip(groups):
    values = np.array(groups, np.int64).ravel()
    assert vbyte.decode(*vbyte.encode(values)).tolist() == values.tolist()


def test_full_word_cache_evicts_rare_words_and_encodes_correctly():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_words, max_bytes=500)
    for seed in range(5):
        words = ["the", *make_random_text(seed, 50).split(), "the"]
        ids, offsets = cache.encode(pa.array(words), np.array([0, 0, 1, len(words)]))
        assert bytes(ids.tolist()).decode() == "".join(words)
        assert offsets.tolist() == [0, 0, 3, len(ids)]
    assert cache_misses.count("the") == 1


def test_plain_word_fast_path_matches_full_tokenizer(tokenizer):
    rng = random.Random(0)
    characters = [*map(chr, range(1, 400)), *"\u0301\u030c.,'s" * 9]
    words = pa.array(
        ["".join(rng.choices(characters, k=1 + n % 5)) for n in range(100_000)]
    )
    plain_words = words.filter(is_plain_word(words))
    fast_encoder = PlainWordEncoder(tokenizer)
    expected = tokenizer.encode_batch(plain_words.to_pylist(), add_special_tokens=False)
    assert fast_encoder.applies and len(plain_words) > 5000
    assert fast_encoder.encode(plain_words).to_pylist() == [
        encoding.ids for encoding in expected
    ]
    assert fast_encoder.encode(plain_words[:0]).to_pylist() == []


def test_fast_path_is_disabled_for_unsupported_tokenizers(tokenizer):
    cased, extended = (Tokenizer.from_str(tokenizer.to_str()) for _ in range(2))
    cased.normalizer = normalizers.NFC()
    extended.add_tokens(["glycation"])
    byte_level = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    assert not any(
        PlainWordEncoder(variant).applies for variant in (cased, extended, byte_level)
    )


def test_sample_corpus_matches_reference(spark, tables, documents):
    encoded = encode_with_reference_tokenizer(doc["text"] for doc in documents)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, ids, start in zip(
            documents, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert_same_rows(collect_sorted(token_file_round_trip(spark, tables)), expected)


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER_FILE, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_across_shards(
    spark, tmp_path, as_if_large, name, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(size, size) for size in range(60)),
        make_random_text(0, 20_000),
    ]
    texts.append("control \x01 characters\x01")
    rows = [
        (None, "no id"),
        (-50, texts[0]),
        *((7 * n - 50, text) for n, text in enumerate(texts)),
    ]
    docs = with_conflicting_columns(make_docs(spark, rows[::-1]))
    output_dir = tmp_path / "odd name"
    encoder = TokenEncoder(spark, resolve_tokenizer_path(name), end_id)
    shards = write_token_files(
        docs, str(output_dir), encoder, shard_tokens=500
    ).collect()
    assert len(shards) > 10 and all(
        shard.n_tokens <= 500 or shard.n_docs == 1 for shard in shards
    )
    assert {shard.file for shard in shards} == {
        file.name for file in output_dir.glob("*.tok")
    }

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = encode_with_reference_tokenizer((text for _, text in rows), name, end_id)
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )

    token_counts = Counter(token for ids in expected for token in ids)
    counts_by_rank = [
        token_counts[token]
        for token in np.fromfile(output_dir / "ids_by_rank.u32", "<u4").tolist()
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)


def test_task_retries_write_identical_files(spark, tmp_path, encoder, monkeypatch):
    def write_and_read_shards(output_dir):
        write_token_files(docs, str(output_dir), encoder, shard_tokens=300)
        return {file.name: file.read_bytes() for file in output_dir.glob("*.tok")}

    docs = make_docs(spark, ((n, make_random_text(n, 20)) for n in range(20)))
    expected = write_and_read_shards(tmp_path / "first")
    monkeypatch.setattr(token_files, "create_file", make_flaky_create_file())
    assert write_and_read_shards(tmp_path / "second") == expected


def test_rejects_existing_output_and_corrupt_shards(spark, tmp_path, encoder):
    docs = make_docs(spark, [(1, make_random_text(1, 50))])
    write_token_files(docs, str(tmp_path), encoder)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), encoder)
    (shard,) = tmp_path.glob("*.tok")
    # Truncate the shard to simulate corruption.
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path, encoder):
    assert write_token_files(make_docs(spark, []), str(tmp_path), encoder).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []
