"""Tests that compare SentencePiece encoding and decoding with the sentencepiece library."""

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from assaygrid.llm.corpus import resolve_tokenizer_path
from assaygrid.llm.pieces import SentencePieceModel, encode_documents
from assaygrid.llm.queries import SENTENCEPIECE_MODEL_FILE, piece_round_trip
from assaygrid.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model(spark):
    return SentencePieceModel(spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_corpus_matches_reference(spark, tables, documents, library):
    expected = []
    for doc in documents:
        ids = library.encode(doc["text"] or "", add_eos=True)
        digests = sha256(" ".join(map(str, ids))), sha256(library.decode(ids))
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(collect_sorted(piece_round_trip(spark, tables)), expected)


def test_encodes_edge_cases_merge_ties_and_long_words(spark, model, library):
    rng = random.Random(0)
    alphabets = [" a", " ▁\n-=", "thein ", "aé日\U0001f9ea\x00 ."]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in range(300)
    ]
    texts += [
        character * size
        for character in " a-"
        for size in (*range(40), 255, 256, 50_000)
    ]
    texts += [
        make_random_text(1, 5000).replace(" ", ""),
        make_random_text(2, 350_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, texts[1])]
    result = encode_documents(with_conflicting_columns(make_docs(spark, rows)), model)
    expected = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted(result), [(doc_id, ids, len(ids)) for doc_id, ids in expected]
    )


def test_decodes_arbitrary_token_ids(spark, model, library):
    rng = random.Random(0)
    edge_case_ids = [
        0,
        1,
        2,
        259,
        264,
        28705,
        *(3 + byte for byte in " Aé▁\U0001f9ea".encode()),
    ]
    sequences = [rng.choices(edge_case_ids, k=rng.randrange(7)) for _ in range(3000)]
    sequences += [
        rng.choices(range(limit), k=9) for limit in (259, 32_000) for _ in range(500)
    ]
    rows = [(ids, library.decode(ids)) for ids in sequences]
    rows += [(None, ""), ([None, -1, 32_000], library.decode([0, 0, 0]))]
    df = create_local_df(spark, rows, "ids array<int>, expected string")
    decoded = df.withColumn("found", model.decode("ids")).collect()
    assert [row for row in decoded if row.found != row.expected] == []


def test_empty_input(spark, model):
    assert encode_documents(make_docs(spark, []), model).collect() == []
