"""Tests that check near-duplicate text detection against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from assaygrid.llm import text_dedup
from assaygrid.llm.queries import similar_text_groups
from assaygrid.llm.shingles import CirculantMinHash
from assaygrid.llm.sql import SIMILAR_TEXT_GROUPS
from assaygrid.llm.text_dedup import (
    TextSimilarityConfig,
    drop_similar_texts,
    group_similar_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    count_comparisons,
    make_docs,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, assert_same_table, collect_sorted


def make_edited_text(variant_id, edit_positions):
    words = make_random_text(0, 100).split()
    return " ".join(
        f"x{variant_id}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def brute_force_dedup(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    component_ids = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingles), component_ids[n], component_ids[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(4, 5, seed=0)
    elements = np.arange(3000)
    wraparound_elements = np.flatnonzero(minhash.first == len(minhash.first) - 1)
    for members in (elements, wraparound_elements):
        expected = [
            np.roll(minhash.second, -k)[minhash.first[members]].min() for k in range(20)
        ]
        assert minhash.signature(members).tolist() == expected


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash = CirculantMinHash(400, 5, seed=0)
    signature_a = minhash.signature(np.arange(900))
    signature_b = minhash.signature(np.arange(100, 1000))
    assert (signature_a == signature_b).mean() == pytest.approx(0.8, abs=0.03)


def test_sample_corpus_matches_reference(spark, tables, corpus_database):
    expected = corpus_database.sql(SIMILAR_TEXT_GROUPS).to_arrow_table()
    assert not all(expected["kept"].to_pylist())
    assert_same_table(similar_text_groups(spark, tables).toArrow(), expected)


def test_large_clusters_transitive_matches_and_shared_passages(spark, either_size):
    rng = random.Random(0)
    words = make_random_text(1, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["An exact copy"] * 100,
        "an  EXACT\ncopy",
        "É",
        "é",
    ]
    texts += [
        make_edited_text(n, rng.sample(range(100), rng.randint(1, 3)))
        for n in range(120)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{make_random_text(2, 80)} {make_random_text(seed, rng.randint(7, 30))}"
        for seed in range(10, 110)
    ]
    texts += [make_random_text(3, 90_000), make_random_text(3, 80_000)]
    rng.shuffle(texts)
    docs = with_conflicting_columns(make_docs(spark, enumerate(texts)))
    result = group_similar_texts(docs, TextSimilarityConfig(tile_shingles=1500))
    assert_same_rows(collect_sorted(result), brute_force_dedup(texts, 5))


@pytest.mark.parametrize(
    ("text_of", "groups"),
    [
        (lambda n: f"{make_random_text(0, 100)} {make_random_text(n + 1, 30)}", 600),
        (lambda n: make_edited_text(n, [0] if n % 2 else [10 + n % 20, 50, 80]), 301),
    ],
    ids=["common passage", "near misses around a crowd"],
)
def test_comparison_count_is_linear_for_skewed_buckets(
    spark, monkeypatch, text_of, groups
):
    comparisons = count_comparisons(monkeypatch, text_dedup)
    docs = make_docs(spark, ((n, text_of(n)) for n in range(600)))
    result = group_similar_texts(docs, TextSimilarityConfig(tile_shingles=2000))
    assert result.filter("kept").count() == groups and sum(comparisons) < 10 * 600


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_random_text(1, 104),
        make_random_text(1, 84),
        make_random_text(2, 104),
        make_random_text(2, 83),
    ]
    result = collect_sorted(group_similar_texts(make_docs(spark, enumerate(texts))))
    assert result == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 100, 2, True),
        (3, 79, 3, True),
    ]


def test_deduplication_keeps_one_row_per_group_and_id(spark):
    text = make_random_text(1, 50)
    expected_rows = [(1, text), (None, text), (None, text), (3, None), (4, None)]
    docs = with_conflicting_columns(
        make_docs(spark, [*expected_rows, (1, text), (2, f"{text} more")])
    )
    deduped_df = drop_similar_texts(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df) == collect_sorted(
        with_conflicting_columns(make_docs(spark, expected_rows))
    )


def test_empty_input(spark):
    assert group_similar_texts(make_docs(spark, [])).collect() == []
