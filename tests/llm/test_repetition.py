"""Tests that compare the repetition rules with a brute-force reference implementation."""

import random
import re
from collections import Counter

import pytest

from assaygrid.llm.queries import repetition_quality
from assaygrid.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def brute_force_repetition_metrics(doc_id, text):
    words = split_words(text or "")
    lines = (text or "").split("\n")
    n_chars = len("".join(words))
    dup_lines = [
        line for i, line in enumerate(lines) if split_words(line) and line in lines[:i]
    ]

    def find_repeated_positions(size, include_first):
        ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        ngram_counts = Counter(ngrams)
        first_index = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
        starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
        starts = [i for i in starts if include_first or i > first_index[ngrams[i]]]
        return {start + offset for start in starts for offset in range(size)}

    n_repeat_words = len(find_repeated_positions(5, True))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    checks = {"dup_line_share": (len("".join(split_words(" ".join(dup_lines)))), 0.2)}
    for size, threshold in RepetitionRules().max_ngram_shares.items():
        checks[f"dup_{size}gram_share"] = (
            sum(len(words[i]) for i in find_repeated_positions(size, False)),
            threshold,
        )
    shares = {
        name: n_dup_chars / max(n_chars, 1) for name, (n_dup_chars, _) in checks.items()
    }
    failed_rules = ["base"] * base_failed + [
        name for name in checks if shares[name] > checks[name][1]
    ]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (doc_id, len(words), n_chars, n_symbols, len(dup_lines), n_repeat_words)
    return (
        *counts,
        base_failed,
        not failed_rules,
        next(iter(failed_rules), None),
        *shares.values(),
    )


def test_sample_corpus_matches_reference(spark, tables, documents):
    expected = [
        brute_force_repetition_metrics(doc["doc_id"], doc["text"]) for doc in documents
    ]
    assert_same_rows(collect_sorted(repetition_quality(spark, tables)), expected)


def test_edge_case_rows_match_reference_without_shuffle(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "é ", "\n", " "], k=size)) for size in range(200)
    ]
    long_text = f"{make_random_text(1, 60_000)}\n{make_random_text(1, 30_000)}"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *repetitive_texts, long_text]),
        (None, make_random_text(2, 20)),
        (4, "one"),
    ]
    result = measure_repetition(with_conflicting_columns(make_docs(spark, rows)))
    assert_same_rows(
        collect_sorted(result), [brute_force_repetition_metrics(*row) for row in rows]
    )
    assert "Exchange" not in get_physical_plan(result)


def test_rule_thresholds(spark):
    phrase, line = make_random_text(1, 5), "x" * 40
    texts = [
        f"{phrase} {make_random_text(2, 40)} {phrase}",
        f"{phrase} {make_random_text(2, 39)} {phrase}",
        f"{line}\n{make_random_text(3, 10)}\n{line}",
        " ".join(f"{phrase} {make_random_text(seed, 20)}" for seed in range(2, 7)),
        make_random_text(4, 9),
        make_random_text(4, 10),
    ]
    result = measure_repetition(make_docs(spark, enumerate(texts)))
    failed_rules = [rule for _, rule in collect_sorted(result, "doc_id", "broken_rule")]
    assert failed_rules == [
        None,
        "base",
        "dup_line_share",
        "dup_5gram_share",
        "base",
        None,
    ]


def test_drop_repetitive_preserves_columns(spark):
    docs = with_conflicting_columns(
        make_docs(spark, enumerate([make_random_text(1, 30), "spam " * 30, None]))
    )
    result = drop_repetitive(docs)
    assert result.columns == docs.columns and collect_sorted(result) == collect_sorted(
        docs.filter("doc_id = 0")
    )


def test_empty_input_and_invalid_rule(spark):
    docs = make_docs(spark, [])
    assert measure_repetition(docs).isEmpty() and drop_repetitive(docs).isEmpty()
    with pytest.raises(ValueError):
        measure_repetition(docs, RepetitionRules(max_ngram_shares={0: 0.5}))
