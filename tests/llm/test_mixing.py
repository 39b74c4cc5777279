"""Tests for temperature-based source mixing: the exponent, token budgets and shuffling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from assaygrid.llm.mixing import MixtureConfig, build_mixture_schedule, mix_documents
from assaygrid.llm.queries import mixture_schedule
from tests.llm.support import make_docs, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted

SIZES = np.array([100.0, 1000.0, 8800.0])
SOURCES = np.array([2.0, 1.0, 1.0])


def weights(exponent):
    raw_weights = np.repeat(SIZES, SOURCES.astype(int)) ** exponent
    return raw_weights / raw_weights.sum()


def make_skewed_docs(spark):
    sources = ["hot"] * 900 + ["mid"] * 150 + [None] * 50
    return make_docs(
        spark,
        [(n, "w " * (1 + n % 9), "en", source) for n, source in enumerate(sources)],
    )


def test_exponent_reaches_target_entropy():
    actual = weights(
        MixtureConfig(entropy=0.9, max_epochs=100).exponent(SIZES, SOURCES)
    )
    assert -actual @ np.log(actual) == pytest.approx(0.9 * np.log(4))


def test_max_epochs_takes_precedence_over_target_entropy():
    actual = weights(
        MixtureConfig(budget=1, entropy=0.9, max_epochs=3).exponent(SIZES, SOURCES)
    )
    assert actual[0] * 10_000 == pytest.approx(3 * 100)


def test_corpus_above_target_entropy_keeps_its_proportions():
    assert MixtureConfig(entropy=0.2).exponent(SIZES, SOURCES) == 1
    with pytest.raises(ValueError):
        MixtureConfig(budget=3, max_epochs=2)


def test_samples_fill_each_source_budget_evenly(spark, either_size):
    docs = make_skewed_docs(spark)
    config = MixtureConfig(1, entropy=0.9, max_epochs=2.5, block_tokens=40)
    schedule = build_mixture_schedule(docs, config).collect()
    docs_by_source = {source: [] for source in ("hot", "mid", None)}
    for doc in docs.collect():
        docs_by_source[doc.source].append(doc)
    sizes = {
        source: sum(doc.n_chars // 2 for doc in source_docs)
        for source, source_docs in docs_by_source.items()
    }
    raw_weights = {
        source: size ** schedule[0].exponent for source, size in sizes.items()
    }
    for source, source_docs in docs_by_source.items():
        samples = sorted(
            (row for row in schedule if row.source == source),
            key=lambda row: row.position,
        )
        budget = sum(sizes.values()) * raw_weights[source] / sum(raw_weights.values())
        token_counts = np.array([row.n_tokens for row in samples])
        assert (
            abs(token_counts.sum() - budget) <= 4.5
            and budget <= 2.5 * sizes[source] + 1e-6
        )
        midpoints = (token_counts.cumsum() - token_counts / 2) / budget
        assert [row.position for row in samples] == pytest.approx(midpoints)
        sample_counts = Counter(row.doc_id for row in samples)
        assert np.ptp([sample_counts[doc.doc_id] for doc in source_docs]) == 1
    first_epoch, second_epoch = (
        [row.doc_id for row in samples if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_schedule_depends_on_seed_but_not_partitioning(spark):
    docs = make_skewed_docs(spark)
    config = MixtureConfig(block_tokens=40)
    schedule = collect_sorted(build_mixture_schedule(docs, config))
    assert_same_rows(
        collect_sorted(build_mixture_schedule(docs.repartition(7), config)), schedule
    )
    assert (
        collect_sorted(
            build_mixture_schedule(docs, MixtureConfig(block_tokens=40, seed=1))
        )
        != schedule
    )


def test_edge_case_rows(spark):
    valid_rows = [(1, "a b", None, None), (2, "long " * 200_000, "en", "s")]
    invalid_rows = [(3, None), (4, " "), (None, "no id"), (5, "", "en", "hollow")]
    docs = with_conflicting_columns(
        make_docs(spark, [*valid_rows, valid_rows[0], *invalid_rows])
    )
    mixed_df = mix_documents(docs, MixtureConfig(budget=2))
    assert mixed_df.columns == docs.columns
    assert collect_sorted(mixed_df) == collect_sorted(
        with_conflicting_columns(make_docs(spark, valid_rows * 2))
    )


def test_uses_precomputed_token_counts(spark):
    docs = make_docs(spark, [(0, "a"), (3, None)]).withColumn("length", col("doc_id"))
    schedule = build_mixture_schedule(docs, MixtureConfig(budget=1, tokens="length"))
    assert collect_sorted(schedule, "doc_id", "n_tokens") == [(3, 3)]


def test_empty_input(spark):
    assert mix_documents(make_docs(spark, [])).collect() == []


def test_sample_corpus_meets_token_budget(spark, tables, documents):
    total_tokens = sum(len((doc["text"] or "").split()) for doc in documents)
    sampled_tokens = mixture_schedule(spark, tables).agg(F.sum("n_tokens")).first()[0]
    assert sampled_tokens == pytest.approx(0.8 * total_tokens, rel=0.03)
