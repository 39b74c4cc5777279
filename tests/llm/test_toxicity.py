"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from assaygrid.llm.corpus import SCHEMAS, held_out, read_corpus
from assaygrid.llm.queries import toxicity_scores
from assaygrid.llm.toxicity import train_toxicity_model
from assaygrid.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, make_docs, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted

BENIGN_WORDS = "you are a the good book about little things we all like to read in class today".split()
INSULTS = ["idiot", "stupid", "loser", "fool"]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "id!ot!": "idiot!",
    "I D I O T": "idiot",
    "s.t.u.p.i.d": "stupid",
    "stuuuupiiiid": "stupid",
    "$ t u p 1 d": "stupid",
    "st*pid": "stupid",
    "l0$3r": "loser",
    "f00000l": "fool",
}


def make_sentence(rng, *extra_words):
    words = [*rng.choices(BENIGN_WORDS, k=rng.randrange(5, 40)), *extra_words]
    return ", ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, make_sentence(rng, *rng.sample(INSULTS, 2 * (n % 5 == 0))))
        for n in range(400)
    ]
    labels = [(n, None, int(n % 5 == 0)) for n in range(410)]
    labels += [(None, 1, 1), (1, 1, None), (2, 1, 7), labels[0]]
    docs = make_docs(spark, [*rows, rows[0], (401, None), (None, "no id")])
    labels_df = create_local_df(spark, labels, SCHEMAS["labels"])
    return train_toxicity_model(
        with_conflicting_columns(docs), with_conflicting_columns(labels_df)
    )


def deobfuscate_texts(spark, model, texts):
    docs = make_docs(spark, enumerate(texts))
    return [
        text
        for _, text in collect_sorted(
            docs.select("doc_id", model.deobfuscator.restore("text"))
        )
    ]


def test_restores_obfuscated_words(spark, model):
    actual = deobfuscate_texts(
        spark, model, [f"\U0001f600 You,\t{word}\n" for word in OBFUSCATION_CASES]
    )
    assert actual == [
        f"\U0001f600 You,\t{word}\n" for word in OBFUSCATION_CASES.values()
    ]


def test_plain_text_is_unchanged(spark, model):
    texts = [
        "We read 1337 books!!",
        "$5.00 + 3.14",
        "The Good-Book class",
        "all good",
        "",
        "é ü",
    ]
    assert deobfuscate_texts(spark, model, [*texts, None]) == [*texts, ""]


def test_obfuscation_does_not_change_scores(spark, model):
    def score_words(words):
        texts = [
            make_sentence(random.Random(n), word, word) for n, word in enumerate(words)
        ]
        return collect_sorted(model.score(make_docs(spark, enumerate(texts))))

    assert score_words(OBFUSCATION_CASES) == score_words(OBFUSCATION_CASES.values())
    assert {row[2] for row in score_words(OBFUSCATION_CASES)} == {1} and {
        row[2] for row in score_words(BENIGN_WORDS)
    } == {0}


def test_edge_case_rows(spark, model):
    long_text = " ".join(BENIGN_WORDS * 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "a" * 50_000,
        "a 1 " * 5000,
        f"{long_text} {'l0ser ' * 20_000}",
    ]
    rows = [*enumerate(texts), (None, "the book"), (4, "one")]
    result = model.score(with_conflicting_columns(make_docs(spark, rows))).collect()
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert [row.doc_id for row in result if row.predicted] == [len(texts) - 1]


def test_empty_input(spark):
    empty_df = make_docs(spark, [])
    untrained_model = train_toxicity_model(
        empty_df, create_local_df(spark, [], SCHEMAS["labels"])
    )
    assert untrained_model.score(empty_df).collect() == []
    assert collect_sorted(
        untrained_model.score(make_docs(spark, [(1, "1d10t")])), "predicted"
    ) == [(0,)]


def test_held_out_precision_and_recall(spark, tables):
    larger_dataset_dir = f"{tables}/../sf0.1"
    labels = pq.read_table(f"{larger_dataset_dir}/labels.parquet").to_pylist()
    true_labels = {row["doc_id"]: row["toxic"] for row in labels}
    held_out_rows = (
        toxicity_scores(spark, larger_dataset_dir).filter("held_out").collect()
    )
    outcomes = [
        (row.predicted, true_labels[row.doc_id])
        for row in held_out_rows
        if row.doc_id in true_labels
    ]
    true_pos, false_pos, false_neg = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )


def test_held_out_labels_do_not_leak_into_training(spark, tables, tmp_path):
    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_corpus(spark, tables, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus(spark, tables).write.parquet(f"{tmp_path}/documents.parquet")
    actual, expected = (
        collect_sorted(toxicity_scores(spark, data_dir))
        for data_dir in (str(tmp_path), tables)
    )
    assert_same_rows(actual, expected, tolerance=1e-6)
