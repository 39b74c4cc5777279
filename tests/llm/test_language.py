"""Tests for language identification on held-out texts."""

import random

from pyspark.sql.functions import col, when

from assaygrid.llm.corpus import held_out, read_corpus
from assaygrid.llm.language import train_language_model
from assaygrid.llm.queries import predicted_languages
from tests.llm.support import EDGE_CASE_TEXTS, make_docs, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted

# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": ["ska", "jor", "hve", "øb"],
    "no": ["ska", "jor", "hve", "åp"],
    "sv": ["ska", "jor", "hve", "äck"],
    "es": ["mi", "lla", "que", "ción"],
    "pt": ["mi", "lla", "que", "ção"],
    "el": ["κα", "λη", "μέ", "ρα"],
}


def make_language_rows(first_id, count):
    rng, rows = random.Random(first_id), []
    for doc_id in range(first_id, first_id + count):
        language = list(SYLLABLES)[doc_id % len(SYLLABLES)]
        words = ("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(15))
        rows.append((doc_id, " ".join(words), language))
    return rows


def test_held_out_accuracy_without_label_leakage(spark, tables, documents, tmp_path):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in documents if doc["lang"] and doc["text"]
    }
    result = predicted_languages(spark, tables).collect()
    held_out_rows = [
        row for row in result if row.held_out and row.doc_id in true_labels
    ]
    assert (
        len(result) == len(documents) and 0.2 < len(held_out_rows) / len(result) < 0.3
    )
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out_rows
    ) >= 0.99 * len(held_out_rows)

    corrupted_label = when(held_out(), "xx").otherwise(col("lang"))
    relabeled_df = read_corpus(spark, tables).withColumn("lang", corrupted_label)
    relabeled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        collect_sorted(predicted_languages(spark, str(tmp_path))),
        result,
        tolerance=1e-5,
    )


def test_similar_languages_and_edge_cases(spark, either_size):
    train_rows = make_language_rows(0, 120) + make_language_rows(0, 5)
    train_rows += [
        (500, None, "xx"),
        (501, "12", "xx"),
        (502, "a", None),
        (None, "a", "xx"),
    ]
    model = train_language_model(
        with_conflicting_columns(make_docs(spark, train_rows)), sample_size=15
    )
    assert model.families == {
        "el": ["el"],
        "germanic": ["da", "no", "sv"],
        "romance": ["es", "pt"],
    }
    assert len(model.weights) == 3 + 3 + 1

    test_rows = make_language_rows(1000, 120)
    test_rows += [
        (None, *test_rows[0][1:]),
        test_rows[1],
        (2000, f"{test_rows[2][1]} " * 5000, test_rows[2][2]),
    ]
    predictions = model.predict(
        with_conflicting_columns(make_docs(spark, (row[:2] for row in test_rows)))
    )
    assert_same_rows(
        collect_sorted(predictions, "doc_id", "lang_pred"),
        [(row[0], row[2]) for row in test_rows],
    )

    for doc_id, language, score, _ in collect_sorted(
        model.predict(make_docs(spark, enumerate(EDGE_CASE_TEXTS)))
    ):
        has_letters = any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id] or ""))
        assert language in SYLLABLES if has_letters else (language, score) == ("und", 0)
        assert 0 <= score <= 1


def test_single_language_and_empty_input(spark):
    docs = make_docs(spark, [(1, "some text", "en")])
    empty_df = make_docs(spark, [])
    assert collect_sorted(train_language_model(docs).predict(docs)) == [
        (1, "en", 1.0, "germanic")
    ]
    assert collect_sorted(train_language_model(empty_df).predict(docs)) == [
        (1, "und", 0.0, None)
    ]
    assert train_language_model(docs).predict(empty_df).collect() == []
