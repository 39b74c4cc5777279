"""Tests that each corpus pipeline stage takes effect and produces valid input for the next."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from assaygrid.llm.corpus import resolve_tokenizer_path
from assaygrid.llm.queries import SENTENCEPIECE_MODEL_FILE
from assaygrid.workspace import ParquetStagingTable
from tests.llm.support import make_docs, make_random_text, with_conflicting_columns

# Not a real credential.
FAKE_SECRET = "password = made-up-value"


def make_raw_docs(spark):
    rows = [(n, make_random_text(n, 40), "en", "large") for n in range(100)]
    rows += [
        (n, f"{make_random_text(n, 37)} {FAKE_SECRET}", None, None)
        for n in range(100, 110)
    ]
    low_quality_rows = [
        (200, None),
        (201, ""),
        (202, "too short"),
        (203, "again and " * 100_000),
    ]
    duplicate_rows = [rows[0], (300, rows[1][1].upper()), (301, f"{rows[2][1]} more")]
    return make_docs(
        spark,
        [*rows, *low_quality_rows, *duplicate_rows, (None, make_random_text(400, 40))],
    )


def test_stages_preserve_schema_and_output_expected_ids(spark):
    docs, id_counts = with_conflicting_columns(make_raw_docs(spark)), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.dtypes == docs.dtypes
        docs = ParquetStagingTable().pass_on(result)
        id_counts[name] = Counter(row.doc_id for row in docs.collect())
    assert id_counts["quality_rules"] == Counter([*range(110), 0, 300, 301, None])
    assert (
        id_counts["near_dedup"]
        == id_counts["secret_scan"]
        == Counter([*range(110), None])
    )
    assert {id_counts["source_mixing"][n] for n in range(100)} == {0, 1}
    assert {id_counts["source_mixing"][n] for n in range(100, 110)} == {2}


def test_end_to_end(spark, tmp_path):
    make_raw_docs(spark).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(rows) == 0.8 * 110
    for doc_id, token_ids, _ in rows:
        expected = (
            make_random_text(doc_id, 40)
            if doc_id < 100
            else f"{make_random_text(doc_id, 37)} password = <SECRET>"
        )
        assert tokenizer.decode(token_ids) == expected


def test_empty_input(spark, tmp_path):
    make_docs(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
