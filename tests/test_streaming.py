"""Exactly-once behaviour of streaming jobs that fail just before or after an output commit."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from assaygrid.operators.embedding import SMALL_MODEL, digest_encoder
from assaygrid.plans.core import with_sums
from assaygrid.plans.corrections.table import MergeOnReadTable
from assaygrid.plans.embeddings.cache import EmbeddingCache
from assaygrid.sources.files import Folder
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.streaming import corrections, measurements
from assaygrid.streaming.documents import publish_arriving_documents
from assaygrid.streaming.runner import read_parquet_stream
from tests.support import (
    make_date,
    make_table,
    read_published_records,
    settings,
    collect_sorted,
)
from tests.test_corrections import change
from tests.word_files import HEADER, document, item

METHODS = ["raw", "UHT"]


def row(row_id, name, cml, month):
    timestamps = {"reported_at": make_date(1, month), "received_at": make_date(1, 6)}
    return {
        "row_id": row_id,
        "food": "Eggs",
        "specification": name,
        "cml": cml,
    } | timestamps


EARLY_ROWS = [row(1, "a (raw)", 1, 6), row(2, "b (UHT)", 5, 6)]
LATE_ROWS = [row(3, "a (raw)", 9, 6), row(4, "c (raw)", 2, 1)]


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Run a job over two input batches, injecting two failures into the second: one just before
    the output commit, and one just after it, before Spark marks the batch complete."""
    input_path = str(tmp_path / "inbox")
    original_create_text = Folder.create_text

    def fail_before_commit(*args):
        raise InterruptedError("made-up stop")

    def fail_after_commit(*args):
        original_create_text(*args)
        fail_before_commit()

    def run(job, table_name, first_batch, second_batch):
        def run_query():
            job(read_parquet_stream(spark, input_path, table_name)).awaitTermination()

        make_table(spark, table_name, first_batch).write.parquet(input_path)
        run_query()
        make_table(spark, table_name, second_batch).write.parquet(input_path, "append")
        for failing_commit in (fail_before_commit, fail_after_commit):
            with monkeypatch.context() as patch:
                patch.setattr(Folder, "create_text", failing_commit)
                with pytest.raises(StreamingQueryException, match="made-up stop"):
                    run_query()
        run_query()

    return run


def test_summary_is_updated_exactly_once(spark, folder, run_with_stops):
    job = partial(
        measurements.maintain_summary, vocabulary=METHODS, output_folder=folder
    )
    run_with_stops(job, "measurements", EARLY_ROWS, LATE_ROWS)
    records = [
        tuple(record.values())
        for record in read_published_records(VersionedOutput(spark, folder), "summary")
    ]
    assert records == [("raw", 3, 4, 0, 4), ("UHT", 1, 5, 0, 5)]


def test_aggregation_does_not_modify_shared_session_config(
    spark, folder, tmp_path, monkeypatch
):
    make_table(spark, "measurements", EARLY_ROWS).write.parquet(f"{tmp_path}/inbox")
    stream = read_parquet_stream(spark, f"{tmp_path}/inbox", "measurements")
    with settings(
        spark, {"spark.sql.shuffle.partitions": "9"}
    ), monkeypatch.context() as patch:
        patch.setattr(spark.conf, "set", None)
        query = measurements.maintain_summary(stream, METHODS, folder)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 4


def test_monthly_summary_is_updated_exactly_once(spark, folder, run_with_stops):
    job = partial(
        measurements.maintain_monthly_summary, vocabulary=METHODS, output_folder=folder
    )
    run_with_stops(job, "measurements", EARLY_ROWS, LATE_ROWS)
    assert collect_sorted(VersionedOutput(spark, folder).read("months")) == [
        (make_date(1, 1).date(), "raw", 1, 1, 2, 2),
        (make_date(1, 6).date(), "UHT", 1, 0, 5, 5),
        (make_date(1, 6).date(), "raw", 2, 0, 5, 9),
    ]


def test_top_items_are_updated_exactly_once(spark, folder, run_with_stops):
    job = partial(measurements.maintain_top_items, output_folder=folder, count=2)
    run_with_stops(job, "measurements", EARLY_ROWS, LATE_ROWS)
    assert collect_sorted(
        VersionedOutput(spark, folder).read("pages"), "slot", "row_id"
    ) == [(1, 3), (2, 2)]


def test_new_names_are_cached_exactly_once(spark, folder, run_with_stops):
    def job(stream):
        cache = EmbeddingCache(spark, folder)
        return measurements.embed_arriving_names(
            stream, cache, SMALL_MODEL, digest_encoder
        )

    run_with_stops(job, "measurements", EARLY_ROWS, LATE_ROWS)
    cache_entries = collect_sorted(
        EmbeddingCache(spark, folder).entries(), "entry_id", "text"
    )
    assert cache_entries == [(1, "a (raw)"), (2, "b (UHT)"), (3, "c (raw)")]


def test_corrections_are_applied_exactly_once(spark, folder, run_with_stops):
    base_df = make_table(spark, "measurements", EARLY_ROWS)

    def job(stream):
        return corrections.apply_arriving_corrections(
            stream, MergeOnReadTable(base_df, folder)
        )

    second_batch = [
        change(2, 1, 1, cml=7),
        change(3, 5, 1, cml=8),
        change(4, 2, 1, "review"),
    ]
    run_with_stops(
        job, "measurement_changes", [change(1, 1, 9, "delete")], second_batch
    )
    table = MergeOnReadTable(base_df, folder)
    assert collect_sorted(table.rows(), "row_id", "cml") == [(2, 5), (5, 8)]
    assert collect_sorted(table.output.read("quarantine"), "change_id") == [(4,)]


def test_outlier_alerts_are_written_exactly_once(spark, folder, run_with_stops):
    baseline_df = with_sums(
        make_table(spark, "measurements", [row(n, "a", n, 1) for n in range(5)])
    )
    job = partial(
        corrections.alert_on_outliers, items=baseline_df, output_folder=folder
    )
    totals = enumerate([50, 2, -9])
    high, normal, low = (
        change(n, 1, 1, specification="a", cml=total) for n, total in totals
    )
    run_with_stops(job, "measurement_changes", [high], [high, normal, low, low])
    assert collect_sorted(
        VersionedOutput(spark, folder).read("alerts"), "change_id", "total"
    ) == [(0, 50), (2, -9)]


def test_documents_are_published_exactly_once(spark, folder, run_with_stops):
    def make_file(file_id, study_id, modified_day, *rows):
        ids = {"file_id": file_id, "study_id": study_id}
        return ids | {
            "modified_at": make_date(modified_day),
            "content": document([HEADER, *rows]),
        }

    first_batch = [
        make_file(1, 1, 2, item("a (UHT)")),
        make_file(2, 2, 2, item("a (raw)", 2)),
    ]
    second_batch = [
        make_file(3, 1, 3, item("a (raw)", 4)),
        make_file(4, 2, 1),
        make_file(5, 2, 9, ["short"]),
    ]
    job = partial(publish_arriving_documents, vocabulary=METHODS, output_folder=folder)
    run_with_stops(job, "study_files", first_batch, second_batch)
    output = VersionedOutput(spark, folder)
    assert [tuple(r.values()) for r in read_published_records(output, "summary")] == [
        ("raw", 2, 3, 0, 3)
    ]
    assert collect_sorted(output.read("quarantine"), "file_id", "fault") == [
        (5, "ragged_row")
    ]
