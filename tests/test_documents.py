"""Test the document jobs against a reference parse of the sample files and on synthetic studies."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from assaygrid.catalog import GLYCATION_CATALOG, Catalog, Measure
from assaygrid.operators.embedding import EmbeddingModel, digest_encoder
from assaygrid.plans.documents import (
    comparison,
    editions,
    extraction,
    ingestion,
    publishing,
)
from assaygrid.plans.documents.intake import IntakeConfig
from assaygrid.plans.embeddings.cache import EmbeddingCache
from assaygrid.reporting import DataQualityError
from assaygrid.sources.outputs import VersionedOutput, OutputVersion
from assaygrid.streaming.documents import stream_publish_documents
from tests import word_files
from tests.support import (
    assert_same_rows,
    make_date,
    make_table,
    read_published_records,
    read_published_lines,
    collect_sorted,
)
from tests.word_files import HEADER, STUDY_ROWS, document, item


def assert_matches(result, expected: pd.DataFrame):
    expected = expected[result.columns].astype(object)
    assert_same_rows(
        result.collect(), expected.where(expected.notna(), None).to_numpy()
    )


def make_documents(spark, *contents: bytes):
    files = (
        {"file_path": f"in/{n}.docx", "content": c} for n, c in enumerate(contents, 1)
    )
    return make_table(spark, "study_files", files)


def read_and_validate(path: str) -> pd.DataFrame:
    files = pd.read_parquet(path)
    files["grids"] = files.content.map(word_files.read_plainly)
    return files.assign(fault=files.grids.map(word_files.fault_of))


def count_distinct_rows(rows: pd.DataFrame) -> Counter:
    values = rows[["food", "specification", *GLYCATION_CATALOG.columns]].astype(object)
    return Counter(map(tuple, values.where(values.notna(), None).to_numpy()))


@pytest.fixture(scope="module")
def files(tables):
    return read_and_validate(f"{tables}/study_files.parquet")


@pytest.fixture(scope="module")
def rows(files):
    return word_files.extract_valid_rows(files)


@pytest.fixture(scope="module")
def current_rows(files, rows):
    valid_files = files[files.fault.isna()].sort_values(["modified_at", "file_id"])
    return rows[rows.file_id.isin(valid_files.groupby("study_id").file_id.last())]


class TestSampleFiles:
    def test_extracts_every_cell(self, spark, tables, files):
        expected = [
            (file.file_id, table_index, row_index, column_index, text)
            for file in files.itertuples()
            for table_index, grid in enumerate(file.grids or [])
            for row_index, texts in enumerate(grid)
            for column_index, text in enumerate(texts)
        ]
        assert_same_rows(extraction.docx_table_scan(spark, tables).collect(), expected)

    def test_locates_measurement_tables(self, spark, tables, files):
        def locate_table(grids):
            if grids is None:
                return (False, *[None] * 5)
            matches = [
                (index, len(grid) - 1, len(grid[0]))
                for index, grid in enumerate(grids)
                if grid and set(HEADER) <= set(grid[0])
            ]
            return (True, len(grids), len(matches), *min(matches, default=[None] * 3))

        expected = [
            (file.file_id, *locate_table(file.grids)) for file in files.itertuples()
        ]
        assert_same_rows(
            extraction.locate_measurement_tables(spark, tables).collect(), expected
        )

    def test_ingests_valid_files(self, spark, tables, rows):
        assert_matches(ingestion.ingest_documents(spark, tables), rows)

    def test_resumed_ingest_processes_each_file_once(self, spark, tables, files, rows):
        file_stats = rows.groupby("file_id").total.agg(
            rows_stored="size", measure_sum="sum"
        )
        ledger = files.assign(status=files.fault.fillna("loaded")).join(
            file_stats, "file_id"
        )
        ledger = ledger.fillna(dict.fromkeys(file_stats.columns, 0))
        assert_matches(ingestion.resume_document_ingest(spark, tables), ledger)

    def test_publishes_combined_items(self, spark, tables, rows):
        assert_matches(
            publishing.publish_tables(spark, tables), word_files.scored(rows)
        )

    def test_publishes_deduplicated_items(
        self, spark, tables, files, rows, current_rows
    ):
        by_file = dict(list(current_rows.groupby("file_id")))
        originals = {}
        for file_id in files.sort_values(["modified_at", "file_id"]).file_id:
            if file_id in by_file:
                originals.setdefault(
                    frozenset(count_distinct_rows(by_file[file_id]).items()), file_id
                )
        deduped = rows[rows.file_id.isin(originals.values())]
        assert len(deduped) < len(rows)
        assert_matches(
            publishing.publish_without_copies(spark, tables), word_files.scored(deduped)
        )

    def test_publishes_combined_items_with_centrality(self, spark, tables, rows):
        cache = pd.read_parquet(f"{tables}/embedding_cache.parquet").sort_values(
            "entry_id"
        )
        vectors = {
            entry.text: entry.embedding
            for entry in cache[cache.model == "enc-small"].dropna().itertuples()
            if len(entry.embedding) == 8 and 0 < np.abs(entry.embedding).max() < np.inf
        }

        def unit_vector(text):
            vector = np.array(vectors.get(text, digest_encoder([text])[0]))
            return vector / math.hypot(*vector)

        items = word_files.scored(rows)
        distance = items.food.map(
            lambda name: 1 - unit_vector(name) @ unit_vector("Food")
        )
        items["food_centrality"] = 100 * (distance.max() - distance) / np.ptp(distance)
        items = items.sort_values("food_centrality", ascending=False, kind="stable")
        expected = items.assign(sort_no=range(1, len(items) + 1))
        assert_matches(
            publishing.publish_tables_with_centrality(spark, tables), expected
        )

    def test_publishes_combined_summary(self, spark, tables, rows):
        summary = publishing.publish_method_summary(spark, tables)
        assert_matches(summary, word_files.summarise_rows(rows))

    def test_publishes_items_per_document(self, spark, tables, rows, either_size):
        expected = pd.concat(
            word_files.scored(group) for _, group in rows.groupby("file_id")
        )
        assert_matches(publishing.publish_tables_per_document(spark, tables), expected)

    def test_upsert_keeps_latest_revisions(self, spark, tables, current_rows):
        assert_matches(editions.upsert_study_revisions(spark, tables), current_rows)

    def test_finds_duplicate_studies(self, spark, tables, files):
        forwarded = read_and_validate(f"{tables}/forwarded_files.parquet")
        all_files = pd.concat([files, forwarded]).drop_duplicates("file_id")
        by_content, expected = {}, []
        for file_id, file_rows in word_files.extract_valid_rows(all_files).groupby(
            "file_id"
        ):
            by_content.setdefault(
                (len(file_rows), frozenset(count_distinct_rows(file_rows).items())), []
            ).append(file_id)
        for (row_count, _), ids in by_content.items():
            group = all_files[all_files.file_id.isin(ids)].sort_values(
                ["modified_at", "file_id"]
            )
            original_id = group.file_id.iloc[0]
            counts = (len(ids), group.study_id.nunique(), row_count)
            for file in group.itertuples() if len(ids) > 1 else []:
                file_info = file.file_id, file.study_id, file.file_path
                expected.append(
                    (*file_info, original_id, file.file_id != original_id, *counts)
                )
        assert expected
        assert_same_rows(
            comparison.duplicate_studies(spark, tables).collect(), expected
        )

    def test_diffs_consecutive_revisions(self, spark, tables, files, rows):
        valid_files = files[files.fault.isna()].sort_values(["modified_at", "file_id"])
        expected = []
        for study_id, revisions in valid_files.groupby("study_id"):
            for ids in pairwise(revisions.file_id):
                for key, group in rows[rows.file_id.isin(ids)].groupby(
                    ["food", "specification"]
                ):
                    old, new = (group[group.file_id == file_id] for file_id in ids)
                    change_type = (
                        "added" if old.empty else "removed" if new.empty else "changed"
                    )
                    means = [
                        None if side.empty else side.total.mean() for side in (old, new)
                    ]
                    if count_distinct_rows(old) != count_distinct_rows(new):
                        change = change_type, len(old), len(new), *means
                        expected.append((study_id, *ids[::-1], *key, *change))
        assert expected
        assert_same_rows(comparison.edition_diff(spark, tables).collect(), expected)

    def test_streaming_summary_uses_latest_revisions(self, spark, tables, current_rows):
        assert_matches(
            stream_publish_documents(spark, tables),
            word_files.summarise_rows(current_rows),
        )


class TestPublishing:
    def test_publishes_and_overwrites_release(self, spark, tmp_path):
        result = publishing.publish(
            make_documents(spark, document(STUDY_ROWS), b""), str(tmp_path)
        )
        output = VersionedOutput(spark, tmp_path)
        items = read_published_records(output, "items")
        assert list(items[0]) == [field.name for field in GLYCATION_CATALOG.item_fields]
        assert [
            (i["Food"], i["Total"], i["TotalPercentile"], i["TotalZscore"])
            for i in items
        ] == [
            ("Noodle (boiled)", 20, 62.5, -0.1),
            ("Rice (boiled)", 10, 43.75, -0.59),
            ("Crème fraîche", 5, 25, -0.84),
            ("Milk (UHT)", 10, 43.75, -0.59),
            ("Pear (raw)", 1, 12.5, -1.04),
            ("Beef (lean, boiled)", 30, 75, 0.4),
            ("Duck (Roasted)", 40, 87.5, 0.89),
            ("Pork (roasted)", 60, 100, 1.88),
        ]
        assert items[4]["CEL"] is None
        assert "Crème fraîche" in read_published_lines(output, "items")[2]
        assert [
            tuple(record.values())
            for record in read_published_records(output, "summary")
        ] == [
            ("boiled", 2, 15, 1.5, 13.5),
            ("raw", 1, 1, 0, 1),
            ("roasted", 1, 60, 4, 56),
            ("UHT", 1, 10, 0, 10),
        ]
        assert collect_sorted(output.read("quarantine")) == [
            (2, "in/2.docx", "unreadable")
        ]
        assert result.report == output.report
        assert (result.report["rows_read"], result.report["rows_labelled"]) == (8, 5)
        assert result.report["written"] == {"items": 8, "summary": 4, "quarantine": 1}

        reordered = [
            ["Origin", *HEADER[::-1], "Total"],
            ['a "b"', *item("Egg (raw)")[::-1], "x"],
        ]
        replacement = make_documents(spark, document([["cover"]], reordered))
        publishing.publish(
            replacement, str(tmp_path), intake=IntakeConfig(table_index=1)
        )
        (record,) = read_published_records(VersionedOutput(spark, tmp_path), "items")
        expected = [("Category", "Meat"), ("Food", "Egg (raw)"), ("Origin", 'a "b"')]
        expected += [("source:Total", "x"), ("Total", 1)]
        assert list(record.items())[:5] == expected
        assert (record["TotalPercentile"], record["TotalZscore"]) == (100, None)
        assert (
            len(read_published_records(VersionedOutput(spark, tmp_path), "summary"))
            == 1
        )

    def test_extra_columns_are_published_as_strings_per_study(self, spark, tmp_path):
        extra_columns = [f"x{n}" for n in range(70)] + [
            "Note",
            "note",
            "",
            "total",
            "Total",
            "source:Total",
        ]
        wide_document = document(
            [
                [*HEADER, *extra_columns],
                [*item("a"), *(f"{{{name}}}" for name in extra_columns)],
            ]
        )
        documents = make_documents(spark, wide_document, document([HEADER, item("b")]))
        publishing.publish(documents, str(tmp_path))
        first, second = read_published_records(
            VersionedOutput(spark, tmp_path), "items"
        )
        field_names = [*extra_columns[:-2], "source:Total", "source:source:Total"]
        assert list(first.items())[2:-18] == [
            (a, f"{{{b}}}") for a, b in zip(field_names, extra_columns)
        ]
        assert first["Total"] == 1 and len(second) == 20

    def test_publishes_release_with_centrality(self, spark, tmp_path):
        vectors = {"Food": [1, 0], "near (raw)": [4, 3], "same": [2, 0]}
        entries = (
            {"model": "plane", "text": t, "embedding": v} for t, v in vectors.items()
        )
        entries_df = make_table(spark, "embedding_cache", entries)
        cache = EmbeddingCache(spark, f"{tmp_path}/cache", entries_df)
        output_dir = f"{tmp_path}/site"
        data_rows = [
            [*item(name, 2), "x"] for name in ("far", "same", "near (raw)", "far")
        ]
        documents = make_documents(
            spark, document([[*HEADER, "FoodCentrality"], *data_rows]), b""
        )
        for encoder, cache_misses in ((lambda texts: [[3, 4]], 1), (None, 0)):
            args = documents, output_dir, cache, EmbeddingModel("plane", 2), encoder
            result = publishing.publish_with_centrality(*args)
            assert (result.report["missing"], result.report["grids_rejected"]) == (
                cache_misses,
                1,
            )
        assert collect_sorted(result.rows, "sort_no", "row_index") == [
            (1, 2),
            (2, 3),
            (3, 1),
            (4, 4),
        ]
        records = read_published_records(VersionedOutput(spark, output_dir), "items")
        assert [record["FoodCentrality"] for record in records] == [100, 50, 0, 0]
        fields = list(records[0])
        assert fields[2] == "source:FoodCentrality" and fields[-10:-8] == [
            "FoodCentrality",
            "CML",
        ]
        assert spark.read.json(f"{output_dir}/items").count() == 4
        assert collect_sorted(
            spark.read.json(f"{output_dir}/summary"), "CookingMethod", "Count"
        ) == [("raw", 1)]

    def test_strict_mode_reports_invalid_file_and_writes_nothing(self, spark, tmp_path):
        documents = make_documents(
            spark, document(STUDY_ROWS), document([HEADER, item("Egg", "ND")])
        )
        with pytest.raises(DataQualityError, match="in/2.docx.*bad_number"):
            publishing.publish(
                documents, str(tmp_path), intake=IntakeConfig(strict=True)
            )
        assert not list(tmp_path.iterdir())

    def test_per_document_releases_include_file_id(self, spark, tmp_path):
        documents = make_documents(
            spark, document(STUDY_ROWS[:3]), document(STUDY_ROWS[:2])
        )
        publishing.publish_separately(documents, str(tmp_path))
        output = VersionedOutput(spark, tmp_path)
        items = [
            (r["file_id"], r["TotalPercentile"])
            for r in read_published_records(output, "items")
        ]
        assert sorted(items) == [(1, 50), (1, 100), (2, 100)]
        methods = [
            (r["file_id"], r["CookingMethod"])
            for r in read_published_records(output, "summary")
        ]
        assert methods == [(1, "boiled"), (1, "roasted"), (2, "roasted")]

    def test_supports_custom_catalog_and_vocabulary(self, spark, tmp_path):
        catalog = Catalog((Measure("zinc", "Zn", True), Measure("iron", "Fe", False)))
        grid = [["Food", "Specification", "Fe", "Zn"], ["Fish", "Eel (smoked)", 2, 3]]
        documents = make_documents(spark, document(grid))
        intake = IntakeConfig(catalog=catalog)
        result = publishing.publish_summary(
            documents, str(tmp_path), ["smoked"], intake
        )
        assert collect_sorted(result.rows) == [("smoked", 1, 1, 5, 3, 2)]


class TestLoading:
    def test_quarantines_invalid_files_and_preserves_extra_columns(
        self, spark, tmp_path
    ):
        invalid_documents = {
            "unreadable": b"junk",
            "no_table": document(),
            "no_header": document([]),
            "duplicate_header": document([[*HEADER[1:], "CML"]]),
            "missing_column": document([[*HEADER[:-1], "argpyrimidine"], ["short"]]),
            "ragged_row": document([HEADER, item("a", "ND"), item("b")[:-1]]),
            "bad_number": document([HEADER, item("a"), item("b", "1d")]),
        }
        valid_document = document(
            [[*HEADER, "Note", "n"], [*item("", "-INF"), " dry ", 3]]
        )
        documents = make_documents(
            spark, *invalid_documents.values(), document([HEADER]), valid_document
        )
        result = ingestion.ingest(documents, str(tmp_path))
        quarantine = VersionedOutput(spark, tmp_path).read("quarantine")
        assert collect_sorted(quarantine, "file_id", "fault") == list(
            enumerate(invalid_documents, 1)
        )
        ingested = collect_sorted(result.rows, "specification", "cml", "note", "extras")
        assert ingested == [("", None, "dry", {"Note": "dry", "n": "3"})]

    def test_retry_after_failed_ledger_write_is_idempotent(
        self, spark, tmp_path, monkeypatch
    ):
        documents = make_documents(spark, document(STUDY_ROWS), b"")
        original_append = OutputVersion.append

        def fail_on_ledger_write(version, name, rows):
            if name == "ledger":
                raise InterruptedError
            original_append(version, name, rows)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(OutputVersion, "append", fail_on_ledger_write)
            ingestion.ingest_with_checkpoints(documents, str(tmp_path))
        for files_parsed in (2, 0):
            result = ingestion.ingest_with_checkpoints(documents, str(tmp_path))
            assert result.report == {"files_parsed": files_parsed}
            ledger = collect_sorted(result.rows, "status", "rows_stored")
            assert ledger == [("loaded", 8), ("unreadable", 0)]

    def test_restart_does_not_shuffle_file_content(
        self, spark, tmp_path, as_if_large, plans_run
    ):
        make_documents(spark, *[document(STUDY_ROWS)] * 4).write.parquet(
            f"{tmp_path}/files"
        )
        documents = spark.read.parquet(f"{tmp_path}/files")
        output_dir = f"{tmp_path}/output"
        ingestion.ingest_with_checkpoints(
            documents, output_dir, instalment_count=2, stop_after=1
        )
        assert ingestion.ingest_with_checkpoints(documents, output_dir).report == {
            "files_parsed": 2
        }
        shuffle_inputs = re.findall(r"\) Exchange\nInput.*", "".join(plans_run))
        assert shuffle_inputs and not any(
            "content" in columns for columns in shuffle_inputs
        )
        assert any("GreaterThanOrEqual(file_id,3)" in plan for plan in plans_run)

    def test_oversized_cell_span_invalidates_only_its_table(self, spark, tmp_path):
        def make_merged_cell(span):
            return word_files.cell("", f'<w:gridSpan w:val="{span}"/>')

        oversized_table = word_files.make_table_xml(make_merged_cell(999_999_999))
        header_cells = "".join(
            word_files.cell(word_files.make_paragraph_xml(text)) for text in HEADER
        )
        bodies = [
            word_files.table(STUDY_ROWS) + oversized_table,
            word_files.make_table_xml(header_cells, make_merged_cell(999_999_999)),
            word_files.make_table_xml(make_merged_cell(20_000) + header_cells),
        ]
        documents = make_documents(spark, *map(word_files.document_of, bodies))
        statuses = collect_sorted(
            IntakeConfig().check(documents).verdicts, "file_id", "status"
        )
        assert statuses == [(1, "sound"), (2, "ragged_row"), (3, "duplicate_header")]
        column_counts = collect_sorted(
            extraction.locate_tables(documents), "file_id", "column_count"
        )
        assert column_counts == [(1, 11), (2, 11), (3, 20_011)]
        cells = extraction.extract_cells(
            documents.where("file_id = 3"), str(tmp_path)
        ).rows
        assert collect_sorted(cells, "column_index", "cell_text") == list(
            enumerate([""] * 20_000 + HEADER)
        )

    def test_upsert_replaces_study_only_with_newer_valid_revision(
        self, spark, tmp_path
    ):
        def upsert_batch(*files):
            columns = ("file_id", "study_id", "modified_at", "content")
            batch_df = make_table(
                spark, "study_files", [dict(zip(columns, f)) for f in files]
            )
            return collect_sorted(
                editions.merge_editions(batch_df, str(tmp_path)).rows, "file_id"
            )

        first_batch = [
            (1, 10, make_date(2), document(STUDY_ROWS[:3])),
            (2, 20, make_date(2), document(STUDY_ROWS[:2])),
        ]
        stale_file = (3, 10, make_date(1), document(STUDY_ROWS))
        invalid_file = (4, 10, make_date(9), b"")
        assert upsert_batch(*first_batch) == [(1,), (1,), (2,)]
        assert upsert_batch(
            stale_file, invalid_file, (5, 20, make_date(2), document([HEADER]))
        ) == [(1,), (1,)]
        assert upsert_batch(*first_batch, invalid_file) == [(1,), (1,)]
        assert collect_sorted(
            VersionedOutput(spark, tmp_path).read("quarantine"), "file_id"
        ) == [(4,)]

    def test_extracts_selected_table_and_raises_in_strict_mode(self, spark, tmp_path):
        documents = make_documents(spark, document([["a"]], [["b", ""]]), b"")
        result = extraction.extract_cells(documents, str(tmp_path), table_index=1)
        assert collect_sorted(result.rows) == [(1, 1, 0, 0, "b"), (1, 1, 0, 1, "")]
        assert result.report["written"] == {"quarantine": 1}
        with pytest.raises(DataQualityError, match="in/2.docx"):
            extraction.extract_cells(documents, str(tmp_path), strict=True)


class TestComparing:
    def test_duplicates_require_same_rows_and_row_counts(self, spark):
        data_rows = [item("a", "1.50"), item("b", "-0"), item("c", "nan")]
        equivalent_rows = [item("c", "-inf"), item("b", 0), item(" a ", 1.5)]
        grids = [
            [HEADER, *data_rows],
            [[*row[::-1], "more"] for row in (HEADER, *equivalent_rows)],
            [HEADER, *data_rows, data_rows[0]],
            [HEADER, *data_rows, data_rows[1]],
            [HEADER, *data_rows[:2], item("c", 0)],
            [HEADER],
            [HEADER],
        ]
        duplicates_df = comparison.find_duplicate_documents(
            make_documents(spark, *map(document, grids))
        )
        expected = [
            (1, 1, "in/1.docx", 1, False, 2, 1, 3),
            (2, 1, "in/2.docx", 1, True, 2, 1, 3),
        ]
        assert collect_sorted(duplicates_df) == expected

    def test_deduplicates_latest_revisions(self, spark, either_size):
        old, new, withdrawn = (
            document([HEADER, item(name)]) for name in ("old", "new", "gone")
        )
        revisions = [
            (1, 1, old),
            (1, 3, new),
            (1, 4, b""),
            (2, 5, old),
            (3, 2, new),
            (4, 2, new),
            (5, 1, withdrawn),
            (5, 1, document([HEADER])),
        ]
        files = (
            {"study_id": s, "modified_at": make_date(d), "content": c}
            for s, d, c in revisions
        )
        validated = IntakeConfig().check(make_table(spark, "study_files", files))
        deduped = comparison.deduplicate_documents(validated, GLYCATION_CATALOG)
        assert collect_sorted(deduped.rows, "file_id", "specification") == [
            (4, "old"),
            (5, "new"),
        ]
        metrics = {"grids_pooled": 2, "grids_copied": 2, "rows_pooled": 2}
        assert deduped.report == validated.report | metrics

    def test_diff_skips_invalid_revisions(self, spark, either_size):
        first = [HEADER, item("kept", "-0"), item("zero", "nan"), item("twice", 2)]
        second = [
            HEADER,
            item("twice", 2),
            item("twice", 4),
            item("zero", 0),
            item("kept", 0),
        ]
        documents = make_documents(
            spark, document(first), b"", document(second), document([HEADER])
        )
        assert collect_sorted(
            comparison.diff_editions(documents).drop("study_id", "category")
        ) == [
            (3, 1, "twice", "changed", 1, 2, 2, 3),
            (3, 1, "zero", "changed", 1, 1, 0, 0),
            (4, 3, "kept", "removed", 1, 0, 0, None),
            (4, 3, "twice", "removed", 2, 0, 3, None),
            (4, 3, "zero", "removed", 1, 0, 0, None),
        ]
