"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from assaygrid.cli import main
from tests.word_files import STUDY_ROWS, document


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args):
        main([*map(str, args), "--output", str(tmp_path / "output")])
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_publish_from_folder(run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "study.docx").write_bytes(document([["cover"]], STUDY_ROWS))
    with pytest.raises(SystemExit, match="study.docx was rejected: missing_column"):
        run("publish", "--folder", input_dir, "--strict")
    result = run("publish", "--folder", input_dir, "--table-index", 1)
    assert result["report"]["written"] == {"items": 8, "summary": 4, "quarantine": 0}
    assert Path(result["tables"]["items"][0]).is_dir()


def test_publish_distinct_deduplicates_studies(run, tmp_path):
    for sender in ("first", "second"):
        (tmp_path / "inbox" / sender).mkdir(parents=True)
        (tmp_path / "inbox" / sender / "study.docx").write_bytes(document(STUDY_ROWS))
    report = run("publish", "--folder", tmp_path / "inbox", "--distinct")["report"]
    assert (report["grids_copied"], report["written"]["items"]) == (1, 8)


def test_lists_and_runs_queries(run, tables, capsys):
    main(["list"])
    assert "measure_ranges: How often" in capsys.readouterr().out
    result = run("query", "measure_ranges", "--tables", tables)
    assert result["report"]["written"] == {"measure_ranges": 9}
