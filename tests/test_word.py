"""Tests for extracting tables from Word documents."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaygrid.sources.word import (
    parse_tables,
    read_documents,
    iter_row_texts,
    scan_tables,
)
from tests.support import make_table, collect_sorted
from tests.word_files import (
    STUDY_ROWS,
    make_zip,
    cell,
    document,
    document_of,
    make_paragraph_xml,
    table,
    make_table_xml,
)


def parse_single_table(*rows: str) -> list[list[str]]:
    (grid,) = parse_tables(document_of(make_table_xml(*rows)))
    return [list(iter_row_texts(row)) for row in grid]


def test_cell_text_includes_runs_links_tabs_and_breaks():
    first_paragraph = (
        "<w:p><w:pPr><w:tabs><w:tab/></w:tabs></w:pPr><w:r><w:t>Ri</w:t></w:r>"
        "<w:hyperlink><w:r><w:t>ce</w:t><w:tab/><w:t>a</w:t><w:br/></w:r></w:hyperlink>"
        '<w:r><w:t>b</w:t><w:br w:type="page"/><w:noBreakHyphen/></w:r></w:p>'
    )
    assert parse_single_table(
        cell(first_paragraph + make_paragraph_xml("c\u3000 "))
    ) == [["Rice\ta\nb-\nc"]]


def test_merged_cells_repeat_their_text():
    span_xml = '<w:gridSpan w:val="2"/>'
    grid = parse_single_table(
        cell(make_paragraph_xml("a"), span_xml + '<w:vMerge w:val="restart"/>')
        + cell(make_paragraph_xml("b")),
        cell(make_paragraph_xml("hidden"), span_xml + "<w:vMerge/>")
        + cell(make_paragraph_xml("c")),
        '<w:trPr><w:gridBefore w:val="2"/></w:trPr>'
        + cell("", '<w:vMerge w:val="continue"/>'),
    )
    assert grid == [["a", "a", "b"], ["a", "a", "c"], ["c"]]


def test_vertical_merge_copies_each_column_from_previous_row():
    top_row = '<w:trPr><w:gridBefore w:val="1"/></w:trPr>' + cell(
        make_paragraph_xml("a")
    )
    top_row += cell(make_paragraph_xml("b"), '<w:gridSpan w:val="2"/>')
    bottom_row = cell("", '<w:gridSpan w:val="5"/><w:vMerge/>')
    assert parse_single_table(top_row, bottom_row)[1] == ["", "a", "b", "b", ""]


@pytest.mark.parametrize("span", ["2.0", "-3", "0", "", "x", "9" * 5000], ids=len)
def test_invalid_grid_span_defaults_to_one(span):
    assert parse_single_table(
        cell(make_paragraph_xml("a"), f'<w:gridSpan w:val="{span}"/>')
    ) == [["a"]]


def test_nested_tables_are_ignored():
    assert parse_single_table(
        cell(make_paragraph_xml("outer") + table([["inner"]]))
    ) == [["outer"]]


# These files are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"plain text",
        document(STUDY_ROWS)[:-30],
        make_zip("other.xml", "<a/>"),
        make_zip("word/document.xml", "<a><b></a>"),
    ],
    ids=["empty", "text", "cut off", "no document", "bad xml"],
)
def test_parse_tables_returns_none_for_corrupt_files(content):
    assert parse_tables(content) is None


@settings(max_examples=300, database=None, derandomize=True, deadline=None)
@given(st.integers(0, len(document(STUDY_ROWS)) - 1), st.integers(0, 255))
def test_single_byte_corruption_does_not_raise(position, value):
    content = bytearray(document(STUDY_ROWS))
    content[position] = value
    assert parse_tables(bytes(content)) in (None, parse_tables(document(STUDY_ROWS)))


def test_scan_tables_reports_reason_for_documents_without_rows(spark):
    contents = [
        b"",
        document([["a"]]),
        document([["a"]], []),
        document([["a"]], [["b"], ["c"]]),
    ]
    documents_df = make_table(
        spark, "study_files", [{"content": content} for content in contents]
    )
    assert collect_sorted(
        scan_tables(documents_df, 1), "file_id", "absence", "header", "cells"
    ) == [
        (1, "unreadable", None, None),
        (2, "no_table", None, None),
        (3, "no_header", None, None),
        (4, None, ["b"], ["b"]),
        (4, None, ["b"], ["c"]),
    ]


def test_read_documents_returns_each_document_once_including_empty_files(
    spark, tmp_path
):
    study_dir = tmp_path / "étude 1+%20"
    study_dir.mkdir()
    (study_dir / "full [1].docx").write_bytes(b"x")
    (study_dir / "empty.docx").write_bytes(b"")
    (study_dir / "notes.txt").write_bytes(b"y")
    (study_dir / "empty.txt").write_bytes(b"")
    (study_dir / "_hidden.docx").write_bytes(b"")
    documents_df = read_documents(spark, str(tmp_path))
    assert collect_sorted(documents_df, "file_path", "content") == [
        (f"file:{study_dir}/empty.docx", b""),
        (f"file:{study_dir}/full [1].docx", b"x"),
    ]
    assert documents_df.select("study_id").distinct().count() == 1


def test_read_documents_rejects_local_directory_in_ascii_locale(spark, tmp_path):
    original_encoding = spark._jvm.System.setProperty(
        "sun.jnu.encoding", "ANSI_X3.4-1968"
    )
    try:
        with pytest.raises(RuntimeError, match="LANG=C.UTF-8"):
            read_documents(spark, str(tmp_path))
    finally:
        spark._jvm.System.setProperty("sun.jnu.encoding", original_encoding)
