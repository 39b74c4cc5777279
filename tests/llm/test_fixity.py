"""Tests for WARC writing and replica audits. All pages and file corruption are synthetic."""

import gzip
import io
import shutil
from datetime import UTC, datetime

import pytest

from assaygrid.llm import fixity, warc
from assaygrid.llm.corpus import SCHEMAS
from assaygrid.llm.fixity import audit_replicas, build_merkle_tree
from assaygrid.llm.warc import scan_spans, write_warc
from assaygrid.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_flaky_create_file,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted

CAPTURE_TIME = datetime(2024, 5, 6, tzinfo=UTC)


def records(file):
    """Yield the headers and content block of each WARC record, using only the standard library."""
    stream = io.BytesIO(gzip.decompress(file.read_bytes()))
    while version := stream.readline():
        lines = iter(stream.readline, b"\r\n")
        headers = dict(line.decode().rstrip().split(": ", 1) for line in lines)
        block = stream.read(int(headers["Content-Length"]))
        assert version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
        yield headers, block.decode()


def spans(file):
    return list(scan_spans(io.BytesIO(file.read_bytes())))


def corrupt_byte(file, offset):
    content = bytearray(file.read_bytes())
    content[offset] ^= 0xFF
    file.write_bytes(content)


def write_pages(spark, output_dir, ids):
    rows = [(n, f"https://example.org/{n}", make_random_text(n, 500)) for n in ids]
    write_warc(
        create_local_df(spark, rows, SCHEMAS["pages"]).coalesce(1),
        str(output_dir),
        CAPTURE_TIME,
        200_000,
    )


def tree_of(spark, archive_dir):
    build_merkle_tree(spark, str(archive_dir), f"{archive_dir}-tree")
    return f"{archive_dir}-tree"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write an intact archive and its Merkle tree, with several files of several offset ranges each."""
    archive_dir = tmp_path_factory.mktemp("warc") / "sound copy"
    write_pages(spark, archive_dir, range(600))
    return archive_dir, tree_of(spark, archive_dir)


def test_edge_case_pages_produce_valid_warc_records(spark, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, "WARC/1.1\r\n\r\n", make_random_text(0, 200_000)]
    rows = [(n, f"https://example.org/{n}", body) for n, body in enumerate(bodies)]
    bad_url_rows = [
        (None, None, "x"),
        (99, "https://example.org/é \r\nInjected: 1", "y"),
    ]
    pages = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[4], *bad_url_rows], SCHEMAS["pages"])
    )
    files = write_warc(pages, str(tmp_path), CAPTURE_TIME).collect()
    actual = [record for file in files for record in records(tmp_path / file.file)]
    expected = [(url, body or "") for _, url, body in [*rows, rows[4]]]
    expected += [
        ("about:blank", "x"),
        ("https://example.org/%C3%A9%20%0D%0AInjected:%201", "y"),
    ]
    assert_same_rows(
        [(headers["WARC-Target-URI"], block) for headers, block in actual], expected
    )
    ids = [headers["WARC-Record-ID"] for headers, _ in actual]
    assert len(set(ids)) == len(ids) == sum(file.n_records for file in files)
    assert ids == [
        span.record_id for file in files for span in spans(tmp_path / file.file)
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path), CAPTURE_TIME)


def test_task_retries_write_identical_files(spark, archive, tmp_path, monkeypatch):
    def read_files(archive_dir):
        return {file.name: file.read_bytes() for file in archive_dir.glob("*.warc.gz")}

    monkeypatch.setattr(warc, "create_file", make_flaky_create_file())
    write_pages(spark, tmp_path, reversed(range(600)))
    assert read_files(tmp_path) == read_files(archive[0])


def test_audit_locates_every_fault_type(spark, archive, tmp_path, either_size):
    intact_dir, intact_tree = archive
    replica_dir = shutil.copytree(intact_dir, tmp_path / "copy")
    files = sorted(replica_dir.glob("*.warc.gz"))
    original_spans = [spans(file) for file in files]
    corrupt_byte(files[0], original_spans[0][50].offset + 200)
    # The timestamp of a gzip member is not covered by its checksum.
    corrupt_byte(files[1], original_spans[1][7].offset + 4)
    files[2].write_bytes(files[2].read_bytes()[: original_spans[2][-2].offset + 30])
    files[-1].write_bytes(b"")

    def make_fault_row(file_index, span, fault_type, length=None):
        location = files[file_index].name, span.offset, length or span.length
        return "copy", *location, fault_type, span.record_id, "second"

    expected = [
        make_fault_row(0, original_spans[0][50], "damaged"),
        make_fault_row(1, original_spans[1][7], "altered"),
        make_fault_row(2, original_spans[2][-2], "damaged", 30),
        make_fault_row(2, original_spans[2][-1], "missing"),
        *(make_fault_row(-1, span, "missing") for span in original_spans[-1]),
    ]
    trees = {
        "copy": tree_of(spark, replica_dir),
        "second": intact_tree,
        "third": intact_tree,
    }
    assert_same_rows(collect_sorted(audit_replicas(spark, trees)), expected)


def test_audit_visits_only_mismatched_subtrees(spark, archive, tmp_path, monkeypatch):
    intact_dir, intact_tree = archive
    replica_dir = shutil.copytree(intact_dir, tmp_path / "copy")
    file = min(replica_dir.glob("*.warc.gz"))
    first_range_count = sum(span.offset < 2**16 for span in spans(file))
    corrupt_byte(file, 500)
    monkeypatch.setattr(
        fixity, "_judge_records", lambda visited_df, _: visited_df.count()
    )
    assert audit_replicas(spark, {"a": intact_tree, "b": intact_tree}) == 0
    assert (
        audit_replicas(spark, {"a": intact_tree, "b": tree_of(spark, replica_dir)})
        == 2 * first_range_count
    )


def test_empty_archive(spark, archive, tmp_path):
    empty_df = create_local_df(spark, [], SCHEMAS["pages"])
    assert write_warc(empty_df, str(tmp_path / "empty"), CAPTURE_TIME).isEmpty()
    tree = tree_of(spark, tmp_path / "empty")
    assert audit_replicas(spark, {"a": tree, "b": tree}).collect() == []
    faults = collect_sorted(
        audit_replicas(spark, {"a": tree, "b": archive[1]}), "replica", "fault"
    )
    assert faults == [("a", "missing")] * 600
