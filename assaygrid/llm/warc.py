"""Write pages as WARC files, and split such files into records while tolerating corruption.

Files are WARC/1.1 with one gzip member per record, so that a record can be read from its offset.
"""

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from assaygrid.llm.workers import sanitize_text
from assaygrid.sources.files import Folder
from assaygrid.sources.task_files import create_file

WARC_SUFFIX = ".warc.gz"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 2**13
_RECORD_ID_PATTERN = re.compile(
    rb"^WARC-Record-ID:\s*(\S+)", re.IGNORECASE | re.MULTILINE
)
_FILE_LIST_DDL = "file string, n_records bigint, n_bytes bigint"


class Span(NamedTuple):
    """A byte range of a file and the SHA-256 of its raw bytes. ``record_id`` is None if corrupt."""

    offset: int
    length: int
    digest: bytes
    record_id: str | None


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = 2**30,
    compression_level: int = 1,
) -> DataFrame:
    """Write each row's ``html`` as a resource record in a new folder, and return the file manifest.

    There is no shuffle: each partition writes its own files in ``page_id`` order, rolling over once
    a file reaches ``file_bytes``. The manifest is written last, to ``manifest``. Null HTML becomes
    an empty record, and a null or empty ``url`` becomes ``about:blank``. Duplicate rows are all
    written, each with its own record id. Empty input produces no WARC files. Other columns are
    ignored.
    """
    spark = pages.sparkSession
    folder = Folder(spark, folder).require_empty().qualified()
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = coalesce(col("html").cast("binary"), lit(b""))
    # Sort deterministically so that a retried task writes identical bytes.
    ordered = pages.select(
        "page_id", sanitize_text("url").alias("url"), body.alias("body")
    )
    ordered = ordered.sortWithinPartitions("page_id", xxhash64("url", "body")).drop(
        "page_id"
    )
    write_partition = partial(_write_files, folder, date, file_bytes, compression_level)
    ordered.mapInArrow(write_partition, _FILE_LIST_DDL).write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.schema(_FILE_LIST_DDL).parquet(f"{folder}/manifest")


def scan_spans(file: BinaryIO) -> Iterator[Span]:
    """Split a file into valid records and the corrupt ranges between them, in constant memory.

    A record is valid if its gzip member passes its checksum and begins with a WARC header.
    """
    size, offset = file.seek(0, 2), 0
    while offset < size:
        span = _read_record(file, offset) or _read_corrupt_span(file, offset, size)
        yield span
        offset += span.length


def _write_files(
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in zip(batch["url"], batch["body"]))
    for file_index, first_page in enumerate(pages):
        name = (
            f"part-{TaskContext.get().partitionId():08d}-{file_index:04d}{WARC_SUFFIX}"
        )
        with create_file(f"{folder}/{name}") as file:
            for count, (url, body) in enumerate(chain([first_page], pages), 1):
                record = _format_record(
                    url.as_py(), body.as_py(), date, f"{name}/{count}"
                )
                file.write(zlib.compress(record, level, _GZIP_WBITS))
                if (size := file.tell()) >= file_bytes:
                    break
        yield pa.record_batch({"file": [name], "n_records": [count], "n_bytes": [size]})


def _format_record(url: str, body: bytes, date: str, location: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {date} {digest} {location}")
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{record_id.urn}>\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Target-URI: {quote(url, string.punctuation) or 'about:blank'}\r\n"
        f"WARC-Block-Digest: sha1:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(body)}\r\n\r\n"
    )
    return b"".join([header.encode(), body, b"\r\n\r\n"])


def _read_record(file: BinaryIO, offset: int) -> Span | None:
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    digest = hashlib.sha256()
    length = 0
    head = b""
    while not decompressor.eof:
        compressed = file.read(_READ_BYTES)
        try:
            content = decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed:
            return None
        if len(head) < _READ_BYTES:
            head += content
        consumed = len(compressed) - len(decompressor.unused_data)
        digest.update(compressed[:consumed])
        length += consumed
    if not head.startswith(b"WARC/"):
        return None
    match = _RECORD_ID_PATTERN.search(head.partition(b"\r\n\r\n")[0])
    return Span(
        offset,
        length,
        digest.digest(),
        match[1].decode(errors="replace") if match else "",
    )


def _read_corrupt_span(file: BinaryIO, offset: int, size: int) -> Span:
    """Return the span from ``offset`` to the next valid record or the end of the file."""
    starts = _find_gzip_member_offsets(file, offset + 1, size)
    end = next((start for start in starts if _read_record(file, start)), size)
    digest = hashlib.sha256()
    file.seek(offset)
    for start in range(offset, end, _READ_BYTES):
        digest.update(file.read(min(_READ_BYTES, end - start)))
    return Span(offset, end - offset, digest.digest(), None)


def _find_gzip_member_offsets(file: BinaryIO, offset: int, size: int) -> Iterator[int]:
    for start in range(offset, size, _READ_BYTES):
        file.seek(start)
        block = file.read(_READ_BYTES + len(_GZIP_MAGIC) - 1)
        yield from (start + match.start() for match in re.finditer(_GZIP_MAGIC, block))
