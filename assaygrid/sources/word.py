"""Extract table rows from Word documents. Each file is parsed once, in the task that reads it."""

import io
import lzma
import re
import zipfile
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain, repeat
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, regexp_replace, when, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from assaygrid.sources.files import read_files

# (first grid column, column span, text)
Cell = tuple[int, int, str | None]
Table = list[list[Cell]]

_WORD_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
_ROW = f"{_WORD_NS}tr"
_CELL = f"{_WORD_NS}tc"
_CELL_PROPERTIES = f"{_WORD_NS}tcPr"
_PARAGRAPH = f"{_WORD_NS}p"
_TEXT = f"{_WORD_NS}t"
_BREAK = f"{_WORD_NS}br"
_TEXT_CONTAINER_TAGS = {f"{_WORD_NS}r", f"{_WORD_NS}hyperlink"}
# The character that each empty run element represents.
_RUN_TAG_TO_CHAR = {
    f"{_WORD_NS}tab": "\t",
    f"{_WORD_NS}ptab": "\t",
    f"{_WORD_NS}cr": "\n",
    f"{_WORD_NS}noBreakHyphen": "-",
}
# Exceptions raised by corrupt archives, compressed streams and XML.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_POSITION_COLUMNS = "table_count int, table_index int, row_index bigint"
_CELLS_PER_CHUNK = 256
_BATCH_ROWS = 4096


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.docx`` files under a folder into the ``study_files`` schema.

    IDs are path hashes. Files in the same subfolder are editions of the same study.
    """
    return read_files(spark, folder, "*.docx").select(
        xxhash64("path").alias("file_id"),
        xxhash64(regexp_replace("path", "/[^/]*$", "")).alias("study_id"),
        col("path").alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def scan_tables(documents: DataFrame, table_index: int | None = None) -> DataFrame:
    """Explode each document's ``content`` into rows with headers, for all tables or just one.

    A document that yields no rows gets a placeholder row with a null ``row_index`` and the reason
    in ``absence``: ``unreadable``, ``no_table`` or, for an empty table, ``no_header``.

    ``column_count`` is the header's full width. In ``header`` and ``cells``, a span that exceeds
    the header's cell count by hundreds of columns is truncated: such a table has a duplicate
    header name or a ragged row either way.
    """
    columns_ddl = "header array<string>, cells array<string>, column_count bigint"
    return _scan_documents(documents, table_index, _iter_rows_with_header, columns_ddl)


def scan_cells(documents: DataFrame, table_index: int | None = None) -> DataFrame:
    """Like :func:`scan_tables`, but without headers and without truncating wide rows.

    Each row is split into chunks of bounded size, each with its ``first_column`` and ``cells``.
    """
    return _scan_documents(
        documents,
        table_index,
        _iter_row_chunks,
        "first_column int, cells array<string>",
    )


def parse_tables(content: bytes) -> list[Table] | None:
    """Parse the tables in a document's body. Return None if its zip or XML is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            with archive.open("word/document.xml") as xml:
                # Parse and clear each row at its end tag, so the full tree is never in memory.
                cells_by_row = {}
                events = ElementTree.iterparse(xml)
                for _, element in events:
                    if element.tag == _ROW:
                        cells_by_row[element] = _parse_row_cells(element)
                        element.clear()
    except _CORRUPT_FILE_ERRORS:
        return None
    tables = events.root.iterfind(f"{_WORD_NS}body/{_WORD_NS}tbl")
    return [
        _fill_merged_cells([cells_by_row[row] for row in table.findall(_ROW)])
        for table in tables
    ]


def iter_row_texts(row: list[Cell]) -> Iterator[str]:
    """Lazily yield the text of each column in a row, repeating cells across their spans."""
    return chain.from_iterable(repeat(text, span) for _, span, text in row)


def _scan_documents(
    documents: DataFrame, table_index: int | None, lay_out: Callable, columns_ddl: str
) -> DataFrame:
    if table_index is not None and table_index < 0:
        raise ValueError("Tables are numbered from 0")
    row_schema = StructType.fromDDL(f"{_POSITION_COLUMNS}, {columns_ddl}")
    row_type = to_arrow_type(row_schema)
    extract_rows = partial(_iter_document_rows, table_index, lay_out, len(row_schema))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(["content"])
            indexed_rows = (
                (doc_index, row)
                for doc_index, content in enumerate(batch["content"])
                for row in extract_rows(content.as_py() or b"")
            )
            for chunk in batched(indexed_rows, _BATCH_ROWS):
                doc_indices, rows = zip(*chunk)
                arrays = (
                    passthrough.take(list(doc_indices)).columns
                    + pa.array(rows, row_type).flatten()
                )
                yield pa.record_batch(
                    arrays, names=passthrough.schema.names + row_type.names
                )

    absence_reason = (
        when(isnull("table_count"), "unreadable")
        .when(col("table_count") <= (table_index or 0), "no_table")
        .when(isnull("row_index"), "no_header")
    )
    output_schema = StructType([*documents.drop("content").schema, *row_schema])
    return documents.mapInArrow(scan_batches, output_schema).withColumn(
        "absence", absence_reason
    )


def _iter_document_rows(
    table_index: int | None, lay_out: Callable, width: int, content: bytes
) -> Iterator[tuple]:
    tables = parse_tables(content)
    table_count = None if tables is None else len(tables)
    rows = (
        (table_count, index, *row)
        for index, table in enumerate(tables or [])
        if table and table_index in (None, index)
        for row in lay_out(table)
    )
    yield next(rows, (table_count, *[None] * (width - 1)))
    yield from rows


def _iter_rows_with_header(table: Table) -> Iterator[tuple]:
    max_span = len(table[0]) + _CELLS_PER_CHUNK

    def expand_spans(row: list[Cell]) -> list[str]:
        return [text for _, span, text in row for _ in range(min(span, max_span))]

    header = expand_spans(table[0])
    column_count = sum(span for _, span, _ in table[0])
    return (
        (index, header, expand_spans(row), column_count)
        for index, row in enumerate(table)
    )


def _iter_row_chunks(table: Table) -> Iterator[tuple]:
    for row_index, row in enumerate(table):
        for chunk_index, chunk in enumerate(
            batched(iter_row_texts(row), _CELLS_PER_CHUNK)
        ):
            yield row_index, chunk_index * _CELLS_PER_CHUNK, chunk


def _parse_row_cells(row: ElementTree.Element) -> list[Cell]:
    """Parse a row's cells. The text is None for a cell that continues a vertical merge."""
    cells = []
    column = _count(_parse_properties(row.find(f"{_WORD_NS}trPr")).get("gridBefore"))
    for cell in row.findall(_CELL):
        properties = _parse_properties(cell.find(_CELL_PROPERTIES))
        span = _count(properties.get("gridSpan")) or 1
        text = None
        if properties.get("vMerge", "restart") == "restart":
            text = "\n".join(map(_extract_text, cell.findall(_PARAGRAPH))).strip()
        cells.append((column, span, text))
        column += span
    return cells


def _count(value: str | None) -> int:
    """Parse a property value as a column count. Return 0 if it is missing or invalid."""
    return int(value) if value and re.fullmatch(r"[0-9]{1,9}", value) else 0


def _parse_properties(properties: ElementTree.Element | None) -> dict[str, str | None]:
    if properties is None:
        return {}
    return {
        prop.tag.removeprefix(_WORD_NS): prop.get(f"{_WORD_NS}val")
        for prop in properties
    }


def _extract_text(element: ElementTree.Element) -> str:
    text = ""
    for child in element:
        tag = child.tag
        if tag in _TEXT_CONTAINER_TAGS:
            text += _extract_text(child)
        elif tag == _TEXT:
            text += child.text or ""
        elif tag == _BREAK:
            text += "" if child.get(f"{_WORD_NS}type") in ("page", "column") else "\n"
        else:
            text += _RUN_TAG_TO_CHAR.get(tag, "")
    return text


def _fill_merged_cells(rows: Table) -> Table:
    table, previous_row = [], []
    for row in rows:
        filled_row = []
        for cell in row:
            filled_row += (
                [cell]
                if cell[2] is not None
                else _iter_cells_above(previous_row, *cell[:2])
            )
        table.append(previous_row := filled_row)
    return table


def _iter_cells_above(
    previous_row: list[Cell], start: int, span: int
) -> Iterator[Cell]:
    """Yield the previous row's cells clipped to a column range, filling gaps with empty text."""
    end = start + span
    index = bisect_right(previous_row, start, key=lambda cell: cell[0] + cell[1])
    while start < end:
        column, width, text = (
            previous_row[index] if index < len(previous_row) else (end, 0, "")
        )
        is_covered = column <= start
        stop = min(column + width if is_covered else column, end)
        yield start, stop - start, text if is_covered else ""
        start, index = stop, index + is_covered
