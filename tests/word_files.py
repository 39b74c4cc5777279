"""Made-up Word documents, and a plain single-machine reading of them to compare against."""

import io
import math
import re
import zipfile
from collections.abc import Sequence
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

import pandas as pd

from assaygrid.catalog import (
    COOKING_METHODS,
    GLYCATION_CATALOG,
    SCORE_PREFIXES,
    SUM_COLUMNS,
)

HEADER = GLYCATION_CATALOG.required_headings
_NAMESPACE = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
_NUMBER_PATTERN = re.compile(
    r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)", re.ASCII | re.I
)

# An invented study; these are not real concentrations.
STUDY_ROWS = [
    HEADER,
    ["Meat", "Pork (roasted)", 20, 10, 2, 4, 1, 2, 20, 1, 0],
    ["Cereal", "Rice (boiled)", 4, 2, 0.5, 1, 0.25, 0, 2, 0.25, 0],
    ["Cereal", "Noodle (boiled)", 8, 4, 1, 1, 0.5, 1, 4, 0.5, 0],
    ["Dairy", "Milk (UHT)", 3, 3, 0, 1, 0, 1, 2, 0, 0],
    ["Meat", "Beef (lean, boiled)", 10, 8, 1, 2, 1, 1, 6, 1, 0],
    ["Dairy", "Crème fraîche", 2, 1, 0, 0, 0, 0, 2, 0, 0],
    ["Meat", "Duck (Roasted)", 15, 10, 2, 3, 2, 1, 5, 1, 1],
    ["Fruit", "Pear (raw)", 1, "nan", 0, 0, 0, 0, 0, 0, 0],
]


def item(name: str, cml: object = 1) -> list:
    """A body row whose total is its first measure."""
    return ["Meat", name, cml, *[0] * 8]


def make_paragraph_xml(text: object) -> str:
    return f'<w:p><w:r><w:t xml:space="preserve">{escape(str(text))}</w:t></w:r></w:p>'


def cell(content: str, properties: str = "") -> str:
    return f"<w:tc><w:tcPr>{properties}</w:tcPr>{content}</w:tc>"


def make_table_xml(*rows: str) -> str:
    return "<w:tbl>" + "".join(f"<w:tr>{row}</w:tr>" for row in rows) + "</w:tbl>"


def table(grid: Sequence[Sequence]) -> str:
    return make_table_xml(
        *("".join(cell(make_paragraph_xml(text)) for text in row) for row in grid)
    )


def make_zip(name: str, text: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr(name, text)
    return buffer.getvalue()


def document_of(body: str) -> bytes:
    xml = f'<w:document xmlns:w="{_NAMESPACE}"><w:body>{body}</w:body></w:document>'
    return make_zip("word/document.xml", xml)


def document(*grids: Sequence[Sequence]) -> bytes:
    return document_of("".join(map(table, grids)))


def read_plainly(content: bytes) -> list[list[list[str]]] | None:
    """A document's tables, read with another XML library than the one under test."""
    try:
        xml = zipfile.ZipFile(io.BytesIO(content)).read("word/document.xml")
        (body,) = _find_children(minidom.parseString(xml).documentElement, "body")
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return None
    grids = []
    for element in _find_children(body, "tbl"):
        grid = []
        for row in _find_children(element, "tr"):
            texts = []
            for box in _find_children(row, "tc"):
                marks = {
                    mark.localName: mark.getAttribute("w:val")
                    for holder in _find_children(box, "tcPr")
                    for mark in holder.childNodes
                }
                text = "\n".join(map(_text, _find_children(box, "p"))).strip()
                if marks.get("vMerge") in ("", "continue"):
                    text = grid[-1][len(texts)]
                texts += [text] * int(marks.get("gridSpan", 1))
            grid.append(texts)
        grids.append(grid)
    return grids


def fault_of(grids: list | None) -> str | None:
    if not grids:
        return "unreadable" if grids is None else "no_table"
    if not grids[0]:
        return "no_header"
    header, *body = grids[0]
    measures = (
        text
        for row in body
        for h, text in zip(header, row)
        if h in GLYCATION_CATALOG.headings
    )
    faults = {
        "duplicate_header": len(set(header)) < len(header),
        "missing_column": not set(HEADER) <= set(header),
        "ragged_row": any(len(row) != len(header) for row in body),
        "bad_number": not all(map(_NUMBER_PATTERN.fullmatch, measures)),
    }
    return next((fault for fault, applies in faults.items() if applies), None)


def extract_valid_rows(files: pd.DataFrame) -> pd.DataFrame:
    """The typed rows, with sums and methods, of files that have ``grids`` and no ``fault``."""
    rows = []
    for file in files[files.fault.isna()].itertuples():
        header, *body = file.grids[0]
        for row_index, texts in enumerate(body, 1):
            cells = dict(zip(header, texts))
            name = cells["Specification"]
            row = {
                "file_id": file.file_id,
                "row_index": row_index,
                "study_id": file.study_id,
            }
            row |= {
                "food": cells["Food"],
                "specification": name,
                "note": cells.get("Note"),
            }
            for measure in GLYCATION_CATALOG.measures:
                amount = float(cells[measure.heading])
                row[measure.column] = amount if math.isfinite(amount) else None
            for total, group in GLYCATION_CATALOG.groups.items():
                row[total] = 0.0
                for column in group:
                    row[total] += row[column] or 0.0
            methods = (
                method for method in COOKING_METHODS if name.endswith(f" ({method})")
            )
            rows.append(row | {"cooking_method": next(methods, None)})
    return pd.DataFrame(rows)


def scored(rows: pd.DataFrame) -> pd.DataFrame:
    items = rows.assign(category=rows.food, food=rows.specification)
    items = items.sort_values(["category", "food", "file_id", "row_index"])
    for total, prefix in SCORE_PREFIXES.items():
        values = items[total].to_numpy()
        ranks = [
            (values < value).sum() + ((values == value).sum() + 1) / 2
            for value in values
        ]
        deviation = values.std(ddof=1) if values.min() < values.max() else math.nan
        items[f"{prefix}_percentile"] = [100 * rank / len(values) for rank in ranks]
        items[f"{prefix}_zscore"] = (values - values.mean()) / deviation
    return items.assign(sort_no=range(1, len(items) + 1))


def summarise_rows(rows: pd.DataFrame) -> pd.DataFrame:
    summary = []
    for sort_no, method in enumerate(
        sorted(set(rows.cooking_method.dropna()), key=str.lower), 1
    ):
        own = rows[rows.cooking_method == method]
        counts = {"item_count": len(own), "study_count": own.study_id.nunique()}
        averages = {f"avg_{total}": own[total].mean() for total in SUM_COLUMNS}
        summary.append(
            {"cooking_method": method, "sort_no": sort_no} | counts | averages
        )
    return pd.DataFrame(summary)


def _find_children(node: minidom.Element, name: str) -> list[minidom.Element]:
    return [child for child in node.childNodes if child.localName == name]


def _text(node: minidom.Node) -> str:
    if node.nodeType == node.TEXT_NODE:
        return node.data
    return {"tab": "\t", "br": "\n"}.get(node.localName) or "".join(
        map(_text, node.childNodes)
    )
