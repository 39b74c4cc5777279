"""A full set of input tables built from the edge cases that their schemas allow.

All data is synthetic, and much of it is deliberately malformed.
"""

import json
import random
from datetime import datetime

from assaygrid.catalog import COOKING_METHODS, GLYCATION_CATALOG
from tests.support import INF, NAN, make_date
from tests.word_files import HEADER, STUDY_ROWS, document

_BASE_NAMES = [
    "Egg",
    "egg",
    "",
    " ",
    "É",
    "É",
    "𠮷",
    "Ｚ",
    "a%_\\b",
    'a "b"',
    "a\nb",
    "a (raw)",
]
_NAME_SUFFIXES = [
    " (raw)",
    " (UHT)",
    " (boiled)",
    " (lean, boiled)",
    " (Raw) ",
    "(raw)",
    " ()",
    "",
]
NAMES = [base + suffix for base in _BASE_NAMES for suffix in _NAME_SUFFIXES] + [
    "Food",
    "x" * 5000 + " (raw)",
]
CATEGORIES = ["Eggs", "eggs", "Eggs ", "", None, "𠮷", "Ｚ"]
_SEARCH_TERMS = [
    None,
    "",
    " ",
    "EGG",
    "egg (",
    "%",
    "\\",
    '"',
    '""',
    '"b" raw',
    "é",
    "\n",
    "x" * 40,
]
_TIMESTAMPS = [
    make_date(1),
    datetime(2024, 1, 31, 23, 59, 59),
    make_date(1, 2),
    datetime(1969, 12, 31, 23),
]
_NUMERIC_CELL_TEXTS = ["1", " 2.50 ", "-0", ".5", "5.", "1e999", "NaN", "-inf", "+1E-3"]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return partially populated edge-case rows for each input table."""
    rng = random.Random(7)
    documents = b"", document(), document(STUDY_ROWS), document(STUDY_ROWS[:3])
    return make_config_rows() | {
        "study_files": [{"content": content} for content in documents],
        "forwarded_files": [
            {"file_id": n, "content": document(STUDY_ROWS)} for n in (1, 8, 9)
        ],
        "embedding_replies": [
            {"model": "", "text": text, "status": 200, "body": text}
            for text in _SEARCH_TERMS
        ],
        "grid_rows": _make_grid_rows(rng),
        "measurements": [
            _make_measurement(rng) | {"row_id": n} for n in range(-300, 600)
        ],
        "measurement_changes": [_make_change(rng, n) for n in range(-20, 300)] * 2,
        "embedding_cache": [
            _make_cache_entry(rng, text)
            for text in (NAMES + CATEGORIES + _SEARCH_TERMS) * 6
        ],
        "published_files": _make_published_files(rng),
        "view_requests": [_request(rng, n) for n in range(400)] * 2,
    }


def make_config_rows() -> dict[str, list[dict]]:
    """Return the measure catalog and cooking method rows in reverse order."""
    measures = [
        vars(measure) | {"measure": measure.column, "measure_order": order}
        for order, measure in enumerate(GLYCATION_CATALOG.measures)
    ]
    methods = [
        {"cooking_method": m, "match_order": n} for n, m in enumerate(COOKING_METHODS)
    ]
    return {"measure_catalog": measures[::-1], "cooking_methods": methods[::-1]}


def _make_measurement(rng: random.Random) -> dict:
    special_values = [None, NAN, INF, -INF, 0.0, -0.0]
    amounts = rng.choice(
        [
            special_values,
            [1.005],
            [*special_values, -1.5, 0.1, 0.25, 7.0, rng.random() * 20],
        ]
    )
    scale = 1024 if rng.random() < 0.02 else 1
    values = {column: rng.choice(amounts) for column in GLYCATION_CATALOG.columns}
    return {column: value and value * scale for column, value in values.items()} | {
        "study_id": rng.choice([0, rng.randrange(-9, 30)]),
        "food": rng.choice(CATEGORIES),
        "specification": rng.choice(["Egg (raw)", None, *rng.sample(NAMES, 3)]),
        "reported_at": rng.choice([None, *_TIMESTAMPS]),
        "received_at": rng.choice(_TIMESTAMPS),
    }


def _make_change(rng: random.Random, change_id: int) -> dict:
    return _make_measurement(rng) | {
        "change_id": change_id,
        "row_id": rng.choice([0, rng.randrange(550, 650)]),
        "changed_at": rng.choice(_TIMESTAMPS),
        "kind": rng.choice(["upsert", "upsert", "upsert", "delete", "Upsert", ""]),
    }


def _make_cache_entry(rng: random.Random, text: str | None) -> dict:
    model, dimensions = rng.choice(
        [("enc-large", 64), ("enc-small", 8)] * 3 + [("", 2), ("a/b", 1)]
    )
    valid = [rng.gauss(0, 5) for _ in range(dimensions)]
    duplicate = [1.0] + [0.0] * (dimensions - 1)
    invalid = rng.choice(
        [
            None,
            [],
            valid[1:],
            [0.0] * dimensions,
            [NAN] * dimensions,
            [None] * dimensions,
        ]
    )
    return {
        "model": model,
        "text": text,
        "embedding": rng.choice([valid, valid, duplicate, invalid]),
    }


def _make_grid_rows(rng: random.Random) -> list[dict]:
    rows = []
    for source_id in range(60):
        header = rng.sample(HEADER, len(HEADER))
        header += rng.choice([[], [], [], [None], ["Note", "\x1cCML"], ["", " "]])
        header = header[rng.random() < 0.1 :]
        cell_texts = _NUMERIC_CELL_TEXTS + rng.choice([[], [], [], [None], ["1d"]])
        for row_index in range(rng.random() < 0.1, rng.randrange(1, 7)):
            cells = [rng.choice(cell_texts) for _ in header] if row_index else header
            table_key = {"source_id": source_id, "table_index": source_id % 9 // 8}
            cells = cells if rng.random() > 0.04 else None
            rows += [table_key | {"row_index": row_index, "cells": cells}] * rng.choice(
                [1, 2]
            )
    return rows


def _make_published_files(rng: random.Random) -> list[dict]:
    numeric_values = [None, "1", True, 0, -0.0, 2, 2.0, 2.01, 2.5, [1]]
    fields_by_kind = {
        "items": {
            "Category": [None, "a", "A", 1],
            "Food": [None, *NAMES[:6]],
            "Total": numeric_values,
        },
        "summary": {
            "CookingMethod": [None, "raw", "Raw", "UHT", ""],
            "Count": [None, "2", 0, -1, 1, 2, 3, 9],
            "AvgTotal": numeric_values,
            "AvgCrosslinkingSubtotal": [1, 0.5],
            "AvgNonCrosslinkingSubtotal": numeric_values,
        },
    }
    files = []
    for site_id in range(4):
        for release_no in (-(2**31), -1, 0, 3, 65_535, 65_536, 2**31 - 1):
            for kind, fields in fields_by_kind.items():
                records = [
                    {name: rng.choice(values) for name, values in fields.items()}
                    for _ in range(rng.choice([0, 1, 12, 12, 70]))
                ]
                json_array = json.dumps(records, indent=1)
                json_lines = "\n".join(map(json.dumps, records))
                body = rng.choice(
                    [json_array, json_lines] * 3
                    + [None, json_array[:-1], json_array + "]"]
                )
                files.append(
                    dict(site_id=site_id, release_no=release_no, kind=kind, body=body)
                )
    return files


def _request(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "export_id": rng.choice([None, *range(60)]),
        "search_text": rng.choice(_SEARCH_TERMS),
        "sort_field": rng.choice(
            [None, "total", "Total", "Food", "Category", "Count", "CML"]
        ),
        "sort_dir": rng.choice([None, "asc", "desc", "ASC"]),
        "page_no": rng.choice([None, -1, 0, 0, 1, 2, 2**31 - 1]),
        "page_size": rng.choice([None, 0, 25, 25, 200]),
    }
