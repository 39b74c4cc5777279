"""Tests that check queries against hand-computed results on a small dataset."""

import json

import pytest

from assaygrid.queries import get_all_queries
from tests.awkward_tables import make_config_rows
from tests.support import NAN, assert_same_rows, collect_sorted, write_tables

QUERIES = get_all_queries()

# Rows 1 to 7 have the totals 2, 6, 6, 10, -1, 0 and 3.
COLUMNS = ("study_id", "food", "specification", "cml", "gold", "mg_h2")
MEASUREMENTS = [
    (1, "Eggs", "Egg (raw)", 2, 0, None),
    (1, "Eggs", "Egg (raw)", 4, 2, None),
    (1, None, "Egg (boiled)", 3, None, 3),
    (2, "Fish", "Egg (boiled)", 9, 1, None),
    (2, "Fish", "Eel (Raw) ", -1, None, None),
    (2, "Fish", "", NAN, None, None),
    (2, "Eggs", "Eel (smoked)", 1, None, 2),
]
EMBEDDINGS = {
    ("enc-large", 64): {
        "Food": (1, 0),
        "Eggs": (2, 0),
        "Fish": (0, 5),
        "Egg (raw)": (4, 3),
        "Egg (boiled)": (3, 4),
        "Eel (smoked)": (-3, 4),
    },
    ("enc-small", 8): {"Food": (0, 1), "Egg (raw)": (4, 3), "Egg (boiled)": (0, 2)},
}
RELEASES = {
    1: [("a", 1), ("b", 2), ("c", 3), ("c", None)],
    2: None,
    5: [("c", None), ("c", 3), ("b", 2), ("b", 4), (None, 7)],
}

# Query name -> (SQL predicate selecting the rows to compare, expected rows).
EXPECTED = {
    "item_consensus": (
        "specification like 'Egg%'",
        [("Egg (raw)", 2, 1, 4, 4, 4, 0), ("Egg (boiled)", 2, 2, 8, 6, 10, 2)],
    ),
    "method_rank_comparison": (
        "true",
        [("boiled", "raw", 2, 2, 3.5 / 4), ("raw", "boiled", 2, 2, 0.5 / 4)],
    ),
    "cooking_effect_vs_raw": ("true", [("Egg", "boiled", 2, 2, 8, 4, 2, 1)]),
    "catalog_flag_sensitivity": (
        "row_id in (1, 2, 3)",
        [(1, 0, 0, 300 / 7, 200 / 7), (2, 2, 2, 100, 550 / 7), (3, 0, 3, 300 / 7, 100)],
    ),
    "stage_row_counts": ("true", [(1, 3, 3, 3, 0, 0, 2), (2, 4, 3, 1, 3, 1, 3)]),
    "unlabelled_suffixes": (
        "true",
        [("raw", 1, 1, -1, True), ("smoked", 1, 1, 3, False)],
    ),
    "category_method_summary": (
        "category is null",
        [
            ("both", None, "boiled", 1, 6, 0, 6),
            ("category", None, None, 1, 6, 0, 6),
            ("method", None, "boiled", 2, 8, 0.5, 7.5),
            ("method", None, "raw", 2, 4, 1, 3),
            ("all", None, None, 4, 6, 0.75, 5.25),
        ],
    ),
    "method_composition": (
        "cooking_method = 'boiled' and measure in ('cml', 'gold', 'mg_h2', 'mold')",
        [
            ("boiled", "cml", False, 2, 6, 12 / 16),
            ("boiled", "gold", True, 1, 1, 1 / 16),
            ("boiled", "mg_h2", False, 1, 3, 3 / 16),
            ("boiled", "mold", True, 0, None, 0),
        ],
    ),
    "measure_ranges": (
        "measure in ('cml', 'gold', 'cel')",
        [
            ("cml", 6, 1, 0, 1, -1, 9, 3, (58 / 5) ** 0.5),
            ("gold", 3, 4, 1, 0, 0, 2, 1, 1),
            ("cel", 0, 7, 0, 0, None, None, None, None),
        ],
    ),
    "top_items_per_column": (
        "sort_column = 'total' and slot <= 3",
        [
            ("total", "desc", 1, 4, "Egg (boiled)", 10),
            ("total", "desc", 2, 2, "Egg (raw)", 6),
            ("total", "desc", 3, 3, "Egg (boiled)", 6),
            ("total", "asc", 1, 5, "Eel (Raw) ", -1),
            ("total", "asc", 2, 6, "", 0),
            ("total", "asc", 3, 1, "Egg (raw)", 2),
        ],
    ),
    "centrality_model_shift": (
        "true",
        [("Egg (raw)", 0.8, 0.6, 100, 50), ("Egg (boiled)", 0.6, 1, 50, 100)],
    ),
    "centrality_range_guard": (
        "true",
        [("enc-large", 3, 2, 0.2, 1.6, 1, False), ("enc-small", 2, 3, 0, 0.4, 0, True)],
    ),
    "range_guard": (
        "true",
        [("Egg (raw)", 0), ("Egg (boiled)", 1 / 7), ("Eel (smoked)", 1)],
    ),
    "nearest_category_anchor": (
        "true",
        [
            ("Egg (raw)", "Eggs", 0.8, 2, 0),
            ("Egg (boiled)", "Fish", 0.8, 2, 0),
            ("Eel (smoked)", "Fish", 0.8, 1, 1),
        ],
    ),
    "release_diff": (
        "true",
        [
            (1, 5, None, "a", 1, "removed", 1, 0, 1, None),
            (1, 5, None, "b", 1, "changed", 1, 2, 2, 3),
            (1, 5, None, None, 1, "added", 0, 1, None, 7),
        ],
    ),
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    embedding_rows = [
        {"model": model, "text": text, "embedding": [*vector, *[0] * (dimensions - 2)]}
        for (model, dimensions), vectors_by_text in EMBEDDINGS.items()
        for text, vector in vectors_by_text.items()
    ]
    file_rows = [
        {"kind": "items", "release_no": release_no, "body": json.dumps(records)}
        for release_no, items in RELEASES.items()
        for records in [
            items and [{"Food": name, "Total": total} for name, total in items]
        ]
    ]
    rows_by_table = make_config_rows() | {
        "measurements": [dict(zip(COLUMNS, row)) for row in MEASUREMENTS],
        "embedding_cache": embedding_rows,
        "published_files": file_rows,
    }
    return write_tables(spark, tmp_path_factory.mktemp("by-hand"), rows_by_table)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, store, name):
    predicate, expected = EXPECTED[name]
    assert_same_rows(QUERIES[name](spark, store).filter(predicate).collect(), expected)


def test_score_audit_flags_only_differences_beyond_rounding(spark, tmp_path):
    scores = [(1, 1.05, -1.1), (2, 2.06, 0.2), (3, None, None)]
    records = [
        {"CML": cml, "Total": total, "TotalZscore": zscore}
        for cml, total, zscore in scores
    ]
    file_rows = [
        {"kind": "items", "body": json.dumps(body)} for body in (records, records[:1])
    ]
    tables_dir = write_tables(spark, tmp_path, {"published_files": file_rows})
    audit_df = QUERIES["audit_published_scores"](spark, tables_dir).filter(
        "measure_group = 'Total'"
    )
    assert collect_sorted(
        audit_df, "export_id", "computed_zscore", "sum_differs", "zscore_differs"
    ) == [
        (1, -1, False, False),
        (1, 0, True, True),
        (1, 1, True, True),
        (2, None, False, False),
    ]
