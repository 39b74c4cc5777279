"""Test quarantine and strict mode for extracted grids."""

import pytest

from assaygrid.plans.grids.cells import cast_cells, assign_cell_headers
from assaygrid.plans.grids.scoring import score_sources
from assaygrid.reporting import DataQualityError
from assaygrid.sources.outputs import VersionedOutput
from tests.support import make_table, collect_sorted
from tests.word_files import HEADER, item


@pytest.fixture
def grid_rows(spark):
    grids = {
        (1, 0): {0: HEADER, 1: item("Egg")},
        (2, 1): {0: ["a", " a"], 1: ["x", "y"]},
        (3, 0): {1: item("Egg")},
        (4, 0): {0: HEADER, 1: item("Egg")[:-1]},
        (5, 0): {0: HEADER, 1: item("Egg", "<0.01")},
    }
    rows = [
        {
            "source_id": source,
            "table_index": table,
            "row_index": row,
            "cells": [*map(str, cells)],
        }
        for (source, table), grid in grids.items()
        for row, cells in grid.items()
    ]
    return make_table(spark, "grid_rows", rows * 2)


def test_quarantines_tables_with_invalid_headers_or_ragged_rows(
    spark, grid_rows, tmp_path
):
    cells_df = assign_cell_headers(grid_rows, str(tmp_path)).rows
    assert collect_sorted(cells_df.groupBy("source_id").count()) == [(1, 11), (5, 11)]
    quarantine = collect_sorted(VersionedOutput(spark, tmp_path).read("quarantine"))
    assert quarantine == [
        (2, 1, "duplicate_header"),
        (3, 0, "no_header"),
        (4, 0, "ragged_row"),
    ]


def test_scores_only_valid_sources(spark, grid_rows, tmp_path):
    scored_df = score_sources(grid_rows, str(tmp_path)).rows
    assert collect_sorted(scored_df, "source_id", "total_percentile") == [(1, 100)]
    quarantine = collect_sorted(
        VersionedOutput(spark, tmp_path).read("quarantine"), "source_id", "fault"
    )
    assert quarantine == [
        (2, "no_table"),
        (3, "no_header"),
        (4, "ragged_row"),
        (5, "bad_number"),
    ]


def test_strict_mode_reports_error_location(grid_rows, tmp_path):
    with pytest.raises(DataQualityError, match="Source 5 was rejected: bad_number"):
        score_sources(
            grid_rows.filter("source_id in (1, 5)"), str(tmp_path), strict=True
        )
    with pytest.raises(
        DataQualityError, match="Column CML holds '<0.01' in row 1 of source 5"
    ):
        cast_cells(grid_rows, strict=True)
