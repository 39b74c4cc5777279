"""Tests for merging corrections into stored rows and incremental summaries."""

from assaygrid.operators.tallies import compact_tallies, tally, sum_tallies
from assaygrid.plans.corrections.summary import IncrementalSummary
from assaygrid.plans.corrections.table import MergeOnReadTable
from assaygrid.sources.tables import create_local_df
from tests.support import (
    INF,
    assert_same_rows,
    make_date,
    make_table,
    read_published_records,
    collect_sorted,
)


def change(change_id, row_id, day, kind="upsert", **values):
    metadata = {"change_id": change_id, "row_id": row_id, "changed_at": make_date(day)}
    return metadata | {"kind": kind} | values


def changes(spark, *rows):
    return make_table(spark, "measurement_changes", rows)


def counts(report):
    return report["inserted"], report["updated"], report["deleted"]


def test_merge_ignores_stale_and_duplicate_changes(spark, tmp_path):
    base_df = make_table(spark, "measurements", [{"cml": 1, "note": "kept"}] * 3)
    newer_df = changes(
        spark,
        change(1, 1, 5, cml=7),
        change(2, 1, 5),
        change(3, 2, 5, "delete"),
        change(4, 8, 5, cml=8),
        change(5, 9, 5, "delete"),
        change(6, 3, 5, "DELETE"),
    )
    older_df = changes(
        spark, *(change(10 + row_id, row_id, 1, cml=2) for row_id in (1, 2, 9))
    )
    assert counts(MergeOnReadTable(base_df, str(tmp_path)).merge(newer_df)) == (1, 1, 1)
    table = MergeOnReadTable(base_df, str(tmp_path))
    assert counts(table.merge(older_df.union(newer_df))) == (0, 0, 0)
    table.compact()
    assert len(table.output.paths("rows")) == 1
    assert counts(
        table.merge(older_df.union(changes(spark, change(7, 2, 6, cml=3))))
    ) == (1, 0, 0)
    assert collect_sorted(table.rows(), "row_id", "change_id", "cml", "note") == [
        (1, 2, None, "kept"),
        (2, 7, 3, "kept"),
        (3, None, 1, "kept"),
        (8, 4, 8, None),
    ]
    assert collect_sorted(table.output.read("quarantine"), "change_id") == [(6,)]


def test_summary_handles_renames_and_outlier_deletion(spark, tmp_path):
    rows = [("a (raw)", 0.1), ("b (raw)", 1e18), ("c (UHT)", 4), ("d", 6)]
    base_df = make_table(
        spark, "measurements", [{"specification": n, "cml": x} for n, x in rows]
    )
    corrections_df = changes(
        spark,
        change(1, 2, 1, "delete"),
        change(2, 3, 1, specification="c (boiled)", cml=4),
        change(3, 4, 1, specification="d (boiled)", gold=1.005),
    )
    summary = IncrementalSummary(base_df, ["raw", "UHT", "boiled"], str(tmp_path))
    expected = [
        ("raw", 2, 1, 5e17, 0.1),
        ("UHT", 1, 0, 4, None),
        ("boiled", 0, 2, None, 2.5025),
    ]
    assert_same_rows(summary.apply(corrections_df).rows.collect(), expected)
    expected_on_replay = [("raw", 1, 1, 0.1, 0.1), ("boiled", 2, 2, 2.5025, 2.5025)]
    assert_same_rows(summary.apply(corrections_df).rows.collect(), expected_on_replay)
    records = [
        tuple(record.values())
        for record in read_published_records(summary.output, "summary")
    ]
    assert records == [("boiled", 2, 2.5, 0.5, 2), ("raw", 1, 0.1, 0, 0.1)]


def test_tally_retraction_is_exact_at_any_magnitude(spark):
    def make_tallies(amounts, sign=1):
        df = create_local_df(
            spark, [("a", amount) for amount in amounts], "key string, x double"
        )
        return tally(df, "key", ["x"], sign)

    retained = [0.1, -7.25, 3e-9, 0.0]
    retracted = [1e18, 1.7e308, -INF, 5e-324, 0.3, 1 / 3]
    net_df = compact_tallies(
        compact_tallies(make_tallies(retained + retracted)).union(
            make_tallies(retracted, -1)
        )
    )
    assert collect_sorted(net_df) == collect_sorted(
        compact_tallies(make_tallies(retained))
    )
    assert_same_rows(
        collect_sorted(sum_tallies(net_df, "key", ["x"])),
        [("a", sum(retained))],
        tolerance=1e-15,
    )
