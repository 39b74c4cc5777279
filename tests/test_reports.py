"""Side outputs and reports that jobs produce in addition to their returned rows."""

import json

from assaygrid.plans.core import with_sums
from assaygrid.plans.methods.labels import write_partitioned_by_method
from assaygrid.plans.releases.history import audit_releases, pool_summaries
from assaygrid.plans.scores.baseline import score_submissions, write_baseline
from assaygrid.plans.scores.measures import rescale_measures
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import create_local_df
from tests.support import make_table, read_published_records, collect_sorted


def summary(count, average):
    avg_fields = ("AvgTotal", "AvgCrosslinkingSubtotal", "AvgNonCrosslinkingSubtotal")
    return {"CookingMethod": "raw", "Count": count} | dict.fromkeys(avg_fields, average)


def make_published_files(spark, *files):
    columns = ("site_id", "release_no", "kind", "body")
    return make_table(
        spark, "published_files", [dict(zip(columns, file)) for file in files]
    )


def test_output_is_partitioned_by_method_and_reports_dropped_rows(spark, tmp_path):
    names = ["a (raw)", "b (raw)", "c (UHT)", "d", None]
    items = with_sums(
        make_table(spark, "measurements", [{"specification": n} for n in names])
    )
    assert (
        write_partitioned_by_method(items, ["raw", "UHT"], str(tmp_path)).report[
            "rows_dropped"
        ]
        == 2
    )
    (table_path,) = VersionedOutput(spark, tmp_path).paths("labelled")
    assert spark.read.parquet(f"{table_path}/cooking_method=raw").count() == 2


def test_submissions_are_scored_against_stored_baseline(spark, tmp_path):
    write_baseline(
        create_local_df(spark, [(1.0,), (2.0,), (3.0,)], "total double"), str(tmp_path)
    )
    scored_df = score_submissions(
        create_local_df(spark, [(2.0,), (9.0,)], "total double"), str(tmp_path)
    )
    assert collect_sorted(scored_df) == [(2, 62.5, 0), (9, 100, 7)]


def test_rescaling_reports_min_and_max_per_measure(spark):
    df = make_table(spark, "measurements", [{"cml": -1}, {"cml": 3}])
    assert rescale_measures(df, ["cml", "cel"]).report == {
        "cml": (-1, 3),
        "cel": (None, None),
    }


def test_pooling_skips_unreadable_files_and_publishes_summary(spark, tmp_path):
    files = make_published_files(
        spark,
        (1, 1, "summary", json.dumps([summary(1, 1)])),
        (1, 2, "summary", "["),
        (2, 1, "summary", json.dumps(summary(2, 2))),
    )
    pool_summaries(files, str(tmp_path))
    output = VersionedOutput(spark, tmp_path)
    assert read_published_records(output, "summary") == [summary(3, 1.67)]
    assert collect_sorted(output.read("unreadable"), "site_id", "release_no") == [
        (1, 2)
    ]


def test_audit_lists_incomplete_releases(spark, tmp_path):
    files = make_published_files(
        spark, (1, 1, "items", "[]"), (1, 2, "items", None), (1, 2, "summary", "[]")
    )
    assert audit_releases(files, ["raw"], str(tmp_path)).rows.isEmpty()
    incomplete = collect_sorted(VersionedOutput(spark, tmp_path).read("incomplete"))
    assert incomplete == [
        (1, 1, "readable", "missing"),
        (1, 2, "unreadable", "readable"),
    ]
