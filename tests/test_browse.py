"""Tests for search and pagination."""

import json
import random
import re

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from assaygrid.operators.joins import JoinPlan, copartition
from assaygrid.operators.search import (
    filter_by_substring,
    filter_by_all_terms,
    find_matches,
)
from assaygrid.plans.browse.listings import browse_rows, read_page, write_pages
from assaygrid.plans.browse.searches import (
    count_all_terms_matches,
    count_substring_matches,
)
from assaygrid.plans.browse.views import (
    ITEM_VIEW,
    SUMMARY_VIEW,
    count_matches,
    serve_pages,
)
from assaygrid.session import MAX_DIRECT_SEARCHES
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import create_local_df
from tests.support import make_table, get_physical_plan, settings, collect_sorted
from tests.word_files import STUDY_ROWS


def test_single_search_matches_literal_text(spark):
    df = create_local_df(
        spark, [row[:2] for row in STUDY_ROWS[1:]], "category string, food string"
    )
    counts = [
        filter_by_substring(df, "food", search).count()
        for search in ("ROAST", "dairy", "%", "")
    ]
    assert counts == [2, 0, 0, 8]
    assert filter_by_all_terms(df, df.columns, "boiled cereal").count() == 2


def test_browse_rows_returns_page_and_row_counts(spark):
    df = create_local_df(
        spark, [row[1:3] for row in STUDY_ROWS[1:]], "food string, cml double"
    )
    result = browse_rows(
        df, [desc("cml"), "food"], search="Boiled", page_no=1, page_size=2
    )
    assert collect_sorted(result.rows) == [("Rice (boiled)", 4)]
    assert result.report == {"matched_rows": 3, "total_rows": 8}


def test_find_matches_agrees_with_brute_force(spark, either_size):
    rng = random.Random(2)

    def make_random_text():
        return "".join(rng.choices("aaaAb %\\\né𠮷", k=rng.randrange(40)))

    def make_random_term():
        source = (rng.choice(rows)[3] or "zz").lower()
        return source[rng.randrange(len(source)) :][: rng.choice([1, 2, 3, 5, 9, 20])]

    rows = [
        (n, n % 2, rng.choice([None, "ab ab"]), rng.choice([None, make_random_text()]))
        for n in range(90)
    ]
    searches = [
        (n, n % 2, [make_random_term() for _ in range(n % 3)]) for n in range(120)
    ] + [(120, 0, [""])]
    expected = [
        (row_id, search_id)
        for row_id, row_file, *texts in rows
        for search_id, search_file, terms in searches
        if row_file == search_file
        and all(any(term in (text or "").lower() for text in texts) for term in terms)
    ]
    matches_df = find_matches(
        create_local_df(
            spark, rows, "row_id int, file int, first string, second string"
        ),
        ["first", "second"],
        create_local_df(
            spark, searches, "search_id int, file int, terms array<string>"
        ),
        within=["file"],
    )
    assert collect_sorted(matches_df, "row_id", "search_id") == expected


def test_all_terms_counts_handle_null_empty_and_duplicate_rows(spark, either_size):
    texts = [
        ("Grains", "Rice (boiled)", "dry weight"),
        ("rice", "rice", "RICE"),
        (None, None, None),
        ("", "", ""),
        (None, "Egg", "boiled"),
    ]
    rows = [dict(zip(["food", "specification", "note"], values)) for values in texts]
    rows = make_table(spark, "measurements", [*rows, rows[1] | {"row_id": 2}])
    expected = {
        "": (6, 1),
        ' "" ': (6, 1),
        "rice": (3, 1),
        "Boiled boiled": (2, 1),
        "boiled egg": (1, 5),
        '"dry weight" grains rice': (1, 1),
        '"grains rice"': (0, None),
        "rice egg": (0, None),
        "rice zzz": (0, None),
    }
    requests_df = make_table(
        spark, "view_requests", [{"search_text": s} for s in [*expected, None]]
    )
    counts_df = count_all_terms_matches(rows, requests_df.union(requests_df))
    assert collect_sorted(counts_df) == sorted(
        (search, *stats, 6) for search, stats in expected.items()
    )


def test_substring_counts_handle_null_empty_and_duplicate_rows(spark, either_size):
    names = [None, "", "Rice (boiled)", "RICE (boiled)", "50% \\ é"]
    df = make_table(spark, "measurements", [{"specification": name} for name in names])
    expected = {
        "": (10, 4, 1),
        "e (B": (4, 2, 3),
        "% \\ É": (2, 1, 5),
        "rice  ": (0, 0, None),
    }
    requests_df = make_table(
        spark, "view_requests", [{"search_text": s} for s in [*expected, None]]
    )
    counts_df = count_substring_matches(df.union(df), requests_df.union(requests_df))
    assert collect_sorted(counts_df) == sorted(
        (search, *stats, 10) for search, stats in expected.items()
    )


def test_match_counts_handle_empty_inputs(spark):
    df = make_table(spark, "measurements", [{"specification": "Rice"}])
    requests_df = make_table(spark, "view_requests", [{"search_text": ""}])
    assert collect_sorted(count_all_terms_matches(df.limit(0), requests_df)) == [
        ("", 0, None, 0)
    ]
    assert collect_sorted(count_substring_matches(df, requests_df.limit(0))) == []


@pytest.mark.parametrize("hot", ["rice", None])
def test_copartition_spreads_skewed_key_and_joins_each_row_once(
    spark, as_if_large, hot
):
    df = create_local_df(
        spark, list(enumerate([hot] * 800 + ["egg"])), "row_id int, name string"
    )
    copartitioned = copartition(df, df.groupBy("name").count(), ["name"], "count")
    df, counts_df = (
        side.withColumn("task", spark_partition_id()) for side in copartitioned
    )
    assert max(size for _, size in df.groupBy("task").count().collect()) < 400
    assert collect_sorted(df.join(counts_df, ["task", "_hash"]), "row_id") == [
        (n,) for n in range(801)
    ]


def test_matched_terms_are_not_shuffled_without_multi_term_searches(spark, as_if_large):
    df = create_local_df(spark, [(1, "rice"), (2, "egg")], "row_id int, name string")
    searches_df = create_local_df(
        spark, [(1, ["ice"]), (2, [])], "search_id int, terms array<string>"
    )
    matches_df = find_matches(df, ["name"], searches_df)
    assert not re.search(r"\) Exchange\nInput.*_held", get_physical_plan(matches_df))
    assert collect_sorted(matches_df, "row_id", "search_id") == [(1, 1), (1, 2), (2, 2)]


def test_find_matches_handles_duplicate_null_and_overlapping_terms(spark):
    df = create_local_df(spark, [(1, "aaa b"), (2, "aa b")], "row_id int, name string")
    terms = [["aaa"], ["b", "aa", "b", "aa"], ["b", None], [None], None, ["", "aaa"]]
    searches_df = create_local_df(
        spark, list(enumerate(terms)), "search_id int, terms array<string>"
    )
    matches_df = find_matches(df, ["name"], searches_df)
    assert collect_sorted(matches_df, "search_id", "row_id") == [
        (0, 1),
        (1, 1),
        (1, 2),
        (5, 1),
    ]


def test_hash_collisions_do_not_leak_matches_across_groups(spark, either_size):
    # Spark's hash functions skip nulls, so these two group keys collide.
    group_schema = "site int, file int"
    rows = [(1, None, 7, "rice", "raw"), (2, 7, None, "rice", "raw")]
    searches = [
        (1, None, 7, ["ice", "raw"]),
        (2, 7, None, ["ice"]),
        (3, 7, None, ["rye"]),
    ]
    rows = create_local_df(
        spark, rows, f"row_id int, {group_schema}, name string, note string"
    )
    searches = create_local_df(
        spark, searches, f"search_id int, {group_schema}, terms array<string>"
    )
    with settings(spark, {MAX_DIRECT_SEARCHES.setting: "0"}):
        matches_df = find_matches(
            rows, ["name", "note"], searches, within=["site", "file"]
        )
    assert collect_sorted(matches_df, "row_id", "search_id") == [(1, 1), (2, 2)]


def test_written_pages_can_be_read_by_page_number(spark, tmp_path):
    df = make_table(
        spark, "measurements", [{"specification": f"{99 - n}"} for n in range(60)]
    )
    write_pages(df, str(tmp_path), page_size=25)
    last_page_df = read_page(spark, str(tmp_path), 2)
    assert collect_sorted(last_page_df, "slot", "food") == [
        (slot, f"{89 + slot}") for slot in range(1, 11)
    ]
    assert read_page(spark, str(tmp_path), 3).isEmpty()
    with pytest.raises(ValueError, match="page size"):
        write_pages(df, str(tmp_path), page_size=30)


def test_reports_requests_for_unreadable_or_unknown_files(spark, tmp_path):
    bodies = [
        ("summary", '[{"Count": 1}]'),
        ("summary", "["),
        ("items", "["),
        ("summary", "[]"),
    ]
    files_df = make_table(
        spark, "published_files", [{"kind": k, "body": b} for k, b in bodies]
    )
    requests_df = make_table(
        spark, "view_requests", [{"export_id": n} for n in (1, 2, 3, 4, 5, None)]
    )
    result = serve_pages(
        requests_df.union(requests_df), files_df, SUMMARY_VIEW, str(tmp_path)
    )
    assert collect_sorted(result.rows, "request_id", "slot", "item_count") == [
        (1, 1, 1)
    ]
    unanswered = collect_sorted(
        VersionedOutput(spark, tmp_path).read("unanswered"), "request_id", "reason"
    )
    assert unanswered == [
        (2, "unreadable_file"),
        (5, "unknown_file"),
        (6, "unknown_file"),
    ]


def test_searches_on_other_files_do_not_increase_join_fanout(
    spark, either_size, monkeypatch
):
    original_join = JoinPlan.join

    def count_joined_rows_for_first_file(other_file_terms):
        counts = []

        def join_spy(*args):
            joined_df = original_join(*args)
            counts.append(joined_df.filter("file = 1").count())
            return joined_df

        monkeypatch.setattr(JoinPlan, "join", join_spy)
        search_rows = [(1, [term]) for term in "abcd"] + [
            (2, [term]) for term in other_file_terms
        ]
        searches_df = create_local_df(
            spark, search_rows, "file int, terms array<string>"
        )
        df = create_local_df(
            spark, [(1, "rice bread"), (2, "rice bread")], "file int, name string"
        )
        find_matches(df, ["name"], searches_df, ["file"])
        return counts

    assert count_joined_rows_for_first_file(
        ["ri", "ice", "br", "read"]
    ) == count_joined_rows_for_first_file([])


def test_item_pages_and_counts_match_hand_computed_values(spark, tmp_path, either_size):
    small_file = [("Rice", 2), ("fried RICE", None), (None, 9), ("rice", 5), ("Egg", 5)]
    large_file = [(f"item {index}", index) for index in range(1100)]
    bodies = (
        json.dumps([{"Food": n, "Total": x} for n, x in records])
        for records in (small_file, large_file)
    )
    files_df = make_table(
        spark, "published_files", [{"kind": "items", "body": b} for b in bodies]
    )
    request_rows = [
        {"export_id": 1, "search_text": "riCe", "sort_field": "Total"},
        {"export_id": 1, "sort_field": "Food", "sort_dir": "desc", "page_no": -4},
        {"export_id": 1, "search_text": "%"},
        {"export_id": 1, "search_text": "g", "page_no": 1},
        {"export_id": 2, "sort_field": "Total", "page_no": 43, "page_size": 25},
        {"export_id": 2, "search_text": "m 10", "sort_field": "total", "page_no": 2},
    ]
    requests_df = make_table(spark, "view_requests", request_rows)
    expected_indices = {
        1: [3, 0, 1],
        2: [0, 3, 1, 4, 2],
        5: range(24, -1, -1),
        6: range(1089, 1100),
    }
    counts = {
        1: (3, 5),
        2: (5, 5),
        3: (0, 5),
        4: (1, 5),
        5: (1100, 1100),
        6: (111, 1100),
    }
    pages_df = serve_pages(requests_df, files_df, ITEM_VIEW, str(tmp_path)).rows
    assert collect_sorted(pages_df.drop("category", "total_percentile")) == [
        (
            request_id,
            slot,
            index,
            *(small_file if request_id < 5 else large_file)[index],
            *counts[request_id],
        )
        for request_id, indices in expected_indices.items()
        for slot, index in enumerate(indices, 1)
    ]
    assert collect_sorted(count_matches(requests_df, files_df)) == [
        (key, *pair) for key, pair in counts.items()
    ]
