"""Physical plan checks for the queries that matter most on large tables."""

import re

import pytest

from assaygrid.catalog import GLYCATION_CATALOG
from assaygrid.plans.scores.standing import write_scored_items
from assaygrid.queries import get_all_queries
from tests.support import make_table, get_physical_plan, collect_sorted

QUERIES = get_all_queries()


def test_summary_uses_column_pruning_and_partial_aggregation(spark, tables):
    plan = get_physical_plan(QUERIES["label_summary"](spark, tables))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "specification" in read_schema and not re.search(
        "note|row_id|food", read_schema
    )
    assert "partial_avg" in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "measure_group_sums",
        "minmax_scale",
        "zscore",
        "approx_percentile_rank",
        "paginate",
    ],
)
def test_rows_are_not_shuffled(spark, tables, name):
    assert "Exchange" not in get_physical_plan(QUERIES[name](spark, tables))


def test_top_items_applies_window_group_limit_before_shuffle(spark, tables):
    plan = get_physical_plan(QUERIES["top_items_per_column"](spark, tables))
    assert re.search(r"row_number\(\), 50, Partial", plan)


def test_pagination_uses_single_scan(spark, tables, plans_run, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "count", None)
    QUERIES["paginate"](spark, tables).collect()
    assert "".join(plans_run).count("ReadSchema") == 1


def test_scoring_scans_measures_twice_and_does_not_shuffle_scores(
    spark, tables, plans_run
):
    QUERIES["score_measurements"](spark, tables)
    plans = "".join(plans_run)
    assert len(re.findall(r"ReadSchema: .*cml", plans)) == 2
    (exchange,) = re.findall(r"\) Exchange\nInput.*cml.*", plans)
    assert "percentile" not in exchange


def test_rescoring_overwrites_table_in_place(spark, tmp_path, either_size):
    for amounts in ([1, 2, 3], [7, 5]):
        write_scored_items(
            make_table(spark, "measurements", [{"cml": x} for x in amounts]),
            str(tmp_path),
        )
    scored_df = spark.read.parquet(f"{tmp_path}/scored")
    assert collect_sorted(scored_df, "sort_no", "total", "total_percentile") == [
        (1, 7, 100),
        (2, 5, 50),
    ]


def test_rows_with_identical_values_are_salted_by_row_id(
    spark, tmp_path, as_if_large, plans_run
):
    df = make_table(
        spark, "measurements", [dict.fromkeys(GLYCATION_CATALOG.columns, 1)] * 100
    )
    df.write.parquet(f"{tmp_path}/measurements.parquet")
    QUERIES["measure_correlations"](spark, str(tmp_path))
    salt_columns = re.findall(r"pmod\(xxhash64\((\w+).* AS _salt", "".join(plans_run))
    assert set(salt_columns) == {"row_id"}


def test_first_pages_are_limited_and_pruned_to_keys_before_shuffle(
    spark, tables, plans_run
):
    QUERIES["item_view_pages"](spark, tables)
    (plan,) = (
        plan for plan in plans_run if re.search(r"row_number\(\), \d+, Partial", plan)
    )
    (exchange,) = re.findall(r"\) Exchange\nInput.*", plan)
    assert not re.search("category|total", exchange)


def test_terms_are_aggregated_per_text_without_shuffle(spark, tables, plans_run):
    QUERIES["all_terms_search"](spark, tables)
    plans = "".join(plans_run)
    assert "collect_set" in plans
    assert not re.search(r"ObjectHashAggregate \(\d+\)\n.*Exchange", plans)


@pytest.mark.parametrize("name", ["substring_search", "all_terms_search"])
def test_term_columns_are_added_after_last_shuffle(spark, tables, plans_run, name):
    QUERIES[name](spark, tables)
    (plan,) = (plan for plan in plans_run if "_held" in plan)
    exchanges = re.findall(r"\) Exchange\nInput.*", plan)
    assert exchanges and not re.search("_held|_tried", "".join(exchanges))
