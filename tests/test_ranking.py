"""Joins, row numbering and ranking on skewed data with many ties and nulls."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from assaygrid.operators import ordering, ranking
from assaygrid.operators.joins import join_lookup
from assaygrid.operators.scaling import (
    scale_to_unit,
    compute_value_ranges,
    with_approx_percentile,
)
from assaygrid.session import MAX_BROADCAST_BYTES
from assaygrid.sources.tables import create_local_df
from tests.support import (
    INF,
    assert_same_rows,
    get_physical_plan,
    settings,
    collect_sorted,
)

_RANDOM = random.Random(1)
ROWS = [
    (
        row_id,
        _RANDOM.choice(["hot", "hot", "hot", None, "a", f"rare {row_id % 40}"]),
        _RANDOM.choice(
            [0.0, -0.0, 2.5, None, _RANDOM.gauss(0, 3), _RANDOM.gauss(0, 3)]
        ),
    )
    for row_id in range(600)
] + [(600, "only null", None), (601, "constant", 0.1), (602, "constant", 0.1)]
PANDAS_DF = pd.DataFrame(ROWS, columns=["id", "key", "x"])


@pytest.fixture
def rows(spark):
    return create_local_df(spark, ROWS, "id bigint, key string, x double")


def values(spark, *amounts):
    return create_local_df(spark, [(amount,) for amount in amounts], "x double")


def compute_expected_scores(group_cols):
    groups = (
        PANDAS_DF.assign(everything=0)
        .groupby(group_cols or "everything", dropna=False)
        .x
    )
    stddev = groups.transform("std").replace(0, np.nan)
    scores = PANDAS_DF[["id"]].assign(
        percentile=100 * groups.rank() / groups.transform("count"),
        zscore=(PANDAS_DF.x - groups.transform("mean")) / stddev,
    )
    return scores.astype(object).where(scores.notna(), None).to_numpy()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_lookup_matches_null_safe_join(spark, rows, how, either_size):
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("rare 7", 4), ("unused", 5)]
    lookup_df = create_local_df(spark, lookup_rows, "key string, tag int")
    expected_df = rows.join(
        lookup_df.toDF("other", "tag"), col("key").eqNullSafe(col("other")), how
    )
    assert collect_sorted(join_lookup(rows, lookup_df, ["key"], how)) == collect_sorted(
        expected_df.drop("other")
    )


def test_shuffle_join_spreads_hot_key_across_partitions(spark, as_if_large):
    facts_df = spark.range(3000).withColumn("key", when(col("id") % 3 > 0, col("id")))
    lookup_df = create_local_df(spark, [(1, "a")], "key bigint, tag string")
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        joined_df = join_lookup(facts_df, lookup_df, ["key"], "left").select(
            spark_partition_id(), "tag"
        )
        assert (
            max(
                Counter(
                    partition_id for partition_id, _ in joined_df.collect()
                ).values()
            )
            < 500
        )


def test_ties_get_average_rank(spark):
    ranked_df = ranking.with_percentiles(
        values(spark, 10, 20, 20, 40, None), {"x": "x"}
    )
    assert collect_sorted(ranked_df) == [
        (10, 25),
        (20, 62.5),
        (20, 62.5),
        (40, 100),
        (None, None),
    ]


@pytest.mark.parametrize("by", [[], ["key"]])
def test_scores_match_pandas(rows, by, either_size):
    scored_df = ranking.with_scores(rows, {"x": "x"}, by)
    assert_same_rows(
        collect_sorted(scored_df, "id", "x_percentile", "x_zscore"),
        compute_expected_scores(by),
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_percentiles_are_unchanged_when_only_frequent_values_are_broadcast(
    spark, rows, by
):
    rows = rows.withColumn("y", (col("id") % 2).cast("double"))
    prefixes = {"x": "x", "y": "y"}
    with settings(spark, {MAX_BROADCAST_BYTES.setting: "4000"}):
        ranked_df = ranking.with_percentiles(rows, prefixes, by)
    assert "Union" in get_physical_plan(ranked_df)
    assert_same_rows(
        collect_sorted(ranked_df, "id", "x_percentile"),
        compute_expected_scores(by)[:, :2],
    )
    assert collect_sorted(ranked_df) == collect_sorted(
        ranking.with_percentiles(rows, prefixes, by)
    )


def test_small_group_scores_match_pandas(rows):
    scored_df = ranking.with_scores_in_small_groups(rows, {"x": "x"}, ["key"])
    assert_same_rows(
        collect_sorted(scored_df, "id", "x_percentile", "x_zscore"),
        compute_expected_scores(["key"]),
    )


def test_rows_are_numbered_and_globally_sorted(rows, either_size):
    numbered_df = ordering.add_row_numbers(rows, ordering.asc_nulls_last("key", "id"))
    expected = list(enumerate(PANDAS_DF.sort_values(["key", "id"]).id, 1))
    assert [(row.sort_no, row.id) for row in numbered_df.collect()] == expected


def test_range_partitioner_numbers_rows_in_order_without_skew(rows):
    numbered_df = ordering.RangePartitioner(rows, ["key", "id"]).number(rows)
    actual = numbered_df.withColumn("task", spark_partition_id()).collect()
    expected = list(enumerate(PANDAS_DF.sort_values(["key", "id"]).id, 1))
    assert [(row.sort_no, row.id) for row in actual] == expected
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3


def test_row_numbers_restart_in_each_group(rows, as_if_large):
    groups = PANDAS_DF.groupby("key", dropna=False).id
    expected = zip(
        PANDAS_DF.id, groups.cumcount(ascending=False) + 1, groups.transform("size")
    )
    numbered_df = ordering.add_group_row_numbers(rows, ["key"], [desc("id")])
    assert collect_sorted(numbered_df, "id", "sort_no", "group_rows") == list(expected)


def test_exact_quantiles_use_linear_interpolation(rows, as_if_large):
    quantiles = {"least": 0, "lower": 0.3, "median": 0.5, "greatest": 1}
    expected = [
        (
            None if pd.isna(key) else key,
            len(group),
            *np.quantile(group, list(quantiles.values())),
        )
        for key, group in PANDAS_DF.dropna(subset="x").groupby("key", dropna=False).x
    ]
    assert_same_rows(
        ranking.compute_exact_quantiles(rows, "x", ["key"], quantiles).collect(),
        expected,
    )


def test_add_rank_counts_returns_lower_and_tied_counts(spark, as_if_large):
    counts_df = create_local_df(spark, [(1.0, 2), (3.0, 5)], "x double, ties bigint")
    ranked_df = ranking.add_rank_counts(values(spark, 0, 1, 2, 3, 3, 4), counts_df, "x")
    assert collect_sorted(ranked_df) == [
        (0, 0, 0),
        (1, 0, 2),
        (2, 2, 0),
        (3, 2, 5),
        (3, 2, 5),
        (4, 7, 0),
    ]


def test_pagination_follows_case_insensitive_order(spark):
    names_df = create_local_df(
        spark, [("raw",), (None,), ("UHT",), ("boiled",), ("Raw",)], "name string"
    )
    pages = [
        ordering.get_page(names_df, ordering.asc_case_insensitive("name"), n, 3)
        for n in range(3)
    ]
    actual = [[row.name for row in page.collect()] for page in pages]
    assert actual == [["boiled", "Raw", "raw"], ["UHT", None], []]


@pytest.mark.parametrize("count", [1, 2, 7, len(ROWS)])
def test_approx_percentiles_are_accurate_and_monotonic(spark, count):
    amounts = PANDAS_DF.x.dropna()[:count].sort_values()
    actual = collect_sorted(
        with_approx_percentile(values(spark, None, *amounts), "x", "estimate")
    )
    estimates = [estimate for _, estimate in actual[:-1]]
    assert estimates == pytest.approx(
        list(100 * amounts.rank() / len(amounts)), abs=0.5
    )
    assert estimates == sorted(estimates) and estimates[-1] <= 100
    assert len(set(actual)) == amounts.nunique() + 1 and actual[-1] == (None, None)


def test_scaling_ignores_missing_values(spark):
    df = values(spark, -1, 0, 3, INF, None)
    scaled_df = scale_to_unit(df, compute_value_ranges(df, ["x"]))
    assert collect_sorted(scaled_df) == [(0,), (0.25,), (1,), (None,), (None,)]
