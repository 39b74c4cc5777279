"""Iterative, approximate and bootstrap statistics, checked against direct computation."""

import re
import statistics

import numpy as np
import pandas as pd
import pytest

from assaygrid.catalog import COOKING_METHODS, GLYCATION_CATALOG
from assaygrid.plans.core import read_items, with_cooking_method, with_sums
from assaygrid.plans.items import agreement
from assaygrid.plans.items.arrivals import approx_distinct_names
from assaygrid.plans.methods import clipping, distributions, effects
from assaygrid.plans.scores import measures
from assaygrid.plans.scores.standing import approx_percentile_rank
from assaygrid.sources.tables import read_vocabulary, create_local_df
from tests.support import assert_same_rows, make_table, collect_sorted


@pytest.fixture(scope="module")
def items(spark, tables):
    return with_cooking_method(
        read_items(spark, tables), read_vocabulary(spark, tables)
    ).toPandas()


def make_items(spark, rows):
    columns = ("specification", "cml", "study_id")
    return with_sums(
        make_table(spark, "measurements", [dict(zip(columns, row)) for row in rows])
    )


def clip(totals):
    retained, iterations = list(totals), 0
    while True:
        mean, stddev = statistics.mean(retained), (
            statistics.stdev(retained) if retained[1:] else None
        )
        inliers = [
            total for total in retained if abs(total - mean) <= 3 * (stddev or 0)
        ]
        if len(inliers) == len(retained):
            return len(totals), len(retained), iterations, mean, stddev
        retained, iterations = inliers, iterations + 1


def compute_ridge_bias(pdf):
    """Compute reference study effects by solving the dense ridge normal equations."""
    pdf = pdf[pdf.specification.notna() & (pdf.total > 0)]
    y = np.log(pdf.total) - np.log(pdf.total).mean()
    crosstab = pdf.groupby(["study_id", "specification"]).size().unstack(fill_value=0)
    counts = crosstab.to_numpy(float)
    weights = counts / (counts.sum(axis=0) + 1)
    lhs = np.diag(counts.sum(axis=1) + 1) - weights @ counts.T
    rhs = y.groupby(pdf.study_id).sum() - weights @ y.groupby(pdf.specification).sum()
    return zip(crosstab.index, crosstab.sum(axis=1), np.exp(np.linalg.solve(lhs, rhs)))


def test_clipped_means_match_reference_on_sample_data(spark, tables, items):
    expected = [
        (method, *clip(totals))
        for method, totals in items.groupby("cooking_method").total
    ]
    assert_same_rows(clipping.clipped_method_means(spark, tables).collect(), expected)


def test_clipping_is_numerically_stable_with_extreme_outliers(spark):
    groups = {
        "spiked": [1 + n / 1000 for n in range(30)] + [1e4, 1e12, 1e40],
        "equal but one": [0.1] * 20 + [7.0],
        "single": [3.0],
    }
    rows = [(method, total) for method, totals in groups.items() for total in totals]
    actual = clipping.compute_sigma_clipped_means(
        create_local_df(spark, rows, "cooking_method string, total double")
    )
    assert_same_rows(
        actual.collect(), [(method, *clip(totals)) for method, totals in groups.items()]
    )


def test_method_effects_match_ordinary_least_squares(spark, tables, items):
    rows = items[items.cooking_method.notna() & (items.total > 0)]
    base_names = rows.specification.str.rpartition(" (")[0]
    design = pd.get_dummies(rows.cooking_method, dtype=float).drop(columns="raw")
    design["y"] = np.log(rows.total)
    design -= design.groupby(base_names).transform("mean")
    y = design.pop("y")
    factors = {"raw": 1.0} | dict(zip(design, np.exp(np.linalg.lstsq(design, y)[0])))
    counts = (
        rows.assign(base=base_names)
        .groupby("cooking_method")
        .base.agg(["size", "nunique"])
    )
    expected = [(*entry, factors[entry[0]]) for entry in counts.itertuples()]
    assert_same_rows(effects.adjusted_method_effects(spark, tables).collect(), expected)


def test_method_effects_are_estimated_only_for_methods_connected_to_raw(spark):
    rows = [("a (raw)", 1), ("a (boiled)", 2), ("b (boiled)", 5), ("b (UHT)", 15)]
    actual = effects.fit_method_effects(
        make_items(spark, [*rows, ("c (stewed)", 9)]), COOKING_METHODS
    )
    expected = [("raw", 1), ("boiled", 2), ("UHT", 6), ("stewed", None)]
    assert_same_rows(
        collect_sorted(actual, "cooking_method", "factor_vs_raw"), expected
    )


def test_study_bias_converges_to_closed_form_solution(spark, tables, items):
    assert_same_rows(
        agreement.study_bias(spark, tables).collect(), compute_ridge_bias(items), 1e-7
    )


def test_study_bias_handles_skewed_study_and_name_keys(spark, as_if_large):
    rows = [("hot", n + 1, n) for n in range(50)] + [
        (f"n{n}", 3 * n, 0) for n in range(50)
    ]
    skewed_df = make_items(spark, [*rows, ("apart", 7, 99), (None, 5, 98)])
    actual = agreement.estimate_study_bias(skewed_df).collect()
    assert_same_rows(actual, compute_ridge_bias(skewed_df.toPandas()), 1e-7)


def test_study_bias_iterations_do_not_broadcast_or_reshuffle_cached_cells(
    spark, plans_run
):
    df = make_items(spark, [(f"n{n % 7}", n + 1, n % 4) for n in range(20)])
    actual = agreement.estimate_study_bias(df).collect()
    assert_same_rows(actual, compute_ridge_bias(df.toPandas()), 1e-7)
    iteration_plans = [plan for plan in plans_run if "pull#" in plan]
    assert len(iteration_plans) > 1
    for plan in iteration_plans:
        assert "Broadcast" not in plan
        assert (
            len(
                re.findall(
                    r"ShuffledHashJoin.*\n(?:.*Filter.*\n)?.*InMemoryTable", plan
                )
            )
            == 2
        )


def test_study_bias_is_empty_without_valid_rows(spark):
    assert agreement.estimate_study_bias(
        make_items(spark, [(None, 5, 1), ("a", 0, 2)])
    ).isEmpty()


def test_extreme_outlier_does_not_distort_peer_statistics(spark):
    peers = [1.0, 1.01, 1.02, 1.03, 1.04]
    rows = [("varied", x) for x in [*peers, 1e9]] + [
        ("flat", x) for x in [0.1] * 5 + [1e9]
    ]
    expected_zscore = (1e9 - statistics.mean(peers)) / statistics.stdev(peers)
    actual = agreement.find_outliers(make_items(spark, rows))
    assert_same_rows(actual.collect(), [(6, "varied", 1e9, 5, 1.02, expected_zscore)])


def test_bootstrap_intervals_have_expected_width_and_are_deterministic(
    spark, tables, items, request
):
    actual = collect_sorted(distributions.bootstrap_method_means(spark, tables))
    assert len(actual) == items.cooking_method.nunique()
    for method, study_count, row_count, mean, low, high in actual:
        group = items[items.cooking_method == method]
        sq_residuals = (group.total - mean).groupby(group.study_id).sum() ** 2
        assert (study_count, row_count, mean) == (
            len(sq_residuals),
            len(group),
            pytest.approx(group.total.mean()),
        )
        assert group.total.min() <= low <= high <= group.total.max()
        if study_count >= 100 and sq_residuals.max() <= sq_residuals.sum() / 4:
            half_widths = (
                np.array([mean - low, high - mean])
                * row_count
                / np.sqrt(sq_residuals.sum())
            )
            assert ((half_widths > 1.4) & (half_widths < 2.7)).all()
    request.getfixturevalue("as_if_large")
    rerun_df = distributions.bootstrap_method_means(spark, tables)
    assert [row[-2:] for row in collect_sorted(rerun_df)] == [
        row[-2:] for row in actual
    ]


def test_principal_components_match_numpy_svd(spark, tables, items):
    amounts = items[GLYCATION_CATALOG.columns].to_numpy()
    amounts = amounts[np.isfinite(amounts).all(axis=1)]
    _, singular_values, components = np.linalg.svd(
        (amounts - amounts.mean(0)) / amounts.std(0), False
    )
    expected = [
        (
            n + 1,
            measure,
            loading * np.sign(max(components[n], key=abs)),
            singular_values[n] ** 2 / amounts.size,
        )
        for n in range(3)
        for measure, loading in zip(GLYCATION_CATALOG.columns, components[n])
    ]
    assert_same_rows(
        measures.measure_principal_components(spark, tables).collect(), expected
    )


def test_constant_measure_yields_null_correlation_and_no_components(spark):
    df = create_local_df(
        spark, [(n, n**3, 0.1) for n in range(30)], "a double, b double, c double"
    )
    actual = collect_sorted(
        measures.correlate_measures(df, df.columns), "measure_b", "spearman"
    )
    assert_same_rows(actual, [("b", 1), ("c", None), ("c", None)])
    assert measures.principal_components(df, df.columns).isEmpty()


def test_approx_percentiles_are_accurate_on_sample_data(spark, tables, items):
    actual = approx_percentile_rank(spark, tables).toPandas().sort_values("total")
    assert len(actual) == len(items) and actual.total_percentile.is_monotonic_increasing
    assert (
        actual.total_percentile - 100 * actual.total.rank() / len(actual)
    ).abs().max() <= 0.5


def test_approx_quantiles_are_within_one_percent_rank_error(spark, tables, items):
    groups = items.dropna(subset=["food", "cooking_method"]).groupby(
        ["food", "cooking_method"]
    )
    actual = distributions.approx_method_quantiles(spark, tables).collect()
    assert len(actual) == len(groups)
    for category, method, row_count, *estimates in actual:
        totals = groups.get_group((category, method)).total
        assert row_count == len(totals) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (totals < estimate).sum() <= (quantile + 0.01) * row_count + 1
            assert (totals <= estimate).sum() >= (quantile - 0.01) * row_count - 1


def test_approx_distinct_names_is_within_five_percent(spark, tables, items):
    named_items = items[items.specification.notna()]
    months = named_items.received_at.dt.to_period("M").dt.start_time.dt.date
    actual = approx_distinct_names(spark, tables).collect()
    assert len(actual) == months.nunique()
    for month, row_count, monthly_distinct, cumulative_distinct in actual:
        assert row_count == (months == month).sum()
        expected = [
            named_items.specification[mask].nunique()
            for mask in (months == month, months <= month)
        ]
        assert [monthly_distinct, cumulative_distinct] == pytest.approx(
            expected, rel=0.05, abs=2
        )
