"""Held-out accuracy of the models, and their behaviour with sparse or empty training data."""

import numpy as np
import pandas as pd
import pytest

from assaygrid.catalog import COOKING_METHODS, GLYCATION_CATALOG
from assaygrid.operators.kmeans import assign, fit_centroids
from assaygrid.plans.embeddings.names import read_items_and_cache
from assaygrid.plans.models import imputation, methods, names, profiles
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import create_local_df
from tests.support import INF, NAN, make_table, collect_sorted

MEASURES = GLYCATION_CATALOG.columns


@pytest.fixture(scope="module")
def rows(tables):
    return pd.read_parquet(f"{tables}/measurements.parquet").replace([INF, -INF], NAN)


def test_method_classifier_beats_majority_class_baseline(spark, tables, rows):
    predictions = methods.predict_cooking_method(spark, tables).toPandas()
    suffixes = tuple(f" ({method})" for method in COOKING_METHODS)
    is_train = rows.specification.str.endswith(suffixes, na=False) & (
        rows.study_id % 5 != 0
    )
    assert sorted(predictions.row_id) == sorted(rows.row_id[~is_train])
    assert predictions.predicted_method.isin(COOKING_METHODS).all()
    test_pdf = predictions[predictions.row_set == "test"]
    baseline_accuracy = test_pdf.known_method.value_counts(normalize=True).max()
    assert (
        test_pdf.known_method == test_pdf.predicted_method
    ).mean() >= baseline_accuracy + 0.2


@pytest.mark.parametrize("study_id, expected", [(1, "raw"), (5, None)])
def test_row_without_measures_is_predicted_unless_training_set_is_empty(
    spark, study_id, expected
):
    records = [
        {"study_id": study_id, "specification": "Egg (raw)", "cml": 1},
        {"food": "new"},
    ]
    result = methods.predict_methods(
        make_table(spark, "measurements", records), ["raw"], MEASURES
    )
    assert collect_sorted(result.rows)[-1] == (2, "unlabelled", None, expected)


def test_predicts_categories_for_held_out_names(spark, tables, rows):
    result = names.predict_categories(*read_items_and_cache(spark, tables))
    predictions = result.rows.toPandas().merge(rows, on="row_id", validate="1:1")
    assert (
        (predictions.row_set == "missing") == (predictions.food.fillna("") == "")
    ).all()
    assert (
        predictions.groupby("specification").predicted_category.nunique() == 1
    ).all()
    test_pdf = predictions[predictions.row_set == "test"]
    assert (
        rows.groupby("specification").row_id.min()[test_pdf.specification] % 5 == 0
    ).all()
    accuracy = (
        (test_pdf.food == test_pdf.predicted_category)
        .groupby(test_pdf.specification)
        .mean()
        .mean()
    )
    assert accuracy >= 0.75 and result.report["accuracy"] == pytest.approx(accuracy)


def test_predicts_totals_for_held_out_names(spark, tables):
    result = names.predict_totals(*read_items_and_cache(spark, tables))
    predictions = result.rows.toPandas()
    mse = ((predictions.predicted_log_total - predictions.mean_log_total) ** 2).mean(
        skipna=False
    )
    assert mse <= 0.8 * predictions.mean_log_total.var(ddof=0)
    assert result.report["mean_squared_error"] == pytest.approx(mse)


def test_imputation_beats_median_baseline(spark, tables, rows):
    predictions = imputation.impute_missing_measures(spark, tables).toPandas()
    is_held_out = rows.study_id % 5 == 0
    assert (
        np.isfinite(predictions.predicted_amount).all()
        and (predictions.predicted_amount >= 0).all()
    )
    assert (predictions.row_set == "missing").sum() == rows[
        MEASURES
    ].isna().to_numpy().sum()
    for measure, test_pdf in predictions[predictions.row_set == "test"].groupby(
        "measure"
    ):
        assert len(test_pdf) == rows[measure][is_held_out].count()
        baseline_mae = (
            (test_pdf.known_amount - rows[measure][~is_held_out].median()).abs().mean()
        )
        assert (
            test_pdf.known_amount - test_pdf.predicted_amount
        ).abs().mean() <= 0.8 * baseline_mae


def test_imputation_avoids_target_leakage_and_flags_imputed_values(spark, tmp_path):
    training = [{"cml": 1, "cel": 2}, {"cml": 3, "cel": 6}, {"cml": NAN, "cel": 4}]
    held_out = [{"study_id": 5, "cml": amount, "cel": 4} for amount in (1, 500)]
    measurements = make_table(spark, "measurements", training + held_out)
    result = imputation.impute_measures(
        measurements, ["cml", "cel", "gold"], str(tmp_path)
    )
    estimates = result.rows.where("measure != 'cel'").select(
        "measure", "predicted_amount"
    )
    (_, estimate), untrained = collect_sorted(estimates.distinct())
    assert estimate == pytest.approx(2, rel=0.1) and untrained == ("gold", None)
    completed = collect_sorted(
        VersionedOutput(spark, tmp_path).read("completed"), "row_id", "cml", "estimated"
    )
    assert completed == [
        (1, 1, []),
        (2, 3, []),
        (3, estimate, ["cml"]),
        (4, 1, []),
        (5, 500, []),
    ]
    assert result.report["mean_absolute_error"]["cml"] == pytest.approx(499 / 2)


def test_profile_clusters_are_compact_and_converged(spark, tables, rows):
    valid_rows = rows[
        (rows[MEASURES] >= 0).all(axis=1) & (rows[MEASURES].sum(axis=1) > 0)
    ]
    clustered = profiles.cluster_measure_profiles(spark, tables).toPandas()
    assert sorted(clustered.row_id) == sorted(valid_rows.row_id) and set(
        clustered.cluster_no
    ) == set(range(8))
    amounts = clustered.merge(valid_rows)[MEASURES]
    proportions = amounts.div(amounts.sum(axis=1), axis=0)
    centroids = proportions.groupby(clustered.cluster_no).mean().to_numpy()
    distances = ((proportions.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clustered.cluster_no).mean() >= 0.95
    inertia = distances[np.arange(len(clustered)), clustered.cluster_no].sum()
    assert inertia <= 0.3 * len(proportions) * proportions.var(ddof=0).sum()


def test_rare_profiles_get_own_clusters_despite_many_duplicates(spark, tmp_path):
    records = [{"cml": 1, "cel": 1}] * 20_000 + [
        {"cml": 1, "cel": amount} for amount in (0, 3, 9)
    ]
    measurements = make_table(spark, "measurements", records)
    profiles.cluster_profiles(measurements, ["cml", "cel"], str(tmp_path), clusters=4)
    clusters = collect_sorted(
        VersionedOutput(spark, tmp_path).read("clusters"), "row_count", "cml"
    )
    assert clusters == [(1, 0.1), (1, 0.25), (1, 1), (20_000, 0.5)]


def test_kmeans_iterates_until_centroids_converge(spark):
    points = np.random.default_rng(0).random((4000, 1))
    points_df = create_local_df(
        spark, list(enumerate(points)), "id bigint, vector array<double>"
    )
    centroids = fit_centroids(points_df, "id", 3, moving_share=0)
    labels = assign(points, centroids)
    assert centroids[:, 0] == pytest.approx(
        [points[labels == n].mean() for n in range(3)], abs=1e-3
    )
