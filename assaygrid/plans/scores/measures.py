"""Summary statistics, min-max scaling, correlations and PCA for the measure columns."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
)

from assaygrid.catalog import GLYCATION_CATALOG
from assaygrid.functions.numbers import finite_or_null
from assaygrid.operators.columns import filter_finite_rows
from assaygrid.operators.moments import compute_moments
from assaygrid.operators.ranking import with_percentiles
from assaygrid.operators.scaling import scale_to_unit, compute_value_ranges
from assaygrid.reporting import JobResult, log_report
from assaygrid.sources.tables import read_table, create_local_df


def profile_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per measure with counts, min, max, mean and stddev, in a single pass."""

    def build_stats_struct(measure: str) -> Column:
        amount = finite_or_null(col(measure))
        return struct(
            lit(measure).alias("measure"),
            F.count(amount).alias("present_rows"),
            count_if(amount.isNull()).alias("missing_rows"),
            count_if(amount == 0).alias("zero_rows"),
            count_if(amount < 0).alias("negative_rows"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
            avg(amount).alias("mean_amount"),
            stddev_samp(amount).alias("sd_amount"),
        )

    return df.agg(array(*map(build_stats_struct, measures)).alias("all")).select(
        inline("all")
    )


def rescale_measures(df: DataFrame, measures: Sequence[str]) -> JobResult:
    """Min-max scale each measure to [0, 1] and report the ranges used."""
    ranges = compute_value_ranges(df, measures)
    return JobResult(scale_to_unit(df, ranges), log_report("measure ranges", ranges))


def correlate_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations over rows where all measures are finite.

    ``df`` should include an ID column so that large groups of identical rows can be split.
    """
    complete_df = filter_finite_rows(df, measures)
    ranked_df = with_percentiles(
        complete_df, {measure: measure for measure in measures}
    )
    # Percentiles are rescaled ranks, so their Pearson correlation is the Spearman correlation.
    moments = compute_moments(
        ranked_df, array(*measures, *(f"{m}_percentile" for m in measures))
    )
    row_count = moments.count if moments else 0
    num_measures = len(measures)
    corr = (
        moments.correlation
        if moments
        else np.full((2 * num_measures, 2 * num_measures), np.nan)
    )
    corr = np.where(np.isnan(corr), None, corr)
    return create_local_df(
        df.sparkSession,
        [
            (
                measures[i],
                measures[j],
                row_count,
                corr[i, j],
                corr[num_measures + i, num_measures + j],
            )
            for i, j in combinations(range(num_measures), 2)
        ],
        "measure_a string, measure_b string, row_count bigint, pearson double, spearman double",
    )


def principal_components(
    df: DataFrame, measures: Sequence[str], count: int = 3
) -> DataFrame:
    """Return the top ``count`` eigenvectors of the measures' correlation matrix.

    The result is empty if any measure is constant. Each eigenvector's sign is chosen so that its
    largest-magnitude loading is positive.
    """
    moments = compute_moments(filter_finite_rows(df, measures), array(*measures))
    loadings = []
    if moments and np.isfinite(moments.correlation).all():
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        for component_no in range(1, min(count, len(measures)) + 1):
            vector, variance_ratio = eigenvectors[:, -component_no], eigenvalues[
                -component_no
            ] / len(measures)
            vector = vector * np.sign(vector[np.abs(vector).argmax()])
            loadings += [
                (component_no, m, loading, variance_ratio)
                for m, loading in zip(measures, vector)
            ]
    schema = "component_no int, measure string, loading double, explained_share double"
    return create_local_df(df.sparkSession, loadings, schema)


def measure_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each measure's missing, zero and negative counts, range, mean and stddev."""
    return profile_measures(
        read_table(spark, sf_dir, "measurements"), GLYCATION_CATALOG.columns
    )


def minmax_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's measures min-max scaled to [0, 1]."""
    df = read_table(spark, sf_dir, "measurements").select(
        "row_id", *GLYCATION_CATALOG.columns
    )
    return rescale_measures(df, GLYCATION_CATALOG.columns).rows


def measure_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairwise correlations, showing which compounds can serve as proxies for others."""
    df = read_table(spark, sf_dir, "measurements").select(
        "row_id", *GLYCATION_CATALOG.columns
    )
    return correlate_measures(df, GLYCATION_CATALOG.columns)


def measure_principal_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three principal components of the compound measures."""
    return principal_components(
        read_table(spark, sf_dir, "measurements"), GLYCATION_CATALOG.columns
    )
