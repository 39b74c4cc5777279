"""Percentile ranks and z-scores for measurement rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaygrid.catalog import GLYCATION_CATALOG, Catalog
from assaygrid.operators.columns import nullify_non_finite, with_group_sums
from assaygrid.operators.ranking import with_percentiles, with_scores, with_zscores
from assaygrid.operators.scaling import with_approx_percentile
from assaygrid.plans.core import read_items, score_items
from assaygrid.reporting import JobResult
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_catalog, read_table
from assaygrid.workspace import new_output_path


def write_scored_items(
    measurements_df: DataFrame, output_folder: str, catalog: Catalog = GLYCATION_CATALOG
) -> JobResult:
    """Score all measurements and publish them as ``scored``, replacing any previous release."""
    df = measurements_df.select("row_id", "food", "specification", *catalog.columns)
    output = VersionedOutput(measurements_df.sparkSession, output_folder)
    with output.new_version() as version:
        version.publish(
            "scored", score_items(df, ["row_id"], catalog), ["*"], "parquet"
        )
    return JobResult(output.read("scored"), output.report)


def score_within_categories(items: DataFrame) -> DataFrame:
    """Compute each total's percentile and z-score by category. Null categories form one group."""
    df = items.select("row_id", col("food").alias("category"), "total")
    prefixes = {"total": "category"}
    group_cols = ["category"]
    scored_df = with_percentiles(
        with_zscores(df, prefixes, group_cols, "category_rows"), prefixes, group_cols
    )
    return scored_df.select(
        *df.columns, "category_rows", "category_percentile", "category_zscore"
    )


def compare_flags(measurements_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute crosslinking subtotals and percentiles, as is and with presumed flags inverted."""
    groups = {
        "subtotal": catalog.groups["crosslinking_subtotal"],
        "flipped_subtotal": catalog.with_presumptions_flipped().groups[
            "crosslinking_subtotal"
        ],
    }
    sums_df = with_group_sums(measurements_df, groups).select("row_id", *groups)
    return with_percentiles(
        sums_df, {"subtotal": "subtotal", "flipped_subtotal": "flipped"}
    )


def score_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's three sums with exact percentiles and z-scores, in published order."""
    measurements_df = read_table(spark, sf_dir, "measurements")
    return write_scored_items(measurements_df, new_output_path(spark, "scores")).rows


def percentile_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact percentile of each row's total."""
    return with_percentiles(
        read_items(spark, sf_dir).select("row_id", "total"), {"total": "total"}
    )


def approx_percentile_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each total's percentile to within 0.5 points, using two scans and no shuffle."""
    totals_df = read_items(spark, sf_dir).select("row_id", "total")
    return with_approx_percentile(totals_df, "total", "total_percentile")


def zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the z-score of each row's total."""
    return with_zscores(
        read_items(spark, sf_dir).select("row_id", "total"), {"total": "total"}
    )


def measure_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact percentile and z-score of each individual measure for every row."""
    measures = GLYCATION_CATALOG.columns
    df = read_table(spark, sf_dir, "measurements").select("row_id", *measures)
    scored_df = with_scores(nullify_non_finite(df, measures), {m: m for m in measures})
    score_cols = (
        f"{measure}_{score}"
        for measure in measures
        for score in ("percentile", "zscore")
    )
    return scored_df.select("row_id", *score_cols)


def scores_within_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each item against the other items in its food category."""
    return score_within_categories(read_items(spark, sf_dir))


def catalog_flag_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Show how each item's crosslinking score would change if the presumed flags were wrong."""
    return compare_flags(
        read_table(spark, sf_dir, "measurements"), read_catalog(spark, sf_dir)
    )
