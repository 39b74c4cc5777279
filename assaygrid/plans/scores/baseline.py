"""Score new submissions against a stored baseline distribution without rescoring existing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, try_divide

from assaygrid.functions.numbers import sample_stddev
from assaygrid.operators.changes import distinct_upserts
from assaygrid.operators.ranking import add_rank_counts, percentile
from assaygrid.plans.core import read_items, with_sums
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_table
from assaygrid.workspace import checkpoint, new_output_path


def write_baseline(items: DataFrame, baseline_folder: str) -> None:
    """Write the frequency of each total, plus the row count, mean and standard deviation."""
    stats_df = items.agg(
        count("*").alias("size"),
        avg("total").alias("mean"),
        sample_stddev(col("total")).alias("deviation"),
    )
    with VersionedOutput(items.sparkSession, baseline_folder).new_version() as version:
        version.replace("counts", items.groupBy("total").agg(count("*").alias("ties")))
        version.report.update(stats_df.first().asDict())


def score_submissions(submissions_df: DataFrame, baseline_folder: str) -> DataFrame:
    """Add the z-score and percentile of each ``total`` relative to the baseline.

    Each percentile is computed as if that row were the only one added to the baseline.
    """
    baseline = VersionedOutput(submissions_df.sparkSession, baseline_folder)
    ranked_df = add_rank_counts(
        checkpoint(submissions_df), baseline.read("counts"), "total"
    )
    row_count, mean, stddev = (
        lit(baseline.report[stat]).cast("double")
        for stat in ("size", "mean", "deviation")
    )
    return ranked_df.select(
        *submissions_df.columns,
        percentile(col("below"), col("ties") + 1, row_count + 1).alias(
            "total_percentile"
        ),
        try_divide(col("total") - mean, stddev).alias("total_zscore"),
    )


def score_against_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each submitted row against the published distribution."""
    baseline_folder = new_output_path(spark, "baseline")
    write_baseline(read_items(spark, sf_dir), baseline_folder)
    submissions_df = distinct_upserts(
        with_sums(read_table(spark, sf_dir, "measurement_changes"))
    )
    return score_submissions(
        submissions_df.select("change_id", "row_id", "total"), baseline_folder
    )
