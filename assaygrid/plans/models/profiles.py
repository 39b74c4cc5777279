"""Cluster rows by their compound proportions, independent of the total amount."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, avg, col, count, lit

from assaygrid.catalog import GLYCATION_CATALOG
from assaygrid.functions.numbers import row_sum
from assaygrid.operators.columns import filter_finite_rows
from assaygrid.operators.kmeans import fit_centroids, nearest_centroid
from assaygrid.reporting import JobResult
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_table
from assaygrid.workspace import checkpoint, new_output_path


def cluster_profiles(
    measurements: DataFrame,
    measures: Sequence[str],
    output_folder: str,
    clusters: int = 8,
) -> JobResult:
    """Run k-means on the shares of complete, non-negative rows; write centroids to ``clusters``."""
    total = col("total")
    profiles_df = checkpoint(
        filter_finite_rows(measurements, measures)
        .withColumn("total", row_sum(measures))
        .filter((array_min(array(*measures)) >= 0) & (total > 0))
        .select("row_id", array(*(col(m) / total for m in measures)).alias("vector"))
    )
    vector = col("vector")
    centroids = fit_centroids(profiles_df, "row_id", clusters)
    cluster_no = (
        lit(0) if centroids is None else nearest_centroid(vector, centroids)["index"]
    )
    assigned_df = checkpoint(profiles_df.withColumn("cluster_no", cluster_no))
    mean_shares = (
        avg(vector[position]).alias(measure)
        for position, measure in enumerate(measures)
    )
    clusters_df = assigned_df.groupBy("cluster_no").agg(
        count("*").alias("row_count"), *mean_shares
    )
    with VersionedOutput(
        measurements.sparkSession, output_folder
    ).new_version() as version:
        version.replace("clusters", clusters_df)
    return JobResult(assigned_df.drop("vector"), version.report)


def cluster_measure_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each complete row to one of eight clusters."""
    measurements = read_table(spark, sf_dir, "measurements")
    return cluster_profiles(
        measurements, GLYCATION_CATALOG.columns, new_output_path(spark, "profiles")
    ).rows
