"""Per-item pooling of studies, outlier detection and study bias estimation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    isnotnull,
    log,
    sqrt,
    stddev_samp,
    var_pop,
    when,
)

from assaygrid.operators.effects import fit_two_way_effects
from assaygrid.operators.joins import join_lookup
from assaygrid.operators.ranking import compute_exact_quantiles
from assaygrid.plans.core import read_items
from assaygrid.workspace import checkpoint

# A z-score requires at least MIN_PEERS other rows with a standard deviation above MIN_DEVIATION.
MIN_PEERS = 5
MIN_DEVIATION = 0.001
OUTLIER_ZSCORE = 3.0

_NAME_KEY = ["specification"]
# Subtracting a row that exceeds this share of its item's sum of squares loses too much precision.
_DOMINANT_SHARE = 0.99


def pool_studies(items: DataFrame) -> DataFrame:
    """Compute each name's median of per-study median totals and their median absolute deviation."""
    named_df = items.filter(isnotnull("specification"))
    study_medians_df = checkpoint(
        compute_exact_quantiles(
            named_df, "total", [*_NAME_KEY, "study_id"], {"vote": 0.5}
        )
    )
    consensus_df = checkpoint(
        compute_exact_quantiles(
            study_medians_df, "vote", _NAME_KEY, {"consensus_total": 0.5}
        )
    )
    deviations_df = join_lookup(
        study_medians_df, consensus_df.drop("size"), _NAME_KEY
    ).withColumn("gap", F.abs(col("vote") - col("consensus_total")))
    mad_df = compute_exact_quantiles(
        deviations_df, "gap", _NAME_KEY, {"spread": 0.5}
    ).drop("size")
    ranges_df = study_medians_df.groupBy(*_NAME_KEY).agg(
        F.sum("size").alias("row_count"),
        F.min("vote").alias("lowest_vote"),
        F.max("vote").alias("highest_vote"),
    )
    return (
        ranges_df.join(consensus_df, _NAME_KEY)
        .join(mad_df, _NAME_KEY)
        .select(
            "specification",
            "row_count",
            col("size").alias("study_count"),
            "consensus_total",
            "lowest_vote",
            "highest_vote",
            "spread",
        )
    )


def find_outliers(items: DataFrame) -> DataFrame:
    """Find outlier totals by leave-one-out z-score among rows with the same name.

    Peer statistics are derived by removing each row from its item's mean and sum of squared
    deviations (``scatter``), which avoids a self-join. At most one row can dominate an item's
    scatter; its peer statistics are aggregated directly from the other rows.
    """
    named_df = items.filter(isnotnull("specification")).select(
        "row_id", *_NAME_KEY, "total"
    )
    total = col("total")
    peer_count = col("peer_rows")
    residual = total - col("mean")
    is_dominant = _dominates_scatter(total)
    peer_mean = when(is_dominant, col("rest_mean")).otherwise(
        col("mean") - residual / peer_count
    )
    peer_stddev = when(is_dominant, col("rest_deviation")).otherwise(
        sqrt((col("scatter") - _scatter_contribution(total)) / (peer_count - 1))
    )
    zscore = when(peer_stddev > MIN_DEVIATION, (total - peer_mean) / peer_stddev)
    return (
        join_lookup(named_df, _compute_peer_stats(named_df), _NAME_KEY)
        .select(
            *named_df.columns,
            peer_count,
            peer_mean.alias("peer_mean"),
            zscore.alias("peer_zscore")
        )
        .filter(F.abs("peer_zscore") > OUTLIER_ZSCORE)
    )


def _compute_peer_stats(df: DataFrame) -> DataFrame:
    stats_df = checkpoint(
        df.groupBy(*_NAME_KEY)
        .agg(
            (count("*") - 1).alias("peer_rows"),
            avg("total").alias("mean"),
            (var_pop("total") * count("*")).alias("scatter"),
            F.min("total").alias("least"),
            F.max("total").alias("greatest"),
        )
        .filter((col("peer_rows") >= MIN_PEERS) & (col("scatter") > MIN_DEVIATION**2))
    )
    dominated_df = stats_df.filter(
        _dominates_scatter(col("least")) | _dominates_scatter(col("greatest"))
    )
    non_dominant_stats_df = (
        join_lookup(df, dominated_df, _NAME_KEY)
        .filter(~_dominates_scatter(col("total")))
        .groupBy(*_NAME_KEY)
        .agg(
            avg("total").alias("rest_mean"),
            stddev_samp("total").alias("rest_deviation"),
        )
    )
    return stats_df.drop("least", "greatest").join(
        non_dominant_stats_df, _NAME_KEY, "left"
    )


def _scatter_contribution(total: Column) -> Column:
    """Return the decrease in an item's sum of squares when one row with this total is removed."""
    return (total - col("mean")) ** 2 * (1 + 1 / col("peer_rows"))


def _dominates_scatter(total: Column) -> Column:
    return _scatter_contribution(total) > _DOMINANT_SHARE * col("scatter")


def estimate_study_bias(items: DataFrame) -> DataFrame:
    """Estimate each study's multiplicative bias, controlling for the items it measured."""
    log_totals_df = items.filter(
        isnotnull("specification") & (col("total") > 0)
    ).select("study_id", "specification", log("total").alias("log_total"))
    effects_df = fit_two_way_effects(
        log_totals_df, "study_id", "specification", "log_total"
    )
    return effects_df.select(
        "study_id", "row_count", exp("effect").alias("bias_factor")
    )


def item_consensus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a robust consensus total for each item name, with its between-study spread."""
    return pool_studies(read_items(spark, sf_dir))


def replicate_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return outliers, such as unit errors, among the measurements of each item."""
    return find_outliers(read_items(spark, sf_dir))


def study_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the estimated bias factor of each study."""
    return estimate_study_bias(read_items(spark, sf_dir))
