"""Validate published sums and z-scores against the measures in the same file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from assaygrid.catalog import GLYCATION_CATALOG, SCORE_FIELDS, SCORE_PREFIXES, Catalog
from assaygrid.functions.numbers import row_sum
from assaygrid.operators.joins import join_lookup
from assaygrid.sources.json_records import parse_files, read_published_files

# Maximum rounding error of a value published to two decimal places.
_ROUNDING_TOLERANCE = 0.0051
# Below this standard deviation, a file's sums are treated as constant.
_MIN_STDDEV = 1e-6


def audit_scores(
    files_df: DataFrame, catalog: Catalog = GLYCATION_CATALOG
) -> DataFrame:
    """Return the published and recomputed sum and z-score for each record and measure group.

    A value is flagged if it is missing or differs by more than the rounding of the published
    measures can explain. Each readable item file is validated independently.
    """
    item_files_df = files_df.filter(col("kind") == "items").select("export_id", "body")
    groups = array(
        *(
            _build_stated_scores(sum_col, columns)
            for sum_col, columns in catalog.groups.items()
        )
    )
    records_df = parse_files(item_files_df, catalog.item_fields).records
    sums_df = records_df.select("export_id", "record_no", "food", inline(groups))

    group_keys = ["export_id", "measure_group"]
    computed_sum = col("computed_sum")
    stddev = col("sd")
    stats_df = sums_df.groupBy(*group_keys).agg(
        avg(computed_sum).alias("mean"), stddev_samp(computed_sum).alias("sd")
    )
    num_terms = col("terms")
    stated_zscore = col("stated_zscore")
    zscore = when(stddev >= _MIN_STDDEV, (computed_sum - col("mean")) / stddev)
    tolerance_factor = 1 + 2 * num_terms * (1 + F.abs(stated_zscore)) / stddev
    zscore_differs = when(
        zscore.isNotNull(), _exceeds_tolerance(stated_zscore, zscore, tolerance_factor)
    )
    return join_lookup(sums_df, stats_df, group_keys).select(
        "export_id",
        "record_no",
        "measure_group",
        "food",
        "stated_sum",
        computed_sum,
        _exceeds_tolerance(col("stated_sum"), computed_sum, 1 + num_terms).alias(
            "sum_differs"
        ),
        stated_zscore,
        zscore.alias("computed_zscore"),
        zscore_differs.otherwise(False).alias("zscore_differs"),
    )


def _build_stated_scores(sum_col: str, columns: list[str]) -> Column:
    return struct(
        lit(SCORE_FIELDS[sum_col].removesuffix("Subtotal")).alias("measure_group"),
        lit(len(columns)).alias("terms"),
        col(sum_col).alias("stated_sum"),
        row_sum(columns).alias("computed_sum"),
        col(f"{SCORE_PREFIXES[sum_col]}_zscore").alias("stated_zscore"),
    )


def _exceeds_tolerance(
    stated: Column, computed: Column, tolerance_factor: Column
) -> Column:
    return stated.isNull() | (
        F.abs(stated - computed) > _ROUNDING_TOLERANCE * tolerance_factor
    )


def audit_published_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each published sum and z-score is consistent with the published measures."""
    return audit_scores(read_published_files(spark, sf_dir))
