"""Detect duplicate documents and diff consecutive editions of a study.

Rows are compared on their two text columns and their parsed numeric measures. Number formatting,
row order, column order and extra columns are ignored.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    count,
    count_distinct,
    explode,
    lit,
    sha2,
    struct,
    substring,
    to_json,
)

from assaygrid.catalog import Catalog
from assaygrid.operators.grids import STATUS_VALID, GridValidationResult
from assaygrid.operators.joins import join_lookup
from assaygrid.operators.ordering import add_group_row_numbers
from assaygrid.plans.core import diff_items, with_published_names, with_sums
from assaygrid.plans.documents.editions import get_latest_editions
from assaygrid.plans.documents.intake import (
    DEFAULT_INTAKE_CONFIG,
    FILE_COLUMNS,
    IntakeConfig,
    read_study_files,
)
from assaygrid.sources.tables import read_table
from assaygrid.workspace import checkpoint, checkpoint_with_metrics, spread

_FINGERPRINT_COLUMNS = ["body_rows", "first_sum", "second_sum"]
_HEX_DIGITS = 16


def find_duplicate_documents(
    documents: DataFrame, intake: IntakeConfig = DEFAULT_INTAKE_CONFIG
) -> DataFrame:
    """Return the valid files that contain the same multiset of rows as another file.

    The oldest file in each group is the original. Files are fingerprinted by summing 128 bits of
    each row's SHA-256 digest, which avoids pairwise comparison of rows or files.
    """
    fingerprints = checkpoint(
        _compute_fingerprints(intake.check(documents).rows, intake.catalog)
    )
    groups = fingerprints.groupBy(*_FINGERPRINT_COLUMNS).agg(
        _oldest_file_id().alias("original_file_id"),
        count("*").alias("group_files"),
        count_distinct("study_id").alias("group_studies"),
    )
    return join_lookup(
        fingerprints, groups.filter("group_files > 1"), _FINGERPRINT_COLUMNS
    ).select(
        "file_id",
        "study_id",
        "file_path",
        "original_file_id",
        (col("file_id") != col("original_file_id")).alias("is_copy"),
        "group_files",
        "group_studies",
        "body_rows",
    )


def deduplicate_documents(
    validation: GridValidationResult, catalog: Catalog
) -> GridValidationResult:
    """Keep the rows of each study's latest edition, retaining only the oldest file among duplicates.

    Editions are selected before deduplication, so a table superseded in one study is still kept
    for another study in which it is current. An empty edition supersedes the previous one and is
    never counted as a duplicate.
    """
    editions = get_latest_editions(validation).select("newest.file_id")
    fingerprints = _compute_fingerprints(
        join_lookup(validation.rows, editions, ["file_id"], "semi"), catalog
    )
    originals, metrics = checkpoint_with_metrics(
        fingerprints.groupBy(*_FINGERPRINT_COLUMNS).agg(
            _oldest_file_id().alias("file_id"), count("*").alias("files")
        ),
        grids_pooled=count("*"),
        grids_copied=coalesce(F.sum(col("files") - 1), lit(0)),
        rows_pooled=coalesce(F.sum("body_rows"), lit(0)),
    )
    rows = join_lookup(
        validation.rows, originals.select("file_id"), ["file_id"], "semi"
    )
    return replace(validation, rows=rows, report=validation.report | metrics)


def diff_editions(
    documents: DataFrame, intake: IntakeConfig = DEFAULT_INTAKE_CONFIG
) -> DataFrame:
    """Return the items added, removed or changed between consecutive valid editions of each study."""
    validation = intake.check(documents)
    valid_files = validation.verdicts.filter(col("status") == STATUS_VALID).select(
        *FILE_COLUMNS
    )
    numbered = add_group_row_numbers(
        valid_files, ["study_id"], ["modified_at", "file_id"]
    )
    editions = checkpoint(numbered.select("study_id", "sort_no", "file_id"))
    previous_editions = editions.select(
        "study_id",
        (col("sort_no") + 1).alias("sort_no"),
        col("file_id").alias("previous"),
    )
    edition_pairs = editions.join(previous_editions, ["study_id", "sort_no"]).select(
        col("file_id").alias("newer"),
        "previous",
        explode(array("file_id", "previous")).alias("file_id"),
    )
    rows = with_published_names(with_sums(validation.rows, intake.catalog))
    changes = diff_items(
        join_lookup(rows, edition_pairs, ["file_id"]),
        item=["study_id", "newer", "previous", "category", "food"],
        is_after=col("file_id") == col("newer"),
        compared=intake.catalog.columns,
    )
    return changes.withColumnsRenamed(
        {"newer": "file_id", "previous": "previous_file_id"}
    )


def _compute_fingerprints(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute an order-independent content fingerprint for each non-empty file."""
    digest = sha2(
        to_json(struct("food", "specification", *_normalize_measures(catalog))), 256
    )

    def sum_digest_chunk(start: int) -> Column:
        return F.sum(
            conv(substring("digest", start, _HEX_DIGITS), 16, 10).cast("decimal(28)")
        )

    hashed_rows = rows.select(*FILE_COLUMNS, digest.alias("digest"))
    aggs = count("*"), sum_digest_chunk(1), sum_digest_chunk(1 + _HEX_DIGITS)
    return (
        hashed_rows.groupBy(*FILE_COLUMNS)
        .agg(*aggs)
        .toDF(*FILE_COLUMNS, *_FINGERPRINT_COLUMNS)
    )


def _oldest_file_id() -> Column:
    return F.min(struct("modified_at", "file_id")).file_id


def _normalize_measures(catalog: Catalog) -> list[Column]:
    """Return the measure columns with negative zero normalized to zero."""
    return [(col(column) + 0.0).alias(column) for column in catalog.columns]


def duplicate_studies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicates across delivered and forwarded documents, which pooled statistics double-count."""
    delivered = read_study_files(spark, sf_dir)
    forwarded = spread(read_table(spark, sf_dir, "forwarded_files"), "file_id")
    overlapping_ids = forwarded.select("file_id").join(delivered, "file_id", "semi")
    return find_duplicate_documents(
        delivered.unionByName(
            join_lookup(forwarded, overlapping_ids, ["file_id"], "anti")
        )
    )


def edition_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the items that each edition of a study added, removed or changed."""
    return diff_editions(read_study_files(spark, sf_dir))
