"""The main pipeline: publish the item table and cooking-method summary from Word study documents."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number

from assaygrid.catalog import (
    CENTRALITY_FIELD,
    COOKING_METHODS,
    NAME_FIELDS,
    SCORE_FIELDS,
    SCORE_PREFIXES,
    SUMMARY_FIELDS,
    Catalog,
    Field,
)
from assaygrid.functions.numbers import require_between
from assaygrid.operators.embedding import (
    SMALL_MODEL,
    Encoder,
    EmbeddingModel,
    digest_encoder,
)
from assaygrid.operators.grids import GridValidationResult
from assaygrid.operators.joins import join_lookup
from assaygrid.operators.ordering import (
    asc_case_insensitive,
    add_row_numbers,
    add_group_row_numbers,
)
from assaygrid.operators.ranking import with_scores, with_scores_in_small_groups
from assaygrid.operators.skew import apply_with_skew_handling
from assaygrid.plans.core import (
    to_items,
    count_and_mean_aggs,
    labelled,
    score_items,
    summarise_methods,
    with_published_names,
    with_sums,
)
from assaygrid.plans.documents.comparison import deduplicate_documents
from assaygrid.plans.documents.intake import (
    DEFAULT_INTAKE_CONFIG,
    IntakeConfig,
    quarantine,
    read_study_files,
)
from assaygrid.plans.embeddings.cache import EmbeddingCache
from assaygrid.plans.embeddings.centrality import compute_scaled_centrality
from assaygrid.plans.embeddings.names import DEFAULT_ANCHOR
from assaygrid.reporting import JobResult
from assaygrid.sources.json_records import build_published_columns, to_json_record
from assaygrid.sources.outputs import VersionedOutput, OutputVersion
from assaygrid.sources.tables import read_table, read_vocabulary
from assaygrid.workspace import checkpoint, checkpoint_with_metrics, new_output_path

_FILE = ["file_id"]
_ROW = ["file_id", "row_index"]
_ITEM_ORDER = ["category", "food", "row_index"]
_FILE_ID_FIELD = Field("file_id", "file_id", "bigint")


def publish(
    documents: DataFrame,
    output_folder: str,
    vocabulary: Sequence[str] = COOKING_METHODS,
    intake: IntakeConfig = DEFAULT_INTAKE_CONFIG,
) -> JobResult:
    """Combine all valid documents and publish ``items`` and ``summary`` as JSON.

    Both are derived from the same unrounded sums and overwrite any earlier run at the fixed paths
    ``items`` and ``summary`` in the output folder. Items include their document's extra columns.
    Rejected files go to ``quarantine``. Returns the unrounded item table.
    """
    validation = intake.check(documents)
    items = score_items(_get_accepted_rows(validation), _ROW, intake.catalog)
    return _publish_release(
        validation, items, output_folder, vocabulary, intake.catalog
    )


def publish_distinct(
    documents: DataFrame,
    output_folder: str,
    vocabulary: Sequence[str] = COOKING_METHODS,
    intake: IntakeConfig = DEFAULT_INTAKE_CONFIG,
) -> JobResult:
    """Like :func:`publish`, but drop superseded editions and duplicates so no table is ranked twice."""
    validation = deduplicate_documents(intake.check(documents), intake.catalog)
    items = score_items(_get_accepted_rows(validation), _ROW, intake.catalog)
    return _publish_release(
        validation, items, output_folder, vocabulary, intake.catalog
    )


def publish_with_centrality(
    documents: DataFrame,
    output_folder: str,
    cache: EmbeddingCache,
    model: EmbeddingModel,
    encoder: Encoder,
    anchor: str = DEFAULT_ANCHOR,
    vocabulary: Sequence[str] = COOKING_METHODS,
    intake: IntakeConfig = DEFAULT_INTAKE_CONFIG,
) -> JobResult:
    """Like :func:`publish`, but add each item's scaled ``FoodCentrality`` and sort by it descending.

    Uncached names are encoded and added to the cache. The job fails if any item's centrality
    is missing or outside 0 to 100.
    """
    validation = intake.check(documents)
    rows = _get_accepted_rows(validation)
    centrality_column = CENTRALITY_FIELD.column
    centrality = compute_scaled_centrality(rows, cache, model, encoder, anchor)
    centrality_lookup = centrality.rows.select(
        col("text").alias("food"), col("centrality").alias(centrality_column)
    )
    scored = with_scores(to_items(rows, intake.catalog), SCORE_PREFIXES)
    validated_centrality = require_between(col(centrality_column), 0, 100, "Centrality")
    items = add_row_numbers(
        join_lookup(scored, centrality_lookup, ["food"], "left").withColumn(
            centrality_column, validated_centrality
        ),
        [desc(centrality_column), "category", "food", *_ROW],
    )
    validation = replace(validation, report=validation.report | centrality.report)
    return _publish_release(
        validation, items, output_folder, vocabulary, intake.catalog, CENTRALITY_FIELD
    )


def publish_summary(
    documents: DataFrame,
    output_folder: str,
    vocabulary: Sequence[str] = COOKING_METHODS,
    intake: IntakeConfig = DEFAULT_INTAKE_CONFIG,
) -> JobResult:
    """Publish only the ``summary``, which avoids ranking and sorting the items."""
    validation = intake.check(documents)
    with VersionedOutput(
        documents.sparkSession, output_folder
    ).new_version() as version:
        summary = _write_summary(
            version, with_sums(validation.rows, intake.catalog), vocabulary
        )
        version.replace("quarantine", quarantine(validation))
        version.report.update(validation.report)
    return JobResult(summary, version.report)


def publish_separately(
    documents: DataFrame,
    output_folder: str,
    vocabulary: Sequence[str] = COOKING_METHODS,
    intake: IntakeConfig = DEFAULT_INTAKE_CONFIG,
) -> JobResult:
    """Publish per-document results, scoring each item only against items from the same document.

    All documents share the ``items`` and ``summary`` outputs, in which every record includes its
    ``file_id``; partitioning the output by document would create millions of small files.
    """
    validation = intake.check(documents)
    rows = with_sums(_get_accepted_rows(validation), intake.catalog)
    items = checkpoint(
        apply_with_skew_handling(
            with_published_names(rows), _FILE, _score_small_groups, _score_large_groups
        )
    )
    summaries = (
        labelled(rows, vocabulary)
        .groupBy("file_id", "cooking_method")
        .agg(*count_and_mean_aggs())
        .orderBy("file_id", *asc_case_insensitive("cooking_method"))
    )
    with VersionedOutput(
        documents.sparkSession, output_folder
    ).new_version() as version:
        json_record = to_json_record(
            [_FILE_ID_FIELD, *NAME_FIELDS], _build_numeric_fields(intake.catalog)
        )
        version.publish("items", items, [json_record.alias("value")], "text")
        version.publish(
            "summary",
            summaries,
            build_published_columns([_FILE_ID_FIELD, *SUMMARY_FIELDS]),
        )
        version.replace("quarantine", quarantine(validation))
        version.report.update(validation.report)
    output_columns = [
        "file_id",
        "row_index",
        "sort_no",
        "category",
        "food",
        *SCORE_FIELDS,
    ]
    return JobResult(items.select(*output_columns), version.report)


def _publish_release(
    validation: GridValidationResult,
    items: DataFrame,
    output_folder: str,
    vocabulary: Sequence[str],
    catalog: Catalog,
    *extra_score_fields: Field,
) -> JobResult:
    numeric_fields = _build_numeric_fields(catalog, *extra_score_fields)
    with VersionedOutput(items.sparkSession, output_folder).new_version() as version:
        version.publish(
            "items",
            items,
            [to_json_record(NAME_FIELDS, numeric_fields).alias("value")],
            "text",
        )
        _write_summary(version, with_sums(validation.rows, catalog), vocabulary)
        version.replace("quarantine", quarantine(validation))
        version.report.update(validation.report)
    output_columns = [
        *_ROW,
        "sort_no",
        *(field.column for field in (*NAME_FIELDS, *numeric_fields)),
    ]
    return JobResult(items.select(*output_columns), version.report)


def _write_summary(
    version: OutputVersion, items: DataFrame, vocabulary: Sequence[str]
) -> DataFrame:
    summary, metrics = checkpoint_with_metrics(
        summarise_methods(labelled(items, vocabulary)),
        rows_labelled=coalesce(F.sum("item_count"), lit(0)),
    )
    version.publish("summary", summary, build_published_columns(SUMMARY_FIELDS))
    version.report.update(metrics)
    return summary


def _get_accepted_rows(validation: GridValidationResult) -> DataFrame:
    return validation.rows.drop("study_id", "file_path", "modified_at")


def _build_numeric_fields(catalog: Catalog, *extra_score_fields: Field) -> list[Field]:
    score_fields = (Field(column, name) for column, name in SCORE_FIELDS.items())
    return [*score_fields, *extra_score_fields, *catalog.measure_fields]


def _score_small_groups(items: DataFrame) -> DataFrame:
    sort_no = row_number().over(Window.partitionBy(*_FILE).orderBy(*_ITEM_ORDER))
    return (
        with_scores_in_small_groups(items, SCORE_PREFIXES, _FILE)
        .withColumn("sort_no", sort_no.cast("long"))
        .sortWithinPartitions(*_FILE, *_ITEM_ORDER)
    )


def _score_large_groups(items: DataFrame) -> DataFrame:
    numbered = checkpoint(
        add_group_row_numbers(items, _FILE, _ITEM_ORDER).drop("group_rows")
    )
    return with_scores(numbered, SCORE_PREFIXES, _FILE).orderBy(*_FILE, "sort_no")


def publish_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the item table and summary for all studies, and return the item table."""
    documents = read_study_files(spark, sf_dir)
    vocabulary = read_vocabulary(spark, sf_dir)
    return publish(documents, new_output_path(spark, "release"), vocabulary).rows


def publish_without_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the item table for each study's current edition, deduplicating documents."""
    documents = read_study_files(spark, sf_dir)
    vocabulary = read_vocabulary(spark, sf_dir)
    return publish_distinct(
        documents, new_output_path(spark, "release"), vocabulary
    ).rows


def publish_tables_with_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the item table for all studies, sorted by name centrality descending."""
    documents = read_study_files(spark, sf_dir)
    vocabulary = read_vocabulary(spark, sf_dir)
    entries = read_table(spark, sf_dir, "embedding_cache")
    output_folder = new_output_path(spark, "release")
    cache = EmbeddingCache(spark, new_output_path(spark, "cache"), entries)
    return publish_with_centrality(
        documents,
        output_folder,
        cache,
        SMALL_MODEL,
        digest_encoder,
        vocabulary=vocabulary,
    ).rows


def publish_method_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the average measure sums per cooking method across all studies."""
    documents = read_study_files(spark, sf_dir)
    vocabulary = read_vocabulary(spark, sf_dir)
    return publish_summary(
        documents, new_output_path(spark, "summary"), vocabulary
    ).rows


def publish_tables_per_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the item table with scores computed per document."""
    documents = read_study_files(spark, sf_dir)
    vocabulary = read_vocabulary(spark, sf_dir)
    return publish_separately(
        documents, new_output_path(spark, "releases"), vocabulary
    ).rows
