"""Streaming jobs that process measurement rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, isnotnull, trunc
from pyspark.sql.streaming import StreamingQuery

from assaygrid.catalog import SUMMARY_FIELDS
from assaygrid.functions.vectors import vector_to_columns
from assaygrid.operators.embedding import (
    SMALL_MODEL,
    Encoder,
    EmbeddingModel,
    digest_encoder,
)
from assaygrid.operators.ordering import top_n_per_group
from assaygrid.plans.browse.listings import PAGE_SIZE
from assaygrid.plans.core import (
    count_and_mean_aggs,
    sort_by_method,
    labelled,
    with_sums,
)
from assaygrid.plans.embeddings.cache import EmbeddingCache
from assaygrid.plans.embeddings.names import get_distinct_item_names
from assaygrid.sources.json_records import build_published_columns
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_table, read_vocabulary
from assaygrid.streaming.runner import replay_table, start_aggregation, start_job
from assaygrid.workspace import new_output_path


def maintain_summary(
    rows: DataFrame,
    vocabulary: Sequence[str],
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the ``averages`` table and the published ``summary`` up to date."""
    output = VersionedOutput(rows.sparkSession, output_folder)

    def write_batch(averages: DataFrame) -> None:
        with output.new_version() as version:
            version.replace("averages", averages)
            summary = sort_by_method(version.read("averages"))
            version.publish("summary", summary, build_published_columns(SUMMARY_FIELDS))

    by_method = labelled(with_sums(rows), vocabulary).groupBy("cooking_method")
    running_averages = by_method.agg(*count_and_mean_aggs())
    return start_aggregation(
        running_averages, output_folder, write_batch, interval, "complete"
    )


def maintain_monthly_summary(
    rows: DataFrame,
    vocabulary: Sequence[str],
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the ``months`` table up to date by upserting the months each micro-batch affects.

    There is no watermark because rows can arrive months late and must still be counted. State
    grows by only one row per method and calendar month.
    """
    output = VersionedOutput(rows.sparkSession, output_folder)
    key_columns = ["month_start", "cooking_method"]

    def write_batch(updated_months: DataFrame) -> None:
        with output.new_version() as version:
            version.upsert("months", updated_months, key_columns)

    monthly_stats = (
        labelled(with_sums(rows.filter(isnotnull("reported_at"))), vocabulary)
        .withColumn("month_start", trunc("reported_at", "month"))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("item_count"),
            count_if(trunc("received_at", "month") > col("month_start")).alias(
                "late_rows"
            ),
            avg("total").alias("avg_total"),
            F.max("total").alias("max_total"),
        )
    )
    return start_aggregation(
        monthly_stats, output_folder, write_batch, interval, "update"
    )


def maintain_top_items(
    rows: DataFrame,
    output_folder: str,
    count: int = PAGE_SIZE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each category's top ``count`` items by total in ``pages``, the job's only state."""
    output = VersionedOutput(rows.sparkSession, output_folder)

    def select_top_items(items: DataFrame) -> DataFrame:
        return top_n_per_group(items, ["category"], [desc("total"), "row_id"], count)

    def write_batch(batch_df: DataFrame) -> None:
        pages = select_top_items(batch_df)
        if "pages" in output:
            pages = select_top_items(
                pages.unionByName(output.read("pages")).drop("slot").distinct()
            )
        with output.new_version() as version:
            version.replace("pages", pages)

    items = with_sums(rows.filter(isnotnull("food"))).select(
        col("food").alias("category"), "row_id", "specification", "total"
    )
    return start_job(items, output_folder, write_batch, interval)


def embed_arriving_names(
    rows: DataFrame,
    cache: EmbeddingCache,
    model: EmbeddingModel,
    encoder: Encoder,
    interval: str | None = None,
) -> StreamingQuery:
    """Embed and cache each new item name. The cache doubles as the deduplication state."""

    def write_batch(batch_df: DataFrame) -> None:
        cache.fill(get_distinct_item_names(batch_df), model, encoder)

    return start_job(
        rows.select("specification"), cache.output.path, write_batch, interval
    )


def stream_label_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all measurements and return the count and average sums per cooking method."""
    vocabulary = read_vocabulary(spark, sf_dir)
    output_folder = new_output_path(spark, "live-summary")
    job = partial(maintain_summary, vocabulary=vocabulary, output_folder=output_folder)
    replay_table(spark, sf_dir, "measurements", job)
    return VersionedOutput(spark, output_folder).read("averages")


def stream_monthly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all measurements and aggregate by reporting month and method, including late rows."""
    vocabulary = read_vocabulary(spark, sf_dir)
    output_folder = new_output_path(spark, "live-months")
    job = partial(
        maintain_monthly_summary, vocabulary=vocabulary, output_folder=output_folder
    )
    replay_table(spark, sf_dir, "measurements", job)
    return VersionedOutput(spark, output_folder).read("months")


def stream_top_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all measurements and return each category's top 50 items by total."""
    output_folder = new_output_path(spark, "live-pages")
    replay_table(
        spark,
        sf_dir,
        "measurements",
        partial(maintain_top_items, output_folder=output_folder),
    )
    pages = VersionedOutput(spark, output_folder).read("pages")
    return pages.select("category", "slot", "row_id", "specification", "total")


def stream_embed_new_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all measurements and return the entries added to a working copy of the cache."""
    initial_entries = read_table(spark, sf_dir, "embedding_cache")
    cache = EmbeddingCache(spark, new_output_path(spark, "live-cache"), initial_entries)
    job = partial(
        embed_arriving_names, cache=cache, model=SMALL_MODEL, encoder=digest_encoder
    )
    replay_table(spark, sf_dir, "measurements", job)
    new_entries = cache.entries().filter(col("entry_id") > cache.last_starting_id)
    return new_entries.select(
        "text", "model", *vector_to_columns(col("embedding"), SMALL_MODEL.dimensions)
    )
