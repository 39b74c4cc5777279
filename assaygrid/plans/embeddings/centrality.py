"""Centrality: the semantic similarity of each item name to an anchor text such as "Food"."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    when,
)

from assaygrid.catalog import CENTRALITY_FIELD, NAME_FIELDS, SCORE_FIELDS, Field
from assaygrid.functions.vectors import centrality, cosine_similarity
from assaygrid.operators.embedding import (
    LARGE_MODEL,
    MODELS,
    SMALL_MODEL,
    Encoder,
    EmbeddingModel,
    digest_encoder,
    lookup_vector,
)
from assaygrid.operators.ordering import asc_nulls_last, add_row_numbers
from assaygrid.operators.ranking import with_percentiles
from assaygrid.plans.core import with_published_names
from assaygrid.plans.embeddings.cache import (
    EmbeddingCache,
    classify_entry_origin,
    with_anchor,
)
from assaygrid.plans.embeddings.distances import (
    compute_anchor_distances,
    with_anchor_vector,
    centrality_range_aggs,
    distance_range_aggs,
    scale_centrality,
    with_centrality,
)
from assaygrid.plans.embeddings.names import (
    DEFAULT_ANCHOR,
    get_distinct_item_names,
    read_items_and_cache,
)
from assaygrid.reporting import JobResult, raise_if_any_invalid, log_report
from assaygrid.sources.json_records import build_published_columns
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.workspace import checkpoint, checkpoint_with_metrics, new_output_path

_RANKING_FIELDS = (
    Field("row_id", "row_id", "bigint"),
    *NAME_FIELDS,
    Field("total", SCORE_FIELDS["total"]),
    CENTRALITY_FIELD,
)


def compute_scaled_centrality(
    df: DataFrame,
    cache: EmbeddingCache,
    model: EmbeddingModel,
    encoder: Encoder,
    anchor: str = DEFAULT_ANCHOR,
) -> JobResult:
    """Compute the scaled centrality of every item name, encoding uncached names first."""
    names_df = checkpoint(df.select("specification").distinct())
    encoding_report = cache.fill(
        with_anchor(get_distinct_item_names(names_df), anchor), model, encoder
    )
    result = scale_centrality(
        compute_anchor_distances(names_df, cache.entries(), model, anchor)
    )
    return JobResult(result.rows.drop("scaled"), encoding_report | result.report)


def rank_names_by_centrality(
    df: DataFrame,
    cache: EmbeddingCache,
    model: EmbeddingModel,
    encoder: Encoder,
    anchor: str = DEFAULT_ANCHOR,
) -> JobResult:
    """Run :func:`compute_scaled_centrality` and number the rows by descending centrality."""
    result = compute_scaled_centrality(df, cache, model, encoder, anchor)
    return JobResult(
        add_row_numbers(result.rows, [desc("centrality"), "text"]), result.report
    )


def score_names_unscaled(
    df: DataFrame,
    cache_df: DataFrame,
    model: EmbeddingModel = LARGE_MODEL,
    anchor: str = DEFAULT_ANCHOR,
    strict: bool = False,
) -> JobResult:
    """Compute each cached name's unscaled centrality, which is independent of the other names.

    A name with negative cosine similarity to the anchor gets a null centrality and is flagged as
    out of range. In strict mode it fails the job.
    """
    return _validate_unscaled_centrality(
        compute_anchor_distances(df, cache_df, model, anchor), strict
    )


def score_all_names_unscaled(
    df: DataFrame,
    cache: EmbeddingCache,
    model: EmbeddingModel,
    encoder: Encoder,
    anchor: str = DEFAULT_ANCHOR,
    strict: bool = False,
) -> JobResult:
    """Score every name as in :func:`score_names_unscaled`, encoding uncached names first."""
    names_df = checkpoint(df.select("specification").distinct())
    encoding_report = cache.fill(
        with_anchor(get_distinct_item_names(names_df), anchor), model, encoder
    )
    origin = classify_entry_origin(cache.last_starting_id)
    result = _validate_unscaled_centrality(
        compute_anchor_distances(names_df, cache.entries(), model, anchor, [origin]),
        strict,
    )
    return JobResult(result.rows, encoding_report | result.report)


def _validate_unscaled_centrality(distances_df: DataFrame, strict: bool) -> JobResult:
    distance = col("distance")
    score_cols = {
        "in_range": distance <= 1,
        "centrality": when(distance <= 1, centrality(distance)),
    }
    scored_df, report = checkpoint_with_metrics(
        distances_df.withColumns(score_cols),
        **distance_range_aggs(),
        **centrality_range_aggs(),
    )
    if strict:
        invalid_df = scored_df.filter(~col("in_range").eqNullSafe(True))
        raise_if_any_invalid(
            invalid_df, "{text!r} lies at distance {distance}, not within [0, 1]"
        )
    return JobResult(
        scored_df.filter(distance.isNotNull()),
        log_report("unscaled centrality", report),
    )


def publish_by_centrality(
    items: DataFrame,
    cache_df: DataFrame,
    output_folder: str,
    model: EmbeddingModel = LARGE_MODEL,
    anchor: str = DEFAULT_ANCHOR,
) -> JobResult:
    """Publish all rows as ``items``, sorted by descending centrality with nulls last."""
    df = items.select("row_id", "food", "specification", "total")
    scored_df = with_published_names(with_centrality(df, cache_df, model, anchor))
    sort_order = [
        desc_nulls_last("food_centrality"),
        *asc_nulls_last("category", "food", "row_id"),
    ]
    ranked_df = add_row_numbers(scored_df, sort_order)
    with VersionedOutput(items.sparkSession, output_folder).new_version() as version:
        version.publish("items", ranked_df, build_published_columns(_RANKING_FIELDS))
    output_cols = ["row_id", "sort_no", "category", "food", "total", "food_centrality"]
    return JobResult(ranked_df.select(*output_cols), version.report)


def check_models(
    df: DataFrame,
    cache_df: DataFrame,
    models: Sequence[EmbeddingModel] = MODELS,
    anchor: str = DEFAULT_ANCHOR,
) -> DataFrame:
    """Report each model's cache coverage of item names and whether all distances are at most 1."""
    names_df, metrics = checkpoint_with_metrics(
        df.select("specification").distinct(), count=count("specification")
    )

    def check_model(model: EmbeddingModel) -> DataFrame:
        has_anchor = lookup_vector(cache_df, model, anchor) is not None
        out_of_range_count = count_if(col("distance") > 1)
        return compute_anchor_distances(names_df, cache_df, model, anchor).agg(
            lit(model.name).alias("model"),
            count("*").alias("cached_names"),
            (metrics["count"] - count("*")).alias("missing_names"),
            *(agg.alias(name) for name, agg in distance_range_aggs().items()),
            out_of_range_count.alias("out_of_range"),
            ((out_of_range_count == 0) & has_anchor).alias("passed"),
        )

    return reduce(DataFrame.union, map(check_model, models))


def compare_models(
    df: DataFrame,
    cache_df: DataFrame,
    models: Mapping[str, EmbeddingModel],
    anchor: str = DEFAULT_ANCHOR,
) -> DataFrame:
    """Compute each name's cosine similarity to the anchor, and its percentile, for each model.

    ``models`` maps a column prefix to a model. Only names cached for every model are compared.
    """
    names_df = checkpoint(df.select("specification").distinct())
    similarity = cosine_similarity(col("embedding"), col("anchor"))
    prefix_by_column = {f"{prefix}_similarity": prefix for prefix in models}
    model_dfs = (
        with_anchor_vector(names_df, cache_df, models[prefix], anchor)
        .filter(isnotnull("anchor"))
        .select("text", similarity.alias(column))
        for column, prefix in prefix_by_column.items()
    )
    return with_percentiles(
        checkpoint(reduce(lambda a, b: a.join(b, "text"), model_dfs)), prefix_by_column
    )


def text_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every item name from 0 to 100 by similarity to the anchor."""
    items_df, cache_df = read_items_and_cache(spark, sf_dir)
    cache = EmbeddingCache(spark, new_output_path(spark, "cache"), cache_df)
    return rank_names_by_centrality(items_df, cache, SMALL_MODEL, digest_encoder).rows


def text_centrality_unscaled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unscaled centrality of every item name, encoding uncached names first."""
    items_df, cache_df = read_items_and_cache(spark, sf_dir)
    cache = EmbeddingCache(spark, new_output_path(spark, "cache"), cache_df)
    return score_all_names_unscaled(items_df, cache, SMALL_MODEL, digest_encoder).rows


def centrality_unscaled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unscaled centrality of each cached item name."""
    return score_names_unscaled(*read_items_and_cache(spark, sf_dir)).rows


def items_by_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the item table, ranked by descending food centrality."""
    output_folder = new_output_path(spark, "by-centrality")
    return publish_by_centrality(
        *read_items_and_cache(spark, sf_dir), output_folder
    ).rows


def centrality_range_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether unscaled centrality is safe to publish for each model."""
    return check_models(*read_items_and_cache(spark, sf_dir))


def centrality_model_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each name's anchor similarity and percentile under the large and small models."""
    models = {"large": LARGE_MODEL, "small": SMALL_MODEL}
    return compare_models(*read_items_and_cache(spark, sf_dir), models)
