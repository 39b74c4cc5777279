"""An embedding cache keyed by model and text, which avoids the cost of re-encoding texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    when,
)

from assaygrid.functions.literals import constant
from assaygrid.functions.vectors import (
    vector_to_columns,
    vector_validation_error,
    vector_length,
)
from assaygrid.operators.embedding import (
    MODELS,
    SMALL_MODEL,
    Encoder,
    EmbeddingModel,
    get_latest_vectors,
    digest_encoder,
    embed,
)
from assaygrid.operators.joins import filter_by_keys
from assaygrid.operators.ordering import add_row_numbers
from assaygrid.plans.embeddings.names import (
    DEFAULT_ANCHOR,
    get_distinct_item_names,
    read_items_and_cache,
)
from assaygrid.reporting import JobResult, log_report
from assaygrid.sources.hosted import HostedEncoder
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import SCHEMAS, read_table, create_local_df
from assaygrid.workspace import checkpoint, checkpoint_with_metrics, new_output_path

_TEXTS_PER_BATCH = 50_000_000
_ENTRY_ORDER = ["model", "text"]


class EmbeddingCache:
    """An embedding cache backed by the ``entries`` table in an output folder.

    A new cache is seeded from ``initial_entries``, which are ignored if the cache already exists.
    Files are sorted by model and text and store the dimension of each valid vector, so checking
    which texts are cached reads no vectors and skips most of the texts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, initial_entries: DataFrame | None = None
    ):
        self.output = VersionedOutput(spark, folder)
        if "entries" not in self.output:
            if initial_entries is None:
                initial_entries = create_local_df(spark, [], SCHEMAS["embedding_cache"])
            last_id = initial_entries.agg(F.max("entry_id")).first()[0] or 0
            with self.output.new_version() as version:
                version.append(
                    "entries", _with_valid_dimension(initial_entries), _ENTRY_ORDER
                )
                version.report.update(last_starting_id=last_id, last_id=last_id)

    def entries(self) -> DataFrame:
        """Return all stored entries."""
        return self.output.read("entries").drop("sound_size")

    @property
    def last_starting_id(self) -> int:
        """The highest initial entry ID. Entries with a higher ID were encoded after seeding."""
        return self.output.report["last_starting_id"]

    def vectors(self, texts: DataFrame, model: EmbeddingModel) -> DataFrame:
        """Join each distinct ``text`` to its cached ``entry_id`` and ``embedding``, dropping misses."""
        return texts.join(get_latest_vectors(self.entries(), model), "text")

    def missing(self, texts: DataFrame, model: EmbeddingModel) -> DataFrame:
        """Return the distinct texts that have no valid cache entry for ``model``."""
        texts = checkpoint(texts.select("text").dropna().distinct())
        is_valid = (col("model") == model.name) & (
            col("sound_size") == model.dimensions
        )
        cached_texts = filter_by_keys(
            self.output.read("entries").filter(is_valid).select("text"), texts
        )
        return texts.join(cached_texts.distinct(), "text", "anti")

    def fill(
        self,
        texts: DataFrame,
        model: EmbeddingModel,
        encoder: Encoder,
        skip_failures: bool = False,
        tasks: int | None = None,
        instalment_size: int = _TEXTS_PER_BATCH,
    ) -> dict[str, int]:
        """Encode and append texts that have no valid entry; return the missing and failed counts.

        Each batch is committed before the next begins, so a restart repeats at most one batch.
        ``tasks`` limits the number of concurrent encoder calls. With ``skip_failures``, texts that
        fail to encode are recorded in ``failures`` and retried on the next run.
        """
        missing = add_row_numbers(self.missing(texts, model), ["text"], "number")
        report = {"missing": missing.count(), "failed": 0}
        tasks = tasks or self.output.spark.sparkContext.defaultParallelism
        last_id = self.output.report["last_id"]
        entry_columns = [
            (col("number") + last_id).alias("entry_id"),
            lit(model.name).alias("model"),
        ]
        for offset in range(0, report["missing"], instalment_size):
            batch_end = min(offset + instalment_size, report["missing"])
            batch = missing.filter(col("number").between(offset + 1, batch_end))
            batch = batch.repartition(tasks, "number").select(*entry_columns, "text")
            embedded = embed(batch, model, encoder, skip_failures=skip_failures)
            report["failed"] += self._append(embedded, last_id + batch_end)
        return log_report(f"{model.name} cache", report)

    def _append(self, embedded: DataFrame, last_id: int) -> int:
        """Commit one batch and return the number of texts that failed to encode."""
        with self.output.new_version() as version:
            version.report.update(
                last_starting_id=self.last_starting_id, last_id=last_id, failed=0
            )
            if "error" in embedded.columns:
                embedded, metrics = checkpoint_with_metrics(
                    embedded, failed=count("error")
                )
                version.report.update(metrics)
                version.append(
                    "failures", embedded.select("model", "text", "error").dropna()
                )
                embedded = embedded.filter(isnull("error")).drop("error")
            version.append("entries", _with_valid_dimension(embedded), _ENTRY_ORDER)
        return version.report["failed"]


def with_anchor(texts: DataFrame, anchor: str) -> DataFrame:
    """Add the anchor text to the already distinct ``texts``, ensuring it appears exactly once."""
    anchor_row = create_local_df(texts.sparkSession, [(anchor,)], "text string")
    return texts.select("text").filter(col("text") != anchor).union(anchor_row)


def embed_names(
    rows: DataFrame, model: EmbeddingModel, encoder: Encoder, output_folder: str
) -> JobResult:
    """Encode every distinct item name once, without a cache, and write the ``vectors`` table."""
    names = get_distinct_item_names(rows).withColumn("model", lit(model.name))
    output = VersionedOutput(rows.sparkSession, output_folder)
    with output.new_version() as version:
        version.replace("vectors", embed(names, model, encoder))
    return JobResult(output.read("vectors"), output.report)


def fill_cache_from_service(
    rows: DataFrame,
    cache: EmbeddingCache,
    model: EmbeddingModel,
    encoder: HostedEncoder,
    connections: int = 8,
    instalment_size: int = 1_000_000,
) -> JobResult:
    """Populate the cache for all item names from a hosted model, skipping failed requests.

    Returns each name's ``origin``: ``cache``, ``new``, or ``failed`` if it is still missing.
    """
    names = get_distinct_item_names(rows).select("text")
    last_id = cache.output.report["last_id"]
    report = cache.fill(
        names,
        model,
        encoder,
        skip_failures=True,
        tasks=connections,
        instalment_size=instalment_size,
    )
    name_vectors = names.join(
        get_latest_vectors(cache.entries(), model), "text", "left"
    )
    return JobResult(
        name_vectors.select("text", classify_entry_origin(last_id), "embedding"), report
    )


def compact_cache(
    entries: DataFrame, output_folder: str, models: Sequence[EmbeddingModel] = MODELS
) -> JobResult:
    """Write the latest valid entry for each model and text, partitioned by model.

    Invalid entries go to ``quarantine`` with the reason. Vectors of models not listed in
    ``models`` may have any dimension.
    """
    dimensions_by_model = constant(
        {model.name: model.dimensions for model in models}, "map<string, int>"
    )
    validation_error = vector_validation_error(
        col("embedding"), dimensions_by_model[col("model")]
    )
    validated = entries.withColumn(
        "reason", when(isnull("text"), "no_text").otherwise(validation_error)
    )
    compacted = (
        validated.filter(isnull("reason"))
        .groupBy("model", "text")
        .agg(
            F.max("entry_id").alias("entry_id"),
            max_by("embedding", "entry_id").alias("embedding"),
            (count("*") - 1).alias("superseded"),
        )
    )
    output = VersionedOutput(entries.sparkSession, output_folder)
    with output.new_version() as version:
        version.replace("compacted", compacted, partition_by=["model"])
        version.replace("quarantine", validated.filter(isnotnull("reason")))
    return JobResult(output.read("compacted"), output.report)


def classify_entry_origin(last_cached_id: int) -> Column:
    """Label each text as ``cache`` (cache hit), ``new`` (newly encoded) or ``failed`` (no entry)."""
    entry_id = col("entry_id")
    origin = when(entry_id <= last_cached_id, "cache").when(
        entry_id > last_cached_id, "new"
    )
    return origin.otherwise("failed").alias("origin")


def _with_valid_dimension(entries: DataFrame) -> DataFrame:
    is_valid = vector_validation_error(col("embedding"), lit(None)).isNull()
    return entries.withColumn("sound_size", when(is_valid, size("embedding")))


def embed_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed every distinct item name from scratch, for example when adopting a new model."""
    measurements = read_table(spark, sf_dir, "measurements")
    result = embed_names(
        measurements, SMALL_MODEL, digest_encoder, new_output_path(spark, "vectors")
    )
    vector_columns = vector_to_columns(col("embedding"), SMALL_MODEL.dimensions)
    return result.rows.select("text", "row_count", *vector_columns)


def incremental_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a vector for every item name and the anchor, encoding only cache misses."""
    items, entries = read_items_and_cache(spark, sf_dir)
    cache = EmbeddingCache(spark, new_output_path(spark, "cache"), entries)
    texts = with_anchor(get_distinct_item_names(items), DEFAULT_ANCHOR)
    cache.fill(texts, SMALL_MODEL, digest_encoder)
    vector_columns = vector_to_columns(col("embedding"), SMALL_MODEL.dimensions)
    cached_vectors = cache.vectors(texts, SMALL_MODEL)
    return cached_vectors.select(
        "text", classify_entry_origin(cache.last_starting_id), *vector_columns
    )


def compact_embedding_cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the cache to one valid vector per key and return the remaining entries."""
    entries = read_table(spark, sf_dir, "embedding_cache")
    return compact_cache(entries, new_output_path(spark, "compact-cache")).rows.select(
        "model",
        "text",
        "entry_id",
        array_size("embedding").alias("dimensions"),
        vector_length(col("embedding")).alias("vector_length"),
        "superseded",
    )
