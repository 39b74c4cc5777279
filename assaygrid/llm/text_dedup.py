"""Near-duplicate text detection using circulant MinHash, LSH banding and exact Jaccard similarity.

Any two documents that share a bucket are either compared on their full shingle sets or connected
through other verified edges. Candidate pairs are never materialized:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each document is compared with one *leader*, the most central document in its buckets. This
   resolves most of a large near-duplicate cluster in linear time.
3. Buckets that still contain multiple components are compared in bounded tiles, skipping pairs
   within the largest component and pairs ruled out by shingle counts.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    sequence,
    struct,
    when,
    xxhash64,
)

from assaygrid.llm.corpus import deduplicate_by_id, pack_rows
from assaygrid.llm.linking import (
    deal_into_tiles,
    map_tiles,
    mark_exact_duplicates,
    assign_components,
)
from assaygrid.llm.shingles import CirculantMinHash, link_similar_sets, shingle_sets
from assaygrid.llm.workers import WorkerSingleton, map_text
from assaygrid.operators.joins import join_lookup
from assaygrid.operators.skew import repartition_for_fan_out
from assaygrid.workspace import checkpoint, checkpoint_with_size, staged

# Sets in the same size class differ in size by less than this factor.
_SIZE_CLASS_RATIO = 1.02


@dataclass(frozen=True)
class TextSimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. A pair with similarity s shares no bucket with probability
    (1 - s ** rows) ** bands: by default one in eight million at 0.8, and far lower above that.
    ``tile_shingles`` bounds the memory used per comparison and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5
    seed: int = 0
    tile_shingles: int = 2**19

    def __post_init__(self):
        counts = (self.shingle_words, self.bands, self.rows, self.tile_shingles)
        if min(counts) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Counts must be positive, and the percentage must lie in (0, 100]"
            )


def group_similar_texts(
    docs: DataFrame, config: TextSimilarityConfig = TextSimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is kept. The
    similarity threshold is inclusive. Null or blank texts and rows with a null id never match and
    are always kept. Rows with the same id are treated as one document. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    grouped = _group(deduplicate_by_id(texts, "id"), config)
    return grouped.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def drop_similar_texts(
    docs: DataFrame, config: TextSimilarityConfig = TextSimilarityConfig()
) -> DataFrame:
    """Keep one document per :func:`group_similar_texts` component, preserving all columns."""
    rows = pack_rows(deduplicate_by_id(docs, "doc_id"), id=col("doc_id").cast("long"))
    duplicate_ids = (
        _group(rows.select("id", "row.text"), config).filter(~col("kept")).select("id")
    )
    return join_lookup(rows, duplicate_ids, ["id"], "anti").select("row.*")


def _group(texts: DataFrame, config: TextSimilarityConfig) -> DataFrame:
    with staged(_compute_sketches(texts, config)) as sketches:
        marked = mark_exact_duplicates(sketches, ["digest"])
        members = checkpoint(
            _bucket_members(marked.filter("id = original and digest is not null"))
        )
        leaders = checkpoint(_choose_leaders(members))
        with staged(
            _compute_shingle_sets(
                join_lookup(texts, leaders.select("id"), ["id"], "semi"), config
            )
        ) as sets:
            edges = _verify_candidate_edges(
                members.drop("centrality"), leaders, sets, config
            )
            return checkpoint(
                assign_components(marked.select("id", "original", "n_shingles"), edges)
            )


def _verify_candidate_edges(
    members: DataFrame,
    leaders: DataFrame,
    sets: DataFrame,
    config: TextSimilarityConfig,
) -> DataFrame:
    """Return enough verified edges to connect all similar texts in each bucket.

    A text that matches its leader is labeled with the leader's id.
    """

    def verify(entries: DataFrame) -> DataFrame:
        tiles = deal_into_tiles(entries, col("n_shingles"), config.tile_shingles)
        tiled_sets = join_lookup(sets, tiles, ["id"])
        kernel = partial(link_similar_sets, config.percent)
        return map_tiles(tiled_sets, kernel, "label bigint, other bigint")

    leader_edges = checkpoint(
        verify(_leader_bucket_entries(leaders)).toDF("id", "label")
    )
    labeled = join_lookup(members, leader_edges, ["id"], "left")
    unresolved = _unresolved_bucket_entries(
        labeled.withColumn("label", coalesce("label", "id"))
    )
    return leader_edges.union(
        verify(_split_skewed_buckets(checkpoint(unresolved), sets, config))
    )


def _compute_sketches(texts: DataFrame, config: TextSimilarityConfig) -> DataFrame:
    """Compute each text's shingle count, LSH buckets and set digest (null if it cannot match)."""
    minhash = WorkerSingleton(
        texts.sparkSession, CirculantMinHash, config.bands, config.rows, config.seed
    )
    sketch = map_text(
        "text",
        lambda chunk: minhash.get().sketch(shingle_sets(chunk, config.shingle_words)),
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )
    sketches = texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    is_matchable = col("id").isNotNull() & (col("n_shingles") > 0)
    return sketches.withColumn("digest", when(is_matchable, col("digest")))


def _compute_shingle_sets(texts: DataFrame, config: TextSimilarityConfig) -> DataFrame:
    def kernel(chunk: pa.Array) -> pa.Array:
        return pa.array(shingle_sets(chunk, config.shingle_words), pa.list_(pa.int64()))

    return texts.select(
        "id", map_text("text", kernel, "array<bigint>").alias("shingles")
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets. ``centrality`` sums a text's bucket sizes."""
    entries = sketches.select("id", "n_shingles", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").count().filter(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("id"))
    return (
        join_lookup(entries, bucket_sizes, ["bucket"])
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _choose_leaders(members: DataFrame) -> DataFrame:
    """Assign each ``id`` a ``leader``: the most central text that shares a bucket with it."""
    sort_key = struct("centrality", "id", "n_shingles")
    bucket_leaders = members.groupBy("bucket").agg(F.max(sort_key).alias("leader"))
    candidates = join_lookup(members, bucket_leaders, ["bucket"])
    return candidates.groupBy("id", "n_shingles").agg(F.max("leader").alias("leader"))


def _leader_bucket_entries(leaders: DataFrame) -> DataFrame:
    """Build one bucket per leader, with the leader as target and its assigned texts as queries."""
    pairs = leaders.filter("id != leader.id")
    bucket = col("leader.id").alias("bucket")
    queries = pairs.select(bucket, "id", "n_shingles", lit(True).alias("seeks"))
    targets = pairs.select(
        bucket, "leader.id", "leader.n_shingles", lit(False)
    ).distinct()
    return queries.union(targets).withColumns(
        {"offers": ~col("seeks"), "label": col("id")}
    )


def _unresolved_bucket_entries(members: DataFrame) -> DataFrame:
    """Return the members of buckets that still contain multiple labels.

    All members are targets, and those without the bucket's most frequent label are also queries.
    Buckets with the same most frequent label overlap heavily, so they are merged.
    """
    unresolved = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("labels"),
            F.max(struct("count", "label")).alias("commonest"),
        )
        .filter(col("labels") > 1)
        .select("bucket", col("commonest.label").alias("commonest"))
    )
    merged = join_lookup(members, unresolved, ["bucket"]).withColumn(
        "bucket", col("commonest")
    )
    role_cols = {"seeks": col("label") != col("bucket"), "offers": lit(True)}
    return merged.drop("commonest").distinct().withColumns(role_cols)


def _split_skewed_buckets(
    entries: DataFrame, sets: DataFrame, config: TextSimilarityConfig
) -> DataFrame:
    """Split skewed buckets by set size and route each query only to size classes it could match.

    Skew comes from shared boilerplate, or from variants of a text that fall just below the
    similarity threshold. Shingles unique to one text in the skewed buckets bound its ``reach``:
    the size of the largest set it can match. Counting them takes linear time.
    """
    bucket_weights = (
        entries.filter("seeks")
        .groupBy("bucket")
        .agg(F.sum("n_shingles").alias("weight"))
    )
    skewed_buckets = bucket_weights.filter(col("weight") > config.tile_shingles).select(
        "bucket"
    )
    skewed_buckets, skewed_size = checkpoint_with_size(skewed_buckets)
    if not skewed_size:
        return entries
    skewed_entries = checkpoint(
        _with_max_match_size(
            join_lookup(entries, skewed_buckets, ["bucket"], "semi"), sets, config
        )
    )

    def size_class(n_shingles: Column) -> Column:
        return floor(log(_SIZE_CLASS_RATIO, n_shingles))

    join_keys = ["bucket", "size_class"]
    size = col("n_shingles")
    max_match_size = col("reach")
    targets = skewed_entries.withColumns(
        {"size_class": size_class(size), "seeks": lit(False)}
    )
    class_bounds = targets.groupBy(*join_keys).agg(
        F.min(size).alias("least"), F.max(max_match_size).alias("furthest")
    )
    class_range = sequence(
        size_class(size * config.percent / 100), size_class(max_match_size)
    )
    queries = (
        join_lookup(
            skewed_entries.filter("seeks").withColumn(
                "size_class", explode(class_range)
            ),
            class_bounds,
            join_keys,
        )
        .filter((col("least") <= max_match_size) & (col("furthest") >= size))
        .withColumn("offers", lit(False))
    )
    split_entries = (
        targets.unionByName(queries.drop("least", "furthest"))
        .groupBy(xxhash64(*join_keys).alias("bucket"), "id", "n_shingles", "label")
        .agg(bool_or("seeks").alias("seeks"), bool_or("offers").alias("offers"))
    )
    return checkpoint(
        join_lookup(entries, skewed_buckets, ["bucket"], "anti").unionByName(
            split_entries
        )
    )


def _with_max_match_size(
    entries: DataFrame, sets: DataFrame, config: TextSimilarityConfig
) -> DataFrame:
    """Add ``reach``, the largest set size an entry can match, and drop unmatchable entries."""
    unique_counts = (
        repartition_for_fan_out(sets.join(entries, "id", "semi"), "id")
        .select("id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("id").alias("id"))
        .filter(col("holders") == 1)
        .groupBy("id")
        .count()
    )
    size = col("n_shingles")
    n_shared = size - coalesce("count", lit(0))
    max_match_size = floor(n_shared * (100 + config.percent) / config.percent) - size
    with_bounds = (
        entries.join(unique_counts, "id", "left")
        .withColumn("reach", max_match_size)
        .drop("count")
    )
    return with_bounds.filter(100 * col("reach") >= config.percent * size)
