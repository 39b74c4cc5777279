"""Near-duplicate detection for embeddings, using multi-probe LSH and exact cosine similarity.

For each hash table, a vector is randomly projected and quantized to E8 lattice points. It is
compared with the vectors in its own cell and in the nearest neighbouring cells. Only cell keys are
shuffled for all vectors; the embedding itself is shuffled only to cells where it has a collision.

Pairs are never materialized as rows, and exact duplicates are compared only once. In an oversized
bucket, the vectors within half the threshold angle of the centroid form a *core*: every pair in it
meets the threshold, so its links are counted without comparison. The rest of the bucket is split
into tiles of bounded size.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    floor,
    forall,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from assaygrid.functions.vectors import cosine_similarity, unit_vector
from assaygrid.llm import lattice
from assaygrid.llm.corpus import deduplicate_by_id
from assaygrid.llm.linking import (
    deal_into_tiles,
    map_tiles,
    mark_exact_duplicates,
    assign_components,
)
from assaygrid.operators.arrays import row_chunks, to_matrix, to_vectors, union_find
from assaygrid.operators.joins import join_lookup
from assaygrid.workspace import checkpoint, checkpoint_with_size, staged

# Typical per-coordinate distance between a projected pair at the threshold, for unit-volume cells.
_SPREAD_AT_THRESHOLD = 0.11
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorSimilarityConfig:
    """The similarity threshold and the LSH parameters for candidate generation.

    A cell key combines ``lattices`` lattice points; more of them make cells sparser and require
    more ``tables``. With the defaults, recall for pairs at the ``threshold`` is 45% per table and
    over 99.99% overall, and it is higher for more similar pairs. ``tile_vectors`` bounds the memory
    used to compare one tile and does not affect the result.
    """

    threshold: float = 0.98
    tables: int = 16
    lattices: int = 3
    probes: int = 2
    seed: int = 0
    tile_vectors: int = 512

    def __post_init__(self):
        counts = (self.tables, self.lattices, self.probes + 1, self.tile_vectors)
        if min(counts) < 1 or not 0 < self.threshold < 1:
            raise ValueError(
                "Counts must be positive, and the threshold must lie in (0, 1)"
            )


def group_similar_vectors(
    embeddings: DataFrame, rule: VectorSimilarityConfig = VectorSimilarityConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Vectors with the same ``label`` and dimension are linked if their cosine similarity, in double
    precision, is at least the threshold. ``n_links`` is the number of direct neighbours.
    ``component_id`` is the smallest id in the connected component, and that vector is kept.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or has a
    null or non-finite element. Rows are deduplicated by id. Other columns are ignored.
    """
    rows = embeddings.select(
        col("vec_id").cast("long").alias("id"), "label", "embedding"
    )
    cells_udf = arrow_udf(lambda vectors: _cells(rule, vectors), "array<bigint>")
    index_cols = [
        "id",
        "space",
        "copies",
        "embedding",
        cells_udf("embedding").alias("cells"),
    ]
    hashed = _with_digests(deduplicate_by_id(rows, "id"))
    with (
        staged(mark_exact_duplicates(hashed, ["digest", "check"])) as marked,
        staged(
            marked.filter("id = original and digest is not null").select(*index_cols)
        ) as indexed,
    ):
        grouped_edges = _find_edges(indexed, rule).groupBy("id", "other")
        edges = checkpoint(grouped_edges.agg(F.sum("n_links").alias("n_links")))
        counts = edges.groupBy(col("id").alias("original")).agg(
            F.sum("n_links").alias("n_links")
        )
        nodes = join_lookup(
            marked.select("id", "original", "copies"), counts, ["original"], "left"
        )
        components = checkpoint(assign_components(nodes, edges.select("id", "other")))
    return components.select(
        col("id").alias("vec_id"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        "component_id",
        "kept",
    )


def _with_digests(rows: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` and two content hashes. ``digest`` is null if invalid."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    is_valid &= col("id").isNotNull() & col("label").isNotNull()
    return rows.withColumns(
        {
            "space": xxhash64("label", F.size("embedding")),
            "digest": when(is_valid, xxhash64("label", "embedding")),
            "check": xxhash64("embedding", "label"),
        }
    ).drop("label")


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cells(rule: VectorSimilarityConfig, vectors: pa.Array) -> pa.Array:
    """Return each vector's cell keys: per hash table, its own cell and then the cells it probes."""
    keys = np.empty((len(vectors), rule.tables, 1 + rule.probes), np.int64)
    lengths = pc.list_value_length(vectors).to_numpy()
    width = rule.lattices * lattice.DIMENSIONS
    scale = _SPREAD_AT_THRESHOLD / math.sqrt(2 - 2 * rule.threshold)
    for length in np.unique(lengths):
        rng = np.random.default_rng(rule.seed)
        rows = np.flatnonzero(lengths == length)
        projections = rng.normal(0, scale, (rule.tables, length, width))
        shifts = rng.uniform(0, 2, (rule.tables, width))
        multipliers = rng.integers(2**63, size=(rule.tables, width))
        for chunk in row_chunks(len(rows), length + rule.lattices * len(lattice.ROOTS)):
            unit_vectors = _to_unit_matrix(vectors.take(rows[chunk]))
            for table in range(rule.tables):
                points = unit_vectors @ projections[table] + shifts[table]
                keys[rows[chunk], table] = lattice.probe_cells(
                    points, multipliers[table], rule.probes
                )
    return to_vectors(keys.reshape(len(vectors), -1))


def _find_edges(indexed: DataFrame, rule: VectorSimilarityConfig) -> DataFrame:
    """Return partial ``n_links`` counts per ``id``, each with an ``other`` id in its component."""

    def compare_candidates(entries: DataFrame) -> DataFrame:
        tiles = deal_into_tiles(entries, lit(1), rule.tile_vectors).join(indexed, "id")
        kernel = partial(_compare_tile, rule)
        schema = "id bigint, other bigint, n_links bigint"
        return map_tiles(tiles, kernel, schema, apart=["table", "space"])

    collisions = checkpoint(_find_bucket_collisions(indexed, rule))
    bucket_members = collisions.filter("offers").select("bucket", "id")
    bucket_sizes = bucket_members.groupBy("bucket").count()
    oversized, size = checkpoint_with_size(
        bucket_sizes.filter(col("count") > rule.tile_vectors)
    )
    if not size:
        return compare_candidates(collisions.withColumn("core", col("id")))
    largest_bucket = F.max(struct("count", "bucket")).bucket.alias("crowd")
    assignments = (
        join_lookup(bucket_members, oversized, ["bucket"])
        .groupBy("id")
        .agg(largest_bucket)
    )
    cores = checkpoint(
        _find_dense_cores(assignments.join(indexed.drop("cells"), "id"), rule)
    )
    return compare_candidates(
        checkpoint(_exclude_core_pairs(collisions, cores.drop("n_links")))
    ).union(cores)


def _find_bucket_collisions(
    indexed: DataFrame, rule: VectorSimilarityConfig
) -> DataFrame:
    """Return the entries of buckets that contain one vector and are probed by another.

    ``seeks`` marks the query side of a comparison, and ``offers`` marks the candidate side.
    """
    table = floor(col("pos") / (1 + rule.probes))
    entries = indexed.select("id", "space", posexplode("cells")).select(
        "id",
        table.alias("table"),
        xxhash64("space", table, "col").alias("bucket"),
        lit(True).alias("seeks"),
        (col("pos") % (1 + rule.probes) == 0).alias("offers"),
    )
    buckets = entries.groupBy("bucket").agg(
        ((count("*") > 1) & bool_or("offers")).alias("busy")
    )
    return join_lookup(
        entries, buckets.filter("busy").select("bucket"), ["bucket"], "semi"
    )


def _find_dense_cores(members: DataFrame, rule: VectorSimilarityConfig) -> DataFrame:
    """Return each ``id`` near its bucket's centroid, with its ``core`` and in-core link count.

    A core is identified by its smallest id.
    """
    key = ["crowd", "space"]
    vector = unit_vector(col("embedding").cast("array<double>"))
    members = checkpoint(members.select(*key, "id", "copies", vector.alias("vector")))
    sorted_means = sort_array(collect_list(struct("pos", "mean")))
    centroids = (
        members.select(*key, posexplode("vector"))
        .groupBy(*key, "pos")
        .agg(avg("col").alias("mean"))
        .groupBy(*key)
        .agg(sorted_means.mean.alias("centre"))
    )
    min_similarity = math.cos(math.acos(rule.threshold) / 2) + _ROUNDING_TOLERANCE
    in_core = cosine_similarity(col("vector"), col("centre")) >= min_similarity
    core_members = checkpoint(
        join_lookup(members, centroids, key)
        .filter(in_core)
        .select(*key, "id", "copies")
    )
    cores = core_members.groupBy(*key).agg(
        F.min("id").alias("core"), F.sum("copies").alias("size")
    )
    n_links = (col("size") - col("copies")).alias("n_links")
    return join_lookup(core_members, cores, key).select("id", "core", n_links)


def _exclude_core_pairs(collisions: DataFrame, cores: DataFrame) -> DataFrame:
    """Split each bucket in two so that members of its largest core are not compared to each other.

    In the first, vectors outside that core query all candidates. In the second, the core's members
    query only the candidates outside it.
    """
    entries = join_lookup(collisions, cores, ["id"], "left")
    sizes = entries.filter(isnotnull("core")).groupBy("bucket", "core").count()
    largest_cores = sizes.groupBy("bucket").agg(
        F.max(struct("count", "core")).core.alias("largest")
    )
    entries = join_lookup(entries, largest_cores, ["bucket"], "left")
    entries = entries.withColumn("core", coalesce("core", "id"))
    in_core = col("core").eqNullSafe(col("largest"))
    overrides = {
        "bucket": bitwise_not("bucket"),
        "seeks": in_core,
        "offers": col("offers") & ~in_core,
    }
    core_to_rest = entries.filter(isnotnull("largest")).withColumns(overrides)
    combined = entries.withColumn("seeks", ~in_core).unionByName(core_to_rest)
    return combined.filter("seeks or offers").drop("largest")


def _compare_tile(rule: VectorSimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return each linked vector's link count and component root, for the pairs this tile owns.

    A similar pair occurs in many tiles. To count it once, it is assigned to the first hash table in
    which either vector probes the other's cell. If both do, the smaller id's probe owns it.
    """
    ids, copies, cores = (tile[name].to_numpy() for name in ("id", "copies", "core"))
    queries, candidates = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("seeks", "offers")
    )
    unit_vectors = _to_unit_matrix(tile["embedding"])
    is_similar = unit_vectors[queries] @ unit_vectors[candidates].T >= rule.threshold
    left, right = np.nonzero(is_similar & (cores[queries, None] != cores[candidates]))
    left, right = queries[left], candidates[right]
    cells = to_matrix(tile["cells"]).T.reshape(rule.tables, 1 + rule.probes, len(ids))

    def probes_cell(table: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return (
            cells[table].take(sources, axis=1) == cells[table, 0].take(targets)
        ).any(axis=0)

    current_table = tile["table"][0].as_py()
    for table in range(current_table):
        if len(left):
            is_new = ~(
                probes_cell(table, left, right) | probes_cell(table, right, left)
            )
            left, right = left[is_new], right[is_new]
    is_owned = (ids[left] < ids[right]) | ~probes_cell(current_table, right, left)
    left, right = left[is_owned], right[is_owned]
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    roots = union_find(np.arange(len(ids)), left, right)
    linked = n_links > 0
    return pa.table(
        {"id": ids[linked], "other": ids[roots[linked]], "n_links": n_links[linked]}
    )
