"""Exact single-linkage clustering of names by vector similarity, using connected components."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, greatest, least, when

from assaygrid.functions.literals import constant
from assaygrid.operators.arrays import row_chunks, to_matrix, union_find
from assaygrid.operators.joins import join_lookup, plan_join
from assaygrid.operators.vector_index import (
    ANGLE_TOLERANCE,
    build_index,
    compare_in_blocks,
    aggregate_per_cell,
    probe_cells,
)
from assaygrid.workspace import (
    ParquetStagingTable,
    checkpoint,
    checkpoint_with_metrics,
    size_in_bytes,
)

_EDGE_DDL = "name string, other string"
_EDGE_SCHEMA = pa.schema({"name": pa.string(), "other": pa.string()})
_NO_CORE = -1


def find_similarity_edges(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return enough edges to connect all name pairs with cosine similarity >= ``threshold``.

    ``vectors`` has ``name`` and a unit ``vector``. Similar pairs are never enumerated, because their
    number is quadratic in a group of near-duplicates. Names within half the threshold angle of a
    centroid form its *core*: they are all pairwise similar, so they are connected without being
    compared. All other comparisons run in blocks, and each block emits only a spanning forest.
    """
    vectors, metrics = checkpoint_with_metrics(vectors, count=count("*"))
    if not metrics["count"]:
        return vectors.sparkSession.createDataFrame([], _EDGE_DDL)
    members, cells = build_index(vectors, "name", math.isqrt(metrics["count"]))
    angle = np.arccos(threshold)
    find_core = partial(
        _first_centroid_within, cells.centres, angle / 2 - ANGLE_TOLERANCE
    )
    centre_cores = find_core(cells.centres)

    @arrow_udf("bigint")
    def assign_core(column: pa.Array) -> pa.Array:
        return pa.array(find_core(to_matrix(column)))

    # Split cell c into two subcells: 2c + 1 for members of its centroid's core, 2c for the rest.
    in_core = col("core") == constant(centre_cores.tolist(), "array<int>")[col("cell")]
    members = checkpoint(
        members.withColumn("core", assign_core("vector")).withColumn(
            "cell", 2 * col("cell") + (in_core & (col("core") != _NO_CORE)).cast("int")
        )
    )
    num_subcells = 2 * len(cells.sizes)
    (sizes,) = aggregate_per_cell(members, num_subcells, count("*"))

    def build_probe_mask(batch: pa.RecordBatch) -> np.ndarray:
        mask = np.repeat(
            cells.least_angles(to_matrix(batch["vector"])) <= angle, 2, axis=1
        )
        mask[:, 1::2] &= batch["core"].to_numpy()[:, None] != centre_cores
        # Similarity is symmetric, so each pair is probed only from its lower-numbered cell.
        return (
            mask
            & (sizes > 0)
            & (np.arange(num_subcells) >= batch["home"].to_numpy()[:, None])
        )

    queries = members.withColumnsRenamed({"name": "query", "cell": "home"})
    block_edges = compare_in_blocks(
        probe_cells(queries, num_subcells, build_probe_mask),
        members.withColumnRenamed("name", "neighbour"),
        sizes,
        partial(_spanning_edges, threshold),
        _EDGE_DDL,
    )
    core_members = members.filter(col("core") != _NO_CORE).select("name", "core")
    core_roots = core_members.groupBy("core").agg(F.min("name").alias("other"))
    return block_edges.unionByName(
        join_lookup(core_members, core_roots, ["core"]).drop("core")
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``name`` that has an edge with its ``group``, the minimum name in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is
    a star rooted at its minimum name. The iteration count is logarithmic in the longest path.
    """
    name = col("name")
    other = col("other")
    min_name = col("group")
    staging = ParquetStagingTable()
    edges = staging.pass_on(_orient_edges(input_edges, name, other))
    while True:
        symmetric_edges = edges.union(edges.select(other, name))
        nodes = symmetric_edges.groupBy("name").agg(
            least(name, F.min(other)).alias("group"), count("*").alias("degree")
        )
        nodes, metrics = checkpoint_with_metrics(
            nodes,
            size=size_in_bytes(nodes),
            unsettled=count_if((min_name < name) & (col("degree") > 1)),
        )
        if not metrics["unsettled"]:
            staging.release()
            return nodes.drop("degree")
        ascending_edges = symmetric_edges.filter(other > name)
        labelled_edges = plan_join(ascending_edges, ["name"], metrics["size"]).join(
            ascending_edges, nodes
        )
        edges = checkpoint(_orient_edges(labelled_edges, other, min_name))
        min_neighbours = edges.groupBy("name").agg(F.min(other).alias("group"))
        src = when(other == min_name, name).otherwise(other)
        edges = staging.pass_on(
            _orient_edges(join_lookup(edges, min_neighbours, ["name"]), src, min_name)
        )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from the larger name to the smaller, dropping self-loops and duplicates."""
    endpoints = [greatest(src, dst).alias("name"), least(src, dst).alias("other")]
    return edges.filter(src != dst).select(*endpoints).distinct()


def _first_centroid_within(
    centres: np.ndarray, angle: float, vectors: np.ndarray
) -> np.ndarray:
    cores = []
    for chunk in row_chunks(len(vectors), len(centres)):
        within_angle = (vectors[chunk] @ centres.T >= np.cos(angle)) & (angle > 0)
        cores.append(
            np.where(within_angle.any(axis=1), within_angle.argmax(axis=1), _NO_CORE)
        )
    return np.concatenate(cores)


def _spanning_edges(threshold: float, queries: pa.Table, members: pa.Table) -> pa.Table:
    """Return a spanning forest of the similar pairs between two blocks, at most one edge per row."""
    if not len(queries) or not len(members):
        return _EDGE_SCHEMA.empty_table()
    query_matrix = to_matrix(queries["vector"])
    member_matrix = to_matrix(members["vector"])
    names = pa.chunked_array(queries["query"].chunks + members["neighbour"].chunks)
    roots = np.arange(len(names))
    for chunk in row_chunks(len(query_matrix), len(member_matrix)):
        rows, columns = np.nonzero(query_matrix[chunk] @ member_matrix.T >= threshold)
        roots = union_find(roots, rows + chunk.start, columns + len(query_matrix))
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        [names.take(non_roots), names.take(roots[non_roots])], schema=_EDGE_SCHEMA
    )
