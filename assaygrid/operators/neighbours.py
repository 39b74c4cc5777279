"""Nearest neighbours by cosine similarity, exact or approximate.

Queries have ``query`` and a unit ``vector``; candidates have ``neighbour`` and a unit ``vector``.
If queries have a ``ceiling`` and candidates a ``level``, only candidates with ``level < ceiling``
are eligible. Results have ``query``, ``slot``, ``neighbour`` and ``similarity``; ties are broken
by neighbour name. Similarities are computed as matrix products inside tasks, and only each
query's top k are emitted as rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, xxhash64

from assaygrid.operators.arrays import collect_sample, row_chunks, to_matrix
from assaygrid.operators.ordering import top_n_per_group
from assaygrid.operators.vector_index import (
    IndexCells,
    build_index,
    compare_in_blocks,
    aggregate_per_cell,
    probe_cells,
)
from assaygrid.session import MAX_VECTORS_PER_BLOCK, MAX_BROADCAST_BYTES
from assaygrid.workspace import checkpoint, checkpoint_with_metrics, size_in_bytes

_PAIR_DDL = "query string, neighbour string, similarity double"
_PAIR_SCHEMA = pa.schema(
    {"query": pa.string(), "neighbour": pa.string(), "similarity": "double"}
)
_CALIBRATION_QUERIES = 512
# Matrix products can vary by this much with position in the matrix, so near ties are recomputed.
_DOT_PRODUCT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _JoinSide:
    rows: DataFrame
    count: int
    fits_in_a_block: bool


def exact_neighbours(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar candidates for each query.

    If one side fits in a single block, it is broadcast and the other is scanned without a shuffle.
    Otherwise a first pass over nearby cells sets a similarity threshold for each query, and a
    second pass probes every other cell that could meet it.
    """
    query_side = _measure_side(queries)
    candidate_side = _measure_side(_limit_duplicate_vectors(candidates, k))
    compare = partial(_top_k_block_pairs, k, False)
    if query_side.fits_in_a_block and query_side.count <= candidate_side.count:
        return _top_k_per_query(
            _broadcast_scan(candidate_side.rows, query_side.rows.toArrow(), compare), k
        )
    if candidate_side.fits_in_a_block:
        candidate_table = candidate_side.rows.toArrow()
        return _top_k_per_query(
            _broadcast_scan(
                query_side.rows,
                candidate_table,
                lambda table, batch: compare(batch, table),
            ),
            k,
        )

    # A query may have to probe most cells, so make them as large as the block size allows.
    cell_count = math.ceil(
        2 * candidate_side.count / MAX_VECTORS_PER_BLOCK.of(queries.sparkSession)
    )
    indexed_df, cells = build_index(candidate_side.rows, "neighbour", cell_count)
    route = _Route.through(indexed_df, cells, needed=k)
    first_pass_df = checkpoint(
        _top_k_per_query(
            _search_cells(query_side.rows, indexed_df, cells, route.choose, compare), k
        )
    )
    thresholds_df = first_pass_df.filter(col("slot") == k).select(
        "query", col("similarity").alias("bar")
    )

    def select_remaining_cells(batch: pa.RecordBatch) -> np.ndarray:
        max_angles = np.arccos(np.clip(batch["bar"].to_numpy(), -1, 1))[:, None]
        return (
            cells.least_angles(to_matrix(batch["vector"])) <= max_angles
        ) & ~route.choose(batch)

    second_pass_df = _search_cells(
        query_side.rows.join(thresholds_df, "query"),
        indexed_df,
        cells,
        select_remaining_cells,
        compare,
    )
    return _top_k_per_query(first_pass_df.drop("slot").unionByName(second_pass_df), k)


def approximate_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Return ``k`` approximate neighbours per query, excluding itself, with exact similarities.

    Each query probes only its nearest cells. The probe depth is calibrated by running an exact
    search on a sample of queries and taking the depth that achieves the target ``recall``.
    Every query gets ``k`` neighbours if at least ``k`` candidates are eligible.
    """
    query_side = _measure_side(queries)
    candidate_side = _measure_side(_limit_duplicate_vectors(candidates, k + 1))
    if not query_side.count or not candidate_side.count:
        return queries.sparkSession.createDataFrame([], f"{_PAIR_DDL}, slot int")
    compare = partial(_top_k_block_pairs, k, True)
    indexed_df, cells = build_index(
        candidate_side.rows, "neighbour", math.isqrt(candidate_side.count)
    )
    route = _Route.through(indexed_df, cells, needed=k + 1)

    sample = collect_sample(query_side.rows, "query", _CALIBRATION_QUERIES, seed=1)
    ground_truth_df = _top_k_per_query(_broadcast_scan(indexed_df, sample, compare), k)
    neighbour_cells = (
        indexed_df.join(broadcast(ground_truth_df), "neighbour")
        .select("query", "cell")
        .collect()
    )
    probe_ranks = dict(
        zip(sample["query"].to_pylist(), route.order(sample).argsort(axis=1) + 1)
    )
    depths = [probe_ranks[query][cell] for query, cell in neighbour_cells] or [1]
    select_cells = partial(
        route.choose, depth=np.quantile(depths, recall, method="higher")
    )
    return _top_k_per_query(
        _search_cells(query_side.rows, indexed_df, cells, select_cells, compare), k
    )


@dataclass(frozen=True)
class _Route:
    """Cell probe order for a query: nearest first, among cells with an eligible candidate."""

    cells: IndexCells
    lowest_levels: np.ndarray | None
    needed: int

    @classmethod
    def through(cls, indexed_df: DataFrame, cells: IndexCells, needed: int) -> "_Route":
        if "level" not in indexed_df.columns:
            return cls(cells, None, needed)
        return cls(
            cells,
            aggregate_per_cell(indexed_df, len(cells.sizes), F.min("level"))[0],
            needed,
        )

    def assured(self, queries: pa.Table) -> np.ndarray:
        """Return a lower bound on the number of eligible candidates per query and cell."""
        if self.lowest_levels is None:
            return np.broadcast_to(
                self.cells.sizes, (len(queries), len(self.cells.sizes))
            )
        ceilings = queries["ceiling"].to_numpy()[:, None]
        return (self.cells.sizes > 0) & (self.lowest_levels < ceilings)

    def order(self, queries: pa.Table) -> np.ndarray:
        cosines = to_matrix(queries["vector"]) @ self.cells.centres.T
        return np.where(self.assured(queries) > 0, -cosines, np.inf).argsort(
            axis=1, stable=True
        )

    def choose(self, queries: pa.Table, depth: int = 1) -> np.ndarray:
        """Return a mask of the first ``depth`` cells, extended to cover ``needed`` candidates."""
        order = self.order(queries)
        min_counts = np.take_along_axis(self.assured(queries), order, axis=1)
        needs_more = min_counts.cumsum(axis=1) - min_counts < self.needed
        probe_mask = (min_counts > 0) & (
            needs_more | (np.arange(order.shape[1]) < depth)
        )
        return np.take_along_axis(probe_mask, order.argsort(axis=1), axis=1)


def _measure_side(df: DataFrame) -> _JoinSide:
    spark = df.sparkSession
    df, metrics = checkpoint_with_metrics(
        df, count=F.count("*"), size=size_in_bytes(df)
    )
    fits_in_block = metrics["count"] <= MAX_VECTORS_PER_BLOCK.of(spark) and metrics[
        "size"
    ] <= MAX_BROADCAST_BYTES.of(spark)
    return _JoinSide(df, metrics["count"], fits_in_block)


def _limit_duplicate_vectors(candidates: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` candidates per distinct vector; the rest can never be selected."""
    order = ["level", "neighbour"] if "level" in candidates.columns else ["neighbour"]
    hash_cols = {
        "_digest": xxhash64("vector"),
        "_second_digest": xxhash64(lit(1), "vector"),
    }
    hashed_df = candidates.withColumns(hash_cols)
    return top_n_per_group(hashed_df, list(hash_cols), order, limit).drop(
        "slot", *hash_cols
    )


def _top_k_per_query(pairs_df: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(pairs_df, ["query"], [desc("similarity"), "neighbour"], k)


def _broadcast_scan(
    df: DataFrame, small_table: pa.Table, compare: Callable
) -> DataFrame:
    broadcast_table = df.sparkSession.sparkContext.broadcast(small_table)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from compare(broadcast_table.value, pa.table(batch)).to_batches()

    return df.mapInArrow(compare_batches, _PAIR_DDL)


def _search_cells(
    queries: DataFrame,
    indexed_df: DataFrame,
    cells: IndexCells,
    select_cells: Callable,
    compare: Callable,
) -> DataFrame:
    probes_df = probe_cells(queries, len(cells.sizes), select_cells)
    return compare_in_blocks(probes_df, indexed_df, cells.sizes, compare, _PAIR_DDL)


def _top_k_block_pairs(
    k: int, skip_self: bool, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` eligible candidates within one pair of blocks."""
    results = [_PAIR_SCHEMA.empty_table()]
    if not len(candidates):
        return results[0]
    candidates = candidates.sort_by("neighbour")
    names = candidates["neighbour"]
    candidate_matrix = to_matrix(candidates["vector"])
    for chunk in row_chunks(len(queries), len(candidates)):
        block = queries[chunk]
        query_matrix = to_matrix(block["vector"])
        is_eligible = _eligible_pair_mask(block, candidates, skip_self)
        products = np.where(is_eligible, query_matrix @ candidate_matrix.T, -np.inf)
        kth = max(len(candidates) - k, 0)
        threshold = (
            np.partition(products, kth, axis=1)[:, [kth]] - _DOT_PRODUCT_TOLERANCE
        )
        rows, columns = np.nonzero(is_eligible & (products >= threshold))
        similarity = np.clip(
            (query_matrix[rows] * candidate_matrix[columns]).sum(axis=1), -1, 1
        )
        order = np.lexsort((columns, -similarity, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        pairs = [
            block["query"].take(rows[top_k]),
            names.take(columns[top_k]),
            similarity[top_k],
        ]
        results.append(pa.table(pairs, schema=_PAIR_SCHEMA))
    return pa.concat_tables(results)


def _eligible_pair_mask(
    queries: pa.Table, candidates: pa.Table, skip_self: bool
) -> np.ndarray:
    if "level" in candidates.column_names:
        is_eligible = (
            candidates["level"].to_numpy() < queries["ceiling"].to_numpy()[:, None]
        )
    else:
        is_eligible = np.ones((len(queries), len(candidates)), dtype=bool)
    if skip_self:
        self_indices = (
            pc.index_in(queries["query"], candidates["neighbour"])
            .fill_null(-1)
            .to_numpy()
        )
        is_eligible[self_indices >= 0, self_indices[self_indices >= 0]] = False
    return is_eligible
