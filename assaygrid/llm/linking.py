"""Shared steps for near-duplicate detection, all robust to heavily skewed groups."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from assaygrid.functions.numbers import clamp
from assaygrid.llm.workers import map_groups
from assaygrid.operators.joins import join_lookup
from assaygrid.operators.links import connected_components
from assaygrid.session import get_shuffle_partitions
from assaygrid.workspace import checkpoint_with_metrics

# Load balancing may shrink a block from its maximum size by at most this factor.
_MAX_SPLIT_FACTOR = 32


def mark_exact_duplicates(df: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Add ``original`` (minimum ``id``) and ``copies`` (row count) per ``content_cols`` group.

    A row with a null in any of ``content_cols`` is its own original.
    """
    duplicate_groups = (
        df.dropna(subset=["id", *content_cols])
        .groupBy(*content_cols)
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    defaults = {
        "original": coalesce("original", "id"),
        "copies": coalesce("copies", lit(1)),
    }
    return join_lookup(df, duplicate_groups, content_cols, "left").withColumns(defaults)


def deal_into_tiles(entries: DataFrame, weight: Column, side_weight: int) -> DataFrame:
    """Split each ``bucket`` into tiles small enough for one task, and add the ``tile`` number.

    Each entry has an ``id`` and is a query (``seeks``), a candidate (``offers``) or both. A
    bucket's queries and candidates are each split into blocks with a total weight of up to about
    ``side_weight``. A tile pairs one query block with one candidate block, so every
    query-candidate pair in a bucket appears in exactly one tile. In the output, the two flags give
    the entry's roles in that tile.

    Blocks shrink where needed to give a skewed bucket a proportional share of the tasks.
    """
    query_side = col("seeks")
    candidate_side = col("offers")
    weight_sums = (
        F.sum(when(role, weight).otherwise(0)) for role in (query_side, candidate_side)
    )
    bucket_weights = (
        entries.groupBy("bucket").agg(*weight_sums).toDF("bucket", "seeks", "offers")
    )
    bucket_weights, metrics = checkpoint_with_metrics(
        bucket_weights, total=F.sum(query_side + candidate_side)
    )
    n_tasks = (
        (query_side + candidate_side)
        / (metrics["total"] or 1)
        * get_shuffle_partitions(entries.sparkSession)
    )
    target_weight = greatest(
        sqrt(query_side / n_tasks * candidate_side),
        greatest(query_side, candidate_side) / n_tasks,
    )
    block_weight = clamp(target_weight, side_weight / _MAX_SPLIT_FACTOR, side_weight)
    block_counts = (
        greatest(ceil(side / block_weight), lit(1))
        for side in (query_side, candidate_side)
    )
    grid_shapes = bucket_weights.select("bucket", *block_counts).toDF(
        "bucket", "height", "width"
    )
    with_grid = join_lookup(
        entries, grid_shapes.filter("height * width > 1"), ["bucket"], "left"
    )

    height, width = (coalesce(name, lit(1)) for name in ("height", "width"))
    row, column = (pmod(xxhash64("id"), count) for count in (height, width))
    row_tiles = sequence(row * width, (row + 1) * width - 1)
    column_tiles = sequence(column, height * width - 1, width)
    tiles = array_union(
        when(col("seeks"), row_tiles).otherwise(array()),
        when(col("offers"), column_tiles).otherwise(array()),
    )
    tile = col("tile")
    roles = {
        "seeks": col("seeks") & (tile - tile % width == row * width),
        "offers": col("offers") & (tile % width == column),
    }
    return (
        with_grid.withColumn("tile", explode(tiles))
        .withColumns(roles)
        .drop("height", "width")
    )


def map_tiles(
    tiles: DataFrame,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to the rows of each tile, further grouped by the ``apart`` columns.

    A bucket's tiles are assigned to partitions round-robin. Hash partitioning would put several
    tiles of a skewed bucket in one partition while leaving others empty.
    """
    n_partitions = get_shuffle_partitions(tiles.sparkSession)
    partition_id = (pmod(xxhash64("bucket"), n_partitions) + col("tile")) % n_partitions
    partitioned = tiles.repartitionById(n_partitions, partition_id.cast("int"))
    return map_groups(partitioned, ["bucket", "tile", *apart], kernel, schema)


def assign_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum id in the row's connected component, and a ``kept`` flag.

    ``df`` is the output of :func:`mark_exact_duplicates`, and ``edges`` has two columns of
    ``original`` ids.
    """
    components = connected_components(edges.toDF("name", "other")).withColumnRenamed(
        "name", "original"
    )
    component_id = coalesce("group", "original")
    output_cols = {
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("id")),
    }
    return (
        join_lookup(df, components, ["original"], "left")
        .withColumns(output_cols)
        .drop("group")
    )
