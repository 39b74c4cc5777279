"""Tests for splitting buckets into tiles and distributing the tiles across tasks."""

from collections import Counter
from itertools import product

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from assaygrid.llm.linking import deal_into_tiles, map_tiles
from tests.support import settings


def test_skewed_bucket_yields_each_pair_once_and_balances_partitions(spark):
    def summarize_tile(tile):
        query_ids, candidate_ids = (
            tile["id"].filter(tile[role]) for role in ("seeks", "offers")
        )
        partition_id = TaskContext.get().partitionId()
        return pa.table(
            {
                "task": [partition_id],
                "seekers": [query_ids.to_pylist()],
                "offers": [candidate_ids.to_pylist()],
            }
        )

    columns = {"bucket": lit(-7), "seeks": col("id") < 200, "offers": col("id") >= 100}
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        tiles_df = deal_into_tiles(
            spark.range(300).withColumns(columns), lit(1), side_weight=50
        )
        schema = "task bigint, seekers array<bigint>, offers array<bigint>"
        summaries = map_tiles(tiles_df, summarize_tile, schema).collect()
    pairs = sorted(
        pair for tile in summaries for pair in product(tile.seekers, tile.offers)
    )
    assert pairs == list(product(range(200), range(100, 300)))
    assert Counter(tile.task for tile in summaries) == dict.fromkeys(range(8), 2)
