"""Tests for E8 decoding, tiling and vector deduplication against a brute-force baseline."""

from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql.functions import lit

from assaygrid.llm import lattice, vector_dedup
from assaygrid.llm.linking import deal_into_tiles
from assaygrid.llm.queries import similar_vector_groups
from assaygrid.llm.sql import SIMILAR_VECTOR_GROUPS
from assaygrid.llm.vector_dedup import VectorSimilarityConfig, group_similar_vectors
from assaygrid.sources.tables import create_local_df
from tests.llm.support import (
    find_connected_components,
    count_comparisons,
    with_conflicting_columns,
)
from tests.support import INF, NAN, assert_same_rows, assert_same_table, collect_sorted

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5000, 8))
    nearest = lattice.nearest_points(points)
    assert len(lattice.ROOTS) == 240 and (nearest.sum(axis=1) % 2 == 0).all()
    assert (nearest % 1 == nearest[:, :1] % 1).all() and (nearest % 0.5 == 0).all()
    # Checking that no neighbour is closer is sufficient, since they fully define the Voronoi cell.
    assert ((points - nearest) @ lattice.ROOTS.T <= 1 + 1e-12).all()


def test_probe_cells_returns_nearest_neighbouring_cells():
    rng = np.random.default_rng(0)
    point = rng.normal(size=(1, 8))
    hash_factors = rng.integers(2**63, size=8)
    neighbours = lattice.nearest_points(point) + lattice.ROOTS
    closest = neighbours[np.argsort(np.linalg.norm(neighbours - point, axis=1))[:3]]
    probed_cells = lattice.probe_cells(point, hash_factors, 3)[0, 1:]
    assert (
        probed_cells.tolist()
        == lattice.probe_cells(closest, hash_factors, 0)[:, 0].tolist()
    )


def test_tiling_covers_each_candidate_pair_once_with_bounded_tile_size(spark):
    rows = [(n, n // 200, n % 2 == 0, n % 3 == 0) for n in range(205)]
    entries_df = create_local_df(
        spark, rows, "id bigint, bucket bigint, seeks boolean, offers boolean"
    )
    tiles, pair_counts = {}, Counter()
    for row in deal_into_tiles(entries_df, lit(1), 10).collect():
        tiles.setdefault((row.bucket, row.tile), []).append(row)
    for tile in tiles.values():
        pair_counts.update(
            (a.id, b.id) for a, b in product(tile, tile) if a.seeks and b.offers
        )
    expected_pairs = [
        (a[0], b[0]) for a, b in product(rows, rows) if a[1] == b[1] and a[2] and b[3]
    ]
    assert (
        pair_counts == Counter(expected_pairs) and max(map(len, tiles.values())) <= 40
    )


def test_matches_reference_sql_on_sample_table(spark, tables, corpus_database):
    expected = corpus_database.sql(SIMILAR_VECTOR_GROUPS).to_arrow_table()
    assert_same_table(similar_vector_groups(spark, tables).toArrow(), expected)


def test_groups_clusters_chains_and_near_threshold_pairs(spark, either_size):
    rng = np.random.default_rng(0)
    bases = normalize(rng.normal(size=(200, 64)))
    chain = [bases[3]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.985))
    vectors = np.vstack(
        [
            bases,
            3 * make_vectors_at_cosine(rng, bases[:100], 0.98001),
            make_vectors_at_cosine(rng, bases[100:], 0.97999),
            np.tile(bases[0], (80, 1)),
            make_vectors_at_cosine(rng, np.tile(bases[0], (150, 1)), 0.99),
            make_vectors_at_cosine(
                rng, np.tile(bases[1], (300, 1)), rng.uniform(0.992, 1, (300, 1))
            ),
            chain,
        ]
    )
    labels = (rng.random(len(vectors)) < 0.05).astype(int)
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(row.sum()) - 1, components[n], components[n] == n)
        for n, row in enumerate(adjacency)
    ]
    df = create_local_df(
        spark, list(zip(components, vectors.tolist(), labels.tolist())), SCHEMA
    )
    result = group_similar_vectors(df, VectorSimilarityConfig(tile_vectors=40))
    assert_same_rows(collect_sorted(result), expected)


def test_comparison_count_is_linear_for_dense_cluster(spark, monkeypatch):
    comparisons = count_comparisons(monkeypatch, vector_dedup)
    rng = np.random.default_rng(0)
    cluster = make_vectors_at_cosine(
        rng, np.tile(normalize(rng.normal(size=16)), (3000, 1)), 0.9999
    )
    df = create_local_df(
        spark, [(n, vector, 0) for n, vector in enumerate(cluster.tolist())], SCHEMA
    )
    assert collect_sorted(group_similar_vectors(df)) == [
        (n, 2999, 0, n == 0) for n in range(3000)
    ]
    assert sum(comparisons) <= len(cluster)


def test_handles_invalid_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INF],
        [-INF, 1.0],
    ] * 2
    rows = [(1, [1.0, 2.0], 0), (2, [1e-200, 2e-200], 0), (3, [1e200, 2e200], 0)]
    singletons = [(4, [1.0, 2.0, 0.0], 0), (5, [1.0, 2.0], 1), (6, [-1.0, -2.0], 0)]
    singletons += [(7, [1.0, 2.0], None), (8, [1.0, 2.0], None), (None, [1.0, 2.0], 0)]
    singletons += [
        (10 + n, vector, 0) for n, vector in enumerate([*invalid_vectors, [1.0] * 5000])
    ]
    df = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[0], *singletons], SCHEMA)
    )
    expected = [(n, 2, 1, n == 1) for n, *_ in rows] + [
        (n, 0, n, True) for n, *_ in singletons
    ]
    assert_same_rows(collect_sorted(group_similar_vectors(df)), expected)


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(create_local_df(spark, [], SCHEMA)).collect() == []
