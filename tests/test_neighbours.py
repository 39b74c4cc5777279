"""Nearest-neighbour search and connected components, checked against brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import avg

from assaygrid.operators import vector_index
from assaygrid.operators.embedding import LARGE_MODEL
from assaygrid.operators.links import connected_components, find_similarity_edges
from assaygrid.operators.neighbours import approximate_neighbours, exact_neighbours
from assaygrid.plans.embeddings import similarity
from assaygrid.plans.embeddings.names import (
    get_distinct_item_names,
    read_items_and_cache,
    get_unit_vectors,
)
from assaygrid.sources.tables import create_local_df
from tests.support import assert_same_rows, collect_sorted


def make_clustered_vectors(count, seed, noise=0.3):
    """Generate unit vectors clustered around six axes; every third one duplicates the first."""
    rng = np.random.default_rng(seed)
    vectors = np.eye(6)[rng.integers(6, size=count)] + rng.normal(0, noise, (count, 6))
    vectors[::3] = vectors[0]
    return {
        f"n{i:03d}": vector / np.linalg.norm(vector) for i, vector in enumerate(vectors)
    }


def make_vector_df(spark, vectors, key_col):
    return create_local_df(
        spark, list(vectors.items()), f"{key_col} string, vector array<double>"
    )


@pytest.fixture(scope="module")
def names(spark, tables):
    """Return the sample names that have an embedding, and their cosine similarity matrix."""
    items, cache_entries = read_items_and_cache(spark, tables)
    names_df = get_distinct_item_names(items, avg("total").alias("level"))
    embedded = (
        names_df.join(get_unit_vectors(cache_entries, LARGE_MODEL), "text")
        .toPandas()
        .set_index("text")
    )
    vectors = np.stack(embedded.vector)
    return embedded, vectors @ vectors.T


@pytest.mark.parametrize("query_count, candidate_count", [(40, 200), (60, 3)])
def test_exact_search_matches_brute_force(
    spark, either_size, query_count, candidate_count
):
    queries = make_clustered_vectors(query_count, 1)
    candidates = make_clustered_vectors(candidate_count, 2)
    expected = []
    for query, vector in queries.items():
        ranked = sorted(
            (-sum(vector * candidate), name) for name, candidate in candidates.items()
        )[:4]
        expected += [
            (query, name, -score, rank) for rank, (score, name) in enumerate(ranked, 1)
        ]
    input_dfs = make_vector_df(spark, queries, "query"), make_vector_df(
        spark, candidates, "neighbour"
    )
    assert_same_rows(exact_neighbours(*input_dfs, 4).collect(), expected)


def test_index_with_many_cells_uses_two_level_clustering(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "_CELLS_AT_ONCE", 5)
    vectors = make_clustered_vectors(600, 6)
    assignments, cells = vector_index.build_index(
        make_vector_df(spark, vectors, "name"), "name", 40
    )
    assert 30 <= len(cells.centres) <= 40 and cells.sizes.sum() == 600
    expected = [
        (name, (cells.centres @ vector).argmax()) for name, vector in vectors.items()
    ]
    assert collect_sorted(assignments, "name", "cell") == expected


@pytest.mark.parametrize("count", [1, 4, 150])
def test_approximate_search_returns_k_neighbours_when_available(
    spark, as_if_large, count
):
    vectors = make_clustered_vectors(count, 3)
    queries = make_vector_df(spark, vectors, "query")
    candidates = make_vector_df(spark, vectors, "neighbour")
    pairs = collect_sorted(
        approximate_neighbours(queries, candidates, 5), "query", "neighbour"
    )
    assert len(set(pairs)) == len(pairs) == count * min(5, count - 1)
    assert all(query != neighbour for query, neighbour in pairs)


def test_approx_similar_names_has_high_recall(spark, tables, names):
    embedded, similarities = names
    actual = similarity.approx_similar_names(spark, tables).toPandas()
    query_idx, match_idx = (
        embedded.index.get_indexer(actual[col])
        for col in ("specification", "neighbour")
    )
    fifth_best = np.sort(similarities - 3 * np.eye(len(embedded)), axis=1)[:, -5]
    assert (
        len(set(zip(query_idx, match_idx))) == len(actual) == 5 * len(embedded)
        and (query_idx != match_idx).all()
    )
    assert actual.similarity.to_numpy() == pytest.approx(
        similarities[query_idx, match_idx]
    )
    assert (actual.similarity >= fifth_best[query_idx] - 1e-9).mean() >= 0.9


def test_substitutes_are_eligible_and_mostly_near_optimal(spark, tables, names):
    embedded, similarities = names
    actual = similarity.lower_total_substitutes(spark, tables).toPandas()
    avg_totals = embedded.level.to_numpy()
    query_idx = embedded.index.get_indexer(actual.specification)
    is_eligible = (avg_totals > 0) & (
        avg_totals < avg_totals[query_idx, None] / 2 - 1e-9
    )
    assert sorted(query_idx) == list(np.flatnonzero(avg_totals > 0))
    has_match = actual.substitute.notna().to_numpy()
    assert (has_match == is_eligible.any(axis=1)).all()
    match_idx = embedded.index.get_indexer(actual.substitute[has_match])
    assert is_eligible[has_match, match_idx].all()
    assert actual.substitute_avg_total[has_match].to_numpy() == pytest.approx(
        avg_totals[match_idx]
    )
    assert actual.similarity[has_match].to_numpy() == pytest.approx(
        similarities[query_idx[has_match], match_idx]
    )
    best_similarity = np.where(is_eligible, similarities[query_idx], -1).max(axis=1)
    assert (actual.similarity >= best_similarity - 0.02)[has_match].mean() >= 0.9


@pytest.mark.parametrize("noise", [0.01, 0.15])
def test_similarity_edges_are_sparse_but_connect_every_similar_pair(
    spark, as_if_large, noise
):
    vectors = make_clustered_vectors(300, 4, noise)
    labels = list(vectors)
    matrix = np.array(list(vectors.values()))
    reachable = adjacency = matrix @ matrix.T >= 0.98
    for _ in range(9):
        reachable = reachable @ reachable
    edges = find_similarity_edges(make_vector_df(spark, vectors, "name"), 0.98)
    assert edges.count() < adjacency.sum() / 5
    expected = [
        (labels[i], labels[row.argmax()])
        for i, row in enumerate(reachable)
        if row.sum() > 1
    ]
    assert collect_sorted(connected_components(edges)) == expected


def test_long_chain_forms_one_connected_component(spark):
    chain = [
        f"n{number:05d}" for number in np.random.default_rng(5).permutation(20_000)
    ]
    edges = [*zip(chain, chain[1:]), ("x", "y"), ("y", "x"), ("z", "z")]
    components = connected_components(
        create_local_df(spark, edges, "name string, other string")
    )
    assert collect_sorted(components) == [
        (name, "n00000") for name in sorted(chain)
    ] + [("x", "x"), ("y", "x")]
