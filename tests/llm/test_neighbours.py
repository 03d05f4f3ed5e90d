"""Tests for nearest-neighbour search, checked against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kerbstone.llm import neighbours
from kerbstone.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from kerbstone.llm.neighbours import NeighbourIndex
from kerbstone.llm.queries import find_neighbours
from tests.comparing import fetch_sql_rows, to_sorted_tuples, values


@pytest.fixture
def embeddings(cluttered):
    return lambda records: cluttered("vec_id bigint, embedding array<float>", records)


def assert_high_recall(actual, vectors, query_ids, k):
    """Assert that each query has k ranked results with exact scores and that overall recall is at least 90%."""
    vectors = np.asarray(vectors, np.float64)
    n_hits = 0
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    for i, query_id in enumerate(query_ids):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        retrieved = dict(row[2:] for row in actual[i * k : (i + 1) * k])
        assert list(retrieved.items()) == [
            (vec_id, scores[vec_id]) for vec_id in ranked_ids if vec_id in retrieved
        ]
        n_hits += len(retrieved.keys() & set(ranked_ids[:k]))
    assert n_hits >= 0.9 * len(actual)


def test_hadamard_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.array_equal(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    hashing = CrossPolytopeHash(dimensions=3, max_norm=1.0, n_tables=2, n_polytopes=2)
    vectors = np.random.default_rng(0).normal(size=(20, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    probes = hashing.probes(vectors, hashing.n_buckets)
    assert np.array_equal(probes[:, :, 0], hashing.buckets(vectors))
    assert np.array_equal(probes[:, :, :5], hashing.probes(vectors, 5))
    assert all(
        sorted(query_probes.ravel()) == list(range(2 * hashing.n_buckets))
        for query_probes in probes
    )


def test_clustered_vectors_with_varying_norms_need_few_probes(embeddings, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_BUCKET_ROWS", 0.25)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 24))[
        rng.integers(30, size=1500)
    ] + 0.25 * rng.normal(size=(1500, 24))
    vectors *= rng.uniform(2, 3, (1500, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors = vectors.astype(np.float32)
    df = embeddings(list(enumerate(vectors.tolist())))
    index = NeighbourIndex.build(df, k=5)
    queries = df.filter("vec_id % 10 = 0")
    assert index.hashing.n_polytopes == 2
    assert index.calibrate(queries, 0.96, 50).n_probes < index.hashing.n_buckets / 100
    assert_high_recall(
        to_sorted_tuples(index.search(queries, n_sampled=50)),
        vectors,
        range(0, 1500, 10),
        k=5,
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_search_handles_duplicate_vectors_and_skewed_buckets(embeddings, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 25)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 7)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 1e-3 * rng.normal(size=(100, 7))
    df = embeddings(list(enumerate(vectors.tolist())))
    actual = to_sorted_tuples(
        NeighbourIndex.build(df, k=4).search(df.filter("vec_id % 2 = 0"))
    )
    assert_high_recall(actual, vectors, range(0, 300, 2), k=4)


def test_results_are_independent_of_pass_count_with_tied_scores(embeddings):
    vectors = np.random.default_rng(3).choice([-1.0, 1.0], (400, 12))
    df = embeddings(list(enumerate(vectors.tolist())))
    index = NeighbourIndex.build(df, k=5)
    queries = df.filter("vec_id % 4 = 0")
    single_pass, multi_pass = (
        to_sorted_tuples(index.search(queries, tables_per_pass=n_tables))
        for n_tables in (8, 3)
    )
    assert multi_pass == single_pass
    assert_high_recall(multi_pass, vectors, range(0, 400, 4), k=5)
    with pytest.raises(ValueError, match="at least one table"):
        index.search(queries, tables_per_pass=0)


@pytest.mark.parametrize("limits", [None, "nothing_is_small"])
def test_index_prunes_only_duplicates_that_cannot_reach_top_k(
    embeddings, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    duplicates = [
        (vec_id, [1.0, -0.0 if vec_id % 2 else 0.0]) for vec_id in range(9, 0, -1)
    ]
    other_records = [
        (1, [0.5, 0.5]),
        (2, [1.0, 0.0]),
        (20, [2.0, 1.0]),
        (21, [2.0, 1.0]),
    ]
    index = NeighbourIndex.build(embeddings(duplicates + other_records), k=2)
    assert sorted(values(index.vectors.rows, "vec_id")) == [1, 2, 3, 4, 20, 21]


def test_search_handles_edge_cases_and_fewer_than_k_candidates(embeddings):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-3.0]),
        (2, [9.0, 9.0]),
        (3, [2.0, 5.0]),
        (4, [2.0, -1.0]),
    ]
    index = NeighbourIndex.build(
        embeddings([*valid, (None, [1.0, 1.0]), *enumerate(invalid, start=10)]), k=20
    )
    queries = embeddings([(1, [1.0, 0.0]), (7, [0.0, 1.0, 8.0]), (8, None)])
    expected = [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -3.0)]
    expected += [(7, 1, 3, 5.0), (7, 2, 1, 0.0), (7, 3, 2, 0.0), (7, 4, 4, -1.0)]
    assert (
        to_sorted_tuples(index.search(queries))
        == to_sorted_tuples(index.search_exactly(queries))
        == expected
    )


def test_empty_index_or_queries_return_no_neighbours(embeddings):
    single_row_df = embeddings([(1, [1.0])])
    empty_df = embeddings([])
    assert NeighbourIndex.build(empty_df, k=3).search(single_row_df).isEmpty()
    assert NeighbourIndex.build(single_row_df, k=3).search(empty_df).isEmpty()


def test_job_meets_recall_target(spark, sample_dir):
    vectors = [
        vector
        for (vector,) in fetch_sql_rows(
            "SELECT embedding FROM embeddings ORDER BY vec_id", sample_dir
        )
    ]
    assert_high_recall(
        to_sorted_tuples(find_neighbours(spark, sample_dir)),
        vectors,
        range(0, len(vectors), 20),
        k=20,
    )
