"""Tests for approximate nearest neighbour search: high recall, with exact scoring and ranking of the results."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from paygrain.llm import cross_polytope
from paygrain.llm.neighbours import IndexConfig, fit_index, nearest_neighbours
from tests.llm.corpora import collect_tuples


def make_vector_df(spark, rows):
    ids, vectors = zip(*rows)
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(
        pa.table(
            columns | dict.fromkeys(["rank", "score", "bucket"], columns["vec_id"])
        )
    )


def test_rotation_is_orthogonal():
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (3, 16, 1))
    rotated = cross_polytope.rotate(np.eye(16), signs)
    np.testing.assert_allclose(rotated.T @ rotated, np.eye(16), atol=1e-6)


def test_probes_start_at_hashed_bucket_and_cover_all_buckets():
    hasher = cross_polytope.CrossPolytopeHash(dimensions=3, tables=2, buckets=40)
    vectors = np.random.default_rng(0).normal(size=(50, 3))
    probed_buckets = hasher.nearest(vectors, hasher.buckets)
    assert (probed_buckets[:, :, :1] == hasher.nearest(1000 * vectors, 1)).all()
    assert (
        np.sort(probed_buckets.reshape(50, -1)) == np.arange(2 * hasher.buckets)
    ).all()


def test_fit_index_uses_more_buckets_for_closer_neighbours():
    queries, noise = np.random.default_rng(0).normal(size=(2, 100, 32))
    (fine_hasher, _), (coarse_hasher, probes) = (
        fit_index(
            queries, np.arange(100), queries + distance * noise, 10**9, IndexConfig()
        )
        for distance in (0.2, 2)
    )
    assert (
        fine_hasher.buckets > 10**6 > 10**4 > coarse_hasher.buckets
        and probes <= IndexConfig.max_probes
    )


def test_recall_with_varying_norms_duplicates_and_bucket_skew(spark, as_if_large):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.3, (3000, 1))
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(0, 0.01, vectors[1::9].shape)
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors_df = make_vector_df(spark, enumerate(vectors.tolist()))
    neighbours_by_query = defaultdict(list)
    config = IndexConfig(tables=6, bucket_rows=20, tile_rows=100, sample_queries=80)
    for query_id, *neighbour in sorted(
        collect_tuples(
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, config
            )
        )
    ):
        neighbours_by_query[query_id].append(neighbour)

    true_positives = 0
    for query_id in range(0, 3000, 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        ranks, ids, actual_scores = map(list, zip(*neighbours_by_query[query_id]))
        assert ranks == list(range(1, 11))
        assert ids == [vec_id for vec_id in exact_ranking if vec_id in ids]
        assert actual_scores == pytest.approx(scores[ids], rel=1e-12)
        true_positives += len(set(ids) & set(exact_ranking[:10]))
    assert true_positives >= 0.9 * 10 * 150


def test_results_are_independent_of_table_batch_size(spark):
    vectors_df = make_vector_df(
        spark, enumerate(np.random.default_rng(1).normal(size=(600, 16)).tolist())
    )
    unbatched, batched = (
        sorted(
            collect_tuples(
                nearest_neighbours(
                    vectors_df,
                    vectors_df.filter("vec_id < 40"),
                    5,
                    IndexConfig(tables=5, wave_tables=batch_size),
                )
            )
        )
        for batch_size in (5, 2)
    )
    assert batched == unbatched and len(unbatched) == 40 * 5


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-1.0, -2.0]),
        (3, [2.0, 0.0, 9.0]),
        (2, [2.0]),
        (None, [1.0, 2.0]),
    ]
    rows += enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0]],
        4,
    )
    vectors_df = make_vector_df(spark, rows)
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id > 3")
    assert sorted(collect_tuples(nearest_neighbours(vectors_df, queries_df, 20))) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 1, -5),
    ]
    assert not collect_tuples(nearest_neighbours(queries_df, queries_df, 20))
    assert not collect_tuples(nearest_neighbours(vectors_df.limit(0), queries_df, 20))
