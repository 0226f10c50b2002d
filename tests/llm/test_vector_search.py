import numpy as np
import pytest

from casemill.llm import vector_search
from tests.support import make_df, values

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(rows, queries, k, skip_own_id=True):
    neighbors = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id or not skip_own_id
        ]
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbors)


def top(spark, rows, queries, k, skip_own_id=True, **index_options):
    index = vector_search.build_index(
        make_df(spark, rows, VECTOR_SCHEMA), **index_options
    )
    return values(
        vector_search.search(
            index, make_df(spark, queries, VECTOR_SCHEMA), k, skip_own_id=skip_own_id
        )
    )


def make_clustered_vectors(n_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (centroids[np.arange(n_rows) % 12] + rng.normal(0, 15, (n_rows, 8))).astype(
        int
    )


def test_search_matches_brute_force_with_mixed_norms_ties_and_skew(spark_at_scale):
    rng = np.random.default_rng(2)
    mixed_norm_vectors = rng.integers(-3, 4, (900, 8)) * rng.integers(1, 200, (900, 1))
    vectors = rng.permutation(
        np.vstack(
            [
                mixed_norm_vectors,
                make_clustered_vectors(600),
                np.full((750, 8), 400),
                np.zeros((20, 8), int),
            ]
        )
    )
    rows = list(enumerate(vectors.tolist(), -100))
    queries = [*rows[::23], (9000, [0] * 8), (9001, [-1] * 8)]
    assert top(
        spark_at_scale, rows, queries, 5, shard_values=9 * 150
    ) == brute_force_knn(rows, queries, 5)


def test_score_bounds_prune_most_shards_and_vectors(spark):
    vectors = make_clustered_vectors(6000)
    index = vector_search.build_index(
        make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), shard_values=9 * 200
    )
    queries = vectors[:24]
    fifth_best_scores = np.sort(queries @ vectors.T)[:, -5]
    rows = zip(range(24), queries.tolist(), fifth_best_scores.tolist())
    bounded_queries_df = make_df(spark, rows, "id long, vector array<long>, floor long")
    assert (
        vector_search.route(index, bounded_queries_df, home=False).count() < 24 * 30 / 2
    )

    shard = vector_search.Shard(index.space, np.arange(6000), vectors)
    top_k = shard.top(queries, np.full(24, -(10**9)), 5)
    assert (
        top_k[4::5, 2].tolist() == fifth_best_scores.tolist()
        and shard.n_scored < 24 * 6000 / 3
    )


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [2**30 + 1, 1]),
        (5, [2**30 + 1, 0]),
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (6, None),
        (7, [1, None]),
        (None, [5, 5]),
        (8, [2**31, 0]),
    ]
    assert top(spark, rows, rows, 9) == brute_force_knn(valid_rows, valid_rows, 9)
    assert top(
        spark, valid_rows, [(1, [1, 1, 7])], 2, skip_own_id=False
    ) == brute_force_knn(valid_rows, [(1, [1, 1, 7])], 2, False)


@pytest.mark.parametrize(
    "rows, queries", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_without_queries_or_candidates(spark, rows, queries):
    assert top(spark, rows, queries, 3) == []


def test_ignores_extra_columns(spark):
    df = make_df(
        spark,
        [(1, [1], 0, 0, 0), (2, [2], 0, 0, 0)],
        "n int, v array<int>, id int, vector int, shard int",
    )
    neighbors_df = vector_search.search(
        vector_search.build_index(df, "n", "v"), df, 1, "n", "v"
    )
    assert values(neighbors_df) == [(1, 1, 2, 2), (2, 1, 1, 2)]
