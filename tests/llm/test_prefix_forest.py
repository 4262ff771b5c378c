"""Hash-prefix forest tests against brute-force nearest-neighbour search."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from platterwatch.llm import queries
from platterwatch.llm.prefix_forest import ForestConfig, nearest_neighbours
from platterwatch.scratch import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, sample


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


def recall(neighbours_df, vectors, k):
    """Validate ranks and scores and return recall@k. IDs must be row indices into `vectors`."""
    vectors = vectors.astype(np.float64)
    rows = neighbours_df.orderBy("query_id", "rank").collect()
    hits = 0
    query_ids = range(0, len(vectors), queries.QUERY_ID_STRIDE)
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        _, _, ids, scores = zip(*rows[i * k : (i + 1) * k])
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -np.inf
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    return hits / len(rows)


def test_recall_on_sample_data(spark):
    data_dir = sample("sf0.1")
    embeddings_table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings_table["embedding"].to_pylist())
    assert (
        recall(
            queries.nearest_embeddings(spark, data_dir), vectors, queries.N_NEIGHBOURS
        )
        >= 0.9
    )


def test_recall_across_shards_with_varying_norms_and_skewed_clusters(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 24))[np.maximum(rng.integers(-15, 30, 3000), 0)]
    vectors = (centres + 0.3 * rng.normal(size=centres.shape)) * rng.lognormal(
        0, 0.4, (3000, 1)
    )
    vectors = vectors.astype(np.float32)
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        10,
        ForestConfig(shard_bytes=1 << 20),
    )
    assert recall(neighbours_df, vectors, 10) >= 0.9


def test_returns_k_neighbours_per_query_with_low_recall_target(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 8)).astype(np.float32)
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, ForestConfig(recall=0.01)
    )
    assert recall(neighbours_df, vectors, 10) > 0.01


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *[(0, [1.0, 0.0])] * 2,
        *((vec_id, [2.0, 1.0]) for vec_id in (9, 3, 3, 5)),
        (4, [-1.0, 0.0]),
        (6, [0.0, 3e38]),
        (7, [1.0, 1.0, 1.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 100),
    ]
    vectors_df = make_vectors_df(spark, rows)
    neighbours = [(3, 2.0), (5, 2.0), (9, 2.0), (6, 0.0), (4, -1.0)]
    expected = [(0, rank, *neighbour) for rank, neighbour in enumerate(neighbours, 1)]
    queries_df = vectors_df.filter("vec_id IN (0, 7) OR vec_id >= 100")
    assert_same_rows(nearest_neighbours(vectors_df, queries_df, 20), expected)
    assert_same_rows(
        nearest_neighbours(vectors_df, queries_df, 2, ForestConfig(shard_bytes=4000)),
        expected[:2],
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors_df = make_vectors_df(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(600)])
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 599)"), 3
    )
    expected_ids = {1: (0, 2, 3), 599: (0, 1, 2)}
    assert_same_rows(
        neighbours_df,
        [
            (query_id, *row, 5.0)
            for query_id, ids in expected_ids.items()
            for row in enumerate(ids, 1)
        ],
    )


def test_ranks_scores_in_double_precision(spark):
    rows = [(vec_id, [0.1, 0.7, 0.3 + vec_id * 1e-13]) for vec_id in range(300)]
    vectors_df = create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), 3
    ).orderBy("rank")
    assert [row.vec_id for row in neighbours_df.collect()] == [299, 298, 297]


def test_empty_table(spark):
    assert nearest_neighbours(
        make_vectors_df(spark, []), make_vectors_df(spark, [(1, [1.0])]), 5
    ).isEmpty()
