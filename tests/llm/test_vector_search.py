"""Test ball-tree search against brute-force inner product search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymark.llm.ball_tree import NO_ID, NO_SCORE, build_tree, search_tree
from tallymark.llm.vector_search import quantize, top_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import values


def _make_vector_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, vector array<long>")


def _brute_force_search(
    query_ids, vectors: dict[int, list[int]], k: int
) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = {
            n: math.sumprod(vectors[query_id], vectors[n])
            for n in vectors
            if n != query_id
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        hits += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return sorted(hits)


@pytest.mark.parametrize("reach", [2, 10**9])
def test_top_k_is_exact_across_shards_and_blocks(spark, reach):
    points = np.random.default_rng(0).integers(-reach, reach + 1, (900, 4))
    points[::3] = points[0]
    vectors = dict(zip(range(-450, 450), points.tolist()))
    candidates = _make_vector_df(spark, vectors.items())
    queries = candidates.filter("vec_id % 20 = 0")
    size_limits = {"shard_values": 160, "block_values": 64, "leaf_rows": 4}
    hits = top_inner_products(queries, candidates, 7, **size_limits)
    assert sorted(values(hits)) == _brute_force_search(range(-440, 450, 20), vectors, 7)


def test_bounds_and_shared_top_k_threshold_both_prune_search():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (40, 8))
    points = np.repeat(centres, 100, axis=0) + rng.integers(-20, 20, (4000, 8))
    tree = build_tree(np.arange(4000), points, leaf_rows=16)

    def count_inner_products(threshold: int) -> int:
        scores = np.full((1, 5), threshold)
        ids = np.full((1, 5), NO_ID)
        return search_tree(tree, np.array([0]), points[:1], scores, ids)

    assert (
        count_inner_products(10**9)
        == 0
        < count_inner_products(NO_SCORE)
        < len(points) / 4
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (2, []),
        (None, [9.0, 9.0]),
    ]
    rows += [(3, [-1.0, 2.0, 7.0]), *enumerate(invalid_vectors, 10)]
    embeddings = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    vectors = embeddings.withColumn("vector", quantize(F.col("embedding")))
    hits = top_inner_products(vectors.filter("vec_id = 0 OR vec_id >= 10"), vectors)
    assert sorted(values(hits)) == [
        (0, 1, 1, 2**19),
        (0, 2, 2, 0),
        (0, 3, 3, -(2**20) - 2048),
    ]


def test_large_magnitude_vectors_are_scored_without_overflow(spark):
    rows = list(
        enumerate([[1e6, 1e6], [1.0, 0.0], [1e30, 1.0], [-1e9, 0.0], [1e9, -1e9]])
    )
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = embeddings.withColumn("vector", quantize(F.col("embedding")))
    hits = top_inner_products(
        vectors.filter("vec_id = 0"), vectors, leaf_rows=1
    ).orderBy("rank")
    expected = [(2, 2**63 - 1), (1, 2**20 * 10**6), (4, 0), (3, 1 - 2**63)]
    assert values(hits, "vec_id", "score") == expected


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors = _make_vector_df(spark, [(1, [1]), (2, [2])])
    empty_df = _make_vector_df(spark, [])
    assert (
        top_inner_products(vectors, empty_df).isEmpty()
        and top_inner_products(empty_df, vectors).isEmpty()
    )
