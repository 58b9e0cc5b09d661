import math

import numpy as np
import pytest

from runlore.frames import create_local_dataframe
from runlore.llm import queries, queries_sql
from runlore.llm.kd_tree import Euclidean, InnerProduct, KDTree
from runlore.llm.top_k import top_k
from tests.llm.corpora import write_corpus
from tests.support import assert_matches_sql, data_dir, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(
    points: np.ndarray, query_ids: range, k: int, metric
) -> list[tuple]:
    scores = metric.scores(points, points)
    return [
        (query, rank, hit, scores[query, hit])
        for query in query_ids
        for rank, hit in enumerate(
            sorted(
                set(range(len(points))) - {query}, key=lambda n: (-scores[query, n], n)
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize("metric", [InnerProduct, Euclidean])
def test_sharded_search_matches_brute_force_with_ties(spark, metric):
    points = np.random.default_rng(0).integers(-3, 4, (900, 4)).astype(float)
    points[::3], points[10] = 3, 0
    vectors = create_local_dataframe(
        spark, list(enumerate(points.tolist())), VECTOR_SCHEMA
    )
    hits = top_k(
        vectors.filter("vec_id % 10 = 0"),
        vectors,
        7,
        metric,
        shard_rows=80,
        block_rows=40,
    )
    assert collect_sorted_tuples(hits) == brute_force_top_k(
        points, range(0, 900, 10), 7, metric
    )


@pytest.mark.parametrize("metric", [InnerProduct, Euclidean])
def test_kd_tree_is_exact_and_prunes_most_points(metric):
    points = np.random.default_rng(1).integers(-50, 50, (2000, 3)).astype(float)
    comparison_counts = []

    class CountingMetric(metric):
        @staticmethod
        def scores(queries, points):
            comparison_counts.append(len(queries) * len(points))
            return metric.scores(queries, points)

    tree = KDTree(np.arange(2000), points, leaf_rows=8)
    query_ids = np.arange(50)
    hits = tree.search(
        query_ids, points[query_ids], np.full(50, -np.inf), 5, CountingMetric
    )
    expected = brute_force_top_k(points, range(50), 5, metric)
    assert set(zip(*hits)) == {(query, hit, score) for query, _, hit, score in expected}
    assert sum(comparison_counts) < 0.05 * 50 * 2000
    comparison_counts.clear()
    assert (
        not len(
            tree.search(
                query_ids, points[query_ids], np.full(50, 1e9), 5, CountingMetric
            )[0]
        )
        and not comparison_counts
    )


def test_query_matches_reference_sql(spark, tmp_path):
    edge_case_rows = [
        (0, [0.3, -0.01]),
        (1, None),
        (2, [math.nan, 1]),
        (3, [None, 1]),
        (4, [-math.inf, 1]),
    ]
    edge_case_rows += [(20, [-1 / 64, 0.5]), (5, [1, 1]), (6, [1, 1]), (40, None)]
    edge_case_path = write_corpus(
        tmp_path,
        embeddings=create_local_dataframe(spark, edge_case_rows, VECTOR_SCHEMA),
    )
    for data_path in (data_dir("sf0.01"), edge_case_path):
        hits = queries.nearest_vectors(spark, data_path)
        assert_matches_sql(hits, data_path, queries_sql.NEAREST_VECTORS)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (1, [3]),
        (2, []),
        (None, [9, 9]),
        (3, [0, 1, 5]),
    ]
    vectors = create_local_dataframe(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "'mine' score", "'mine' shard"
    )
    hits = top_k(vectors.filter("vec_id = 0"), vectors, 20)
    assert collect_sorted_tuples(hits) == [
        (0, 1, 1, 3.0),
        (0, 2, 3, 2.0),
        (0, 3, 2, 0.0),
    ]
    assert top_k(vectors, vectors.limit(0), 20).isEmpty()
    assert top_k(vectors.limit(0), vectors, 20).isEmpty()
