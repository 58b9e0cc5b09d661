"""Test nearest-neighbour search and clustering against brute-force results."""

import logging
import re
from collections import defaultdict

import numpy as np
import pytest

from runlore.errors import IntegrityError
from runlore.frames import create_local_dataframe
from runlore.operators import cells, clustering
from runlore.operators.cells import CellIndex, Cells
from runlore.operators.matching import TopKSearch
from runlore.queries import search
from runlore.queries.indexing_sql import SYNC_VECTOR_INDEX
from runlore.sources.tables import read_table
from tests.support import (
    data_dir,
    directions,
    get_physical_plan,
    records,
    read_stored_rows,
    collect_sorted_tuples,
)


def _column_by_key(rows, key, column):
    return {row[key]: row[column] for row in rows}


def _group_ranked_hits(hits_df, key):
    hits_by_key = defaultdict(list)
    for hit in sorted(records(hits_df), key=lambda hit: hit["rank"]):
        hits_by_key[hit[key]].append(hit)
    for group_hits in hits_by_key.values():
        assert [hit["rank"] for hit in group_hits] == list(
            range(1, len(group_hits) + 1)
        )
        assert group_hits == sorted(group_hits, key=lambda hit: -hit["score"])
    return hits_by_key


def _verify_scores(hit_keys, hit_scores, similarities, position_by_key, k):
    """Assert k distinct, correctly scored hits; return their exact scores and the top-k scores."""
    top_k_scores = np.sort(similarities)[::-1][:k]
    assert len(set(hit_keys)) == len(hit_keys) == len(top_k_scores)
    exact_scores = similarities[[position_by_key[key] for key in hit_keys]]
    np.testing.assert_allclose(hit_scores, exact_scores, atol=1e-6)
    return exact_scores, top_k_scores


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_kmeans_converges_and_search_prunes_cell_partitions(
    spark, awkward_dir, tmp_path, tables
):
    input_dir = awkward_dir if tables == "awkward" else data_dir("sf0.1")
    assigned_df, fitted_centroids = clustering.fit_kmeans(
        read_table(spark, input_dir, "kb_index"), 64, 32
    )
    index = CellIndex(assigned_df, Cells(fitted_centroids)).save(str(tmp_path))
    entries_df = index.entries
    input_rows = read_stored_rows(input_dir, "kb_index")
    chunk_ids, vectors = directions(
        _column_by_key(input_rows, "chunk_id", "embedding"), 64
    )
    rows_by_id = {row["chunk_id"]: row for row in records(entries_df)}
    assert sorted(rows_by_id) == sorted(chunk_ids) and entries_df.count() == len(
        rows_by_id
    )

    cell_ids, labels = np.unique(
        [rows_by_id[key]["cell"] for key in chunk_ids], return_inverse=True
    )
    assert len(cell_ids) >= 24 and 0 <= cell_ids.min() and cell_ids.max() < 32
    centroids = np.array(
        [vectors[labels == n].mean(axis=0) for n in range(len(cell_ids))]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    np.testing.assert_allclose(
        [rows_by_id[key]["distance"] for key in chunk_ids],
        assigned_distances,
        atol=1e-6,
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-6) >= 0.99
    assert len({(*vector, n) for vector, n in zip(vectors, labels)}) == len(
        {*map(tuple, vectors)}
    )

    np.testing.assert_allclose(index.cells.centres[cell_ids], centroids, atol=1e-6)
    query_df = create_local_dataframe(
        spark, [(1, centroids[0].tolist())], "query int, embedding array<double>"
    )
    hits_df = index.search(query_df, TopKSearch("query", ("chunk_id",), 64, 1), depth=1)
    assert collect_sorted_tuples(hits_df, "cell") == [(cell_ids[0],)]
    assert re.search(
        rf"PartitionFilters: \[.*cell#\d+ = {cell_ids[0]}\)", get_physical_plan(hits_df)
    )


def test_kmeans_raises_when_not_converged(spark):
    index_df = read_table(spark, data_dir("sf0.01"), "kb_index")
    with pytest.raises(IntegrityError, match="still moving"):
        clustering.fit_kmeans(index_df, 64, 32, max_passes=1)


def test_clustered_search_prunes_candidates_with_high_recall(spark, caplog):
    caplog.set_level(logging.INFO, "runlore")
    input_dir = data_dir("sf0.1")
    queries = (search.search_clustered_index, search.similarity_search)
    approx, exact = (
        collect_sorted_tuples(query(spark, input_dir), "probe_id", "chunk_id")
        for query in queries
    )
    assert len(approx) == len(exact) and len(set(approx) & set(exact)) >= 0.95 * len(
        exact
    )
    total_pairs = len(dict(exact)) * len(read_stored_rows(input_dir, "kb_index"))
    assert int(re.search(r"compares (\d+) pairs", caplog.text)[1]) < 0.2 * total_pairs


def test_duplicate_vectors_do_not_collapse_clusters(spark):
    vector_expr = "if(id < 64, array(cos(id), sin(id)), array(1, 0))"
    entries_df = spark.range(100_000).selectExpr(
        f"CAST({vector_expr} AS array<float>) AS embedding"
    )
    assigned_df, _ = clustering.fit_kmeans(entries_df, 2, 32)
    assert assigned_df.select("cell").distinct().count() >= 24
