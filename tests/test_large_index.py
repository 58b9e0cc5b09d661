"""Test vector search on an index that is too large to fit in a single task."""

import numpy as np
import pyarrow as pa
import pytest
from runlore.frames import create_local_dataframe
from runlore.operators import cells
from runlore.operators.cells import CellIndex
from runlore.operators.matching import TopKSearch
from runlore.plans.vector_index import VectorIndex
from runlore.sources.keyed_table import KeyedTable
from runlore.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    directions,
    collect_shuffle_stats,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize("one_per_group", [False, True])
def test_search_breaks_ties_and_deduplicates_groups_across_tiles_and_blocks(
    spark, monkeypatch, one_per_group
):
    vectors = np.random.default_rng(5).integers(1, 4, (600, 4)).astype(float).tolist()
    rows = [(n % 13, n, vector) for n, vector in enumerate(vectors)]
    entry_rows = [*rows, (0, -1, None)]
    entries_df = create_local_dataframe(
        spark, entry_rows, "family int, entry int, embedding array<float>"
    )
    query_rows = [row[1:] for row in rows[:50]] + [(-1, None), (-2, [0.0] * 4)]
    queries_df = create_local_dataframe(
        spark, query_rows, "query int, embedding array<float>"
    )

    _, unit_vectors = directions(dict(enumerate(vectors)), 4)
    expected = []
    for query_id in range(50):
        scores = (unit_vectors @ unit_vectors[query_id]).round(6)
        ranked = sorted((-scores[n], family, n) for family, n, _ in rows)
        if one_per_group:
            ranked = sorted({hit[1]: hit for hit in reversed(ranked)}.values())
        expected += [
            (query_id, f, n, -s, rank)
            for rank, (s, f, n) in enumerate(ranked[:5], start=1)
        ]

    monkeypatch.setattr(cells, "TILE_ROWS", 20)
    monkeypatch.setattr(cells, "BLOCK_NUMBERS", 200)
    spec = TopKSearch("query", ("family", "entry"), 4, 5, one_per_group=one_per_group)
    hits_df = CellIndex.build(entries_df, 4, cells=6).search(queries_df, spec, depth=6)
    assert_same_rows(collect_sorted_tuples(hits_df.drop("cell")), expected)


def test_task_emits_at_most_k_hits_per_query():
    queries = pa.table(
        {"query": [1, 2, 3], "k": [1, 3, 9], "embedding": [[1.0, 0.0]] * 3}
    )
    entries = pa.table(
        {"entry": range(20), "embedding": [[1.0, n / 10] for n in range(20)]}
    )
    hits = TopKSearch("query", ("entry",), 2, 8).hits(
        queries, [entries[2:], entries[:2]]
    )
    expected = [
        (query_id, n) for query_id, k in ((1, 1), (2, 3), (3, 8)) for n in range(k)
    ]
    assert [(hit["query"], hit["entry"]) for hit in hits.to_pylist()] == expected


def test_build_avoids_shuffling_embeddings_and_writes_one_file_per_bucket(
    spark, tmp_path, monkeypatch
):
    chunks = [
        {"chunk_id": f"{n:03}", "content": f"page {n} of part {n % 7}"}
        for n in range(300)
    ]
    input_dir = write_tables(tmp_path, kb_chunks=chunks)
    original_write = KeyedTable._write
    shuffled_columns = set()

    def spy_write(table, df, buckets):
        shuffled_columns.update(*(columns for columns, _ in collect_shuffle_stats(df)))
        return original_write(table, df, buckets)

    monkeypatch.setattr(KeyedTable, "_write", spy_write)
    index = VectorIndex(spark, str(tmp_path / "index"))
    index.build(read_table(spark, input_dir, "kb_chunks").repartition(5))
    assert "embedding" not in shuffled_columns
    assert len(index.read().inputFiles()) <= int(index.table.state().buckets)
    assert collect_sorted_tuples(index.read(), "chunk_id", "content") == [
        tuple(c.values()) for c in chunks
    ]
