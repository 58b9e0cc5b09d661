"""Tests that Python task memory stays bounded regardless of Spark's input batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from runlore.functions.vectors import to_vectors
from runlore.operators.clustering import sample_initial_centres, fit_centres
from runlore.operators.embedding import Embedder
from runlore.sources import documents
from tests.support import collect_sorted_tuples

MB = 1 << 20


@pytest.fixture
def tasks(spark, monkeypatch):
    """Capture the functions passed to ``mapInArrow``, in call order."""
    dataframe_cls = type(spark.range(0))
    captured_tasks = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, task, schema):
        captured_tasks.append(task)
        return original_map_in_arrow(df, task, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return captured_tasks


@pytest.fixture
def vectors():
    matrix = np.random.default_rng(1).normal(size=(10_000, 256))
    return pa.record_batch({"id": np.arange(10_000), "embedding": to_vectors(matrix)})


def _measure_peak_bytes(task, batch):
    tracemalloc.start()
    try:
        assert sum(map(len, task(iter([batch]))))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_embedder_bounds_batch_size_without_truncation(spark):
    def encode_lengths(texts):
        lengths = [len(text) for text in texts.to_pylist()]
        return np.column_stack([lengths, [sum(lengths)] * len(lengths)])

    sizes_df = spark.range(6_000, numPartitions=1).selectExpr(
        "if(id = 77, 2000000, id % 1500) AS n"
    )
    texts_df = sizes_df.selectExpr("n", "repeat('a', int(n)) AS text")
    rows = collect_sorted_tuples(
        texts_df.select(
            "n", Embedder("sizes", 2, lambda: encode_lengths)("text").alias("seen")
        )
    )
    assert len(rows) == 6_000
    assert all(
        length == n and batch_bytes <= max(n, MB) for n, (length, batch_bytes) in rows
    )


def test_write_documents_uses_bounded_memory(spark, tasks, tmp_path):
    names = [f"{i}.md" for i in range(200)]
    batch = pa.record_batch({"file_name": names, "content": ["a" * 100_000] * 200})
    documents.write_documents(spark.createDataFrame(pa.table(batch[:1])), str(tmp_path))
    assert _measure_peak_bytes(tasks[0], batch) < 4 * MB
    assert [(tmp_path / name).stat().st_size for name in names] == [100_000] * 200


def test_read_files_bounds_batch_size_without_truncation(tmp_path):
    content_by_name = {f"{i}.md": "a" * 100_000 for i in range(100)} | {
        "long.md": "b" * 2 * MB
    }
    for name, text in content_by_name.items():
        (tmp_path / name).write_text(text)
    batches = list(
        documents._read_files(fs.LocalFileSystem(), str(tmp_path), [*content_by_name])
    )
    assert pa.Table.from_batches(batches)["content"].to_pylist() == [
        *content_by_name.values()
    ]
    assert max(batch.nbytes for batch in batches) < 4 * MB


def test_clustering_uses_bounded_memory(spark, tasks, vectors):
    sample_df = spark.createDataFrame(pa.table(vectors[:1_000]))
    initial_centres = sample_initial_centres(sample_df, 1_000, 256, 4)
    assert _measure_peak_bytes(tasks[0], vectors) < 12 * MB
    tasks.clear()
    fit_centres(sample_df, initial_centres, passes=1)
    assert _measure_peak_bytes(tasks[0], vectors) < 12 * MB
