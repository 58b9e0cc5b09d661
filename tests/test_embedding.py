"""Tests for hashed, learned and user-supplied embeddings."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from runlore.errors import MissingInputError
from runlore.frames import create_local_dataframe
from runlore.operators.embedding import (
    WORD_COUNTS,
    make_custom_embedder,
    with_deduplicated_embedding,
    with_embedding,
)
from runlore.operators.latent_space import LatentSpace
from runlore.operators.onnx_model import load_onnx_embedder
from runlore.queries import indexing
from tests.support import (
    data_dir,
    mean_word_piece_vector,
    read_stored_rows,
    collect_sorted_tuples,
    word_counts,
    write_tables,
)


def _make_text_df(spark, texts):
    return create_local_dataframe(spark, list(enumerate(texts)), "id int, text string")


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text() | st.text("aΣİ_9² \n-倉")))
def test_word_counts_match_reference_implementation(texts):
    counts = WORD_COUNTS.load()(pa.array(["skipped", *texts], pa.string())[1:])
    assert counts.tolist() == [word_counts(text) for text in texts]


@pytest.mark.parametrize(("boilerplate_share", "least_gap"), [(0, 0.6), (1 / 3, 0.25)])
def test_learned_embeddings_are_more_similar_within_a_page(
    spark, tmp_path, boilerplate_share, least_gap
):
    next_random = random.Random(2).random
    input_chunks = [
        (
            chunk | {"content": "This page has moved."}
            if next_random() < boilerplate_share
            else chunk
        )
        for chunk in read_stored_rows(data_dir("sf0.1"), "kb_chunks")
    ]
    data_path = write_tables(tmp_path, kb_chunks=input_chunks)
    vectors_by_id = dict(
        collect_sorted_tuples(indexing.learn_chunk_embedding(spark, data_path))
    )
    chunks = [chunk for chunk in input_chunks if any(word_counts(chunk["content"]))]
    assert sorted(vectors_by_id) == sorted(chunk["chunk_id"] for chunk in chunks)
    vectors = np.array([vectors_by_id[chunk["chunk_id"]] for chunk in chunks])
    assert vectors.shape[1] == 64
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-4)
    content_vector_pairs = {
        (chunk["content"], *vector) for chunk, vector in zip(chunks, vectors)
    }
    assert len(content_vector_pairs) == len({chunk["content"] for chunk in chunks})

    by_position = {
        (c["source_file"], c["chunk_index"]): v for c, v in zip(chunks, vectors)
    }
    same_page_similarities = [
        v @ by_position[f, n + 2]
        for (f, n), v in by_position.items()
        if (f, n + 2) in by_position
    ]
    assert (
        np.mean(same_page_similarities) - np.sum(vectors.mean(axis=0) ** 2) >= least_gap
    )


def test_latent_space_save_and_load_preserves_embeddings(spark, tmp_path):
    texts = [
        "disk is full",
        "full disk again",
        "login failed",
        "failed login twice",
        None,
        "?",
    ]
    model = LatentSpace.learn(_make_text_df(spark, texts).select("text"), dimensions=2)
    model.save(spark, f"{tmp_path}/model")
    query_texts = pa.array(["DISK", "full", "login", None, "?"])
    vectors = LatentSpace.load(spark, f"{tmp_path}/model").embed(query_texts)
    disk, full, login, *no_token_vectors = vectors
    np.testing.assert_array_equal(vectors, model.embed(query_texts))
    assert disk @ full > 0.9 > 0 > disk @ login and not np.any(no_token_vectors)


def test_deduplicated_embedding_embeds_each_text_once_and_respects_batch_size(spark):
    embedded_count = spark.sparkContext.accumulator(0)

    def embed_batch(texts):
        embedded_count.add(len(texts))
        return [[len(text), len(texts) <= 2] for text in texts]

    texts = ["a", "bb", None, "", *["ccc"] * 50, *("x" * n for n in range(4, 40))]
    embedder = make_custom_embedder("lengths", 2, lambda: embed_batch, batch_size=2)
    rows = collect_sorted_tuples(
        with_deduplicated_embedding(_make_text_df(spark, texts), "id", "text", embedder)
    )
    assert rows == [(n, t, [len(t), 1] if t else [0, 0]) for n, t in enumerate(texts)]
    assert embedded_count.value == 39


@pytest.mark.parametrize("vector", [[1.0], [1.0, float("nan")]])
def test_invalid_model_output_fails_the_job(spark, vector):
    embedder = make_custom_embedder(
        "faulty", 2, lambda: lambda texts: [vector] * len(texts)
    )
    with pytest.raises(PythonException, match="faulty must give 2 finite numbers"):
        with_embedding(_make_text_df(spark, ["a"]), "text", embedder).collect()


def test_chunks_and_queries_share_embedding_space(spark, awkward_dir):
    texts = {
        ("chunk", c["chunk_id"]): c["content"]
        for c in read_stored_rows(awkward_dir, "kb_chunks")
    }
    for request in read_stored_rows(awkward_dir, "search_requests"):
        texts["query", str(request["search_id"])] = request["query_text"]
    token_vectors = {
        row["piece"]: row["vector"]
        for row in read_stored_rows(awkward_dir, "text_model")
    }
    rows = collect_sorted_tuples(indexing.embed_with_supplied_model(spark, awkward_dir))
    assert [row[:2] for row in rows] == sorted(texts)
    for *key, vector in rows:
        assert vector == pytest.approx(
            mean_word_piece_vector(texts[*key], token_vectors), abs=1e-6
        )

    length_embedder = make_custom_embedder(
        "lengths", 1, lambda: lambda batch: [[len(t)] for t in batch]
    )
    rows = collect_sorted_tuples(
        indexing.embed_with_supplied_model(spark, awkward_dir, length_embedder)
    )
    assert rows == [
        (*key, [len(text)] if text else None) for key, text in sorted(texts.items())
    ]


def test_missing_model_raises_error(spark, tmp_path):
    data_path = write_tables(tmp_path, kb_chunks=[], search_requests=[])
    with pytest.raises(MissingInputError, match="text_model"):
        indexing.embed_with_supplied_model(spark, data_path)


def _encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _build_lookup_model(embedding_table: np.ndarray) -> bytes:
    """Build an ONNX model that maps each token ID to its row in ``embedding_table``."""

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return _encode_protobuf(
            (1, name), (2, _encode_protobuf((1, _encode_protobuf((1, element_type)))))
        )

    shape = [(1, size) for size in embedding_table.shape]
    weights = _encode_protobuf(
        *shape, (2, 1), (8, b"table"), (9, embedding_table.astype("<f4").tobytes())
    )
    gather_node = _encode_protobuf(
        (1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
    )
    io_fields = [
        (11, encode_value_info(b"input_ids", 7)),
        (12, encode_value_info(b"tokens", 1)),
    ]
    graph = _encode_protobuf((1, gather_node), (2, b"lookup"), (5, weights), *io_fields)
    return _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 13))))


def test_onnx_embedder_handles_texts_longer_than_context_window(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    with pytest.raises(MissingInputError):
        load_onnx_embedder(spark, str(tmp_path))
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "up": 1, "on": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        _build_lookup_model(np.array([[9, 9], [0, 1], [1, 0]]))
    )

    texts_df = _make_text_df(spark, ["up", "up " * 12 + "on " * 4, " ", None])
    embedded_df = with_embedding(
        texts_df, "text", load_onnx_embedder(spark, str(tmp_path), window=5)
    )
    assert [row[2] for row in collect_sorted_tuples(embedded_df)] == [
        [0, 1],
        [0.25, 0.75],
        [0, 0],
        [0, 0],
    ]
