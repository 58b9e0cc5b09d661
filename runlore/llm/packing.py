"""Pack tokenised documents into training sequences with little padding."""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from runlore.llm.differencing import pack_windows
from runlore.llm.texts import (
    iter_text_blocks,
    select_id_and_text,
    prepare_text_partitions,
)
from runlore.llm.tokens import ID_TYPE, Encoder

# Minimum size counted per document, which bounds the number of documents in a pool.
MIN_DOCUMENT_BYTES = 64

EncodedDocument = tuple[int | None, bytes]
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 2048,
    pool_tokens: int = 2_000_000,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    A document is encoded as its token ids followed by ``eos_token_id``, ``doc_tokens`` in total. A
    piece holds ``length`` token ``ids`` (32-bit little-endian) from index ``start``, placed at
    ``offset`` in ``sequence_id``. Sequences have no gaps; their ids are unique but not consecutive.

    Each task packs its own partition in pools of about ``pool_tokens`` tokens, so there is no
    shuffle or key skew, and a failed task can be retried independently.

    A null or empty text encodes to just ``eos_token_id``. Every row is packed, including duplicates
    and rows with a null id; ties in length are broken by input order. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    sc = documents.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast({"definition": Path(tokenizer_path).read_text("utf-8")})
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        encoder = tokenizer_bc.value["encoder"]
        encoded = (
            (doc_id, token_ids + eos_bytes)
            for block, texts in iter_text_blocks(batches)
            for doc_id, token_ids in zip(
                block["doc_id"].to_pylist(), encoder.encode(texts)
            )
        )
        next_sequence_id = TaskContext.get().partitionId() << 32
        for pool in _iter_pools(encoded, pool_tokens * ID_TYPE.itemsize):
            pieces = _pack_pool(pool, capacity, next_sequence_id)
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    return prepare_text_partitions(select_id_and_text(documents)).mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def _iter_pools(
    documents: Iterable[EncodedDocument], pool_bytes: int
) -> Iterator[list[EncodedDocument]]:
    pool, buffered_bytes = [], 0
    for doc_id, token_ids in documents:
        pool.append((doc_id, token_ids))
        buffered_bytes += max(len(token_ids), MIN_DOCUMENT_BYTES)
        if buffered_bytes >= pool_bytes:
            yield pool
            pool, buffered_bytes = [], 0
    if pool:
        yield pool


def _pack_pool(
    pool: list[EncodedDocument], capacity: int, first_sequence_id: int
) -> pa.RecordBatch:
    """Pack a pool of documents and return the pieces ordered by sequence and offset."""
    doc_ids, token_ids = zip(*pool)
    itemsize = ID_TYPE.itemsize
    doc_tokens = np.array([len(encoded) // itemsize for encoded in token_ids])
    pieces = np.array(pack_windows(doc_tokens, capacity))
    doc_index, start, length, window = pieces[:, np.lexsort(pieces[[1, 0, 3]])]
    pool_offsets = np.cumsum(length) - length
    byte_ranges = zip(
        doc_index.tolist(),
        (start * itemsize).tolist(),
        ((start + length) * itemsize).tolist(),
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_index],
            "sequence_id": first_sequence_id + window,
            "offset": pool_offsets - pool_offsets[np.searchsorted(window, window)],
            "ids": pa.array(
                [token_ids[i][low:high] for i, low, high in byte_ranges], pa.binary()
            ),
        }
    )
