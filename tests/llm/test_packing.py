import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runlore.llm import queries
from runlore.llm.differencing import karmarkar_karp_partition, pack_windows
from runlore.llm.packing import pack_sequences
from runlore.llm.tokens import Encoder
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import data_dir, records, read_stored_rows


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_token_ids(tokenizer: Tokenizer, text: str | None, *suffix_ids: int) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


def get_sequence_lengths(segments: list[dict]) -> Counter:
    """Return each sequence's length, asserting that its segments are contiguous and non-empty."""
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert (
            segment["offset"] == sequence_lengths[segment["sequence_id"]]
            and segment["length"] > 0
        )
        sequence_lengths[segment["sequence_id"]] += segment["length"]
    return sequence_lengths


@pytest.mark.parametrize("windows", [1, 2, 3, 7, 60])
def test_karmarkar_karp_matches_reference_implementation(windows):
    lengths = np.random.default_rng(windows).integers(1, 10**9, 40).tolist()
    partitions = [[0] * (windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        *partitions, a, b = sorted(partitions, key=lambda sums: sums[-1] - sums[0])
        partitions.append(sorted(x + y for x, y in zip(a, reversed(b))))
    assert (
        sorted(
            np.bincount(karmarkar_karp_partition(lengths, windows), lengths, windows)
        )
        == partitions[0]
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=40), st.integers(1, 40))
def test_segments_cover_each_item_once_within_capacity(lengths, capacity):
    item, start, length, window = pack_windows(np.array(lengths), capacity)
    covered = sorted(
        (i, s + n) for i, s, size in zip(item, start, length) for n in range(size)
    )
    assert covered == [(i, n) for i, size in enumerate(lengths) for n in range(size)]
    assert length.min() > 0 and np.bincount(window, length).max() <= capacity


@pytest.mark.parametrize("length", [700, 1025, 1400, 2047])
def test_equal_length_items_pack_with_low_padding(length):
    *_, window = pack_windows(np.full(500, length), 2048)
    assert 500 * length / (2048 * (window.max() + 1)) > 0.95


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [*" \n\t\v\x1c\x85\u00a0\u0301Σİ'", "'s", "<|endoftext|>", "ab", "12"]
    )

    @settings(deadline=None)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        assert encoder.encode(pa.array(texts)) == [
            encode_token_ids(tokenizer, text) for text in texts
        ]

    assert_token_ids_match()


def test_query_packs_every_token_once_with_low_padding(spark):
    data_path = data_dir("sf0.001")
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoded_docs = {
        row["doc_id"]: encode_token_ids(tokenizer, row["text"], 1)
        for row in read_stored_rows(data_path, "documents")
    }
    segments = records(queries.packed_sequences(spark, data_path))
    packed_counts = Counter()
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        token_bytes, start = (
            encoded_docs[segment["doc_id"]],
            packed_counts[segment["doc_id"]],
        )
        assert (segment["start"], segment["doc_tokens"]) == (
            start,
            len(token_bytes) // 4,
        )
        assert segment["ids_crc32"] == zlib.crc32(
            token_bytes[4 * start : 4 * (start + segment["length"])]
        )
        packed_counts[segment["doc_id"]] += segment["length"]
    assert packed_counts == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in encoded_docs.items()
    }
    sequence_lengths = get_sequence_lengths(segments)
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


def test_handles_edge_case_rows_and_empty_input(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    segments = records(
        pack_sequences(
            make_edge_case_documents(spark),
            get_tokenizer_path(),
            1,
            capacity=512,
            pool_tokens=30,
        )
    )
    assert max(get_sequence_lengths(segments).values()) <= 512
    reconstructed = defaultdict(bytes)
    expected = defaultdict(bytes)
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        reconstructed[segment["doc_id"]] += segment["ids"]
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected[doc_id] += encode_token_ids(tokenizer, text, 1)
    assert reconstructed == expected
    assert pack_sequences(documents(spark, []), get_tokenizer_path(), 1).isEmpty()
