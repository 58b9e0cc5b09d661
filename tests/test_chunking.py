"""Property-based tests for chunk boundaries on generated text."""

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runlore.frames import create_local_dataframe
from runlore.operators.chunking import (
    Chunking,
    compute_change_feed,
    chunk_fixed,
    chunk_on_newlines,
    page_chunks,
)
from tests.support import (
    at,
    get_physical_plan,
    collect_shuffle_stats,
    table,
    collect_sorted_tuples,
)

fast_hypothesis_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def _make_text_df(spark, texts):
    return create_local_dataframe(spark, list(enumerate(texts)), "doc int, text string")


@fast_hypothesis_settings
@given(
    texts=st.lists(st.text("ab🚫é \n", max_size=80), min_size=20, max_size=40),
    overlap=st.integers(0, 9),
    stride=st.integers(1, 9),
)
def test_fixed_chunks_are_trimmed_slices(spark, texts, overlap, stride):
    slices = [
        (doc_id, chunk_index, text[start : start + stride + overlap].strip(" "))
        for doc_id, text in enumerate(texts)
        for chunk_index, start in enumerate(range(0, len(text), stride))
    ]
    chunks_df = chunk_fixed(
        _make_text_df(spark, texts), "text", Chunking(stride + overlap, overlap)
    )
    assert collect_sorted_tuples(chunks_df) == [row for row in slices if row[2]]


@fast_hypothesis_settings
@given(
    pages=st.lists(
        st.lists(st.text("ab🚫", min_size=1), min_size=1), min_size=20, max_size=40
    ),
    overlap=st.integers(0, 16),
)
def test_line_aware_chunks_cover_text_and_split_on_newlines_near_size_limit(
    spark, pages, overlap
):
    texts = ["\n".join(lines) for lines in pages]
    chunks = collect_sorted_tuples(
        chunk_on_newlines(_make_text_df(spark, texts), "text", Chunking(20, overlap))
    )
    for doc_id, text in enumerate(texts):
        indices, starts, ends, contents = zip(
            *(chunk[1:] for chunk in chunks if chunk[0] == doc_id)
        )
        assert indices == tuple(range(len(indices)))
        assert (starts[0], ends[-1]) == (0, len(text)) and ends[-1] - starts[-1] <= 20
        assert list(contents) == [
            text[start:end].strip() for start, end in zip(starts, ends)
        ]
        for (start, end), (next_start, _) in pairwise(zip(starts, ends)):
            candidate_ends = [
                i + 1 for i in range(start + 16, start + 20) if text[i] == "\n"
            ]
            assert (
                end == max(candidate_ends, default=start + 20) == next_start + overlap
            )
            assert start + 20 < len(text)


def test_long_texts_are_chunked_without_truncation(spark):
    long_text_df = spark.range(1).selectExpr("repeat('é🚫 word\n', 250000) AS text")
    assert chunk_fixed(long_text_df, "text").count() == 2858
    assert (
        chunk_on_newlines(long_text_df, "text").selectExpr("max(span_end)").first()[0]
        == 2_000_000
    )


@pytest.mark.parametrize("overlap", [-1, 800, 801])
def test_rejects_invalid_overlap(overlap):
    with pytest.raises(ValueError, match="overlap"):
        Chunking(800, overlap)


def test_line_aware_chunking_rejects_overlap_that_prevents_progress(spark):
    with pytest.raises(ValueError, match="advance"):
        chunk_on_newlines(_make_text_df(spark, []), "text", Chunking(800, 641))


def test_chunk_ids_are_unique_and_stable_across_edits(spark):
    def make_chunks(letter):
        file_names = ["a1.md", "a.md", "a.txt"]
        files_df = table(
            spark,
            "kb_files",
            [{"file_name": n} for n in file_names],
            content=letter * 8000,
        )
        return page_chunks(files_df, at())

    before, after = (
        collect_sorted_tuples(make_chunks(letter), "chunk_id", "source_file")
        for letter in "xy"
    )
    assert before == after and len({chunk_id for chunk_id, _ in before}) == 24
    assert "Exchange" not in get_physical_plan(make_chunks("x"))


def test_change_feed_does_not_shuffle_text(spark):
    old_df, new_df = (
        create_local_dataframe(spark, rows, "chunk_id string, content string")
        for rows in (
            [("a", "1"), ("b", "2"), ("c", None)],
            [("a", "1"), ("c", "3"), ("d", "4")],
        )
    )
    changes_df = compute_change_feed(old_df, new_df, ["content"])
    expected = [
        ("b", "delete", None),
        ("c", "update_postimage", "3"),
        ("d", "insert", "4"),
    ]
    assert (
        collect_shuffle_stats(changes_df) == []
        and collect_sorted_tuples(changes_df) == expected
    )
