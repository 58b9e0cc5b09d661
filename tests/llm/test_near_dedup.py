from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from runlore.frames import create_local_dataframe
from runlore.llm import queries, queries_sql, reach
from runlore.llm.near_dedup import BAND_WIDTH, NearDuplicateDetector
from runlore.llm.shingles import (
    compute_band_keys,
    hash_shingles,
    count_shared_shingles,
    compute_similarity_sketches,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_matches_sql, data_dir, collect_sorted_tuples


def get_shingles(text: str, width: int) -> set:
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


@given(st.lists(st.text("aAbÄä \n\u00a0", max_size=30), min_size=1, max_size=6))
def test_shingle_counts_and_overlaps_match_brute_force(texts):
    shingle_sets = [get_shingles(text, 3) for text in texts]
    assert [*map(len, hash_shingles(pa.array(texts), 3))] == [*map(len, shingle_sets)]
    assert count_shared_shingles(pa.array(texts), 3).tolist() == [
        [len(a & b) for a in shingle_sets] for b in shingle_sets
    ]


@pytest.mark.parametrize("union", [4, 40, 1000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(union):
    num_bins = NearDuplicateDetector().bands * BAND_WIDTH
    hash_sets = np.random.default_rng(0).integers(0, 2**64, (500, union), np.uint64)
    full_sketches, subset_sketches = (
        compute_similarity_sketches(list(hashes), num_bins)
        for hashes in (hash_sets, hash_sets[:, union // 4 :])
    )
    assert (full_sketches < np.iinfo(np.uint64).max).all()
    similarities = (full_sketches == subset_sketches).mean(axis=1)
    assert similarities.mean() == pytest.approx(0.75, abs=0.01)
    assert similarities.std() < 1.1 * np.sqrt(0.75 * 0.25 / num_bins)
    assert (
        (
            compute_band_keys(full_sketches, BAND_WIDTH)
            == compute_band_keys(subset_sketches, BAND_WIDTH)
        )
        .any(axis=1)
        .all()
    )
    assert (
        compute_similarity_sketches([hash_sets[0]], num_bins) == full_sketches[0]
    ).all()


def test_query_matches_reference_sql(spark):
    data_path = data_dir("sf0.01")
    assert_matches_sql(
        queries.near_copies(spark, data_path), data_path, queries_sql.NEAR_COPIES
    )


def test_reach_counts_shingles_shared_with_other_components(spark, monkeypatch):
    monkeypatch.setattr(reach, "SHINGLES_PER_SHARD", 300)
    rng = Random(3)
    rows = [(n, " ".join(rng.choices("abcdefghijk", k=20)), n % 7) for n in range(60)]
    texts_df = create_local_dataframe(
        spark, rows, "node bigint, text string, component bigint"
    )
    expected = []
    for node, text, component in rows:
        other_shingles = (
            get_shingles(other_text, 3)
            for _, other_text, other_component in rows
            if other_component != component
        )
        expected.append(
            (node, len(get_shingles(text, 3) & set().union(*other_shingles)))
        )
    assert collect_sorted_tuples(reach.compute_reach(texts_df, 3)) == expected


def test_finds_all_near_duplicates_in_oversized_buckets(spark, tmp_path):
    rng = Random(2)
    base_text, shared_prefix, mutated_text = (generate_text(rng, 150) for _ in range(3))
    texts = [f"{shared_prefix} {generate_text(rng, 45)}" for _ in range(120)]
    # These match only on the prefix, so they collide only in oversized buckets full of longer texts.
    texts += [f"{shared_prefix} {generate_text(rng, 20)}" for _ in range(8)]
    texts += [
        replace_random_words(rng, base_text, rng.randint(0, 7)) for _ in range(150)
    ]
    texts += [
        mutated_text := replace_random_words(rng, mutated_text, 3) for _ in range(30)
    ]
    docs = documents(spark, enumerate(texts)).coalesce(2)
    nodes_per_call = []
    original_method = NearDuplicateDetector._seat

    class SpyDetector(NearDuplicateDetector):
        def _seat(self, oversized_buckets):
            nodes_per_call.append(
                {node for (node,) in oversized_buckets.select("node").collect()}
            )
            return original_method(self, oversized_buckets)

    components_df = SpyDetector(block_weight=12_000).components(docs)
    assert_matches_sql(
        components_df, write_corpus(tmp_path, documents=docs), queries_sql.NEAR_COPIES
    )
    first_pass, second_pass = nodes_per_call
    assert (
        first_pass >= set(range(120))
        and second_pass.isdisjoint(range(120))
        and second_pass
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    words = [f"w{n}" for n in range(104)]
    boundary_rows = [
        (10, " ".join(words)),
        (11, " ".join(words[:79]).upper()),
        (12, " ".join(words[26:])),
    ]
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, boundary_rows), allowMissingColumns=True
    )
    components_df = NearDuplicateDetector().components(docs)
    assert collect_sorted_tuples(components_df.filter("NOT doc_id <=> 5")) == [
        (None, 2, None, True),
        *((n, 0, n, True) for n in (1, 2, 3)),
        *[(4, 1, 4, True)] * 2,
        (6, 1, 6, True),
        (10, 100, 10, True),
        (11, 75, 10, False),
        (12, 74, 12, True),
    ]
    assert components_df.filter("doc_id = 5").first().n_shingles > 100_000


def test_handles_empty_input(spark):
    assert NearDuplicateDetector().components(documents(spark, [])).isEmpty()
