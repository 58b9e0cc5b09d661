from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import pytest

from runlore.llm.mixing import Level, Mixture
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import get_physical_plan, records, collect_sorted_tuples

MIXTURE_LEVELS = (
    Level("left(source, 1)"),
    Level("lang", {"en": 3, "b/en": 1, "fr": 0}),
    Level("source"),
)


def make_corpus(spark, words_per_leaf: dict[tuple[str, str], int]):
    """Build ten-word documents with the given total word count per (language, source) leaf."""
    rng = Random(3)
    doc_leaves = [
        leaf
        for leaf, word_count in words_per_leaf.items()
        for _ in range(word_count // 10)
    ]
    return documents(
        spark, [(n, generate_text(rng, 10), *leaf) for n, leaf in enumerate(doc_leaves)]
    )


def quotas(mixture, docs) -> dict[str, int]:
    return {
        "/".join(path): quota
        for path, quota in collect_sorted_tuples(mixture.quotas(docs), "path", "quota")
    }


def test_quota_shortfall_is_redistributed_to_siblings_first(spark):
    words_per_leaf = {
        ("en", "a1"): 50,
        ("en", "a2"): 1000,
        ("de", "a1"): 950,
        ("fr", "a1"): 500,
    }
    docs = make_corpus(spark, words_per_leaf | {("en", "b1"): 100, ("de", "b1"): 1400})
    assert quotas(Mixture(MIXTURE_LEVELS, share=0.2), docs) == {
        "a/en/a1": 50,
        "a/en/a2": 250,
        "a/de/a1": 100,
        "a/fr/a1": 0,
        "b/en/b1": 100,
        "b/de/b1": 300,
    }
    high_share_quotas = quotas(Mixture(MIXTURE_LEVELS, share=0.8), docs)
    assert (
        high_share_quotas["b/de/b1"] == 1400
        and high_share_quotas["a/de/a1"] == 3200 - 1500 - 1050
    )
    assert (
        sum(quotas(Mixture(MIXTURE_LEVELS, share=9, max_epochs=2), docs).values())
        == 2 * 3500
    )


def test_each_leaf_quota_is_filled_in_seeded_epoch_order(spark):
    rng = Random(4)
    leaves = [("en", "a1"), ("en", "a2"), ("de", "a1"), ("es", "b1")]
    doc_leaves = rng.choices(leaves, [9, 1, 2, 2], k=600)
    docs = documents(
        spark,
        [
            (n, generate_text(rng, 1 + n % 40), *doc_leaf)
            for n, doc_leaf in enumerate(doc_leaves)
        ],
    )
    mixture = Mixture(MIXTURE_LEVELS, share=0.91, max_epochs=3, seed=7)
    all_samples = records(replace(mixture, share=3).select(docs))
    remaining_quotas = quotas(mixture, docs)
    expected = []
    assert sum(remaining_quotas.values()) == round(
        0.91 * sum(1 + n % 40 for n in range(600))
    )
    doc_ids_by_epoch = defaultdict(list)
    for sample in sorted(
        all_samples, key=lambda sample: (sample["epoch"], sample["position"])
    ):
        doc_ids_by_epoch[sample["epoch"]].append(sample["document"]["doc_id"])
        if used_tokens := min(
            remaining_quotas[leaf := "/".join(sample["path"])], sample["n_tokens"]
        ):
            expected.append(
                (sample["document"]["doc_id"], sample["epoch"], used_tokens)
            )
            remaining_quotas[leaf] -= used_tokens

    selected_df = mixture.select(docs.repartition(5))
    assert collect_sorted_tuples(
        selected_df, "document.doc_id", "epoch", "used_tokens"
    ) == sorted(expected)
    assert (
        doc_ids_by_epoch[0] != doc_ids_by_epoch[1]
        and max(Counter(n for n, _, _ in expected).values()) == 3
    )
    assert not any(
        keyword in get_physical_plan(selected_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    selected_df = Mixture(MIXTURE_LEVELS).select(docs).select("document.*")
    assert selected_df.columns == docs.columns
    assert collect_sorted_tuples(selected_df, "doc_id", "path") == [
        (n, "mine") for n in (None, 4, 4, 5, 6)
    ]


def test_tied_rows_split_remaining_quota(spark):
    docs = documents(spark, [(1, "one two three four")] * 3)
    assert (
        collect_sorted_tuples(
            Mixture([Level("lang")], share=0.5).select(docs), "used_tokens"
        )
        == [(2,)] * 3
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert Mixture(MIXTURE_LEVELS).select(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        Level("lang", {"en": -1})
    with pytest.raises(ValueError):
        Mixture(MIXTURE_LEVELS, max_epochs=0)
