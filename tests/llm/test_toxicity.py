from itertools import product
from random import Random

import numpy as np
import pytest

from runlore.frames import create_local_dataframe
from runlore.llm import queries
from runlore.llm.chain import Chain, forward_backward
from runlore.llm.toxicity import ToxicityTagger, annotate
from tests.llm.corpora import (
    TOXIC_WORDS,
    LONG_TEXT,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import data_dir, records, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(5)
    toxic_word_counts = [rng.randint(1, 3) * (n % 5 == 0) for n in range(400)]
    texts = [
        replace_random_words(rng, generate_text(rng, 60), count, TOXIC_WORDS)
        for count in toxic_word_counts
    ]
    labels = [(n, int(count > 0)) for n, count in enumerate(toxic_word_counts)] + [
        (1, None),
        (None, 1),
    ]
    docs = documents(spark, [*enumerate(texts), (400, None)])
    return ToxicityTagger.fit(
        annotate(docs, create_local_dataframe(spark, [*labels, (400, 1)], LABEL_SCHEMA))
    )


@pytest.mark.parametrize("bounds", [[0, 1], [0, 7], [0, 0, 3, 4, 4, 10, 10]])
def test_marginals_match_brute_force_enumeration(bounds):
    scores = np.random.default_rng(0).normal(0, 3, bounds[-1])
    coupling = 1.7
    tag_sequences = np.array(list(product((0, 1), repeat=len(scores))))
    pairs = (
        tag_sequences
        * np.roll(tag_sequences, 1, axis=1)
        * ~np.isin(range(len(scores)), bounds)
    )
    weights = np.exp(tag_sequences @ scores + coupling * pairs.sum(axis=1))
    posterior = forward_backward(scores, coupling, np.array(bounds))
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))
    assert posterior.marked == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.paired == pytest.approx(weights @ pairs / weights.sum())


def test_crf_tags_ambiguous_word_only_next_to_toxic_word():
    neutral, toxic, ambiguous = range(3)
    features = np.array([[neutral, toxic, ambiguous, neutral, ambiguous, neutral] * 50])
    labels = np.array([0, 1, 1, 0, 0, 0] * 50, bool)
    bounds = np.arange(0, 301, 6)
    crf = Chain.fit(features, 3, labels, bounds, penalty=0.05)
    marginals = forward_backward(crf.scores(features), crf.coupling, bounds).marked
    assert np.array_equal(marginals > 0.5, labels)


def test_span_offsets_match_toxic_words(spark, tagger):
    texts = [
        "thé 😀 «Grobnar», zwerk! inger anst,grobnix",
        "thhe inger anst",
        f"{LONG_TEXT} zwerk",
    ]
    tagged_rows = records(
        tagger.tag(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    span_texts = [
        [t[s["start"] : s["end"]] for s in row["spans"]]
        for t, row in zip(texts, tagged_rows)
    ]
    assert span_texts == [["«Grobnar», zwerk", "grobnix"], [], ["zwerk"]]
    assert [row["score"] >= 0.5 for row in tagged_rows] == [True, False, True]


def test_held_out_precision_and_recall(spark):
    data_path = data_dir("sf0.1")
    labels = queries.read_corpus(spark, data_path, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_path)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    totals_df = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = totals_df.first()
    assert (
        true_positives / predicted_positives >= 0.9
        and true_positives / actual_positives >= 0.85
    )


def test_handles_edge_case_rows(spark, tagger):
    docs = make_edge_case_documents(spark)
    tagged_rows = records(tagger.tag(docs))
    assert len(tagged_rows) == 8 and all(
        0 <= row["score"] < 0.5 and not row["spans"] for row in tagged_rows
    )
    toxic_docs = documents(spark, [(9, "he grobnul")])
    filtered_docs = tagger.drop_toxic(
        docs.unionByName(toxic_docs, allowMissingColumns=True)
    )
    assert collect_sorted_tuples(filtered_docs) == collect_sorted_tuples(docs)


def test_handles_empty_training_set(spark):
    untrained_tagger = ToxicityTagger.fit(
        annotate(documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA))
    )
    assert untrained_tagger.tag(documents(spark, [])).isEmpty()
    assert collect_sorted_tuples(
        untrained_tagger.tag(documents(spark, [(1, "zwerk")]))
    ) == [(1, 0.0, [])]
