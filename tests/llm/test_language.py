from random import Random

import numpy as np
import pyarrow as pa
import pytest

from runlore.llm import queries
from runlore.llm.language import LanguageIdentifier, compute_ngram_profiles
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import data_dir, records, collect_sorted_tuples


def sample(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), [9, 1, 1, 1, 1, 1], k=count)
    return [
        (n, generate_text(rng, rng.randint(8, 60), lang), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid = [
        (-1, "unlabelled", None),
        (-2, None, "en"),
        (-3, "123", "xx"),
        (None, "no id", "yy"),
    ]
    return LanguageIdentifier.fit(
        documents(spark, sample(0, 900) + invalid), max_examples=360
    )


def test_distinguishes_languages_within_a_family(spark, identifier):
    assert list(identifier.of_families.classes) == ["germanic", "romance", "slavic"]
    assert [len(classifier.weights) for classifier in identifier.within.values()] == [
        3,
        1,
        0,
    ]
    holdout = sample(1, 400)
    predicted = collect_sorted_tuples(
        identifier.identify(documents(spark, holdout)), "doc_id", "lang_pred"
    )
    assert np.mean([lang == holdout[n][2] for n, lang in predicted]) >= 0.99


def test_prediction_uses_full_text(spark, identifier):
    rng = Random(2)
    text = f"{generate_text(rng, 3000, 'de')} {generate_text(rng, 30_000, 'fr')}"
    assert (
        identifier.identify(documents(spark, [(1, text, "de")])).first().lang_pred
        == "fr"
    )


def test_ngram_profiles_are_independent_of_batching():
    texts = ["Él dijo: ¡hola!", "", "a", "Schön, 12 Äpfel"]
    unbatched = np.vstack([compute_ngram_profiles(pa.array([text])) for text in texts])
    assert np.array_equal(compute_ngram_profiles(pa.array(texts)), unbatched)


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    labelled_docs = queries.read_corpus(spark, folder)
    predicted = queries.document_languages(spark, folder).join(labelled_docs, "doc_id")
    assert (
        predicted.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        >= 0.98
    )


def test_handles_edge_case_rows(spark, identifier):
    predicted = records(identifier.identify(make_edge_case_documents(spark)))
    assert len(predicted) == 8 and all(0 <= row["score"] <= 1 for row in predicted)
    assert {row["doc_id"] for row in predicted if row["lang_pred"] == "und"} == {
        1,
        2,
        3,
    }


def test_handles_empty_training_set(spark):
    untrained = LanguageIdentifier.fit(documents(spark, []))
    assert untrained.identify(documents(spark, [])).isEmpty()
    assert collect_sorted_tuples(
        untrained.identify(documents(spark, [(1, "words")]))
    ) == [(1, "und", "und", 0.0)]
