from random import Random

import numpy as np

from runlore.frames import create_local_dataframe
from runlore.llm import queries
from runlore.llm.quality import score_quality
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import data_dir, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_held_out_accuracy(spark):
    data_path = data_dir("sf0.1")
    labels = queries.read_corpus(spark, data_path, "labels")
    held_out_df = (
        queries.quality_scores(spark, data_path)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.98


def test_co_training_generalizes_to_unlabelled_patterns(spark):
    rng = Random(6)
    categories = {
        "good": (lambda text: text, "library"),
        "labelled junk": (lambda text: text.replace(" ", " ### "), "farm"),
        "new junk from a known source": (lambda text: text.upper(), "farm"),
        "known junk from a new source": (
            lambda text: text.replace(" ", " ### "),
            "mill",
        ),
    }
    doc_categories = ["good", "labelled junk"] * 200 + list(categories) * 100
    rows = [
        (n, categories[c][0](generate_text(rng, 80)), "en", categories[c][1])
        for n, c in enumerate(doc_categories)
    ]
    docs = documents(spark, rows).coalesce(2)
    labels = create_local_dataframe(
        spark, [(n, 1 - n % 2) for n in range(400)], LABEL_SCHEMA
    )

    def compute_mean_scores(rounds: int) -> tuple[float, float, float]:
        scored_df = score_quality(
            docs, labels, [docs["source"]], rounds, confidence=0.9
        )
        _, content, metadata, score = np.array(collect_sorted_tuples(scored_df))[400:].T
        return content[2::4].mean(), metadata[3::4].mean(), score[::4].mean()

    assert min(compute_mean_scores(rounds=0)) > 0.4
    content_score, metadata_score, good_doc_score = compute_mean_scores(rounds=2)
    assert content_score < 0.1 and metadata_score < 0.1 and good_doc_score > 0.9


def test_handles_edge_case_rows(spark):
    labels = create_local_dataframe(
        spark, [(4, 1), (4, 0), (5, 1), (2, None), (None, 1), (99, 0)], LABEL_SCHEMA
    )
    scored_rows = collect_sorted_tuples(
        score_quality(make_edge_case_documents(spark), labels, exchanges=1)
    )
    assert [row[0] for row in scored_rows] == [None, 1, 2, 3, 4, 4, 5, 6]
    assert all(0 <= score <= 1 for row in scored_rows for score in row[1:])


def test_handles_empty_training_set(spark):
    empty_labels = create_local_dataframe(spark, [], LABEL_SCHEMA)
    assert score_quality(documents(spark, []), empty_labels, exchanges=1).isEmpty()
    scored_df = score_quality(
        documents(spark, [(1, "words")]), empty_labels, exchanges=1
    )
    assert collect_sorted_tuples(scored_df) == [(1, 0.5, 0.5, 0.5)]
