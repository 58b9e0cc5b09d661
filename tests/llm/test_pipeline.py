from random import Random

import pytest
from pyspark import TaskContext

import corpus_pipeline
from runlore.frames import create_local_dataframe, stage
from runlore.llm.queries import read_corpus
from tests.llm.corpora import (
    TOXIC_WORDS,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import data_dir, collect_sorted_tuples


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(8)
    clean = {n: generate_text(rng, 120) for n in range(100, 300)}
    toxic = {
        n: replace_random_words(rng, generate_text(rng, 120), 2, TOXIC_WORDS)
        for n in range(300, 360)
    }
    exact_duplicates = {n + 300: clean[n].replace(" ", "", 1) for n in range(100, 110)}
    near_duplicates = {
        n + 400: replace_random_words(rng, clean[n], 1) for n in range(110, 120)
    }
    synthetic_docs = documents(
        spark, (clean | toxic | exact_duplicates | near_duplicates).items()
    )
    labelled_ids = [*clean][:150] + [*toxic][:45]
    data_path = write_corpus(
        tmp_path,
        documents=make_edge_case_documents(spark).unionByName(
            synthetic_docs, allowMissingColumns=True
        ),
        labels={
            "doc_id": labelled_ids,
            "toxic": [int(n in toxic) for n in labelled_ids],
        },
    )

    docs, ids_by_stage = read_corpus(spark, data_path), {}
    input_dtypes = docs.dtypes
    input_ids = {row.doc_id for row in docs.select("doc_id").collect()}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, data_path))
        ids_by_stage[name] = [row.doc_id for row in docs.select("doc_id").collect()]

    assert input_ids - set(ids_by_stage["toxicity"]) == set(toxic)
    assert set(ids_by_stage["toxicity"]) - set(ids_by_stage["exact_dedup"]) == {
        1,
        2,
        *exact_duplicates,
    }
    assert ids_by_stage["exact_dedup"].count(4) == 1
    assert set(ids_by_stage["exact_dedup"]) - set(ids_by_stage["near_dedup"]) == set(
        near_duplicates
    )
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["near_dedup"])
    assert len(ids_by_stage["mixing"]) == len(set(ids_by_stage["mixing"]))
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["mixing"])


def test_handles_empty_corpus(spark, tmp_path):
    labels = create_local_dataframe(spark, [], "doc_id bigint, toxic int")
    data_path = write_corpus(tmp_path, documents=documents(spark, []), labels=labels)
    assert corpus_pipeline.run(spark, data_path).isEmpty()


@pytest.mark.parametrize("name", ["exact_dedup", "near_dedup", "packing"])
def test_task_retries_do_not_change_results(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    data_path = data_dir("sf0.001")
    transform = dict(corpus_pipeline.STAGES)[name]
    docs = read_corpus(spark, data_path)
    retried_df = transform(
        spark, docs.mapInArrow(fail_first_attempt, docs.schema), data_path
    )
    assert collect_sorted_tuples(stage(retried_df)) == collect_sorted_tuples(
        transform(spark, docs, data_path)
    )
