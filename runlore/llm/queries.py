"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession

from runlore.llm.exact_dedup import mark_exact_duplicates
from runlore.llm.language import LanguageIdentifier
from runlore.llm.learning import in_fold
from runlore.llm.mixing import Level, Mixture
from runlore.llm.near_dedup import NearDuplicateDetector
from runlore.llm.packing import pack_sequences
from runlore.llm.pii import pseudonymize
from runlore.llm.quality import score_quality
from runlore.llm.top_k import top_k
from runlore.llm.toxicity import ToxicityTagger, annotate

# Documents have no domain column, so text length is used as a proxy. Languages are partially
# rebalanced within each domain, and sources are weighted equally within each language.
DOMAIN_LANGUAGE_SOURCE = (
    Level(
        "if(octet_length(text) < 4000, 'notes', 'articles')",
        {"articles": 3, "notes": 2},
    ),
    Level("lang", {"en": 3}),
    Level("source"),
)
SURROGATE_KEY_SETTING = "spark.runlore.surrogateSecret"
# For demos only: anyone can reproduce the surrogates generated with this key.
DEMO_SURROGATE_KEY = "runlore trial"
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with a fifth of the labels ``held_out`` for evaluation."""
    held_out = in_fold(0, 5)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    scores = score_quality(read_corpus(spark, data_dir), labels).withColumn(
        "held_out", held_out
    )
    view_cols = "content_score", "metadata_score"
    return scores.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) predicted", *view_cols
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target weights in at most two epochs, keeping its word count."""
    mixture = Mixture(DOMAIN_LANGUAGE_SOURCE, share=1.0, max_epochs=2)
    return mixture.select(read_corpus(spark, data_dir)).selectExpr(
        "document.doc_id",
        *(
            f"path[{depth}] AS {name}"
            for depth, name in enumerate(("domain", "lang", "source"))
        ),
        *("epoch", "position", "n_tokens", "used_tokens"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of them ``held_out`` from training."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = LanguageIdentifier.fit(documents.filter(~held_out)).identify(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, using the session's secret key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY).encode()
    pseudonymized = pseudonymize(read_corpus(spark, data_dir), key)
    return pseudonymized.selectExpr("*", "size(surrogates) AS n_replaced")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read_corpus(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans; a fifth of the labels is ``held_out``."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    tagged = ToxicityTagger.fit(annotate(documents, labels)).tag(documents)
    return tagged.withColumn("held_out", held_out).selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted", "spans"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th vector, quantising to steps of 1/64."""
    # The built-in floor returns a long, which would convert NaN and infinity to finite values.
    quantise_expr = "x -> rint(64D * x) - if(rint(64D * x) > 64D * x, 1, 0)"
    vectors = read_corpus(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, {quantise_expr}) AS embedding"
    )
    hits = top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
    return hits.withColumn("score", hits["score"].try_cast("bigint"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return NearDuplicateDetector().components(read_corpus(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in the packed training sequences."""
    return sequence_layout(read_corpus(spark, data_dir))


def sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed pieces with token checksums; the directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_sequences(
        documents, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
