"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve the input columns, regardless of their names.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from runlore.frames import stage
from runlore.llm.exact_dedup import drop_exact_duplicates
from runlore.llm.mixing import Mixture
from runlore.llm.near_dedup import NearDuplicateDetector
from runlore.llm.queries import DOMAIN_LANGUAGE_SOURCE, read_corpus, sequence_layout
from runlore.llm.toxicity import ToxicityTagger, annotate

# Limit to one epoch so that mixing does not reintroduce duplicates after deduplication.
TRAINING_MIXTURE = Mixture(DOMAIN_LANGUAGE_SOURCE, share=0.8, max_epochs=1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a tagger trained on the labelled data in ``sf_dir``.

    Null and empty texts are kept. If no text is labelled toxic, all documents are kept.
    """
    annotated = annotate(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    return ToxicityTagger.fit(annotated).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences; null and blank texts count as equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, plus rows with no words or no ID."""
    return NearDuplicateDetector().drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the words by target weight, selecting whole documents that contain words."""
    return TRAINING_MIXTURE.select(docs).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into training sequences, treating null text as empty."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
