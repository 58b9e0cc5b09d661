"""Text embeddings trained on the corpus using latent semantic analysis (LSA).

Texts are converted to TF-IDF vectors over hashed words. Principal components are computed by
subspace iteration (Halko, Martinsson and Tropp, 2011): in each pass, every task multiplies its
partition by a small matrix and Spark sums the products. Shuffle size per task is constant.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlore.frames import ensure_parallelism
from runlore.functions.vectors import (
    row_blocks,
    sum_by_row,
    to_matrix,
    to_vectors,
    normalize_rows,
    vector_sum,
)
from runlore.operators.embedding import Embedder, hash_words

BUCKETS = 4096
# Extra components computed during fitting to speed up convergence of the retained ones.
OVERSAMPLING_DIMENSIONS = 16
# Minimum stored text size per task, since each task returns a full matrix.
MIN_TEXT_BYTES = 256 << 10


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model with the IDF, mean TF-IDF weight and projection vector of each word bucket."""

    rarity: np.ndarray
    mean_weight: np.ndarray
    directions: np.ndarray

    @classmethod
    def learn(cls, texts: DataFrame, dimensions: int = 64, iterations: int = 1) -> Self:
        """Fit on a DataFrame with one text column. More ``iterations`` improve the fit slightly."""
        texts = ensure_parallelism(texts, MIN_TEXT_BYTES)
        doc_freqs = _count_document_frequencies(texts)
        num_docs = max(doc_freqs[BUCKETS], 1)
        idf = np.log((num_docs + 1) / (doc_freqs[:BUCKETS] + 0.5))
        basis = np.random.default_rng(0).normal(
            size=(BUCKETS, dimensions + OVERSAMPLING_DIMENSIONS)
        )
        for _ in range(iterations):
            sums = _multiply_by_gram_matrix(texts, idf, basis)
            mean = sums[:, -1] / num_docs
            centred = sums[:, :-1] / num_docs - np.outer(mean, mean @ basis)
            basis, singular_values, _ = np.linalg.svd(centred, full_matrices=False)
        # Downweight dominant components so that repeated boilerplate does not mask the topics.
        damping = np.cbrt(singular_values / (singular_values[0] or 1) + 0.003)
        return cls(idf, mean, np.ascontiguousarray((basis / damping)[:, :dimensions]))

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector for each text, or a zero vector if it has no words."""
        rows, buckets, weights = _compute_tfidf(texts, self.rarity)
        vectors = sum_by_row(rows, buckets, weights, self.directions, len(texts))
        vectors[np.unique(rows)] -= self.mean_weight @ self.directions
        return normalize_rows(vectors)

    def embedder(self, name: str = "latent_space") -> Embedder:
        """Wrap the model in an ``Embedder`` for indexing and search."""
        return Embedder(name, self.directions.shape[1], lambda: self.embed)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table with one row per bucket."""
        columns = {
            "bucket": np.arange(BUCKETS),
            "rarity": self.rarity,
            "mean_weight": self.mean_weight,
            "direction": to_vectors(self.directions, np.float64),
        }
        spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow().sort_by("bucket")
        directions = to_matrix(table["direction"], len(table["direction"][0]))
        return cls(
            table["rarity"].to_numpy(), table["mean_weight"].to_numpy(), directions
        )


def _compute_tfidf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unit TF-IDF vectors in sparse COO format: rows (ascending), buckets and weights."""
    flat_indices, counts = np.unique(hash_words(texts, BUCKETS), return_counts=True)
    rows, buckets = np.divmod(flat_indices, BUCKETS)
    weights = np.log1p(counts) * idf[buckets]
    return rows, buckets, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _count_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Return each bucket's document frequency, followed by the number of texts with any words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            rows, buckets, _ = _compute_tfidf(batch[0], np.ones(BUCKETS))
            counts += np.append(
                np.bincount(buckets, minlength=BUCKETS), len(np.unique(rows))
            )
        yield pa.record_batch({"bucket": np.arange(BUCKETS + 1), "texts": counts})

    partial_counts = texts.mapInArrow(count_partition, "bucket bigint, texts bigint")
    totals = (
        partial_counts.groupBy("bucket").agg(F.expr("sum(texts) AS texts")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["texts"].to_numpy(), BUCKETS + 1
    )


def _multiply_by_gram_matrix(
    texts: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis`` for TF-IDF matrix ``X`` and append the column sums of ``X``."""
    basis_f32 = basis.astype(np.float32)
    width = basis.shape[1] + 1

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros((BUCKETS, width))
        for batch in batches:
            rows, buckets, weights = _compute_tfidf(batch[0], idf)
            for block in row_blocks(len(batch), BUCKETS):
                term_slice = slice(*np.searchsorted(rows, [block.start, block.stop]))
                dense = np.zeros((block.stop - block.start, BUCKETS), np.float32)
                dense[rows[term_slice] - block.start, buckets[term_slice]] = weights[
                    term_slice
                ]
                product += dense.T @ np.pad(
                    dense @ basis_f32, ((0, 0), (0, 1)), constant_values=1
                )
        yield pa.record_batch(
            {"bucket": np.arange(BUCKETS), "sums": to_vectors(product)}
        )

    partial_sums = texts.mapInArrow(
        multiply_partition, "bucket bigint, sums array<float>"
    )
    totals = (
        partial_sums.groupBy("bucket")
        .agg(vector_sum("sums", width).alias("sums"))
        .toArrow()
    )
    product = np.zeros((BUCKETS, width))
    product[totals["bucket"].to_numpy()] = to_matrix(totals["sums"], width)
    return product
