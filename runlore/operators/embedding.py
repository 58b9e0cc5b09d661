"""Text embedding using hashed word counts or a user-supplied model."""

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlore.batches import slice_batches
from runlore.frames import ensure_parallelism
from runlore.functions.columns import ColumnOrName
from runlore.functions.vectors import to_vectors
from runlore.operators.joins import salted_lookup_join
from runlore.schemas import VECTOR

WORD_BUCKETS = 256
_WORD = re.compile(r"[^\W_]+")

TextModel = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class Embedder:
    """A text embedding model. Chunks and queries must use the same embedder.

    ``load`` runs once per task and returns a function that maps an Arrow array of texts to a matrix
    with one row per text. Texts without content become zero vectors, which never match.
    """

    name: str
    dimensions: int
    load: Callable[[], Callable[[pa.Array], np.ndarray]]

    def __call__(self, text: ColumnOrName) -> Column:
        """Return a column containing the embedding of each text."""
        load = self.load

        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load()
            for texts in slice_batches(batches):
                yield to_vectors(model(texts))

        return F.arrow_udf(embed, VECTOR)(text)


def encode_words(
    texts: pa.Array, encode_word: Callable[[str], list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize and encode texts, returning parallel arrays of text indices and word codes.

    Words are lowercased alphanumeric sequences. Arrow splits on whitespace and dictionary-encodes
    the tokens, so Python processes each distinct token only once.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.list_flatten(tokens).dictionary_encode()
    vocab_codes = [
        [code for word in _WORD.findall(token.lower()) for code in encode_word(word)]
        for token in encoded.dictionary.to_pylist()
    ]
    codes = pa.array(vocab_codes, pa.list_(pa.int32())).take(encoded.indices)
    text_indices = pc.list_parent_indices(tokens).take(pc.list_parent_indices(codes))
    return text_indices.to_numpy(), pc.list_flatten(codes).to_numpy()


def hash_words(texts: pa.Array, num_buckets: int) -> np.ndarray:
    """Return the flat index ``text_index * num_buckets + bucket`` for each word in each text.

    The bucket is derived from the first four bytes of the word's MD5 digest.
    """

    def hash_word(word: str) -> list[int]:
        digest = hashlib.md5(word.encode(), usedforsecurity=False).digest()
        return [int.from_bytes(digest[:4]) % num_buckets]

    text_indices, buckets = encode_words(texts, hash_word)
    return text_indices * num_buckets + buckets


def _count_words(texts: pa.Array) -> np.ndarray:
    counts = np.bincount(
        hash_words(texts, WORD_BUCKETS), minlength=len(texts) * WORD_BUCKETS
    )
    return counts.reshape(len(texts), WORD_BUCKETS)


# Unsigned feature hashing (Weinberger et al., 2009). Matching is lexical, not semantic.
WORD_COUNTS = Embedder("word_counts", WORD_BUCKETS, lambda: _count_words)


def make_custom_embedder(
    name: str,
    dimensions: int,
    load_model: Callable[[], TextModel],
    batch_size: int = 64,
) -> Embedder:
    """Create an embedder from a model that maps a list of texts to one vector per text.

    Null and empty texts are skipped. The rest are sorted by length to minimise padding and passed
    in batches of up to ``batch_size``. Output with a wrong shape or non-finite value fails the job.
    """

    def load() -> Callable[[pa.Array], np.ndarray]:
        model = load_model()

        def embed(column: pa.Array) -> np.ndarray:
            texts = column.to_pylist()
            matrix = np.zeros((len(texts), dimensions), np.float32)
            non_empty = sorted(
                (i for i, t in enumerate(texts) if t), key=lambda i: len(texts[i])
            )
            for indices in map(list, batched(non_empty, batch_size)):
                vectors = np.asarray(model([texts[i] for i in indices]))
                if (
                    vectors.shape != (len(indices), dimensions)
                    or not np.isfinite(vectors).all()
                ):
                    raise ValueError(
                        f"{name} must give {dimensions} finite numbers per text."
                    )
                matrix[indices] = vectors
            return matrix

        return embed

    return Embedder(name, dimensions, load)


def with_embedding(
    df: DataFrame, text: str, embedder: Embedder = WORD_COUNTS
) -> DataFrame:
    """Add an ``embedding`` column computed from a text column, without a shuffle."""
    return df.withColumn("embedding", embedder(text))


def with_deduplicated_embedding(
    df: DataFrame, key: str, text: str, embedder: Embedder
) -> DataFrame:
    """Add ``embedding``, computed once per distinct text, for models costlier than a shuffle."""
    hashed = df.selectExpr("*", f"unhex(sha2(coalesce({text}, ''), 256)) AS digest")
    distinct_texts = hashed.select("digest", text).dropDuplicates(["digest"])
    embeddings = with_embedding(
        ensure_parallelism(distinct_texts), text, embedder
    ).drop(text)
    return salted_lookup_join(hashed, embeddings, ["digest"], spread_by=key).drop(
        "digest"
    )
