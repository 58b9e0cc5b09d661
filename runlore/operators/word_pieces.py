"""Text embedder built from a user-supplied table of WordPiece tokens and their vectors."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runlore.errors import IntegrityError
from runlore.functions.vectors import sum_by_row, to_matrix
from runlore.operators.embedding import Embedder, encode_words

UNKNOWN, CONTINUED = "[UNK]", "##"
# Maximum model size to broadcast to the executors (512 MB of float32 values).
MAX_MODEL_ELEMENTS = 1 << 27


def build_word_piece_embedder(
    vocab_df: DataFrame, name: str = "word_pieces"
) -> Embedder:
    """Build an embedder that mean-pools the ``vector`` of each WordPiece token in a text.

    Words are lowercased alphanumeric sequences. Each is tokenized by greedy longest match against
    the ``piece`` column; a word that cannot be fully tokenized maps to ``[UNK]``.
    """
    vocab_size, dimensions = vocab_df.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    if vocab_size * dimensions > MAX_MODEL_ELEMENTS:
        raise IntegrityError(
            f"A model of {vocab_size} by {dimensions} is too large to broadcast."
        )
    table = vocab_df.select("piece", "vector").toArrow().sort_by("piece")
    vocab = {
        token: token_id for token_id, token in enumerate(table["piece"].to_pylist())
    }
    model = vocab, to_matrix(table["vector"], dimensions).astype(np.float32)
    broadcast_model = vocab_df.sparkSession.sparkContext.broadcast(model)
    max_token_len = max(map(len, vocab), default=0)

    def embed(texts: pa.Array) -> np.ndarray:
        vocab, vectors = broadcast_model.value
        text_ids, token_ids = encode_words(
            texts, lambda word: _tokenize_word(word, vocab, max_token_len)
        )
        pair_ids, counts = np.unique(
            text_ids * len(vectors) + token_ids, return_counts=True
        )
        sums = sum_by_row(
            *np.divmod(pair_ids, len(vectors)), counts, vectors, len(texts)
        )
        return sums / np.bincount(text_ids, minlength=len(texts)).clip(1)[:, None]

    return Embedder(name, dimensions, lambda: embed)


def _tokenize_word(
    word: str, vocab: Mapping[str, int], max_token_len: int
) -> list[int]:
    token_ids, start = [], 0
    while start < len(word):
        prefix = CONTINUED if start else ""
        candidate_ends = range(min(len(word), start + max_token_len), start, -1)
        end = next(
            (end for end in candidate_ends if prefix + word[start:end] in vocab), None
        )
        if end is None:
            return [vocab[UNKNOWN]] if UNKNOWN in vocab else []
        token_ids.append(vocab[prefix + word[start:end]])
        start = end
    return token_ids
