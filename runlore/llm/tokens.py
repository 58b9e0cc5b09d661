"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from runlore.llm.texts import Words

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 500_000
WORDS_PER_CALL = 128
# If this text encodes the same whole and word by word, the tokenizer treats words independently.
_PROBE_TEXT = " Two  words,\tit's\nall.\r\n1 2\v3\f'll \u0301 end "


class Encoder:
    """Encodes texts as token ids without special tokens, serialised as ``ID_TYPE`` bytes.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached, which is
    several times faster than encoding the full text. Frequent words appear early, so only the
    first ``MAX_CACHED_WORDS`` are worth caching.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))
        self._by_word = np.array_equal(
            self._ids([_PROBE_TEXT]), self._ids(_PROBE_TEXT.split())
        )
        if self._by_word:
            # Words never contain a newline, so a dedicated newline token can delimit them.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, without truncation."""
        if not self._by_word:
            return [self._ids([text]).tobytes() for text in texts.to_pylist()]
        words = Words.split(texts)
        word_tokens = self._recall(words.vocabulary).take(words.codes)
        ids = word_tokens.values.to_numpy()
        offsets = word_tokens.offsets.to_numpy()[words.bounds]
        return [
            ids[start:stop].astype(ID_TYPE).tobytes()
            for start, stop in pairwise(offsets)
        ]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of the given distinct words, encoding any cache misses."""
        # Build the hash table on the small input and probe it with the large cache, not vice versa.
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(misses)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_words(misses)])
        if len(self._known_words) < MAX_CACHED_WORDS:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.to_numpy(zero_copy_only=False)
        batches = (
            strings[i : i + WORDS_PER_CALL]
            for i in range(0, len(words), WORDS_PER_CALL)
        )
        ids = self._ids(["\n".join(batch) + "\n" for batch in batches])
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        ends = np.flatnonzero(is_delimiter) - np.arange(len(words))
        return pa.LargeListArray.from_arrays(np.append(0, ends), ids[~is_delimiter])

    def _ids(self, texts: list[str]) -> np.ndarray:
        encode = self._tokenizer.encode_batch_fast
        encoded = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE)
