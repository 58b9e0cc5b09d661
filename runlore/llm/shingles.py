"""Hashing, similarity sketches and exact overlap counts for sets of word shingles.

Texts are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size
yields a single shingle of all its words; a text without words yields none.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from runlore.llm.texts import (
    Words,
    lengths_to_offsets,
    distinct,
    offsets_to_segment_ids,
)

# Maximum number of text-by-shingle matrix cells held in memory at once.
MATRIX_CELLS = 1 << 22


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes in ascending order."""
    words = Words.split(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.array([*map(xxhash.xxh3_64_intdigest, vocabulary), 0], np.uint64)
    offsets, columns = _shingle_columns(words, shingle_size)
    hashes = np.zeros(offsets[-1], np.uint64)
    for codes in columns:
        hashes = splitmix64(hashes + word_hashes[codes])
    return [distinct(hashes[start:stop]) for start, stop in pairwise(offsets)]


def compute_similarity_sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one row per set.

    Each of the first ``bins`` rounds hashes every element to a bin. The next ``bins`` rounds assign
    all elements to each bin in turn, so that none stays empty. A bin keeps the minimum hash from
    the earliest round that hit it, and a set is skipped once all its bins are filled. The
    probability that two sketches match in a bin is the Jaccard similarity of their sets, and the
    number of matching bins obeys Chernoff bounds.
    """
    empty = np.iinfo(np.uint64).max
    round_bits = (2 * bins).bit_length()
    sketches = np.full((len(sets), bins), empty)
    elements = np.concatenate(sets)
    set_ids = offsets_to_segment_ids(lengths_to_offsets([*map(len, sets)]))
    next_round = 0
    while len(elements):
        # Later rounds never overwrite earlier ones, so rounds can be batched for small sets.
        rounds = np.arange(
            next_round, min(max(1, 2 * next_round), 2 * bins), dtype=np.uint64
        )[:, None]
        hashes = splitmix64(elements + splitmix64(rounds + 1))
        bin_ids = np.where(
            rounds < bins, ((hashes & 0xFFFFFFFF) * bins) >> 32, rounds - bins
        )
        values = (rounds << (64 - round_bits)) | (hashes >> round_bits)
        cells = set_ids * bins + bin_ids.astype(np.int64)
        np.minimum.at(sketches.ravel(), cells.ravel(), values.ravel())
        unfilled = (sketches == empty).any(axis=1)[set_ids]
        elements = elements[unfilled]
        set_ids = set_ids[unfilled]
        next_round = next_round + len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Compute a signed key for each LSH band of ``band_width`` bins; keys differ across bands."""
    num_sketches, bins = sketches.shape
    salted = splitmix64(sketches + splitmix64(np.arange(1, bins + 1, dtype=np.uint64)))
    return salted.reshape(num_sketches, -1, band_width).sum(axis=2).view(np.int64)


def count_shared_shingles(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts, with set sizes on the diagonal.

    Shingles are compared by their words rather than by hash.
    """
    offsets, columns = _shingle_columns(
        Words.split(pc.ascii_lower(texts)), shingle_size
    )
    codes = np.stack(list(columns), axis=1)
    shingles = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(codes.itemsize * shingle_size),
        len(codes),
        [None, pa.py_buffer(codes)],
    )
    shingle_ids = shingles.dictionary_encode().indices.to_numpy().astype(np.int64)
    num_texts = len(texts)
    shingle, text = np.divmod(
        distinct(shingle_ids * num_texts + offsets_to_segment_ids(offsets)), num_texts
    )
    sizes = np.bincount(text, minlength=num_texts)

    is_shared = np.bincount(shingle) > 1
    column = (np.cumsum(is_shared) - 1)[shingle[is_shared[shingle]]]
    text = text[is_shared[shingle]]
    overlaps = np.zeros((num_texts, num_texts), np.int64)
    step = max(1, MATRIX_CELLS // num_texts)
    for start in range(0, is_shared.sum(), step):
        chunk = slice(*np.searchsorted(column, [start, start + step]))
        incidence = np.zeros((num_texts, column[chunk][-1] - start + 1), np.float32)
        incidence[text[chunk], column[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _shingle_columns(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each text's shingle offsets and an array of word codes per position in the shingle.

    Texts shorter than ``shingle_size`` are padded with the code -1.
    """
    lengths = np.diff(words.bounds)
    offsets = lengths_to_offsets(np.maximum(lengths - shingle_size + 1, lengths > 0))
    padded = np.insert(words.codes, np.repeat(words.bounds[1:], shingle_size), -1)
    shifts = words.bounds[:-1] + shingle_size * np.arange(len(lengths)) - offsets[:-1]
    starts = np.arange(offsets[-1]) + np.repeat(shifts, np.diff(offsets))
    return offsets, (padded[starts + position] for position in range(shingle_size))
