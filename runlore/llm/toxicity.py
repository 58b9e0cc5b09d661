"""Toxic span detection and document scoring with a word-level conditional random field (CRF)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlore.frames import stage
from runlore.llm.chain import Chain, forward_backward
from runlore.llm.learning import Calibration, sample_labelled_documents, sigmoid
from runlore.llm.shingles import hash_shingles
from runlore.llm.texts import (
    PUNCTUATION,
    WHITESPACE,
    Words,
    iter_text_blocks,
    lengths_to_offsets,
    distinct,
    select_id_and_text,
    map_texts,
    offsets_to_segment_ids,
    to_bytes_and_offsets,
    prepare_text_partitions,
)

# A word's features are its prefixes (stems) of these lengths; the last is effectively the word.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 64)
# Non-ASCII quotation marks, dashes and similar punctuation to trim from words.
UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…‹›"
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a stem to count as a cue.
MIN_LIFT, MIN_SIGNIFICANCE = 8, 11
MAX_CUES = 50_000
EXCERPT_WORDS = 8
# Marginals below this are ignored as noise, which would otherwise accumulate in long texts.
NOISE_FLOOR = 0.05
SPANS_SCHEMA = "spans array<struct<start: bigint, end: bigint, probability: double>>"


@dataclass(frozen=True)
class StemVocabulary:
    """Known word prefixes for each of ``STEM_LENGTHS``, with ids from 1 across all lengths."""

    by_length: Sequence[pa.Array]

    def __len__(self) -> int:
        return sum(map(len, self.by_length))

    def numbers(self, words: Words) -> np.ndarray:
        """Return the stem id of each distinct word (0 if unknown), with one row per stem length."""
        first_ids = 1 + lengths_to_offsets([*map(len, self.by_length)])
        return np.array(
            [
                pc.add(pc.index_in(stems, known), first_id).fill_null(0).to_numpy()
                for stems, known, first_id in zip(
                    _extract_stems(words), self.by_length, first_ids
                )
            ]
        )


@dataclass(frozen=True)
class ToxicityTagger:
    """Tags toxic words and scores each text by aggregating the word-level evidence."""

    stems: StemVocabulary
    chain: Chain
    calibration: Calibration

    @classmethod
    def fit(
        cls, annotated: DataFrame, max_excerpts: int = 12_000, penalty: float = 0.05
    ) -> "ToxicityTagger":
        """Train on ``text`` and its toxic ``spans``, as provided by annotators or ``annotate``.

        Texts are split into excerpts of a few words. The CRF is fitted on at most ``max_excerpts``
        of them, half with toxic words and half without, and the score is calibrated on as many
        texts. Null texts and spans are treated as empty. A tagger trained without any spans
        rejects nothing.
        """
        annotated = prepare_text_partitions(stage(annotated.select("text", "spans")))
        excerpts = annotated.mapInArrow(
            _extract_excerpts, "text string, marks array<boolean>, rank double"
        )
        training_set = excerpts.orderBy("rank", "text").limit(max_excerpts).toArrow()
        words = _split_words(training_set["text"].combine_chunks())
        labels = pc.list_flatten(training_set["marks"]).to_numpy().astype(bool)
        stems = StemVocabulary([pc.unique(stems) for stems in _extract_stems(words)])
        if not labels.any():
            null_model = Chain(np.zeros(len(stems) + 1), -np.inf, 0.0)
            return cls(stems, null_model, Calibration(np.zeros(1), -np.inf))

        features = stems.numbers(words)[:, words.codes]
        chain = Chain.fit(features, len(stems) + 1, labels, words.bounds, penalty)
        uncalibrated = cls(stems, chain, Calibration(np.ones(1), 0.0))
        labelled = annotated.selectExpr(
            "text", "coalesce(size(spans) > 0, false) AS toxic"
        )
        scored = map_texts(
            labelled.withColumn("draw", F.xxhash64("text")),
            lambda texts: [_log_evidence(*uncalibrated._marginals(texts))],
            "evidence double",
        )
        sample = scored.orderBy("draw", "toxic").limit(max_excerpts).toArrow()
        toxic = sample["toxic"].to_numpy()
        evidence = sample["evidence"].to_numpy()
        return (
            uncalibrated
            if toxic.all()
            else replace(uncalibrated, calibration=Calibration.fit(toxic, evidence))
        )

    def tag(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and toxic ``spans`` for each full text.

        Span offsets are zero-based code points, with ``end`` exclusive. Every input row yields an
        output row, including duplicates and rows with a null id; other columns are ignored. A null
        or empty text gets no spans and the lowest score.
        """

        def tag_block(texts: pa.Array) -> tuple[np.ndarray, list]:
            words, marginals = self._marginals(texts)
            return self._scores(words, marginals), _extract_toxic_spans(
                texts, words, marginals
            )

        return map_texts(
            select_id_and_text(documents), tag_block, f"score double, {SPANS_SCHEMA}"
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving all columns without a join."""

        def filter_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, texts in iter_text_blocks(batches):
                yield block.filter(self._scores(*self._marginals(texts)) < threshold)

        return prepare_text_partitions(documents).mapInArrow(
            filter_partition, documents.schema
        )

    def _marginals(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = _split_words(texts)
        scores = self.chain.scores(self.stems.numbers(words))[words.codes]
        return words, forward_backward(scores, self.chain.coupling, words.bounds).marked

    def _scores(self, words: Words, marginals: np.ndarray) -> np.ndarray:
        return sigmoid(self.calibration.log_odds(_log_evidence(words, marginals)))


def annotate(
    documents: DataFrame, labels: DataFrame, max_documents: int = 6000
) -> DataFrame:
    """Derive ``text`` and ``spans`` training data from document-level toxicity ``labels``.

    In a sample of at most ``max_documents``, a cue is a word prefix that occurs in toxic texts far
    more often than expected by chance. Words with a cue are tagged in toxic texts but not in clean
    ones; toxic texts without any cue are dropped. Exact and near duplicates are removed first,
    since their rare words would otherwise be mistaken for cues.
    """
    binary_labels = labels.selectExpr("doc_id", "toxic = 1 AS label")
    sample = sample_labelled_documents(documents, binary_labels, max_documents)
    minhash_key = F.arrow_udf(_min_shingle_hashes, "binary")("text")
    deduplicated = sample.groupBy("label", minhash_key).agg(F.min("text").alias("text"))
    sample = stage(deduplicated.select("label", "text"))
    cues = _find_cues(sample)

    def tag_cues(texts: pa.Array) -> list[list]:
        words = _split_words(texts)
        return [
            _extract_toxic_spans(
                texts, words, cues.numbers(words).any(axis=0)[words.codes] * 1.0
            )
        ]

    tagged = map_texts(sample, tag_cues, SPANS_SCHEMA, keep_text=True).filter(
        "NOT label OR size(spans) > 0"
    )
    return tagged.selectExpr("text", "if(label, spans, array()) AS spans")


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    blocks = iter_text_blocks([pa.record_batch({"text": texts})])
    sets = (
        hashes for _, block_texts in blocks for hashes in hash_shingles(block_texts, 5)
    )
    return pa.array([hashes[:2].tobytes() for hashes in sets], pa.binary())


def _find_cues(sample: DataFrame) -> StemVocabulary:
    schema_ddl = "length int, stem string, toxic double, clean double, texts double"
    counts = stage(prepare_text_partitions(sample).mapInArrow(_count_stems, schema_ddl))
    word_counts = counts.filter(f"length = {STEM_LENGTHS[0]}")
    toxic, clean = (
        max(n or 0, 1)
        for n in word_counts.selectExpr("sum(toxic)", "sum(clean)").first()
    )
    significance = " + ".join(
        f"{n} * ln(greatest({n}, 1) / ((toxic + clean) * {total / (toxic + clean)}D))"
        for n, total in (("toxic", toxic), ("clean", clean))
    )
    cues = (
        counts.groupBy("length", "stem")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "texts")))
        .filter(f"texts > 1 AND toxic / {toxic}D >= {MIN_LIFT} * clean / {clean}D")
        .filter(f"{significance} >= {MIN_SIGNIFICANCE}")
        .orderBy(F.expr(significance).desc(), "length", "stem")
        .take(MAX_CUES)
    )
    by_length = (
        [cue.stem for cue in cues if cue.length == length] for length in STEM_LENGTHS
    )
    return StemVocabulary([pa.array(stems, pa.large_string()) for stems in by_length])


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each stem, count distinct (word, text) pairs by label and toxic texts containing it."""
    for block, texts in iter_text_blocks(batches):
        words, num_texts = _split_words(texts), len(texts)
        pairs = distinct(
            words.codes.astype(np.int64) * num_texts
            + offsets_to_segment_ids(words.bounds)
        )
        word_codes, text_ids = np.divmod(pairs, num_texts)
        toxic = block["label"].to_numpy(zero_copy_only=False)[text_ids]
        for length, stems in zip(STEM_LENGTHS, _extract_stems(words)):
            encoded = stems.dictionary_encode()
            stem_ids, size = encoded.indices.to_numpy().astype(np.int64)[
                word_codes
            ], len(encoded.dictionary)
            once_per_text = (
                distinct(stem_ids[toxic] * num_texts + text_ids[toxic]) // num_texts
            )
            occurrences = {
                "toxic": stem_ids[toxic],
                "clean": stem_ids[~toxic],
                "texts": once_per_text,
            }
            yield pa.record_batch(
                {
                    "length": np.full(size, length, np.int32),
                    "stem": encoded.dictionary.cast("string"),
                }
                | {
                    name: np.bincount(s, minlength=size) * 1.0
                    for name, s in occurrences.items()
                }
            )


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield excerpts with their word labels and a ``rank`` for sampling.

    Clean excerpts are downsampled to the number of toxic ones. Those that share a stem with a
    toxic word are exempt: they are hard negatives that show where the stem is harmless.
    """
    for block, texts in iter_text_blocks(batches):
        words = _split_words(texts)
        if not len(words.codes):
            continue
        (starts, ends), labels = _compute_word_offsets(texts, words), np.zeros(
            len(words.codes), bool
        )
        for (first, stop), spans in zip(
            pairwise(words.bounds), block["spans"].to_pylist()
        ):
            for span in filter(None, spans or ()):
                low = np.searchsorted(ends[first:stop], span["start"], side="right")
                labels[
                    first
                    + low : first
                    + np.searchsorted(starts[first:stop], span["end"])
                ] = True
        positions = (
            np.arange(len(labels)) - words.bounds[offsets_to_segment_ids(words.bounds)]
        )
        excerpt_starts = np.flatnonzero(positions % EXCERPT_WORDS == 0)
        offsets = pa.array(np.append(excerpt_starts, len(labels)), pa.int32())
        decoded_words = words.vocabulary.take(words.codes).cast("string")
        excerpts = pc.binary_join(pa.ListArray.from_arrays(offsets, decoded_words), " ")

        is_informative = np.logical_or.reduceat(
            labels | _has_frequently_marked_stem(words, labels), excerpt_starts
        )
        rank_scale = np.where(
            is_informative, 1, len(excerpt_starts) / max(1, is_informative.sum())
        )
        sample_keys = np.array(
            [hashes[0] for hashes in hash_shingles(excerpts, EXCERPT_WORDS)], float
        )
        yield pa.record_batch(
            [
                excerpts,
                pa.ListArray.from_arrays(offsets, labels),
                sample_keys * rank_scale,
            ],
            ["text", "marks", "rank"],
        )


def _has_frequently_marked_stem(words: Words, labels: np.ndarray) -> np.ndarray:
    """Return whether each word has a stem labelled toxic in at least 20% of its occurrences."""
    mask = np.zeros(len(labels), bool)
    for stems in _extract_stems(words):
        stem_ids = stems.dictionary_encode().indices.to_numpy()[words.codes]
        mask |= (5 * np.bincount(stem_ids, labels) >= np.bincount(stem_ids))[stem_ids]
    return mask


def _split_words(texts: pa.Array) -> Words:
    return Words.split(texts, WHITESPACE + PUNCTUATION)


def _extract_stems(words: Words) -> list[pa.Array]:
    normalised = pc.utf8_lower(pc.utf8_trim(words.vocabulary, UNICODE_PUNCTUATION))
    return [pc.utf8_slice_codeunits(normalised, 0, length) for length in STEM_LENGTHS]


def _log_evidence(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return, for each text, the log of the surprisal that none of its words are toxic."""
    above_floor = np.flatnonzero(marginals >= NOISE_FLOOR)
    surprisal = -np.log1p(-np.minimum(marginals[above_floor], 1 - 1e-9))
    text_ids = np.searchsorted(words.bounds, above_floor, side="right") - 1
    return np.log(np.bincount(text_ids, surprisal, len(words.bounds) - 1) + NOISE_FLOOR)


def _compute_word_offsets(
    texts: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end offsets within its text, in code points."""
    data, text_offsets = to_bytes_and_offsets(texts)
    continuations = np.flatnonzero(data >> 6 == 0b10)
    starts, ends, text_starts = (
        byte_offsets - np.searchsorted(continuations, byte_offsets)
        for byte_offsets in (words.starts, words.ends, text_offsets)
    )
    base_offsets = text_starts[offsets_to_segment_ids(words.bounds)]
    return starts - base_offsets, ends - base_offsets


def _extract_toxic_spans(
    texts: pa.Array, words: Words, marginals: np.ndarray
) -> list[list[dict]]:
    """Merge each text's adjacent words with marginal >= 0.5 into spans, scored by their maximum."""
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    (starts, ends), is_toxic = _compute_word_offsets(texts, words), marginals >= 0.5
    for word, text in zip(
        np.flatnonzero(is_toxic), offsets_to_segment_ids(words.bounds)[is_toxic]
    ):
        if word == words.bounds[text] or not is_toxic[word - 1]:
            spans[text].append({"start": starts[word], "probability": 0.0})
        span = spans[text][-1]
        span.update(
            end=ends[word], probability=max(span["probability"], marginals[word])
        )
    return spans
