"""Score document quality by co-training (Blum and Mitchell, 1998) content and metadata views.

Each view encodes a document as a few active feature indices (slots) and classifies it with ridge
regression. Fitting needs only sums over rows, so each round of pseudo-label exchange is a single
aggregation over the corpus, and the texts are read only once.
"""

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlore.frames import stage
from runlore.llm.learning import Calibration, sigmoid
from runlore.llm.texts import (
    Words,
    map_texts,
    offsets_to_segment_ids,
    to_bytes_and_offsets,
)
from runlore.operators.joins import lookup_join

VIEWS = ("content", "metadata")
SLOTS = 512
BINS = 32
# L2 penalties on each weight and on the difference between adjacent bins of a feature.
RIDGE, SMOOTHING = 0.3, 2.0
# Number of folds of labelled documents; one is held out of training to calibrate the views.
CALIBRATION_FOLDS = 4
# Byte classes whose frequencies are used as features; all other bytes form one more class.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    "!?",
    "\"'():;-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)

Rows = pa.RecordBatch | pa.Table
Teacher = Callable[[pa.RecordBatch], Sequence[np.ndarray]]


def page_metadata() -> list[Column]:
    """Return the default metadata features: source, language, size, layout and title style."""
    title = r"substring_index(text, '\n', 1)"
    n_lines = r"(1 + regexp_count(text, '\n'))"
    fields = [
        "source",
        "lang",
        "floor(2 * log2(n_chars))",
        f"floor(2 * log2({n_lines}))",
        f"floor(4 * log2(n_chars / {n_lines}))",
        rf"{title} RLIKE r'\p{{Ll}}'",
        rf"regexp_extract({title}, r'[^\p{{L}}\p{{N}}\s.,]', 0)",
    ]
    return [F.expr(field) for field in fields]


@dataclass(frozen=True)
class View:
    """One view's classifier, with the calibration that maps its output to log-odds."""

    name: str
    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def solve(cls, name: str, moments: np.ndarray, holdout: Rows) -> "View":
        """Fit the weights from ``_compute_moments`` output and calibrate on held-out rows."""
        weights = np.linalg.solve(
            moments[:SLOTS] + _build_penalty_matrix(name), moments[SLOTS]
        )
        raw_scores = weights[_slots(holdout, name)].sum(axis=1)
        return cls(
            name, weights, Calibration.fit(_has_positive_target(holdout), raw_scores)
        )

    def log_odds(self, rows: Rows) -> np.ndarray:
        """Return the log-odds that each row is high quality."""
        return self.calibration.log_odds(
            self.weights[_slots(rows, self.name)].sum(axis=1)
        )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] | None = None,
    exchanges: int = 3,
    confidence: float = 0.95,
    max_calibration_rows: int = 20_000,
) -> DataFrame:
    """Return ``content_score``, ``metadata_score`` and combined ``score`` (0 to 1) by ``doc_id``.

    ``labels`` gives ``quality`` (1 is good) for a subset of ids, and ``metadata`` lists categorical
    expressions over ``documents``. In each of ``exchanges`` rounds, a view is refitted on the labels
    and on every unlabelled document the other view predicts with at least ``confidence``, unless it
    is itself more confident of the opposite. Pseudo-labels get at most half the total weight of the
    labels. Calibration and the final ensemble use at most ``max_calibration_rows`` labelled rows.

    Every row is scored, including duplicates and rows with a null id. Null text is treated as empty,
    null metadata is its own category, and other columns are ignored. Null labels are dropped, and
    conflicting labels resolve to the lowest. Without labels, every score is 0.5.
    """
    features = stage(_extract_features(documents, labels, metadata or page_metadata()))
    is_holdout = f"pmod(xxhash64(doc_id), {CALIBRATION_FOLDS}) = 0"
    holdout = features.filter(f"target != 0 AND {is_holdout}").orderBy(
        F.xxhash64("doc_id")
    )
    holdout = holdout.limit(max_calibration_rows).toArrow()

    def fit_views(moments: Sequence[np.ndarray]) -> list[View]:
        return [View.solve(name, sums, holdout) for name, sums in zip(VIEWS, moments)]

    labelled_moments = _compute_moments(
        features.filter(f"target != 0 AND NOT {is_holdout}"),
        lambda batch: [batch["target"].to_numpy()] * len(VIEWS),
    )
    views = fit_views(labelled_moments)
    for _ in range(exchanges):
        pseudo_moments = _compute_moments(
            features.filter("target = 0"), make_co_training_teacher(views, confidence)
        )
        pseudo_weights = [
            min(1, m.trace() / 2 / max(p.trace(), 1))
            for m, p in zip(labelled_moments, pseudo_moments)
        ]
        views = fit_views(
            [
                m + weight * p
                for m, weight, p in zip(
                    labelled_moments, pseudo_weights, pseudo_moments
                )
            ]
        )
    ensemble = Calibration.fit(
        _has_positive_target(holdout), *(view.log_odds(holdout) for view in views)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [view.log_odds(batch) for view in views]
            scores = map(sigmoid, [*logits, ensemble.log_odds(*logits)])
            names = ["doc_id", "content_score", "metadata_score", "score"]
            yield pa.record_batch([batch["doc_id"], *scores], names)

    schema = "doc_id bigint, content_score double, metadata_score double, score double"
    return features.mapInArrow(score_partition, schema)


def make_co_training_teacher(views: Sequence[View], confidence: float) -> Teacher:
    """Return a function giving each view the other's pseudo-labels: 1 good, -1 bad, 0 abstain."""
    logit_threshold = math.log(confidence / (1 - confidence))

    def assign_pseudo_labels(batch: pa.RecordBatch) -> list[np.ndarray]:
        logits = np.array([view.log_odds(batch) for view in views])
        is_accepted = (np.abs(logits) >= logit_threshold) & (
            logits * logits.sum(axis=0) > 0
        )
        return list(reversed(np.sign(logits) * is_accepted))

    return assign_pseudo_labels


def _extract_features(
    documents: DataFrame, labels: DataFrame, metadata: Sequence[Column]
) -> DataFrame:
    """Return each row's feature indices for both views and ``target``: 1, -1, or 0 if unlabelled."""
    slots = [F.pmod(F.hash(F.lit(i), field), SLOTS) for i, field in enumerate(metadata)]
    with_metadata = documents.select(
        F.expr("bigint(doc_id) AS doc_id"), "text", F.array(*slots).alias("metadata")
    )
    features = stage(
        map_texts(
            with_metadata,
            lambda texts: [list(_extract_content_features(texts))],
            "content array<int>",
        )
    )
    labels_by_doc = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    targets = stage(labels_by_doc.agg(F.expr("if(min(quality) = 1, 1, -1) AS target")))
    return lookup_join(features, targets, ["doc_id"], "content", "left").fillna(
        {"target": 0}
    )


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return one feature index for each byte and word ratio of a text, binned by log-odds."""
    n_texts, (data, offsets) = len(texts), to_bytes_and_offsets(texts)
    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.int64)
    for class_id, chars in enumerate(BYTE_CLASSES, 1):
        byte_to_class[list(chars.encode())] = class_id
    class_counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_classes + byte_to_class[data],
        minlength=n_texts * n_classes,
    )

    words = Words.split(pc.ascii_lower(texts))
    text_ids = offsets_to_segment_ids(words.bounds)
    vocab_size = max(1, len(words.vocabulary))
    word_keys = text_ids * vocab_size + words.codes
    unique_keys, term_freqs = np.unique(word_keys, return_counts=True)
    max_term_freq = np.zeros(n_texts, np.int64)
    np.maximum.at(max_term_freq, unique_keys // vocab_size, term_freqs)
    bigrams = np.sort(
        (word_keys[:-1] * vocab_size + words.codes[1:])[text_ids[:-1] == text_ids[1:]]
    )
    repeated_bigrams = bigrams[1:][bigrams[1:] == bigrams[:-1]] // vocab_size**2
    consecutive_repeats = text_ids[1:][word_keys[1:] == word_keys[:-1]]

    n_bytes = np.diff(offsets)
    n_words = np.diff(words.bounds)
    events = unique_keys // vocab_size, repeated_bigrams, consecutive_repeats
    word_stats = [
        np.bincount(event_text_ids, minlength=n_texts) for event_text_ids in events
    ]
    fractions = [
        (count, n_bytes)
        for count in (*class_counts.reshape(n_texts, n_classes).T, n_words)
    ]
    fractions += [
        (count, n_words) for count in (*word_stats, np.maximum(max_term_freq - 1, 0))
    ]
    ratios = np.array([count / np.maximum(total, 1) for count, total in fractions]).T
    logits = np.log((ratios + 1e-3) / (1 - ratios + 1e-3))
    bins = np.clip(2 * logits + BINS / 2, 0, BINS - 1).astype(np.int32)
    return bins + BINS * np.arange(len(fractions), dtype=np.int32)


def _build_penalty_matrix(view: str) -> np.ndarray:
    """Build the penalty matrix. Content bins are ordered, so unseen bins follow adjacent ones."""
    differences = np.diff(np.eye(SLOTS), axis=0)[np.arange(1, SLOTS) % BINS > 0]
    roughness = differences.T @ differences if view == "content" else np.eye(SLOTS)
    return RIDGE * np.eye(SLOTS) + SMOOTHING * roughness


def _compute_moments(features: DataFrame, teacher: Teacher) -> np.ndarray:
    """Return each view's Gram matrix X^T X stacked on X^T y, over rows with a nonzero target."""
    shape = (len(VIEWS), SLOTS + 1, SLOTS)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            for name, targets, sums in zip(VIEWS, teacher(batch), totals):
                slots = _slots(batch, name)[targets != 0]
                cooccurrences = (slots[:, :, None] * SLOTS + slots[:, None, :]).ravel()
                sums[:SLOTS] += np.bincount(
                    cooccurrences, minlength=SLOTS**2
                ).reshape(SLOTS, SLOTS)
                slot_targets = np.repeat(targets[targets != 0], slots.shape[1])
                sums[SLOTS] += np.bincount(slots.ravel(), slot_targets, SLOTS)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "part": totals.ravel()[cells]})

    partial_sums = features.mapInArrow(aggregate_partition, "cell bigint, part double")
    summed = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    cells = summed["cell"].to_numpy()
    totals = summed["total"].to_numpy()
    return np.bincount(cells, totals, math.prod(shape)).reshape(shape)


def _slots(rows: Rows, view: str) -> np.ndarray:
    slots = pc.list_flatten(rows[view]).to_numpy()
    return slots.reshape(len(rows), len(slots) // max(1, len(rows)))


def _has_positive_target(rows: Rows) -> np.ndarray:
    return rows["target"].to_numpy() > 0
