"""Hierarchical language identification: predict the family, then the language within it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from runlore.llm.learning import sample_labelled_documents, minimize
from runlore.llm.texts import (
    lengths_to_offsets,
    select_id_and_text,
    map_texts,
    offsets_to_segment_ids,
)

UNDETERMINED = "und"
SLOT_BITS = 12
MAX_NGRAM_LENGTH = 3

# ISO 639-1 codes by language family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}


@dataclass(frozen=True)
class Tournament:
    """A one-vs-one linear SVM classifier that predicts the class with the most votes."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, cost: float) -> "Tournament":
        """Train one binary SVM per class pair, using only the rows of those two classes."""
        classes = np.unique(labels)
        svm_weights = [
            _fit_svm(features, (labels == a).astype(np.float32) - (labels == b), cost)
            for a, b in combinations(classes, 2)
        ]
        return cls(
            classes, np.array(svm_weights, np.float32).reshape(-1, features.shape[1])
        )

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and that class's lowest pairwise probability."""
        first, second = np.triu_indices(len(self.classes), 1)
        margins = np.full((len(features), len(self.classes), len(self.classes)), np.inf)
        margins[:, first, second] = features @ self.weights.T
        margins[:, second, first] = -margins[:, first, second]
        # Under the squared hinge loss, a margin m estimates the probability (1 + m) / 2.
        min_probs = np.clip((1 + margins.min(axis=2)) / 2, 0, 1)
        predicted = ((margins > 0).sum(axis=2) + min_probs / 2).argmax(axis=1)
        return self.classes[predicted], min_probs[np.arange(len(features)), predicted]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A one-vs-one classifier over language families, plus one within each family."""

    of_families: Tournament
    within: Mapping[str, Tournament]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        max_examples: int = 3000,
        cost: float = 4.0,
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang`` of at most ``max_examples`` documents (16 KB each).

        The sample is balanced across languages. Rows with no id, no language or no letters are
        ignored. A language missing from ``families`` is treated as its own family.
        """
        labels = documents.selectExpr("doc_id", "string(lang) AS label")
        sample = sample_labelled_documents(documents, labels, max_examples).filter(
            r"text RLIKE r'\p{L}'"
        )
        profiles = map_texts(sample, _compute_serialized_profiles, "profile binary")
        examples = profiles.toArrow().sort_by("doc_id")
        features = np.frombuffer(b"".join(examples["profile"].to_pylist()), np.float32)
        features = features.reshape(-1, 1 << SLOT_BITS)
        language = np.array(examples["label"].to_pylist(), object)
        family_by_code = {
            code: name for name, codes in families.items() for code in codes
        }
        family = np.array([family_by_code.get(code, code) for code in language], object)
        language_classifiers = {
            name: Tournament.fit(
                features[family == name], language[family == name], cost
            )
            for name in np.unique(family)
        }
        return cls(Tournament.fit(features, family, cost), language_classifiers)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``family``, ``lang_pred`` and ``score`` (0 to 1), using the full text.

        Every row gets a prediction, including duplicates and rows with a null id; other columns are
        ignored. A text that is null or has no letters gets ``und`` with score 0, as does every text
        if the training set was empty. Tied votes are broken by the larger margin, then by name.
        """
        schema = "family string, lang_pred string, score double"
        return map_texts(select_id_and_text(documents), self._predict, schema)

    def _predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        family, language = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.within:
            features = compute_ngram_profiles(texts)
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            family[has_letters], score[has_letters] = self.of_families.decide(
                features[has_letters]
            )
            for name, classifier in self.within.items():
                in_family = has_letters & (family == name)
                language[in_family], confidence = classifier.decide(features[in_family])
                score[in_family] *= confidence
        return family, language, score


def compute_ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative frequencies of hashed character n-grams.

    Rows have unit L2 norm. Text is lowercased, and each run of non-letter ASCII characters is
    collapsed to one space.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets([*map(len, padded)])
    is_letter = (codepoints > 127) | (
        (codepoints >= ord("a")) & (codepoints <= ord("z"))
    )
    mask = is_letter | np.roll(is_letter, 1)
    mask[offsets[:-1]] = True
    codepoints = (codepoints * is_letter + 1)[mask]
    text_idx = offsets_to_segment_ids(offsets)[mask]

    counts = np.zeros(len(texts) << SLOT_BITS)
    hashes = np.zeros(len(codepoints) + 1, np.uint32)
    for i in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes[:-1] ^ (hashes[:-1] >> 15)) + codepoints[i:]) * 0x9E3779B1
        bins = (text_idx[i:] << SLOT_BITS) + (hashes >> (32 - SLOT_BITS))
        counts += np.bincount(
            bins[text_idx[i:] == text_idx[: len(hashes)]], minlength=len(counts)
        )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True), dtype=np.float32)


def _compute_serialized_profiles(texts: pa.Array) -> list[list[bytes]]:
    return [[profile.tobytes() for profile in compute_ngram_profiles(texts)]]


def _fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss on labels 1 and -1, ignoring rows labelled 0."""
    if not labels.all():
        features, labels = features[labels != 0], labels[labels != 0]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(0, 1 - labels * (features @ weights.astype(np.float32)))
        loss = weights @ weights / 2 + cost * float(slack @ slack)
        return loss, weights - 2 * cost * ((slack * labels) @ features)

    return minimize(objective, features.shape[1], steps=60)
