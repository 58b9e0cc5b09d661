"""Shared classifier utilities: bounded sampling of labelled rows and convex optimisation."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlore.llm.texts import select_id_and_text

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether a row is in ``fold``, by CRC-32 of ``doc_id`` as a string; false for null."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Deterministically sample at most ``limit`` rows of ``doc_id``, ``label`` and ``text``.

    The sample is balanced across labels as far as class sizes allow. Ids are sampled before any
    text is read. Rows with a null id or label are dropped; a duplicated id keeps its maximum label
    and its lexicographically smallest text.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = labels.groupBy("label").count().collect()
    class_size = (
        F.create_map(*map(F.lit, chain(*counts)))[F.col("label")]
        if counts
        else F.lit(0)
    )
    rank_in_label = class_size * F.expr(
        "double(shiftrightunsigned(xxhash64(doc_id), 1))"
    )
    sampled = labels.orderBy(rank_in_label, "doc_id", "label").limit(limit)
    sampled_labels = sampled.groupBy("doc_id").agg(F.max("label").alias("label"))
    joined = select_id_and_text(documents).join(F.broadcast(sampled_labels), "doc_id")
    return joined.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(objective: Objective, dim: int, steps: int = 100) -> np.ndarray:
    """Minimise a smooth convex objective with L-BFGS; it must return its value and gradient."""
    params = np.zeros(dim)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
            if np.abs(step).max() < 1e-12:
                return params
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= 1e-6 * max(abs(loss), 1):
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


@dataclass(frozen=True)
class Calibration:
    """A logistic calibration model that maps raw scores to the log-odds of label 1."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, labels: np.ndarray, *scores: np.ndarray) -> "Calibration":
        """Fit Platt scaling. Label smoothing keeps weights finite; empty input gives log-odds 0."""
        num_pos = labels.sum()
        num_neg = len(labels) - labels.sum()
        targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
        inputs = np.column_stack([*scores, np.ones(len(labels))])

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = inputs @ weights
            loss = (np.logaddexp(0, logits) - targets * logits).sum()
            return loss, (sigmoid(logits) - targets) @ inputs

        weights = minimize(objective, len(scores) + 1)
        return cls(weights[:-1], weights[-1])

    def log_odds(self, *scores: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row of scores."""
        return self.slopes @ np.stack(scores) + self.intercept
