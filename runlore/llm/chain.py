"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

The score of a labelling is the sum of the unary ``scores`` at its positive positions, plus a
``coupling`` weight for each adjacent pair of positives. With two labels, this is as expressive as a
full transition matrix. Sequences are concatenated, and ``offsets`` gives the start of each; no
transition crosses a sequence boundary.
"""

from dataclasses import dataclass

import numpy as np

from runlore.llm.learning import minimize

# Clip scores to avoid overflow; probabilities are already saturated at this magnitude.
MAX_SCORE = 60.0


@dataclass(frozen=True)
class Posterior:
    """Marginals per position: ``marked`` is P(y[i] = 1), ``paired`` is P(y[i-1] = y[i] = 1)."""

    marked: np.ndarray
    paired: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, coupling: float, offsets: np.ndarray
) -> Posterior:
    """Compute the exact marginals for all sequences."""
    odds = np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE))
    transition = np.full(
        len(scores) + 1, np.exp(np.clip(coupling, -MAX_SCORE, MAX_SCORE))
    )
    transition[offsets] = 1
    ones = np.ones(len(scores))
    forward = _scan(odds * transition[:-1], odds, ones)
    backward = _scan((odds * transition[1:])[::-1], odds[::-1], ones)[::-1]

    prev = np.roll(forward, 1)
    prev[offsets[offsets < len(scores)]] = 0
    pairwise = transition[:-1] * prev * backward
    unary = forward * backward / odds
    return Posterior(
        unary / (1 + unary),
        pairwise / (1 + prev + backward + pairwise),
        np.log1p(forward).sum(),
    )


def _scan(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence ``x = (p x + q) / (r x + 1)`` at each step, starting from 0.

    This is the forward recursion for the odds of a positive label. Two steps compose into one of
    the same form, so a parallel prefix scan solves it in O(log n) array operations.
    """
    if len(p) < 2:
        return q
    (p0, q0, r0), (p1, q1, r1) = (
        [x[i : len(x) - 1 + i : 2] for x in (p, q, r)] for i in (0, 1)
    )
    scale = 1 / (r1 * q0 + 1)
    values = np.empty(len(p))
    values[1::2] = _scan(
        *(x * scale for x in (p1 * p0 + q1 * r0, p1 * q0 + q1, r1 * p0 + r0))
    )
    prev = values[1:-1:2]
    values[0], values[2::2] = q[0], (p[2::2] * prev + q[2::2]) / (r[2::2] * prev + 1)
    return values


@dataclass(frozen=True)
class Chain:
    """Parameters of a linear-chain CRF with one active feature per template at each position."""

    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        dim: int,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float,
    ) -> "Chain":
        """Maximise the log-likelihood of ``labels`` with L2 regularisation strength ``penalty``.

        ``features`` has one row per template, with a feature index below ``dim`` for each position.
        """
        pairs = labels & np.roll(labels, 1)
        pairs[offsets[offsets < len(labels)]] = False

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(params[:dim], *params[dim:])
            scores = np.clip(model.scores(features), -MAX_SCORE, MAX_SCORE)
            posterior = forward_backward(scores, model.coupling, offsets)
            gold_score = (
                scores[labels].sum() + min(model.coupling, MAX_SCORE) * pairs.sum()
            )
            residuals = posterior.marked - labels
            weight_grad = sum(np.bincount(row, residuals, dim) for row in features)
            gradient = np.append(
                weight_grad, [residuals.sum(), posterior.paired.sum() - pairs.sum()]
            )
            loss = posterior.log_partition - gold_score + penalty * (params @ params)
            return loss, gradient + 2 * penalty * params

        params = minimize(objective, dim + 2, steps=60)
        return cls(params[:dim], *params[dim:])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the unary score of the positive label at each position, excluding transitions."""
        return self.weights[features].sum(axis=0) + self.bias
