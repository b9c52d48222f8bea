"""A quality score by a linear classifier on naive Bayes features.

Features are indicators of the two- and three-byte strings of a text, each scaled by its
log-count ratio between the classes (Wang and Manning 2012). A linear hinge-loss model is
fitted to them by dual coordinate descent (Hsieh et al. 2008), and its margins are turned into
probabilities on texts that it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .labelled import fit_logistic, labelled_sample, probability, scored
from .texts import mixed, text_chunks

PAIRS = 1 << 16
FEATURES = PAIRS + (1 << 17)
# Labelled texts used for fitting, at most.
TRAINING_ROWS = 4000
THRESHOLD = 0.3


def present_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the distinct indices of its two- and three-byte strings."""
    last = np.zeros(FEATURES, np.int32)
    for _, data, offsets in text_chunks(texts):
        codes = data.astype(np.int64)
        pairs = codes[:-1] << 8 | codes[1:]
        threes = (pairs[:-1] << 8 | codes[2:]).astype(np.uint64)
        threes = PAIRS + (mixed(threes) % np.uint64(FEATURES - PAIRS)).astype(np.int64)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            found = np.concatenate([pairs[a:max(a, b - 1)], threes[a:max(a, b - 2)]])
            places = np.arange(len(found), dtype=np.int32)
            last[found] = places
            yield found[last[found] == places].astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Each feature's log ratio between its shares of the two classes' indicators."""
    shares = []
    for label in (1, 0):
        parts = [row for row, y in zip(rows, labels) if y == label]
        counts = smoothing + np.bincount(np.concatenate(parts) if parts else np.zeros(0, np.int64), minlength=FEATURES)
        shares.append(np.log(counts / counts.sum()))
    return shares[0] - shares[1]


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, cost: float = 1.0,
              passes: int = 12, seed: int = 5) -> np.ndarray:
    """Weights of a linear model with hinge loss, one dual variable updated at a time."""
    signs, duals, weights = 2.0 * labels - 1, np.zeros(len(rows)), np.zeros(FEATURES + 1)
    norms = [float(v @ v) + 1 for v in values]
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1
            new = min(max(duals[i] - slope / norms[i], 0.0), cost)
            step = (new - duals[i]) * signs[i]
            if step:
                duals[i] = new
                weights[rows[i]] += step * values[i]
                weights[-1] += step
    return weights


class QualityModel:
    """Scores texts: probability that a text's quality label is 1."""

    def __init__(self, texts: pa.Array, labels: np.ndarray) -> None:
        rows = list(present_features(texts))
        fit = np.arange(len(rows)) % 5 > 0
        self.ratios = log_count_ratios([r for r, f in zip(rows, fit) if f], labels[fit])
        values = [self._values(r) for r in rows]
        chosen = np.flatnonzero(fit)
        self.weights = fit_hinge([rows[i] for i in chosen], [values[i] for i in chosen], labels[chosen])
        self.scale = (1.0, 0.0)
        margins = np.array([self.weights[r] @ v + self.weights[-1] for r, v in zip(rows, values)])
        if (~fit).any():
            self.scale = fit_logistic(margins[~fit], labels[~fit])
        self.products = self.ratios * self.weights[:-1]

    def _values(self, row: np.ndarray) -> np.ndarray:
        values = self.ratios[row]
        return values / max(float(np.sqrt(values @ values)), 1e-9)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        margins = []
        for row in present_features(texts):
            values = self.ratios[row]
            margins.append(self.products[row].sum() / max(float(np.sqrt(values @ values)), 1e-9))
        return probability(np.array(margins) + self.weights[-1], self.scale)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """``id_col, held_out, score, predicted`` for every row of ``docs``.

    Null texts score like empty ones; without any labels every score is 0.5.
    """
    model = QualityModel(*labelled_sample(docs, labels, label_col, TRAINING_ROWS, id_col, text_col))
    return scored(docs, model, THRESHOLD, id_col, text_col)
