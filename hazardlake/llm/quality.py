"""Quality of texts by a generalised additive model with interactions.

Each feature of a text is cut into bins, and the model is a table of scores per
feature plus a few tables for pairs of features.  Training goes round the
features again and again; each time a shallow tree on one feature, or on one
pair, corrects what all tables together still get wrong, and is added to that
feature's table.  A text's logit is the sum of the entries its bins point to.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.line_quality import labelled_counts
from hazardlake.llm.text_counts import TextCounts, count_text

#: Bins of a single feature, and of each feature of a pair.
BINS, COARSE = 32, 8
FEATURES = (
    "words", "word_length", "distinct", "upper", "symbols", "shouts",
    "digits", "stops", "repeated_lines", "repeated_words", "lines",
)


def text_features(text: TextCounts) -> list[float]:
    """The features of one text, named in FEATURES."""
    if not len(text.lines):
        return [0.0] * len(FEATURES)
    words, chars, distinct, upper, symbols, shouts, digits, stops, repeated = text.totals.tolist()
    return [
        np.log1p(words), chars / words, distinct / words, upper / chars, symbols / chars, shouts / words,
        digits / chars, stops / words, repeated / len(text.lines), text.repeat_words / words,
        len(text.lines) / words,
    ]


@dataclass
class QualityModel:
    """``edges`` cuts each feature into bins.  ``single`` has a row of scores
    per feature; ``double`` a square table for each of ``pairs``."""

    edges: list[np.ndarray]
    single: np.ndarray
    pairs: list[tuple[int, int]]
    double: np.ndarray
    intercept: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        found = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.edges)]
        return np.stack(found, axis=1)

    def logit(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.intercept + self.single[np.arange(len(self.edges)), bins].sum(axis=1)
        for (i, j), table in zip(self.pairs, self.double):
            total += table[bins[:, i] * COARSE // BINS, bins[:, j] * COARSE // BINS]
        return total


def _stump(grad: np.ndarray, hess: np.ndarray, least: float = 3.0) -> tuple[int, float]:
    """Best cut of a row of bins, and its gain; cut 0 means none."""
    left, weight = np.cumsum(grad)[:-1], np.cumsum(hess)[:-1]
    right, rest = grad.sum() - left, hess.sum() - weight
    gain = left**2 / (weight + 1) + right**2 / (rest + 1) - grad.sum() ** 2 / (hess.sum() + 1)
    gain = np.where((weight >= least / 4) & (rest >= least / 4), gain, 0)
    best = int(gain.argmax()) if len(gain) else 0
    return (best + 1, float(gain[best])) if len(gain) and gain[best] > 1e-9 else (0, 0.0)


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int = 2) -> np.ndarray:
    """Scores of a shallow tree on one row of bins."""
    cut, _ = _stump(grad, hess) if depth else (0, 0.0)
    if not cut:
        return np.full(len(grad), grad.sum() / (hess.sum() + 1))
    return np.concatenate([_tree(grad[:cut], hess[:cut], depth - 1), _tree(grad[cut:], hess[cut:], depth - 1)])


def _pair_tree(grad: np.ndarray, hess: np.ndarray) -> tuple[np.ndarray, float]:
    """Scores of a tree that cuts one feature, then the other on either side,
    and its gain over the first cut alone."""
    best, most = np.zeros_like(grad), 0.0
    for cut in range(1, len(grad)):
        table, gain = np.empty_like(grad), 0.0
        for part in (slice(None, cut), slice(cut, None)):
            g, h = grad[part].sum(axis=0), hess[part].sum(axis=0)
            gain += _stump(g, h)[1]
            table[part] = _tree(g, h, 1)
        if gain > most:
            best, most = table, gain
    return best, most


def fit_features(
    features: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 5, rate: float = 0.1
) -> QualityModel:
    """Fit a model in memory; both labels weigh the same."""
    features = features.reshape(-1, len(FEATURES))
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(f, cuts)) if len(f) else np.zeros(0) for f in features.T]
    model = QualityModel(edges, np.zeros((len(edges), BINS)), [], np.zeros((0, COARSE, COARSE)), 0.0)
    if len(set(labels.tolist())) < 2:
        model.intercept = 1.0 if len(labels) == 0 or labels[0] == 1 else -1.0
        return model
    bins = model.bins(features)
    coarse = bins * COARSE // BINS
    weight = (len(labels) / 2 / np.bincount(labels))[labels]
    logit = np.zeros(len(labels))

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logit))
        return weight * (labels - p), weight * p * (1 - p)

    def table(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        place = coarse[:, i] * COARSE + coarse[:, j]
        return tuple(np.bincount(place, s, COARSE**2).reshape(COARSE, COARSE) for s in slopes())

    for _ in range(rounds):
        for i in range(len(edges)):
            grad, hess = (np.bincount(bins[:, i], s, BINS) for s in slopes())
            step = rate * _tree(grad, hess)
            model.single[i] += step
            logit += step[bins[:, i]]
    gains = {p: _pair_tree(*table(*p))[1] for p in combinations(range(len(edges)), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.double = np.zeros((len(model.pairs), COARSE, COARSE))
    for _ in range(rounds // 3):
        for k, (i, j) in enumerate(model.pairs):
            step = rate * _pair_tree(*table(i, j))[0]
            model.double[k] += step
            logit += step[coarse[:, i], coarse[:, j]]
    return model


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    per_label: int = 3000,
    longest: int = 50_000,
) -> QualityModel:
    """Fit a model on a bounded sample of documents labelled 1 (good) or 0: about
    ``per_label`` of each label, chosen by a hash of the id, without those of
    over ``longest`` characters, so that it fits in the memory of one process."""
    texts, marks = labelled_counts(documents, labels, id_col, text_col, label_col, per_label, longest)
    return fit_features(np.array([text_features(t) for t in texts]), np.array(marks, np.int64))


def quality(text: Column, model: QualityModel) -> Column:
    """Probability-like quality of a text column, 0 to 1.  Null and blank texts
    are scored by features that are all zero, like any other text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary()).to_pylist()
        features = np.array([text_features(count_text(t or b"")) for t in raw]).reshape(-1, len(FEATURES))
        return pa.array(1 / (1 + np.exp(-np.clip(model.logit(features), -30, 30))))

    return score(text).alias("quality")
