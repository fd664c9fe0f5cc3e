"""A quality classifier as a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, and a few pairs of features have a table
over both.  The tables are learnt by boosting shallow trees on one feature after the other,
in cycles, so each table shows what its feature adds to the score.  Scoring a document means
finding its bins and adding up table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "word_length", "symbols", "capitals", "digits", "punctuation", "exclamations",
    "distinct_words", "short_words", "repeated_lines", "words_per_line", "odd_endings",
)
#: Labelled documents that the model is fitted on at most, the lowest by a hash of their id.
SAMPLE = 20000
BINS, PAIRS, CYCLES, RATE, PENALTY = 32, 6, 150, 0.1, 5.0

_CLASSES = np.zeros((256, 5))
for _n, _signs in enumerate((b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!")):
    _CLASSES[list(_signs), _n] = 1


def features(text: str | None) -> list[float]:
    """The features of a whole text; zeros for null and empty ones."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    if not words:
        return [0.0] * len(FEATURES)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / len(data)
    n, letters = len(words), sum(map(len, words))
    return [
        np.log(n), letters / n, *shares,
        len(set(words)) / n, sum(len(w) < 4 for w in words) / n, 1 - len(set(lines)) / len(lines), np.log(n / len(lines)),
        sum(w[-1] < 48 for w in words) / n,
    ]


@dataclass
class Additive:
    """Bin edges per feature, and a table for each single feature and each pair."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, rows.T)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(rows)
        total = self.base + sum((table[tuple(bins[i] for i in key)] for key, table in self.tables.items()), np.zeros(len(rows)))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + PENALTY)


def _tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best tree with one cut on each axis of a histogram."""
    axes = range(gradient.ndim)
    below = [gradient, weight]
    for axis in axes:
        below = [np.cumsum(x, axis=axis) for x in below]
    parts: list[tuple[np.ndarray, np.ndarray]] = [(below[0], below[1])]
    for axis in axes:  # each cut splits every part in a lower and an upper one
        parts = [half for g, w in parts for half in ((g, w), tuple(np.take(x, [-1], axis=axis) - x for x in (g, w)))]
    gains = sum(_gain(g, w) for g, w in parts)
    cut = np.unravel_index(int(gains.argmax()), gains.shape)
    steps = np.zeros_like(gradient)
    for part, (g, w) in enumerate(parts):
        at = tuple(c if g.shape[a] > 1 else 0 for a, c in enumerate(cut))
        upper = [part >> (gradient.ndim - 1 - a) & 1 for a in axes]
        steps[tuple(slice(c + 1, None) if u else slice(None, c + 1) for c, u in zip(cut, upper))] = g[at] / (w[at] + PENALTY)
    return float(gains.max()), steps


def fit_additive(rows: np.ndarray, labels: np.ndarray, cycles: int = CYCLES, pairs: int = PAIRS) -> Additive:
    """Boosts one shallow tree per feature in each cycle, then does the same for the best pairs."""
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for x in rows.T]
    model = Additive(edges)
    if not len(labels):
        return model
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model.base = float(np.log(share / (1 - share)))
    bins, total = model.bins(rows), np.full(len(rows), model.base)

    def histograms(key: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        shape = tuple(len(edges[i]) + 1 for i in key)
        cell, chance = np.ravel_multi_index(tuple(bins[i] for i in key), shape), 1 / (1 + np.exp(-total))
        return tuple(np.bincount(cell, x, int(np.prod(shape))).reshape(shape) for x in (labels - chance, chance * (1 - chance)))

    def boost(keys: list[tuple[int, ...]]) -> None:
        for _ in range(cycles):
            for key in keys:
                steps = RATE * _tree(*histograms(key))[1]
                model.tables[key] = model.tables.get(key, 0) + steps
                total[:] += steps[tuple(bins[i] for i in key)]

    boost([(i,) for i in range(len(edges))])
    ranked = sorted(combinations(range(len(edges)), 2), key=lambda key: -_tree(*histograms(key))[0])
    boost(ranked[:pairs])
    return model


def feature_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def column(texts: pd.Series) -> pd.Series:
        return texts.map(features, na_action=None)

    return column(text)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, text: str = "text", doc_id: str = "doc_id") -> Additive:
    """Learns from the documents that ``labels`` (doc_id, label 0 or 1) names, at most ``sample`` of them."""
    chosen = labels.where(F.col("label").isNotNull() & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(F.min("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64(doc_id), doc_id).limit(sample)
    table = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).select(feature_column(F.col(text)).alias("x"), "label").toPandas()
    rows = np.array(table["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive(rows, table["label"].to_numpy(float))


def quality_score(text: Column, model: Additive) -> Column:
    """Probability that a text is of good quality."""

    @F.pandas_udf("double")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([features(x) for x in texts], float).reshape(-1, len(FEATURES))))

    return column(text)
