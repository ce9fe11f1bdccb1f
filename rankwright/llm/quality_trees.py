"""Quality rules: gradient-boosted trees over document statistics.

The trees are fitted on labelled documents with monotonic constraints (more
symbols or repetition never raises the score) and flattened into node arrays,
so a batch of documents descends all trees with array look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import bounded_sample
from .statistics import RATIOS, ratios, text_statistics

#: Direction in which a feature may move the score; features not named are free.
MONOTONIC = {"symbols": -1, "dup_lines": -1, "repeat_words": -1}


@dataclass(frozen=True)
class Trees:
    """All trees as node arrays. A leaf has feature -1; children of node ``i``
    are ``left[i]`` and ``left[i] + 1``."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good label for each row of features."""
        node = np.repeat(self.roots[None, :], len(x), axis=0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            f = self.feature[node]
            down = self.left[node] + (x[rows, np.maximum(f, 0)] > self.threshold[node])
            node = np.where(f >= 0, down, node)
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(axis=1))))


def fit_trees(x: np.ndarray, y: np.ndarray, signs: np.ndarray, rounds: int = 40, depth: int = 3,
              rate: float = 0.2, bins: int = 32, least: float = 8.0, prior: float | None = None) -> Trees:
    """Boost logistic-loss trees. ``signs`` holds -1, 0 or 1 per feature.

    A split that would move the score against its feature's sign is not taken,
    and both sides stay on their side of the split's midpoint further down.
    ``prior`` is the share of label 1 outside the sample.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(1) for c in x.T]
    weight = np.ones(len(y))
    if prior is not None and 0 < y.mean() < 1:
        weight = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    mean = np.clip(np.average(y, weights=weight) if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base, feature, threshold, left, value, roots = float(np.log(mean / (1 - mean))), [], [], [], [], []
    margin = np.full(len(y), base)

    def node() -> int:
        for column, v in ((feature, -1), (threshold, 0.0), (left, 0), (value, 0.0)):
            column.append(v)
        return len(feature) - 1

    for _ in range(rounds if len(y) else 0):
        p = 1 / (1 + np.exp(-margin))
        g, h = weight * (y - p), weight * p * (1 - p) + 1e-9
        roots.append(node())
        open_nodes = [(roots[-1], np.arange(len(y)), -np.inf, np.inf, 0)]
        while open_nodes:
            at, rows, low, high, level = open_nodes.pop()
            best = (1e-6, None)
            for f in range(x.shape[1] if level < depth else 0):
                column = np.searchsorted(cuts[f], x[rows, f], side="left")
                gs, hs, ns = (np.bincount(column, w, len(cuts[f]) + 1).cumsum() for w in (g[rows], h[rows], None))
                gl, hl, nl = gs[:-1], hs[:-1], ns[:-1]
                vl, vr = gl / (hl + 1), (gs[-1] - gl) / (hs[-1] - hl + 1)
                gain = gl * vl + (gs[-1] - gl) * vr - gs[-1] ** 2 / (hs[-1] + 1)
                gain[(nl < least) | (ns[-1] - nl < least) | (signs[f] * (vr - vl) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    i = int(gain.argmax())
                    best = (gain[i], (f, cuts[f][i], column <= i, np.clip((vl[i] + vr[i]) / 2, low, high)))
            if best[1] is None:
                value[at] = rate * float(np.clip(g[rows].sum() / (h[rows].sum() + 1), low, high))
                margin[rows] += value[at]
                continue
            f, cut, goes_left, middle = best[1]
            feature[at], threshold[at], left[at] = f, float(cut), node()
            right = node()
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
                int(signs[f]), ((low, high), (low, high)))
            open_nodes += [(left[at], rows[goes_left], *bounds[0], level + 1), (right, rows[~goes_left], *bounds[1], level + 1)]
    return Trees(np.array(roots, dtype=int), np.array(feature, dtype=int), np.array(threshold), np.array(left, dtype=int),
                 np.array(value), base, depth)


STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``__statistics``: counts of the whole text and its feature ratios."""

    @F.pandas_udf(f"{STATISTICS}, ratios array<double>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        found = [text_statistics(t) for t in texts]
        names = [c.split()[0] for c in STATISTICS.split(", ")]
        return pd.DataFrame({n: [getattr(s, n) for s in found] for n in names} | {"ratios": [ratios(s) for s in found]})

    return docs.withColumn("__statistics", measured(F.col(text)))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          rows: int = 2048) -> Trees:
    """Fit the trees on at most ``rows`` labelled documents of each label."""
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where(F.col("label").isin(0, 1))
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    drawn = F.broadcast(bounded_sample(known, "label", "key", rows))
    sample = with_statistics(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(drawn, "key"), "text")
    got = sample.select("key", "label", "__statistics.ratios").orderBy("key", "label").collect()
    x = np.array([r["ratios"] for r in got], dtype=float).reshape(len(got), len(RATIOS))
    signs = np.array([MONOTONIC.get(n, 0) for n in RATIOS])
    prior = shares.get(1, 0) / sum(shares.values()) if shares else None
    return fit_trees(x, np.array([r["label"] for r in got], dtype=float), signs, prior=prior)


def judge(docs: DataFrame, trees: Trees, key: str = "doc_id", text: str = "text",
          least_words: int = 50, most_repeated: float = 0.5, least_score: float = 0.5) -> DataFrame:
    """Per row of ``docs``: key, word and line statistics, ``base_failed``,
    ``kept`` and the trees' ``score``.

    Too short or too repetitive texts fail outright; the rest are kept if the
    trees give them at least ``least_score``. A null or empty text has only
    zeros and fails.
    """

    @F.pandas_udf("double")
    def scored(features: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.array(features.tolist(), dtype=float).reshape(len(features), len(RATIOS))))

    s = F.col("__statistics")
    failed = (s["n_words"] < least_words) | (s["n_repeat_words"] > most_repeated * s["n_words"])
    return with_statistics(docs.select(F.col(key), F.col(text)), text).withColumn("__score", scored(s["ratios"])).select(
        key, *[s[c.split()[0]].alias(c.split()[0]) for c in STATISTICS.split(", ")], failed.alias("base_failed"),
        (~failed & (F.col("__score") >= least_score)).alias("kept"), F.col("__score").alias("score"))
