"""Quality classifier: a factorisation machine over hashed words, structure
statistics and metadata.

Every pair of features interacts through the product of their low-rank
factors. The sum over all pairs is half the difference between the squared sum
and the sum of squares, so scoring takes time linear in the features present.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bounded_sample
from .statistics import RATIOS, ratios, text_statistics

WORD_BUCKETS = 1 << 13
#: Steps into which a statistic is cut, and the width of a step.
STEPS = 16
WIDTHS = dict(zip(RATIOS, (1.0, 1.0, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1), strict=True))
SIZE = WORD_BUCKETS + STEPS * (len(RATIOS) + 1)


def features(text: str | None, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of a document's features: its words as a vector of
    length 1, and one position per statistic and for the size on record."""
    words = Counter((text or "").encode("utf-8", "replace").split())
    bucket = np.fromiter(map(zlib.crc32, words), dtype=np.int64, count=len(words)) % WORD_BUCKETS
    total = np.bincount(bucket, np.fromiter(words.values(), dtype=float, count=len(words)), WORD_BUCKETS)
    at = np.flatnonzero(total)
    step = [int(min(STEPS - 1, max(0.0, r / w))) for r, w in zip(ratios(text_statistics(text)), WIDTHS.values(), strict=True)]
    size = 0 if n_chars is None or not n_chars >= 0 else min(STEPS - 1, 1 + int(np.log2(n_chars + 1) / 2))
    rest = WORD_BUCKETS + STEPS * np.arange(len(step) + 1) + [*step, size]
    norm = np.sqrt((total[at] ** 2).sum()) or 1.0
    return np.concatenate([at, rest]), np.concatenate([total[at] / norm, np.ones(len(rest))])


@dataclass(frozen=True)
class Machine:
    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def margin(self, at: np.ndarray, value: np.ndarray) -> float:
        v = self.factor[at] * value[:, None]
        return float(self.bias + self.weight[at] @ value + 0.5 * (v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())

    def score(self, at: np.ndarray, value: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(at, value), -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, prior: float, rank: int = 8,
        epochs: int = 6, rate: float = 0.1, shrink: float = 1e-4, seed: int = 0) -> Machine:
    """Adaptive-gradient descent on the logistic loss, one document at a time.
    Rows are weighted so that label 1 has the share ``prior``."""
    draw = np.random.default_rng(seed)
    weight, factor = np.zeros(SIZE), draw.normal(0, 0.01, (SIZE, rank))
    seen_w, seen_f = np.full(SIZE, 1e-2), np.full((SIZE, rank), 1e-2)
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    bias, share = float(np.log(prior / (1 - prior))), float(labels.mean()) if len(labels) else 0.5
    importance = (prior / max(share, 1e-3), (1 - prior) / max(1 - share, 1e-3))
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            at, x = rows[i]
            v = factor[at] * x[:, None]
            total = v.sum(axis=0)
            margin = bias + weight[at] @ x + 0.5 * (total**2 - (v**2).sum(axis=0)).sum()
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]) * importance[0 if labels[i] else 1]
            gw = error * x + shrink * weight[at]
            gf = error * (x[:, None] * total - v * x[:, None]) + shrink * factor[at]
            seen_w[at] += gw**2
            seen_f[at] += gf**2
            weight[at] -= rate * gw / np.sqrt(seen_w[at])
            factor[at] -= rate * gf / np.sqrt(seen_f[at])
    return Machine(bias, weight, factor)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", size: str = "n_chars",
          label: str = "quality", rows: int = 1536) -> Machine:
    """Fit the machine on at most ``rows`` labelled documents of each label."""
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where(F.col("label").isin(0, 1))
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    drawn = F.broadcast(bounded_sample(known, "label", "key", rows))

    @F.pandas_udf("at array<int>, value array<float>")
    def extracted(texts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features(t, s) for t, s in zip(texts, sizes, strict=True)], columns=["at", "value"])

    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(size).alias("size")).join(drawn, "key")
    got = sample.select("key", "label", extracted("text", F.col("size").cast("double")).alias("x")).orderBy("key", "label").collect()
    return fit([(np.array(r["x"]["at"]), np.array(r["x"]["value"])) for r in got],
               np.array([r["label"] for r in got], dtype=float), shares.get(1, 0) / max(1, sum(shares.values())))


def quality(machine: Machine, text: str = "text", size: str = "n_chars") -> Column:
    """The probability that a document is good, from its whole text and recorded
    size; null and empty texts are scored by their statistics (all zero)."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([machine.score(*features(t, s)) for t, s in zip(texts, sizes, strict=True)], dtype=float)

    return scored(F.col(text), F.col(size).cast("double"))
