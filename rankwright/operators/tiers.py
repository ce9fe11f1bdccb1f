"""Natural tiers of scores: the split of each batch that fits its values best."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIER_COLUMNS = "scrape_batch_id string, tier int, min_cents int, max_cents int, institutions long"


def best_breaks(value: np.ndarray, count: np.ndarray, tiers: int) -> list[int]:
    """Where each tier after the first begins, for ascending distinct values.

    The sum of squared differences from the tiers' means is least. Of equally
    good splits the one with the shortest first tier is taken, then second, and
    so on. ``rest[k][i]`` is the least sum for the values from ``i`` in ``k`` tiers.
    """
    m = len(value)
    tiers = min(tiers, m)
    x = value.astype(np.float64) - value.mean()  # near zero, so that squares lose no digits
    n, s, q = (np.concatenate([[0.0], np.cumsum(v)]) for v in (count, count * x, count * x * x))

    def cost(i: int, ends: np.ndarray) -> np.ndarray:
        """Of one tier from value ``i`` up to each of ``ends``."""
        return np.maximum(0.0, q[ends] - q[i] - (s[ends] - s[i]) ** 2 / (n[ends] - n[i]))

    rest = np.full((tiers + 1, m + 1), np.inf)
    rest[0, m] = 0.0
    for k in range(1, tiers + 1):
        for i in range(m - k + 1):
            ends = np.arange(i + 1, m - k + 2)
            rest[k, i] = (cost(i, ends) + rest[k - 1, ends]).min()
    begins, i, slack = [], 0, 1e-10 * (q[m] + 1)
    for k in range(tiers, 1, -1):
        ends = np.arange(i + 1, m - k + 2)
        i = int(ends[np.argmax(cost(i, ends) + rest[k - 1, ends] <= rest[k, i] + slack)])
        begins.append(i)
    return begins


def score_breaks(rankings: DataFrame, tiers: int = 5) -> DataFrame:
    """The ``tiers`` score ranges that fit each batch's overall scores best.

    A batch is first counted by score, so what one task gets is bounded by the
    number of different scores with two decimals, however many rows there are.
    """
    cents = (F.col("overall_score") * 100).cast("int").alias("cents")
    counted = rankings.where(F.col("overall_score").isNotNull()).groupBy("scrape_batch_id", cents).agg(F.count(F.lit(1)).alias("n"))

    def split(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("cents")
        value, count = batch["cents"].to_numpy(), batch["n"].to_numpy()
        begins = [0, *best_breaks(value, count, tiers), len(value)]
        rows = [(batch["scrape_batch_id"].iloc[0], i + 1, value[a], value[b - 1], count[a:b].sum())
                for i, (a, b) in enumerate(zip(begins, begins[1:], strict=False))]
        return pd.DataFrame(rows, columns=["scrape_batch_id", "tier", "min_cents", "max_cents", "institutions"])

    found = counted.groupBy("scrape_batch_id").applyInPandas(split, TIER_COLUMNS)
    score = [(F.col(f"{c}_cents").cast("decimal(9,2)") / 100).cast("decimal(5,2)").alias(f"{c}_score") for c in ("min", "max")]
    return found.select("scrape_batch_id", "tier", *score, "institutions")
