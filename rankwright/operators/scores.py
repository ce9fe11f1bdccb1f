"""Score processing: fill, rescale per snapshot, band, and outlier flags."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import SCORE_COLUMNS

# Score bands on the rescaled overall score: (lower, upper] -> label.
BANDS = [(0, 30, "Poor"), (30, 50, "Fair"), (50, 70, "Good"), (70, 90, "Very Good"), (90, 100, "Excellent")]


def fill_scores(df: DataFrame, columns: list[str] = SCORE_COLUMNS) -> DataFrame:
    """Each present score column as a double, missing values as 0.0; other
    columns (rank included) unchanged."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in present})


def normalize_scores(df: DataFrame, group_cols: list[str] | None = None, columns: list[str] = SCORE_COLUMNS) -> DataFrame:
    """Rescale each score column so that the best row of each group scores 100.

    Runs after :func:`fill_scores`. With column maximum ``m > 0`` a value
    becomes ``x / m * 100`` rounded half-even to one decimal; otherwise it stays.
    The maxima are one small aggregate per group (map-side combined) joined
    back on the group key, so a large snapshot is never held by one task.
    """
    present = [c for c in columns if c in df.columns]
    group_cols = list(group_cols or [])
    maxima = [F.max(c).alias(f"_max_{c}") for c in present]
    if group_cols:
        m = df.groupBy(*group_cols).agg(*maxima)
        cond = [df[c].eqNullSafe(m[c]) for c in group_cols]
        joined = df.join(m, on=cond, how="left").drop(*[m[c] for c in group_cols])
    else:
        joined = df.crossJoin(F.broadcast(df.agg(*maxima)))
    out = joined.withColumns({c: rescale(F.col(c), F.col(f"_max_{c}")) for c in present})
    return out.drop(*[f"_max_{c}" for c in present])


def rescale(x: Column, m: Column) -> Column:
    return F.when(m > 0, F.bround(x / m * 100, 1)).otherwise(x)


def score_category(score: Column) -> Column:
    """Band a rescaled score; 0, null and values outside (0, 100] have no band."""
    out = None
    for lo, hi, label in BANDS:
        cond = (score > lo) & (score <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def score_outliers(df: DataFrame, group_col: str = "scrape_batch_id", threshold: float = 3.0,
                   columns: list[str] = SCORE_COLUMNS, id_col: str = "id") -> DataFrame:
    """Rows whose score lies more than ``threshold`` sample standard deviations
    from its group's mean, one row per (row, score column)."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    )
    long = df.select(id_col, group_col, stack.alias("s")).select(id_col, group_col, "s.column", "s.value")
    long = long.where(F.col("value").isNotNull())
    stats = long.groupBy(group_col, "column").agg(F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd"))
    stats = stats.where(F.col("_sd").isNotNull() & (F.col("_sd") != 0))
    j = long.join(stats, on=[group_col, "column"], how="inner")
    z = (F.col("value") - F.col("_mean")) / F.col("_sd")
    return j.where(F.abs(z) > threshold).select(id_col, group_col, "column", "value", z.alias("z"))


def _least_squares(sums: list[int], n_columns: int) -> list[float] | None:
    """Solve the normal equations exactly; None if they have no unique solution."""
    width = n_columns + 1
    rows = [[Fraction(v) for v in sums[i : i + width]] for i in range(0, len(sums), width)]
    for i in range(n_columns):
        pivot = next((r for r in range(i, n_columns) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(n_columns):
            if r != i and rows[r][i]:
                rows[r] = [a - rows[r][i] * b for a, b in zip(rows[r], rows[i], strict=True)]
    return [float(r[-1]) for r in rows]


def estimated_overall_scores(df: DataFrame) -> DataFrame:
    """Overall scores of rows without one, estimated from their component scores.

    Each batch has its own least-squares fit over its complete rows. Spark adds
    up the products of the scores in hundredths, as whole numbers; the few sums
    per batch are then solved exactly, so an undetermined fit is recognised as
    one and gives no estimate.
    """
    target, *parts = SCORE_COLUMNS
    cents = [F.lit(1).cast("long"), *[(F.col(c) * 100).cast("long") for c in (*parts, target)]]
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in SCORE_COLUMNS])
    n = len(parts) + 1
    products = [F.sum(a * b) for a in cents[:n] for b in cents]

    @F.pandas_udf("array<double>")
    def solved(sums: pd.Series) -> pd.Series:
        return pd.Series([_least_squares([int(v) for v in s], n) for s in sums], dtype=object)

    models = df.where(complete).groupBy("scrape_batch_id").agg(F.count("*").alias("training_rows"), F.array(*products).alias("s"))
    models = models.select(F.col("scrape_batch_id").alias("_batch"), "training_rows", solved("s").alias("w"))
    open_rows = df.where(F.col(target).isNull()).join(models, F.col("scrape_batch_id").eqNullSafe(F.col("_batch")), "left")
    value = reduce(lambda a, b: a + b, [F.col(c).cast("double") * F.col("w")[i + 1] for i, c in enumerate(parts)], F.col("w")[0] / 100)
    bounded = F.when(value.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(100.0), value)))
    return open_rows.select("id", "scrape_batch_id", bounded.alias("estimate"), F.coalesce("training_rows", F.lit(0)).alias("training_rows"))
