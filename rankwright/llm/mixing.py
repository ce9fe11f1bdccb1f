"""Mixing a corpus to target domain weights with soft membership.

A classifier fitted on a labelled table gives every document a probability for
each domain, so a document may count towards several. Projected-gradient least
squares then fits a nonnegative rate per document (how often it is to appear)
such that the expected tokens of every domain match the targets. All of it is
DataFrame code; only one number per domain and step reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import let
from .common import bounded_sample, store

#: Posteriors are rounded to so many decimals; documents with equal posteriors get equal rates.
DECIMALS = 3
#: Word evidence is stored in steps of 1/64.
STEP = 64


@dataclass(frozen=True)
class DomainModel:
    """Log odds of each domain against the first one: ``prior`` for a document
    without any telling word, and what each of those adds. ``word`` holds their
    hashes, each at its remainder by the table's size, and 0 elsewhere."""

    domains: list[str]
    prior: list[float]
    word: list[int]
    evidence: list[list[int]]


def words_of(text: str) -> Column:
    """White-space separated words; null has none."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), "")


def marks(words: Column) -> Column:
    """Hashes of the words and of their last two characters, which tell
    decorated or shouted text."""
    return F.concat(F.transform(words, lambda w: F.xxhash64(w)),
                    F.transform(words, lambda w: F.xxhash64(F.right(w, F.lit(2)), F.lit(2))))


def train(docs: DataFrame, labelled: DataFrame, domains: list[str], key: str = "doc_id", text: str = "text",
          domain: str = "domain", rows: int = 2048, slots: int = 8192) -> DomainModel:
    """Fit word evidence on at most ``rows`` labelled documents per domain.

    ``labelled`` has the document key and its domain; rows with nulls or with a
    domain outside ``domains`` are ignored. A bucket counts, by its presence or
    absence in a document, if its odds are over four standard errors higher than
    in the first domain, which is the one without marks of its own; rare words
    then add no noise. Shares of the whole labelled table give the prior.
    """
    known = labelled.select(F.col(key).alias("key"), F.col(domain).alias("domain")).where(F.col("domain").isin(domains))
    shares = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    drawn = bounded_sample(known, "domain", "key", rows)
    texts = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key")
        .dropDuplicates(["domain", "text"])  # copies would make chance words look telling
    )
    held = {r["domain"]: r["count"] for r in texts.groupBy("domain").count().collect()}
    counts = [F.count(F.when(F.col("domain") == d, 1)) for d in domains]
    # With fewer documents than this a word can't be telling; the sample bounds the rest.
    counted = (
        texts.select("domain", F.explode(F.array_distinct(marks(words_of("text")))).alias("word"))
        .groupBy("word").agg(F.array(*counts).alias("n")).where(F.size(F.filter("n", lambda n: n > 8)) > 0).collect()
    )
    found = sorted((r["word"], r["n"]) for r in counted)
    n = np.array([x for _, x in found], dtype=float).reshape(len(found), len(domains)) + 1
    share = n / (np.array([held.get(d, 0) for d in domains]) + 2)
    odds = np.log(share / (1 - share))
    odds -= odds[:, :1]
    telling = odds > 4 * np.sqrt(1 / n + 1 / n[:, :1])
    odds, absent = np.where(telling, odds, 0), np.where(telling, np.log((1 - share) / (1 - share[:, :1])), 0)
    word, evidence = [0] * slots, [[0] * slots for _ in domains[1:]]
    used = np.zeros(len(found), dtype=bool)
    for i in np.argsort(-odds.max(axis=1), kind="stable") if len(found) else []:
        at = found[i][0] % slots
        if telling[i].any() and not word[at]:  # of two words with one remainder the more telling stays
            word[at], used[i] = found[i][0], True
            for k, row in enumerate(evidence):
                row[at] = round(odds[i, k + 1] * STEP)
    labels = sum(shares.values()) + len(domains)
    prior = [math.log((shares.get(d, 0) + 1) / labels) + float(absent[used, k].sum()) for k, d in enumerate(domains)]
    return DomainModel(domains, prior, word, evidence)


def constant(values: list[int]) -> Column:
    """An array that Spark folds into a constant."""
    return F.expr(f"array({','.join(map(str, values))})")


def evidence(row: list[int]) -> Column:
    """Sum of the table row's values over the document's telling words."""
    table, slots = constant(row), F.lit(len(row))
    return F.aggregate("__known", F.lit(0).cast("long"), lambda a, h: a + F.get(table, F.pmod(h, slots).cast("int")))


def with_posteriors(docs: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """Add ``__tokens`` (words of the whole text) and ``__share``, an array with
    the probability of each domain."""
    slots, word = F.lit(len(model.word)), F.expr(f"array({','.join(f'{w}L' if w > -2**63 else '0L' for w in model.word)})")
    known = F.array_distinct(F.filter(marks(F.col("__words")), lambda h: F.get(word, F.pmod(h, slots).cast("int")) == h))
    scores = [F.lit(model.prior[0])]
    for prior, row in zip(model.prior[1:], model.evidence, strict=True):
        scores.append(F.lit(prior) + evidence(row) / STEP)
    top = F.array_max("__score")
    odds = F.transform("__score", lambda s: F.exp(s - top))
    total = F.aggregate("__odds", F.lit(0.0), lambda a, x: a + x)
    return (
        docs.withColumn("__words", words_of(text))
        .withColumns({"__tokens": F.size("__words").cast("long"), "__known": known})
        .drop("__words").withColumn("__score", F.array(*scores)).withColumn("__odds", odds)
        .withColumn("__share", F.transform("__odds", lambda x: F.round(x / total, DECIMALS)))
        .drop("__known", "__score", "__odds")
    )


def number_list(values: list[float]) -> str:
    return ",".join(f"{v!r}D" for v in values)


def rate(steps: list[list[float]]) -> Column:
    """A document's rate after the given gradient steps: it starts at 1, each
    step moves it against the errors of its domains, and it never falls below 0."""
    if not steps:
        return F.lit(1.0)
    table = F.expr(f"array({','.join(f'array({number_list(e)})' for e in steps)})")

    def along(share: Column, errors: Column) -> Column:
        return F.aggregate(F.zip_with(share, errors, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)

    # Bound once: Spark would else work out the document's probabilities again for every step.
    return let(F.col("__share"), lambda share: F.aggregate(
        table, F.lit(1.0), lambda r, errors: F.greatest(F.lit(0.0), r - along(share, errors))))


def fit_rates(scored: DataFrame, weights: Mapping[str, float], model: DomainModel, total: float | None = None,
              keep: str | None = None, tolerance: float = 1e-3, most_steps: int = 30) -> list[list[float]]:
    """Gradient steps after which expected domain tokens match the targets.

    The targets are ``weights`` (made to add up to 1) of ``total`` tokens; by
    default as many as the corpus has or, with ``keep``, as many as leave that
    domain at its present size. Documents with equal posteriors always share a
    rate, so tokens are first added up by posterior; each step then sums that
    small table. Steps are scaled by the overlap of the domains, without which
    domains that share documents would approach their targets very slowly. A
    domain without any tokens can't be matched and is left out.
    """
    cells = store(scored.groupBy("__share").agg(F.sum("__tokens").alias("__tokens")), "domain-cells")
    n = range(len(model.domains))
    share = [F.col("__share")[k] for k in n]

    def totals(steps: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens per domain, and how much of a step for one domain reaches each other one."""
        rated = cells.withColumn("rate", rate(steps))
        moved = F.when(F.col("rate") > 0, F.col("__tokens")).otherwise(0)
        row = rated.select(*[F.sum(F.col("__tokens") * F.col("rate") * p) for p in share],
                           *[F.sum(moved * p * q) for p in share for q in share]).first()
        found = np.array([x or 0.0 for x in row])
        return found[: len(n)], found[len(n) :].reshape(len(n), len(n))

    now, spread = totals([])
    start = np.maximum(now, 1.0)
    wanted = np.array([max(0.0, weights.get(d, 0.0)) for d in model.domains])
    wanted = wanted / (wanted.sum() or 1.0)
    if total is None:
        k = model.domains.index(keep) if keep else None
        total = now[k] / wanted[k] if k is not None and wanted[k] else now.sum()
    target = np.where(now > 0, total * wanted, 0.0)
    steps: list[list[float]] = []
    while len(steps) < most_steps and (abs(now - target) / start).max() > tolerance:
        step, error = np.linalg.lstsq(spread, now - target, rcond=1e-6)[0], np.linalg.norm((now - target) / start)
        while True:  # rates that reach 0 can make a step too long
            found = totals([*steps, step.tolist()])
            if np.linalg.norm((found[0] - target) / start) < error or abs(step).max() < 1e-3:
                break
            step = step / 3
        steps.append(step.tolist())
        now, spread = found
    return steps


def copies(key: str, fitted: Column) -> Column:
    """A rate as a whole number of copies: its fraction is rounded up or down
    by the key's hash, so expected totals stay as fitted."""
    u = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 20)) / float(1 << 20)
    return F.floor(fitted + u).cast("int")


def mix(docs: DataFrame, model: DomainModel, weights: Mapping[str, float], keep: str | None = None,
        key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``docs`` as often as its fitted rate says; columns unchanged."""
    scored = with_posteriors(docs, model, text)
    steps = fit_rates(scored.select("__share", "__tokens"), weights, model, keep=keep)
    return (
        scored.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies(key, rate(steps)))))
        .select(*docs.columns)
    )


def document_rates(docs: DataFrame, model: DomainModel, weights: Mapping[str, float], keep: str | None = None,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, ``n_tokens``, ``rate``, ``copies`` and the
    probability of each domain as ``p_<domain>``. A null or empty text has no
    tokens and the prior's probabilities."""
    scored = store(with_posteriors(docs.select(key, text), model, text).select(key, "__tokens", "__share"), "domain-shares")
    steps = fit_rates(scored, weights, model, keep=keep)
    return scored.withColumn("rate", rate(steps)).select(
        key, F.col("__tokens").alias("n_tokens"), "rate", copies(key, F.col("rate")).alias("copies"),
        *[F.col("__share")[k].alias(f"p_{d}") for k, d in enumerate(model.domains)])
