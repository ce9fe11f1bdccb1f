"""Language identification by cross-parsing entropy.

For every language a suffix automaton of labelled text recognises each string
that occurs in that text. A document is parsed greedily into the longest
phrases an automaton knows: the closer the languages, the longer the matches
and the fewer the phrases. The language with the fewest phrases, normalised
by text length and by the size of its labelled text, wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import bounded_sample, groups

UNKNOWN = "und"
SPACE = 32
#: Long texts are parsed in pieces of so many bytes, which run side by side.
PIECE = 1024

#: Bytes as the automata see them: letters in lower case and the bytes of
#: non-ASCII characters stay, anything else counts as a space.
FOLD = np.array([b if b >= 128 or chr(b).isalpha() else SPACE for b in range(256)], dtype=np.uint8)


def folded(text: str) -> np.ndarray:
    """The text's bytes in folded form, with runs of spaces as one."""
    a = FOLD[np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)]
    if not len(a):
        return a
    keep = np.ones(len(a), dtype=bool)
    keep[1:] = (a[1:] != SPACE) | (a[:-1] != SPACE)
    return a[keep]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for s in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and s not in moves[p]:
            moves[p][s] = new
            p = link[p]
        if p >= 0:
            q = moves[p][s]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p >= 0 and moves[p].get(s) == q:
                    moves[p][s] = twin
                    p = link[p]
        last = new
    return moves


@dataclass(frozen=True)
class LanguageModel:
    """Automata of all languages in one table: ``table[state + symbol]`` is the
    next state, or, where no longer match exists, the bitwise complement of the
    state that starts the next phrase."""

    languages: list[str]
    symbol: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    log_size: np.ndarray


def build_model(texts: dict[str, np.ndarray]) -> LanguageModel:
    """A model from folded labelled text per language."""
    languages = sorted(k for k, v in texts.items() if len(v))
    seen = np.unique(np.concatenate([texts[k] for k in languages])) if languages else np.zeros(0, np.uint8)
    width = len(seen) + 1
    symbol = np.full(256, len(seen), dtype=np.int32)
    symbol[seen] = np.arange(len(seen))
    tables, roots, at = [], [], 0
    for k in languages:
        moves = suffix_automaton(symbol[texts[k]].tolist())
        table = np.full((len(moves), width), -1, dtype=np.int64)
        for s, to in enumerate(moves):
            table[s, list(to)] = list(to.values())
        restart = np.where(table[0] >= 0, table[0], 0) * width + at
        tables.append(np.where(table >= 0, table * width + at, ~restart).ravel())
        roots.append(at)
        at += table.size
    return LanguageModel(
        languages, symbol,
        np.concatenate(tables).astype(np.int32 if at < 2**31 else np.int64) if tables else np.zeros(0, np.int32),
        np.array(roots, dtype=np.int64), np.array([np.log2(len(texts[k]) + 1) for k in languages]),
    )


def train(labelled: DataFrame, language: str = "lang", key: str = "doc_id", text: str = "text",
          rows: int = 64, passages: int = 4, passage_chars: int = 90) -> LanguageModel:
    """Fit the automata on a bounded sample of labelled rows.

    ``rows`` texts of each language are drawn by hash. Each gives the same
    share: ``passages`` passages of ``passage_chars`` characters, spread evenly
    over the whole text, or all of it if it is no longer than they are. Rows
    without language, key or text are never used.
    """
    usable = labelled.where(F.col(text).isNotNull()).select(
        F.col(language).alias("lang"), F.col(key).alias("key"), F.col(text).alias("text"))
    drawn = bounded_sample(usable, "lang", "key", rows)
    spare = F.length("text") - passage_chars
    spread = F.transform(F.sequence(F.lit(0), F.lit(passages - 1)), lambda i: F.substring(
        "text", (i * spare / max(1, passages - 1)).cast("int") + 1, F.lit(passage_chars)))
    share = F.when(F.length("text") <= passages * passage_chars, F.col("text")).otherwise(F.array_join(spread, " "))
    taken = (
        usable.join(F.broadcast(drawn), ["lang", "key"], "left_semi")
        .select("lang", "key", share.alias("text")).groupBy("lang", "key").agg(F.min("text").alias("text"))
    )
    texts: dict[str, list[np.ndarray]] = {}
    for r in sorted(taken.collect(), key=lambda r: (r["lang"], r["key"])):
        texts.setdefault(r["lang"], []).append(folded(r["text"] + " "))
    return build_model({k: np.concatenate(v) for k, v in texts.items()})


def phrase_counts(model: LanguageModel, texts: list[np.ndarray]) -> np.ndarray:
    """Phrases that each folded text parses into, one column per language."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    pieces = -(-sizes // PIECE)
    doc = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(np.cumsum(sizes) - sizes, pieces) + nth * PIECE
    length = np.minimum(sizes[doc] - nth * PIECE, PIECE)
    order = np.argsort(-length, kind="stable")
    doc, start, length = doc[order], start[order], length[order]
    symbols = model.symbol[np.concatenate(texts)] if len(doc) else np.zeros(0, np.int32)
    state = np.repeat(model.roots[:, None], len(doc), axis=1).astype(model.table.dtype)
    ended = np.ones(state.shape, dtype=np.int32)
    sign = 8 * model.table.itemsize - 1
    active = np.searchsorted(-length, -np.arange(length[0] if len(doc) else 0), side="left")
    for i, n in enumerate(active):
        to = model.table.take(state[:, :n] + symbols.take(start[:n] + i))
        fails = to >> sign
        ended[:, :n] -= fails
        state[:, :n] = to ^ fails
    return np.stack([np.bincount(doc, weights=row, minlength=len(texts)) for row in ended], axis=1)


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and score of each text, see :func:`identify`."""
    language, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
    known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model.languages else []
    for part in groups([len(texts[i]) for i in known], 2 << 20):
        rows = [folded(texts[i]) for i in known[part]]
        sizes = np.array([len(r) for r in rows])
        rate = phrase_counts(model, rows) * model.log_size / sizes[:, None]
        best = rate.argmin(axis=1)
        low = np.sort(rate, axis=1)
        sure = low[:, 1] / (low[:, 0] + low[:, 1]) if rate.shape[1] > 1 else np.ones(len(rows))
        for i, b, s in zip(known[part], best, sure, strict=True):
            language[i], score[i] = model.languages[b], float(s)
    return language, score


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the predicted language of every whole text and a score from 0 to 1.

    The score is the runner-up's share of the two lowest phrase rates: 0.5 for
    a tie, towards 1 the clearer the winner (1 with a single known language).
    Ties go to the first language by name. A null text, an empty one or one
    without any letter gets ``und`` and 0. Columns of ``docs`` that have the
    new names are replaced; all others stay.
    """

    @F.pandas_udf("lang string, score double")
    def found(texts: pd.Series) -> pd.DataFrame:
        language, score = predict(model, texts.tolist())
        return pd.DataFrame({"lang": language, "score": score})

    # Marked as nondeterministic so that a filter on the result doesn't parse every text again.
    out = docs.withColumn("__found", found.asNondeterministic()(F.col(text)))
    return out.withColumns({into[0]: F.col("__found.lang"), into[1]: F.col("__found.score")}).drop("__found")
