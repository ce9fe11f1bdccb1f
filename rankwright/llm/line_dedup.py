"""Line deduplication by an exact set-similarity join.

Lines are sets of words. Two sets with a Jaccard similarity of at least ``t``
must share a word among the first ``n - ceil(t * n) + 1`` of each, whatever
common order the words have. With rare words first, few lines meet there;
sizes and positions rule out most of those, and the rest is verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import groups, store

#: Words are counted in so many buckets to order them by rarity. Any common
#: order gives the same result, so words that share a bucket do no harm.
BUCKETS = 1 << 20
#: How many of a line's rarest words are tried in the first comparison.
HEADS = 4
ENTRY = "id long, settled boolean, bits long, n int, at int, nth int, word long"


def word_sets(text: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """Number, hash of the set, and sorted word hashes of every line with a word."""
    for number, line in enumerate(text.lower().encode("utf-8", "replace").split(b"\n")):
        words = sorted(set(map(xxhash.xxh64_intdigest, line.split())))
        if words:
            codes = np.array(words, dtype=np.uint64).view(np.int64)
            yield number, xxhash.xxh64_intdigest(codes.tobytes()) - (1 << 63), codes


def line_sets(docs: DataFrame, key: str, text: str, words: bool) -> DataFrame:
    """``(doc, line, id)`` for every line with a word, and with ``words`` its set of word hashes."""
    names = ["doc", "line", "id", "words"][: 4 if words else 3]

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in groups([len(t) for t in batch["text"]]):
                rows = [(doc, *found)[: len(names)] for doc, t in batch[part].itertuples(index=False) for found in word_sets(t)]
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    kind = docs.schema[key].dataType.simpleString()
    layout = f"doc {kind}, line int, id long" + (", words array<long>" if words else "")
    rows = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
    return rows.select(F.col(key).alias("doc"), F.col(text).alias("text")).mapInPandas(cut, layout)


def word_counts(sets: DataFrame) -> np.ndarray:
    """How common each word bucket is over the whole corpus: 0 if a single line
    has it, else eight steps for each doubling. A byte for each keeps the table small."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(np.concatenate(batch["words"].tolist()) & BUCKETS - 1, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            levels = np.minimum(8 * np.log2(batch["n"].to_numpy()), 255).astype(np.uint8)
            yield pd.DataFrame({"buckets": [batch["bucket"].to_numpy(np.int32).tobytes()], "levels": [levels.tobytes()]})

    totals = sets.select("words").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, dtype=np.uint8)
    for buckets, levels in totals.mapInPandas(pack, "buckets binary, levels binary").collect():  # five bytes a bucket
        counts[np.frombuffer(buckets, np.int32)] = np.frombuffer(levels, np.uint8)
    return counts


def prefixes(sets: DataFrame, counts: np.ndarray, similarity: float) -> DataFrame:
    """The rarest words of each set, as many as any similar set must share one of.

    ``at`` is a word's place in the order by rarity and ``nth`` its place among
    those that another line may have; words of a single line are left out.
    ``bits`` has a bit set for each word of the whole set.
    """

    def rarest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in groups([len(w) for w in batch["words"]]):
                some = batch[part]
                n = some["words"].map(len).to_numpy()
                start, row = np.cumsum(n) - n, np.repeat(np.arange(len(n)), n)
                word = np.concatenate(some["words"].tolist())
                bits = np.bitwise_or.reduceat(np.int64(1) << (word & 63).astype(np.int64), start)
                count = counts[word & BUCKETS - 1]
                order = np.lexsort((word, count, row))
                word, shared = word[order], count[order] > 0
                before = np.cumsum(shared) - shared
                at, nth = np.arange(len(word)) - start[row], before - before[start][row]
                taken = np.flatnonzero(shared & (at <= n[row] - np.ceil(similarity * n - 1e-9)[row]))
                of = row[taken]
                yield pd.DataFrame({"id": some["id"].to_numpy()[of], "settled": some["settled"].to_numpy()[of], "bits": bits[of],
                                    "n": n[of], "at": at[taken], "nth": nth[taken], "word": word[taken]})

    return sets.select("id", "settled", "words").mapInPandas(rarest, ENTRY)


def may_match(similarity: float) -> Column:
    """Length and position filters for entries ``a`` and ``b`` of one word, and
    a look at the words' bits: each that only one set has is a word apart."""
    na, nb = F.col("a.n"), F.col("b.n")
    needed = F.ceil(similarity / (1 + similarity) * (na + nb) - 1e-9)
    return ((F.least(na, nb) >= similarity * F.greatest(na, nb) - 1e-9)
            & (F.least(na - F.col("a.at"), nb - F.col("b.at")) >= needed)
            & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= na + nb - 2 * needed))


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Ids of the later line of every pair ``(a, b)`` whose sets are really similar."""
    pairs = store(pairs.distinct(), "line-pairs")
    side = sets.select("id", "first", "words")
    both = pairs.join(side.toDF("a", "fa", "wa"), "a").join(side.toDF("b", "fb", "wb"), "b")
    common = F.size(F.array_intersect("wa", "wb"))
    return (
        both.where(common >= similarity * (F.size("wa") + F.size("wb") - common) - 1e-9)
        .select(F.when(F.col("fa") > F.col("fb"), F.col("a")).otherwise(F.col("b")).alias("id")).distinct()
    )


def repeated_lines(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_lines`` with a word, and ``repeated``, the
    numbers (from 0) of the lines to remove.

    A line is repeated if an earlier line, of an earlier document by key or
    higher up in the same one, has equal or similar words. Lines without words
    are never repeated. Rows with a null key are left out; rows that share a
    key count as one document, whose equal line numbers are taken together.

    Equal lines are compared once. A word that very many variants of one line
    share would still pair them all, so each line first meets the earliest one
    of its rarest words only. Lines settled by that needn't meet each other.
    """
    lines = store(line_sets(docs, key, text, words=False), "lines")
    place = F.struct("doc", "line")
    sets = store(line_sets(docs, key, text, words=True).groupBy("id").agg(F.min(place).alias("first"), F.any_value("words").alias("words")),
                 "line-sets")
    counts = word_counts(sets)

    heads = prefixes(sets.withColumn("settled", F.lit(False)), counts, similarity).where(F.col("nth") < HEADS)
    heads = store(heads.join(sets.select("id", "first"), "id"), "line-heads")
    earliest = heads.groupBy("word").agg(F.min(F.struct("first", "id", "n", "at", "bits")).alias("e")).select("word", "e.*")
    near_earliest = heads.alias("a").join(earliest.alias("b"), "word").where((F.col("a.id") != F.col("b.id")) & may_match(similarity))
    ids = [F.col("a.id").alias("a"), F.col("b.id").alias("b")]
    settled = store(verified(near_earliest.select(*ids), sets, similarity), "settled-lines")

    marked = sets.join(settled.withColumn("settled", F.lit(True)), "id", "left").withColumn("settled", F.coalesce("settled", F.lit(False)))
    entries = prefixes(marked, counts, similarity).drop("nth")
    open_pair = (F.col("a.id") < F.col("b.id")) & ~(F.col("a.settled") & F.col("b.settled"))
    near_any = entries.alias("a").join(entries.alias("b"), "word").where(open_pair & may_match(similarity))
    matched = settled.union(verified(near_any.select(*ids), sets, similarity)).distinct()

    fate = sets.select("id", "first").join(matched.withColumn("similar", F.lit(True)), "id", "left")
    gone = F.col("similar").isNotNull() | (place != F.col("first"))
    found = (
        lines.join(fate, "id")
        .groupBy("doc").agg(F.count("*").alias("n_lines"), F.array_sort(F.collect_set(F.when(gone, F.col("line")))).alias("repeated"))
    )
    keys = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc")).distinct()
    return keys.join(found, "doc", "left").select(
        F.col("doc").alias(key), F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))


def without_lines(text: Column, repeated: Column) -> Column:
    """The text without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(repeated, i)), "\n")
