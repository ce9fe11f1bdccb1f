"""Fuzzy repeated passages by collinear chaining.

Documents that share a passage share many of its k-word seeds in the same
order, even if words were changed in between. A document's seeds, and longer
runs of them, name the earlier documents it may share a passage with. For
each such pair all common seeds are chained: a Fenwick tree finds for each
run of equal words the best chain that ends before it in both texts. A chain
is then cut where the words in between would make its parts too unlike, and
every part is aligned to measure how similar it is.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import store

SEED_WORDS = 5
#: To find pairs, one seed is taken from every run of so many: the one with the least hash.
WINDOW = 4
#: Lengths in words of the runs of seeds that also name an earlier document.
RUN_WORDS = (12, 24, 42)
#: A seed names an earlier document if another seed known from one lies within so many words.
NEAR = 45
#: Cost of each word between two matches, counted in both texts.
GAP_COST = 0.1
#: A seed with more pairs of places in two texts than this is matched by its first places and in order only.
PLACES = 16

# Result types of the functions that run in Python workers.
FOUND_SEEDS = "seed array<long>, at array<int>"
CANDIDATES = "near array<int>, runs array<long>"
FOUND_PASSAGES = "array<struct<start: int, end: int, source_start: int, source_end: int, similarity: double>>"


def word_codes(text: str | None) -> np.ndarray:
    """32-bit hashes of the text's words; only A-Z are lower-cased."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    code = {w: zlib.crc32(w) for w in dict.fromkeys(words)}
    return np.fromiter(map(code.__getitem__, words), dtype=np.uint32, count=len(words))


def all_seeds(codes: np.ndarray) -> np.ndarray:
    """Hashes of every ``SEED_WORDS`` words in a row."""
    n = max(0, len(codes) - SEED_WORDS + 1)
    h = np.zeros(n, dtype=np.uint64)
    for i in range(SEED_WORDS):
        h = (h ^ codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def seeds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions of the chosen seeds. Two texts that share
    ``SEED_WORDS + WINDOW - 1`` words in a row share a seed there."""
    h = all_seeds(codes)
    if not len(h):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    view = np.lib.stride_tricks.sliding_window_view(h, min(WINDOW, len(h)))
    at = np.unique(view.argmin(axis=1) + np.arange(len(view)))
    return h[at].view(np.int64), at.astype(np.int32)


def near_matches(at: np.ndarray, reach: int) -> np.ndarray:
    """Which of the sorted places have another one within ``reach`` words."""
    close = np.diff(at) <= reach
    return np.append(close, False) | np.insert(close, 0, False)


def seed_runs(seed: np.ndarray, at: np.ndarray, source: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Hashes of the runs of neighbouring seeds that no single earlier document
    is known to have: its seeds were first seen in several, or apart."""
    n, out = len(at), []
    odd = np.uint64(0xD1342543DE82EF95)
    power = np.cumprod(np.full(n, odd))
    undo = np.cumprod(np.full(n, np.uint64(pow(int(odd), -1, 1 << 64))))
    total = np.insert(np.cumsum(seed.view(np.uint64) * power), 0, np.uint64(0))
    breaks = np.insert(np.cumsum(np.diff(at) > WINDOW), 0, 0)
    moves = np.insert(np.cumsum((np.diff(source) != 0) | (np.diff(at - there) != 0)), 0, 0)
    for words in RUN_WORDS:
        last = np.searchsorted(at, at + words - SEED_WORDS, side="right") - 1
        full = at[last] + SEED_WORDS > at + words - WINDOW
        take = np.flatnonzero(full & (breaks[last] == breaks) & (moves[last] != moves))
        out.append((total[last[take] + 1] - total[take]) * undo[take] ^ np.uint64(words))
    return np.unique(np.concatenate(out)).view(np.int64)


def matches(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal seeds in two texts."""
    x, y = all_seeds(a), all_seeds(b)
    order = np.argsort(y, kind="stable")
    ranked = y[order]
    first = np.searchsorted(ranked, x, side="left")
    count = np.searchsorted(ranked, x, side="right") - first
    here = np.flatnonzero(count)
    if not len(here):
        return here, here
    first, count = first[here], count[here]
    _, group, uses = np.unique(first, return_inverse=True, return_counts=True)
    by_seed = np.argsort(group, kind="stable")
    nth = np.empty(len(here), np.int64)
    nth[by_seed] = np.arange(len(here)) - np.repeat(np.cumsum(uses) - uses, uses)
    many = uses[group] * count > PLACES
    # Every place with the first one there, and the first place here with every one there.
    full = np.where(many & (nth > 0), 1, count)
    i = np.repeat(here, full)
    j = order[np.repeat(first, full) + np.arange(len(i)) - np.repeat(np.cumsum(full) - full, full)]
    same = many & (nth > 0) & (nth < count)  # and the n-th place with the n-th
    return np.concatenate([i, here[same]]), np.concatenate([j, order[first[same] + nth[same]]])


def blocks(here: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of equal words ``(start, start there, words)``, in order of their start."""
    shift = here - there
    order = np.lexsort((here, shift))
    x, s = here[order], shift[order]
    new = np.flatnonzero(np.insert((np.diff(x) != 1) | (np.diff(s) != 0), 0, True))
    last = np.append(new[1:], len(x)) - 1
    size = x[last] - x[new] + SEED_WORDS
    # Long runs are cut, so that a chain can leave one halfway.
    pieces = np.maximum(1, size // (2 * SEED_WORDS))
    run = np.repeat(np.arange(len(new)), pieces)
    k = np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin, end = k * size[run] // pieces[run], (k + 1) * size[run] // pieces[run]
    at, to, size = x[new][run] + begin, (x[new] - s[new])[run] + begin, end - begin
    order = np.lexsort((-to, at))
    return at[order], to[order], size[order]


def chains(at: np.ndarray, to: np.ndarray, size: np.ndarray) -> list[list[int]]:
    """Chains of blocks, each block in one of them, best chains first.

    Blocks are taken in order of their start; each extends the best chain that
    ends before it in both texts if that outweighs the gap. Neighbours may
    overlap by less than a seed.
    """
    size = np.maximum(1, size - SEED_WORDS + 1)
    x, y, n = at.tolist(), to.tolist(), size.tolist()
    ends = sorted({b + k for b, k in zip(y, n, strict=True)})
    rank = {v: i + 1 for i, v in enumerate(ends)}
    before = np.searchsorted(ends, to, side="right").tolist()
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)
    total, previous = [0.0] * len(x), [-1] * len(x)
    by_end, done = np.argsort(at + size, kind="stable").tolist(), 0
    for i, (a, b) in enumerate(zip(x, y, strict=True)):
        while x[by_end[done]] + n[by_end[done]] <= a:  # ends before this block starts
            j = by_end[done]
            value, r = (total[j] + GAP_COST * (x[j] + y[j] + 2 * n[j]), j), rank[y[j] + n[j]]
            while r < len(tree):
                if tree[r][1] < 0 or value > tree[r]:
                    tree[r] = value
                r += r & -r
            done += 1
        best, r = (0.0, -1), before[i]
        while r > 0:
            if tree[r][1] >= 0 and (best[1] < 0 or tree[r] > best):
                best = tree[r]
            r -= r & -r
        gain = best[0] - GAP_COST * (a + b) if best[1] >= 0 else 0.0
        total[i] = n[i] + max(0.0, gain)
        if gain > 0:
            previous[i] = best[1]
    used, out = [False] * len(x), []
    for i in sorted(range(len(x)), key=lambda i: -total[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = previous[i]
        if chain:
            out.append(chain[::-1])
    return out


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of a longest common subsequence, found with one long integer
    whose bits stand for the words of ``a``."""
    where: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b.tolist():
        hit = row & where.get(w, 0)
        if hit:
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of words in a longest common subsequence."""
    return 2 * common_words(a, b) / max(1, len(a) + len(b))


def parts(begin: np.ndarray, end: np.ndarray, inside: np.ndarray, gap: np.ndarray, least_words: int) -> list[tuple[int, int]]:
    """Cuts a chain into ranges of blocks (first, last) that are similar enough.

    ``inside`` and ``gap`` say by how much each block, and the words before it,
    raise or lower a range; a range is similar enough if they add up to 0 or
    more. The longest one is taken first, without ends that only lower it, then
    those on both sides of it.
    """
    out, todo = [], [(0, len(begin))]
    after = np.cumsum(inside + gap)
    before = after - inside
    while todo:
        lo, hi = todo.pop()
        if lo >= hi:
            continue
        # The farthest end that keeps a range from each start similar enough.
        best_after = np.maximum.accumulate(after[lo:hi][::-1])[::-1]
        far = lo + np.searchsorted(-best_after, -(before[lo:hi] - 1e-9), side="right") - 1
        first = lo + int(np.argmax(end[far] - begin[lo:hi]))
        last = int(far[first - lo])
        enough = np.flatnonzero(end[first : last + 1] - begin[first] >= least_words)
        if len(enough):
            last = first + int(enough[np.argmax(after[first + enough])])
            enough = np.flatnonzero(end[last] - begin[first : last + 1] >= least_words)
            first += int(enough[np.argmin(before[first + enough])])
        out.append((first, last))
        todo += [(lo, first), (last + 1, hi)]
    return out


def reach(same: np.ndarray) -> int:
    """How far to extend over words that mostly agree: a wrong one costs two right ones."""
    score = np.cumsum(np.where(same, 1, -2))
    return int(score.argmax()) + 1 if len(score) and score.max() > 0 else 0


def reaches(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, step: int, most: int) -> np.ndarray:
    """:func:`reach` from many places of two texts at once, over at most ``most`` words each."""
    ahead = step * np.arange(most)
    i, j = x[:, None] + ahead, y[:, None] + ahead
    inside = (i >= 0) & (j >= 0) & (i < len(a)) & (j < len(b))
    same = inside & (a[np.where(inside, i, 0)] == b[np.where(inside, j, 0)])
    score = np.cumsum(np.where(same, 1, -2), axis=1)
    best = score.argmax(axis=1)
    return np.where(score[np.arange(len(x)), best] > 0, best + 1, 0)


def shared_passages(a: np.ndarray, b: np.ndarray, least_words: int, least_similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Passages of ``a`` that ``b`` has too: ``(start, end, start there, end there, similarity)``."""
    if not may_share(a, b, least_words, least_similarity):
        return []
    here, there = matches(a, b)
    if not len(here):
        return []
    at, to, size = blocks(here, there)
    found = []
    linked = chains(at, to, size)
    alone = np.array([c[0] for c in linked if len(c) == 1], dtype=np.int64)
    short: set[int] = set()  # lone blocks that stay too short with all the like words around them
    for some in np.array_split(alone, len(alone) // 4096 + 1):
        x, y, n = at[some], to[some], size[some]
        grown = n + reaches(a, b, x - 1, y - 1, -1, least_words) + reaches(a, b, x + n, y + n, 1, least_words)
        short.update(some[grown < least_words].tolist())
    for chain in linked:
        if chain[0] in short:
            continue
        x, y, n = at[chain], to[chain], size[chain]
        over = np.zeros(len(chain), np.int64)
        over[1:] = np.maximum(0, np.maximum((x + n)[:-1] - x[1:], (y + n)[:-1] - y[1:]))
        x, y, n = x + over, y + over, n - over
        in_a, in_b = np.append(0, x[1:] - (x + n)[:-1]), np.append(0, y[1:] - (y + n)[:-1])
        gap = -least_similarity * (in_a + in_b)
        for k in np.flatnonzero((in_a > 0) & (in_b > 0)):
            gap[k] += 2 * common_words(a[x[k] - in_a[k] : x[k]], b[y[k] - in_b[k] : y[k]])
        for first, last in parts(x, x + n, 2 * n * (1 - least_similarity), gap, least_words):
            a0, a1, b0, b1 = (int(v) for v in (x[first], x[last] + n[last], y[first], y[last] + n[last]))
            back, ahead = min(a0, b0, least_words), min(len(a) - a1, len(b) - b1, least_words)
            back = reach((a[a0 - back : a0] == b[b0 - back : b0])[::-1])
            ahead = reach(a[a1 : a1 + ahead] == b[b1 : b1 + ahead])
            for p, q in dict.fromkeys(((back, ahead), (back, 0), (0, ahead), (0, 0))):  # the words around it may make it too unlike
                if a1 - a0 + p + q < least_words:
                    continue
                alike = similarity(a[a0 - p : a1 + q], b[b0 - p : b1 + q])
                if alike >= least_similarity:
                    found.append((a0 - p, a1 + q, b0 - p, b1 + q, alike))
                    break
    out: list[tuple[int, int, int, int, float]] = []
    for p in sorted(found, key=lambda p: (p[0] - p[1], -p[4], p)):  # one place there is enough
        if not any(q[0] <= p[0] and p[1] <= q[1] for q in out):
            out.append(p)
    return out


def coded(texts: pd.Series) -> pd.Series:
    return pd.Series([word_codes(t).tobytes() for t in texts])


def found_seeds(words: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([seeds(np.frombuffer(w, np.uint32)) for w in words], columns=["seed", "at"])


def word_pairs(codes: np.ndarray) -> np.ndarray:
    """Hashes of every two words in a row."""
    h = (codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:]) * np.uint32(0x85EBCA77)
    return h ^ h >> np.uint32(15)


def may_share(a: np.ndarray, b: np.ndarray, least_words: int, least_similarity: float) -> bool:
    """Whether two texts can have a passage in common, by their pairs of words alone.

    Of two passages with ``n`` and ``m`` words, ``k`` of them in common, at most
    ``n + m - 2 * k`` common words aren't followed by the next common word in
    both, so that ``3 * k - n - m - 1`` pairs of words in a row are common too.
    With ``k`` as small as the similarity ``s`` allows, and the other passage as
    short, these are ``(3 * s - 2) / (2 - s)`` pairs for each word, less one.
    """
    if len(a) < least_words:
        return False
    share = (3 * least_similarity - 2) / (2 - least_similarity)
    if share <= 0 or least_words < 2:
        return True
    last = np.uint32((1 << max(16, len(b).bit_length() + 4)) - 1)
    known = np.zeros(int(last) + 1, dtype=bool)  # pairs with one hash do no harm: they only let more texts through
    known[word_pairs(b) & last] = True
    total = np.append(0.0, np.cumsum(known[word_pairs(a) & last] - share))
    lowest = np.minimum.accumulate(total[: len(total) - least_words + 1])
    return bool((total[least_words - 1 :] - lowest >= share - 1 - 1e-6).any())


def candidates(seed: pd.Series, at: pd.Series, source: pd.Series, there: pd.Series) -> pd.DataFrame:
    """Of one document's matches with earlier ones: those with another nearby, and the runs they form."""
    out = []
    for row in zip(seed, at, source, there, strict=True):
        s, p, who, to = (np.asarray(v, dtype=np.int64) for v in row)
        near = np.flatnonzero(near_matches(p, NEAR))
        out.append((near, seed_runs(s[near], p[near], who[near], to[near])))
    return pd.DataFrame(out, columns=["near", "runs"])


def repeated_passages(docs: DataFrame, least_words: int = 50, least_similarity: float = 0.8,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages that an earlier document (by key) already has: key, ``start``
    and ``end`` (word positions, end excluded), the earlier document as
    ``source`` with its positions, and their ``similarity``.

    A document is compared with the first document that has one of its seeds
    or runs of seeds, so a passage shared by many documents gives one row for
    each of them, not one per pair. Equal texts are compared once: each
    copy is one row over its whole length, and the passages of its text are
    listed with the first copy. Null keys and texts are left out; of rows that
    share a key each text counts.
    """
    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("doc"), F.col(text).alias("text"), F.xxhash64(text, F.crc32(text)).alias("same"))
    copied = store(texts.groupBy("same").agg(F.min("doc").alias("source"), F.count("*").alias("n")).where("n > 1"), "copied-texts")
    copies = store(  # by key and text, since rows may share a key
        texts.select("doc", "same", F.size(F.array_remove(F.split("text", r"\s+"), "")).alias("end"))
        .join(copied, "same").where("doc > source").select("doc", "same", "end", "source"), "copies")
    own = store(texts.join(copies, ["doc", "same"], "left_anti").select("doc", F.pandas_udf(coded, "binary")("text").alias("words")), "distinct-texts")

    # Most seeds occur once. They are moved once and never stored: both uses of ``seed`` read the same shuffle.
    seed = own.select("doc", F.pandas_udf(found_seeds, FOUND_SEEDS)("words").alias("s")).select("doc", F.inline(F.arrays_zip("s.seed", "s.at")))
    seed = seed.where("seed is not null and doc is not null").repartition("seed")
    leader = seed.groupBy("seed").agg(F.min(F.struct("doc", "at")).alias("lead"), F.max("doc").alias("last")).where("last > lead.doc")
    first = (
        seed.join(leader, "seed").where(F.col("doc") > F.col("lead.doc"))
        .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("at", "seed", F.col("lead.at").alias("there"), F.col("lead.doc").alias("source")))).alias("m"))
    )
    named = store(
        first.withColumn("c", F.pandas_udf(candidates, CANDIDATES)("m.seed", "m.at", F.transform("m.source", lambda d: F.xxhash64(d)), "m.there"))
        .select("doc", F.array_distinct(F.transform("c.near", lambda i: F.get("m.source", i))).alias("sources"), "c.runs"), "named")
    runs = named.select("doc", F.explode("runs").alias("run"))
    first_run = runs.groupBy("run").agg(F.min("doc").alias("source"), F.max("doc").alias("last")).where("last > source")
    pairs = store(
        named.select("doc", F.explode("sources").alias("source"))
        .union(runs.join(first_run, "run").where("doc > source").select("doc", "source")).distinct(), "pairs")

    def found(a: pd.Series, b: pd.Series) -> pd.Series:
        names = ("start", "end", "source_start", "source_end", "similarity")
        return pd.Series([[dict(zip(names, p, strict=True)) for p in shared_passages(
            np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), least_words, least_similarity)] for x, y in zip(a, b, strict=True)])

    passages = (
        pairs.join(own, "doc").join(own.toDF("source", "there"), "source")
        .select("doc", "source", F.explode(F.pandas_udf(found, FOUND_PASSAGES)("words", "there")).alias("p"))
        .select("doc", "p.start", "p.end", "source", "p.source_start", "p.source_end", "p.similarity")
    )
    # Of sources with the same passage, or a part of it, one row is enough.
    wider = Window.partitionBy("doc").orderBy("start", F.desc("end"), "source").rowsBetween(Window.unboundedPreceding, -1)
    passages = passages.withColumn("known", F.max("end").over(wider)).where("known is null or end > known").drop("known")
    whole = copies.where(F.col("end") >= least_words).select(
        "doc", F.lit(0).alias("start"), "end", "source", F.lit(0).alias("source_start"), F.col("end").alias("source_end"), F.lit(1.0).alias("similarity"))
    return passages.union(whole).withColumnRenamed("doc", key)
