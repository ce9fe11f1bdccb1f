"""Importance resampling against a plain reading of its definition."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from rankwright.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made-up texts, some of them odd.
DOCS = [
    (1, "the river runs past the mill " * 5), (2, "The River RUNS past the mill " * 5), (3, None), (4, ""),
    (5, "Ärger über éclairs, 12-34 x" * 6), (6, "..!?\n\t"), (7, "question: which river? answer: the long one " * 4),
    (8, "word " * 19), (9, "word " * 20), (10, "a" * 40_000 + " end" * 30), (None, "question answer " * 12), (7, "another row with that key " * 6),
    (12, "the river runs past the mill " * 5), (13, "İstanbul \u0000 nul " * 9), (14, "answer " * 50_000),
]
TARGET = [("question: which river? answer",), (None,), ("",), ("answer the question",), ("answer the question",)]


def features(text: str | None, longest: int) -> tuple[int, list[str]]:
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, least_words, longest, buckets, seed):
    def bucket(f):
        return zlib.crc32(f.encode()) % buckets

    found = [(k, *features(t, longest)) for k, t in docs]
    s = Counter(bucket(f) for _, _, fs in found for f in fs)
    t = Counter(bucket(f) for (text,) in target for f in features(text, longest)[1])
    whole_s, whole_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * whole_s / ((s[b] + 1) * whole_t))) for b in set(s)}
    rows = []
    for k, n, fs in found:
        weight = sum(gain[bucket(f)] for f in fs) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"{seed}:{'' if k is None else k}".encode()).hexdigest()[:8], 16)
        rows.append([k, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    for rank, r in enumerate(able[: percent * len(able) // 100], 1):
        r[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@pytest.mark.parametrize("longest, percent", [(1, 10), (1, 60), (3, 100)])
def test_importance_follows_its_definition(spark, longest, percent):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    docs = docs.selectExpr("*", "1 as rank", "'x' as key", "2 as score")  # names that the result uses too
    target = spark.createDataFrame(TARGET, "text string")
    got = importance.importance(docs.repartition(3), target, percent=percent, longest=longest)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(DOCS, TARGET, percent, 20, longest, 10_000, 2024)


def test_drawn_documents_keep_their_columns_and_empty_tables_work(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumnRenamed("doc_id", "id").selectExpr("*", "id as n_words")
    target = spark.createDataFrame(TARGET, "text string")
    drawn = importance.resample(docs, target, key="id", percent=50)
    wanted = {r[0] for r in expected(DOCS, TARGET, 50, 20, 1, 10_000, 2024) if r[4]} - {None}
    assert drawn.columns == docs.columns and {r.id for r in drawn.collect()} == wanted
    assert importance.importance(docs.limit(0), target, key="id").collect() == []
    assert importance.importance(docs, target.limit(0), key="id").count() == len(DOCS)


def test_checksums_of_all_lengths():
    words = [bytes([i % 251 + 1]) * n for i, n in enumerate([0, 1, 1, 2, 3, 3, 64, 255, 256, 257, 5000])]
    assert importance.checksums(words).tolist() == [zlib.crc32(w) for w in words]
