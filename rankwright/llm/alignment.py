"""Alignment of two tokenizers over the same texts.

Neither tokenizer has a token across the start of a word, so texts are cut
there into windows, mostly single words. A window is encoded and aligned once
for many documents. Tokens of the two sides are linked if their bytes overlap; how
many documents of the corpus hold a pair of linked ids shows which token of
the second vocabulary stands for one of the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import store
from .tokens import CachedTokenizer, Memory, binaries, joined, pieces

#: Bytes of text whose links are kept in one row.
PACK_BYTES = 8 << 20
#: How sentencepiece writes a space.
BLANK = "▁"

DOCUMENT = "n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones for themselves, the others follow from code point 256."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


class Side:
    """Bytes of every token of a vocabulary and their lengths."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.bytes = tokens
        self.values = pa.array(tokens, pa.large_binary())
        self.size = np.array([len(t) for t in tokens], dtype=np.int64)


def flat(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids end to end, and how many there are up to the end of each value."""
    stops = np.cumsum(pc.binary_length(ids).to_numpy(zero_copy_only=False).astype(np.int64)) // 4
    return np.frombuffer(joined(ids, np.arange(len(ids)), np.array([len(ids)]))[0].as_buffer(), dtype="<u4").astype(np.int64), stops


class Pair:
    """Both tokenizers, from a byte-level BPE definition and a sentencepiece model."""

    def __init__(self, definition: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.first = CachedTokenizer(definition, specials_as_text=True)
        self.second = SentencePieceProcessor(model_proto=model)
        self.memories = self.first.later, Memory(self.second_ids)
        byte = byte_characters()
        entries = {i: t for t, i in self.first.tokenizer.get_vocab().items()}
        self.a = Side([bytes(byte.get(c, 0) for c in entries.get(i, "")) for i in range(max(entries) + 1)])
        piece = self.second
        if any(BLANK in piece.id_to_piece(i).lstrip(BLANK) for i in range(piece.get_piece_size())):
            raise ValueError("a token of the second vocabulary spans a space")
        self.b = Side([bytes([int(piece.id_to_piece(i)[3:-1], 16)]) if piece.is_byte(i) else piece.id_to_piece(i).replace(BLANK, " ").encode()
                       for i in range(piece.get_piece_size())])
        # Each id within a group and at its end, first side then second.
        self.names = pa.array([f"{i}{mark}".encode() for side, marks in ((self.a, ",|"), (self.b, ",;")) for i in range(len(side.bytes)) for mark in marks],
                              pa.large_binary())

    def second_ids(self, new: list[str]) -> pa.Array:
        """Ids on the second side, which puts a space before each piece by itself."""
        found = self.second.encode(new, num_threads=1)
        ends = 4 * np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
        return binaries(np.fromiter(chain.from_iterable(found), dtype="<u4", count=ends[-1] // 4), ends)

    def encode(self, windows: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        """Ids on both sides of the space before each window and the window, and
        whether the tokens of both sides spell that."""
        ids = [memory.look_up(windows) for memory in self.memories]
        whole = pc.binary_join_element_wise(pa.scalar(b"", pa.large_binary()), windows.cast(pa.large_binary()), pa.scalar(b" ", pa.large_binary()))
        spelled = [pc.equal(joined(side.values, *flat(x)), whole) for side, x in zip((self.a, self.b), ids, strict=True)]
        return ids, pc.and_(*spelled).to_numpy(zero_copy_only=False)


def common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which values of ``x`` are in ``y`` too; both ascend."""
    at = np.searchsorted(y, x)
    return y.take(at, mode="clip") == x if len(y) else np.zeros(len(x), dtype=bool)


def align(pair: Pair, ids: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Links of windows, how many links and groups each has, and the groups as text.

    A window is the ids of both sides, which spell the same bytes. All windows
    are laid end to end. Wherever a token ends, it and the other side's token
    at that place are linked: the first id times 2**32 plus the second.
    """
    (a, last_a), (b, last_b) = map(flat, ids)
    end_a, end_b = np.cumsum(pair.a.size[a]), np.cumsum(pair.b.size[b])
    edges = end_a[last_a - 1]
    closes_a, closes_b = common(end_a, end_b), common(end_b, end_a)
    ends = np.sort(np.concatenate([end_a, end_b[~closes_b]]))
    links = a[np.searchsorted(end_a, ends)] << 32 | b[np.searchsorted(end_b, ends)]
    shared = end_a[closes_a]
    # Tokens in the order of the text: group by group, the first side's before the second's.
    through_a, through_b = np.flatnonzero(closes_a) + 1, np.flatnonzero(closes_b) + 1
    shown = np.empty(len(a) + len(b), dtype=np.int64)
    shown[np.arange(len(a)) + np.append(0, through_b)[np.searchsorted(shared, end_a)]] = 2 * a + closes_a
    shown[np.arange(len(b)) + through_a[np.searchsorted(shared, end_b)]] = 2 * (b + len(pair.a.bytes)) + closes_b
    n_links, n_groups = (np.diff(np.searchsorted(x, edges, side="right"), prepend=0) for x in (ends, shared))
    return links, n_links, n_groups, joined(pair.names, shown, last_a + last_b)


def pack_row(pair: Pair, pack: int, keys: list[object], texts: list[str]) -> tuple[int, list[dict[str, object]], np.ndarray, np.ndarray, bytes]:
    """Some documents aligned, the distinct links with their number of
    documents, and a compressed table of which document has which link how often."""
    cut = pieces(texts)
    found = cut.flatten().dictionary_encode()
    windows, n_windows = found.indices.to_numpy(), cut.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    document = np.repeat(np.arange(len(texts)), n_windows)
    ids, spelled = pair.encode(found.dictionary)
    # A text has no tokens if it is empty or a side's tokens don't spell it.
    good = np.array([t != "" for t in texts])
    good[document[~spelled[windows]]] = False
    windows, document = windows[good[document]], document[good[document]]
    used = np.bincount(windows, minlength=len(spelled)) > 0
    windows = (np.cumsum(used) - 1)[windows]
    ids = [x.filter(pa.array(used)) for x in ids]
    links, size, n_groups, shown = align(pair, ids) if used.any() else (*np.zeros((3, 0), np.int64), pa.array([], pa.large_binary()))
    sums = [np.bincount(document, weights=x[windows], minlength=len(texts)).astype(np.int64).tolist()
            for x in (*(pc.binary_length(x).to_numpy(zero_copy_only=False) // 4 for x in ids), n_groups, size)]
    groups_text = joined(shown, windows, np.cumsum(np.where(good, n_windows, 0)))
    documents = [{"key": k, "n_a": a, "n_b": b, "n_groups": g, "n_links": n, "groups_sha256": hashlib.sha256(memoryview(t.as_buffer())[:-1]).hexdigest() if g else ""}
                 for k, a, b, g, n, t in zip(keys, *sums, groups_text, strict=True)]
    distinct, link = np.unique(links, return_inverse=True)
    n = size[windows]
    place = np.arange(n.sum()) + np.repeat((np.cumsum(size) - size)[windows] - (np.cumsum(n) - n), n)
    entry, times = np.unique(np.repeat(document, n) * max(1, len(distinct)) + link[place], return_counts=True)
    document, link = np.divmod(entry, max(1, len(distinct)))
    table = np.stack([document, link, times]).astype("<u4").tobytes()
    return pack, documents, distinct, np.bincount(link, minlength=len(distinct)), zstandard.ZstdCompressor(level=1).compress(table)


def aligned_packs(docs: DataFrame, definition: str, model: bytes, key: str, text: str) -> DataFrame:
    """All documents aligned, about ``PACK_BYTES`` of text in each row."""

    def packed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, number = Pair(definition, model), TaskContext.get().partitionId() << 32
        names = ["pack", "documents", "links", "holders", "entries"]
        keys: list[object] = []
        texts: list[str] = []
        size = 0
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                keys.append(None if pd.isna(key) else key)
                texts.append(text or "")
                size += len(texts[-1]) + 1
                if size >= PACK_BYTES:
                    yield pd.DataFrame([pack_row(pair, number, keys, texts)], columns=names)
                    keys, texts, size, number = [], [], 0, number + 1
        if keys:
            yield pd.DataFrame([pack_row(pair, number, keys, texts)], columns=names)

    kind = docs.schema[key].dataType.simpleString()
    layout = f"pack long, documents array<struct<key: {kind}, {DOCUMENT}>>, links array<long>, holders array<long>, entries binary"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(packed, layout)


def link_counts(packs: DataFrame) -> DataFrame:
    """``(link, n, best)``: in how many documents two ids are linked, and
    whether no other id of the second vocabulary is linked to the first in more."""
    counts = packs.select(F.explode(F.arrays_zip("links", "holders")).alias("l")).groupBy(F.col("l.links").alias("link")).agg(F.sum("l.holders").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("link", 32)))  # at most the second vocabulary in a partition
    return counts.withColumn("best", F.col("n") == most)


def vocabulary_map(packs: DataFrame) -> DataFrame:
    """``(a, b, n)``: for every id of the first vocabulary the ids of the second
    that stand for it in the most documents."""
    return link_counts(packs).where("best").select(
        F.shiftright("link", 32).cast("int").alias("a"), F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b"), "n")


def align_documents(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, number of tokens on both sides (``n_a``,
    ``n_b``), of groups between shared token ends and of links, the links whose
    pair is the most frequent one of its first id (``n_best``, ties included),
    the sum of all links' document counts (``count_sum``) and a digest of the
    groups.

    A text that is null or empty, or that a tokenizer changes so that its
    tokens no longer spell it, has zeros and an empty digest.
    """
    packs = store(aligned_packs(docs, definition, model, key, text), "aligned-texts")
    counts = store(link_counts(packs), "link-counts")
    known = (
        packs.select("pack", F.explode("links").alias("link")).join(counts, "link")
        .groupBy("pack").agg(F.sort_array(F.collect_list(F.struct("link", "n", "best"))).alias("known"))
    )

    @F.pandas_udf("array<struct<n_best: long, count_sum: long>>")
    def summed(entries: pd.Series, size: pd.Series, n: pd.Series, best: pd.Series) -> pd.Series:
        out = []
        for raw, rows, count, top in zip(entries, size, n, best, strict=True):
            document, link, times = np.frombuffer(zstandard.ZstdDecompressor().decompress(raw), dtype="<u4").reshape(3, -1).astype(np.int64)
            sums = np.zeros((2, rows), dtype=np.int64)
            if len(link):
                np.add.at(sums[0], document, times * np.asarray(top, dtype=np.int64)[link])
                np.add.at(sums[1], document, times * np.asarray(count, dtype=np.int64)[link])
            out.append([{"n_best": x, "count_sum": y} for x, y in sums.T.tolist()])
        return pd.Series(out)

    full = packs.select("pack", "documents", "entries").join(known, "pack", "left")
    both = full.select("documents", summed("entries", F.size("documents"), "known.n", "known.best").alias("sums"))
    found = both.select(F.explode(F.arrays_zip("documents", "sums")).alias("r")).select("r.documents.*", "r.sums.*")
    return found.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
