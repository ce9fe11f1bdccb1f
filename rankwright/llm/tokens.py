"""Token ids in a compact binary table.

Ids are replaced by their frequency rank, so frequent ones are small numbers,
and stored with one to four bytes each. The lengths lie apart from the data, as
two bits per id in control bytes; a reader looks them up in a table and decodes
a whole document with array operations.

A token folder holds three Parquet tables: ``documents`` (shard, offset in the
shard, key, number of ids, control bytes, data bytes; in ascending key order),
``shards`` (first position of each) and ``ranks`` (the id of every rank).
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import fresh_path, groups, store

#: Encoded pieces of text that a Python process remembers.
REMEMBERED = 600_000
#: Characters of text that are encoded at once.
ENCODED = 4 << 20
#: How the vocabulary of byte-level BPE writes a space and a line break.
SPACE, BREAK = "\u0120", "\u010a"
#: Kinds of UTF-8 bytes. ``OPEN`` ones may be white space or not, and ``OTHER`` ones belong to any character that isn't.
OPEN, WHITE, BLANK, LETTER, DIGIT, MARK, QUOTE, OTHER = range(8)
KINDS = np.full(256, OPEN, dtype=np.uint8)
KINDS[33:127], KINDS[128:] = MARK, OTHER
for _kind, _bytes in ((WHITE, b"\t\n\v\f\r"), (BLANK, b" "), (QUOTE, b"'"), (DIGIT, b"0123456789"),
                      (LETTER, b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")):
    KINDS[list(_bytes)] = _kind
#: First bytes of two-byte characters that are letters: Latin with marks (but for two signs) and Cyrillic.
LETTER_PAIRS = np.isin(np.arange(256), [*range(0xC3, 0xCA), 0xD0, 0xD1])
#: White space and signs among the longer characters.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1(?:\x9a\x80|\xa0\x8e)|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")
SIGNS = re.compile(rb"\xc3[\x97\xb7]")
#: After which kind (row) a byte of which kind (column) always opens a new piece.
OPENS = np.zeros((8, 8), dtype=bool)
OPENS[LETTER:, [WHITE, BLANK]] = True
OPENS[LETTER, [DIGIT, MARK, QUOTE]] = OPENS[DIGIT, [LETTER, MARK, QUOTE]] = OPENS[MARK, [LETTER, DIGIT]] = True
#: A piece that keeps its ids among others: no white space but one space before it.
PLAIN = r"^ ?[^\s\pZ\x00-\x1f\x{85}\x{180e}]+$"
#: Lengths of the four values that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
#: By the bytes that a value has after its first: which of four bytes it takes, as flags and as bits.
TAKEN = np.array([0x1, 0x101, 0x10101, 0x1010101], dtype="<u4")
BITS = TAKEN * np.uint32(255)


def pieces(texts: list[str]) -> pa.Array:
    """Each text as a list of pieces, cut at single spaces; the space before a
    later piece isn't written. Cuts lie only where byte-level BPE never merges:
    at a single space that has a non-white-space character beside it."""
    odd = [i for i, t in enumerate(texts) if "  " in t or t[:1] == " " or t[-1:] == " " or re.search(r"\s \s", t)]
    if not odd:
        return pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    plain = sorted(set(range(len(texts))).difference(odd))
    cut = pa.array([re.split(r"(?<=\S) (?=\S)", texts[i]) for i in odd], pa.list_(pa.large_string()))
    order = np.argsort(np.array(plain + odd))
    return pa.concat_arrays([pieces([texts[i] for i in plain]), cut]).take(pa.array(order)) if plain else cut


def word_pieces(texts: list[str], kept: re.Pattern[bytes] | None) -> tuple[pa.Array, np.ndarray]:
    """All texts cut into words, numbers and punctuation, each with the space
    before it, and how many pieces there are up to the end of each text.

    Byte-level BPE never merges over these cuts. Where the bytes alone don't
    tell that, there is no cut, nor within what ``kept`` matches.
    """
    _, offsets, data = pa.array(texts, pa.large_string()).buffers()
    ends = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    size = int(ends[-1])
    if not size:
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    raw = np.frombuffer(data, np.uint8)[:size]
    kind = KINDS[raw]
    pairs = np.flatnonzero(LETTER_PAIRS[raw])
    kind[pairs] = kind[pairs + 1] = LETTER
    for pattern, it in ((WIDE_SPACE, OPEN), (SIGNS, OTHER)):
        for m in pattern.finditer(raw):
            kind[m.start() : m.end()] = it
    opens = np.ones(size, dtype=bool)
    opens[1:] = OPENS.ravel()[kind[:-1] << 3 | kind[1:]]
    alone = np.flatnonzero(kind[1:-1] == WHITE) + 1  # a line break between two words is a piece of its own
    opens[alone[(kind[alone - 1] >= LETTER) & (kind[alone + 1] >= LETTER)] + 1] = True
    for m in kept.finditer(raw) if kept else ():
        opens[m.start() + 1 : m.end()] = False
    opens[ends[:-1][ends[:-1] < size]] = True
    starts = np.flatnonzero(opens)
    cut = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, size)), data])
    return cut, np.searchsorted(starts, ends[1:])


def binaries(data: object, ends: np.ndarray) -> pa.Array:
    """Binary values that lie end to end in ``data``, from the byte where each ends."""
    offsets = np.append(0, ends).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def joined(values: pa.Array, numbers: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The values of these numbers, joined up to each of the ``stops``."""
    _, offsets, data = values.take(pa.array(numbers)).buffers()
    if data is None or not len(numbers):
        return binaries(b"", np.zeros(len(stops)))
    return binaries(data, np.frombuffer(offsets, np.int64)[stops])


class Memory:
    """Ids of distinct pieces of text. Arrow arrays hold them in a fraction of
    the space that a dictionary takes."""

    def __init__(self, learn: Callable[[list[str]], pa.Array]) -> None:
        self.learn = learn
        self.forget()

    def forget(self) -> None:
        self.known, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def look_up(self, wanted: pa.Array) -> pa.Array:
        """Ids of each of the pieces, which are distinct."""
        at = pc.index_in(wanted, value_set=self.known)
        new = wanted.filter(pc.is_null(at))
        at = at.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        at[at < 0] = len(self.known) + np.arange(len(new))
        if len(new):
            self.known = pa.concat_arrays([self.known, new])
            self.ids = pa.concat_arrays([self.ids, self.learn(new.to_pylist())])
        found = self.ids.take(pa.array(at))
        if len(self.known) > REMEMBERED:
            self.known, self.ids = wanted, found
        return found


class CachedTokenizer:
    """Encodes texts piecewise and remembers the pieces.

    A special token written out in a text becomes that token, or with
    ``specials_as_text`` ordinary text.
    """

    def __init__(self, definition: str, specials_as_text: bool = False) -> None:
        from tokenizers import Tokenizer

        # A task has a core of its own, and every further thread keeps memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = specials_as_text
        vocabulary = self.tokenizer.get_vocab()
        self.line_break = vocabulary[BREAK]
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[self.line_break, *(i for token, i in vocabulary.items() if token.startswith((SPACE, " ")))]] = True
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added)) if added else None
        self.words, self.later = Memory(self.apart), Memory(self.after_space)

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in found]

    def whole(self, texts: list[str]) -> pa.Array:
        return pa.array([x.tobytes() for x in self.ids(texts)], pa.large_binary())

    def apart(self, new: list[str]) -> pa.Array:
        """Ids of each piece as a text of its own. Many are encoded as one text:
        the only token of each that starts with a space, or else that of a line
        break put before it, parts them again."""
        plain = pc.match_substring_regex(pa.array(new, pa.large_string()), PLAIN).to_numpy(zero_copy_only=False)
        some = [p if p[0] == " " else "\n" + p for p in map(new.__getitem__, np.flatnonzero(plain))]
        ids = np.concatenate([np.zeros(0, "<u4"), *self.ids(["".join(some[i : i + 256]) for i in range(0, len(some), 256)])])
        added = ids == self.line_break
        ends = np.append(np.flatnonzero(self.opens[ids]), len(ids))[1:]
        found = binaries(ids[~added], 4 * (ends - np.append(0, np.cumsum(added))[ends]))
        if plain.all():
            return found
        found = pa.concat_arrays([found, self.whole([new[i] for i in np.flatnonzero(~plain)])])
        return found.take(pa.array(np.argsort(np.argsort(~plain, kind="stable"))))

    def after_space(self, new: list[str]) -> pa.Array:
        """Ids of pieces that follow a space."""
        return self.apart([" " + p for p in new])

    def forget(self) -> None:
        """Free the remembered pieces, and give their memory back to the system
        where the C library can."""
        self.words.forget()
        self.later.forget()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if not texts:
            return []
        words, stops = word_pieces(texts, self.added)
        distinct = words.dictionary_encode()
        return joined(self.words.look_up(distinct.dictionary), distinct.indices.to_numpy(), stops).to_pylist()


def tokenizer_of(definition: str) -> CachedTokenizer:
    """One tokenizer per Python process and definition.

    It is kept on the ``tokenizers`` module: this module's own globals are
    sent with each task and last no longer than it.
    """
    import tokenizers

    kept = vars(tokenizers).setdefault("_cached_tokenizers", {})
    if definition not in kept:
        kept[definition] = CachedTokenizer(definition)
    return kept[definition]


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of nonnegative 32-bit numbers."""
    ranks = ranks.astype("<u4")
    extra = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    for most in (0xFF, 0xFFFF, 0xFFFFFF):
        extra[: len(ranks)] += ranks > most
    four = extra.view("<u4")
    control = (four | four >> 6 | four >> 12 | four >> 18).astype(np.uint8)
    return control.tobytes(), ranks.view(np.uint8)[np.flatnonzero(TAKEN[extra[: len(ranks)]].view(bool))].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that :func:`pack` stored."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    at = np.cumsum(lengths) - lengths
    from_each = np.ndarray(len(data), "<u4", data + b"\0\0\0", strides=(1,))  # the four bytes from every place on
    return from_each[at] & BITS[lengths - 1]


def expand(ids: bytes) -> np.ndarray:
    """The ids that :func:`tokenize` compressed."""
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(ids), dtype="<u4")


def tokenize(docs: DataFrame, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids)`` with the ids of each whole text and ``end_id`` as 32-bit
    integers, compressed; a null text has the end id only."""
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer, compress = tokenizer_of(definition), zstandard.ZstdCompressor(level=1).compress
        try:
            for texts in batches:
                out: list[bytes] = []
                for part in groups([len(t or "") for t in texts], ENCODED):
                    out += [compress(ids + end) for ids in tokenizer.encode([t or "" for t in texts.iloc[part]])]
                yield pd.Series(out, dtype=object)
        finally:  # an idle worker process may live on for long
            tokenizer.forget()

    return docs.select(F.col(key).alias("key"), encoded(F.col(text)).alias("ids"))


def id_counts(tokens: DataFrame) -> DataFrame:
    """``(id, n)``: how often each id occurs in the whole table."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for i in range(0, len(batch), 256):
                ids = np.concatenate([expand(x) for x in batch["ids"].iloc[i : i + 256]])
                n = np.bincount(ids, minlength=len(total))
                n[: len(total)] += total
                total = n
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    return tokens.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int,
                 key: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` into a new token folder at ``path``.

    Documents are written in ascending key order, null keys first; rows that
    share a key are in a fixed order. Each text is tokenized once.
    """
    spark = docs.sparkSession
    tokens = store(tokenize(docs, definition, end_id, key, text), "token-ids")
    ranked = sorted(((-r["n"], r["id"]) for r in id_counts(tokens).collect()))  # as many rows as the vocabulary has at most
    ids = np.array([i for _, i in ranked], dtype=np.int64)
    rank = np.zeros(int(ids.max(initial=0)) + 1, dtype=np.uint32)
    rank[ids] = np.arange(len(ids))

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for k, raw in zip(batch["key"], batch["ids"], strict=True):
                ranks = rank[expand(raw)]
                rows.append((shard, offset, None if pd.isna(k) else k, len(ranks), *pack(ranks)))
                offset += len(ranks)
            yield pd.DataFrame(rows, columns=["shard", "offset", "key", "n_tokens", "control", "data"]).astype({"key": batch["key"].dtype})

    kind = tokens.schema["key"].dataType.simpleString()
    layout = f"shard int, offset long, key {kind}, n_tokens long, control binary, data binary"
    # Ranges are drawn from a sample of their columns, so a short digest stands for the ids there.
    tie = F.crc32("ids")
    (tokens.repartitionByRange("key", tie).sortWithinPartitions("key", tie, "ids")
     .mapInPandas(encode, layout).write.parquet(f"{path}/documents"))
    sums = spark.read.parquet(f"{path}/documents").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    sums.select("shard", before.alias("first")).write.parquet(f"{path}/shards")
    spark.createDataFrame([(i, int(x)) for i, x in enumerate(ids)], "rank int, id long").coalesce(1).write.parquet(f"{path}/ranks")


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The documents of a token folder: key, ``start`` (ids of all documents
    before it), ``n_tokens`` and the decoded ``ids`` as 32-bit integers."""
    ranks = spark.read.parquet(f"{path}/ranks").collect()  # bounded by the vocabulary
    ids = np.zeros(len(ranks), dtype="<u4")
    ids[[r["rank"] for r in ranks]] = [r["id"] for r in ranks]

    @F.pandas_udf("binary")
    def decoded(control: pd.Series, data: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series([ids[unpack(c, d, n)].tobytes() for c, d, n in zip(control, data, count, strict=True)],
                         dtype=object)

    documents, shards = spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/shards")
    return documents.join(F.broadcast(shards), "shard").select(
        F.col("key").alias(key), (F.col("first") + F.col("offset")).alias("start"), "n_tokens",
        decoded("control", "data", "n_tokens").alias("ids"))


def token_digests(docs: DataFrame, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write a token folder in the shared work folder, read it back, and return
    key, ``start``, ``n_tokens`` and ``ids_crc32`` of every document."""
    path = fresh_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, definition, end_id, key, text)
    return read_tokens(docs.sparkSession, path, key).select(key, "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
