"""Token alignment against a plain comparison of all token pairs."""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter, defaultdict

import pytest

from rankwright.llm import alignment, jobs

# Made-up texts, some of them odd.
TEXTS = [
    (0, "The quick brown fox, 123 times!  Two spaces."), (1, "The quick brown fox, 123 times!  Two spaces."), (2, None), (3, ""),
    (4, " "), (5, "\n\n tabs\tand\r\nlines "), (6, "naïve café 東京 😀 x\u0000y"), (7, "a▁b marks"), (8, "<|endoftext|> </s> <0x0A> [UNK]"),
    (9, "internationalisation of the universities' counterrevolutionaries"), (None, "no key"), (9, "a repeated key"),
    (10, "ﬁne ligature and é combining"), (11, "word " * 30_000), (12, "x" * 5_000), (13, "don't they're 'quoted' it''s"),
]


@pytest.fixture(scope="module")
def files():
    return jobs.tokenizer_definition(), jobs.tokenizer_file("piece_bpe_32k.model")


def plain(files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first = Tokenizer.from_str(files[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=files[1])
    letters = alignment.byte_characters()
    assert decoders.ByteLevel().decode(["".join(c for c, b in letters.items() if b < 128)]) == "".join(chr(b) for b in letters.values() if b < 128)

    def spelled(piece):
        return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6 else piece.replace("▁", " ").encode()

    found = []
    for key, text in TEXTS:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        words = [[bytes(letters[c] for c in first.id_to_token(i)) for i in a], [spelled(second.id_to_piece(i)) for i in b]]
        if not text or any(b"".join(w) != (" " + text).encode() for w in words):
            found.append((key, 0, 0, [], []))
            continue
        ends = [list(itertools.accumulate(map(len, w))) for w in words]
        links, i, j = [], 0, 0
        while i < len(a) and j < len(b):  # both are in order, so overlapping ranges are met in one walk
            links.append((a[i], b[j]))
            e, f = ends[0][i], ends[1][j]
            i, j = i + (e <= f), j + (f <= e)
        shared, groups = sorted(set(ends[0]) & set(ends[1])), []
        place = [{e: n + 1 for n, e in enumerate(x)} for x in ends]
        was = (0, 0)
        for e in shared:
            now = (place[0][e], place[1][e])
            groups.append(",".join(map(str, a[was[0] : now[0]])) + "|" + ",".join(map(str, b[was[1] : now[1]])))
            was = now
        found.append((key, len(a), len(b), groups, links))
    count = Counter(pair for *_, links in found for pair in set(links))
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    return [(key, n_a, n_b, len(groups), len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for key, n_a, n_b, groups, links in found]


@pytest.mark.parametrize("pack_bytes", [alignment.PACK_BYTES, 40])
def test_alignment_agrees_with_all_pairs(spark, files, monkeypatch, pack_bytes):
    monkeypatch.setattr(alignment, "PACK_BYTES", pack_bytes)
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "1 as links", "'x' as key", "2 as n")
    got = alignment.align_documents(docs.repartition(2), *files)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain(files), key=repr)


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert alignment.align_documents(docs, *files).collect() == []


def test_vocabulary_map_names_the_usual_counterpart(spark, files):
    docs = spark.createDataFrame([(i, "the same words again") for i in range(3)], "doc_id int, text string")
    pairs = alignment.vocabulary_map(alignment.aligned_packs(docs, *files, "doc_id", "text")).collect()
    pair = alignment.Pair(*files)
    assert {(pair.a.bytes[r.a], pair.b.bytes[r.b], r.n) for r in pairs} >= {(b" the", b" the", 3), (b" same", b" same", 3)}


def test_words_are_aligned_once_for_many_documents(files, monkeypatch):
    pair, sizes = alignment.Pair(*files), []
    align = alignment.align
    monkeypatch.setattr(alignment, "align", lambda p, ids: sizes.append(len(ids[0])) or align(p, ids))
    texts = ["one two three", "three two one", "two  two", ""]
    documents = alignment.pack_row(pair, 0, list(range(4)), texts)[1]
    assert sizes == [4]  # one, two, three, and the text with two spaces as a whole
    assert [d["n_groups"] > 0 for d in documents] == [True, True, True, False]
