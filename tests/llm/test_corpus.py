"""Corpus operators against brute-force versions, round trips and held-out rows.

All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rankwright.llm import (
    decontamination, jobs, language_id, line_dedup, mixing, passages, quality_trees, simhash, tokens, url_filters,
)
from rankwright.llm.statistics import text_statistics

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", "  \n\t ", "x", "!!! 123", "　é  日本", "a\n\n\nb", "w " * 3000, "it's <|endoftext|>  a \n \n b"]


def prose(seed: int, n: int, words: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}x" for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None) for i, t in enumerate(texts)], DOCS)


def changed(text: str, *at: int) -> str:
    words = text.split(" ")
    for i in at:
        words[i] = f"new{i}"
    return " ".join(words)


def test_simhash_groups_match_brute_force(spark):
    base = prose(1, 300)
    texts = [*ODD, *ODD[:3], base, base.upper(), *[changed(base, 7 * i) for i in range(12)], *[prose(s, 200) for s in range(20)]]
    rows = simhash.near_duplicates(documents(spark, texts)).collect()

    def plain(t):
        words = (t or "").encode().lower().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in rows} == set(
        zip(range(len(texts)), prints, group, strict=True))


def test_near_links_find_every_pair(spark):
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(60)}
    for v in list(values):
        values |= {v ^ sum(1 << b for b in draw.sample(range(64), k)) for k in (1, 2, 3, 4)}
    signed = {v - 2**64 if v >= 2**63 else v for v in values}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    want = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert {frozenset(r) for r in links} == want


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_lookups_are_not_broadcast(spark):
    # So few rows that Spark would send them everywhere, blind to what the look-ups add.
    prints = spark.range(100).toDF("fingerprint")
    assert "BroadcastHashJoin" in plan(prints.join(spark.range(100).toDF("fingerprint"), "fingerprint"))
    assert "Broadcast" not in plan(simhash.near_links(prints))


def test_near_duplicate_groups_are_not_broadcast(spark):
    docs = documents(spark, [*ODD, *ODD])
    assert "Broadcast" not in plan(simhash.near_duplicates(docs))
    assert "Broadcast" not in plan(simhash.keep_first(docs))


def test_document_hashes_are_not_broadcast(spark):
    docs = documents(spark, [prose(s, 60) for s in range(9)])
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    joins = [x for x in plan(decontamination.find_leaks(docs, items)).split("\n") if "BroadcastHashJoin" in x]
    assert joins and not [x for x in joins if "nth#" in x or "[doc#" in x or "BuildLeft" in x]


def test_language_model_on_held_out_rows(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language_id.identify(docs, jobs.language_model(docs)).where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    right = found.where("lang = lang_pred").count()
    assert right >= 0.98 * found.count()
    odd = language_id.identify(documents(spark, ODD), jobs.language_model(docs)).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in odd] == [not any(map(str.isalpha, t or "")) for t in ODD]
    assert all(0 <= r["score"] <= 1 for r in odd)
    empty = language_id.train(docs.where("false"))
    assert language_id.predict(empty, ["text"]) == (["und"], [0.0])


def test_suffix_automaton_parse_matches_plain_search():
    text, other = language_id.folded("abracadabra alakazam"), language_id.folded("abra zalak bra q")
    model = language_id.build_model({"a": text})
    known, want, at = bytes(text), 1, 0
    body = bytes(other)
    while at < len(body):
        n = 1
        while at + n <= len(body) and body[at : at + n] in known:
            n += 1
        if at + n > len(body):
            break
        want, at = want + 1, at + max(1, n - 1)
        if n == 1:  # a byte that the text lacks ends a phrase of its own
            continue
    assert language_id.phrase_counts(model, [other])[0, 0] == pytest.approx(want, abs=1)


def test_leaks_match_exact_containment(spark):
    items = [prose(s, 30, 5000) for s in range(100, 112)] + [None, "", "two words"]
    texts = [*ODD, *(prose(s, 150, 5000) + "\n" + items[s].upper() + ". " + prose(s + 50, 900, 5000) for s in range(6)),
             changed(items[7], 3), changed(items[8], *range(0, 30, 4)), " ".join(items[:12]), "Two, words!"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def plain(t):
        words = "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    want = {(i, j) for i, t in enumerate(texts) for j, q in enumerate(items)
            if plain(q) and len(plain(q) & plain(t)) >= 0.8 * len(plain(q))}
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(spark, texts), bench).collect()}
    assert got == want and len(want) >= 18
    assert decontamination.find_leaks(documents(spark, texts), bench.where("false")).count() == 0


def test_tokens_round_trip(spark):
    from tokenizers import Tokenizer

    texts = [*ODD, *[prose(s, 300, 90) for s in range(5)], "  lead", "trail  ", "a  b   c \n d"]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert plain.encode("a <|endoftext|> b", add_special_tokens=False).ids.count(50256) == 1  # the library's default
    start = 0
    rows = tokens.token_digests(documents(spark, texts), jobs.tokenizer_definition(), 2).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    plain.encode_special_tokens = True
    as_text = tokens.CachedTokenizer(jobs.tokenizer_definition(), specials_as_text=True)
    for text, ids in zip(texts, as_text.encode([t or "" for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7], dtype=np.uint32)
    for n in range(len(numbers) + 1):
        assert (tokens.unpack(*tokens.pack(numbers[:n]), n) == numbers[:n]).all()


def test_pieces_are_encoded_once(monkeypatch):
    tokenizer = tokens.CachedTokenizer(jobs.tokenizer_definition())
    half = [" ".join(map(str, range(start, start + 120_000))) for start in (0, 120_000)]
    before = tokenizer.encode(half)
    monkeypatch.setattr(tokenizer, "ids", lambda texts: [] if not texts else pytest.fail("encoded again"))
    assert tokenizer.encode(half) == before
    assert [tokenizer.encode([t])[0] for t in half] == before


def test_a_word_is_encoded_once_whatever_marks_follow_it(monkeypatch):
    tokenizer = tokens.CachedTokenizer(jobs.tokenizer_definition())
    before = tokenizer.encode(["The caf\u00e9 is open, they say. Yes!\nNo; 12 (or 13)"])
    assert before == [np.array(tokenizer.tokenizer.encode("The caf\u00e9 is open, they say. Yes!\nNo; 12 (or 13)").ids, "<u4").tobytes()]
    monkeypatch.setattr(tokenizer, "ids", lambda texts: [] if not texts else pytest.fail("encoded again"))
    for text in ("The open caf\u00e9. 12, they 13)", "No, they say!\nNo. is caf\u00e9,"):
        assert tokenizer.encode([text]) == [np.array(tokenizer.tokenizer.encode(text).ids, "<u4").tobytes()]


def test_pieces_never_part_what_is_merged():
    parts = ["a", "The", "\u00e9", "\u00d7", "\u0416", "\u0663", "\u00b2", "9", "12", "'", "'s", "'ll", ".", ",", "!", "_", " ", " ", "  ", "\n", "\t", "\r\n",
             "\u00a0", "\u2009", "\u3000", "\x85", "\x1c", "\x00", "\u2014", "\u4e2d", "\u3002", "<|endoftext|>", "<|"]
    picks = np.random.default_rng(1)
    texts = ["".join(parts[i] for i in picks.integers(0, len(parts), n % 20)) for n in range(4000)]  # made up for the test
    for as_text in (False, True):
        tokenizer = tokens.CachedTokenizer(jobs.tokenizer_definition(), specials_as_text=as_text)
        want = tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert tokenizer.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in want]


def test_mixing_meets_its_targets(spark):
    texts = [prose(s, 80) + (" vile awful" if s % 4 == 0 else "") for s in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, "bad").otherwise("fine").alias("domain"))
    model = mixing.train(docs, labels, ["fine", "bad"])
    rates = mixing.document_rates(docs, model, {"fine": 0.9, "bad": 0.1}, keep="fine")
    bad, fine = rates.agg(F.sum(F.expr("rate * n_tokens * p_bad")), F.sum(F.expr("rate * n_tokens * p_fine"))).first()
    assert bad / (bad + fine) == pytest.approx(0.1, abs=0.005)
    assert rates.where("rate < 0").count() == 0 and rates.count() == 402
    assert mixing.mix(docs, model, {"fine": 1, "bad": 0}, keep="fine").where("text like '%vile%'").count() == 0


def test_lines_match_brute_force(spark):
    base = [prose(s, 12, 60) for s in range(30)]
    texts = ["\n".join(base[:10]), "\n".join([changed(base[3], 2), base[12], "", base[4]]), *ODD,
             "\n".join([changed(b, 1) for b in base[8:14]]), "\n".join(base[10:])]
    seen, want = [], {}
    for i, t in enumerate(texts):
        gone = []
        for n, line in enumerate((t or "").split("\n")):
            words = set(line.lower().split())
            if words:
                if any(len(words & s) >= 0.8 * len(words | s) for s in seen):
                    gone.append(n)
                seen.append(words)
        want[i] = gone
    got = {r["doc_id"]: r["repeated"] for r in line_dedup.repeated_lines(documents(spark, texts)).collect()}
    assert got == want and sum(map(len, want.values())) > 8


def test_word_counts_reach_the_driver_packed(spark, monkeypatch):
    rows = spark.range(1, 3001).selectExpr("transform(sequence(1, 1 + id % 3), x -> id * x) as words")
    want = np.bincount(np.concatenate([r["words"] for r in rows.collect()]), minlength=line_dedup.BUCKETS)
    fetched, collect = [], type(rows).collect
    monkeypatch.setattr(type(rows), "collect", lambda df: fetched.append(collect(df)) or fetched[-1])
    monkeypatch.setattr(type(rows), "toPandas", lambda df: pytest.fail("a row for every bucket"))
    counts = line_dedup.word_counts(rows)
    assert (counts == np.where(want > 0, 8 * np.log2(np.maximum(want, 1)), 0).astype(np.uint8)).all()
    assert sum(map(len, fetched)) < 100 < (want > 0).sum()


def test_different_words_with_one_checksum_stay(spark):
    assert zlib.crc32(b"203792644555") == zlib.crc32(b"202674252104")
    rows = line_dedup.repeated_lines(documents(spark, ["202674252104", "203792644555"])).collect()
    assert [r["repeated"] for r in rows] == [[], []]


def test_passages_of_documents_that_share_a_key(spark):
    passage = prose(1, 80, 10**6)
    texts = [(0, f"{prose(2, 90, 10**6)} {passage}"), (1, prose(3, 120, 10**6)), (2, f"{passage} {prose(4, 70, 10**6)}"), (2, prose(3, 120, 10**6))]
    rows = passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["source"], r["start"], r["end"]) for r in rows) == [(2, 0, 0, 80), (2, 1, 0, 120)]


def test_passages_are_found_despite_changes(spark):
    passage, own = prose(1, 90, 10**6), [prose(s, 300, 10**6) for s in range(10, 20)]
    texts = [*ODD, *own, *(f"{prose(s, 100, 10**6)} {changed(passage, 20, 55)} {prose(s + 9, 60, 10**6)}" for s in range(50, 54)), own[0]]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    first = len(ODD) + len(own)
    assert {(r["doc_id"], r["source"]) for r in rows} == {(first + i, first) for i in (1, 2, 3)} | {(first + 4, len(ODD))}
    assert all(abs(r["start"] - 100) <= 2 and abs(r["end"] - 190) <= 2 for r in rows if r["source"] == first)
    a, b = np.array([1, 2, 3, 4, 5]), np.array([2, 9, 3, 5])
    assert passages.similarity(a, b) == pytest.approx(2 * 3 / 9)


def test_only_texts_that_can_share_a_passage_are_aligned(monkeypatch):
    rng = np.random.default_rng(5)
    for changed in range(0, 40, 2):  # made-up texts with a passage of which some words are changed, left out or added
        a, b = rng.integers(0, 1 << 32, (2, 200), dtype=np.uint32)
        part = a[60:120].copy()
        part[rng.permutation(60)[:changed]] = 0
        b = np.concatenate([b[:90], np.delete(part, rng.permutation(60)[: changed // 4]), b[90:]])
        best = max(passages.similarity(a[i:j], b[90:k]) for i in (60, 62) for j in (112, 116, 120) for k in range(130, 151))
        assert passages.may_share(a, b, 50, 0.8) or best < 0.8
    monkeypatch.setattr(passages, "matches", lambda *_: pytest.fail("aligned"))
    a, b = rng.integers(0, 1 << 32, (2, 400), dtype=np.uint32)
    b[10:20] = a[50:60]
    assert passages.shared_passages(a, b, 50, 0.8) == []


@pytest.mark.parametrize("between", [50, 110, 250, 500])
def test_copied_passages_around_other_words_are_both_found(spark, between):
    head, foot = prose(1, 100, 10**6), prose(2, 100, 10**6)
    rows = passages.repeated_passages(documents(spark, [f"{head} {prose(s, between, 10**6)} {foot}" for s in (3, 4)])).collect()
    assert sorted((r["start"], r["end"], r["similarity"]) for r in rows) == [(0, 100, 1.0), (100 + between, 200 + between, 1.0)]


def test_passages_made_of_known_parts_are_found(spark):
    parts = [prose(s, 20, 10**6) for s in (1, 2, 3)]
    joints = [" ".join(" ".join(parts[i : i + 2]).split()[10:30]) for i in (0, 1)]  # known too, so no seed is new
    known = [f"{prose(s, 80, 10**6)} {p} {prose(s + 50, 80, 10**6)}" for s, p in enumerate([*parts, *joints], 10)]
    later = [f"{prose(s, 80, 10**6)} {' '.join(parts)} {prose(s + 50, 80, 10**6)}" for s in (30, 31)]
    rows = passages.repeated_passages(documents(spark, known + later)).collect()
    assert [(r["doc_id"], r["source"], r["start"], r["end"]) for r in rows] == [(6, 5, 80, 140)]


def test_short_passages_with_every_tenth_word_changed_are_found(spark):
    texts = []
    for s in range(100):
        words = 50 + s % 11
        passage = prose(s, words, 10**6)
        texts += [f"{prose(s + 1000 * k, 70, 10**6)} {p} {prose(s + 1000 * k + 500, 70, 10**6)}"
                  for k, p in enumerate((passage, changed(passage, *range(5, words, 10))), 1)]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["source"]) for r in rows} == {(i + 1, i) for i in range(0, 200, 2)}


def test_trees_keep_their_constraints_and_statistics():
    draw = np.random.default_rng(0)
    x = draw.random((600, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + 0.2 * draw.random(600) < 0.7).astype(float)
    trees = quality_trees.fit_trees(x, y, np.array([-1, 0]))
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], axis=1)
    assert (np.diff(trees.score(line)) <= 1e-12).all() and ((trees.score(x) > 0.5) == y).mean() > 0.9
    s = text_statistics("a b c x a b c\n#| é\n\n#| é\n \n")
    assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == (11, 13, 4, 1, 6)
    assert text_statistics(None) == text_statistics("")


def test_url_entries_hold_for_their_time(spark):
    entries = spark.createDataFrame(
        [("bad.example", "block", "2024-01-10"), ("bad.example", "remove", "2024-03-05"), ("ok.bad.example", "allow", "2024-01-01"),
         ("x.example/page", "block", "2024-01-01"), (None, "block", "2024-01-01"), ("bad.example", "block", "2025-01-01")],
        "target string, action string, since string").withColumn("since", F.to_timestamp("since"))
    shots = [("http://WWW.bad.example:80/a?b", "2024-01-09", True), ("http://www.bad.example/a", "2024-02-20", False),
             ("https://bad.example", "2024-03-05", True), ("https://ok.bad.example/", "2024-02-20", True),
             ("https://x.example/page/?q#f", "2024-06-01", False), ("https://x.example/other", "2024-06-01", True),
             (None, "2024-06-01", True), ("", None, True), ("https://bad.example/z", "2026-05-01", False)]
    captures = spark.createDataFrame([(i, u, t) for i, (u, t, _) in enumerate(shots)], "page_id long, url string, fetched_at string")
    captures = captures.withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = {r["page_id"]: r["allowed"] for r in url_filters.judge_captures(captures, entries).collect()}
    assert got == {i: ok for i, (_, _, ok) in enumerate(shots)}


def test_pipeline_on_odd_tables(spark, odd):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    out = corpus_pipeline.run(spark, odd)
    assert 0.5 * docs.count() < out.count() <= docs.count()
    assert out.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


@pytest.mark.parametrize("job", [
    jobs.quality_scores, jobs.quality_verdicts, jobs.document_languages, jobs.token_store, jobs.repeated_lines, jobs.benchmark_leaks,
    jobs.repeated_passages, jobs.simhash_groups, jobs.mixing_rates])
def test_jobs_on_odd_and_empty_tables(spark, odd, tmp_path, job):
    assert job(spark, odd).count() > 0
    for t in ("documents", "labels", "benchmark"):
        spark.read.parquet(os.path.join(odd, f"{t}.parquet")).where("false").write.parquet(f"{tmp_path}/{t}.parquet")
    assert job(spark, str(tmp_path)).count() == 0
