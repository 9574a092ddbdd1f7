"""Operators that relate documents to each other, against plain Python."""

import base64
import hashlib
import math
import re
import weakref
from collections import Counter

import numpy as np
from corpus import documents, words
from pyspark.sql import functions as F

from rivulet.llm import language_model, warc
from rivulet.llm.language_model import _dealt, language_scores
from rivulet.llm.packing import best_fit, packed, text_cluster


def test_language_model_beats_word_shares_and_counts_right(spark):
    # Words follow each other in pairs, which only a model with contexts can use.
    pairs = [(500 + i, " ".join(f"{w} then{w}" for w in words(i, 80))) for i in range(60)]
    docs = documents(spark, pairs)
    out = language_scores(docs, F.col("doc_id") % 5 == 0).collect()
    tokens = {r.text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", r.text or "")] + [None]
              for r in docs.collect()}
    counts = Counter(w for r in docs.collect() if r.doc_id is None or r.doc_id % 5 for w in tokens[r.text])
    total = sum(counts.values())
    expected = Counter()
    for r in docs.collect():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[r.text])
        expected[r.doc_id, len(tokens[r.text]), sum(w in counts for w in tokens[r.text]), round(base, 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in out) == expected
    assert {r.train_tokens for r in out} == {total}
    held = [r for r in out if r.held_out and r.doc_id >= 500]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_each_word_is_a_context_of_its_own(spark, monkeypatch):
    # Three hundred made-up words, each always followed by its own partner; what comes next is open.
    rng = np.random.default_rng(3)
    texts = [(i, " ".join(f"a{w} b{w}" for w in rng.integers(0, 300, 100))) for i in range(100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    # Half of a text's words are certain, the others are one of 300.
    ideal = -100 * math.log10(300)
    found = []
    for common in (60_000, 40):
        monkeypatch.setattr(language_model, "COMMON", common)
        monkeypatch.setattr(language_model, "PART_BYTES", 1 << 15)
        rows = language_scores(docs, F.col("doc_id") % 5 == 0).collect()
        found.append({r.doc_id: r for r in rows})
        held = [r.score for r in rows if r.held_out]
        assert len(held) == 20 and 1.2 * ideal < np.mean(held) < ideal
    # How words are dealt out changes no count, and scores by the chance of sampling only.
    for one, other in ((found[0][i], found[1][i]) for i in found[0]):
        assert (one.n_known, one.n_tokens, one.train_tokens) == (other.n_known, other.n_tokens, other.train_tokens)
        assert math.isclose(one.base_score, other.base_score, rel_tol=1e-9)
        assert math.isclose(one.score, other.score, rel_tol=0.02)


def test_one_part_of_the_language_model_is_held_at_a_time(monkeypatch):
    held = weakref.WeakSet()

    class Part(language_model._Part):
        def __init__(self, *args):
            assert not held
            super().__init__(*args)
            held.add(self)

    monkeypatch.setattr(language_model, "_Part", Part)
    codes = np.random.default_rng(5).integers(1 << 56, 1 << 57, 1000, dtype=np.uint64)
    pairs = language_model._summed(codes, codes[::-1], None, 8)
    assert len(pairs) == 8
    sums = next(language_model._add_up([], 0, 10)(iter([pairs])))["sums"].flatten().to_numpy()
    assert sums[-2] == 1000


def test_words_of_the_language_model_are_numbered_in_order():
    rng = np.random.default_rng(6)
    for n, rare in ((0, 0), (1, 0), (1, 1), (900, 0.4), (900, 1)):
        words = np.where(rng.random(n) < rare, rng.integers(1 << 56, (1 << 56) + 200, n), rng.integers(0, 300, n)).astype(np.uint64)
        for values in (words, np.sort(words)):
            different, places = language_model._numbered(values)
            assert different.tolist() == sorted(set(values.tolist())) and (different[places] == values).all()
    # Many of these begin with the same bits.
    common = np.unique(np.concatenate([rng.integers(0, 1 << 64, 500, dtype=np.uint64), np.arange(40, dtype=np.uint64)]))
    assert (language_model._Common(common).places(common) == np.arange(len(common))).all()


def test_archives_come_back_whole(spark, tmp_path):
    # Bytes that don't compress, so that the magic also occurs inside members.
    noise = "".join(map(chr, np.random.default_rng(0).integers(32, 0x2FF, 300_000)))
    pages = [(1, "http://a/ b", "<p>same"), (2, None, "<p>same"), (3, "u", None), (4, "u", ""), (5, "u", noise), (5, "u", noise),
             (None, "u", "<p>same"), (6, "u", "one")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = warc.read_archives(spark, str(tmp_path / "a")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    largest = {"<p>same": 2, "": 4, noise: 5, "one": 6}

    def told(page, html):
        html, data = html or "", (html or "").encode()
        first = page == largest[html]
        return (page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first else "revisit",
                None if first else largest[html], data if first else None)

    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                    None if r.payload is None else bytes(r.payload)) for r in rows) == Counter(told(p, h) for p, _, h in pages)


def test_a_magic_inside_a_member_does_not_end_it():
    member = warc._member(b"WARC/1.1\r\n" + bytes(range(256)) * 20)
    maker = warc._Assembler()
    assert maker.add(member[3:40]) is None
    # What follows a false magic is handed over without it.
    rest = member[40:]
    maker.raw.append(rest)
    assert maker.packer.decompress(rest)


def test_packing_keeps_every_word_and_no_conflict(spark):
    docs = documents(spark).withColumn("cluster", text_cluster())
    rows = packed(docs, 128).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.sequence_id] += r.n_words
    assert max(sizes.values()) <= 128
    expected = Counter()
    for r in docs.collect():
        expected[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    got = Counter()
    for r in rows:
        got[r.doc_id] += r.n_words
    assert got == expected
    seen = Counter((r.sequence_id, r.source) for r in rows if r.source is not None)
    assert max(seen.values()) == 1


def test_best_fit_takes_the_tightest_free_sequence():
    lengths, source = np.array([8, 7, 3, 2, 2]), np.array([0, 1, 1, 0, -1])
    # 3 fits beside 7 but shares its source, and 2 doesn't fit beside 8's source.
    assert best_fit(lengths, [source], 10).tolist() == [0, 1, 2, 1, 0]


def test_words_are_dealt_only_to_parts_that_get_some():
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 50, np.uint64))
    present, bounds = _dealt(keys, 1_000_000)
    assert len(present) == len(bounds) - 1 <= 50 and (np.diff(bounds) > 0).all() and bounds[-1] == 50
    assert present.tolist() == sorted({int(k) * 1_000_000 >> 64 for k in keys})
    assert len(_dealt(keys[:0], 9)[0]) == 0
