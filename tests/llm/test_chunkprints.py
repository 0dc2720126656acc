"""Chunk fingerprints: independent of neighbours, stable under shifts."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter

from pyspark.sql import functions as F

from wifiq.llm import chunkprints as c


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeiourstlné") for _ in range(rng.randrange(1, 9))) for _ in range(n))


def test_fingerprints_do_not_depend_on_the_texts_around(monkeypatch):
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(0, 400)).encode() for _ in range(60)] + [b"", b"a", b"x" * 5000, b"ab" * 20]
    alone = [next(c.fingerprints([t])) for t in texts]
    assert list(c.fingerprints(texts)) == alone
    monkeypatch.setattr(c, "TOGETHER", 700)
    assert list(c.fingerprints(texts)) == alone
    assert all(max(p.values()) <= c.LONGEST for p in alone if p)


def test_shifted_text_keeps_its_chunks():
    rng = random.Random(2)
    text, other = prose(rng, 800), prose(rng, 800)
    whole, shifted, inside, different = c.fingerprints([t.encode() for t in (text, "new start " + text, text[1000:3000], other)])
    assert c.likeness(whole, shifted) > 0.95 and c.likeness(whole, inside) > 0.9 and c.likeness(whole, different) < 0.05


def test_every_document_meets_the_next(spark, monkeypatch):
    monkeypatch.setattr(c, "GROUP_ROWS", 9)
    rng = random.Random(3)
    docs = {i * 7: prose(rng, rng.randrange(0, 60)) for i in range(70)} | {13: "", 14: "é", 15: "ab"}
    rows = [(i, t or None, 1) for i, t in docs.items()]
    rng.shuffle(rows)
    found = {r.doc_id: r for r in c.fingerprints_with_next(spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(4)).collect()}
    order = sorted(docs)
    assert sorted(found) == order
    for i, following in zip(order, order[1:] + order[:1]):
        half = len(docs[i]) // 2
        assert found[i].n_chars == len(docs[i])
        assert found[i].edited_text == docs[i][: len(docs[i]) - half] + docs[following][:half]
        (a, b) = c.fingerprints([docs[i].encode(), docs[following].encode()])
        assert found[i].fingerprint == c.as_text(a) and found[i].near_next == c.likeness(a, b)


def test_rows_with_one_id_or_none_spread_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(c, "GROUP_ROWS", 20)
    rows = [(None, f"text {i}") for i in range(200)] + [(5, "copy")] * 200 + [(i, f"own {i}") for i in range(10, 210)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = c.fingerprints_with_next(docs)
    assert sorted((r.doc_id or 0, r.n_chars) for r in found.collect()) == sorted((i or 0, len(t)) for i, t in rows)
    order = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64(F.monotonically_increasing_id()).alias("turn"))
    bounds = c._range_bounds(order)
    ranges = Counter(bisect_right(bounds, (r.id, r.turn)) for r in order.collect())
    assert max(ranges.values()) <= 60


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert c.fingerprints_with_next(spark.createDataFrame([], schema)).collect() == []
    assert [r.edited_text for r in c.fingerprints_with_next(spark.createDataFrame([(5, "abcd")], schema)).collect()] == ["abab"]
    rows = c.fingerprints_with_next(spark.createDataFrame([(None, "b"), (None, None), (1, "x"), (1, "x")], schema)).collect()
    assert len(rows) == 4
