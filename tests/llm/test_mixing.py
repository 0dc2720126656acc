"""Fair mixing of sources: exact shares, and every row kept."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from wifiq.llm import mixing, numbering


def test_every_prefix_is_less_than_one_block_from_the_exact_weights():
    rng = random.Random(1)
    cases = [[rng.random() ** 4 + 1e-6 for _ in range(rng.randrange(1, 25))] for _ in range(30)]
    for weights in cases + [[0.0001, 0.3333, 0.6666], [1 + (i % 7) for i in range(1200)]]:
        done, total = [0] * len(weights), sum(weights)
        for at, (source, block, slot) in enumerate(mixing.fair_schedule(weights, [5000] * len(weights))):
            if at == 5000:
                break
            assert at == slot and block == done[source]
            done[source] += 1
            if at % 50 == 0 or len(weights) < 25:
                assert all(abs(n - (slot + 1) * w / total) < 1 + 1e-9 for n, w in zip(done, weights))


def test_sources_that_end_leave_their_slots_empty():
    found = list(mixing.fair_schedule([1, 1, 2], [2, 10, 3]))
    assert sorted(x[:2] for x in found) == [(0, 0), (0, 1)] + [(1, i) for i in range(10)] + [(2, i) for i in range(3)]
    assert all(4 * block <= slot < 4 * (block + 1) for source, block, slot in found if source == 1)


def test_running_totals_of_a_group_across_slices(spark, monkeypatch):
    monkeypatch.setattr(numbering, "SLICE_ROWS", 7)
    rows = spark.createDataFrame([(i, "a" if i % 3 else None, i % 5) for i in range(200)], "id long, g string, n long")
    got = numbering.running_total(rows, ["g"], ["id"], F.lit(1), "at", 200).collect()
    assert sorted(r.at for r in got if r.g is None) == list(range(67)) and sorted(r.at for r in got if r.g) == list(range(133))
    sums = sorted((r.at, r.n) for r in numbering.running_total(rows, ["g"], ["id"], F.col("n"), "at", 200).collect() if r.g and r.n)
    assert all(a + n == b for (a, n), (b, _) in zip(sums, sums[1:]))


def test_documents_follow_the_weights_and_all_stay(spark):
    docs = [(i, "x" * (i % 50), ("big", "big", "big", "small", None)[i % 5], "s") for i in range(3000)] + [(1, None, "big", "s"), (None, "y", "big", "s")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, slot string")
    sizes = frame.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"))
    rows = sorted(mixing.mix_sources(sizes, {"big": 2, "small": 1, None: 1}, block_bytes=200).collect(), key=lambda r: r.slot)
    assert len(rows) == len(docs)
    end = max(r.slot for r in rows if r.source == "small")
    taken = Counter()
    for r in rows:
        if r.slot < end - 1:
            taken[r.source] += r["size"]
    assert abs(taken["big"] - 2 * taken["small"]) <= 600 and abs(taken[None] - taken["small"]) <= 600
    ordered = mixing.in_mixed_order(frame)
    assert ordered.columns == frame.columns and sorted(ordered.collect(), key=str) == sorted(frame.collect(), key=str)


def test_table_without_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix_sources(empty).columns == ["doc_id", "source", "size", "block", "slot"]
