"""Drawing documents that resemble a target collection, against a plain version."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wifiq.llm import resampling
from wifiq.llm.resampling import Draw


def features(text, longest=1):
    """Words of a text and its n-grams up to `longest` words."""
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def bucket(feature, buckets):
    return zlib.crc32(feature.encode()) % buckets


def plain_draw(docs, target, draw):
    """The same draw, one document after another."""
    raw, wanted = (Counter(bucket(f, draw.buckets) for t in texts for f in features(t, draw.longest)[1]) for texts in ([t for _, t in docs], target))
    s, t = sum(raw.values()) + draw.buckets, sum(wanted.values()) + draw.buckets
    rows, enough = [], []
    for doc_id, text in docs:
        words, found = features(text, draw.longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((raw[b] + 1) * t))) for b in (bucket(f, draw.buckets) for f in found))
        h = int(hashlib.sha256(f"{draw.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None])
        if len(words) >= draw.least_words:
            enough.append(rows[-1])
    enough.sort(key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for i, row in enumerate(enough[: draw.percent * len(enough) // 100]):
        row[4] = i + 1
    return sorted(map(tuple, rows), key=str)


ODD = [
    (1, None), (2, ""), (3, " .,; "), (4, "One two THREE"), (5, "É é Ü ü naïve Straße 東京 ① x1y2"), (6, "a\x00b\tc\nd" * 9), (None, "no id at all " * 4), (7, "same words here " * 5),
    (7, "same words here " * 5), (8, "same words here " * 5), (9, "word " * 3000), (10, "K K and İ stay " * 3),
]
TARGET = ["same words, there.", None, "", "word two one"]


@pytest.mark.parametrize("draw", [Draw(least_words=3, percent=60), Draw(longest=3, buckets=97, least_words=1, percent=50), Draw(percent=0)])
def test_equals_plain_draw(spark, monkeypatch, draw):
    monkeypatch.setattr(resampling, "RANGE_ROWS", 3)
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumns({"weight": F.lit("x"), "rank": F.lit(1)})
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = resampling.draw_like(docs, target, draw).collect()
    assert sorted(map(tuple, found), key=str) == plain_draw(ODD, TARGET, draw)


def test_empty_tables(spark):
    docs, target = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "text string")
    assert resampling.draw_like(docs, target).collect() == []
    some = spark.createDataFrame([(1, "one two " * 20)], "doc_id long, text string")
    assert [r["rank"] for r in resampling.draw_like(some, target, Draw(percent=100)).collect()] == [1]


def test_ngrams_never_cross_texts():
    words, owner, _ = resampling.ngram_buckets(pa.array(["a b", None, "c", "d e f"]), 3, 10)
    assert words.tolist() == [2, 0, 1, 3]
    assert Counter(owner.tolist()) == {0: 3, 2: 1, 3: 6}


def test_documents_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = resampling.documents_like_benchmark(spark, folder)
    assert found.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    assert sorted(map(tuple, found.collect()), key=str) == plain_draw(docs, target, Draw())
