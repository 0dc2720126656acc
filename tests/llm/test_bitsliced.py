"""Top-k search over bit slices against plain inner products."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from wifiq.llm import bitsliced


def test_slices_hold_the_inner_products():
    rng = np.random.default_rng(0)
    vectors, query = rng.integers(-90, 70, (150, 13)), rng.integers(-20, 25, 13)
    scores = bitsliced.BitSlicedIndex(vectors).scores(query)
    bits = np.stack([np.unpackbits(s.view(np.uint8), bitorder="little")[:150] for s in scores]).astype(int)
    got, exact = (1 << np.arange(len(bits))) @ bits, vectors @ query
    assert len(set((got - exact).tolist())) == 1


def test_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr(bitsliced, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(bitsliced, "BATCH_QUERIES", 7)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.integers(-3, 4, 6) / 256 + 0.001).tolist()) for i in range(300)]  # few values, many ties
    odd = [(300, None), (301, [None] + [0.1] * 5), (302, [math.nan] + [0.1] * 5), (303, [math.inf] + [0.1] * 5), (350, [0.0] * 6)]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in [*rows, odd[-1]]}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    assert sorted(tuple(r) for r in bitsliced.top_products(frame, F.col("vec_id") % 10 == 0).collect()) == sorted(expected)


def test_small_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert bitsliced.top_products(spark.createDataFrame([], schema), F.col("vec_id") == 0).collect() == []
    two = spark.createDataFrame([(0, [0.5]), (1, [1.0]), (0, [0.5])], schema)
    assert sorted(tuple(r) for r in bitsliced.top_products(two, F.col("vec_id") == 1).collect()) == [(1, 1, 0, 32768), (1, 2, 0, 32768)]


def test_huge_components_are_exact(spark):
    rows = [(0, [200.0, 1.0]), (1, [-130.0, 3.5]), (2, [128.0, -0.001])]
    found = bitsliced.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 2, 51200 * 32768 - 256), (0, 2, 1, -51200 * 33280 + 256 * 896)]


def test_embeddings_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(int) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    expected = []
    for q in (i for i in rows if i % 50 == 0):
        best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:5]
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    found = bitsliced.embedding_neighbours(spark, folder)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert found.count() == found.select("rank").count() == len(expected)  # also where not all columns are read
