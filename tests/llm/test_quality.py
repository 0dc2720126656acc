"""The quality classifier on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

from wifiq.llm import quality


def made_up_corpus() -> tuple[list[tuple], list[tuple]]:
    """Prose, and shouted or symbol-ridden junk, with labels for two thirds of them."""
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice("aeionrst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(5, 300))]
        good = i % 4 > 0
        text = " ".join(words) + "." if good else " ".join(w.upper() + "!!" if i % 8 else w + "%%%" for w in words)
        docs.append((i, text, "x"))
        if i % 3:
            labels.append((i, int(good), 0))
    return docs + [(None, None, None), (700, "", None), (701, "word " * 100_000, None)], labels + [(1, None, 1), (None, 1, 1)]


def test_held_out_documents_are_told_apart(spark):
    docs, labels = made_up_corpus()
    scored = quality.quality_scores(spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(scored) == len(docs) and all(0 <= r.score <= 1 for r in scored)
    judged = [r for r in scored if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert len(judged) > 80 and sum(r.predicted == int(r.doc_id % 4 > 0) for r in judged) / len(judged) > 0.97


def test_without_labels_every_document_stays(spark):
    docs = spark.createDataFrame([(1, "text", 5), (1, None, 6)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.score for r in quality.quality_scores(docs, labels).collect()] == [0.5, 0.5]
    assert quality.keep_good_documents(docs, labels).columns == docs.columns
    assert quality.keep_good_documents(docs, labels).count() == 2


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = quality.fit_trees(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
