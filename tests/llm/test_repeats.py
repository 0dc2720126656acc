"""Removal of repeated passages against a plain search for equal strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wifiq.llm import repeats

LENGTH = 60


def plain(texts: list[str | None]) -> list[tuple[int, int, bytes]]:
    """Removed bytes, removed runs and what is left, by counting every string."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + LENGTH] for t in data for i in range(len(t) - LENGTH + 1))
    rows = []
    for t in data:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        rows.append((int(gone.sum()), len(repeats.runs(gone)), bytes(b for b, g in zip(t, gone) if not g)))
    return rows


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["ä", "on", "the", "rés", "cat", "ran", "up", "to", "seven", "0"]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    shared, rim = prose(40), prose(15)
    texts = [prose(rng.randrange(5, 200)) for _ in range(40)]
    texts += [f"{prose(20)} {shared} {prose(rng.randrange(30))}" for _ in range(12)]
    texts += [rim[: rng.randrange(40, len(rim))] + prose(3) for _ in range(10)]
    return texts + [None, "", "a" * 500, "ab" * 90, "x" * LENGTH, texts[0], texts[0], texts[3][5:], texts[4] + texts[4], "short"]


def test_equals_a_plain_search(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(3)
    for task_suffixes, batch in ((150_000, 500), (300, 50)):  # the second sends crowded hashes the other way
        monkeypatch.setattr(repeats, "TASK_SUFFIXES", task_suffixes)
        monkeypatch.setattr(repeats, "BATCH_SUFFIXES", batch)
        got = {r.row.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, LENGTH).collect()}
        assert [got[i] for i in range(len(texts))] == plain(texts)


def test_only_characters_at_a_cut_are_trimmed(spark):
    shared = "0123456789" * 6
    # Made up for the test: texts with replacement characters of their own.  The bytes of é and è begin alike, and so do ê and ë.
    texts = [f"one \ufffd mark é{shared}ê", f"two \ufffd\ufffd marks è{shared}ë"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    docs = docs.withColumns({c: F.lit(7) for c in ("kept", "result", "n_removed", "found", "bytes", "row", "text_id")})
    assert repeats.texts_without_repeats(docs, LENGTH).columns == docs.columns
    got = {r.doc_id: (r.text, r.n_chars) for r in repeats.texts_without_repeats(docs, LENGTH).collect()}
    assert got == {0: ("one \ufffd mark é", 12), 1: ("two \ufffd\ufffd marks è", 14)}


def test_table_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(docs).collect() == []


def test_levels_find_twins_across_batches():
    text = np.frombuffer(hashlib.sha512(b"made up").hexdigest().encode() * 2, np.uint8)
    levels = repeats.SuffixLevels(20)
    for start in range(0, 236, 50):
        levels.add(text, np.arange(start, min(start + 50, 237)))
    assert levels.repeated[:109].all() and levels.repeated[128:].all() and not levels.repeated[109:128].any()
    assert len(levels._levels) <= 4
