"""Language shares on texts made up from syllables."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from wifiq.llm import language

SYLLABLES = {"xa": ["ka", "lo", "mi", "tur"], "yb": ["sch", "ei", "än", "gr"], "zc": ["ou", "éa", "ille", "tio"]}


def prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(n))


def test_languages_and_mixtures_are_told_apart(spark):
    rng = random.Random(0)
    learn = [(prose(rng, lang, 60), lang) for lang in SYLLABLES for _ in range(30)] + [(None, "xa"), ("text", None), ("", "zc")]
    model = language.learn_languages(spark.createDataFrame(learn, "text string, lang string"))
    assert model.languages == sorted(SYLLABLES)
    texts = [(prose(rng, lang, n), lang) for lang in SYLLABLES for n in (3, 50, 20_000)]
    mixed = prose(rng, "xa", 300) + " " + prose(rng, "zc", 100)
    odd = [(None, "und"), ("", "und"), ("12 34 !", "und"), (mixed, "xa")]
    frame = spark.createDataFrame(texts + odd, "text string, expected string")
    rows = frame.select("expected", language.identify(F.col("text"), model).alias("f")).select("expected", "f.*").collect()
    assert [r.lang for r in rows] == [r.expected for r in rows] and all(0 <= r.score <= 1 for r in rows)
    assert set(rows[-1].shares) == {"xa", "zc"} and 0.6 < rows[-1].shares["xa"] < 0.85
    assert all(set(r.shares) == {r.expected} for r in rows[:9])


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([("some text", None)], "text string, lang string")
    model = language.learn_languages(frame)
    assert frame.select(language.identify(F.col("text"), model).alias("f")).first().f.lang == "und"


def test_long_texts_are_added_up_in_pieces(monkeypatch):
    rng = np.random.default_rng(3)
    model = language.LanguageModel(["a", "b"], np.append(rng.random((language.CELLS, 2)), np.zeros((1, 2)), 0).astype(np.float32))
    texts = [rng.bytes(n) for n in (3, 64, 65, 66, 5_000, 128, 4)]
    whole = language.segment_likelihoods(texts, model)
    monkeypatch.setattr(language, "AT_ONCE", 3)
    assert all(np.allclose(a, b) for a, b in zip(whole, language.segment_likelihoods(texts, model)))
    for text, first in zip(texts, whole[1]):
        cells = language.gram_cells(np.frombuffer(text, np.uint8))[:64]
        assert np.allclose(whole[0][first], model.weight[cells].sum(0), atol=1e-3)


def test_table_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    assert docs.select(language.identify(docs["text"], model)).collect() == []
