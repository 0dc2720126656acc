"""The whole pipeline on a small corpus made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from wifiq.llm import packing


def test_each_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(9)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choice("aeiounrst") for _ in range(rng.randrange(2, 9))) for _ in range(n)) + "."

    shared = prose(90)
    good = [prose(rng.randrange(60, 200)) for _ in range(200)]
    good[150:155] = [f"{prose(80)}\n{shared}\n{prose(80)}" for _ in range(5)]
    poor = [" ".join(w.upper() + "!!" for w in prose(80).split()) for _ in range(60)]
    texts = good + poor + good[:20] + [good[30] + " end"]
    docs = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(0, 260, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    frame = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns, kept = frame.columns, []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, frame, scratch_dir).write.parquet(f"{scratch_dir}/{i}")
        frame = spark.read.parquet(f"{scratch_dir}/{i}")
        kept.append(frame)
    assert all(f.columns == columns for f in kept[:4])
    ids = [{r.doc_id for r in f.collect()} for f in kept]
    assert ids[0] == set(range(281)) - set(range(200, 260))
    assert ids[1] == ids[2] == ids[3] == ids[4] and set(range(20)) <= ids[1] and not ids[1] & set(range(260, 280))
    assert not any(shared in r.text for r in kept[2].collect()) and all(r.n_chars == len(r.text) for r in kept[2].collect())
    assert sorted(r.text for r in kept[3].collect()) == sorted(r.text for r in kept[2].collect())


def test_sequences_follow_the_order_of_several_part_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(packing, "default_tokenizer", lambda: word_tokenizer(f"{scratch_dir}/words.json"))
    docs = spark.range(0, 2000, 1, 5).select(F.col("id").alias("doc_id"), F.expr("repeat('a b ', cast(1 + id / 20 as int))").alias("text"))
    docs.write.parquet(f"{scratch_dir}/mixed")  # later files are larger, so Spark reads them first
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{scratch_dir}/mixed"), scratch_dir).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stretches: dict[int, set[int]] = {}
    for p in pieces:
        stretches.setdefault(p.sequence_id >> 40, set()).add(p.doc_id)
    assert len(stretches) > 4
    assert [i for _, ids in sorted(stretches.items()) for i in sorted(ids)] == list(range(2000))


def word_tokenizer(path: str) -> str:
    """A tokenizer file made up for the test, which knows two words."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"?": 0, "end": 1, "a": 2, "b": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(path)
    return path
