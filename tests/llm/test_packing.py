"""Packing: exact round trips and limits."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from wifiq.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    odd = ["it's", "DON'T", "ǅ", "İx", "ΣΑΣ", "á", "1234", "x\0y", "\0", "\x1c", "a b", "<|endoftext|>", "</w>", "日本語", "\t", "\r\n", "!?…", "ẹ́"]
    words = odd + ["".join(rng.choice("aeéßnrst'") for _ in range(rng.randrange(1, 12))) for _ in range(300)]
    texts = [rng.choice((" ", "  ", "\n")).join(rng.choice(words) for _ in range(rng.choice((3, 40, 400, 3000)))) for _ in range(80)]
    return texts + [None, "", " ", texts[0], "a " * 2047]


def test_words_have_the_ids_that_whole_texts_have(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 200)
    plain, encoder = Tokenizer.from_file(TOKENIZER), packing.WordIds(TOKENIZER)
    texts = [t or "" for t in made_up_texts()]
    for text in texts:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_pieces_hold_every_id_once_and_sequences_are_full(spark):
    texts = made_up_texts()
    encoder = packing.WordIds(TOKENIZER)
    expected = {i: encoder.encode([t or ""])[0] + b"\1\0\0\0" for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(2)
    rows = packing.pack_documents(docs, TOKENIZER).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert len(r.ids) == 4 * r.length > 0
    assert {i: b"".join(bytes(r.ids) for r in sorted(p, key=lambda r: r.start)) for i, p in by_doc.items()} == expected
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        size = sum(r.length for r in pieces)
        assert size <= 2048 and size.bit_count() == 1  # all full, or of a length that needs no padding


def test_all_three_limits_hold_for_whole_items():
    rng = random.Random(6)
    limits = packing.Limits(tokens=1000, segments=5, loss_tokens=400)
    packer = packing.Packer(limits, cut=False)
    tokens = [rng.randrange(1, 700) for _ in range(3000)]
    items = [(i, t, rng.randrange(min(t, 400) + 1)) for i, t in enumerate(tokens)]
    sequences = [s for i, t, loss in items for s in packer.add((i, t, loss), t, loss)] + list(packer.finish())
    assert sorted(item for s in sequences for item, _, _ in s) == items
    for s in sequences:
        assert len(s) <= 5 and sum(n for _, _, n in s) <= 1000 and sum(item[2] for item, _, _ in s) <= 400
    bound = max(sum(t for _, t, _ in items) / 1000, len(items) / 5, sum(x for _, _, x in items) / 400)
    assert len(sequences) < 1.25 * bound


def test_table_without_rows(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).collect() == []
