"""Packing token sequences: vector bin packing under limits on tokens, segments and loss-bearing tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wifiq.llm.tables import read_table
from wifiq.llm.words import portions

#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Bytes of text that are encoded together.
TOGETHER = 4 << 20
#: Characters beyond Latin-1, whose small forms depend on their neighbours.
WIDE = re.compile("[^\0-\xff]")
#: Stands between words that are encoded together.
MARK = "\0"
#: Texts that wait in a task to be combined.
WAITING = 1_024


class WordIds:
    """Token ids of texts, encoded word by word and remembered.

    Works for tokenizers that drop white space, so that a text's ids are those
    of its words in a row.  Ids are little-endian unsigned 32-bit numbers.
    Where the tokenizer does no more than lower-case Latin-1 characters, that
    is done here for whole texts, and their words skip its normalisation.
    Where it parts words from the symbols behind them, so does the split into
    words.  Texts that hold a special token or the mark are encoded whole.
    """

    def __init__(self, path: str):
        self._tokenizer, self._plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self._special = [MARK, *(t.content for t in self._tokenizer.get_added_tokens_decoder().values())]
        normalise = self._tokenizer.normalizer.normalize_str if self._tokenizer.normalizer else str
        self._folds = all(normalise(c) == c.lower() or c.isspace() for c in map(chr, range(256)))
        if self._folds:
            self._plain.normalizer = None
        self._parts = self._ids("a") + self._ids("!.") == self._ids("a!.")
        self._known: dict[str, bytes] = {"": b""}
        (self._mark,) = self._tokenizer.encode(MARK, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        found, plain, other = [b""] * len(texts), [], []
        for i, text in enumerate(texts):
            if any(t in text for t in self._special):
                found[i] = self._ids(text)
            else:
                (plain if self._folds and not WIDE.search(text) else other).append(i)
        for numbers, tokenizer, fold in ((plain, self._plain, str.lower), (other, self._tokenizer, str)):
            for i, ids in zip(numbers, self._by_word([fold(texts[i]).replace("\n", " ") for i in numbers], tokenizer)):
                found[i] = ids
        return found

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _by_word(self, texts: list[str], tokenizer: Tokenizer) -> Iterator[bytes]:
        column = pa.array(texts, pa.large_string())
        if self._parts:
            column = pc.replace_substring_regex(column, r"([a-z])([!-/:-@\[-`{-~])", r"\1 \2")
        lists = pc.split_pattern(column, " ")
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {"": b""}
        self._learn(tokenizer, [w for w in words if w not in self._known])
        if not words:
            return iter([b""] * len(texts))
        # Taking the ids of all words in a row puts those of each text side by side.
        ids = pa.array(list(map(self._known.__getitem__, words)), pa.large_binary()).take(coded.indices)
        _, places, data = ids.buffers()
        ends, raw = np.frombuffer(places, np.int64)[lists.offsets.to_numpy()].tolist(), memoryview(data or b"")
        return (raw[a:b].tobytes() for a, b in zip(ends, ends[1:]))

    def _learn(self, tokenizer: Tokenizer, words: list[str]) -> None:
        """Encode many words at once, kept apart by a character that none of them has."""
        groups = [words[i : i + 64] for i in range(0, len(words), 64)]
        encoded = tokenizer.encode_batch_fast([f" {MARK} ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, encoded):
            ids = np.array(encoding.ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self._mark), len(ids)).tolist()
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, ends):
                self._known[word] = raw[4 * start : 4 * end]
                start = end + 1


@dataclass
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Packer:
    """Fills sequences from waiting items, one sequence at a time.

    The next item is the fitting one whose demands (tokens, one segment,
    loss-bearing tokens, each as a share of its limit) have the largest dot
    product with what the sequence has left.  With `cut`, all tokens bear loss
    and an item is cut where nothing fits whole, so sequences are full; the
    last ones then get lengths that are powers of two, which need no padding.
    """

    def __init__(self, limits: Limits, cut: bool):
        self.full = np.array([limits.tokens, limits.segments, min(limits.loss_tokens, limits.tokens)], float)
        self.cut, self.items = cut, []
        self.demand = np.zeros((WAITING + 1, 3))

    def add(self, item: object, tokens: int, loss: int) -> Iterator[list[tuple[object, int, int]]]:
        """Take an item; yields the sequences that this completes, as (item, start, length) each."""
        start, piece = 0, int(min(self.full[0], self.full[2]))
        while self.cut and tokens - start >= piece:
            yield [(item, start, piece)]
            start += piece
        if tokens > start:
            if not self.cut and (np.array([tokens, 1, loss]) > self.full).any():
                raise ValueError("an item that may not be cut exceeds the limits of a sequence")
            self.demand[len(self.items)] = tokens - start, 1, tokens - start if self.cut else loss
            self.items.append((item, start))
        while len(self.items) > WAITING:
            yield self._fill(self.full)

    def finish(self) -> Iterator[list[tuple[object, int, int]]]:
        """The sequences that hold what still waits."""
        while self.items:
            left, total = self.full.copy(), int(self.demand[: len(self.items), 0].sum())
            if self.cut and total < min(left[0], left[2]):
                left[0] = 1 << total.bit_length() - 1
            yield self._fill(left)

    def _fill(self, full: np.ndarray) -> list[tuple[object, int, int]]:
        left, sequence = full.copy(), []
        while self.items:
            demand = self.demand[: len(self.items)]
            worth = np.where((demand <= left).all(1), (demand / self.full) @ (left / self.full), -1)
            best = int(worth.argmax())
            take = int(demand[best, 0])
            if worth[best] < 0:
                take = int(min(left[0], left[2]))
                if not self.cut or take < 1 or left[1] < 1:
                    break
            item, start = self.items[best]
            sequence.append((item, start, take))
            left -= (take, 1, take if self.cut else demand[best, 2])
            if take < demand[best, 0]:
                self.items[best] = item, start + take
                self.demand[best] -= (take, 0, take)
            else:
                last = self.items.pop()
                if best < len(self.items):
                    self.items[best], self.demand[best] = last, self.demand[len(self.items)]
        return sequence


_ENCODERS: dict[str, WordIds] = {}

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 1, text_column: str = "text") -> DataFrame:
    """Token sequences made of all texts, one row for each piece of a text.

    `tokenizer` is the path of a tokenizer file that every executor has.  Each
    text's ids are followed by `end_id`; a null text counts as empty.  Every id
    lies in one piece: `start` is its place in the text, `ids` holds it as
    little-endian unsigned 32-bit numbers, and `sequence_id` and `offset` say
    where it goes.  Each partition is packed by itself as its rows stream in,
    so nothing is shuffled and a repeated task packs the same way.
    """
    end = np.array([end_id], "<u4").tobytes()

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; threads would only hold memory
        encoder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, WordIds(tokenizer))
        for part in portions(batches, "text", TOGETHER):
            ids = encoder.encode([t or "" for t in part["text"].to_pylist()])
            yield from zip(part["doc_id"].to_pylist(), (x + end for x in ids))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, sequence_id = Packer(limits, cut=True), TaskContext.get().partitionId() << 40

        def sequences() -> Iterator[list[tuple[tuple[int | None, bytes], int, int]]]:
            for item in texts(batches):
                yield from packer.add(item, len(item[1]) // 4, len(item[1]) // 4)
            yield from packer.finish()

        rows: list[tuple] = []
        for sequence in sequences():
            offset = 0
            for (doc_id, ids), start, length in sequence:
                rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence_id, offset))
                offset += length
            sequence_id += 1
            if len(rows) >= 4_096:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return docs.select("doc_id", F.col(text_column).alias("text")).mapInArrow(pack, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in PIECES.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == "binary" else pa.int64()) for c, k in zip(zip(*rows), kinds)], names=list(names))


def default_tokenizer() -> str:
    """Path of word_bpe_49k.json in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
