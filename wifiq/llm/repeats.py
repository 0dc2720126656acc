"""Removal of long passages that occur more than once, with suffix arrays kept in levels of doubling size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.llm.anchors import stretches
from wifiq.llm.tables import read_table
from wifiq.sources.workdir import materialize

LENGTH = 400
#: Suffixes that one task sorts on average; each takes LENGTH bytes of its memory.
TASK_SUFFIXES = 150_000
#: Suffixes that enter the levels as one new batch.
BATCH_SUFFIXES = 25_000


class SuffixLevels:
    """Suffix arrays of the text seen so far, at most one of each size class.

    A suffix is compared by its first `length` bytes.  A new batch is sorted,
    scanned against every level for equal neighbours, and then merged with
    levels that aren't larger, so a suffix is merged a logarithmic number of
    times.  `repeated` tells for each suffix, in order of arrival, whether an
    equal one has come, before or after it.
    """

    def __init__(self, length: int):
        self.length = length
        self.repeated = np.zeros(0, bool)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []  # sorted suffixes and their numbers

    def add(self, text: np.ndarray, starts: np.ndarray) -> None:
        """Add the suffixes of a text buffer that begin at `starts`."""
        suffixes = np.lib.stride_tricks.sliding_window_view(text, self.length)[starts].view(f"S{self.length}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes, numbers = suffixes[order], order + len(self.repeated)
        self.repeated = np.append(self.repeated, np.zeros(len(starts), bool))
        twins = np.flatnonzero(suffixes[1:] == suffixes[:-1])
        self.repeated[numbers[twins]] = self.repeated[numbers[twins + 1]] = True
        for level, known in self._levels:
            place = np.searchsorted(level, suffixes)
            same = np.flatnonzero(level[np.minimum(place, len(level) - 1)] == suffixes)
            self.repeated[numbers[same]] = self.repeated[known[place[same]]] = True
        while self._levels and len(self._levels[-1][0]) <= len(suffixes):
            level, known = self._levels.pop()
            place = np.searchsorted(level, suffixes)
            suffixes, numbers = np.insert(level, place, suffixes), np.insert(known, place, numbers)
        self._levels.append((suffixes, numbers))


def runs(flags: np.ndarray) -> np.ndarray:
    """Start and end of every run of true values, as an array of shape (runs, 2)."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False]))))
    return edges.reshape(-1, 2)


def repeated_passages(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where strings of `length` bytes start that also start elsewhere.

    `texts` has text_id (binary, the same for equal texts) and bytes (binary);
    equal texts are repeats of one another.  Returns text_id and `found`, an
    array of (start, end) offsets between which such strings start; texts
    without any have no row.
    """
    cut = materialize(texts.mapInArrow(lambda batches: _cut(batches, length), "text_id binary, start long, starts long, key long, times long, span long"), "stretches")
    # A hash that stands at one place only can't belong to a repeated string.
    keys = cut.groupBy("key").agg(
        F.sum("times").alias("places"), F.count("*").alias("runs"), F.min("span").alias("low"), F.max("span").alias("high"), F.sum("starts").alias("suffixes")
    ).where("places > 1")
    keys = keys.select("key", (F.col("low").eqNullSafe(F.col("high")) & (F.col("runs") > 1)).alias("whole"), (F.col("suffixes") > TASK_SUFFIXES).alias("crowded"))
    candidates = materialize(cut.join(keys, "key"), "candidates")

    wanted = candidates.where("not whole").groupBy("text_id").agg(F.collect_set(F.struct("start", "starts", "key", "span", "crowded")).alias("wanted"))
    one_of_each = texts.groupBy("text_id").agg(F.first("bytes").alias("bytes"), F.count("*").alias("copies"))
    pieces = one_of_each.join(wanted, "text_id").select("bytes", "copies", F.explode("wanted").alias("at")).select(
        "at.key", "at.span", "at.crowded", "copies", F.expr(f"substring(bytes, at.start + 1, at.starts + {length - 1})").alias("piece")
    )
    pieces = materialize(pieces.groupBy("key", "span", "crowded").agg(F.first("piece").alias("piece"), F.sum("copies").alias("copies")), "pieces")
    inside = _compare_sorted(pieces.where("not crowded"), length).union(_compare_counted(pieces.where("crowded"), length))

    everywhere = candidates.where("whole").select("text_id", "start", F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("starts").alias("b"))).alias("found"))
    partly = candidates.where("not whole").join(inside, ["key", "span"]).select("text_id", "start", "found")
    shifted = F.transform("found", lambda x: F.struct((F.col("start") + x["a"]).alias("a"), (F.col("start") + x["b"]).alias("b")))
    return everywhere.union(partly).groupBy("text_id").agg(F.flatten(F.collect_set(shifted)).alias("found"))


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), 256):
            part = batch.slice(i, 256)
            found = stretches(part["bytes"].to_pylist(), length)
            columns = {"text_id": part["text_id"].take(pa.array(found.pop("text"), pa.int64()))} | {k: pa.array(v.astype(np.int64)) for k, v in found.items()}
            yield pa.RecordBatch.from_pydict({k: columns[k] for k in ("text_id", "start", "starts", "key", "times", "span")})


FOUND = "key long, span long, found array<struct<a long, b long>>"
_FOUND_TYPE = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))


def _found(key: list[int], span: list[int], flags: list[np.ndarray]) -> pa.RecordBatch:
    rows = [[{"a": a, "b": b} for a, b in runs(f).tolist()] for f in flags]
    return pa.RecordBatch.from_pydict({"key": pa.array(key, pa.int64()), "span": pa.array(span, pa.int64()), "found": pa.array(rows, _FOUND_TYPE)})


def _compare_sorted(pieces: DataFrame, length: int) -> DataFrame:
    """Find repeated suffixes among pieces of the same key, with suffix arrays inside each partition."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, rows, held, size = SuffixLevels(length), [], [], 0

        def flush() -> None:
            ends = np.cumsum([0] + [len(x) for x in held])
            starts = [np.arange(a, b - length + 1) for a, b in zip(ends[:-1], ends[1:])]
            levels.add(np.frombuffer(b"".join(held), np.uint8), np.concatenate(starts))

        for batch in batches:
            for key, span, copies, piece in zip(*(batch[c].to_pylist() for c in ("key", "span", "copies", "piece"))):
                rows.append((key, span, copies, len(piece) - length + 1))
                held.append(piece)
                size += rows[-1][3]
                if size >= BATCH_SUFFIXES:
                    flush()
                    held, size = [], 0
        if held:
            flush()
        if rows:
            key, span, copies, count = zip(*rows)
            flags = np.split(levels.repeated | np.repeat(np.array(copies) > 1, count), np.cumsum(count)[:-1])
            yield _found(key, span, flags)

    total = pieces.agg(F.sum(F.length("piece") - length + 1)).first()[0] or 0
    return pieces.repartition(int(total // TASK_SUFFIXES) + 1, "key").mapInArrow(scan, FOUND)


def _compare_counted(pieces: DataFrame, length: int) -> DataFrame:
    """The same for keys with more suffixes than a task should hold, such as those at the rim of a passage that very many texts share.

    Counts 128-bit digests of the suffixes, which Spark adds up before it
    shuffles them and which spread evenly.
    """

    def digests(piece: bytes) -> list[bytes]:
        return [xxhash.xxh3_128_digest(piece[i : i + length]) for i in range(len(piece) - length + 1)]

    @F.arrow_udf("array<binary>")
    def digests_of(column: pa.Array) -> pa.Array:
        return pa.array([digests(x) for x in column.to_pylist()], pa.list_(pa.binary()))

    single = pieces.select("key", "span", "copies", F.posexplode(digests_of("piece")).alias("at", "digest"))
    often = single.groupBy("digest").agg(F.sum("copies").alias("times")).where("times > 1").select("digest")
    at = F.col("at").cast("long")
    return single.join(often, "digest").groupBy("key", "span").agg(F.collect_list(F.struct(at.alias("a"), (at + 1).alias("b"))).alias("found"))


KEPT = "kept binary, n_removed long, n_spans long"
_KEPT_TYPE = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def without(data: Column, found: Column, length: int, whole_characters: bool = False) -> Column:
    """Column of (kept, n_removed, n_spans): the bytes that no repeated string covers.

    With `whole_characters`, a UTF-8 character of which any byte goes is removed entirely.
    """

    @F.arrow_udf(KEPT)
    def of_batch(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, ranges in ((t.as_py(), p.as_py()) for t, p in zip(texts, places)):
            if not ranges:
                rows.append({"kept": text, "n_removed": 0, "n_spans": 0})
                continue
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, [x["a"] for x in ranges], 1)
            np.add.at(change, [x["b"] - 1 + length for x in ranges], -1)
            gone, content = np.cumsum(change)[:-1] > 0, np.frombuffer(text, np.uint8)
            if whole_characters:
                character = np.cumsum(content & 0xC0 != 0x80)
                gone = np.bincount(character, gone)[character] > 0
            rows.append({"kept": content[~gone].tobytes(), "n_removed": int(gone.sum()), "n_spans": len(runs(gone))})
        return pa.array(rows, _KEPT_TYPE)

    return of_batch(data, found)


def remove_repeats(docs: DataFrame, length: int = LENGTH, text_column: str = "text", whole_characters: bool = False) -> DataFrame:
    """Every row, as the struct `row`, with what is left of its text once repeated strings of `length` bytes are gone.

    Texts are UTF-8 bytes, null counts as empty, and no string crosses the end
    of a text.  A byte goes if a string of `length` bytes that covers it also
    starts anywhere else in the table, in the same text too.  Overlaps count,
    and every occurrence goes.  Adds `kept` (binary), `n_removed` and
    `n_spans` (removed runs).  Rows with equal texts have equal results.  With
    `whole_characters`, characters of which a cut leaves only some bytes go too.
    """
    data = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    identity = F.unhex(F.md5(data))
    texts = docs.select(identity.alias("text_id"), data.alias("bytes")).where(F.length("bytes") >= length)
    found = repeated_passages(texts, length)
    rows = docs.select(F.struct("*").alias("row"), data.alias("bytes"), identity.alias("text_id")).join(found, "text_id", "left")
    return rows.select("row", without(F.col("bytes"), F.col("found"), length, whole_characters).alias("result")).select("row", "result.*")


def texts_without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The same rows and columns, with repeated passages cut out of `text` and `n_chars` counted anew.

    Characters of which a cut leaves only some bytes go too.  A text that was
    all repeats becomes empty; texts without repeats don't change.
    """
    cleaned = remove_repeats(docs, length, whole_characters=True)
    left = F.col("kept").cast("string")
    new = {"text": left, "n_chars": F.char_length(left).cast("long")}
    return cleaned.select(*(F.when(F.col("n_removed") > 0, new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What goes from each document when every repeated 400-byte string is removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = remove_repeats(docs)
    return cleaned.select("row.doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
