"""Fingerprints that survive shifts: content-defined chunks cut by a normalised gear hash."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.llm.tables import read_table

#: Chunk sizes in bytes: none is shorter (but the last), cuts get likelier from NORMAL on, none is longer.
SHORTEST, NORMAL, LONGEST = 8, 32, 256
#: Bits of the gear hash that must be zero for a cut before and after NORMAL bytes.
STRICT, LOOSE = np.uint32(0xFC000000), np.uint32(0xF0000000)
GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, 256, dtype=np.uint32)
#: Texts of about so many bytes are hashed together.
TOGETHER = 1 << 18


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash of the last 32 bytes at every byte: each step doubles the hash and adds the byte's gear."""
    rolled, reach = GEAR[data], 1
    while reach < 32:
        rolled[reach:] += rolled[:-reach] << np.uint32(reach)
        reach *= 2
    return rolled


def chunk_ends(places: list[int], strict: list[bool], size: int) -> list[int]:
    """Ends of the chunks of a text of `size` bytes, from 0 on.

    `places` are the bytes after which a cut is possible, `strict` tells those
    that also cut a chunk shorter than NORMAL.
    """
    ends, start = [0], 0
    for place, strong in zip(places, strict):
        while place + 1 - start > LONGEST:
            start += LONGEST
            ends.append(start)
        length = place + 1 - start
        if length >= NORMAL or strong and length >= SHORTEST:
            start = place + 1
            ends.append(start)
    while size - start > LONGEST:
        start += LONGEST
        ends.append(start)
    return ends + [size] * (size > start)


def fingerprints(texts: list[bytes]) -> Iterator[dict[str, int]]:
    """The distinct chunks of each text: 8 hex digits of a chunk's digest, with its length in bytes.

    The rolling hash runs over several texts at once; the first bytes of each
    are hashed again, so that no text's chunks depend on its neighbours.
    """
    i = 0
    while i < len(texts):
        last, size = i, 0
        while last < len(texts) and (size == 0 or size + len(texts[last]) < TOGETHER):
            size += len(texts[last])
            last += 1
        group = texts[i:last]
        data = np.frombuffer(b"".join(group), np.uint8)
        hashes = gear_hashes(data)
        ends = np.cumsum([0] + [len(t) for t in group]).tolist()
        for a, b in pairwise(ends):
            hashes[a : min(a + 31, b)] = gear_hashes(data[a : min(a + 31, b)])
        places = np.flatnonzero(hashes & LOOSE == 0)
        strict, bounds = (hashes[places] & STRICT == 0).tolist(), np.searchsorted(places, ends).tolist()
        for text, start, (a, b) in zip(group, ends, pairwise(bounds)):
            found = chunk_ends((places[a:b] - start).tolist(), strict[a:b], len(text))
            yield {f"{xxhash.xxh32_intdigest(text[x:y]):08x}": y - x for x, y in pairwise(found)}
        i = last


def as_text(chunks: dict[str, int]) -> str:
    """Chunks as digest and length (3 hex digits), sorted, so equal sets read the same."""
    return "".join(sorted(f"{digest}{length:03x}" for digest, length in chunks.items()))


def likeness(a: dict[str, int], b: dict[str, int]) -> float:
    """Containment: bytes of the chunks that both have, as a share of the smaller one; two empty texts are alike."""
    if not a or not b:
        return float(a == b)
    shared = sum(length for digest, length in a.items() if b.get(digest) == length)
    return shared / min(sum(a.values()), sum(b.values()))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the following text's beginning."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


RESULT = "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
#: Documents that one task compares with their successors.
GROUP_ROWS = 2_000


def _range_bounds(rows: DataFrame) -> list[tuple[int, int]]:
    """Where ranges of about GROUP_ROWS rows begin, in the order of (id, turn)."""
    parts = rows.count() // GROUP_ROWS + 1
    if parts == 1:
        return []
    found = Counter(rows.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)], 10 * parts)).first()[0])
    bounds = [(i, -1) for i in found]
    often = {i: n for i, n in found.items() if n > 1}  # ids that fill ranges of their own
    if often:
        most = max(often.values())
        shares = [i / (most + 1) for i in range(1, most + 1)]
        inside = rows.where(F.col("id").isin(list(often))).groupBy("id").agg(F.percentile_approx("turn", shares, 10 * parts).alias("turns"))
        for r in inside.collect():
            n = often[r["id"]]
            bounds += [(r["id"], r["turns"][i * most // (n + 1)]) for i in range(1, n + 1)]
    return sorted(set(bounds))


def fingerprints_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited form of it, and compare both with it and with the next text.

    `docs` has doc_id and text; null counts as empty.  The next document is
    the one that follows by doc_id, after the last the first; nulls come first
    and rows with one doc_id follow by a hash of their texts.  The edited text
    ends with the beginning of the next one in place of its own last half.
    Documents are dealt into ranges of this order, each with a copy of the row
    that follows it.  Rows with one doc_id, or none, spread over as many ranges
    as they fill.
    """
    # The low bits tell copies of one text apart, so that they can be spread too.
    turn = F.xxhash64("text").bitwiseAND(2**32 - 1) * 2**31 + F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(2**31))
    ordered = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), turn.alias("turn"))
    bounds = _range_bounds(ordered.select("id", "turn"))

    @F.arrow_udf("int")
    def part_of(ids: pa.Array, turns: pa.Array) -> pa.Array:
        return pa.array([bisect_right(bounds, row) for row in zip(ids.to_pylist(), turns.to_pylist())], pa.int32())

    placed = ordered.withColumn("part", part_of("id", "turn"))
    firsts = placed.groupBy("part").agg(F.min(F.struct("id", "turn")).alias("first")).orderBy("part").collect()
    before = [(*r["first"], firsts[i - 1]["part"]) for i, r in enumerate(firsts)]
    leads = docs.sparkSession.createDataFrame(before, "first_id long, first_turn long, before int")
    ahead = placed.join(F.broadcast(leads), (F.col("id") == F.col("first_id")) & (F.col("turn") == F.col("first_turn")))
    both = placed.withColumn("ahead", F.lit(False)).union(ahead.select("doc_id", "text", "id", "turn", "before", F.lit(True)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("ahead", "id", "turn")])
        rows = list(zip(*(table[c].to_pylist() for c in ("ahead", "doc_id", "text"))))
        own = sum(not r[0] for r in rows)
        texts = [r[2] or "" for r in rows[: own + 1]]
        changed = [edited(a, b) for a, b in pairwise(texts)]
        prints, changed_prints = list(fingerprints([t.encode() for t in texts])), list(fingerprints([t.encode() for t in changed]))
        columns = [
            [r[1] for r in rows[:own]], [len(t) for t in texts[:own]], changed, [as_text(p) for p in prints[:own]], [as_text(p) for p in changed_prints],
            [likeness(a, b) for a, b in zip(prints, changed_prints)], [likeness(a, b) for a, b in pairwise(prints)],
        ]
        kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
        names = [c.split() for c in RESULT.split(", ")]
        return pa.table({n: pa.array(c, kinds[k]) for (n, k), c in zip(names, columns)})

    return both.groupBy("part").applyInArrow(compare, RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk fingerprints of all documents and of their edited texts."""
    found = fingerprints_with_next(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
