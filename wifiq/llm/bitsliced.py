"""Exact top-k inner products over a bit-sliced index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wifiq.llm.tables import read_table
from wifiq.sources.workdir import materialize

#: Vectors in one index block, and queries that a task holds at a time.
BLOCK_VECTORS, BATCH_QUERIES = 16_384, 1_024

Slices = list[np.ndarray]  # bitmaps of one number per row, least significant bit first


def add(a: Slices, b: Slices) -> Slices:
    """Add two columns of numbers bit by bit, for all rows at once."""
    total, carry = [], None
    for i in range(max(len(a), len(b))):
        x, y = (s[i] if i < len(s) else None for s in (a, b))
        bits = [v for v in (x, y, carry) if v is not None]
        if len(bits) == 1:
            total.append(bits[0])
            carry = None
        elif len(bits) == 2:
            total.append(bits[0] ^ bits[1])
            carry = bits[0] & bits[1]
        else:
            either = x ^ y
            total.append(either ^ carry)
            carry = x & y | either & carry
    return total if carry is None else [*total, carry]


class BitSlicedIndex:
    """Vectors of whole numbers as bitmaps: one per dimension and binary digit, a bit per vector."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.rows = vectors, len(vectors)
        raised = (vectors - vectors.min(initial=0)).astype(np.uint64)
        self.digits = max(int(raised.max(initial=0)).bit_length(), 1)
        pad = -self.rows % 64
        bits = [np.packbits(np.pad(raised >> np.uint64(b) & np.uint64(1), ((0, pad), (0, 0))).astype(bool), axis=0, bitorder="little") for b in range(self.digits)]
        #: digit, dimension, word of 64 vectors
        self.slices = np.stack([np.ascontiguousarray(b.T).view("<u8") for b in bits])
        self.all_rows = np.packbits(np.arange(self.rows + pad) < self.rows, bitorder="little").view("<u8")

    def scores(self, query: np.ndarray) -> Slices:
        """Inner products with the query, up to a constant, as slices.

        The slices of all dimensions whose weight has a certain binary digit
        are added up; the sums are doubled and added from the highest digit
        down.  For a negative weight the complement counts.
        """
        total: Slices = []
        weights = np.abs(query)
        for digit in reversed(range(int(weights.max(initial=0)).bit_length())):
            total = [np.zeros_like(self.all_rows), *total] if total else []
            chosen = np.flatnonzero(weights >> digit & 1)
            if len(chosen):
                flip = np.where(query[chosen] < 0, ~np.uint64(0), np.uint64(0))[:, None]
                total = add(total, self._sum([s[chosen] ^ flip for s in self.slices]))
        return total

    @staticmethod
    def _sum(numbers: Slices) -> Slices:
        """Add up all dimensions, in pairs of halves at once."""
        while (count := len(numbers[0])) > 1:
            half = count // 2
            summed = add([s[:half] for s in numbers], [s[half : 2 * half] for s in numbers])
            if count % 2:
                last = [s[2 * half :] for s in numbers] + [np.zeros_like(numbers[0][:1])] * (len(summed) - len(numbers))
                summed = [np.concatenate(pair) for pair in zip(summed, last)]
            numbers = summed
        return [s[0] for s in numbers]

    def top(self, query: np.ndarray, k: int, but: int | None = None) -> np.ndarray:
        """Rows with the k highest scores, and all that tie with the last of them; never row `but`.

        Goes through the score's slices from the most significant: `sure`
        holds rows that are in, `open_` those that equal the k-th so far.
        """
        sure, open_ = np.zeros_like(self.all_rows), self.all_rows.copy()
        if but is not None:
            open_[but // 64] &= ~(np.uint64(1) << np.uint64(but % 64))
        if int(np.bitwise_count(open_).sum()) > k:
            for bits in reversed(self.scores(query)):
                higher = sure | open_ & bits
                count = int(np.bitwise_count(higher).sum())
                if count > k:
                    open_ = open_ & bits
                else:
                    sure, open_ = higher, open_ & ~bits
                if count == k:
                    return self._numbers(sure)
        return self._numbers(sure | open_)

    @staticmethod
    def _numbers(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def quantised(embedding: Column, scale: int = 256) -> Column:
    """Vector as whole numbers; null if it is null or holds a null or non-finite component."""
    numbers = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    broken = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, numbers)


FOUND = "row long, query_id long, vec_id long, score long"


def search_blocks(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k best rows of each block for each of its queries.

    The rows come sorted by block, and in a block its vectors before its
    queries.  So a block is indexed once, and queries pass by without being
    held, however many there are.
    """
    block, held, index = None, [], None
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in ("v", "width", "asking")])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            if end == start:
                continue
            part, (v, width, asking) = batch.slice(start, end - start), keys[:, start].tolist()
            if (v, width) != block:
                block, held, index = (v, width), [], None
            if not asking:
                held.append(part)
                continue
            if index is None:
                stored = pa.Table.from_batches(held)
                index = BitSlicedIndex(_matrix(stored["x"].combine_chunks(), width))
                place, ids, held = {r: i for i, r in enumerate(stored["row"].to_pylist())}, stored["vec_id"].to_pylist(), []
            for first in range(0, len(part), BATCH_QUERIES):
                some, found = part.slice(first, BATCH_QUERIES), []
                for row, query_id, query in zip(some["row"].to_pylist(), some["vec_id"].to_pylist(), _matrix(some["x"], width)):
                    best = index.top(query, k, place.get(row))
                    scored = sorted(zip((-(index.vectors[best] @ query)).tolist(), ((ids[i] is None, ids[i] or 0) for i in best)))
                    found += [(row, query_id, None if none else i, -score) for score, (none, i) in scored[:k]]
                yield pa.RecordBatch.from_pydict({n: pa.array(c, pa.int64()) for n, c in zip(("row", "query_id", "vec_id", "score"), zip(*found) if found else [[]] * 4)})


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), width)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest integer inner products of every query row with all other rows.

    `vectors` has vec_id and embedding.  Vectors without usable components
    take no part, and vectors are compared with those of their own length.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id.  Vectors are dealt into blocks and each is sent to one task, which
    indexes it; queries go to all blocks, and only k rows per pair come back.
    """
    usable = vectors.select("vec_id", quantised(F.col("embedding")).alias("x"), is_query.alias("asks")).where("x is not null")
    rows = materialize(usable.withColumns({"row": F.monotonically_increasing_id(), "width": F.size("x")}), "vectors")
    n, largest = rows.agg(F.count("*"), F.max(F.array_max(F.transform("x", F.abs)))).first()
    blocks = n // BLOCK_VECTORS + 1
    x = F.col("x").cast("array<smallint>" if (largest or 0) < 1 << 15 else "array<bigint>").alias("x")
    stored = rows.select(F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("v"), "width", F.lit(0).alias("asking"), "row", "vec_id", x)
    asked = rows.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("v"), "width", F.lit(1).alias("asking"), "row", "vec_id", x)
    # Half as many tasks again as blocks, as some get none.
    dealt = stored.union(asked).repartition(blocks + blocks // 2 + 1, "v", "width").sortWithinPartitions("v", "width", "asking")
    best = dealt.mapInArrow(lambda batches: search_blocks(batches, k), FOUND)
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_products(vectors, F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))
