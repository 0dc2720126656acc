"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling."""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.llm.numbering import running_total
from wifiq.llm.tables import read_table
from wifiq.sources.workdir import materialize

#: Bytes of text that a source delivers per slot.
BLOCK_BYTES = 65_536
#: Exponent on a source's share of all bytes, where no weights are given.  Below 1, large sources are damped.
FLATTEN = 0.7
#: Blocks whose schedule is small enough to be copied to every executor.
COPIED_BLOCKS = 2_000_000


def fair_schedule(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """The slot of every block, as (index of its source, block, slot) in order of slots.

    Block i of a source whose exact share of all weights is w may run from
    slot floor(i / w) and must have run by ceil((i + 1) / w).  The earliest
    deadline among released blocks goes first.  All deadlines are then met, so
    after any number of slots each source that still has blocks is less than
    one block from its exact share.
    """
    if any(not 0 < w < inf for w in weights):
        raise ValueError("weights must be positive and finite")
    shares = [Fraction(w) for w in weights]
    total = sum(shares)
    pace = [(total / w).as_integer_ratio() for w in shares]  # slots per block
    waiting, ready, slot = [(0, s, 0) for s, n in enumerate(blocks) if n], [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            slots, per = pace[source]
            heapq.heappush(ready, (-((block + 1) * -slots // per), source, block))
        _, source, block = heapq.heappop(ready)
        yield source, block, slot
        slot += 1
        if block + 1 < blocks[source]:
            slots, per = pace[source]
            heapq.heappush(waiting, ((block + 1) * slots // per, source, block + 1))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Give every document its slot in a stream that follows the target weights by bytes.

    `docs` has doc_id, source and size (bytes).  A source's documents are cut
    into blocks of `block_bytes`, each document belonging to the block in which
    it begins.  Adds `block` and `slot`; reading by slot gives the mix.  No row
    is dropped or repeated: when a source ends, its later slots stay empty.  A
    null source is a source of its own.  Weights are needed for each source
    that occurs; by default they follow the sources' sizes, damped by FLATTEN.
    The list of sources and three numbers per block pass through the driver,
    the documents don't.
    """
    found = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    if not found:
        return docs.select("*", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("slot"))
    chosen = {r["source"]: weights[r["source"]] if weights else max(r["size"], 1) ** FLATTEN for r in found}
    sources = sorted(chosen, key=lambda s: (s is not None, s))
    sizes = {r["source"]: r["size"] or 0 for r in found}
    columns = array("q"), array("q"), array("q")
    for row in fair_schedule([chosen[s] for s in sources], [sizes[s] // block_bytes + 1 for s in sources]):
        for column, value in zip(columns, row):
            column.append(value)
    spark = docs.sparkSession
    schedule = spark.createDataFrame(pa.table({n: pa.array(np.frombuffer(c, np.int64)) for n, c in zip(("_index", "_block", "slot"), columns)}))
    if len(columns[0]) <= COPIED_BLOCKS:
        schedule = F.broadcast(schedule)
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(sources)), "_number long, _source string"))

    placed = running_total(docs, ["source"], ["doc_id", "size"], F.col("size"), "_start", sum(r["rows"] for r in found))
    placed = placed.select(*docs.columns, F.floor(F.col("_start") / block_bytes).alias("block"))
    placed = placed.join(numbers, F.col("source").eqNullSafe(F.col("_source")))
    mixed = placed.join(schedule, (F.col("_number") == F.col("_index")) & (F.col("block") == F.col("_block")))
    return mixed.select(*(placed[c] for c in docs.columns), "block", schedule["slot"])


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The same rows and columns, ordered so that reading them in turn gives the mix."""
    row = docs.select("doc_id", "source", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("size"), F.struct("*").alias("row"))
    return mix_sources(row, weights).orderBy("slot", "doc_id").select("row.*")


def as_written(docs: DataFrame) -> DataFrame:
    """The rows of Parquet files in the order in which a job wrote them.

    Spark reads large files first, so a sorted table loses its order when it is
    read.  Files are ordered by the number that the writing task put in their
    names.  `docs` must come straight from the reader.
    """
    name = F.col("_metadata.file_name")
    task = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")
    return docs.orderBy(task, name, "_metadata.row_index")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Source, size, block and slot of every document in the mix of all sources."""
    docs = read_table(spark, folder, "documents")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return mix_sources(materialize(docs.select("doc_id", "source", size.alias("size")), "sizes"))
