"""Importance resampling: draw the documents whose words resemble a target text collection.

Texts are bags of hashed word n-grams.  A bucket's gain says how much likelier
it is in the target than in the raw documents; a document weighs the sum of its
gains.  Adding Gumbel noise and keeping the highest scores draws without
replacement, in proportion to the weights' exponentials.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wifiq.llm.tables import read_table
from wifiq.llm.words import portions, split_words
from wifiq.sources.workdir import materialize

#: What stands between words: all of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows that are ranked in one task on average, up to MAX_RANGES tasks.
RANGE_ROWS = 20_000
MAX_RANGES = 10_000


@dataclass(frozen=True)
class Draw:
    """How documents are hashed, filtered and drawn."""

    longest: int = 1  # words of the longest n-gram
    buckets: int = 10_000
    percent: int = 10  # of the documents that have enough words
    least_words: int = 20
    seed: int = 2024


def ngram_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and of all n-grams in it the text and the bucket.

    An n-gram is its words joined by one space; its bucket is the CRC-32 of its
    UTF-8 bytes modulo `buckets`.  Only distinct n-grams are hashed, each from
    the checksum of the n-gram that is one word shorter.
    """
    owner, word, distinct = split_words(texts, SEPARATORS)
    names = distinct.cast(pa.binary()).to_pylist()
    gram, crc = word, np.array([zlib.crc32(x) for x in names], np.int64)
    owners, found = [owner], [(crc % buckets)[gram]]
    for n in range(2, longest + 1):
        inside = owner[n - 1 :] == owner[: len(owner) - n + 1]
        pairs, gram = np.unique((gram[:-1] * len(names) + word[n - 1 :])[inside], return_inverse=True)
        crc = np.array([zlib.crc32(b" " + names[w], c) for c, w in zip(crc[pairs // len(names)].tolist(), (pairs % len(names)).tolist())], np.int64)
        owners.append(owner[n - 1 :][inside])
        found.append((crc % buckets)[gram])
        # Places where no n-gram begins take number 0; they are inside no longer one either.
        whole = np.zeros(len(inside), np.int64)
        whole[inside] = gram
        gram = whole
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(found)


def bucket_counts(texts: DataFrame, draw: Draw) -> np.ndarray:
    """How many n-grams of the column `text` fall into each bucket, over all rows."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(draw.buckets, np.int64)
        for part in portions(batches, "text"):
            total += np.bincount(ngram_buckets(part["text"], draw.longest, draw.buckets)[2], minlength=draw.buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": total[filled]})

    counts = np.zeros(draw.buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, with one more in every bucket."""
    s, t = int(raw.sum()) + len(raw), int(target.sum()) + len(raw)
    return np.array([floor(1000 * log((b + 1) * s / ((a + 1) * t))) for a, b in zip(raw.tolist(), target.tolist())], np.int64)


def weigh(text: Column, gains: np.ndarray, draw: Draw) -> Column:
    """Struct of n_words, n_features and weight of a text."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def of_batch(texts: pa.Array) -> pa.Array:
        rows = []
        for part in portions([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
            words, owner, bucket = ngram_buckets(part["text"], draw.longest, draw.buckets)
            # Sorted by text, the gains of a text are a segment of their running total.
            order = np.argsort(owner, kind="stable") if draw.longest > 1 else slice(None)
            total = np.concatenate(([0], np.cumsum(gains[bucket[order]])))
            features = np.bincount(owner, minlength=len(words))
            ends = np.cumsum(features)
            rows.append((words, features, total[ends] - total[ends - features]))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["n_words", "n_features", "weight"])

    return of_batch(text)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the id and the seed alone; a null id counts as empty."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.ln(-F.ln(share)))


def with_ranks(rows: DataFrame, order: list[Column], total: int) -> DataFrame:
    """Add `rank`, from 1 without gaps in the given order, to a table of any size.

    Equal rows are counted first and get ranks in a row, so repeated rows never
    meet in one task.  The table is dealt into ranges of the order.
    """
    ranges = min(total // RANGE_ROWS + 1, MAX_RANGES)
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    dealt = materialize(counted.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("_range").agg(F.sum("_copies").alias("_sum")).withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    inside = F.sum("_copies").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = dealt.withColumn("_last", inside).join(F.broadcast(sums.select("_range", "_before")), "_range")
    last = F.col("_before") + F.col("_last")
    return placed.select(*rows.columns, F.explode(F.sequence(last - F.col("_copies") + 1, last)).alias("rank"))


def draw_like(docs: DataFrame, target: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """Draw documents that resemble `target`, both with a column `text`; `docs` also has doc_id.

    Returns doc_id, n_features, weight, score and rank for every row.  Of the
    rows with at least `least_words` words, `percent` per cent are drawn, those
    with the highest scores, ties to the smaller doc_id; they are ranked from 1
    and the others have a null rank.  A null text has no words and weighs 0.
    Repeated rows have equal scores and take ranks in a row.  An empty target
    favours rare words.  Only counts per bucket reach Spark's driver.
    """
    gains = bucket_gains(bucket_counts(docs, draw), bucket_counts(target, draw))
    found = docs.select("doc_id", weigh(F.col("text"), gains, draw).alias("of")).select("doc_id", "of.*")
    scored = materialize(found.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), draw.seed)), "scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    enough = F.col("n_words") >= draw.least_words
    total = scored.where(enough).count()
    ranked = with_ranks(scored.where(enough).select(columns), [F.desc("score"), F.asc("doc_id")], total)
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= draw.percent * total // 100, F.col("rank")))
    return drawn.union(scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of those that resemble the benchmark texts."""
    return draw_like(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
