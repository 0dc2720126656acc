"""How the sources of a language differ in their use of words.

The distance of two sources is summed over all terms of their language.  That
work is cut along three axes: a task owns two blocks of sources and one block
of terms, gets the slices of the word counts that it needs, and computes the
part of each pair's distance that its terms contribute.  The parts are then
added up along the term axis.  So neither the number of sources nor the
vocabulary decides how much one task holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wifiq.llm.tables import read_table
from wifiq.llm.words import portions, split_words
from wifiq.sources.workdir import materialize

#: What stands between terms: all of ASCII but letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares of words are whole numbers of this fraction, so all sums are exact.
UNIT = 1_000_000_000
#: Added to every count, so that absent terms have a share too.
SMOOTHING = 5


@dataclass(frozen=True)
class Audit:
    """Limits of the report, and how many sources and terms one task compares on average."""

    least_documents: int = 30  # of a language in which a term occurs
    top_terms: int = 50
    source_block: int = 32
    term_block: int = 8_192


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term per language and source: lang, source, term, n, documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            lang, source = part["lang"].dictionary_encode(), part["source"].dictionary_encode()
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + lang_indices(source)
            owner, word, terms = split_words(part["text"], SEPARATORS)
            size = max(len(terms), 1)
            once, times = np.unique(owner * size + word, return_counts=True)  # one for each document and term
            found, which = np.unique(group[once // size] * size + once % size, return_inverse=True)
            group, term = np.divmod(found, size)
            yield pa.RecordBatch.from_pydict({
                "lang": lang.dictionary.take(pa.array(group // max(len(source.dictionary), 1))),
                "source": source.dictionary.take(pa.array(group % max(len(source.dictionary), 1))),
                "term": terms.take(pa.array(term)),
                "n": np.bincount(which, times, len(found)).astype(np.int64),
                "documents": np.bincount(which, minlength=len(found)).astype(np.int64),
            })

    def lang_indices(column: pa.DictionaryArray) -> np.ndarray:
        return column.indices.to_numpy().astype(np.int64)

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column, words: Column, terms: Column) -> Column:
    """1 + the whole part of UNIT * (n + SMOOTHING) / (words + SMOOTHING * terms), without rounding on the way."""
    above = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return (F.call_function("div", above, (words + SMOOTHING * terms).cast("decimal(20,0)")) + 1).cast("long")


PARTS = "lang string, a string, b string, value long, seen long, apart long, terms long"


def partial_distances(key: tuple, table: pa.Table) -> pa.Table:
    """Distances of the sources in two blocks over the terms of one block.

    A row without a term tells a source's share of any term it lacks.  `seen`
    is the number of terms that any source of the cell has; for all others a
    pair is `apart`.
    """
    lang, row, column = (x.as_py() for x in key[:3])
    head = table.filter(pa.compute.is_null(table["term"]))
    body = table.filter(pa.compute.is_valid(table["term"]))
    names, absent, block = head["source"].to_pylist(), head["p"].to_numpy(), head["block"].to_numpy()
    terms = body["term"].combine_chunks().dictionary_encode()
    if isinstance(terms, pa.ChunkedArray):
        terms = terms.combine_chunks()
    matrix = np.repeat(absent[:, None], len(terms.dictionary), axis=1)
    place = {name: i for i, name in enumerate(names)}
    matrix[[place[x] for x in body["source"].to_pylist()], terms.indices.to_numpy()] = body["p"].to_numpy()
    first, second = np.flatnonzero(block == row), np.flatnonzero(block == column)
    found: list[tuple[np.ndarray, ...]] = []
    for i in first:
        others = second[second > i] if row == column else second
        found.append((np.full(len(others), i), others, np.abs(matrix[others] - matrix[i]).sum(axis=1), np.abs(absent[others] - absent[i])))
    a, b, value, apart = (np.concatenate(c).astype(np.int64) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
    names = pa.array(names, pa.string())
    same = np.full(len(a), len(terms.dictionary), np.int64)
    vocabulary = head["terms"].to_numpy()[a] if len(head) else a
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": value, "seen": same, "apart": apart, "terms": vocabulary})


def distances(groups: DataFrame, shares: DataFrame, audit: Audit) -> DataFrame:
    """Distance of every two sources of a language, in both directions: lang, source, item, value."""
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / audit.source_block).alias("blocks"), F.greatest(F.ceil(F.max("terms") / audit.term_block), F.lit(1)).alias("slabs"))
    block = F.pmod(F.xxhash64("source"), F.col("blocks"))
    kinds = F.lit(None).cast("string"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slabs") - 1))
    head = groups.join(sizes, "lang").select("lang", "source", kinds[0].alias("term"), F.col("absent").alias("p"), "terms", "blocks", block.alias("block"), kinds[1].alias("slab"))
    body = shares.join(sizes, "lang").select(
        "lang", "source", "term", "p", F.lit(None).cast("long").alias("terms"), "blocks", block.alias("block"), F.pmod(F.xxhash64("term"), F.col("slabs")).alias("slab"))
    # Each slice goes to every cell that compares its block of sources with another.
    sent = head.union(body).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = sent.withColumns({"row": F.least("block", "other"), "column": F.greatest("block", "other")}).groupBy("lang", "row", "column", "slab")
    parts = cells.applyInArrow(partial_distances, PARTS).groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.max("apart").alias("apart"), F.max("terms").alias("terms"))
    value = F.col("value") + (F.col("terms") - F.col("seen")) * F.col("apart")
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return parts.select("lang", value.alias("value"), both.alias("pair")).select("lang", "pair.source", "pair.item", "value")


def source_divergence(docs: DataFrame, audit: Audit = Audit()) -> DataFrame:
    """Which sources of a language differ most from one another, and in which terms.

    `docs` has text, lang and source; null counts as empty in each.  A language
    keeps the terms that at least `least_documents` of its documents have.
    Part `pair` ranks a source's distances to all others of its language,
    largest first.  Part `term` ranks the terms that a source uses more than its
    language does, by the difference, up to `top_terms`.  Ties go to the item
    that comes first as UTF-8 text.  Repeated rows count as often as they occur.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = materialize(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("documents")).where(F.col("documents") >= audit.least_documents)
    kept = materialize(kept.drop("documents"), "kept-terms")
    used = materialize(counts.drop("documents").join(kept, ["lang", "term"]), "used-terms")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_words"))
    words = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(words, ["lang", "source"], "left").na.fill(0, ["terms", "lang_words", "words"])
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("words"), F.col("terms"))).otherwise(0)
    groups = materialize(groups.withColumn("absent", absent), "groups")

    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("words"), F.col("terms")).alias("p"), share(F.col("in_lang"), F.col("lang_words"), F.col("terms")).alias("q"))
    pairs = distances(groups, shares.drop("q"), audit).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    more = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(more.withColumn("rank", rank).where(F.col("rank") <= audit.top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents table differ, within each language."""
    return source_divergence(read_table(spark, folder, "documents"))
