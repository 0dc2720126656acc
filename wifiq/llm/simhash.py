"""SimHash near-duplicate groups, found by joining a binary trie of fingerprints with itself."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.llm.components import connected_components, star_edges
from wifiq.llm.tables import read_table
from wifiq.sources.workdir import materialize

BITS = 64
SEED = 42
#: Fingerprints that one subtree of the trie holds on average.
SUBTREE = 8_192
#: Pairs of trie nodes that a task looks at together.
FRONTIER = 1_000_000


def text_fingerprint(text: bytes | None, width: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    with fewer than `width` words has one shingle, all its words.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 255):  # a byte holds the count of so many
        bits = np.unpackbits(hashes[i : i + 255].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, width: int = 3) -> Column:
    """Column of SimHash fingerprints, as signed 64-bit numbers with the same bits."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((text_fingerprint(t, width) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return of_batch(text.cast("binary"))


def trie_levels(prints: np.ndarray) -> list[np.ndarray]:
    """Children of every trie node, level by level, over sorted distinct fingerprints.

    Level d holds an array of shape (nodes, 2): the node numbers at depth
    d + 1 that the next bit 0 or 1 leads to, or -1.  At depth 64 node i is
    fingerprint i.
    """
    levels, node = [], np.zeros(len(prints), np.int64)
    for depth in range(BITS):
        prefix = prints >> np.uint64(BITS - 1 - depth)
        below = np.concatenate(([0], np.cumsum(prefix[1:] != prefix[:-1])))
        first = np.concatenate(([True], below[1:] != below[:-1]))
        children = np.full((node[-1] + 1, 2), -1)
        children[node[first], (prefix[first] & np.uint64(1)).astype(np.int64)] = below[first]
        levels.append(children)
        node = below
    return levels


def close_pairs(left: np.ndarray, right: np.ndarray | None, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints at `budget` or fewer differing bits.

    Walks the two tries together from their roots.  A pair of nodes carries
    the bits that differ so far and is dropped once they exceed the budget.
    Without `right`, `left` is joined with itself and each pair comes once.
    Both arrays are sorted and distinct.
    """
    a = trie_levels(left)
    b = a if right is None else trie_levels(right)
    zero = np.zeros(1, np.int64)
    stack = [(0, zero, zero, zero)]
    while stack:
        depth, u, v, spent = stack.pop()
        if depth == BITS:
            if right is None:
                u, v = u[u != v], v[u != v]
            yield u, v
            continue
        parts = []
        for i in (0, 1):
            for j in (0, 1):
                cu, cv, cost = a[depth][u, i], b[depth][v, j], spent + (i != j)
                keep = (cu >= 0) & (cv >= 0) & (cost <= budget)
                if right is None and i > j:
                    keep &= u != v
                parts.append((cu[keep], cv[keep], cost[keep]))
        u, v, spent = (np.concatenate(x) for x in zip(*parts))
        for k in range(0, len(u), FRONTIER):
            s = slice(k, k + FRONTIER)
            stack.append((depth + 1, u[s], v[s], spent[s]))


def linked_prints(prints: DataFrame, budget: int = 2) -> DataFrame:
    """Edges (u, v) that connect all distinct fingerprints within `budget` bits.

    The top levels of the trie are cut into subtrees.  Every pair of subtrees
    whose prefixes differ by no more than the budget becomes one group, whose
    task joins the two.  It returns one edge per linked fingerprint, not all
    pairs, so large groups of near copies stay small.
    """
    total = prints.count()
    depth = min(16, max(1, int(np.ceil(np.log2(max(total, 1) / SUBTREE + 1)))))
    # Bits set in about half of the fingerprints cut the trie most evenly.
    shares = prints.agg(*(F.avg(F.shiftrightunsigned("print", i).bitwiseAND(1)).alias(str(i)) for i in range(BITS))).first()
    top = sorted(range(BITS), key=lambda i: (abs((shares[i] or 0) - 0.5), i))[:depth]
    node = sum((F.shiftrightunsigned("print", bit).bitwiseAND(1) * (1 << k) for k, bit in enumerate(top)), F.lit(0)).cast("int")
    masks = F.explode(F.lit(_masks(depth, budget))).alias("mask")
    sent = prints.select("print", node.alias("node")).select("print", "node", masks).select(
        "print",
        F.least("node", F.col("node").bitwiseXOR(F.col("mask"))).alias("a"),
        F.greatest("node", F.col("node").bitwiseXOR(F.col("mask"))).alias("b"),
        (F.col("node") <= F.col("node").bitwiseXOR(F.col("mask"))).alias("first"),
    )

    def join_subtrees(table: pa.Table) -> pa.Table:
        values = table["print"].to_numpy().view(np.uint64)
        first = table["first"].to_numpy(zero_copy_only=False)
        left = np.sort(values[first])
        right = None if table["a"][0] == table["b"][0] else np.sort(values[~first])
        if len(left) == 0 or right is not None and len(right) == 0:
            return pa.table({"u": pa.array([], pa.int64()), "v": pa.array([], pa.int64())})
        every = left if right is None else np.concatenate((left, right))
        shift = 0 if right is None else len(left)
        nodes, roots = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for u, v in close_pairs(left, right, budget):
            nodes, roots = star_edges(len(every), np.concatenate((nodes, u)), np.concatenate((roots, v + shift)))
        return pa.table({"u": every[nodes].view(np.int64), "v": every[roots].view(np.int64)})

    return sent.groupBy("a", "b").applyInArrow(join_subtrees, "u long, v long")


def _masks(depth: int, budget: int) -> list[int]:
    """All masks of `depth` bits with at most `budget` bits set."""
    masks = {0}
    for _ in range(budget):
        masks |= {m | 1 << i for m in masks for i in range(depth)}
    return sorted(masks)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3, budget: int = 2) -> DataFrame:
    """Every document's fingerprint and the smallest id that links of near-equal fingerprints reach.

    Returns one row per input row: `doc_id`, `print` (signed 64-bit) and
    `component_id`.  A null or empty text has fingerprint 0 and is linked like
    any other.  Rows with a null id take part but never name a component; a
    group of such rows alone has a null component.  An empty table gives an
    empty result.
    """
    marked = materialize(docs.select(F.col(id_column).alias("doc_id"), simhash(F.col(text_column), width).alias("print")), "fingerprints")
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(linked_prints(distinct.select("print"), budget)).withColumnRenamed("node", "print")
    named = distinct.join(roots, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(smallest, "component").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents that name their near-duplicate group, with all their columns.

    Of rows that repeat both id and text one stays.  Rows without an id can't
    name a group and all stay.
    """
    groups = near_duplicate_groups(docs).where("doc_id is not null")
    named = materialize(groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")), "kept")
    kept = docs.join(named.select("doc_id"), "doc_id", "left_semi")
    if not named.where("rows > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, three-word shingles, two bits."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
