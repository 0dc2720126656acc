"""Quality classifier: histogram gradient-boosted trees over statistics of whole texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.llm.tables import read_table
from wifiq.sources.workdir import materialize

STATISTICS = [
    "log_bytes", "upper", "digit", "sentence_end", "comma", "other_symbol", "non_ascii", "space", "commonest_byte",
    "mean_word", "long_words", "distinct_words", "words_ending_in_symbol", "repeated_lines", "mean_line",
]
#: Most labelled rows that one fit reads; of more, a share is taken by hash of their id.
FIT_ROWS = 50_000
#: Documents that score less are rejected.  Low, so that clean documents stay.
KEEP_AT = 0.3

SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
BYTE_CLASSES = np.zeros((256, 7))
for _column, _bytes in enumerate((range(65, 91), range(48, 58), b".?!", b",;:", SYMBOLS, range(128, 256), b" \t\r\n\v\f")):
    BYTE_CLASSES[list(_bytes), _column] = 1


def text_statistics(text: bytes | None) -> list[float]:
    """The numbers that STATISTICS names, over one whole text; null counts as empty."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(len(text), 1)
    words, lines = text.split(), [x for x in text.split(b"\n") if x]
    n = max(len(words), 1)
    return [
        float(np.log1p(len(text))), *(counts @ BYTE_CLASSES).tolist(), float(counts.max()),
        sum(map(len, words)) / n, sum(len(w) > 20 for w in words) / n, len(set(words)) / n, sum(w[-1] in SYMBOLS for w in words) / n,
        1 - sum(map(len, set(lines))) / max(sum(map(len, lines)), 1), len(text) / max(len(lines), 1),
    ]


def statistics_of(text: Column) -> Column:
    """Column with the statistics of each text, as an array in the order of STATISTICS."""

    @F.arrow_udf("array<double>")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return of_batch(text.cast("binary"))


@dataclass
class BoostedTrees:
    """Complete trees of one depth, flattened: the children of node i are 2i + 1 and 2i + 2.

    feature and threshold have a row per tree and a column per inner node,
    value a column per leaf.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row; all trees are descended at once."""
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        at = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(inner.bit_length()):
            right = np.take_along_axis(x, self.feature[trees, at], 1) > self.threshold[trees, at]
            at = 2 * at + 1 + right
        return 1 / (1 + np.exp(-self.base - self.value[trees, at - inner].sum(1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 48, ridge: float = 2.0) -> BoostedTrees:
    """Boost trees for logistic loss; each split comes from histograms of gradients over quantile bins.

    Without rows, or with a single label, the result is a constant.
    """
    inner = 2**depth - 1
    share = (y.sum() + 1) / (len(y) + 2)
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if len(y) == 0 or y.min() == y.max():
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], 1)
    score = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve, at = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = (at - first)[:, None] * bins + binned
            g, h = (np.stack([np.bincount(c, w, width * bins).reshape(width, bins) for c in cell.T]).cumsum(2) for w in (slope, curve))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(h < 1) | (h_all - h < 1)] = 0
            best = gain.transpose(1, 0, 2).reshape(width, -1).argmax(1)
            for node, (f, b) in enumerate(zip(*np.divmod(best, bins))):
                if gain[f, node, b] > 1e-6 and b < len(edges[f]):
                    model.feature[t, first + node], model.threshold[t, first + node] = f, edges[f][b]
            at = 2 * at + 1 + (x[np.arange(len(y)), model.feature[t, at]] > model.threshold[t, at])
        leaf = at - inner
        model.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        score += model.value[t, leaf]
    return model


def marked_documents(labels: DataFrame, max_rows: int = FIT_ROWS) -> DataFrame:
    """Ids with quality 0 or 1, about `max_rows` at most; every marked document is as likely to be among them.

    A document with several labels counts by their mean.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("quality"))
    share = min(1.0, max_rows / max(marked.count(), 1))
    return marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def fit_quality(statistics: DataFrame, marked: DataFrame) -> BoostedTrees:
    """Fit on the rows of `statistics` (doc_id, statistics) that `marked` (doc_id, quality) tells the quality of."""
    rows = statistics.join(marked, "doc_id").select("doc_id", "statistics", "quality").orderBy("doc_id", "statistics").toPandas()
    x = np.array(rows["statistics"].tolist(), float).reshape(-1, len(STATISTICS))
    return fit_trees(x, rows["quality"].to_numpy(float))


def score_with(model: BoostedTrees, statistics: Column) -> Column:
    """Column of scores between 0 and 1 for a column of text statistics."""

    @F.arrow_udf("double")
    def of_batch(values: pa.Array) -> pa.Array:
        return pa.array(model.predict(values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)))

    return of_batch(statistics)


def held_out(share: int) -> Column:
    """Whether a document is kept out of fitting: one in `share`, by CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, keep_at: float = KEEP_AT) -> DataFrame:
    """Score every document; labels of held-out documents are never used.

    Returns one row per input row: doc_id, held_out, score and predicted (1
    from `keep_at` on).  Null and empty texts are scored like any other, by
    statistics of zero.  Without usable labels every document scores 0.5.
    """
    measured = materialize(docs.select("doc_id", held_out(5).alias("held_out"), statistics_of(F.col("text")).alias("statistics")), "statistics")
    model = fit_quality(measured.where("not held_out"), marked_documents(labels))
    scored = measured.select("doc_id", "held_out", score_with(model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= keep_at).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, keep_at: float = KEEP_AT) -> DataFrame:
    """The documents that the classifier doesn't reject, with all their columns."""
    marked = marked_documents(labels)
    # At most about FIT_ROWS ids, so they go to the texts and not the texts to them.
    train = docs.where(~held_out(5)).join(F.broadcast(marked.select("doc_id")), "doc_id", "left_semi")
    model = fit_quality(materialize(train.select("doc_id", statistics_of(F.col("text")).alias("statistics")), "statistics"), marked)
    return docs.where(score_with(model, statistics_of(F.col("text"))) >= keep_at)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels table."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
