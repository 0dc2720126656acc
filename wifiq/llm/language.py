"""Language identification by mixtures: which languages a text is made of, and in what shares."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.llm.tables import read_table

#: Three-byte strings are counted in so many cells (a power of two).
CELLS = 1 << 17
#: Bytes of text that are taken to be in one language.
SEGMENT = 64
#: Segments whose likelihoods are added up at once.
AT_ONCE = 4_096
#: Texts of about so many bytes are weighed together.
TOGETHER = 1 << 18
ROUNDS = 12
UNKNOWN = "und"


def gram_cells(data: np.ndarray) -> np.ndarray:
    """Cell of the three bytes that begin at each byte but the last two."""
    x = data.astype(np.uint32)
    return ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - CELLS.bit_length() + 1)


@dataclass
class LanguageModel:
    """Languages, and for each cell (and a last, neutral one) its log-likelihood in each."""

    languages: list[str]
    weight: np.ndarray


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count three-byte strings per language over all rows of `docs` (text, lang) that have both.

    Every task adds up its own rows; what reaches the driver is one number per
    language and cell.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                if len(text) > 2:
                    total = totals.setdefault(lang, np.zeros(CELLS, np.int64))
                    np.add.at(total, gram_cells(np.frombuffer(text, np.uint8)), 1)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used)), "cell": pa.array(used), "n": pa.array(total[used])})

    rows = docs.where("text is not null and lang is not null").select("lang", F.col("text").cast("binary").alias("text"))
    found = rows.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((CELLS, len(languages)))
    counts[found["cell"].to_numpy(int), found["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int)] = found["n"]
    smoothed = np.log((counts + 0.5) / (counts + 0.5).sum(0)) if languages else counts
    # Neighbouring strings overlap, so each counts for a third.
    return LanguageModel(languages, np.append(smoothed / 3, np.zeros((1, len(languages))), 0).astype(np.float32))


def segment_likelihoods(texts: list[bytes], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of every segment in every language, and the first segment of each text (with the end added).

    Texts have three bytes at least.
    """
    ends = np.cumsum([0] + [len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + b"\0\0", np.uint8)
    starts = [np.arange(a, b, SEGMENT) for a, b in zip(ends[:-1], ends[1:])]
    segments, last = np.append(np.concatenate(starts), ends[-1]), np.sort(np.concatenate((ends[1:] - 2, ends[1:] - 1)))
    sums = []
    for i in range(0, len(segments) - 1, AT_ONCE):  # a long text takes little more memory than a short one
        first = segments[i : i + AT_ONCE + 1]
        cells = gram_cells(data[first[0] : first[-1] + 2]).astype(np.int64)
        cells[last[np.searchsorted(last, first[0]) : np.searchsorted(last, first[-1])] - first[0]] = CELLS
        sums.append(np.add.reduceat(model.weight[cells], first[:-1] - first[0], 0).astype(float))
    return np.concatenate(sums), np.cumsum([0] + [len(s) for s in starts])


def mixture(likely: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text by expectation-maximisation, and the log-likelihood they reach."""
    top = likely.max(1, keepdims=True)
    chance, count = np.exp(likely - top), np.diff(first)
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        part = chance * np.repeat(share, count, 0) + 1e-300
        total = part.sum(1, keepdims=True)
        share = np.add.reduceat(part / total, first[:-1], 0) / count[:, None] * allowed
        share /= share.sum(1, keepdims=True)
    total = (chance * np.repeat(share, count, 0)).sum(1) + 1e-300
    return share, np.add.reduceat(np.log(total) + top[:, 0], first[:-1])


def language_shares(texts: list[bytes], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages that each text is best explained by, and a score for the leading one.

    The score is its share, or for texts in one language that language's
    probability against each other one alone.
    Starts from all languages and gives up the rarest one as long as the
    likelihood, less a penalty for each language, rises.
    """
    likely, first = segment_likelihoods(texts, model)
    penalty = 1 + np.log(np.diff(first) + 1.0)
    allowed = np.ones((len(texts), len(model.languages)))
    share, reached = mixture(likely, first, allowed)
    open_ = np.ones(len(texts), bool)
    for _ in range(len(model.languages) - 1):
        fewer = allowed.copy()
        rarest = np.where(allowed > 0, share, np.inf).argmin(1)
        fewer[np.arange(len(texts)), rarest] = 0
        new_share, new_reached = mixture(likely, first, fewer)
        open_ &= new_reached + penalty >= reached
        if not open_.any():
            break
        allowed[open_], share[open_], reached[open_] = fewer[open_], new_share[open_], new_reached[open_]
    whole = np.add.reduceat(likely, first[:-1], 0)
    whole = np.exp(whole - whole.max(1, keepdims=True))
    lead = np.arange(len(texts)), share.argmax(1)
    alone = (whole / whole.sum(1, keepdims=True))[lead]
    return share, np.where(share[lead] < 1, share[lead], alone)


def has_letters(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode(errors="replace")))


RESULT = "struct<lang string, score double, shares map<string, double>>"


def identify(text: Column, model: LanguageModel) -> Column:
    """Column of (lang, score, shares) for whole texts.

    `lang` has the largest share.  It is `und`, with score 0 and no shares, for
    null texts, texts without letters, and where nothing was learnt.
    """

    @F.arrow_udf(RESULT)
    def of_batch(texts: pa.Array) -> pa.Array:
        data = texts.to_pylist()
        rows: list[dict] = [{"lang": UNKNOWN, "score": 0.0, "shares": []}] * len(data)
        known = [i for i, t in enumerate(data) if t and has_letters(t)] if model.languages else []
        while known:
            size = np.cumsum([len(data[i]) for i in known])
            now, known = known[: max(1, int((size <= TOGETHER).sum()))], known[max(1, int((size <= TOGETHER).sum())) :]
            shares, sure = language_shares([data[i].ljust(3) for i in now], model)
            for i, share, score in zip(now, shares, sure.tolist()):
                found = [(model.languages[k], float(share[k])) for k in np.argsort(-share, kind="stable") if share[k] > 0]
                rows[i] = {"lang": found[0][0], "score": min(score, 1.0), "shares": found}
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("shares", pa.map_(pa.string(), pa.float64()))]))

    return of_batch(text.cast("binary"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the documents by CRC-32 of their ids."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")
