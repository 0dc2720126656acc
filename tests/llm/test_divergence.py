"""Distances between sources and their telling terms, against a plain version."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wifiq.llm import divergence
from wifiq.llm.divergence import Audit


def plain_audit(docs, audit):
    """The same report from nested loops over whole Python counters."""
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", small)
        groups.add((lang, source))
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    rows = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in seen[lang].items() if n >= audit.least_documents]
        sources = [s for g, s in groups if g == lang]
        total = sum((counts[lang, s] for s in sources), Counter())

        def shares(of):
            words = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 5) // (words + 5 * len(kept)) for t in kept}

        q, p = shares(total), {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, audit.top_terms)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                rows += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(items[:most])]
    return sorted(rows)


ODD = [
    ("The cat, the DOG & the bird", "en", "a"), ("the cat sat2sat", "en", "b"), ("", "en", "c"), (None, "en", "d"), ("dog dog dog é É", "en", None), ("the cat", "en", "a"), ("the cat", "en", "a"),
    ("le chat", "fr", "a"), ("", "de", "only"), ("ohne Wort", None, None), ("zwei", "", "x"), ("\U0001F600 ￿ the", "en", "b"), ("dog ￿ \U0001F600", "en", "é"), ("cat " * 5000, "en", "long"),
]


@pytest.mark.parametrize("audit", [Audit(least_documents=1), Audit(least_documents=2, top_terms=2, source_block=2, term_block=2), Audit(least_documents=99)])
def test_equals_plain_audit(spark, audit):
    docs = spark.createDataFrame(ODD, "text string, lang string, source string").withColumns({"term": F.lit(1), "n": F.lit("x")})
    assert sorted(map(tuple, divergence.source_divergence(docs, audit).collect())) == plain_audit(ODD, audit)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_documents_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()]
    found = divergence.document_source_divergence(spark, folder)
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert sorted(map(tuple, found.collect())) == plain_audit(docs, Audit())
