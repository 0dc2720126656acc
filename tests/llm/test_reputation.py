"""URL rules against a plain version, and host reputations on hosts with known shares of good pages."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from wifiq.llm import reputation
from wifiq.llm.reputation import RULES, Rule


def plain_rule(url, rules=RULES):
    """Host, path and the rule that decides, by string operations."""
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, rule and rule.name, rule and ("allow" if rule.allow else "block")


ODD = [
    None, "", "example.org/es/1", "http://", "http:///es/", "HTTP://WWW.Example.ORG/es/1", "https://example.org", "https://example.org?x=/es/", "https://notexample.org/es/1", "https://a.b.example.org/en/17#top", "http://example.com/de/x",
    "http://example.com/fr/x?u=http://example.org/es/", "http://com/de/", "x\ny://example.org/es/\n1", "http://user@example.com:80/de/", "http://İ.org/a", "http://example.org/es", "https://other.net/page", "https://127.0.0.1/de/", "http://.org/x", "://example.org/en/2",
]


def test_rules_equal_plain_rules(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(ODD * 2)], "page_id int, url string").withColumns({"host": F.lit(1), "rule": F.lit(2), "good": F.lit(3), "row": F.lit(4)})
    found = reputation.judge_urls(pages).collect()
    assert len(found) == 2 * len(ODD)
    for r in found:
        host, path, rule, verdict = plain_rule(r["row"]["url"])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] in (verdict or "allow", verdict or "block")


def test_longest_rule_wins():
    rules = (Rule("org", "/", True), Rule("b.org", "/", False), Rule("org", "/abc/", True))
    assert [plain_rule(u, rules)[2] for u in ("http://b.org/", "http://b.org/abc/", "http://c.org/x")] == ["b.org/", "org/abc/", "org/"]


#: Good pages and labelled pages of made-up hosts: good and bad ones, small ones under good and bad domains, and some without any label.
SHARES = {
    "good.com": (90, 100), "bad.com": (2, 100), "a.farm.net": (1, 60), "b.farm.net": (0, 50), "new.farm.net": (0, 0), "one.farm.net": (1, 1),
    "a.fine.net": (50, 50), "unlucky.fine.net": (0, 1), "new.fine.net": (0, 0), "fresh.org": (0, 0),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    rows = [(h, i < good) for h, (good, n) in SHARES.items() for i in range(n)] + [(h, None) for h in SHARES for _ in range(3)]
    return spark.createDataFrame(rows, "host string, good boolean")


def test_hosts_are_shrunk_towards_their_domains(outcomes):
    found = {r["host"]: r for r in reputation.host_reputation(outcomes).collect()}
    mean = {h: r["mean"] for h, r in found.items()}
    assert mean["good.com"] > 0.8 and mean["bad.com"] < 0.1
    assert mean["new.farm.net"] < 0.2 < 0.8 < mean["new.fine.net"]
    assert mean["new.farm.net"] < mean["one.farm.net"] and mean["unlucky.fine.net"] < mean["new.fine.net"]
    assert all(0 < r["mean"] <= r["upper"] <= 1 for r in found.values())
    assert (found["good.com"]["pages"], found["good.com"]["labelled"], found["good.com"]["good"]) == (103, 100, 90)


@pytest.mark.parametrize("hot", [1, 1_000_000])
def test_pages_without_a_rule_follow_their_host(spark, outcomes, monkeypatch, hot):
    monkeypatch.setattr(reputation, "HOT", hot)
    pages = outcomes.select(F.concat(F.lit("https://"), "host", F.lit("/x")).alias("url"), "good")
    judged = reputation.judge_urls(pages, rules=(Rule("bad.com", "/x", True),), label=F.col("good"))
    verdicts = {(r["host"], r["verdict"]) for r in judged.select("host", "verdict").distinct().collect()}
    blocked = {h for h, v in verdicts if v == "block"}
    assert {"a.farm.net", "b.farm.net"} <= blocked <= {"a.farm.net", "b.farm.net", "new.farm.net", "one.farm.net"}
    assert {h for h, v in verdicts if v == "allow"} == set(SHARES) - blocked


def test_empty_table(spark):
    assert reputation.judge_urls(spark.createDataFrame([], "url string")).collect() == []


def test_pages_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = reputation.page_verdicts(spark, folder)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    rows = found.collect()
    assert {r["page_id"] for r in rows} == set(pages)
    for r in rows:
        host, path, rule, verdict = plain_rule(pages[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert verdict in (None, r["verdict"])
