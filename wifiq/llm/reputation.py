"""URL filter: hand-written rules first, then the reputation of a page's host.

A host is judged by how many of its labelled pages turned out good.  Few hosts
have many, so each host's share is shrunk towards that of its registered
domain, the domain's towards its public suffix, and the suffix's towards all
pages.  How strongly is estimated from the pages at each step (empirical Bayes
with beta-binomial priors).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.llm.tables import read_table
from wifiq.sources.workdir import materialize

#: Labels before the country code that make a two-part public suffix, such as co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
#: A host is blocked if even a favourable estimate of its share of good pages stays below this.
LEAST_GOOD = 0.5
#: Standard deviations of the posterior between its mean and the favourable estimate: about 90 % one-sided.
BOUND = 1.28
#: Range of the prior's weight in pages, for data that show no or endless variance.
WEIGHTS = (0.5, 1_000.0)
#: Hosts with more than one in so many pages are joined by copying their few rows; fewer than this many can exist.
HOT = 1_000
LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class Rule:
    """A rule for all pages of `host` and its subdomains whose path starts with `path`."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", True),
    Rule("example.org", "/es/", False),
    Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True),
    Rule("com", "/de/", False),
)


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in small letters; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of name and allow: the longest rule that fits, null if none does.

    Rules are part of the expression, so this is for lists written by hand.
    """
    kind = "struct<name string, allow boolean>"
    found = F.lit(None).cast(kind)
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host), r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.allow).alias("allow")).cast(kind)).otherwise(found)
    return found


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host; users and ports don't count, and an IP address is its own domain and suffix."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":\d*$", "")
    labels = F.split(name, r"\.")
    two = (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SECOND_LEVEL)
    parts = F.when(two, F.lit(2)).otherwise(F.lit(1))
    numeric = name.rlike(r"^[0-9.]+$|^\[")

    def last(n: Column) -> Column:
        return F.when(numeric, name).otherwise(F.array_join(F.slice(labels, -F.least(n, F.size(labels)), n), "."))

    return last(parts + 1), last(parts)


def _shrunk(groups: DataFrame, parent: Column) -> DataFrame:
    """Add `weight` and `mean`: the prior's weight in pages, and each group's share of good pages shrunk towards its parent's.

    If groups differ no more than chance allows, their pages say little about
    them and the prior weighs much.  The estimate compares each group's squared
    distance from its parent with what a binomial gives (method of moments).
    """
    rows = groups.withColumn("_parent", parent)
    off = F.col("good") - F.col("labelled") * F.col("_parent")
    spread = off * off / (F.col("labelled") * F.col("_parent") * (1 - F.col("_parent")))
    sums = rows.where("labelled > 0").agg(F.sum(spread - 1).alias("excess"), F.sum(F.col("labelled") - 1).alias("free"))
    alike = F.greatest(F.coalesce(F.try_divide("excess", "free"), F.lit(0.0)), F.lit(0.0))  # correlation of two pages of a group
    weight = F.least(F.greatest(F.coalesce(F.try_divide(1 - alike, alike), F.lit(WEIGHTS[1])), F.lit(WEIGHTS[0])), F.lit(WEIGHTS[1]))
    # One row, so every task may have it.
    rows = rows.join(F.broadcast(sums.select(weight.alias("weight"))))
    return rows.withColumn("mean", (F.col("good") + F.col("weight") * F.col("_parent")) / (F.col("labelled") + F.col("weight"))).drop("_parent")


def host_reputation(outcomes: DataFrame, bound: float = BOUND) -> DataFrame:
    """Share of good pages of every host, with the upper end of what its pages allow.

    `outcomes` has host and good (boolean; null where a page has no label).
    Returns host, pages, labelled, good, mean and upper.  A null host counts as
    empty.  Hosts without labelled pages take over the mean of their domain,
    and so on upwards; without any label, every mean is 0.5.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    counts = F.count("*").alias("pages"), F.count("good").alias("labelled"), F.count_if("good").alias("good")
    groups = outcomes.select(F.coalesce("host", F.lit("")).alias("host"), "good").groupBy("host").agg(*counts)
    groups = materialize(groups.withColumns({"domain": domain, "suffix": suffix}), "hosts")
    sums = F.sum("labelled").alias("labelled"), F.sum("good").alias("good")
    everything = groups.agg(*sums).select(((F.coalesce("good", F.lit(0)) + 1) / (F.coalesce("labelled", F.lit(0)) + 2)).alias("_above"))
    suffixes = _shrunk(groups.groupBy("suffix").agg(*sums).join(F.broadcast(everything)), F.col("_above"))
    above = suffixes.select(F.col("suffix"), F.col("mean").alias("_above"))
    domains = _shrunk(groups.groupBy("domain", "suffix").agg(*sums).join(above, "suffix"), F.col("_above"))
    above = domains.select("domain", "suffix", F.col("mean").alias("_above"))
    hosts = _shrunk(groups.join(above, ["domain", "suffix"]), F.col("_above"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("labelled") + F.col("weight") + 1))
    return hosts.select("host", "pages", "labelled", "good", "mean", F.least(F.col("mean") + bound * deviation, F.lit(1.0)).alias("upper"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, url_column: str = "url", label: Column | None = None, least_good: float = LEAST_GOOD) -> DataFrame:
    """Every row as the struct `row`, with host, path, rule and verdict (allow or block) of its URL.

    The longest rule that fits decides.  Other pages follow their host: it is
    blocked if the upper end of its share of good pages is below `least_good`.
    `label` says which pages turned out good (null: unknown); by default those
    are the rules' own verdicts.  A null URL, or one without ://, has an empty
    host and path and is judged like a host without labelled pages.  Repeated
    rows stay and count as often as they occur.
    """
    url = F.col(url_column)
    judged = pages.select(F.struct("*").alias("row"), url_host(url).alias("host"), url_path(url).alias("path"), *([] if label is None else [label.alias("good")]))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    if label is None:
        judged = judged.withColumn("good", F.col("found.allow"))
    hosts = materialize(host_reputation(judged).select(F.col("host").alias("_host"), "pages", "upper"), "reputation")
    # Only blocked hosts matter.  The large ones are few, so they are copied to all tasks and no task has to hold such a host's pages.
    blocked = hosts.where(F.col("upper") < least_good).join(F.broadcast(hosts.agg((F.sum("pages") / HOT).alias("_large"))))
    large = F.broadcast(blocked.where("pages > _large").select(F.col("_host").alias("_large_host")))
    small = blocked.where("pages <= _large").select("_host")
    judged = judged.join(large, F.col("host") == F.col("_large_host"), "left")
    # Rows that are settled take a key of their own, which spreads them and matches no host.
    key = F.when(F.col("_large_host").isNull() & F.col("found").isNull(), F.col("host")).otherwise(F.concat(F.lit("/"), F.xxhash64("path").cast("string")))
    judged = judged.withColumn("_key", key).join(small, F.col("_key") == F.col("_host"), "left")
    bad = F.coalesce(~F.col("found.allow"), F.col("_large_host").isNotNull() | F.col("_host").isNotNull())
    return judged.select("row", "host", "path", F.col("found.name").alias("rule"), F.when(bad, F.lit("block")).otherwise(F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict")
