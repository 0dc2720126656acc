"""Main text of web pages: page structure first, then a suffix array per host for repeated boilerplate."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.llm.tables import read_table

#: Words that a repeated run has at least.
RUN = 8
#: Pages of a host that are compared with one another; larger hosts are dealt into several groups.
GROUP_PAGES = 1_000
#: Hosts that are dealt into groups at most, so that the list of them has a bound.
LARGE_HOSTS = 50_000

BLOCKS = set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose content is never text to read.
SKIPPED = set("button canvas head iframe noscript object script select style svg template textarea".split())
#: Elements that hold boilerplate, unless the page's text is inside.
ASIDE = set("aside dialog footer form menu nav".split())
#: Words that class names and ids of boilerplate consist of, with words for layout beside them.
MARKS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login masthead menu "
    "modal nav navbar navigation newsletter notice notification pager pagination popup promo recommended related respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
LAYOUT = set(
    "area bar block body bottom box btn button buttons container content elementor form group header icons inner item items left link links list mobile outer overlay "
    "panel post posts right row section site slot text title top unit wrap wrapper".split()
)
#: Names of elements with readers' comments.
REMARKS = re.compile(r"\b(comments?|disqus|respond)\b")
UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


def names_boilerplate(name: str) -> bool:
    """Whether a class name or id speaks of boilerplate and of nothing else: ad-slot-2 does, share-price doesn't."""
    parts = set(re.split(r"[-_\d]+", name)) - {""}
    return bool(parts & MARKS) and parts <= MARKS | LAYOUT


@dataclass(eq=False)
class Part:
    """An element that looks like boilerplate (`suspect`) or is an article or main element; `remarks` if it is named after comments."""

    suspect: bool
    remarks: bool
    around: tuple[Part, ...]
    size: int = 0


class PageBlocks(HTMLParser):
    """Splits a page into text blocks in page order.

    Each block is [text, scope, share of text in links]; scope is 2 inside an
    article element, 1 inside a main element and 0 elsewhere.  Blocks inside
    boilerplate elements are left out.  What looks like boilerplate is a mere
    wrapper if it holds an article or main element, or most of the text.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self._found: list[tuple[list[tuple[str, bool, tuple[Part, ...]]], int]] = []
        self._open: list[tuple[str, bool, tuple[Part, ...]]] = []
        self._text: list[tuple[str, bool, tuple[Part, ...]]] = []
        self._parts: list[Part] = []
        self._skipping = self._links = 0
        last = html.rfind(">") + 1
        unfinished = UNFINISHED.search(html, last)
        self.feed(html[: unfinished.start()] if unfinished else html)
        self.close()
        self._end_block()
        wrappers = self._wrappers()
        self.blocks: list[tuple[str, int, float]] = []
        for pieces, scope in self._found:
            kept = [(data, linked) for data, linked, within in pieces if not any(p.suspect and p not in wrappers for p in within)]
            text = " ".join("".join(data for data, _ in kept).split())
            if text:
                self.blocks.append((text, scope, sum(len(data) for data, linked in kept if linked) / len(text)))

    def _wrappers(self) -> set[Part]:
        """Suspects around the articles, and those with most of an article's text, or of the page's where it has no article.

        Text under comments doesn't count for the article around them, and
        articles much shorter than the longest don't make a wrapper.
        """
        if not any(p.suspect for p in self._parts):
            return set()
        bodies = [p for p in self._parts if not p.suspect]
        bodies = [p for p in bodies if not any(q.remarks for q in p.around)] or bodies
        total = 0
        for pieces, _ in self._found:
            for data, linked, within in pieces:
                size = 0 if linked else len(data.strip())
                total += size
                for part in reversed(within):
                    part.size += size
                    if part.remarks and bodies:
                        break
        if not bodies:
            return {p for p in self._parts if 2 * p.size > total}
        longest = max(p.size for p in bodies)
        bodies = [p for p in bodies if 2 * p.size >= longest]
        around = {q for p in bodies for q in p.around if q.suspect}
        return around | {p for p in self._parts if p.suspect and not p.remarks and any(q in bodies and 2 * p.size > q.size for q in p.around)}

    def _scope(self) -> int:
        names = {name for name, _, _ in self._open}
        return 2 if "article" in names else int("main" in names)

    def _end_block(self) -> None:
        if self._text:
            self._found.append((self._text, self._scope()))
        self._text = []

    def _is_boilerplate(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in ASIDE or tag == "header" and not self._scope():
            return True
        if tag in ("html", "body"):
            return False
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
        if tag in ("article", "main"):
            return "comment" in names
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in (attributes.get("style") or "").replace(" ", "").lower()
        return hidden or (attributes.get("role") or "").lower() in ROLES or any(map(names_boilerplate, names))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            if self._open and self._open[-1][0] == "p":
                self.handle_endtag("p")
        elif tag == "br":
            self.handle_data(" ")
        self._links += tag == "a"
        if tag in VOID:
            return
        skip = tag in SKIPPED
        suspect = not skip and self._is_boilerplate(tag, dict(attrs))
        within = self._open[-1][2] if self._open else ()
        if not self._skipping and (suspect or tag in ("article", "main")):
            names = f"{dict(attrs).get('class') or ''} {dict(attrs).get('id') or ''}".lower()
            self._parts.append(Part(suspect, suspect and bool(REMARKS.search(names)), within))
            within += (self._parts[-1],)
        if skip or suspect or tag in BLOCKS:
            self._open.append((tag, skip, within))
            self._skipping += skip

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if tag == "a":
            self._links = max(self._links - 1, 0)
        if any(name == tag for name, _, _ in self._open):
            while self._open:
                name, skip, _ = self._open.pop()
                self._skipping -= skip
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self._skipping:
            self._text.append((data, bool(self._links), self._open[-1][2] if self._open else ()))


def candidate_blocks(html: str | None) -> tuple[list[str], bool]:
    """Blocks that may be the page's text, and whether an article or main element marks them."""
    blocks = PageBlocks(html or "").blocks
    scope = max((s for _, s, _ in blocks), default=0)
    return [text for text, s, linked in blocks if s == scope and (scope or linked < 0.8)], scope > 0


def repeated_blocks(pages: list[list[str]], marked: list[bool]) -> list[list[bool]]:
    """For each block of each page, whether a run of words that other pages share covers it.

    All pages' words are joined into one stream with a suffix array over it,
    sorted by the first RUN words.  A run is boilerplate if it stands on three
    pages and one in fifty at least; inside marked articles on twenty pages
    and every second.  Pages with the same words count as one.
    """
    words = [[w for block in page for w in block.split()] for page in pages]
    different = {tuple(w): i for i, w in reversed(list(enumerate(words)))}
    streams = sorted(different.values())
    numbers: dict[str, int] = {}
    tokens, page_of = [], []
    for i in streams:
        tokens += [numbers.setdefault(w, len(numbers)) for w in words[i]] + [-1 - i]
        page_of += [i] * (len(words[i]) + 1)
    rank, page = np.array(tokens, np.int64), np.array(page_of, np.int64)
    rank -= rank.min(initial=0)
    width = 1
    while width < RUN:  # order by twice as many words each time
        after = np.append(rank[width:], np.zeros(min(width, len(rank)), np.int64))
        _, rank = np.unique(rank * (after.max(initial=0) + 1) + after, return_inverse=True)
        width *= 2
    order = np.lexsort((page, rank))
    new_run = np.append(True, rank[order][1:] != rank[order][:-1])[: len(order)]
    new_page = new_run | np.append(True, page[order][1:] != page[order][:-1])[: len(order)]
    on_pages = np.empty(len(order), np.int64)
    on_pages[order] = np.bincount(np.cumsum(new_run) - 1, new_page)[np.cumsum(new_run) - 1] if len(order) else 0
    limit = np.where(np.array(marked, bool)[page], max(20, len(streams) / 2), max(3, len(streams) / 50)) if len(page) else on_pages
    covered = np.zeros(len(order) + RUN, np.int64)
    starts = np.flatnonzero(on_pages >= limit)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + RUN, -1)
    covered = np.cumsum(covered) > 0
    first = dict(zip(streams, np.cumsum([0] + [len(words[i]) + 1 for i in streams]).tolist()))
    result = []
    for page_blocks, w in zip(pages, words):
        ends = np.cumsum([first[different[tuple(w)]]] + [len(b.split()) for b in page_blocks])
        result.append([bool(covered[a:b].all()) for a, b in zip(ends[:-1], ends[1:])])
    return result


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: `page_id`, `url` and `text`, blocks joined by line feeds.

    `pages` has page_id, url and html.  A null or empty html has an empty text.
    Pages without a readable host share one group of their own.  Repeated runs
    are looked for among up to GROUP_PAGES pages of a host, dealt by hash, so
    a host of any size is spread over many tasks.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    sizes = pages.select(host.alias("host")).groupBy("host").agg(F.count("*").alias("n"))
    total = pages.count()
    large = sizes.where(F.col("n") > max(GROUP_PAGES, total / LARGE_HOSTS)).select("host", F.ceil(F.col("n") / GROUP_PAGES).alias("groups"))

    @F.arrow_udf("struct<blocks array<string>, marked boolean>")
    def blocks_of(html: pa.Array) -> pa.Array:
        rows = [candidate_blocks(h) for h in html.to_pylist()]
        return pa.array([{"blocks": b, "marked": m} for b, m in rows], pa.struct([("blocks", pa.list_(pa.string())), ("marked", pa.bool_())]))

    def without_boilerplate(table: pa.Table) -> pa.Table:
        blocks = table["found"].combine_chunks().field("blocks").to_pylist()
        marked = table["found"].combine_chunks().field("marked").to_pylist()
        text = ["\n".join(b for b, r in zip(page, gone) if not r) for page, gone in zip(blocks, repeated_blocks(blocks, marked))]
        return pa.table({"page_id": table["page_id"], "url": table["url"], "text": pa.array(text, pa.string())})

    group = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1)))
    dealt = pages.select("page_id", "url", "html", host.alias("host")).join(F.broadcast(large), "host", "left")
    parsed = dealt.select("page_id", "url", "host", group.alias("part"), blocks_of("html").alias("found"))
    return parsed.groupBy("host", "part").applyInArrow(without_boilerplate, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
