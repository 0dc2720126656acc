"""Main text of web pages made up for the test."""

from __future__ import annotations

import random
import time

from wifiq.llm import webtext

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body class="has-menu">
<header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice"><p>We use cookies</div>
<article><header><h1>The &amp; title</h1></header><p>One  <b>bold</b>
word&nbsp;here<br>next<p>Caf&#233; &lt;tag&gt; x&#x41;<div class="ad">Buy</div><aside>More</aside><form>Your name <input></form>
<ul><li>first</li><li>sec<i>ond</i></li></ul><!-- <p>hidden</p> --><section id="comments"><p>Great post!</section></article>
<footer>&copy; me</footer></body></html>"""


def test_article_without_its_surroundings():
    blocks, marked = webtext.candidate_blocks(PAGE)
    assert marked and blocks == ["The & title", "One bold word here next", "Café <tag> xA", "first", "second"]
    assert webtext.candidate_blocks(None) == ([], False) == webtext.candidate_blocks("")
    assert webtext.candidate_blocks("<article><p>cut of") == (["cut of"], True) == webtext.candidate_blocks("<article><p>cut of<foot")


def test_wrappers_that_look_like_boilerplate_keep_their_text():
    story = "<p>A long story about the sea and the wind.</p><p>It goes on for a while.</p>"
    blocks = ["A long story about the sea and the wind.", "It goes on for a while."]
    for start, end in (("<form id=aspnetForm>", "</form>"), ("<div class='has-sidebar'>", "</div>"), ("<div class='elementor-widget'><div class=widget-body>", "</div></div>")):
        for page in (f"{start}<article>{story}</article>{end}", f"<article>{start}{story}{end}</article>", f"{start}{story}{end}"):
            around = f"<body><nav><a href=x>Home</a></nav>{page}<div class=sidebar><p>Other news</p></div>"
            assert webtext.candidate_blocks(around)[0] == blocks
    inner = f"<form><nav>Menu</nav><article>{story}<div class=ad>Buy</div></article><div class=comments><article class=comment>{story * 3}</article></div></form>"
    assert webtext.candidate_blocks(inner)[0] == blocks
    remarks = f"<article>{story}<section id=comments>{story * 3}</section></article><div id=comments><article class=comment-body>{story * 3}</article></div>"
    assert webtext.candidate_blocks(remarks)[0] == blocks
    several = "".join(f"<div class=widget><article>{story}</article></div>" for _ in range(3))
    assert webtext.candidate_blocks(several)[0] == blocks * 3


def test_names_that_only_resemble_boilerplate_keep_their_text():
    inner = "<div class='share-price'>The share price fell by ten.</div><p id=search-for-life>Is there life?</p><div class='share-buttons'>Tweet</div><div id=ad_slot_2>Buy</div>"
    for page in (f"<article><p>One.</p>{inner}</article>", f"<p>One.</p>{inner}"):
        assert webtext.candidate_blocks(page)[0] == ["One.", "The share price fell by ten.", "Is there life?"]


def test_unfinished_tags_take_linear_time():
    start = time.process_time()
    assert webtext.candidate_blocks("<p>text</p>" + "<a" * 500_000)[0] == ["text"]
    assert time.process_time() - start < 5


def test_repeated_runs_go_and_unique_ones_stay(spark, monkeypatch):
    monkeypatch.setattr(webtext, "GROUP_PAGES", 40)
    rng = random.Random(8)
    slogan = "Read all of our other stories every single day for free"
    rows, expected = [], {}
    for i in range(100):
        own = " ".join(rng.choice(["sun", "rain", "wind", "fog", "snow"]) + str(rng.randrange(99)) for _ in range(30))
        rows.append((i, f"https://Example.org/{i}", f"<body><div>{slogan}</div><div>{own}</div><div>{slogan} now</div>", "t"))
        expected[i] = own
    article = "<article><p>" + "same words again and again in a copied story</p></article>"
    rows += [(100 + i, "http://copies.example/a", article, "t") for i in range(30)] + [(200, None, None, "t"), (None, "", "<p>alone", "t")]
    got = {r.page_id: r.text for r in webtext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert {i: got[i] for i in range(100)} == expected
    assert all(got[100 + i] == "same words again and again in a copied story" for i in range(30)) and got[200] == "" and got[None] == "alone"


def test_table_without_rows(spark):
    assert webtext.main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
