"""Main text of small pages made up for the tests."""

import itertools
import random
import time

from wearline.llm.main_text import extract_main_text, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p {color: red}</style></head><body>
<header class="masthead"><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice">We use cookies. <button>Accept</button></div>
<article><h1>Bridges &amp; tides</h1>
<p>The old bridge   was closed on Monday after
the river rose by <b>two</b> metres in a single night.</p>
<script>var x = "<p>not text</p>";</script><!-- <p>nor this</p> -->
<p>Engineers expect it to open again in spring, once the pillars have been measured and repaired.</p></article>
<aside class="sidebar"><p>Most read today in your region and beyond</p></aside>
<div id="comments"><p>First! I walked over that bridge every day for thirty years and never saw such water.</p></div>
<footer>Copyright 2026 <a href="/terms">Terms</a></footer></body></html>"""


def test_article_stays_and_the_rest_goes():
    assert main_text(PAGE) == ("Bridges & tides\nThe old bridge was closed on Monday after the river rose by two metres in a single night.\n"
                               "Engineers expect it to open again in spring, once the pillars have been measured and repaired.")


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(40):
        n = rng.randint(1, 6)
        terminals = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(n)]
        edges = {(a, b): rng.randint(0, 5) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5}

        def cost(labels):
            return (sum(b if keep else a for (a, b), keep in zip(terminals, labels, strict=True))
                    + sum(c for (a, b), c in edges.items() if labels[a] != labels[b]))

        assert cost(minimum_cut(terminals, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_odd_pages(spark):
    long_page = "<article>" + "<p>A sentence that is long enough to be text.</p>" * 20_000 + "</article>"
    rows = [(1, None, "a"), (2, "", "b"), (3, "<div><p>Unclosed <b>bold text that goes on and on", "c"), (4, PAGE, "d"), (4, PAGE, "d"),
            (5, long_page, "e"), (6, "<" * 5000, "f")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_main_text(pages)
    texts = [(r.page_id, r.text) for r in found.collect()]
    assert found.columns == ["page_id", "text"] and len(texts) == len(rows)
    by_id = dict(texts)
    assert by_id[1] == by_id[2] == "" and by_id[3] == "Unclosed bold text that goes on and on" and by_id[4] == main_text(PAGE)
    assert by_id[5].count("\n") == 19_999
    assert extract_main_text(pages.where("page_id > 9")).count() == 0


def test_malformed_and_huge_pages_take_linear_time():
    """Made-up pages that would take hours if a tag, a level or a block were looked at again and again."""
    start = time.perf_counter()
    assert main_text("<script " + 'a="' * 5001) == ""
    assert main_text("<p>Text of some length before it.</p>" + "<script " * 20_000) == "Text of some length before it."
    main_text("<div>text" * 50_000 + "</p></b>" * 50_000)
    alternating = "<p>A sentence that is long enough to be text.</p><p class='ad'>Buy</p>" * 10_000
    assert main_text(f"<article>{alternating}</article>").count("A sentence") == 10_000
    assert time.perf_counter() - start < 30
