"""Main text of web pages made up for the tests."""

import time

from ratekit.llm import extraction
from ratekit.llm.extraction import main_text, page_report, passages

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- ad <p>x</p> --><div class="ad">Buy <div>now</div> this</div>
<article><header><h1>A &amp; B</h1></header><p><b>One<br>two.<p title="a > b">Three\n  &nbsp;four</p><div class="cookie-notice">Accept</div>
<ul><li>five</ul><form>Name <input name=x></form><p>1 < 2 &copy; </p><section id="comments"><p>First!</p></section></article>
<aside>Also</aside><footer>&copy; us</footer></body></html>"""


def test_article_of_a_marked_page():
    assert main_text(ARTICLE) == "A & B\nOne two.\nThree four\nfive\n1 < 2 ©"


def test_text_between_surge_and_dive_of_an_unmarked_page():
    body = "".join(f"<p>{'word ' * 40}{i}</p>" for i in range(5))
    page = f"<body><div>Home</div><nav>x</nav>{body}<div class='share'>Tweet</div>{body}<footer>f</footer><div>Imprint</div></body>"
    text = main_text(page)
    assert text.count("\n") == 9 and text.startswith("word") and "Imprint" not in text and "Home" not in text
    assert passages([0, 5, 0, 0, 7, 0, 0, 0, 0, 1]) == [(1, 5), (9, 10)]


def test_short_parts_of_an_unmarked_page_stay():
    long = f"<p>{'word ' * 200}</p>"
    share, advert, menu = "<div class='share'>Tweet</div>", "<div class='ad'>Buy</div>", "<nav>Menu</nav>"
    page = f"<body><div>Home</div>{menu}<div><h1>Headline</h1>{share}{long}{menu}<p>Amid</p>{menu}{long}{advert}<p>Closing words.</p></div><footer>f</footer><div>Imprint</div></body>"
    lines = main_text(page).split("\n")
    assert [t for t in lines if not t.startswith("word")] == ["Headline", "Amid", "Closing words."] and len(lines) == 5


def test_headings_lists_and_formulas_stay():
    page = """<article><h2 id="related-work">Related work</h2><h2 id=search>Search</h2><section id="social"><h3 class="share">Sharing</h3><p id="cookies">Dough</p></section>
    <div class="related-work">Others</div><ul><li class=share>Tweet<ul><li>now</ul><li>one<li class="ad">Buy<li>two</ul><p>If <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> then</p>
    <div><div class="ad">Buy<p>this</div>three</div><div><div class="share-bar">Tweet</div></div><dl><dt class=ad>Buy<dd>four</dl><table><tr class=promo><td>Buy<tr><td>five</table></article>"""
    assert main_text(page).split("\n") == ["Related work", "Search", "Sharing", "Dough", "Others", "one", "two", "If x=2 then", "three", "four", "five"]


def test_an_element_without_end_ends_with_its_parent():
    assert main_text("<article><div><p>a</p><div class=ad>Buy <b>this</b></div></div><p>b</p></article>") == "a\nb"
    assert main_text("<article><section><form>Name</section><p>b</p></article>") == "b"


def test_menus_that_nothing_marks_are_gaps(monkeypatch):
    links = "".join(f"<div><a href=/{i}>Topic {i}</a></div>" for i in range(5))
    page = f"<body><div>Home</div>{links}<h1>Title</h1><p>{'word ' * 50}</p><p>See <a>this</a> end</p>{links}<div>Imprint</div></body>"
    lines = main_text(page).split("\n")
    assert lines[0] == "Title" and lines[-1] == "See this end" and len(lines) == 3
    monkeypatch.setattr(extraction, "passages", lambda lengths: [(0, len(lengths))])  # the step switched off
    assert len(main_text(page).split("\n")) == 15


def test_broken_pages():
    assert main_text("<article><p>cut of") == "cut of"
    assert main_text("<article><p>text <a href='x") == "text"
    assert main_text("<p>a<script>b") == "a"
    assert main_text("<p>a<!-- b") == "a"
    assert main_text("plain") == "plain"
    assert main_text("<p class=ad>Buy<p>text") == "text"
    start = time.time()
    main_text("<div><p>x " * 200_000)
    assert time.time() - start < 30


def test_rows_of_every_kind(spark):
    rows = [(1, "u", ARTICLE), (1, "u", ARTICLE), (2, None, None), (None, "v", ""), (3, "w", "<nav>only</nav>")]
    got = page_report(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text")).collect()
    n = len(main_text(ARTICLE))
    assert sorted((r.page_id or 0, r.n_chars) for r in got) == [(0, 0), (1, n), (1, n), (2, 0), (3, 0)]
    assert page_report(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
