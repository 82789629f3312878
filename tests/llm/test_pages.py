"""Main texts and verdicts of web pages. All pages are made up for the tests."""

import re
import time

import pyarrow as pa

from hemaflow.llm.html_text import extract_main_text, main_text
from hemaflow.llm.queries import judged_urls
from hemaflow.llm.url_filter import ALLOWED, BLOCKED, RULES, SURE, block_odds, judge_urls, train_url_model


def test_main_text_without_what_surrounds_it():
    page = """<html><head><title>T</title><style>p{}</style><script>var a = "</p>";</script></head><body><header>Top</header>
    <ul class="main-menu"><li><a href="/">Home</a></li></ul><div class="cookie-notice"><p>We use cookies.</p></div>
    <div id="content"><h1>Head &amp; line</h1><p>A long <b>paragraph</b> that people
      read in full, with a second part.<p>Short.<br>One.</div>
    <form>Name <input></form><div class="reader-comments"><p>Nice article, I liked it very much indeed!</p></div><footer>End"""
    assert main_text(page) == "Head & line\nA long paragraph that people read in full, with a second part.\nShort. One."
    assert main_text("<article>x<div class=ad>buy</div><p>y</p></article><aside>z</aside>") == "x\ny"
    assert main_text("") == main_text("<p> </p>") == main_text("<nav>menu</nav>") == ""


LONG = ("A long paragraph that people read in full, with several parts and hardly any markup in it. " * 3).strip()


def test_ratios_choose_between_articles_and_other_text():
    text = f"<div id=content><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>"
    cards = "<article><h3><a href=x>Card</a></h3><p>Read <a href=x>more</a></p></article>" * 4
    for page in (text + cards, cards + text, f"{text}<aside>{cards}</aside>"):
        assert main_text(page) == f"Title\n{LONG}\nShort.\n{LONG}"


def test_names_and_forms_do_not_hide_the_main_text():
    article = f"<h1>Title</h1><p>{LONG}</p>"
    for page in (
        f'<div class="content has-sidebar"><article>{article}</article><div class="sidebar">Side</div></div>',
        f'<div class="content has-sidebar">{article}<div class="sidebar">Side</div></div>',
        f"<body><form id=page><div>{article}</div><input></form></body>",
    ):
        assert main_text(page) == f"Title\n{LONG}"
    parts = f'<h2 id="related-work">Related</h2><p>x</p><section id="search-methods"><p>{LONG}</p></section>'
    assert main_text(f"<article>{article}{parts}</article>") == f"Title\n{LONG}\nRelated\nx\n{LONG}"


def test_names_inside_an_article_and_on_inline_elements_keep_its_text():
    body = f'<p>The <span class="search-term">word</span> stays.</p><div class="share-price">Shares rose.</div><p>{LONG}</p>'
    asides = '<div class="reader-comments">Nice!</div><div class="ad-box">Buy</div><div id="related">More</div>'
    assert main_text(f"<article>{body}{asides}</article>") == f"The word stays.\nShares rose.\n{LONG}"


def test_long_pages_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        assert main_text("<li>x" * n + "</b>" * n + "</i></li>" * 5).startswith("x\nx")
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 12 * seconds(8_000)


def test_pages_with_odd_rows(spark):
    rows = [(1, None, None, 1), (1, "u", "", 1), (None, "u", "plain", 1), (2, "u", "<p>" * 3000 + "deep", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    assert [(r.text, r.n_chars) for r in extract_main_text(pages).collect()] == [("", 0), ("", 0), ("plain", 5), ("deep", 4)]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_rules(spark):
    urls = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net": ("example.net", "", None, None),
        "x://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "https://m.example.com/de/a b#c": ("m.example.com", "/de/a b", "example.com/de/", "block"),
        "http://www.x.org/fr/://q": ("www.x.org", "/fr/://q", "org/fr/", "allow"),
        "http://x.net/?a": ("x.net", "/", "net/", "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    weights = train_url_model([*BLOCKED, *ALLOWED], [True] * len(BLOCKED) + [False] * len(ALLOWED))
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for r, (host, path, rule, verdict) in zip(judge_urls(pages, RULES, weights).collect(), urls.values(), strict=True):
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")


def test_the_model_on_addresses_with_other_names():
    weights = train_url_model([*BLOCKED, *ALLOWED], [True] * len(BLOCKED) + [False] * len(ALLOWED))
    bad = """casinos-online.example/roulettes pharma-rx24.example/pill gamblers.example/pokern pornos.example/video
        adults-only.example/sexy cracks.example/torrents datingsite.example/flirts loans4u.example/quickcash
        banners.example/tracker wins.example/prizes lottoland.example/wetten erotik.example/nudes""".split()
    good = """kindergarten.example/parents brewery.example/tours geology.example/maps novels.example/authors carpentry.example/wood
        choir.example/songs insurance.example/contact mathematics.example/proofs village.example/council tennis.example/courts
        llanberis.example/99 whitby.example/1034 oconnor.example/77 tea-house.example/drinks""".split()

    def names(urls):
        return set(re.findall(r"[a-z]{3,}", " ".join(urls))) - {"example"}

    assert not names(bad + good) & names(BLOCKED + ALLOWED)
    caught, wrong = ((block_odds(pa.array(urls), weights) > SURE).mean() for urls in (bad, good))
    assert caught >= 0.6 and wrong <= 0.25


def test_stored_pages(spark, data_dir):
    assert judged_urls(spark, f"{data_dir}/odd").where("verdict is null").count() == 0
