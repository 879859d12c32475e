"""Page text, URL verdicts and archives. All pages and URLs are made up."""

from __future__ import annotations

import base64
import hashlib
import time
import uuid

import pytest
from pyspark.sql import functions as F

from gridspark.llm.html_text import extract_text, main_text
from gridspark.llm.url_filter import filter_urls, host_of, path_of
from gridspark.llm.warc import read_archives, resolve_revisits, write_archives

PAGE = """<!DOCTYPE html><html><head><title>Site: title</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>The site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies, as everyone does, and ask you to agree, please.</div>
%s
<div class="sidebar"><p>Other stories, which are long enough to be taken for an article, one might think.</p></div>
<section id="comments"><p>Great article! I read it twice, and then again. Thanks, really.</p></section>
<footer>&copy; Site</footer></body></html>"""
STORY = """<h2>A &amp; B</h2><p>The first paragraph has <b>bold</b> and <a href="x">linked</a> text, commas, and a
 line break.<br>Next line. <p>Short.<ul><li>one</li><li>two</ul><form><label>Mail</label><input name="m"></form>"""
TEXT = "A & B The first paragraph has bold and linked text, commas, and a line break. Next line. Short. one two"


@pytest.mark.parametrize("frame", ["<article>%s</article>", '<div id="wrap"><div class="text">%s</div></div>', "<main><div>%s</div></main>"])
def test_article_without_its_surroundings(frame):
    assert main_text(PAGE % (frame % STORY)) == TEXT


@pytest.mark.parametrize("part", ["<div><p>%s</p></div>", "<blockquote><p>%s</p></blockquote>", "<table><tr><td>%s</td></tr></table>"])
def test_article_in_several_parts_is_whole(part):
    long, short = "A long part, with commas. " * 24, "A shorter part, also with commas. " * 12
    html = f"<div><h1>Title</h1>{part % long}<div><p>{short}</p></div><p>End.</p></div>"
    assert main_text(PAGE % html) == " ".join(f"Title {long} {short} End.".split())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &lt;text&gt;", "plain <text>"),
        ("<p>open", "open"),
        ("<!-- never closed", ""),
        ("<script>never closed", ""),
        ('<p title="a > b">quoted</p>', "quoted"),
        ("<nav>only a menu</nav>", ""),
        ("<p>a\u00a0 b\n\tc</p><p>d</p>", "a b c d"),
        ("<article><p>" + "word " * 100_000 + "</p></article>", "word " * 99_999 + "word"),
    ],
)
def test_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "html", ["<" + "a" * 1_000_000, "<div>" * 200_000 + "x", "<p" * 500_000, "<script" * 150_000, "<!" * 500_000, "<div></b>" * 100_000 + "x", "<a b='" * 150_000]
)
def test_broken_pages_take_time_in_proportion(html):
    started = time.process_time()
    main_text(html)
    assert time.process_time() - started < 10  # minutes to hours if time grew with the square of the length


def test_references_beyond_unicode():
    assert main_text("<p>a &#" + "9" * 5000 + "; b</p>") == "a \ufffd b"


def test_page_table_keeps_rows_and_replaces_columns(spark):
    pages = spark.createDataFrame([(1, "<p>hé</p>", "x"), (1, "<p>hé</p>", "x"), (2, None, "y")], "page_id long, html string, text string")
    rows = sorted((r.page_id, r.text, r.n_chars) for r in extract_text(pages).collect())
    assert rows == [(1, "hé", 2), (1, "hé", 2), (2, "", 0)]


def test_hosts_and_paths(spark):
    urls = {
        "http://WWW.Example.com/En/A?q=/x#y": ("www.example.com", "/En/A"),
        "https://example.net?x://y/z": ("example.net", ""),
        "a://b#c/d": ("b", ""),
        "no scheme.com/x": ("", ""),
        "://h/p": ("h", "/p"),
        "": ("", ""),
        None: ("", ""),
    }
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host_of(F.col("url")), path_of(F.col("url"))).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == urls


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    rules = [("allow", "com/"), ("block", "shop.com/ads/"), ("allow", "my.shop.com/ads/"), ("block", "bad.org/")]
    urls = [
        ("https://a.com/x", "com/", "allow"),
        ("https://x.shop.com/ads/1", "shop.com/ads/", "block"),
        ("https://my.shop.com/ads/1", "my.shop.com/ads/", "allow"),
        ("https://notbad.org/", None, None),
        ("https://com", None, None),
        (None, None, None),
    ]
    known = [f"https://bad.org/{'win-99-' * 9}{k}?a=1&b=2&c=3" for k in range(150)] + [f"https://news.com/page{k}" for k in range(150)]
    new = [f"https://other.net/{'win-77-' * 9}{k}?a=1&b=2&c=3" for k in range(20)] + [f"https://site.net/page{k}" for k in range(20)]
    table = [(k, u) for k, u in enumerate([*(u for u, _, _ in urls), *new, *known])]
    pages = spark.createDataFrame(table, "page_id long, url string")
    found = {r.page_id: r for r in filter_urls(pages, rules).collect()}
    assert len(found) == len(table)
    for k, (_, rule, verdict) in enumerate(urls):
        assert found[k].rule == rule and (verdict is None or found[k].verdict == verdict)
    learned = [found[len(urls) + k].verdict for k in range(40)]
    assert learned == ["block"] * 20 + ["allow"] * 20


def test_copies_of_a_url_take_no_place_in_the_sample(spark):
    known = [f"https://bad.org/{'win-99-' * 9}{k}?a=1&b=2&c=3" for k in range(30)] + [f"https://news.com/page{k}" for k in range(30)]
    new = f"https://other.net/{'win-77-' * 9}1?a=1&b=2&c=3"
    pages = spark.createDataFrame([(0, new), *((1, u) for u in known * 40)], "page_id long, url string")
    found = filter_urls(pages, [("allow", "com/"), ("block", "bad.org/")], sample_rows=40)
    assert [r.verdict for r in found.where("page_id = 0").collect()] == ["block"]


def test_urls_without_labels_are_allowed(spark):
    pages = spark.createDataFrame([(1, "http://x.org/a"), (1, "http://x.org/a")], "page_id long, url string")
    assert [r.verdict for r in filter_urls(pages).collect()] == ["allow", "allow"]
    assert filter_urls(pages.limit(0)).collect() == []


def test_archives_round_trip(spark, tmp_path):
    tricky = "<p>WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\nend é\r\n\r\n"
    rows = [
        (3, "http://a/3", tricky),
        (1, "http://a/1\r\nX: y", tricky),
        (2, "http://a/2", None),
        (5, "http://a/5", ""),
        (7, None, "once"),
        (9, "http://a/9", "x" * 300_000),
        (9, "http://a/9", "x" * 300_000),
    ]
    captures = spark.createDataFrame(rows, "page_id long, url string, payload string")
    archive = str(uuid.uuid4())
    write_archives(resolve_revisits(captures), str(tmp_path / "warc"), archive)
    found = read_archives(spark, str(tmp_path / "warc"), archive).collect()
    kept = sorted((r.headers["WARC-Record-ID"], r.payload) for r in found if r.payload is not None)
    name = "<urn:capture:{}>".format
    assert kept == [(name(1), tricky), (name(2), ""), (name(7), "once"), (name(9), "x" * 300_000), (name(9), "x" * 300_000)]
    again = {r.headers["WARC-Record-ID"]: r.headers["WARC-Refers-To"] for r in found if r.payload is None}
    assert again == {name(3): name(1), name(5): name(2)}
    digest = base64.b32encode(hashlib.sha1(tricky.encode()).digest()).decode()
    assert {r.headers["WARC-Payload-Digest"] for r in found if r.headers["WARC-Record-ID"] in (name(1), name(3))} == {f"sha1:{digest}"}


def test_small_payloads_are_stored_each(spark):
    captures = spark.createDataFrame([(1, "a", "tiny"), (2, "b", "tiny")], "page_id long, url string, payload string")
    assert {r.record_type for r in resolve_revisits(captures, min_bytes=5).collect()} == {"response"}
    assert resolve_revisits(captures.limit(0)).collect() == []
