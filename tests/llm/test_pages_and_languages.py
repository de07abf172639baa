"""Extraction from made-up pages, archives read back, and accuracy on held-out texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from invsync.llm import html_extraction, language_id, warc

FRAME = (
    "<!DOCTYPE html><html><head><title>t</title><script>var a='<p>no</p>';</script></head><body><nav><ul><li><a>menu {0}</a></ul></nav>"
    "<div class='cookie-notice'>We store {0}</div>{1}<aside>side {0}</aside><footer>foot {0}</footer></body></html>"
)


def test_only_the_article_is_extracted(spark):
    article = "<article><h1>Title &amp; {0}</h1><p>One <b>bo</b>ld\n line {0}<p>Two<br>lines<div class=comments><p>reader {0}</div></article>"
    pages = [(i, f"https://a.example/{i}", FRAME.format(i, article.format(i)), "h") for i in range(8)]
    pages += [(8, None, None, "h"), (9, "not a url", "", "h"), (10, "https://b.example/", "<p>alone <i", "h")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string, host string")
    found = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(table).collect()}
    want = {i: f"Title & {i} One bold line {i} Two lines" for i in range(8)}
    assert found == want | {8: "", 9: "", 10: "alone"}


def test_template_blocks_are_dropped_where_no_element_names_the_article(spark):
    body = "<div><div><p>Same on all pages</p></div><div><p>Own words of page {0} that go on for a while</p><p>Read our terms</p></div></div>"
    pages = [(i, "http://c.example/", FRAME.format(i, body.format(i))) for i in range(12)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(table).collect()}
    assert found == {i: f"Own words of page {i} that go on for a while" for i in range(12)}


@pytest.mark.parametrize(
    "wrapped",
    [
        "<div class='content-sidebar-wrap'><article>{0}</article></div>",
        "<div class='site-content no-sidebar'><div>{0}</div></div>",
        "<div class='content sidebar'><main>{0}</main></div>",
        "<form id='page'><div class='widget'>{0}</div></form>",
        "<article><header class='entry-header'>{0}</header></article><div class='related'><article>Other</article></div>",
    ],
)
def test_elements_that_hold_the_content_are_not_skipped(spark, wrapped):
    text = "<h1>Title {0}</h1><p>Own words of page {0} that go on for a while</p>"
    pages = [(i, "http://d.example/", FRAME.format(i, wrapped.format(text.format(i)))) for i in range(6)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(table).collect()}
    assert found == {i: f"Title {i} Own words of page {i} that go on for a while" for i in range(6)}


def test_headline_and_lead_beside_the_longest_part_stay(spark):
    body = "<div><h1>Title {0}</h1><div class='lead'>Lead {0}</div><div class='body'><h2>Part {0}</h2><p>Own words of page {0} that go on</p></div></div>"
    pages = [(i, "http://e.example/", FRAME.format(i, body.format(i))) for i in range(6)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(table).collect()}
    assert found == {i: f"Title {i} Lead {i} Part {i} Own words of page {i} that go on" for i in range(6)}


def test_archives_hold_each_large_payload_once(spark, scratch_dir):
    large = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 80
    rows = [(1, "http://a/\nx", large), (2, None, large), (3, "http://b", "small"), (4, "http://b", "small"), (5, "http://c", None), (9, "http://d", large)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["page_id"]: r for r in warc.archive_pages(table, f"{scratch_dir}/archives").collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 3: ("response", None), 4: ("response", None), 5: ("response", None), 9: ("response", None)
    }
    for page_id, _, html in rows:
        raw = (html or "").encode()
        assert (found[page_id]["payload_bytes"], found[page_id]["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
    payloads = warc.read_archives(spark, f"{scratch_dir}/archives").where("page_id = 9").collect()
    assert [p["payload"].decode() for p in payloads] == [large]


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(1)
    words = {"xa": "kato mira telo puna siko", "xb": "schrat gröll pfund wurst", "xc": "люди мир вода небо"}
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(rng.choices(sorted(words), k=300))]
    rows += [(300, None, "xa"), (301, "123 !", "xb"), (302, "", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_id.identify_languages(table).collect()
    truth = {i: lang for i, _, lang in rows}
    assert {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found if r["doc_id"] >= 300} == {i: ("und", 0.0) for i in (300, 301, 302)}
    held_out = [r for r in found if r["held_out"] and r["doc_id"] < 300]
    assert len(held_out) > 50
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in held_out) >= 0.98 * len(held_out)
    nothing = language_id.identify_languages(table.where("lang is null")).collect()
    assert [r["lang_pred"] for r in nothing] == ["und"]


@pytest.mark.parametrize("depth", [150, 1200, 100_000])
def test_deeply_nested_pages_keep_their_text(spark, depth):
    inner = "<div>" * depth + "deep <nav>menu</nav><p>text</p>" + "</div>" * depth
    page = f"<div><article><h1>Title</h1>{inner}<p>World</p></article><div class='sidebar'>no</div></div>"
    rows = spark.createDataFrame([(1, "http://a/1", page), (2, "http://a/2", "<article>plain</article>")], "page_id int, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(rows).collect()}
    assert found == {1: "Title deep text World", 2: "plain"}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><p class='f3 navy'>Hello</p><p>World</p></article>", "Hello World"),
        ("<article><p>See <span class='side'>this</span> now</p></article>", "See this now"),
        ("<p>See <b class='notice'>this</b> now</p>", "See this now"),
        ("<p class='promontory'>Cape</p><div class='promo'>Buy</div><div class='navbar'>Home</div>", "Cape"),
    ],
)
def test_class_names_are_read_as_whole_words(page, text):
    assert html_extraction.main_text(page, None, None, None, frozenset()) == text
