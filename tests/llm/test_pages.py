"""Web archives, main text and preference formatting."""

from __future__ import annotations

import hashlib
import tracemalloc

from audience.llm.archives import cut_payload, read_archives, read_records, write_archives
from audience.llm.main_text import extract_main_text, page_blocks
from audience.llm.preferences import format_preferences, gather_turns


def test_archives_round_trip(spark, scratch):
    # Payloads made up to hold the marks that separate records.
    long_page = "é" * 70000 + "\r\n\r\nWARC/1.1\r\n" + "x" * 200
    pages = [(4, "a\r\nb", long_page), (1, "u", long_page), (2, None, ""), (3, "u", None), (5, "u", "WARC/1.1\r\n\r\n\r\nWARC/1.1\r\n"), (6, "u", "short"), (7, "u", "short")]
    table = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, payload string")
    write_archives(table, f"{scratch}/archive", chunk=1001)
    digest = {k: hashlib.sha256((h or "").encode()).hexdigest() for k, _, h in pages}
    expected = {(k, len((h or "").encode()), digest[k], "revisit" if k == 4 else "response", 1 if k == 4 else None) for k, _, h in pages}
    assert set(map(tuple, read_archives(spark, f"{scratch}/archive").collect())) == expected


def test_repeated_and_null_ids_of_long_pages(spark, scratch):
    long_page = "é" * 3000
    pages = [(1, "u", long_page), (1, "u", long_page), (1, "v", long_page + "x"), (None, "u", long_page), (None, "u", long_page + "y"), (None, "u", long_page + "y"), (7, "u", long_page)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive", chunk=1000)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = sorted(((r["page_id"] or 0, r["payload_digest"], r["record_type"], r["refers_to"]) for r in read_archives(spark, f"{scratch}/archive").collect()), key=str)
    expected = [(1, digest(long_page), "response", None)] * 2 + [(1, digest(long_page + "x"), "response", None), (0, digest(long_page), "revisit", 1)]
    expected += [(0, digest(long_page + "y"), "response", None)] * 2 + [(7, digest(long_page), "revisit", 1)]
    assert found == sorted(expected, key=str)
    records = [r["headers"] for r in read_records(spark, f"{scratch}/archive").collect()]
    ids = [line for h in records for line in h.split("\r\n") if line.startswith("WARC-Record-ID")]
    assert len(ids) == len(set(ids)) == len(records)


def test_no_pages_make_an_empty_archive(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/archive")
    assert read_archives(spark, f"{scratch}/archive").count() == 0


def test_chunks_are_bounded_and_carry_digests():
    payload = b"WARC/1.1\r\n" + bytes(5000) + b"\r\n\r\nWARC/1.1\r\n"
    chunks = list(cut_payload(payload, 1000))
    assert b"".join(c for c, _ in chunks) == payload and max(len(c) for c, _ in chunks) <= 1000
    assert chunks[-1][1] == hashlib.sha256(payload).hexdigest()


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>
<div class="cookie-notice">We use cookies</div>%s<aside>More</aside><form>Mail <input></form><footer>(c)</footer></body></html>"""


def test_main_text_of_marked_articles():
    article = """<article><header><h1>A &amp;  B</h1></header><p>One <b>two</b><br>three<script>x()</script><p>Four &lt; five
      <div class="share">Share</div><ul><li>six<li>seven</ul><section id="comments"><p>First!</p></section></article>"""
    assert [text for *_, text in page_blocks(PAGE % article)] == ["A & B", "One two three", "Four < five", "six", "seven"]
    assert page_blocks(None) == page_blocks("") == []


def test_names_of_layout_wrappers_do_not_drop_the_page():
    story = '<main><article><p>Story <span class="ad">Buy</span> one</p><div class="share">Share</div></article></main>'
    related = '<div class="related"><article><p>Another story</p></article></div>'
    for name in ("has-sidebar", "no-sidebar", "sidebar-right"):
        page = PAGE % f'<div class="{name}">{story}<div class="sidebar">Links</div>{related}</div>'
        assert [text for *_, text in page_blocks(page)] == ["Story one"]
    assert [text for *_, text in page_blocks(PAGE % '<div class="has-sidebar"><p>Story</p><div class="sidebar">Links</div></div>')] == ["Story"]
    assert [text for *_, text in page_blocks(PAGE % f"<div><p>A story without marks</p></div>{related}")] == ["A story without marks"]
    assert page_blocks(PAGE % "") == []


def test_names_made_from_headings_stay():
    article = """<article><h2 id="related-work">Related work</h2><p class="notice-period">Two months</p><h2 id="subscription-pricing">Prices</h2>
      <p>So <math><mi>a</mi><mo>=</mo><mi>b</mi></math> holds</p><div class="ad">Buy</div></article>"""
    assert [text for *_, text in page_blocks(PAGE % article)] == ["Related work", "Two months", "Prices", "So a=b holds"]


def test_deeply_nested_pages_take_little_memory():
    tracemalloc.start()
    assert [text for *_, text in page_blocks("<div>" * 100_000 + "deep" + "</i>" * 100_000)] == ["deep"]
    assert [text for *_, text in page_blocks("<div class='a b'><b>" * 50_000 + "deep")] == ["deep"]
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def test_site_frame_is_removed(spark):
    # The slogan repeats on every page of the site and nothing in its markup gives it away.
    body = '<div class="top"><p>Our slogan</p></div><div class="story"><p>Story %d</p><p>goes on %d</p></div>'
    pages = [(i, f"https://a.example/{i}", PAGE % (body % (i, i))) for i in range(30)]
    pages += [(100, "https://b.example/", PAGE % (body % (1, 1))), (101, None, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(table).collect()}
    assert found[7] == "Story 7\ngoes on 7"
    assert found[100] == "Our slogan\nStory 1\ngoes on 1" and found[101] == ""
    assert extract_main_text(table.limit(0)).count() == 0


def test_copies_of_a_page_do_not_make_its_body_a_frame(spark):
    body = '<article><div class="entry-content"><p>Story %d</p></div></article>'
    pages = [(i, f"https://a.example/{i}", PAGE % (body % max(i, 40))) for i in range(52)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Story {max(i, 40)}" for i in range(52)}


def test_preferences(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 1, "assistant", "Hello"), (1, 2, "user", None), (None, 0, "user", "x")]
    gathered = gather_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert [tuple(map(tuple, r["turns"])) for r in gathered] == [(("user", "Hi"), ("assistant", "Hello"), ("user", ""))]
    ask, good, bad, more = ("user", "Hi"), ("assistant", "Hello"), ("assistant", "Go"), ("user", "ok")
    pairs = [(1, [ask, good], [ask, bad, more, good]), (2, [ask, good], [ask, good]), (3, [ask], [ask, good]), (4, None, [good]), (5, [], None)]
    table = spark.createDataFrame(pairs, "conv_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    found = {r["conv_id"]: r for r in format_preferences(table).collect()}
    first = found[1]
    assert first["prompt"] == "<|user|>\nHi<|end|>\n" and first["chosen"] == "<|assistant|>\nHello<|end|>\n"
    assert [first["rejected"][s:e] for s, e in first["rejected_learned"]] == ["Go<|end|>\n", "Hello<|end|>\n"]
    assert [found[i]["prompt_turns"] for i in range(1, 6)] == [1, 2, 1, 0, 0]
    assert [found[i]["usable"] for i in range(1, 6)] == [True, False, False, False, False]
