"""Operators on web pages and vectors, against brute force. All pages are made up."""

from __future__ import annotations

import numpy as np
from creditlab.llm import graph_search, warc, wrappers


def test_archives_return_what_was_written(spark, scratch_dir):
    rows = [(3, "http://a/ 1", "<p>é</p>", "x"), (1, None, "<p>é</p>", "x"), (2, "http://b", None, "x"), (5, "u", "", "x"), (None, "n", "<b>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    index = warc.write_archives(pages, f"file://{scratch_dir}/archives", file_bytes=300)
    got = {r.id: r for r in warc.read_records(index, f"file://{scratch_dir}/archives").collect()}
    assert len(got) == 5 and bytes(got[1].payload).decode() == "<p>é</p>" and got[1].record_type == "response"
    assert (got[3].record_type, got[3].refers_to, got[3].payload_bytes, got[3].digest) == ("revisit", 1, 9, got[1].digest)
    assert got[2].payload_bytes == 0 and got[2].digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and got[5].refers_to == 2
    some = warc.read_records(index.where("id = 3"), f"file://{scratch_dir}/archives").collect()
    assert [r.id for r in some] == [3]


def page(i: int) -> str:
    return (f"<html><head><title>T{i}</title><script>var p='</p>';</script></head><body><header>Site</header><nav><ul><li>menu {i}</ul></nav>"
            f"<div class='ad'>buy {i}</div><article><h1>Title {i}</h1><p>One &amp;\n two {i}<p>Last <b>bold</b> {i}{'<p>More' if i % 2 else ''}"
            f"<div>Share this</div></article><div id='comments'><p>First! {i}</p></div><form>mail</form><footer>&copy; {i}</footer>")


def test_articles_without_the_rest_of_the_page(spark):
    rows = [(i, f"https://Host.example/{i}", page(i), "x") for i in range(8)]
    rows += [(100, None, None, "x"), (101, "http://single.example", "<p>Only  text</p>", "x"), (102, "http://bare.example", "no markup < at all", "x")]
    got = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    for i in range(8):
        assert got[i] == f"Title {i}\nOne & two {i}\nLast bold {i}" + ("\nMore" if i % 2 else "")
    assert (got[100], got[101], got[102]) == ("", "Only text", "no markup < at all")


def test_marks_never_take_the_article_away(spark):
    body = "<article><div class='entry-header'><h1>Title {i}</h1></div><p>Text {i}</article><div class='sidebar'>Other {i}</div>"
    plain = "<nav>Menu {i}</nav><div class='entry'><p>A long enough text {i}</div>"
    around = [f"<form>{body}</form>", f"<div class='has-sidebar'>{body}</div>", f"<div class='with-header'><main>{body}</main></div>",
              f"<form><div class='has-sidebar'>{plain}</div></form>", f"<app-root class='no-sidebar'>{body}</app-root>"]
    rows = [(100 * k + i, f"http://{'many' if n > 1 else 'one'}{k}.example/{i}", f"<body>{html.format(i=i)}</body>")
            for n in (1, 6) for k, html in enumerate(around, 10 * n) for i in range(n)]
    for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        i = r.page_id % 100
        assert r.text == (f"A long enough text {i}" if r.page_id // 100 % 10 == 3 else f"Title {i}\nText {i}"), r.url


def test_headlines_and_leads_beside_the_container_stay(spark):
    text = "<p>Many more words than the headline has, time and again, so that nine tenths of it are here {i}</p>" * 2
    kinds = [f"<h1>Title {{i}}</h1><p>Lead {{i}}</p><div class='entry'>{text}</div>",
             f"<main><h1>Title {{i}}</h1><p>Lead {{i}}</p><article>{text}</article></main><div class='more'>Other pages {{i}}</div>",
             f"<main><article class='top'><h1>Title {{i}}</h1><p>Lead {{i}}</p></article><article class='rest'>{text}</article></main>",
             f"<div><h1>Title {{i}}</h1><p>Lead {{i}}</p><article>{text}</article></div><div class='more'>Other pages {{i}}</div>"]
    rows = [(i, f"http://{n}-{k}.example/{i}", f"<body><nav>Menu {i}</nav>{html.format(i=i)}<footer>End {i}</footer>")
            for n in (1, 6) for k, html in enumerate(kinds) for i in range(n)]
    for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        lines = r.text.split("\n")
        assert lines[:2] == [f"Title {r.page_id}", f"Lead {r.page_id}"] and len(lines) == 4, r


def test_recurring_blocks_are_template(spark):
    # One host with two types of page and a page that was fetched many times.
    story = "<div class='story'><h1>Story {i}</h1><p>Text {i}</p><p>Share this story</p></div>"
    recipe = "<div class='recipe'><h1>Recipe {i}</h1><p>Steps {i}</p></div>"
    pages = [(i, (story if i < 6 else recipe).format(i=i)) for i in range(30)] + [(i, story.format(i=99)) for i in range(30, 50)]
    rows = [(i, f"http://types.example/{i}", f"<body>{html}") for i, html in pages]
    got = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}\nText {i}" if i < 6 else f"Recipe {i}\nSteps {i}" if i < 30 else "Story 99\nText 99" for i in range(50)}


def test_any_page_is_read_in_one_pass(spark):
    deep = "<div>" * 5_000 + "<button>no</button>first<div class='ad'>buy</div>second" + "</div>" * 5_000
    odd = {"deep": f"<nav>Menu</nav><article>{deep}<p>third</p></article>after", "unclosed quote": "<p class='a>one</p><p>two</p>", "comment": "one<!-- <p>two",
           "tags": "<a " * 350_000, "quotes": '<a b=">" ' * 100_000, "blocks": "<blockquote>x" * 5_000, "lines": "<b x=1>y" * 100_000, "ends": "<i>" * 1_000 + "</b>" * 100_000,
           "names": "".join(f"<div class='{'abcdefghij'[i % 10] * (i // 10 + 1)}'>t</div>" for i in range(2_000))}
    rows = [(name, f"http://{name}.example", html) for name, html in odd.items()]
    got = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    assert got["deep"] == "first\nsecond\nthird" and got["comment"] == "one" and "two" in got["unclosed quote"]
    assert got["tags"] == "" and got["blocks"].count("x") == 5_000 and got["lines"] == "y" * 100_000 and got["names"].count("t") == 2_000


def test_names_inside_an_article_may_speak_of_its_text(spark):
    html = ("<article><h1>Title {i}</h1><section class='related-work'><p>Others {i}</p></section><p class='share-price'>Price {i}</p>"
            "<div class='share-buttons'>Send {i}</div><div class='related-posts'>More {i}</div></article>")
    rows = [(i, f"http://names.example/{i}", html.format(i=i)) for i in range(6)]
    for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert r.text == f"Title {r.page_id}\nOthers {r.page_id}\nPrice {r.page_id}"


def test_the_template_alone_tells_the_article(spark):
    # Neither tags nor classes name any part; menus and adverts differ from page to page.
    html = ("<body><div><ul><li><a href='/{i}'>menu {i}</a></li><li><a href='/x'>other {i}</a></li></ul></div><div>Buy {i} now</div>"
            "<div><h1>Title {i}</h1><p>{text}</p><ul><li>Point {i}</li></ul><p>End {i}</p></div><div>All rights reserved</div></body>")
    rows = [(i, f"http://plain.example/{i}", html.format(i=i, text=f"Some words {i} " * 20)) for i in range(8)]
    for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        lines = r.text.split("\n")
        assert lines[0] == f"Title {r.page_id}" and lines[-1] == f"End {r.page_id}" and not {"Buy", "All", "other"} & {w for line in lines for w in line.split()[:1]}, r


def test_tree_matching_keeps_order():
    a, b = wrappers.tree_of([("x", "y"), ("x", "z"), ("w",)]), wrappers.tree_of([("x", "z"), ("x", "y"), ("w",)])
    assert wrappers.matched(a, a)[0] == 5 and wrappers.matched(a, b)[0] == 4


def test_search_finds_nearest_vectors(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(1_500, 16)).astype("f4")
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(2_000, None, 1), (2_020, [0.0] * 16, 1), (2_040, [float("nan")] * 16, 1), (2_060, [None] * 16, 1)]
    got = graph_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int"), every=20, k=10, shard_rows=400).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact, hits = vectors.astype("f8"), 0
    assert sorted(found) == list(range(0, 1_500, 20))
    for q, near in found.items():
        scores = exact @ exact[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1_500), -scores))[:10]
        hits += len({i for i, _ in near} & set(best.tolist()))
        assert len(near) == 10 and all(abs(s - scores[i]) < 1e-9 for i, s in near)
    assert hits >= 0.95 * 10 * len(found)


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert wrappers.extract(pages).count() == warc.archived_pages(pages).count() == 0
    assert graph_search.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), 20).count() == 0
