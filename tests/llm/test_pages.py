"""HTML extraction and WARC archives on small pages made for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

from pyspark.sql import functions as F

from quarry.llm import warc, wrappers


def page(i, inner, shell):
    body = "".join(f"<p>{p}</p>" for p in inner)
    if shell == "article":
        body = f"<article><h1>T{i}</h1>{body}<aside>see also</aside></article>"
    else:
        body = f'<div class="story"><h1>T{i}</h1>{body}</div><div class="legal"><p>All rights</p></div>'
    return (f'<!DOCTYPE html><html><head><title>x</title><script>var a="</p><p>no";</script></head><body>'
            f'<nav><ul><li><a href="/">Home</a><li>News</ul></nav><!-- <p>hidden</p> --><div class="ad">Buy {i}</div>'
            f'{body}<div id="comments"><p>first!</p></div><form>mail</form><footer>&copy; us {i}</footer></body></html>')


def test_text_by_host(spark):
    rng, rows, expected = random.Random(6), [], {}
    for i in range(60):
        inner = [f"a{rng.random()} &amp; <b>b</b>\n  c<br>d" for _ in range(rng.randrange(1, 9))]
        host = ["one", "two", None][i % 3]
        rows.append((i, host, page(i, inner, "story" if host == "two" else "article"), "kept"))
        expected[i] = "\n".join([f"T{i}", *[p.replace("&amp;", "&").replace("<b>b</b>\n  c<br>d", "b c d") for p in inner]])
    rows += [(90, "one", None, ""), (91, "one", "", ""), (92, "lone", "plain &lt;text&gt; <p>cut off", ""),
             (93, "one", "<article><p>long " + "word " * 50_000, "")]
    expected |= {90: "", 91: "", 92: "plain <text>\ncut off", 93: ("long " + "word " * 50_000).strip()}
    pages = spark.createDataFrame(rows, "page_id long, host string, html string, root string").repartition(7)
    found = wrappers.extract_text(pages, F.col("host"))
    assert found.columns == [*pages.columns, "_text"]
    texts = {r.page_id: r._text for r in found.collect()}
    assert texts == expected
    assert wrappers.extract_text(pages.limit(0), F.col("host")).count() == 0


def texts_of(pages):
    """The texts of one host's pages."""
    wrapper = wrappers.page_tree(pages[0])
    for p in pages[1:]:
        wrapper = wrappers.align(wrapper, wrappers.page_tree(p))
    return [wrappers.main_text(p, *wrappers.rule(wrapper)) for p in pages]


def test_names_alone_make_no_aside():
    story = [f"<h1>T{i}</h1><p>a{i}</p><p>b{i}</p>" for i in range(4)]
    expected = [f"T{i}\na{i}\nb{i}" for i in range(4)]
    comments = [f'<div id="comments"><p>c{i}</p><p>d{i}</p></div>' for i in range(4)]
    for before, after in (('<div class="layout has-sidebar"><article>', "</article>{}</div>"),
                          ('<article class="post comments-open">', "</article>{}"),
                          ('<form id="page"><main>', "</main>{}</form>"),
                          ('<div class="layout has-sidebar"><div class="story">', "</div>{}</div>"),
                          ('<article><div class="body with-sidebar">', "</div>{}</article>"),
                          ('<article><header class="entry-header"></header>', "{}</article>")):
        pages = [f"<body><p>Skip</p>{before}{s}{after.format(c)}</body>" for s, c in zip(story, comments)]
        assert texts_of(pages) == expected, before
    assert texts_of([f'<div class="has-sidebar"><article>{story[0]}</article></div>']) == expected[:1]
    headed = [f"<article>{s}</article>" for s in story]
    headed[2] = headed[2].replace("</article>", '<h2 id="related-work">Related work</h2><p>x</p></article>')
    assert texts_of(headed) == [*expected[:2], expected[2] + "\nRelated work\nx", expected[3]]


def test_template_texts_inside_articles():
    notice = "<p>Sign up for our letter</p><div><b>All rights</b> reserved</div>"
    pages = [f'<article class="post{" featured" * (i == 2)}"><h1>T{i}</h1>{"".join(f"<p>a{i}.{k}</p>" for k in range(i + 1))}'
             f'{"<table><tr><td>only here</td></tr></table>" * (i == 1)}{notice}</article>' for i in range(5)]
    pages.append("<div><p>front page</p></div>")
    expected = ["\n".join([f"T{i}", *[f"a{i}.{k}" for k in range(i + 1)], *["only here"] * (i == 1)]) for i in range(5)]
    assert texts_of(pages) == [*expected, "front page"]
    assert texts_of(pages[:1]) == ["T0\na0.0\nSign up for our letter\nAll rights reserved"]


def test_alignment_makes_optional_and_repeated_groups():
    a = wrappers.page_tree("<body><h1>x</h1><p>1</p><p>2</p></body>")
    b = wrappers.page_tree("<body><h1>x</h1><table></table><p>3</p></body>")
    (name, _, _, inside), = wrappers.align(a, b)
    assert name == "body"
    assert [(n[0], n[1], n[2]) for n in inside] == [("h1", False, False), ("table", False, True), ("p", True, False)]
    assert inside[0][3] == a[0][3][0][3] and inside[2][3] == [["#", False, False, None]]
    pairs = wrappers.page_tree("<dl>" + "<dt>a</dt><dd>b</dd>" * 5 + "</dl>")
    assert [(n[0], n[1]) for n in pairs[0][3]] == [("dt", True), ("dd", True)]


def test_archives_round_trip(spark, scratch):
    big, copy = "é" * 3000, "c" * 1000
    rows = [(1, "http://a/1", "small"), (2, "http://a/2", "small"), (3, "http://a/ 3", copy), (4, None, copy),
            (5, "http://a/5", copy), (6, "u", None), (7, "u", ""), (8, "u", big), (9, "u", "x\r\n\r\nWARC/1.1\r\n" * 200),
            (None, "u", copy), (10, "u", "same" * 400), (10, "u", "same" * 400)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, chunk int")
    records = warc.payload_records(pages)
    archives = warc.write_archives(warc.payload_chunks(records, 700), os.path.join(scratch, "out"))
    chunks = warc.read_archives(archives, 900).collect()
    found = {}
    for r in sorted(chunks, key=lambda r: (r.path, r.record, r.chunk)):
        own = found.setdefault((r.path, r.record), [r.id, b"", r])
        own[1] += r.data
        assert len(r.data) <= 900
        assert r.record_type == "revisit" or (r.bytes, r.digest) == (len(own[1]), hashlib.sha1(own[1]).hexdigest())
        own[2] = r
    assert len(found) == len(rows)
    assert sorted(x[0] or 0 for x in found.values()) == sorted(r[0] or 0 for r in rows)
    for i, data, last in found.values():
        payload = next((h or "").encode() for k, _, h in rows if k == i)
        assert (last.bytes, last.digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert last.refers_to == {3: 5, 4: 5}.get(i)
        assert data == (b"" if i in (3, 4) else payload)
    assert sum(len(gzip.open(a.path).read()) > 0 for a in archives.collect()) == archives.count()
    assert warc.read_archives(warc.write_archives(
        warc.payload_chunks(warc.payload_records(pages.limit(0))), os.path.join(scratch, "none"))).count() == 0


def test_very_deep_pages(spark):
    # Made-up pages that never close their elements.
    deep = [(i, "http://deep.example/", "<html><body>" + "<div>" * 10_000 + f"<p>story {i}</p>") for i in range(4)]
    found = wrappers.extract_text(spark.createDataFrame(deep, "page_id long, url string, html string"), F.lit("deep"))
    assert {r.page_id: r["_text"] for r in found.collect()} == {i: f"story {i}" for i in range(4)}


def test_very_long_pages():
    rng = random.Random(8)
    pages = ["<body><article>" + "".join(f"<{t}>{i} of {k}</{t}>" for i, t in enumerate(
        rng.choices(["p", "h2", "div", "ul", "pre"], k=50_000))) + "</article></body>" for k in range(2)]
    wrapper = wrappers.align(*map(wrappers.page_tree, pages))
    assert len(wrappers.main_text(pages[0], *wrappers.rule(wrapper)).split("\n")) == 50_000


def test_long_lists_keep_all_nodes():
    rng = random.Random(9)
    for _ in range(50):
        a, b = ([[rng.choice("vwxyz"), False, False, []] for _ in range(rng.randrange(30))] for _ in range(2))
        found = list(wrappers.align_once(a, b, False))
        # Each list is what remains when optional nodes of the other are left out.
        for own in (a, b):
            names = iter(n[0] for n in found)
            assert all(node[0] in names for node in own)
        assert max(len(a), len(b)) <= len(found) <= len(a) + len(b)
