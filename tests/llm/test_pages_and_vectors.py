"""Page and embedding operators on small made-up rows."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pytest
import zstandard

from touchdown.llm import embedding_dedup, warc
from touchdown.llm.main_text import extract_main_text, main_text

#: A made-up page with everything around the article that readers don't want.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="no-sidebar">
<header><h2>Site name</h2></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<div id=content><h1>Big &amp; small</h1><p>First   part,<br>more of <b>it</b>.<p>Second&nbsp;part &lt;here&gt;.
<div class="ad">Buy!</div><script>var t="</p>";</script><p>End.</div>
<aside>Read also</aside><form><p>Your mail</p></form><section id="comments"><p>I liked this article very much indeed.</p></section>
<footer>&copy; me</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "Big & small\nFirst part, more of it.\nSecond part <here>.\nEnd."
    assert main_text(PAGE.replace("<div id=content>", "<article>")) == main_text(PAGE)
    assert [main_text(x) for x in (None, "", "<p></p>", "plain &amp; simple")] == ["", "", "", "plain & simple"]


def test_text_in_neighbouring_articles():
    first, second = ["One long line of the first part."] * 90, ["A line of the second part."] * 12
    parts = ["".join(f"<p>{x}</p>" for x in lines) for lines in (first, second)]
    articles = "".join(f"<article>{x}</article>" for x in parts) + "<div><a href=/a>More</a> <a href=/b>Links</a></div>"
    for page in (f"<body>{articles}</body>", f"<body><main>{articles}</main></body>"):
        assert main_text(page) == "\n".join(first + second)


def test_every_page_gives_a_row(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, "y")],
                                  "page_id long, url string, html string, text2 string")
    found = extract_main_text(pages).collect()
    assert [r.n_chars for r in sorted(found, key=lambda r: r.page_id)] == [len(main_text(PAGE))] * 2 + [0]


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>é" + "text " * 400
    rows = [(5, "http://a/ b", long), (3, None, long), (9, "u", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None)]
    rows += [(100 + i, f"http://h/{i}", f"<html><p>page {i} of many</p>{'<br>' * (i % 50)}</html>") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, folder=str(tmp_path))
    back = {int(r.page): r for r in warc.read_archives(archives, str(tmp_path)).collect()}
    assert len(back) == len(rows)
    for i, _, html in rows:
        data, other = (html or "").encode(), "3" if i in (5, 9) else None
        assert (back[i].payload_bytes, back[i].payload_digest, back[i].refers_to) == (
            len(data), hashlib.sha256(data).hexdigest(), other)
        assert back[i].payload == (None if other else data)
    assert archives.first().path.endswith(".warc.zst") and warc.write_archives(pages.limit(0)).count() == 0


def test_a_task_goes_on_in_further_archives(spark, tmp_path):
    rows = [(i, f"http://h/{i}", f"<p>page {i}</p>" * 20) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, folder=str(tmp_path), limit=1000)
    found = archives.collect()
    assert len(found) > len({r.path.split("-")[-3] for r in found}) and sum(r.records for r in found) == len(rows)
    assert sorted(int(r.page) for r in warc.read_archives(archives, str(tmp_path)).collect()) == list(range(300))


def test_a_record_is_unpacked_alone(spark, tmp_path):
    rows = [(i, f"http://h/{i}", f"<p>page {i} of {i * i}</p>" * 20) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = warc.write_archives(pages, folder=str(tmp_path)).first().path
    with open(path, "rb") as file:
        assert file.read(4) == bytes.fromhex("5d2a4d18")
        data = file.read(int.from_bytes(file.read(4), "little"))
        start = file.tell()
        packed = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
        first = packed.decompressobj()
        first.decompress(rest := file.read())
        file.seek(start + len(rest) - len(first.unused_data))
        record = packed.decompressobj().decompress(file.read())
    page = int(record.partition(b"<urn:page:")[2].partition(b">")[0])
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(rows[page][2].encode() + b"\r\n\r\n")


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 40)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 16))
    x = np.concatenate([base, base[:60] + 0.09 * rng.normal(size=(60, 16)), base[:20], 3 * base[20:30]])
    x = np.concatenate([x, base[:1] + 0.05 * rng.normal(size=(90, 16))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.array([group[n].min() for n in near])
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.embedding_duplicates(rows).collect()}
    assert [found[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(x))] == group.tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)
    assert embedding_dedup.embedding_duplicates(rows.limit(0)).count() == 0


def test_vectors_far_apart_have_no_links(spark):
    rows = spark.createDataFrame([(i, np.eye(8)[i].tolist()) for i in range(8)], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.n_links, r.kept) for r in embedding_dedup.embedding_duplicates(rows).collect()} == {
        (i, 0, True) for i in range(8)}


def test_archives_keep_long_repeated_and_missing_keys(spark, tmp_path):
    body = "<p>the same page</p>" * 9
    rows = [("k" * 40, None, body), (None, None, "x"), ("b", None, "y"), ("b", None, "z"), ("z" * 33, None, body)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id string, url string, html string"), folder=str(tmp_path))
    back = [(r.page, r.record_type, r.refers_to) for r in warc.read_archives(archives, str(tmp_path)).collect()]
    assert sorted(back, key=str) == sorted([("k" * 40, "response", None), (None, "response", None), ("b", "response", None),
                                            ("b", "response", None), ("z" * 33, "revisit", "k" * 40)], key=str)


#: Made-up paragraphs and layouts: one word in a wrapper's class, or a form around the page, must not cost the article.
PARAGRAPHS = "<p>The river runs past the old mill and on to the sea, as it did before.</p>" * 12
WRAPPERS = ["<form id='aspnetForm'>{}</form>", "<div class='content-sidebar-wrap'>{}</div>", "<div class='sidebar-right'>{}</div>",
            "<div class='content ad-free'>{}</div>"]


@pytest.mark.parametrize("wrapper", WRAPPERS)
@pytest.mark.parametrize("article", [f"<article>{PARAGRAPHS}</article>", f"<div>{PARAGRAPHS}</div>"])
def test_wrappers_keep_their_article(wrapper, article):
    around = "<div class='menu'><a>Home</a></div>{}<div class='comments'>" + "<p>I was there once as well, long ago.</p>" * 60 + "</div>"
    inside = around.format(article) + "<div class='newsletter'><form>Subscribe</form></div>"
    page = f"<html><body>{wrapper.format(inside)}<footer>About us</footer></body></html>"
    assert main_text(page).split("\n") == ["The river runs past the old mill and on to the sea, as it did before."] * 12


@pytest.mark.parametrize("page", ["<p>a</p>" + "<!-- " * 200_000, "<div>" * 100_000 + "a", "<p>" + "<span>" * 100_000 + "a",
                                  "a" + "<script>" * 100_000, "a" + "</b>" * 200_000])
def test_broken_pages_take_time_in_proportion(page):
    start = time.monotonic()
    assert main_text(page) == "a" and time.monotonic() - start < 30


def test_pages_with_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "<p>one</p>", "x", "y"), (1, "<p>one</p>", "x", "y"), (None, None, "x", "y")],
                                  "page_id long, html string, text string, n_chars string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "one", 3), (1, "one", 3), (None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
