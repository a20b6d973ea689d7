"""Operators on web pages and embeddings, against plain versions and round trips."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import page_text, urls, vectors, warc
from sluice.llm.store import scratch_folder

PAGES = "page_id bigint, url string, html string, text string, verdict string"


def pages(spark, rows):
    """Pages whose last two columns clash with names that operators add."""
    return spark.createDataFrame([(i, url, page, "old", "old") for i, (url, page) in enumerate(rows)], PAGES)


ARTICLE = "<p>The first paragraph is about the history of a town and its people.</p><p>Short.</p><h2>Then</h2><p>It was the end of the story &amp; of the book,\n and that is\tall.<br>Yes&am"
TEXT = "The first paragraph is about the history of a town and its people.\nShort.\nThen\nIt was the end of the story & of the book, and that is all. Yes&am"


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
     f"<script>var a = '</p>';</script><article>{ARTICLE}</article><footer>&copy; me</footer>", TEXT),
    (f"<div id='main-menu'><a href=x>One</a> <a href=y>Two</a></div><div>{ARTICLE}</div>"
     "<div class='comments'><p>I am a reader and this is the best of all the texts that I have read.</p></div>", TEXT),
    (f"<main>{ARTICLE}<form>Your name <input></form><aside><p>By the way, this is an aside of the page and not in the text.</p></aside></main>", TEXT),
    ("<div><a href=1>One of the links in the list of all links</a></div>", ""),
    ("<p title='a > b'>1 < 2 and that is the whole of it for us</p><!-- no <p>text</p> --><p unfinished", "1 < 2 and that is the whole of it for us"),
    ("<div class='ad'>This is one of the best offers of the year for you.</div><article><p>Short.</p></article>", "Short."),
    (f"<form id='aspnetForm'><div class='menu'>Home</div><div>{ARTICLE}</div></form>", TEXT),
    (f"<div class='layout has-sidebar'><article>{ARTICLE}</article><div class='sidebar'><p>This is one of the notes at the side of the page and not in it.</p></div></div>", TEXT),
    (f"<div class='elementor-widget a'><p>{TEXT[:66]}</p></div><div class='elementor-widget b'><p>{TEXT[:66]}</p></div>", f"{TEXT[:66]}\n{TEXT[:66]}"),
    ("plain", "plain"), (None, ""), ("", ""), ("<" * 50_000, "<" * 50_000), ("<a " * 50_000, ""),
])
def test_main_text(page, text):
    assert page_text.main_text(page) == text


def test_extraction_keeps_rows_and_columns(spark):
    found = page_text.extract_main_text(pages(spark, [("u", "<p>a</p>"), (None, None)]))
    assert sorted(map(tuple, found.select("page_id", "url", "text", "verdict").collect())) == [(0, "u", "a", "old"), (1, None, "", "old")]


def test_archives_round_trip(spark):
    big = "<p>É payload</p>\r\n\r\n" * 30
    rows = [("http://a/?q=é b\r\n", big), ("http://b/", None), (None, big), ("x", ""), ("x", "tiny"), ("y", "tiny"), ("z", big * 50), ("w", big)]
    table = pages(spark, rows)
    index = warc.write_archives(table.union(table.where("page_id = 0")), scratch_folder(spark, "archives"))
    found = warc.read_records(index).collect()
    assert len(found) == 9
    for r in found:
        url, page = rows[int(r.page_id)]
        data = (page or "").encode()
        again = page == big and r.page_id != "0"
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", "0", "") if again else ("response", None, page or ""))
    assert warc.read_records(index.where("page_id = '6'")).count() == 1
    assert warc.read_records(warc.write_archives(table.limit(0), scratch_folder(spark, "archives"))).count() == 0


def test_reads_join_neighbours_only():
    far = warc.MAX_GAP + 100
    assert list(warc.plan_reads([(0, 10), (10, 5), (far, 5), (far + 5, warc.MAX_READ)])) == [
        [(0, 10), (10, 5)], [(far, 5)], [(far + 5, warc.MAX_READ)]]


def test_url_rules_equal_plain_rules(spark):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "com", "x.net", "spam-farm.example.org", "", "a..com"]
    paths = ["", "/", "/en", "/en/", "/en/1/2/3?x=/es/", "/es/#a", "//en/", "/EN/", "?/en/"]
    rows = [(f"https://{h}{p}", None) for h in hosts for p in paths] + [(None, None), ("", None), ("no address", None), ("a://b://c.com/en/", None)]
    table = pages(spark, rows)
    unwanted = urls.rule_table(spark, [("spam-farm.example.org", "/", "block")])
    found = urls.judge_urls(table.union(table), urls.rule_table(spark, urls.PAGE_RULES), unwanted).collect()
    assert len(found) == 2 * len(rows)
    for r in found:
        url = rows[r.page_id][0] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        cut = min(rest.find(c) for c in "/?#" if c in rest) if set(rest) & set("/?#") else len(rest)
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in urls.PAGE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits)[1:] if fits else (None, "block" if "spam-farm" in host and path.startswith("/") else "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict), url


def test_unwanted_sites_show_by_their_words(spark):
    expected = {
        "https://www.lucky-casino.test/": "block", "http://bestcasino24.test": "block", "https://a.test/News/XXX/1": "block",
        "https://cheap-viagra.test/a?b": "block", "https://ads.b.test/x": "block", "https://adult-education.test/": "allow",
        "https://sussex.test/casino-royale-review": "allow", "https://loads.test/a": "allow", "https://listed.test/a": "block"}
    table = pages(spark, [(url, None) for url in expected])
    found = urls.judge_urls(table, urls.rule_table(spark, urls.PAGE_RULES), urls.rule_table(spark, [("listed.test", "/", "block")]),
                            urls.term_table(spark, urls.UNWANTED_TERMS)).collect()
    assert {list(expected)[r.page_id]: r.verdict for r in found} == expected


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(700, 24))
    near = [base[i % 40] + rng.normal(size=24) * 0.12 for i in range(200)]
    crowd = [base[50] + rng.normal(size=24) * 0.05 for _ in range(150)]
    points = [*base, *near, *crowd, base[3] * 7, base[3]]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0], [1e300] * 24, [1e-300] * 24]
    rows = [(i, p if p is None else [None if x is None else float(x) for x in p], "x") for i, p in enumerate([*points, *odd])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, n_links string")
    found = {r.vec_id: r for r in vectors.link_vectors(table.union(table.where("vec_id < 3"))).collect()}
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    counts = linked.sum(1) - 1
    got = np.array([found[i].n_links for i in range(len(points))])
    assert (got <= counts).all() and got.sum() >= 0.98 * counts.sum()
    root = np.arange(len(points))
    for _ in range(20):
        root = np.where(linked, root, len(points)).min(1)
    assert np.mean([found[i].component_id == root[i] for i in range(len(points))]) > 0.98
    at = len(points)
    assert [found[at + i].n_links for i in range(10)] == [0] * 6 + [1] * 4
    assert [found[at + i].component_id - at for i in range(10)] == [0, 1, 2, 3, 4, 5, 6, 6, 8, 8]
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_links_of_small_groups_are_found_beside_a_large_one(spark, monkeypatch):
    rng = np.random.default_rng(6)
    large = rng.normal(size=16) + rng.normal(size=(300, 16)) * 0.02
    small = np.repeat(rng.normal(size=(100, 16)), 2, axis=0) + rng.normal(size=(200, 16)) * 0.01
    points = np.concatenate([large, small])
    plain = vectors._links

    def without_small_groups(graph, exact, queries, width, cosine):
        query, node = plain(graph, exact, queries, width, cosine)
        keep = np.bincount(query, minlength=len(queries))[query] > 10
        return query[keep], node[keep]

    monkeypatch.setattr(vectors, "_links", without_small_groups)
    ids = pa.table({"vec_id": np.arange(len(points)), "embedding": points.tolist()})
    graphs = vectors._build((pa.scalar(16), pa.scalar(0)), ids)
    found = vectors._search(graphs, ids, 0.95).to_pydict()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert dict(zip(found["vec_id"], found["links"])) == dict(enumerate((unit @ unit.T >= 0.95).sum(1) - 1))


def test_components_of_long_chains_and_stars(spark):
    from sluice.llm.components import components
    ids = list(range(60))
    random.Random(4).shuffle(ids)
    edges = list(zip(ids, ids[1:])) + [(100, 100 + i) for i in range(1, 30)] + [(200, 200), (None, 3)]
    found = components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in ids}, **{100 + i: 100 for i in range(30)}}


def test_very_long_hosts_and_paths_are_judged(spark):
    terms = urls.term_table(spark, [("*casino", "block")])
    pages = spark.createDataFrame([(1, f"http://{'a' * 100_000}casino.org/x"), (2, f"http://x.org/{'b/' * 50_000}")], "page_id int, url string")
    found = urls.judge_urls(pages, urls.rule_table(spark, urls.PAGE_RULES), terms=terms).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow"}
