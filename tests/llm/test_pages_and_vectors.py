"""Operators on pages, addresses and vectors, over small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import addresses, main_text, neighbours, suffixes, web_archives

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home page</a></li></ul></nav>
<div class="ad">Buy this now please</div><article><h1>Big  news</h1><p>First &amp; <b>bold</b>
text here.<p>Second one.</p><div class="ad">Buy more</div><script>var t="</p>";</script><p>Third.</p></article>
<section class="comments"><p>I disagree with all of it</p></section><footer>&copy; Us</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "", ""), (4, "u", "<nav>only a menu"), (5, "u", "plain words < more words")]
    found = {r.page_id: r for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "Big news\nFirst & bold text here.\nSecond one.\nThird."
    assert [found[k].text for k in (2, 3, 4, 5)] == ["", "", "", "plain words < more words"]
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_main_text_on_both_sides_of_a_list_of_links():
    links = "".join(f"<li><a href='/{k}'>Other story {k}</a></li>" for k in range(30))
    page = f"<article><p>Four words stand here.</p><aside><ul>{links}</ul></aside><p>The article goes on.</p></article>"
    weights = {name: -3.0 for name in main_text.FURNITURE} | {main_text.TEXT: 3.0}
    assert main_text.main_text(page, weights) == "Four words stand here.\nThe article goes on."


def test_deeply_nested_pages_take_linear_time():
    marks = ["".join(chr(97 + k // 26 ** place % 26) for place in range(4)) for k in range(16_000)]
    page = "".join(f"<div class='{mark}'>word " for mark in marks)
    began = time.process_time()
    assert main_text.main_text(page, {main_text.TEXT: 3.0}).count("word") == len(marks)
    assert time.process_time() - began < 5


def test_main_text_without_rare_menus(spark):
    article = "<article><p class='body'>" + "Words of the article. " * 20 + "</p></article>"
    pages = [(k, "u", f"<div class='site{chr(97 + k // 26)}{chr(97 + k % 26)}'>{'Menu of this site ' * 60}</div>{article}") for k in range(60)]
    pages += [pages[0], (99, "u", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    few, all_sent = (sorted(map(tuple, main_text.main_texts(table, sent=sent).collect())) for sent in (3, 1000))
    assert few == all_sent and len(few) == 62
    assert all("Menu" not in text and (text or k == 99) for k, _, text, _ in few)


def test_archive_round_trip_with_records_inside_payloads(spark, tmp_path):
    inner = f"{web_archives.MAGIC}WARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\r\nX: y", "<p>é</p>"), (3, None, inner + "tail" + web_archives.MAGIC), (4, "c", None),
             (5, "d", ""), (6, "e", "ends\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archives.write_archives(table, str(tmp_path / "w"), file_records=2)
    found = {r.page_id: r for r in web_archives.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(found) == len(pages)
    for number, _, html in pages:
        data = (html or "").encode()
        assert (found[number].payload_bytes, found[number].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("revisit", 4), 6: ("response", None)}


def test_archived_pages_that_share_an_id(spark, tmp_path):
    pages = [(1, "a"), (1, "b"), (5, "a"), (5, "c"), (6, "b")]
    web_archives.write_archives(spark.createDataFrame([(k, "u", t) for k, t in pages], "page_id long, url string, html string"), str(tmp_path / "w"))
    found = web_archives.read_archives(spark, str(tmp_path / "w")).collect()
    digest = {t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in "abc"}
    assert sorted((r.page_id, r.payload_digest, r.refers_to or 0) for r in found) == sorted(
        [(1, digest["a"], 0), (1, digest["b"], 0), (5, digest["a"], 1), (5, digest["c"], 0), (6, digest["b"], 1)])


def test_addresses_by_rule_and_by_trees(spark):
    urls = ["http://EXAMPLE.com/en/1", "https://www.example.com/en/", "http://a.net/es/x", "http://notcom/", None, "no scheme", "http://x.com?q=1",
            "http://a.b.com/p#f", "http://other.org/path", "http://a.net/es/x"]
    rows = addresses.judged_addresses(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), trees=2, depth=2).collect()
    found = {r.page_id: r for r in rows}
    assert [(found[k].rule, found[k].verdict) for k in (0, 1, 2, 7)] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("com/", "allow")]
    assert [(found[k].host, found[k].path) for k in (4, 5, 6)] == [("", ""), ("", ""), ("x.com", "")]
    assert all(found[k].rule is None and found[k].verdict in ("allow", "block") for k in (3, 4, 5, 6, 8))


def test_rules_against_a_plain_version(spark):
    parts = ["", "http", "://", "HTTP://", "com", "net", "org", ".", "example", "www.", "/", "/en/", "/es/", "/fr", "?", "#", "a", "\n", "é"]
    rng = random.Random(5)
    urls = ["".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(300)]
    urls += ["http://" + "".join(rng.choices(parts[4:], k=rng.randint(1, 6))) for _ in range(700)]
    expected = {}
    for k, url in enumerate(urls):
        host, path = "", ""
        if "://" in url:
            rest = url.split("://", 1)[1]
            end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
            host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
            path = rest[:min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
        fits = [(len(h + p), h + p, verdict) for h, p, verdict in addresses.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        expected[k] = (host, path, *(max(fits)[1:] if fits else (None, None)))
    rows = addresses.judged_addresses(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), trees=2, depth=2).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict if r.rule else None) for r in rows} == expected
    assert len({x[2] for x in expected.values()}) > 3


def test_suffixes_outside_the_training_rows_count(spark):
    rules = (("com", "/a", "allow"), ("net", "/a", "block"), ("org", "/a", "block"), ("edu", "/a", "allow"))
    urls = [f"http://h{k:04}.{suffix}/a" for suffix, size in (("com", 1000), ("net", 1000), ("org", 10), ("edu", 10)) for k in range(size)]
    urls += ["http://h0000.org/b", "http://h0000.edu/b"]
    rows = addresses.judged_addresses(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules=rules, training_rows=40, trees=2, depth=2)
    assert {r.host: r.verdict for r in rows.where("rule is null").collect()} == {"h0000.org": "block", "h0000.edu": "allow"}


def test_nearest_vectors_against_all_distances(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [1.0]), (1300, [])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).toPandas()
    for query in range(0, 600, 100):
        far = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        far[query] = np.inf
        own = found[found.query_id == query].sort_values("rank")
        assert own.vec_id.tolist() == np.lexsort((np.arange(600), far))[:10].tolist()
        assert own.score.tolist() == pytest.approx(np.sort(far)[:10].tolist())
    assert set(found.query_id) == set(range(0, 600, 100))


def test_nearest_vectors_when_groups_see_a_small_part(spark):
    vectors = np.random.default_rng(5).normal(size=(6000, 24)).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0, group=8).toPandas().groupby("query_id").vec_id.agg(set)
    far = ((vectors[::100, None].astype(float) - vectors[None].astype(float)) ** 2).sum(axis=2)
    best = np.argsort(far, axis=1)[:, 1:11]
    assert np.mean([len(found[100 * k] & set(row)) / 10 for k, row in enumerate(best.tolist())]) >= 0.9


def test_nearest_vectors_far_from_the_origin(spark):
    vectors = np.random.default_rng(6).normal(size=(3000, 16)).astype(np.float32) + np.float32(3000)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0).toPandas().groupby("query_id").vec_id.agg(set)
    far = ((vectors[::100, None].astype(float) - vectors[None].astype(float)) ** 2).sum(axis=2)
    best = np.argsort(far, axis=1)[:, 1:11]
    assert np.mean([len(found[100 * k] & set(row)) / 10 for k, row in enumerate(best.tolist())]) >= 0.98


def test_neighbour_graph_of_points_equally_far_apart_ends(spark):
    points = spark.createDataFrame([(k, [float(k == x) for x in range(300)]) for k in range(300)], "id long, vector array<float>")
    graph = neighbours.neighbour_graph(points, degree=4, first_group=16, group=8, settled=0).collect()
    assert len(graph) == 300 and all(len(set(r.near) - {r.id}) == 4 for r in graph)


def test_suffix_arrays_against_sorting():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = np.append(rng.integers(1, rng.integers(3, 6), rng.integers(1, 60)), 0)
        order = suffixes.suffix_array(text, 6)
        assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:].tolist())
        prefixes = suffixes.permuted_common_prefixes(text, order)
        for a, b in zip(order, order[1:]):
            same = next(k for k in range(len(text)) if text[a + k] != text[b + k])
            assert prefixes[b] == same


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert main_text.main_texts(pages).count() == 0
    assert addresses.judged_addresses(pages).count() == 0
    assert neighbours.nearest(vectors, F.lit(True)).count() == 0
