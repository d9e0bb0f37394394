"""Operators on pages and vectors against brute-force versions, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from eventloom.llm import url_rules, vector_search, warc


def test_archives_store_each_payload_once(spark, tmp_path):
    bodies = ["<p>a</p>", "", None, "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n", "x" * 300_000, "<p>a</p>"]
    rows = [(i, "http://h/%20\n" if i else None, b, "extra") for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    warc.write_archives(warc.archive_records(pages, "page_id", "url", "html"), str(tmp_path / "a"))
    found = {int(r.record_id): r for r in warc.read_archives(spark, str(tmp_path / "a"), payloads=True).collect()}
    assert len(found) == len(bodies)
    for i, body in enumerate(bodies):
        raw = (body or "").encode()
        last = max(k for k, b in enumerate(bodies) if (b or "").encode() == raw)
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (found[i].payload_bytes, found[i].payload_digest, found[i].target_uri) == (len(raw), digest, rows[i][1])
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == last else ("revisit", str(last)))
        assert bytes(found[i].payload) == (raw if i == last else b"")
    some = warc.read_archives(spark, str(tmp_path / "a")).where("record_type = 'revisit' and refers_to = '6'")
    assert {r.record_id for r in some.collect()} == {"0", "3"}


def test_no_pages_give_an_empty_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.archive_records(pages, "page_id", "url", "html"), str(tmp_path / "a"))
    assert warc.read_archives(spark, str(tmp_path / "a")).count() == 0


def test_the_longest_url_rule_decides(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    cases = {
        "http://WWW.Example.com/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/#x": ("a.net", "/es/", "net/es/", "block"),
        "http://a.com?x": ("a.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://" + "a." * 9000 + "net/es/": ("a." * 9000 + "net", "/es/", "net/es/", "block"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, rule string")
    found = url_rules.judge_urls(pages, url_rules.store_rules(spark, rules)).collect()
    assert len(found) == 2 * len(cases)
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in found)
    assert {r.verdict for r in url_rules.judge_urls(pages, url_rules.store_rules(spark, [])).collect()} == {"allow"}


def test_vector_search_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS", 40)
    rng = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in rng.normal(0, 0.3, (300, 6)) + rng.integers(0, 3, (300, 1))]
    vectors[100:200] = [vectors[100]] * 100  # many equal ones, so that ids decide
    vectors[3:8] = [None, [1.0, None], [math.nan], [math.inf, 0.0], []]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, score int")
    found = vector_search.top_inner_products(table, F.col("id") % 20 == 0, k=7).collect()
    full = {i: np.floor(64 * np.array((v + [0.0] * 6)[:6])) for i, v in enumerate(vectors) if i not in (3, 4, 5, 6)}
    expected = set()
    for q in (i for i in full if i % 20 == 0):
        best = sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:7]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert vector_search.top_inner_products(table.limit(0), F.lit(True)).count() == 0
