"""The web archive and the vector search on small made-up tables."""

from __future__ import annotations

import hashlib

import numpy as np

from fleetlens.llm import neighbours, warc

LONG = "<p>" + "é" * 100


def test_archive_stores_payloads_once_and_gives_every_record_back(spark):
    pages = [(3, "http://a", LONG), (1, "http://b\r\nX: y", LONG), (2, None, LONG), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", LONG)]
    headers, payloads = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert payloads.count() == 3
    rows = {r.page_id: r for r in warc.read_archive(headers, payloads).collect()}
    assert len(rows) == len(pages)
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), None: ("revisit", 1), **{i: ("response", None) for i in (4, 5, 6)}}
    for page_id, _, html in pages:
        data, row = (html or "").encode(), rows[page_id]
        assert bytes(row.payload) == data and row.payload_digest == hashlib.sha256(data).hexdigest()
        block = data if row.record_type == "response" else b""
        assert bytes(row.record) == row.header.encode() + block + b"\r\n\r\n" and f"Content-Length: {len(block)}\r\n" in row.header
    assert "\r\nX: y" not in rows[1].header
    nothing = warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_archive(*nothing).count() == 0


def test_neighbours_match_brute_force(spark):
    places = np.random.default_rng(2)
    vectors = np.concatenate([places.normal(size=(400, 12)), np.repeat(places.normal(size=(1, 12)), 60, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12), (None, [1.0] * 12), (1004, []), rows[5]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20).collect()
    hits = 0
    for query in range(0, len(rows), 20):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r["rank"] for r in mine] == list(range(1, 21))
        scores = vectors @ vectors[query]
        wanted = [i for i in np.lexsort((np.arange(len(rows)), -scores.round(12))) if i != query][:20]
        hits += len({r.vec_id for r in mine} & set(wanted))
        np.testing.assert_allclose([r.score for r in mine], scores[[r.vec_id for r in mine]])
    assert hits >= 0.95 * len(found) and len(found) == 20 * 23
    assert neighbours.nearest_neighbours(table.limit(0), table, k=3).count() == 0


def test_very_long_vectors_leave_the_others_findable(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 32))
    vectors /= np.sqrt((vectors**2).sum(1, keepdims=True))
    vectors[7] *= 1e4
    vectors[8] *= 1e60
    vectors[9] *= 1e-60
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0 or vec_id between 7 and 9"), k=20).collect()
    asked = sorted({r.query_id for r in found})
    assert len(asked) == 63 and len(found) == 20 * len(asked)
    hits = 0
    for query in asked:
        order = np.argsort(-(vectors @ vectors[query]))
        hits += len({r.vec_id for r in found if r.query_id == query} & set(order[order != query][:20].tolist()))
    assert hits >= 0.95 * len(found)
