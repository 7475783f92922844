"""Web addresses, archives and vectors."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyrank.llm import neighbours
from keyrank.llm.neighbours import nearest_neighbours
from keyrank.llm.url_filter import judge_urls
from keyrank.llm.warc import BundleReader, archive_folder, parse_records, payload_digest, read_archives, write_archives

RULES = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("allow", "www.bad.com", "/x/")]


def test_longest_rule_decides_and_the_model_judges_the_rest(spark):
    rnd = random.Random(1)
    urls = [f"http://good{i}.com/news/{rnd.randint(0, 99)}" for i in range(60)] + [f"http://a{i}.bad.com/x/spam-pills-{i}" for i in range(60)]
    special = ["HTTP://WWW.Bad.COM/x/1?q", "http://notbad.com/x/1", "http://bad.com", "no address", None, "", "http://q.org/x/spam-pills-7", "http://q.org/news/31"]
    pages = spark.createDataFrame(list(enumerate(special + urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert len(got) == len(special) + len(urls)
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("www.bad.com", "/x/1", "www.bad.com/x/", "allow")
    assert (got[1].rule, got[1].verdict) == ("com/", "allow")
    assert (got[2].host, got[2].path, got[2].rule) == ("bad.com", "", None)
    assert all((got[i].host, got[i].path, got[i].rule) == ("", "", None) for i in (3, 4, 5))
    assert (got[6].verdict, got[7].verdict) == ("block", "allow")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_archives_round_trip(spark):
    texts = ["<p>one</p>", None, "", "<p>one</p>", "ünï\r\n\r\ncode" * 200_000, "<p>one</p>", "last"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\n", t) for i, t in enumerate(texts)] + [(None, None, "last")], "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    index = write_archives(pages.coalesce(1), archive_folder(pages))
    got = {r.page_id: tuple(r)[1:] for r in read_archives(index).where("page_id IS NOT NULL").collect()}
    for i, text in enumerate(texts):
        data, last = (text or "").encode(), max(j for j, t in enumerate(texts) if (t or "") == (text or ""))
        assert got[i] == (len(data), payload_digest(data), "response" if i == last else "revisit", None if i == last else last)
    for r in index.where("page_id IN (4, 6)").collect():
        record = BundleReader(r.bundle).frame(r.frame)[r.offset : r.offset + r.length]
        ((header, _, body),) = parse_records(record)
        assert body.decode() == texts[r.page_id]
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", header["WARC-Date"])
    assert read_archives(index).where("page_id IS NULL").count() == 1
    assert read_archives(write_archives(pages.limit(0), archive_folder(pages))).count() == 0


def test_neighbours_against_brute_force(spark):
    rnd = np.random.default_rng(2)
    x = rnd.normal(size=(3000, 16)).astype(np.float32) * rnd.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 20):
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        got = sorted(found.pop(q))
        assert [r for r, _, _ in got] == list(range(1, 21))
        assert np.allclose([s for _, _, s in got], scores[[v for _, v, _ in got]], rtol=1e-12)
        hits += len({v for _, v, _ in got} & set(best.tolist()))
    assert not found and hits >= 0.9 * 20 * 150
    few = vectors.where("vec_id < 5")
    assert nearest_neighbours(few, F.col("vec_id") == 0).count() == 4
    assert nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("length", [1e-7, 1e6])
def test_neighbours_of_very_short_and_very_long_vectors(spark, monkeypatch, length):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    x = np.random.default_rng(5).normal(size=(1000, 12)) * length
    vectors = spark.createDataFrame([(i, v.tolist(), "clash", 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, node string, rank int")
    found: dict = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = x[::20] @ x.T
    scores[np.arange(50), np.arange(0, 1000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert sum(len(found[20 * i] & set(b.tolist())) for i, b in enumerate(best)) >= 0.9 * best.size


def test_one_very_long_vector_does_not_end_the_graph_early(spark, monkeypatch):
    # Small blocks leave as much to the passes over the graph as a large table does.
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    x = np.random.default_rng(4).normal(size=(2000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= 20
    nodes = spark.createDataFrame([(i, v.astype("<f4").tobytes()) for i, v in enumerate(x)], "node long, vector binary")
    found: dict = {}
    for r in neighbours.neighbour_graph(nodes, 400.0).collect():
        found.setdefault(r.node, set()).add(r.near)
    rest = np.sqrt(np.maximum(0, 400 - (x * x).sum(1)))
    near = x @ x.T + np.outer(rest, rest)
    np.fill_diagonal(near, -np.inf)
    best = np.argsort(-near, axis=1)[:, : neighbours.DEGREE]
    assert sum(len(found[i] & set(b.tolist())) for i, b in enumerate(best)) >= 0.9 * best.size


def test_neighbours_are_found_in_every_part_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 400)
    x = np.random.default_rng(6).normal(size=(2000, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id % 20 = 0").select(F.col("vec_id").alias("query"))
    nodes = spark.createDataFrame([(i, v.astype("<f4").tobytes()) for i, v in enumerate(x)], "node long, vector binary")
    graph = neighbours.neighbour_graph(nodes, float((x * x).sum(1).max()))
    assert graph.count() <= 2000 * neighbours.DEGREE
    # A query costs one row however many nodes it meets; the parts' results are joined to the nearest of all.
    found: dict = {}
    for r in neighbours.search(asked, graph, nodes, beam=40, keep=20).collect():
        found.setdefault(r.query, set()).add(r.near)
    best = np.argsort(-(x[::20] @ x.T), axis=1)[:, :20]
    assert {len(f) for f in found.values()} == {20}
    assert sum(len(found[20 * i] & set(b.tolist())) for i, b in enumerate(best)) >= 0.9 * best.size
