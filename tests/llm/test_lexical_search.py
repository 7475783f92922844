"""Lexical search: the ranking that scoring every document gives, for any cut of the index."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from keyrank.llm.lexical_search import TERM, index_documents, search


def _terms(text):
    return re.findall(TERM, "".join(c.lower() if c.isascii() else c for c in text or ""))


def _ranked(docs, items, top):
    counts = [(i, Counter(_terms(text))) for i, text in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in holders}
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, terms in asked.items():
        scores = []
        for doc, c in counts:
            norm = 50 + 50 * sum(c.values()) * n // total
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in terms if t in c), doc))
        rows += [(item, k, doc, -s) for k, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_ranking_equals_scoring_every_document(spark, block_bytes):
    rnd = random.Random(2)
    vocabulary = [f"{c}{i}" for i in range(40) for c in "aÉz"]
    make = lambda n: " ".join(vocabulary[int(len(vocabulary) * rnd.random() ** 3)] for _ in range(n))
    docs = [(i, make(rnd.choice([3, 12, 12, 12, 80, 400]))) for i in range(400)]
    # Made-up odd rows: no text, no terms, a very long text, copies, and a missing id.
    docs += [(900, None), (901, ""), (902, "?! ..."), (903, "a1 " * 200_000), (904, docs[5][1]), (905, docs[5][1]), (None, "a1 z9")]
    items = [(i, make(9)) for i in range(25)] + [(3, "Z9 a1,A1"), (30, None), (31, "unseen words"), (None, "a3")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, norm string")
    index = index_documents(table.repartition(4), block_bytes=block_bytes)
    got = search(index, spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int"), top=7)
    assert sorted(map(tuple, got.collect()), key=str) == _ranked(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert [tuple(r)[:3] for r in search(index_documents(docs), items).collect()] == [(1, 1, 1)]
    assert search(index_documents(docs.limit(0)), items).collect() == []
    assert search(index_documents(docs), items.limit(0)).collect() == []
