"""Periodic runs: every run that trying all periods finds, and defined results for odd rows."""

from __future__ import annotations

import random

from keyrank.llm.periodic_runs import periodic_runs
from keyrank.llm.queries import run_report


def _tried_out(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted([(s, n, p) for (s, n), p in found.items()], key=lambda r: (r[0], r[2]))


def _loops(rnd, kinds):
    words = []
    for _ in range(rnd.randint(0, 8)):
        phrase = [f"w{rnd.randrange(kinds)}" for _ in range(rnd.randint(1, 9))]
        words += (phrase * rnd.randint(1, 7))[: rnd.randint(1, 60)]
    return words


def test_runs_equal_trying_all_periods(spark):
    rnd = random.Random(5)
    texts = [_loops(rnd, rnd.choice([1, 2, 3, 6])) for _ in range(600)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    for row in periodic_runs(docs.repartition(3)).collect():
        words = texts[row.doc_id]
        runs = _tried_out(words)
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        again = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)


def test_odd_rows(spark):
    # Made-up rows: no text, one word, separators of all kinds, one long loop, repeated and missing ids.
    rows = [
        (1, None, "x"), (2, "", "x"), (3, " \t\r\n", None), (4, "word", "x"), (5, "no\u00a0break " * 6, "x"),
        (6, "a b " * 150_000, "x"), (7, "Go go Go go Go go Go go", "x"), (7, "Go go Go go Go go Go go", "x"), (None, "é " * 6, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()))
    assert got == [
        (0, 6, [(0, 6, 1)], "é"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 1, [], "word"),
        (5, 6, [(0, 6, 1)], "no\u00a0break"), (6, 300_000, [(0, 300_000, 2)], "a b"), (7, 8, [(0, 8, 2)], "Go go"), (7, 8, [(0, 8, 2)], "Go go"),
    ]
    assert periodic_runs(docs.limit(0)).collect() == []


def test_report_names_the_first_of_the_longest_runs(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b b b b b b c"), (2, "d e f")], "doc_id long, text string")
    first, second = run_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 0, 6, 1, 6000) and tuple(second)[:6] == (2, 0, None, None, None, None)
