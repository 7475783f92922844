"""What each stage of the corpus pipeline keeps, on made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def words():
    rnd = random.Random(8)
    return lambda n: " ".join(rnd.choice("bcdfgklmnprst") + rnd.choice("aeiou") + rnd.choice("lmnrst") + str(rnd.randint(0, 99)) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, None if text is None else len(text)) for i, text, source in rows], DOCS)


def _texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_one_of_two_editions_stays_whole(spark, words):
    article = [words(9) for _ in range(20)]
    second = [*article[:-1], words(9)]
    rows = [(i, words(80), "site") for i in range(10)] + [(20, "\n".join(article), "site"), (21, "\n".join(second), "site"), (22, None, "site")]
    docs = _docs(spark, rows)
    cleaned = pipeline.drop_site_boilerplate(spark, docs, "")
    assert _texts(cleaned) == _texts(docs) and cleaned.columns == docs.columns
    kept = _texts(pipeline.keep_one_of_each(spark, cleaned, ""))
    assert kept == {i: text for i, text, _ in rows if i != 21}


def test_site_lines_go_and_counts_follow(spark, words):
    own = [words(20) for _ in range(6)]
    docs = _docs(spark, [(i, f"menu\n{text}", "site") for i, text in enumerate(own)] + [(9, "menu\nelsewhere", None)])
    # Columns that the stage might add itself keep their content.
    docs = docs.selectExpr("*", "'mine' AS n_lines_removed", "1 AS site")
    got = {r.doc_id: r for r in pipeline.drop_site_boilerplate(spark, docs, "").collect()}
    assert [(got[i].text, got[i].n_chars) for i in range(6)] == [(text, len(text)) for text in own]
    assert got[9].text == "menu\nelsewhere" and {r.n_lines_removed for r in got.values()} == {"mine"}
    assert pipeline.drop_site_boilerplate(spark, docs.drop("n_chars"), "").count() == 7


def test_leaks_go_but_a_common_word_condemns_no_document(spark, words, tmp_path):
    question = words(30)
    items = [(1, question), (2, "The?"), (3, "of the"), (4, None), (5, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _docs(spark, [(1, f"{words(30)} {question} {words(9)}", "a"), (2, f"the end of the {words(40)}", "a"), (3, "The", "a"), (4, None, None)])
    assert set(_texts(pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)))) == {2, 3, 4}


def test_toxic_documents_go(spark, words, tmp_path):
    insults = ["zug", "vrok", "plif", "grunk"]  # made-up words
    rnd = random.Random(1)
    rows = [(i, words(30) + "".join(f" {rnd.choice(insults)}" for _ in range(5)) * (i % 3 == 0), "a") for i in range(240)]
    labels = [(i, 1, int(i % 3 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = set(_texts(pipeline.drop_toxic(spark, _docs(spark, rows), str(tmp_path))))
    assert kept == {i for i in range(240) if i % 3}


def test_all_stages_run_over_the_tables(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    packed = pipeline.run(spark, tables)
    kept = packed.select("doc_id").distinct().count()
    assert 0 < kept <= spark.read.parquet(f"{tables}/documents.parquet").count()
    assert packed.where("length > 1024 OR `offset` + length > 1024").count() == 0
