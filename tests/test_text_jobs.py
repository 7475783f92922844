"""Jobs and loads that start from folders of text files, and the order they keep."""

from __future__ import annotations

import os
import uuid

import pytest

from keyrank.__main__ import main
from keyrank.plans import jobs, upsert
from keyrank.sources import text
from keyrank.streaming import loads
from keyrank.streaming.ranking_store import read_ranking


@pytest.fixture()
def run_dir(scratch):
    return os.path.join(scratch, f"text-{uuid.uuid4().hex[:8]}")


def _land(folder, **files):
    os.makedirs(folder, exist_ok=True)
    for name, content in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(content)


def _written(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in parts)


def test_equal_times_keep_the_order_of_files_and_lines(spark, run_dir):
    _land(f"{run_dir}/in", a="k,5,1\r\nk,5,2\r\n", b="k,5,0\nbad\nk,1,9\n")
    rows = jobs.run_text_job(spark, "series_sort", f"{run_dir}/in", f"{run_dir}/sorted").collect()
    assert [r.block for r in rows] == ["k\n1,9\n5,1\n5,2\n5,0\n----"]
    assert _written(f"{run_dir}/sorted/blocks") == rows[0].block + "\n"
    bad = spark.read.parquet(f"{run_dir}/sorted/quarantine").collect()
    assert [tuple(r) for r in bad] == [("b.csv", 2, "bad", "too_few_fields")]
    report = jobs.run_text_job(spark, "series_map_report", f"{run_dir}/in", f"{run_dir}/report").collect()
    assert [r.line for r in report] == ["(k,{1=>9, 5=>1, 5=>2, 5=>0})"]
    assert _written(f"{run_dir}/report/report") == report[0].line + "\n"


def test_an_equal_weight_keeps_its_last_id_across_files(spark, run_dir):
    _land(f"{run_dir}/in", a="x,7\ny,3\n", b="z,7\n")
    assert main(["text", "top_ten", "--input", f"{run_dir}/in", "--output", f"{run_dir}/out"]) == 0
    assert _written(f"{run_dir}/out/ranking") == "3 -> y\n7 -> z\n"


def test_triples_from_text(spark, run_dir):
    _land(f"{run_dir}/in", a="1,2,3\n")
    rows = jobs.run_text_job(spark, "triple_transform", f"{run_dir}/in", f"{run_dir}/out").collect()
    assert sorted((r.kind, r.text) for r in rows) == [
        ("field", "2"), ("field", "4"), ("field", "6"), ("scaled", "2,4,6"), ("suffixed", "1,2,3test"),
    ]


def test_landed_text_is_loaded_once_over_restarts(spark, run_dir):
    def load():
        loads.start_text_load(
            spark, "weight", f"{run_dir}/in", f"{run_dir}/table", f"{run_dir}/checkpoint", f"{run_dir}/ranking"
        ).awaitTermination()

    _land(f"{run_dir}/in", b="x,7\n\ny,2\n")
    load()
    _land(f"{run_dir}/in", a="early,7\nq,-1\n", c="no number,1.5\n")
    load()
    load()
    ledger = loads.file_ledger(spark, f"{run_dir}/table", "weight").orderBy("file_name").collect()
    assert [tuple(r) for r in ledger] == [("a.csv", 2, 2, 0, 6), ("b.csv", 3, 2, 1, 9), ("c.csv", 1, 0, 1, 0)]
    bad = loads.loaded(spark, f"{run_dir}/table", loads.QUARANTINED).orderBy("file_name").collect()
    assert [(r.file_name, r.line_no, r.reason) for r in bad] == [("b.csv", 2, "blank"), ("c.csv", 1, "bad_weight")]
    # The file named later holds the last id of weight 7, although it landed first.
    assert [(r.weight, r.id) for r in read_ranking(spark, f"{run_dir}/ranking").orderBy("rnk").collect()] == [(7, "x"), (2, "y"), (-1, "q")]


def test_ordered_folders_stay_below_the_limit_of_part_numbers(spark, monkeypatch):
    monkeypatch.setattr(text, "MOST_ORDERED_FILES", 3)
    rows = text.in_file_order(spark.range(1000), ["id"])
    assert rows.rdd.getNumPartitions() == 3
    assert [r.id for r in rows.collect()] == list(range(1000))


def test_merging_points_reads_only_touched_blocks(spark, run_dir):
    spark.range(100).selectExpr("id AS point_id", "id div 10 AS id_block").write.partitionBy("id_block").parquet(run_dir)
    held = upsert.held_ids(spark.read.parquet(run_dir), [2, 7])
    assert held.count() == 20 and len(held.inputFiles()) > 0
    plan = held._jdf.queryExecution().toString()
    assert "PartitionFilters: [id_block" in plan
