"""File jobs: quarantine, text outputs, and their agreement with the
returned rows."""

from __future__ import annotations

import os
import random

from keyrank.plans import jobs
from tests.samples import TIMESERIES, TOP10, TRIPLES, as_lines


def _read_folder(path: str) -> str:
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    return "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in files)


def test_series_sort_job_writes_blocks_in_key_order(spark, scratch):
    rnd = random.Random(12)
    # Made-up lines: a hot key, tied times, odd keys, and malformed lines.
    lines = list(TIMESERIES)
    for _ in range(3000):
        key = rnd.choice(["hot", "hot", "hot", "a", " B", '"q"', ""])
        lines.append(f"{key},{rnd.randint(-50, 400)},{rnd.randint(-9, 9)}")
    lines += ["", "x,1", "key,time,value", "y,1.5,2"]
    out = os.path.join(scratch, "sort-job")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        blocks = jobs.sort_series_files(spark, as_lines(spark, lines), out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_key = {r.key: r.block for r in blocks.collect()}
    assert by_key["x"] == "x\n1,3\n2,9\n3,6\n----"
    written = _read_folder(os.path.join(out, "blocks"))
    expected = "".join(by_key[k] + "\n" for k in sorted(by_key, key=lambda k: k.encode("utf-8")))
    assert written == expected
    assert _read_folder(os.path.join(out, "first_records")) == "p,4,40\np,6,20\nx,2,9\ny,2,5\nx,1,3\n"
    bad = {r.line: r.reason for r in jobs.quarantine(spark, os.path.join(out, "classified")).collect()}
    assert bad == {"": "blank", "x,1": "too_few_fields", "key,time,value": "bad_time", "y,1.5,2": "bad_time"}


def test_top_ten_job_writes_partials_and_final_ranking(spark, scratch):
    out = os.path.join(scratch, "top-ten-job")
    ranking = jobs.rank_weight_files(spark, as_lines(spark, TOP10 + ["bad"]), out)
    assert [r.line for r in ranking.orderBy("rnk").collect()][0] == "2000 -> cat2000"
    assert _read_folder(os.path.join(out, "ranking")).splitlines()[:2] == ["67 -> cat67", "100 -> cat100"]
    partial = [r.text for r in spark.read.parquet(os.path.join(out, "partials")).orderBy("file_name", "weight").collect()]
    assert partial[0] == "67:cat67" and partial[-1] == "2000:cat2000" and len(partial) == 10


def test_triple_job_writes_three_folders(spark, scratch):
    out = os.path.join(scratch, "triple-job")
    rows = jobs.transform_triple_files(spark, as_lines(spark, TRIPLES + ["1,2"]), out)
    texts = {}
    for kind in ("scaled", "field", "suffixed"):
        texts[kind] = sorted(_read_folder(os.path.join(out, "outputs", f"kind={kind}")).splitlines())
    assert texts == {
        "scaled": ["2,4,6", "88,110,132"],
        "field": sorted(["2", "4", "6", "88", "110", "132"]),
        "suffixed": ["1,2,3test", "1,2test", "44,55,66test"],
    }
    assert rows.count() == 2 + 6 + 3
