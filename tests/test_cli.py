"""The command-line runner lists and runs the ready-made jobs."""

from __future__ import annotations

import os

from keyrank.__main__ import _plans, main


def test_every_plan_module_contributes_jobs():
    names = set(_plans())
    assert {"points.secondary_sort_rows", "items.top_n", "lines.parse_series", "jobs.top_ten_job", "text.write_lines"} <= names


def test_run_writes_the_result(spark, small_tables, scratch, capsys):
    assert main(["list"]) == 0
    assert "items.top_n" in capsys.readouterr().out
    out = os.path.join(scratch, "cli-top-n")
    assert main(["run", "items.top_n", "--tables", small_tables, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_run_prints_rows_and_rejects_unknown_jobs(spark, small_tables, capsys):
    import pytest

    assert main(["run", "lines.take_first", "--tables", small_tables, "--show", "5"]) == 0
    out = capsys.readouterr().out
    assert "line_id" in out and out.count("\n") >= 5
    with pytest.raises(SystemExit):
        main(["run", "lines.no_such_job", "--tables", small_tables])
