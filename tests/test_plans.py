"""Physical plans: pruned scans, no Python in the native operators, and the
per-partition limits that keep rankings cheap."""

from __future__ import annotations

from keyrank.plans import items, lines, points

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_operators_stay_in_the_jvm(spark, tables):
    for query in (points.secondary_sort_rows, points.series_first_last, items.top_n, items.top_n_per_group, lines.parse_series, lines.scale_fields):
        plan = _plan(query(spark, tables))
        assert not any(node in plan for node in PYTHON_NODES), query.__name__


def test_ranking_plans_limit_before_shuffling(spark, tables):
    assert "TakeOrderedAndProject" in _plan(items.top_n(spark, tables))
    for query in (items.top_n_per_group, items.top_n_per_group_large):
        plan = _plan(query(spark, tables))
        early = [line for line in plan.split("\n") if "WindowGroupLimit" in line and "dense_rank" in line and "Partial" in line]
        assert early, query.__name__


def test_filters_reach_the_scan(spark, tables):
    plan = _plan(points.late_points_report(spark, tables))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    pushed = scan.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(t)" in pushed
    assert "ReadSchema: struct<point_id:bigint,series_key:string,t:int,arrived_at:timestamp>" in scan


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(items.top_n(spark, tables))
    assert "ReadSchema: struct<rec_id:bigint,item_id:string,weight:int>" in plan
    plan = _plan(lines.append_suffix(spark, tables))
    assert "file_name" not in plan.split("ReadSchema")[1].split("\n")[0]
