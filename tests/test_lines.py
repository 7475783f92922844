"""Strict parsing, validation reasons, and row transforms."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyrank.operators import transforms
from keyrank.operators.formatting import format_records
from keyrank.operators.partitions import map_partitions, suffix_lines
from keyrank.sources import lines as parsing
from tests.samples import TRIPLES, as_lines


def test_series_lines_parse_strictly_and_keep_keys_verbatim(spark):
    good = ["a,1,2,extra", ",+5,007", '"a",1,2', " A ,-3,4", "a,2147483647,-2147483648"]
    got = [tuple(r)[1:] for r in parsing.parse_series(as_lines(spark, good)).orderBy("line_id").select("line_id", "key", "time", "value").collect()]
    assert got == [("a", 1, 2), ("", 5, 7), ('"a"', 1, 2), (" A ", -3, 4), ("a", 2147483647, -2147483648)]


def test_malformed_series_lines_get_the_first_reason(spark):
    bad = {
        "": "blank", "  \t": "blank", "a,1": "too_few_fields", "key,time,value": "bad_time", "a,1,": "bad_value",
        "a,x,2": "bad_time", "a, 1,2": "bad_time", "a,1.0,2": "bad_time", "a,2147483648,2": "bad_time",
        "a;1;2": "too_few_fields", "a,1,2 ": "bad_value", "a,١,2": "bad_time",
    }
    lines = as_lines(spark, list(bad))
    got = {r.line: r.reason for r in parsing.validate_series_lines(lines).collect()}
    assert got == bad
    assert parsing.parse_series(lines).count() == 0


def test_fail_fast_parsing_stops_on_a_malformed_line(spark):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    ok = parsing.parse_series(as_lines(spark, ["a,1,2", "b,3,4"]), on_malformed="fail")
    assert ok.count() == 2
    with pytest.raises((PySparkException, Py4JJavaError), match="too_few_fields"):
        parsing.parse_series(as_lines(spark, ["a,1,2", "a,1"]), on_malformed="fail").collect()
    with pytest.raises((PySparkException, Py4JJavaError), match="bad_weight"):
        parsing.parse_items(as_lines(spark, ["a,1.5"]), on_malformed="fail").collect()


def test_weight_and_triple_reasons(spark):
    weights = {"id,weight": "bad_weight", "a,": "bad_weight", "a": "too_few_fields", "a,5kg": "bad_weight", "a\t5": "too_few_fields"}
    got = {r.line: r.reason for r in parsing.validate_weight_lines(as_lines(spark, list(weights) + ["a,+5,x"])).collect()}
    assert got == weights
    triples = {"a,b,c": "bad_a", "1,x,3": "bad_b", "1,2,9999999999": "bad_c", "1 2 3": "too_few_fields", " ": "blank"}
    got = {r.line: r.reason for r in parsing.validate_triple_lines(as_lines(spark, list(triples) + ["1,2,3,x y"])).collect()}
    assert got == triples


def test_parse_undoes_format(spark):
    pts = spark.createDataFrame([("k ", 5, -7), ("", 0, 0), ('"q"', -2147483648, 2147483647)], "key string, time int, value int")
    rendered = pts.select(F.monotonically_increasing_id().alias("line_id"), format_records(F.col("key"), F.col("time"), F.col("value")).alias("line"))
    back = parsing.parse_series(rendered).select("key", "time", "value")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pts.collect()))


def test_sample_transforms(spark):
    triples = parsing.parse_triples(as_lines(spark, TRIPLES))
    assert [r.line for r in transforms.scale_fields(triples).orderBy("line_id").collect()] == ["2,4,6", "88,110,132"]
    assert [r.value for r in transforms.explode_fields(triples).orderBy("line_id", "pos").collect()] == [2, 4, 6, 88, 110, 132]
    suffixed = transforms.append_suffix(as_lines(spark, TRIPLES))
    assert [r.line for r in suffixed.orderBy("line_id").collect()] == ["1,2,3test", "44,55,66test"]


def test_doubling_wraps_at_32_bits_unless_wide(spark):
    triples = parsing.parse_triples(as_lines(spark, ["1073741824,0,-1", "-1073741825,2147483647,-2147483648", "1,2,3,4"]))
    assert [r.line for r in transforms.scale_fields(triples).orderBy("line_id").collect()] == [
        "-2147483648,0,-2", "2147483646,-2,0", "2,4,6",
    ]
    wide = transforms.scale_fields_wide(triples).orderBy("line_id").first()
    assert (wide.a, wide.line) == (2147483648, "2147483648,0,-2")
    rows = transforms.explode_fields(triples).where("line_id = 1").orderBy("pos").collect()
    assert [(r.pos, r.value) for r in rows] == [(0, -2147483648), (1, 0), (2, -2)]


def test_partition_function_equals_native_suffix_for_any_partitioning(spark):
    # Made-up lines, blank and malformed ones included.
    lines = as_lines(spark, [f"{i},{i * 3},x" for i in range(500)] + ["", "  ", "a,b"]).select("line_id", "line")
    want = sorted(map(tuple, transforms.append_suffix(lines).collect()))
    for parts in (1, 4, 9):
        got = map_partitions(lines.repartition(parts), suffix_lines("test"), "line_id long, line string")
        assert sorted(map(tuple, got.collect())) == want
