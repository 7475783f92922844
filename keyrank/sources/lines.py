"""Strict, positional parsing of delimited text lines.

Three line formats are supported, each split on every comma with extra
trailing fields ignored:

* series lines ``key,time,value``: the key is field 1 verbatim (it may be
  empty and keeps quotes, spaces, case and Unicode form); time and value must
  be valid number fields;
* weight lines ``id,weight``: the id is field 1 verbatim, weight a number;
* triple lines ``a,b,c``: three number fields.

A valid number field is an optional sign and ASCII digits within the 32-bit
range (see :mod:`keyrank.functions.fields`).  Each ``classify_*`` function adds
the typed fields and a ``reason`` column naming the first rule a line breaks
(NULL for a valid line), so a single projection feeds both the typed table and
the quarantine.  ``parse_*`` keeps the valid lines, ``validate_*`` the others;
together they partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrank.functions.fields import field, is_blank, split_fields, strict_int

# Reasons, in the order they are checked.
SERIES_REASONS = ("blank", "too_few_fields", "bad_time", "bad_value")
WEIGHT_REASONS = ("blank", "too_few_fields", "bad_weight")
TRIPLE_REASONS = ("blank", "too_few_fields", "bad_a", "bad_b", "bad_c")


def _first_reason(line: Column, n_fields: Column, min_fields: int, checks: list[tuple[str, Column]]) -> Column:
    reason = F.when(is_blank(line), F.lit("blank")).when(n_fields < min_fields, F.lit("too_few_fields"))
    for name, value in checks:
        reason = reason.when(value.isNull(), F.lit(name))
    return reason


def classify_series_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key``, ``time``, ``value`` and ``reason`` to ``key,time,value`` lines."""
    parts = split_fields(F.col(line), 4)
    time = strict_int(field(parts, 1))
    value = strict_int(field(parts, 2))
    return lines.select(
        "*",
        field(parts, 0).alias("key"),
        time.alias("time"),
        value.alias("value"),
        _first_reason(F.col(line), F.size(parts), 3, [("bad_time", time), ("bad_value", value)]).alias("reason"),
    )


def classify_weight_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``id``, ``weight`` and ``reason`` to ``id,weight`` lines."""
    parts = split_fields(F.col(line), 3)
    weight = strict_int(field(parts, 1))
    return lines.select(
        "*",
        field(parts, 0).alias("id"),
        weight.alias("weight"),
        _first_reason(F.col(line), F.size(parts), 2, [("bad_weight", weight)]).alias("reason"),
    )


def classify_triple_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``a``, ``b``, ``c`` and ``reason`` to ``a,b,c`` lines."""
    parts = split_fields(F.col(line), 4)
    a, b, c = (strict_int(field(parts, i)) for i in range(3))
    return lines.select(
        "*",
        a.alias("a"),
        b.alias("b"),
        c.alias("c"),
        _first_reason(F.col(line), F.size(parts), 3, [("bad_a", a), ("bad_b", b), ("bad_c", c)]).alias("reason"),
    )


def _valid(classified: DataFrame, line: str, typed: list[str], on_malformed: str = "skip") -> DataFrame:
    keep = [c for c in classified.columns if c not in (line, "reason", *typed)]
    if on_malformed == "fail":
        failure = F.raise_error(F.concat(F.lit("malformed line ("), F.col("reason"), F.lit("): "), F.col(line)))
        checked = classified.withColumn("reason", F.when(F.col("reason").isNotNull(), failure))
        return checked.where(F.col("reason").isNull()).select(*keep, *typed)
    if on_malformed != "skip":
        raise ValueError(f"on_malformed must be 'skip' or 'fail', not {on_malformed!r}")
    return classified.where(F.col("reason").isNull()).select(*keep, *typed)


def _invalid(classified: DataFrame, line: str, typed: list[str]) -> DataFrame:
    keep = [c for c in classified.columns if c not in ("reason", *typed)]
    return classified.where(F.col("reason").isNotNull()).select(*keep, "reason")


def parse_series(lines: DataFrame, line: str = "line", on_malformed: str = "skip") -> DataFrame:
    """Valid ``key,time,value`` lines as typed points.  Other input columns
    (line ids, file names) pass through.  Malformed lines give no row, or with
    ``on_malformed="fail"`` stop the job with the first rule broken, as a
    fail-fast batch program would."""
    return _valid(classify_series_lines(lines, line), line, ["key", "time", "value"], on_malformed)


def parse_items(lines: DataFrame, line: str = "line", on_malformed: str = "skip") -> DataFrame:
    """Valid ``id,weight`` lines as typed weighted items (see :func:`parse_series`)."""
    return _valid(classify_weight_lines(lines, line), line, ["id", "weight"], on_malformed)


def parse_triples(lines: DataFrame, line: str = "line", on_malformed: str = "skip") -> DataFrame:
    """Valid ``a,b,c`` lines as three INT fields; the original line is kept
    (see :func:`parse_series`)."""
    classified = classify_triple_lines(lines, line).withColumn("_line", F.col(line))
    parsed = _valid(classified, line, ["a", "b", "c"], on_malformed)
    return parsed.withColumnRenamed("_line", line).select(*[c for c in lines.columns], "a", "b", "c")


def validate_series_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every malformed series line with the first rule it breaks."""
    return _invalid(classify_series_lines(lines, line), line, ["key", "time", "value"])


def validate_weight_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every malformed weight line with the first rule it breaks."""
    return _invalid(classify_weight_lines(lines, line), line, ["id", "weight"])


def validate_triple_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every triple line that does not parse, with the first rule it breaks."""
    return _invalid(classify_triple_lines(lines, line), line, ["a", "b", "c"])
