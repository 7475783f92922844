"""Every table query with reference SQL matches DuckDB on the sf0.01 tables
and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from keyrank.plans import history, items, jobs, lines, points, spellings, timelines
from tests.compare import assert_same_rows, duck_rows, spark_rows

MODULES = (points, items, lines, jobs, timelines, history, spellings)


def _cases():
    for module in MODULES:
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    yield pytest.param(fn, getattr(module, attr), id=f"{module.__name__.rsplit('.', 1)[-1]}.{name}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", list(_cases()))
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    tables_dir = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(query(spark, tables_dir)), duck_rows(tables_dir, sql))
