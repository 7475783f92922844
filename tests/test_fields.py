"""The strict number-field rule against a plain-Python statement of it."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from keyrank.functions.fields import is_blank, strict_int, wrap_int32

INT32 = (-(2**31), 2**31 - 1)


def _expected(text: str):
    if re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII) is None:
        return None
    value = int(text)
    return value if INT32[0] <= value <= INT32[1] else None


def _samples(count: int = 4000) -> list[str]:
    rnd = random.Random(29)
    alphabet = list("0123456789") * 4 + list("+- .\t,xe") + ["٣", "０", "\r", "\n"]
    edges = ["2147483647", "2147483648", "-2147483648", "-2147483649", "+0", "-0", "0000000000002147483647", "", " ", "+", "-"]
    out = edges[:]
    for _ in range(count):
        out.append("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))))
    return out


def test_strict_int_matches_the_rule(spark):
    texts = _samples()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.v for r in df.select("i", strict_int(F.col("s")).alias("v")).collect()}
    assert [got[i] for i in range(len(texts))] == [_expected(t) for t in texts]


def test_blank_and_wrap(spark):
    texts = ["", " ", "\t \t", " a", "\r", "\u00a0"]  # the last is a no-break space, which is not blank
    got = [r.b for r in spark.createDataFrame([(t,) for t in texts], "s string").select(is_blank(F.col("s")).alias("b")).collect()]
    assert got == [True, True, True, False, False, False]
    values = [0, 1, -1, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**32 - 2, -(2**32)]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select(wrap_int32(F.col("v")).alias("w")).collect()
    assert [r.w for r in rows] == [((v + 2**31) % 2**32) - 2**31 for v in values]
