"""Text renderings of points, sorted series and rankings.

Every renderer returns a string column that :func:`keyrank.sources.text.write_lines`
can write.  NULLs render as empty strings and numbers in plain decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyrank.functions.render import join_text, plain


def format_records(key: Column, time: Column, value: Column) -> Column:
    """``key,time,value``; the key is written verbatim, without quoting."""
    return join_text(",", key, time, value)


def format_series_blocks(key: Column, points: Column, time: str, value: str) -> Column:
    """A block of lines: the key, one ``time,value`` line per point in array
    order, then ``----``."""
    body = F.array_join(F.transform(points, lambda p: F.concat(plain(p[time]), F.lit(","), plain(p[value]))), "\n")
    return F.concat_ws("\n", plain(key), body, F.lit("----"))


def format_series_map(key: Column, points: Column, time: str, value: str) -> Column:
    """The report form ``(key,{t=>v, t=>v})``, points in array order."""
    body = F.array_join(F.transform(points, lambda p: F.concat(plain(p[time]), F.lit("=>"), plain(p[value]))), ", ")
    return F.concat(F.lit("("), plain(key), F.lit(",{"), body, F.lit("})"))


def format_ranking(weight: Column, id: Column, sep: str = " -> ") -> Column:
    """``weight -> id`` for final rankings; pass ``sep=":"`` for the partial
    rankings form ``weight:id``."""
    return F.concat(plain(weight), F.lit(sep), plain(id))
