"""Row transforms on integer-triple lines.

Doubling follows 32-bit two's-complement arithmetic by default, so
1073741824 doubles to -2147483648 as Java ``int`` arithmetic gives; the
``wide`` variant returns exact 64-bit products instead.  Input is the output of
:func:`keyrank.sources.lines.parse_triples` (columns ``a``, ``b``, ``c``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrank.functions.fields import wrap_int32
from keyrank.functions.render import join_text

FIELDS = ("a", "b", "c")


def _scaled(field: str, factor: int, wrap: bool) -> Column:
    product = F.col(field).cast("long") * F.lit(factor)
    return wrap_int32(product) if wrap else product


def scale_fields(triples: DataFrame, factor: int = 2, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per triple: ``line``, the three fields times ``factor`` (wrapping
    at 32 bits) joined by commas."""
    return triples.select(*keep, join_text(",", *[_scaled(f, factor, True) for f in FIELDS]).alias("line"))


def scale_fields_wide(triples: DataFrame, factor: int = 2, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per triple: exact BIGINT products ``a``, ``b``, ``c`` and the
    rejoined ``line``."""
    scaled = triples.select(*keep, *[_scaled(f, factor, False).alias(f) for f in FIELDS])
    return scaled.withColumn("line", join_text(",", *[F.col(f) for f in FIELDS]))


def explode_fields(triples: DataFrame, factor: int = 2, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Three rows per triple, one per scaled field in field order: ``pos`` 0, 1,
    2 and ``value`` (wrapping at 32 bits).  Equal values stay separate rows."""
    scaled = F.array(*[_scaled(f, factor, True) for f in FIELDS])
    return triples.select(*keep, F.posexplode(scaled).alias("pos", "value"))


def append_suffix(lines: DataFrame, suffix: str = "test", line: str = "line") -> DataFrame:
    """Each original, unparsed line followed directly by ``suffix``; blank and
    malformed lines included."""
    return lines.withColumn(line, F.concat(F.col(line), F.lit(suffix)))
