"""Strict parsing of comma-separated fields.

A number field is valid only when it is an optional ``+`` or ``-`` followed by
ASCII digits, with a value inside the 32-bit signed range.  Spark's own cast
trims spaces and accepts more, so the pattern guards it and ``try_cast``
turns out-of-range values into NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then ASCII digits only; \A and \z anchor the whole string
# (``$`` would also match before a trailing line break).
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# Empty, or only spaces and tabs.
BLANK_PATTERN = r"\A[ \t]*\z"

_INT32_SPAN = 1 << 32
_INT32_HALF = 1 << 31


def split_fields(line: Column, keep: int) -> Column:
    """Split ``line`` on every comma, keeping the first ``keep - 1`` fields
    separate and the remainder (possibly very long free text) as the last
    element, so a long tail is never split further."""
    return F.split(line, ",", keep)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when the line is short."""
    return F.get(fields, index)


def strict_int(text: Column) -> Column:
    """``text`` as INT when it is a valid number field, otherwise NULL."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def is_blank(line: Column) -> Column:
    """True for an empty line or one holding only spaces and tabs."""
    return line.rlike(BLANK_PATTERN)


def wrap_int32(value: Column) -> Column:
    """Reduce a BIGINT to INT with 32-bit two's-complement wrapping, the way
    Java ``int`` arithmetic overflows (2147483648 becomes -2147483648)."""
    wrapped = F.pmod(value.cast("long") + F.lit(_INT32_HALF), F.lit(_INT32_SPAN)) - F.lit(_INT32_HALF)
    return wrapped.cast("int")
