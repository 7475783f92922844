"""Plain-text rendering of typed values.

``concat_ws`` silently drops NULLs, which would shift fields, so every value
is first rendered with NULL as the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain(value: Column) -> Column:
    """Value as text in plain decimal, NULL rendered as the empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def join_text(sep: str, *values: Column) -> Column:
    """Render each value with :func:`plain` and join them with ``sep``."""
    return F.concat_ws(sep, *[plain(v) for v in values])
