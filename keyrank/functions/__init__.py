"""Column expressions shared by the operators: field splitting, strict
integer parsing, 32-bit wrapping and plain-text rendering."""

from keyrank.functions.fields import (
    BLANK_PATTERN,
    INT_PATTERN,
    field,
    is_blank,
    split_fields,
    strict_int,
    wrap_int32,
)
from keyrank.functions.render import join_text, plain

__all__ = [
    "BLANK_PATTERN",
    "INT_PATTERN",
    "field",
    "is_blank",
    "join_text",
    "plain",
    "split_fields",
    "strict_int",
    "wrap_int32",
]
