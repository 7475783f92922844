"""Sources and sinks: landed tables, text folders, and strict line parsing."""

from keyrank.sources.lines import (
    classify_series_lines,
    classify_triple_lines,
    classify_weight_lines,
    parse_items,
    parse_series,
    parse_triples,
    validate_series_lines,
    validate_triple_lines,
    validate_weight_lines,
)
from keyrank.sources.tables import read_table
from keyrank.sources.text import read_lines, write_lines

__all__ = [
    "classify_series_lines",
    "classify_triple_lines",
    "classify_weight_lines",
    "parse_items",
    "parse_series",
    "parse_triples",
    "read_lines",
    "read_table",
    "validate_series_lines",
    "validate_triple_lines",
    "validate_weight_lines",
    "write_lines",
]
