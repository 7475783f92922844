"""keyrank: ordering and ranking of keyed records on Spark.

The library groups time-series points by key and orders each group by time
(the secondary sort), ranks distinct weights (overall, per group, merged from
partial rankings, or kept current as records stream in), validates and
transforms delimited text lines, and reads and writes them as text.

Every operator is a function from DataFrame to DataFrame built from Spark's
own column expressions, so Catalyst plans it and whole-stage code generation
runs it.  Order-sensitive rules ("the latest record wins", "stable for equal
times") take an explicit sequence column instead of relying on input order,
which a DataFrame does not have.
"""

__version__ = "0.1.0"
