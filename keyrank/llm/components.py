"""Connected components of a large undirected graph, by alternating stars.

Each pass links every node's larger neighbours to its smallest one, then every
node and its smaller neighbours to the smallest.  Components turn into stars
around their smallest node after a number of passes that grows with the
logarithm of the graph.  Hot nodes only meet single-row sides in the joins, which
adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrank.llm.tables import materialise


def _stars(edges: DataFrame) -> DataFrame:
    """One pass over edges (hi, lo) with hi > lo."""
    both = edges.select("hi", "lo").union(edges.select("lo", "hi")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
    root = large.groupBy("hi").agg(F.min("lo").alias("m"))
    small = large.join(root, "hi")
    return (
        small.select("hi", F.col("m").alias("lo"))
        .union(small.where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that is not the
    smallest of its component; the component is that smallest node."""
    edges = materialise(
        links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "edges"
    )
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        state = new
        edges = materialise(_stars(edges), "edges")
