"""Boilerplate lines by their share of a site's pages.

A line is boilerplate on a site when more than a given ratio of the site's pages hold
it.  Exact copies of a page count as one page, so that a page published many times
does not turn its own text into boilerplate.  On a site at most ``mean distinct lines
per page / ratio`` lines can pass the ratio, which bounds the list kept for each site.
The ratio decides on sites of every size; a line only has to be on three pages, as
otherwise every line of a small site would pass, or all that two editions of one article
have in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrank.llm.tables import materialise


def boilerplate_lines(docs: DataFrame, site: str, text: str, ratio: float, least_pages: int) -> DataFrame:
    """(site, boilerplate): for each site the hashes of its boilerplate lines.  Lines on
    fewer than ``least_pages`` pages never count, nor do blank lines."""
    pages = docs.select(
        F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.split(text, "\n").alias("lines")
    ).where("site IS NOT NULL AND lines IS NOT NULL")
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    held = (
        pages.select("site", "page", F.explode("lines").alias("line"))
        .where(F.trim("line") != "")
        .select("site", "page", F.xxhash64("line").alias("line"))
        .distinct()
        .groupBy("site", "line")
        .agg(F.count("*").alias("held"))
        .where(F.col("held") >= least_pages)
    )
    return (
        held.join(totals, "site")
        .where(F.col("held") > ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.05, least_pages: int = 3, removed: str = "n_lines_removed") -> DataFrame:
    """``docs`` with the boilerplate lines of each site taken out of ``text``, and the
    new column ``removed`` with their number, which replaces one of that name.

    All other lines keep their order, repeats and line ends.  A document keeps its row
    even if nothing is left of its text.  NULL texts stay NULL, and rows without a site
    stay as they are.  Repeated rows are treated alike.
    """
    found = materialise(boilerplate_lines(docs, site, text, ratio, least_pages), "boilerplate")
    found = found.select(F.col("site").alias("_boilerplate_site"), F.col("boilerplate").alias("_boilerplate_lines"))
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_boilerplate_lines", F.xxhash64(line)) | (F.trim(line) == ""))
    marked = docs.join(found, F.col(site) == F.col("_boilerplate_site"), "left").withColumn(
        "_boilerplate_kept", F.when(F.col("_boilerplate_lines").isNotNull(), kept)
    )
    return marked.select(
        *[F.coalesce(F.array_join("_boilerplate_kept", "\n"), F.col(c)).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != removed],
        F.coalesce(F.size(lines) - F.size("_boilerplate_kept"), F.lit(0)).alias(removed),
    )
