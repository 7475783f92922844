"""Web addresses judged by rules, and where none fits by their characters.

Addresses that rules allow or block train two character models.  Each gives the
probability of a character after up to ``CONTEXT`` earlier ones, where shorter contexts
fill in for rare longer ones.  An address is judged by the mean difference of the
logarithms, against the threshold that best divides the addresses known from rules.

The models are never looked up character by character at several depths: the difference
is worked out once for every distinct stretch of ``CONTEXT`` + 1 characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrank.llm.tables import materialise

CONTEXT = 4
SMOOTHING = 2.0
MOST_BROADCAST_STRETCHES = 1_000_000

Rule = tuple[str, str, str]
"""Verdict (allow or block), host and path start."""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` with A-Z in lower case, and the path after it up
    to a query or fragment.  Both are empty for NULL or an address without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def _first_fit(rules: Sequence[Rule], of) -> Column:
    """``of(rule)`` for the longest rule that fits the columns host and path, else NULL."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        host, path = rule[1:]
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        out = F.when(fits, of(rule)).otherwise(out)
    return out


def _stretches(urls: DataFrame) -> DataFrame:
    """Every character of ``url`` with the ``CONTEXT`` characters before it, as ``stretch``."""
    padded = F.concat(F.lit("\u0002" * CONTEXT), "url")
    each = F.transform(F.sequence(F.lit(1), F.length("url")), lambda i: F.substring(padded, i, F.lit(CONTEXT + 1)))
    return urls.where("url != ''").select("*", F.explode(each).alias("stretch"))


def _log_ratios(known: DataFrame, urls: DataFrame) -> DataFrame:
    """(stretch, ratio): how much likelier its last character is among accepted than
    among rejected addresses, given the characters before it."""
    table = _stretches(urls.join(known, "url", "left")).groupBy("stretch").agg(
        *[F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(v) for v in ("allow", "block")]
    )
    table = materialise(table, "url-stretches")
    total = table.agg(F.sum("allow"), F.sum("block")).first()
    chance = {}
    for verdict, n in zip(("allow", "block"), total, strict=True):
        table = table.withColumn(f"p_{verdict}", F.lit(1 / 256))
        chance[verdict] = float(n or 0)
    for depth in range(CONTEXT + 1):
        gram, before = F.substring("stretch", CONTEXT + 1 - depth, depth + 1), F.substring("stretch", CONTEXT + 1 - depth, depth)
        sums = lambda key, name: table.groupBy(key.alias(name)).agg(F.sum("allow").alias(f"{name}_allow"), F.sum("block").alias(f"{name}_block"))
        joined = table.withColumn("gram", gram).withColumn("before", before).join(sums(gram, "gram"), "gram")
        if depth:
            joined = joined.join(sums(before, "before"), "before")
        for v in ("allow", "block"):
            seen = F.col(f"before_{v}") if depth else F.lit(chance[v])
            joined = joined.withColumn(f"p_{v}", (F.col(f"gram_{v}") + SMOOTHING * F.col(f"p_{v}")) / (seen + SMOOTHING))
        table = materialise(joined.select("stretch", "allow", "block", "p_allow", "p_block"), "url-model")
    return table.select("stretch", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def _threshold(scores: DataFrame) -> float:
    """The score from which on addresses count as accepted, so that the shares of
    wrongly judged accepted and rejected ones have the least sum.  Scores are counted
    in 4001 steps, so the size of the corpus does not matter."""
    step = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), "score")) * 200).cast("int")
    bins = scores.groupBy(step.alias("step")).agg(
        *[F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(v) for v in ("allow", "block")]
    )
    rows = sorted(bins.collect())
    allow, block = sum(r["allow"] for r in rows), sum(r["block"] for r in rows)
    if not allow or not block:
        return 0.0
    below_allow = below_block = 0
    best, cut, last = 1.0, rows[0]["step"] - 1, rows[0]["step"] - 1
    for r in rows:
        wrong = below_allow / allow + 1 - below_block / block
        if wrong < best:
            best, cut = wrong, (last + r["step"]) / 2
        below_allow, below_block, last = below_allow + r["allow"], below_block + r["block"], r["step"]
    return cut / 200


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict, score.

    The longest rule fitting the host or a domain above it and the start of the path
    decides; ``rule`` is its text.  Elsewhere ``rule`` is NULL and the character models
    decide.  NULL and empty addresses have the score 0, as have all without both allowed
    and blocked examples.  Repeated addresses count as often as they occur.  Other
    columns are not read.
    """
    host, path = host_and_path(F.col("url"))
    base = pages.select(F.col(id).alias("page_id"), F.coalesce(url, F.lit("")).alias("url")).select("page_id", "url", host.alias("host"), path.alias("path"))
    judged = base.withColumn("rule", _first_fit(rules, lambda r: F.lit(r[1] + r[2]))).withColumn("verdict", _first_fit(rules, lambda r: F.lit(r[0])))
    urls = materialise(judged.groupBy("url").agg(F.first("verdict").alias("verdict"), F.count("*").alias("n")), "urls")
    ratios = materialise(_log_ratios(urls.where("verdict IS NOT NULL"), urls.select("url")), "url-ratios")
    if ratios.count() <= MOST_BROADCAST_STRETCHES:
        ratios = F.broadcast(ratios)
    scores = materialise(_stretches(urls).join(ratios, "stretch").groupBy("url", "verdict", "n").agg(F.avg("ratio").alias("score")), "url-scores")
    least = _threshold(scores.where("verdict IS NOT NULL"))
    return (
        judged.join(scores.select("url", "score"), "url", "left")
        .withColumn("score", F.coalesce("score", F.lit(0.0)))
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.when(F.col("score") >= least, "allow").otherwise("block")).alias("verdict"), "score")
    )
