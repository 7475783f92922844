"""Nearest neighbours by inner product, over a neighbour graph.

The graph is built by NN-descent: neighbours of a node are likely neighbours of each
other, so in every pass each node compares its neighbours among themselves and hands
better ones on, until a pass replaces few links.  Links stay within parts of about ``PART``
nodes, dealt at random, so each part has a graph that fits into a task.  A query walks the
graph of every part greedily: it keeps the nearest nodes met so far and visits their
neighbours until none of them is left to visit.  The share of true neighbours that it finds
then depends on the size of a part, not on that of the table.

Vectors of different length are compared as if one more component made them equally long,
which turns the largest inner product into the smallest distance.  Equal vectors are one
node.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrank.llm.tables import materialise

DEGREE = 30
BLOCK = 2000
PART = 20_000
ENTRIES = 32
VISITS = 4
MOST_PASSES = 12
FEW_REPLACED = 0.01
"""The graph is done when a pass replaces at most this share of its links."""


def _nearness(x: np.ndarray, y: np.ndarray, longest: float) -> np.ndarray:
    """Inner products of the rows of ``x`` and ``y``, levelled to the squared length
    ``longest``, less ``longest``.  Worked out without that large term, in which the
    differences between short vectors would be rounded away."""

    length = longest**0.5

    def lacking(v: np.ndarray) -> np.ndarray:
        squares = np.minimum(np.einsum("...j,...j->...", v, v), longest)
        return squares / (length + np.sqrt(longest - squares))

    a, b = lacking(x)[..., :, None], lacking(y)[..., None, :]
    return x @ y.swapaxes(-1, -2) + a * b - length * (a + b)


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(v, "<f4") for v in vectors])


def _parts(nodes: DataFrame) -> int:
    return max(1, round(nodes.count() / PART))


def _part(node: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(parts)).cast("int")


def _best(of: np.ndarray, nearness: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Which entries are among the ``most`` nearest of their node ``of``, by node, and their rank there."""
    order = np.lexsort((-nearness, of))
    of = of[order]
    rank = np.arange(len(of)) - np.searchsorted(of, of)
    return order[rank < most], rank[rank < most]


def _both_ways(near: np.ndarray, nearness: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links in both directions and whether they are new; of those that point to a node only
    its nearest.  A last row, and the place ``len(near)``, stand for no node."""
    n, degree = near.shape
    links, fresh = np.full((n + 1, 2 * degree), n), np.zeros((n + 1, 2 * degree), bool)
    links[:n, :degree], fresh[:n, :degree] = near, new
    chosen, rank = _best(near.ravel(), nearness.ravel(), degree)
    links[near.ravel()[chosen], degree + rank], fresh[near.ravel()[chosen], degree + rank] = chosen // degree, new.ravel()[chosen]
    links[n], fresh[n] = n, False
    return links, fresh


def _descend(x: np.ndarray, longest: float, degree: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and nearness of about the ``degree`` nearest rows of each row of ``x``, nearest
    first; ``len(x)`` stands for none.

    The first links are the nearest within two random divisions into blocks of about ``block``."""
    n = len(x)
    near, nearness, new = np.full((n, degree), n), np.full((n, degree), -np.inf, np.float32), np.zeros((n, degree), bool)

    def add(found: list[tuple]) -> int:
        a, b, close = (np.concatenate(c) for c in zip(*found, strict=True))
        a, b, close = np.append(np.repeat(np.arange(n), degree), a), np.append(near, b), np.append(nearness, close)
        once = np.unique(a * (n + 1) + b, return_index=True)[1]
        chosen, rank = _best(a[once], close[once], degree)
        chosen = once[chosen]
        fresh = chosen >= n * degree
        flags = np.where(fresh, True, new.ravel()[np.where(fresh, 0, chosen)])
        near[:], nearness[:], new[:] = n, -np.inf, False
        near[a[chosen], rank], nearness[a[chosen], rank], new[a[chosen], rank] = b[chosen], close[chosen], flags
        return int(fresh.sum())

    for division in range(2):
        firsts = []
        for ids in np.array_split(np.random.default_rng(division).permutation(n), max(1, round(n / block))):
            for some in np.array_split(ids, len(ids) // 512 + 1):
                close = np.where(some[:, None] == ids, -np.inf, _nearness(x[some], x[ids], longest))
                top = np.argsort(-close, axis=1)[:, : min(degree, len(ids) - 1)]
                firsts.append((np.repeat(some, top.shape[1]), ids[top].ravel(), np.take_along_axis(close, top, 1).ravel()))
        add(firsts)
    x = np.vstack([x, np.zeros_like(x[:1])])
    for _ in range(MOST_PASSES):
        links, fresh = _both_ways(near, nearness, new)
        new[:] = False
        replaced, found, size = 0, [], 0
        for at in range(0, n, 256):
            group, recent = links[at : at + 256], fresh[at : at + 256]
            close = _nearness(x[group], x[group], longest)
            worst = np.append(nearness[:, -1], np.inf)[group]
            better = (close > worst[:, :, None]) & (recent[:, :, None] | recent[:, None, :]) & (group[:, None, :] < n) & (group[:, :, None] != group[:, None, :])
            i, a, b = np.nonzero(better)
            found.append((group[i, a], group[i, b], close[i, a, b]))
            size += len(i)
            if size > 1_000_000 or at + 256 >= n:
                replaced += add(found)
                found, size = [], 0
        if replaced <= FEW_REPLACED * near.size:
            break
    return near, nearness


def neighbour_graph(nodes: DataFrame, longest: float, degree: int = DEGREE) -> DataFrame:
    """(node, near, nearness): about the ``degree`` nearest nodes of each node of
    ``nodes`` (node, vector as 32-bit floats) within its part.  ``longest`` is the largest
    squared length."""
    block = BLOCK

    def link(key, part: pd.DataFrame) -> pd.DataFrame:
        ids = part["node"].to_numpy()
        near, nearness = _descend(_stacked(part["vector"]), longest, degree, block)
        node, rank = np.nonzero(near < len(ids))
        return pd.DataFrame({"node": ids[node], "near": ids[near[node, rank]], "nearness": nearness[node, rank]})

    linked = nodes.groupBy(_part("node", _parts(nodes)).alias("part")).applyInPandas(link, "node long, near long, nearness float")
    return materialise(linked, "graph")


def _walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, own: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``x`` and inner products of the ``beam`` nearest nodes that each query meets,
    nearest first; missing ones have the product -inf.  ``links`` holds the places of each
    node's neighbours and ``own`` the place of the query itself; both use ``len(x)`` for none."""
    n, m = len(x), len(queries)
    seen, last, row = np.zeros((m, n + 1), bool), np.empty(m * (n + 1), np.int32), np.arange(m)[:, None]
    seen[:, n] = True
    near, score, visited = np.full((m, beam), n), np.full((m, beam), -np.inf, np.float32), np.ones((m, beam), bool)
    new = np.hstack([np.tile(np.arange(min(ENTRIES, n)), (m, 1)), own[:, None]])
    while True:
        met = (row * (n + 1) + new)[~seen[row, new]]
        last[met] = np.arange(len(met))
        met = met[last[met] == np.arange(len(met))]
        seen.ravel()[met] = True
        query, node = np.divmod(met, n + 1)
        product = np.einsum("ij,ij->i", x[node], queries[query])
        better = product > score[query, -1]
        query, node, product = query[better], node[better], product[better]
        # The nodes found for a query stand side by side behind those it holds.
        count = np.bincount(query, minlength=m)
        place = beam + np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
        wider = ((0, 0), (0, count.max(initial=0)))
        near, score, visited = np.pad(near, wider, constant_values=n), np.pad(score, wider, constant_values=-np.inf), np.pad(visited, wider, constant_values=True)
        near[query, place], score[query, place], visited[query, place] = node, product, False
        top = np.argsort(-score, axis=1)[:, :beam]
        near, score, visited = near[row, top], score[row, top], visited[row, top]
        if visited.all():
            return near, score
        # Each query visits its nearest few open nodes at once.
        visit = np.argsort(visited, axis=1, kind="stable")[:, :VISITS]
        new = links[np.where(visited[row, visit], n, near[row, visit])].reshape(m, -1)
        visited[row, visit] = True


def search(queries: DataFrame, graph: DataFrame, nodes: DataFrame, beam: int, keep: int) -> DataFrame:
    """(query, near): the ``keep`` nearest nodes found for each node in ``queries`` (query),
    one row each.  In every part the walk holds ``beam`` nodes."""
    parts = _parts(nodes)
    links = graph.groupBy(F.col("node").alias("held")).agg(F.collect_list("near").alias("near"), F.collect_list("nearness").alias("nearness"))
    held = nodes.select(F.col("node").alias("held"), F.col("vector").alias("held_vector"), _part("node", parts).alias("part")).join(links, "held", "left")
    asking = nodes.withColumnRenamed("node", "query").join(queries, "query", "left_semi")
    asking = asking.select("query", "vector", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def walk(key, asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(held):
            held = held.sort_values("held")
            ids, x, n = held["held"].to_numpy(), _stacked(held["held_vector"]), len(held)
            sizes = np.array([0 if v is None else len(v) for v in held["near"]])
            there = np.arange(max(1, sizes.max())) < sizes[:, None]
            near, nearness = np.full(there.shape, n), np.full(there.shape, -np.inf, np.float32)
            if sizes.any():
                near[there], nearness[there] = np.searchsorted(ids, np.concatenate(held["near"][sizes > 0].tolist())), np.concatenate(held["nearness"][sizes > 0].tolist())
            links = _both_ways(near, nearness, there)[0]
            for at in range(0, len(asking), 256):
                some = asking.iloc[at : at + 256]
                own = np.searchsorted(ids, some["query"])
                own[ids[np.minimum(own, n - 1)] != some["query"]] = n
                places, products = _walk(x, links, _stacked(some["vector"]), own, beam)
                for query, place, product in zip(some["query"], places[:, :keep], products[:, :keep], strict=True):
                    met = place < n
                    out.append((query, [{"far": -p, "node": i} for p, i in zip(product[met].tolist(), ids[place[met]].tolist())]))
        return pd.DataFrame(out, columns=["query", "found"])

    found = asking.groupBy("part").cogroup(held.groupBy("part")).applyInPandas(walk, "query long, found array<struct<far float, node long>>")
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, keep)
    return found.groupBy("query").agg(nearest.alias("found")).select("query", F.explode("found.node").alias("near"))


def _product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, beam: int = 160, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found nearest to each row for
    which ``is_query`` (on the column ``vec_id``) holds, itself left out.

    Scores are inner products in double precision; ties go to the smaller id.  Rows whose
    vector is NULL, all zero or holds NULL or non-finite components take no part, nor do
    rows without an id.  Of equal vectors the smallest ``k`` + 1 ids can be found, which
    is all that a result can hold.  Repeated ids count once.  Other columns are not read.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    good = vectors.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    good = good.where("vec_id IS NOT NULL AND v IS NOT NULL").where(~F.exists("v", bad) & F.exists("v", lambda x: x != 0)).dropDuplicates(["vec_id"])
    good = good.withColumn("class", F.xxhash64("v"))
    least = good.groupBy("class").agg(F.min("vec_id").alias("node"))
    members = materialise(good.join(least, "class").select("vec_id", "node", "v"), "vectors")
    exact = members.where("vec_id = node").select("node", "v")
    # The walk compares in single precision, so all vectors are first divided by the greatest length.
    peak = F.array_max(F.transform("v", F.abs))
    shrunk = exact.select(peak.alias("peak"), F.transform("v", lambda x: x / peak).alias("v"))
    longest = shrunk.agg(F.max(F.col("peak") * F.sqrt(_product("v", "v")))).first()[0]

    @F.pandas_udf("binary")
    def packed(rows: pd.Series) -> pd.Series:
        return rows.map(lambda v: (v / longest).astype("<f4").tobytes())

    nodes = materialise(exact.select("node", packed("v").alias("vector")), "nodes")
    asking = members.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"), F.col("v").alias("query_v"))
    found = search(asking.select("query").distinct(), neighbour_graph(nodes, 1.0), nodes, max(beam, 2 * k), k + 12)
    place = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    first = members.select("vec_id", "node").withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    scored = (
        found.withColumnRenamed("near", "node")
        .join(exact, "node")
        .join(asking, "query")
        .select("query_id", "node", _product("v", "query_v").alias("score"))
        .join(first, "node")
        .where("vec_id != query_id")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
