"""Near-duplicate documents by MinHash and sequential Bayesian verification.

1. Every text becomes its set of distinct word shingles and a MinHash signature.
   Documents with equal sets form one class; only its smallest id goes on.
2. Signatures are cut into bands.  The band width is the largest for which a pair
   at the similarity threshold shares no band with at most the chosen miss
   probability.
3. Candidate pairs compare their signatures batch by batch.  A pair is dropped as
   soon as the posterior probability of reaching the threshold, given the matches
   so far, falls below the miss probability.
4. Survivors are confirmed on their full shingle sets.

Candidates of a bucket are not all paired.  First every member meets the bucket's
smallest one, and the confirmed links form components.  Members outside the
component of that smallest one must still meet the others.  In a large group of near
copies those are many pairs just below the threshold, so a pair must also share a
rare shingle: with both sets in one order, rarest first, the first common shingle
comes so early that enough shingles follow it to reach the threshold.  Heavily
edited copies open with their own edits and meet nobody.  Pairs left out lie within
one component or cannot be links, so the components are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrank.llm.components import connected_components
from keyrank.llm.tables import materialise, small_batches
from keyrank.llm.words import chunks, shingle_hashes

HASHES = 120
BATCH = 24
FREQUENCY_SLOTS = 1 << 20


def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def band_width(similarity: float, miss: float) -> int:
    """The most signature values a band may have so that a pair at ``similarity``
    fails to share any band with at most probability ``miss`` (1 if none does)."""
    fits = [r for r in range(1, 13) if HASHES % r == 0 and (1 - similarity**r) ** (HASHES // r) <= miss]
    return max(fits, default=1)


def least_matches(similarity: float, miss: float) -> list[int]:
    """After each batch of signature values, the fewest matches with which a pair
    still has a posterior probability of at least ``miss`` (uniform prior) to reach
    ``similarity``.  That posterior is a beta tail, equal to a binomial sum."""
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


def _signatures(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _multipliers()
        for batch in small_batches(batches):
            ids = batch.column(0)
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            sizes, classes, signatures = [], [], []
            for part in chunks(texts):
                sets = shingle_hashes(part, shingle_words)
                for s in sets:
                    sizes.append(len(s))
                    if not len(s):
                        classes.append(None)
                        signatures.append(None)
                        continue
                    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
                    for i in range(0, len(s), 4096):
                        least = np.minimum(least, np.multiply.outer(factors, s[i : i + 4096]).min(axis=1))
                    classes.append(np.array([s.sum(), np.bitwise_xor.reduce(s * factors[0])], np.uint64).tobytes())
                    signatures.append((least >> np.uint64(32)).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "shingle_set", "signature"],
            )

    return sign


def _frequencies(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How many of ``texts`` hold shingles of each hash slot.  The number of slots is
    fixed, so the array fits the driver and the tasks at any corpus size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(FREQUENCY_SLOTS, np.int64)
        for batch in small_batches(batches):
            for part in chunks(batch.column(0).cast(pa.binary()).to_pylist()):
                hashes = np.concatenate(shingle_hashes(part, shingle_words))
                held += np.bincount((hashes % np.uint64(FREQUENCY_SLOTS)).astype(np.int64), minlength=FREQUENCY_SLOTS)
        slots = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(held[slots])], ["slot", "n"])

    found = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(FREQUENCY_SLOTS, np.int64)
    total[found["slot"].to_numpy()] = found["n"].to_numpy()
    return total


def _rare_shingles(docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """(doc_id, shingle, place, size) for the shingles of each text that are rarest among
    ``docs``, as many as can hold the first one in common with a document of the given
    similarity."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, shingle_words))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = shared.value
        for batch in small_batches(batches):
            at = 0
            for part in chunks(batch.column(1).cast(pa.binary()).to_pylist()):
                sets = shingle_hashes(part, shingle_words)
                heads = [s[np.lexsort((s, frequencies[(s % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)]))] for s in sets]
                heads = [h[: int((1 - similarity) * len(h) + 1e-6) + 1] for h in heads]
                lengths = [len(h) for h in heads]
                ids = batch.column(0).slice(at, len(part)).to_numpy(zero_copy_only=False)
                at += len(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(ids, lengths), pa.int64()),
                        pa.array(np.concatenate(heads).view(np.int64)),
                        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]), pa.int32()),
                        pa.array(np.repeat([len(s) for s in sets], lengths), pa.int32()),
                    ],
                    ["doc_id", "shingle", "place", "size"],
                )

    return docs.select("doc_id", "text").mapInArrow(rarest, "doc_id long, shingle long, place int, size int")


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, shingle_words: int, similarity: float, miss: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach ``similarity``."""
    needed = least_matches(similarity, miss)
    parts = round(similarity * 1_000_000)

    @F.pandas_udf("boolean")
    def may_reach(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        x = np.frombuffer(b"".join(a), "<u4").reshape(len(a), HASHES)
        y = np.frombuffer(b"".join(b), "<u4").reshape(len(b), HASHES)
        alive, matches = np.arange(len(a)), np.zeros(len(a), int)
        for k, least in enumerate(needed):
            at = slice(k * BATCH, (k + 1) * BATCH)
            matches = matches + (x[alive, at] == y[alive, at]).sum(axis=1)
            keep = matches >= least
            alive, matches = alive[keep], matches[keep]
        out = np.zeros(len(a), bool)
        out[alive] = True
        return pd.Series(out)

    @F.pandas_udf("boolean")
    def reaches(a: pd.Series, b: pd.Series) -> pd.Series:
        out, last, mine = [], None, None
        for x, y in zip(a, b, strict=True):
            if x != last:
                last, mine = x, shingle_hashes([x.encode()], shingle_words)[0]
            other = shingle_hashes([y.encode()], shingle_words)[0]
            both = len(np.intersect1d(mine, other, assume_unique=True))
            out.append(both * 1_000_000 >= parts * (len(mine) + len(other) - both))
        return pd.Series(out, dtype=bool)

    sign = nodes.select("doc_id", "signature")
    left, right = sign.toDF("a", "sig_a"), sign.toDF("b", "sig_b")
    close = materialise(
        pairs.join(right, "b").join(left, "a").where(may_reach("sig_a", "sig_b")).select("a", "b"), "close-pairs"
    )
    return (
        close.join(texts.toDF("b", "text_b"), "b")
        .join(texts.toDF("a", "text_a"), "a")
        .where(reaches("text_a", "text_b"))
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss: float = 1e-6,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents are linked when the Jaccard similarity of their shingle sets is at
    least ``similarity``.  ``component_id`` is the smallest id reachable over links,
    and ``kept`` marks the document carrying that id.

    A text without words (or NULL) has an empty set and links with nothing.  Rows
    sharing an id are one document for linking and each get a row.  A row with a
    NULL id cannot be named by others: it has no component and is kept.
    ``docs`` may have further columns of any name; they are not read.
    """
    base = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sets = materialise(
        base.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, shingle_set binary, signature binary"),
        "shingle-sets",
    )
    nodes = materialise(
        sets.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("shingle_set")
        .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
        .select("shingle_set", "first.*"),
        "classes",
    )
    width = band_width(similarity, miss)
    bands = nodes.select(
        "doc_id",
        F.explode(
            F.array(
                *[
                    F.xxhash64(F.lit(i), F.substring("signature", i * width * 4 + 1, width * 4))
                    for i in range(HASHES // width)
                ]
            )
        ).alias("band"),
    )
    hubs = bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").drop("last")
    members = materialise(bands.join(hubs, "band"), "buckets")
    texts = base.where("doc_id IS NOT NULL AND text IS NOT NULL")
    check = lambda pairs: materialise(_confirmed(pairs, nodes, texts, shingle_words, similarity, miss), "links")

    links = check(members.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct())
    first = connected_components(links)
    label = lambda df, of, to: df.join(first.toDF(of, "found"), of, "left").withColumn(to, F.coalesce("found", of)).drop("found")
    placed = materialise(label(label(members, "doc_id", "own"), "hub", "main"), "placed")
    mixed = placed.where("own != main").select("band").distinct()
    open_docs = placed.join(mixed, "band", "left_semi").groupBy("doc_id").agg(F.first("own").alias("own"), F.max(F.expr("own != main")).alias("outside"))
    open_docs = materialise(open_docs, "open-documents")
    rare = _rare_shingles(texts.join(open_docs, "doc_id", "left_semi"), shingle_words, similarity)
    rare = materialise(rare.join(open_docs, "doc_id"), "rare-shingles")
    x, y = rare.where("outside").alias("x"), rare.alias("y")
    enough = similarity / (1 + similarity)
    rest = (
        x.join(y, F.expr(f"""x.shingle = y.shingle AND x.own != y.own
            AND least(x.size - x.place, y.size - y.place) >= {enough} * (x.size + y.size) - 1e-6"""))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )
    found = connected_components(links.union(check(rest)))

    # Rows of one id may hold different texts, so the classes of an id count as linked.
    classes = nodes.select("shingle_set", F.col("doc_id").alias("node"))
    reached = classes.join(found, "node", "left").select("shingle_set", F.coalesce("component", "node").alias("component_id"))
    return (
        sets.select("doc_id", "n_shingles", "shingle_set")
        .join(reached, "shingle_set", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
