"""Long repeated byte passages, found with a growing family of suffix indexes.

Documents arrive in batches, in the order of their ids.  A batch gets an index of its
suffixes, sorted by how they open, and is scanned together with the indexes (levels) of
earlier batches: passages found in an earlier level, or earlier in the batch, are
repeats.  Two levels of about the same size merge into one, so after n batches there are
about log n levels, and a suffix is rewritten as often.  Suffixes with equal bytes
around them are one entry, so copies of a passage do not pile up.

Not every suffix is kept.  Each window of ``LENGTH`` bytes picks the suffix in it whose
first ``OPENING`` bytes have the smallest hash.  Equal windows pick the same one, so
every repeat is still found, with about one suffix in 35.  Suffixes whose opening
occurs once in the corpus cannot belong to a repeat and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrank.llm.tables import materialise, small_batches
from keyrank.llm.words import base_powers, chunks, mix

LENGTH = 100
OPENING = 32
BEFORE = LENGTH - OPENING
WIDTH = BEFORE + LENGTH
FILTER_BITS = 1 << 27
_PLACE = np.uint64((1 << 28) - 1)
SUFFIX = "opening long, doc_id long, place long, ahead int, context binary"


def _range_hashes(total: np.ndarray, starts: np.ndarray, length: int, down: np.ndarray) -> np.ndarray:
    return mix((total[..., starts + length] - total[..., starts]) * down[starts])


def _running(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any range follows, and the factors for it."""
    up, down = base_powers(data.shape[-1])
    total = np.zeros((*data.shape[:-1], data.shape[-1] + 1), np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, axis=-1, out=total[..., 1:])
    return total, down


def picked_suffixes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all ``texts`` in a row: the places of the picked suffixes, the hashes of their
    openings, and the joined bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none.astype(np.uint64), data
    total, down = _running(data)
    hashes = _range_hashes(total, np.arange(len(data) - OPENING + 1), OPENING, down)
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach * 2 <= BEFORE + 1:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = BEFORE + 1 - reach
    least = np.minimum(least[: len(least) - rest], least[rest:])
    ends = np.cumsum([len(t) for t in texts])
    inside = np.zeros(len(data) + 1, np.int32)
    for end, text in zip(ends, texts, strict=True):
        if len(text) >= LENGTH:
            inside[end - len(text)] += 1
            inside[end - LENGTH + 1] -= 1
    places = np.unique(least[np.cumsum(inside[: len(least)]) > 0] & _PLACE).astype(np.int64)
    return places, hashes[places], data


def _repeated_openings(texts: DataFrame) -> np.ndarray:
    """A bit filter of fixed size with all openings that occur more than once.  A full
    filter lets more suffixes through but never loses one."""

    def openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for part in chunks(batch.column(0).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(picked_suffixes(part)[1].view(np.int64))], ["opening"])

    slot = F.pmod("opening", F.lit(FILTER_BITS))
    words = (
        texts.select("body")
        .mapInArrow(openings, "opening long")
        .groupBy("opening")
        .count()
        .where("count > 1")
        .groupBy((slot / 64).cast("long").alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(opening, {FILTER_BITS}) % 64 as int))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def _suffixes(texts: DataFrame, repeated) -> DataFrame:
    """The picked suffixes with a repeated opening, each with the bytes around it that
    windows holding the opening can reach."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = repeated.value
        for batch in small_batches(batches):
            ids, at = batch.column(0).to_numpy(), 0
            for part in chunks(batch.column(1).to_pylist()):
                places, hashes, data = picked_suffixes(part)
                slot = hashes.view(np.int64) % FILTER_BITS
                there = (known[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) > 0
                places, hashes = places[there], hashes[there]
                ends = np.cumsum([len(t) for t in part])
                doc = np.searchsorted(ends, places, side="right")
                start = ends[doc] - np.array([len(t) for t in part])[doc]
                left = np.maximum(start, places - BEFORE)
                right = np.minimum(ends[doc], places + LENGTH)
                whole = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        pa.array(ids[at + doc], pa.int64()),
                        pa.array(places - start, pa.int64()),
                        pa.array(places - left, pa.int32()),
                        pa.array([whole[a:b] for a, b in zip(left, right, strict=True)], pa.binary()),
                    ],
                    ["opening", "doc_id", "place", "ahead", "context"],
                )
                at += len(part)

    return texts.select("doc_id", "body").mapInArrow(cut, SUFFIX)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over suffixes sorted by opening and then by age: the byte range of each new one that
    repeats earlier windows.  Only the windows of the current opening are remembered."""
    seen, current = np.zeros(0, np.uint64), None
    for whole in batches:
        for at in range(0, whole.num_rows, 4096):
            batch = whole.slice(at, 4096)
            opening, doc, place, ahead = (batch.column(i).to_numpy() for i in range(4))
            contexts = batch.column(4).to_pylist()
            table = np.zeros((len(contexts), WIDTH), np.uint8)
            behind = np.empty(len(contexts), np.int64)
            for i, (text, a) in enumerate(zip(contexts, ahead, strict=True)):
                table[i, BEFORE - a : BEFORE - a + len(text)] = np.frombuffer(text, np.uint8)
                behind[i] = len(text) - a
            total, down = _running(table)
            first = np.arange(BEFORE + 1)  # where in the row a window starts
            keys = mix(_range_hashes(total, first, LENGTH, down) + opening.view(np.uint64)[:, None] + first.astype(np.uint64))
            fits = (first >= BEFORE - ahead[:, None]) & (first + OPENING <= behind[:, None])
            rows, columns = np.nonzero(fits)
            keys = keys[rows, columns]
            if current != opening[0]:
                seen = seen[:0]
            distinct, earliest, back = np.unique(keys, return_index=True, return_inverse=True)
            repeat = (np.arange(len(keys)) != earliest[back]) | np.isin(distinct, seen, assume_unique=True)[back]
            current = opening[-1]
            tail = np.unique(keys[opening[rows] == current])
            seen = np.union1d(seen, tail) if opening[0] == current else tail
            low, high = np.full(len(contexts), WIDTH), np.full(len(contexts), -1)
            np.minimum.at(low, rows[repeat], columns[repeat])
            np.maximum.at(high, rows[repeat], columns[repeat])
            hit = (high >= 0) & batch.column(5).to_numpy(zero_copy_only=False)
            shift = place[hit] - BEFORE
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[hit], pa.int64()), pa.array(shift + low[hit]), pa.array(shift + high[hit] + LENGTH)], ["doc_id", "first", "beyond"]
            )


def repeated_ranges(texts: DataFrame, batches: int = 2) -> DataFrame:
    """(doc_id, first, beyond): byte ranges of ``texts`` (doc_id, body) that consist of
    windows occurring earlier.  Ranges of a document may overlap."""
    spark = texts.sparkSession
    bits = spark.sparkContext.broadcast(_repeated_openings(texts))
    cuts = texts.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)] or [0.5])).first()[0] or []
    cuts = sorted(set(cuts)) if batches > 1 else []
    levels: list[tuple[int, DataFrame]] = []
    found = None
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        batch = texts
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        new = materialise(_suffixes(batch, bits), "suffixes")
        firsts = materialise(_oldest(new), "level")
        together = firsts.withColumn("new", F.lit(True))
        for _, level in levels:
            together = together.union(level.withColumn("new", F.lit(False)))
        # Earlier batches hold smaller ids, so the order of ids is that of age.
        ranges = together.repartition("opening").sortWithinPartitions("opening", "doc_id", "place").mapInArrow(_scan, "doc_id long, first long, beyond long")
        ranges = materialise(ranges.union(_later(new, firsts)), "repeats")
        found = ranges if found is None else found.union(ranges)
        levels.append((1, firsts))
        while high is not None and len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            (size, a), (_, b) = levels.pop(), levels.pop()
            levels.append((size * 2, materialise(_oldest(a.union(b)), "level")))
    return found


def _oldest(suffixes: DataFrame) -> DataFrame:
    """One suffix of each opening and context is enough to recognise later repeats."""
    return suffixes.groupBy("opening", "context", "ahead").agg(F.min(F.struct("doc_id", "place")).alias("o")).select("opening", "o.doc_id", "o.place", "ahead", "context")


def _later(suffixes: DataFrame, firsts: DataFrame) -> DataFrame:
    """The byte ranges of all other suffixes: their whole contexts are repeats."""
    begin = F.col("place") - F.col("ahead")
    ranges = suffixes.select("doc_id", "place", begin.alias("first"), (begin + F.octet_length("context")).alias("beyond"))
    return ranges.join(firsts.select("doc_id", "place"), ["doc_id", "place"], "left_anti").select("doc_id", "first", "beyond")


def drop_repeats(docs: DataFrame, batches: int = 2, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept (the bytes left).

    A byte goes if a string of ``LENGTH`` bytes over it also starts earlier: in a document
    with a smaller id, or before in the same one.  Strings never cross documents.  NULL
    texts are empty.  Rows without an id lose nothing and count for no other row.  Equal
    rows count once.  Different texts sharing an id should not occur; each then loses what
    is repeated in either.  Other columns are not read.
    """
    base = docs.select(F.col(id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("body"))
    known = base.where("doc_id IS NOT NULL").where(F.octet_length("body") >= LENGTH)
    # A later copy of a whole text is a repeat from end to end; only first ones are indexed.
    # The table of later copies is mostly small, so Spark can leave the texts in place.
    firsts = materialise(known.groupBy(F.sha2("body", 256).alias("sha")).agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "first-copies")
    copies = materialise(known.select("doc_id").join(firsts, "doc_id", "left_anti").distinct(), "later-copies")
    indexed = known.join(copies, "doc_id", "left_anti")
    ranges = repeated_ranges(indexed, batches).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first", "beyond"))).alias("ranges"))
    whole = copies.select(F.col("doc_id").alias("copy"))
    marks = ranges.select(F.col("doc_id").alias("marked"), "ranges")

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(parts):
            rows = []
            for doc, body, is_copy, spans in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if is_copy and len(body) >= LENGTH:
                    spans = [{"first": 0, "beyond": len(body)}]
                kept, at, removed, runs = [], 0, 0, 0
                for span in spans or []:
                    if span["first"] > at or not runs:
                        kept.append(body[at : span["first"]])
                        runs += 1
                        at = span["first"]
                    removed += max(0, span["beyond"] - at)
                    at = max(at, span["beyond"])
                rows.append((doc, len(body), removed, runs, b"".join([*kept, body[at:]])))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = base.join(whole, F.col("doc_id") == F.col("copy"), "left").join(marks, F.col("doc_id") == F.col("marked"), "left")
    joined = joined.select("doc_id", "body", F.col("copy").isNotNull(), "ranges")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
