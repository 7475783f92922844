"""Stretches of text that repeat one phrase over and over.

A run is a stretch of words that equals itself shifted by its period, at least four
periods long.  Every run holds a block of 2**k words, starting at a multiple of half
that length, whose next occurrence lies exactly one period further on, and that
period is more than half the block and at most all of it.  So each block asks once
for its next occurrence, and the answers are the only periods to try:

1. Doubling ranks all blocks of 1, 2, 4, ... words.  Equal blocks share a rank, and
   their starts are neighbours in the suffix array.
2. A wavelet matrix over the suffix array finds the next occurrence among them.
3. The same ranks tell how far a stretch keeps its period to both sides.

A partition works through about a megabyte of texts at a time, all at once, and a
longer text on its own; texts never move between partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrank.llm.tables import small_batches
from keyrank.llm.words import chunks

LEAST_WORDS = 6
LEAST_PERIODS = 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def block_ranks(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``codes``, sorted as far as blocks repeat, and for blocks of
    1, 2, 4, ... codes the rank of the block at each place: the first place in the
    suffix array of the blocks equal to it.  In the last ranking all blocks differ."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    slots = np.arange(n)
    keys = codes[order]
    levels: list[np.ndarray] = []
    rank = np.empty(n, np.int64)
    while True:
        # ``slots`` are the open places of the suffix array, ``keys`` what they hold.
        new = np.ones(len(slots), bool)
        new[1:] = keys[1:] != keys[:-1]
        rank = rank.copy()
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        levels.append(rank)
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order, levels
        places = order[slots]
        ahead = places + (1 << (len(levels) - 1))
        follows = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        keys = rank[places] * (n + 1) + follows
        sort = np.argsort(keys, kind="stable")
        order[slots] = places[sort]
        keys = keys[sort]


class WaveletMatrix:
    """Answers which value of a range of an array comes next above a given one.

    The values are those of a permutation of 0 to n-1.  Level by level they are
    stably split by one bit, highest first, with running counts of zero bits."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values) - 1).bit_length())
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            zero = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero)]))
            values = np.concatenate([values[zero], values[~zero]])

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """For each range [low, high), which holds ``value``: the next larger value in
        it, or -1."""
        at_most = self._rank(low, high, value) + 1
        found = self._kth(low, high, np.minimum(at_most, high - low - 1))
        return np.where(at_most < high - low, found, -1)

    def _rank(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values of the range are smaller than ``value``."""
        smaller = np.zeros(len(low), np.int64)
        for level, zeros in enumerate(self.zeros):
            one = (value >> (self.bits - 1 - level)) & 1 == 1
            a, b = zeros[low], zeros[high]
            smaller += np.where(one, b - a, 0)
            low = np.where(one, zeros[-1] + low - a, a)
            high = np.where(one, zeros[-1] + high - b, b)
        return smaller

    def _kth(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value with ``k`` smaller ones in the range."""
        value = np.zeros(len(low), np.int64)
        for level, zeros in enumerate(self.zeros):
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            k = np.where(one, k - (b - a), k)
            value |= one.astype(np.int64) << (self.bits - 1 - level)
            low = np.where(one, zeros[-1] + low - a, a)
            high = np.where(one, zeros[-1] + high - b, b)
        return value


def _same_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many codes from ``a`` and ``b`` on are equal: to the right with ``step`` 1; to
    the left, beginning with those before ``a`` and ``b``, with -1."""
    n, same = len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        x, y = a + step * same, b + step * same
        if step < 0:
            x, y = x - (1 << k), y - (1 << k)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        equal = inside & (levels[k][np.clip(x, 0, n - 1)] == levels[k][np.clip(y, 0, n - 1)])
        same += equal.astype(np.int64) << k
    return same


def find_runs(codes: np.ndarray) -> np.ndarray:
    """All runs of ``codes`` as rows (start, length, period), by start and then period.
    A run is kept under its smallest period only."""
    none = np.zeros((0, 3), np.int64)
    if len(codes) < LEAST_WORDS:
        return none
    order, levels = block_ranks(codes)
    matrix = None
    found = [none]
    for k, rank in enumerate(levels[:-1]):
        size = 1 << k
        ends = np.flatnonzero(np.diff(rank[order], append=-1)) + 1
        at = np.arange(0, len(codes) - size + 1, max(1, size // 2))
        low = rank[at]
        high = ends[np.searchsorted(ends, low, side="right")]
        repeated = high - low > 1
        at, low, high = at[repeated], low[repeated], high[repeated]
        if not len(at):
            continue
        matrix = matrix or WaveletMatrix(order)
        period = matrix.successor(low, high, at) - at
        fits = (period <= size) & (2 * period > size)
        at, period = at[fits], period[fits]
        left = _same_words(levels, at, at + period, -1)
        length = left + _same_words(levels, at, at + period, 1) + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([at - left, length, period], axis=1)[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(words: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text.  Every text has codes of its own, and a code of its own
    ends it, so no block is found in another text and no run goes on into it."""
    sizes = np.array([len(w) + 1 for w in words])
    flat = pa.array([word for text in words for word in [*text, None]], pa.binary()).dictionary_encode()
    codes = flat.indices.fill_null(len(flat.dictionary)).to_numpy(zero_copy_only=False).astype(np.int64)
    codes += np.repeat(np.arange(len(words)), sizes) * (len(flat.dictionary) + 1)
    runs = find_runs(codes)
    ends = np.cumsum(sizes)
    text = np.searchsorted(ends, runs[:, 0], side="right")
    runs[:, 0] -= (ends - sizes)[text]
    return np.split(runs, np.searchsorted(text, np.arange(1, len(words))))


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside runs and those of each run's first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(edges[:-1]) == 0
    return b" ".join([words[i] for i in np.flatnonzero(keep)])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        at = 0
        for part in chunks([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]):
            words = [text.split() for text in part]
            runs = _runs_of_texts(words)
            offsets = np.cumsum([0] + [len(r) for r in runs])
            columns = np.concatenate(runs).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(at, len(part)),
                    pa.array([len(w) for w in words], pa.int64()),
                    pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(RUN))
                    ),
                    pa.array([_collapse(w, r) for w, r in zip(words, runs, strict=True)], pa.binary()).cast(pa.string()),
                ],
                schema=FOUND,
            )
            at += len(part)


def periodic_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, runs, collapsed.

    Words are what stands between spaces and the control characters tab to carriage
    return, compared byte by byte.  ``runs`` lists every stretch of at least 6 words
    and 4 periods that keeps its period and cannot be extended, as structs (start,
    length, period) in words from 0, ordered by start and then period.  ``collapsed``
    is the text without the repetitions: of each run only the first period stays, and
    the words left are joined by single spaces.

    NULL, empty and blank texts have no words, no runs and an empty ``collapsed``.
    Rows are judged one by one, so repeated rows and NULL ids each get their own
    result.  ``docs`` may have further columns of any name; they are not read.
    """
    base = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return base.mapInArrow(_scan, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
