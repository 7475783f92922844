"""Packing of tokenized documents into sequences of fixed capacity.

Only the number of pieces of each length matters for a packing, so the plan is
made from a histogram that has at most ``capacity`` entries however large the
corpus is.  For the longest open length the plan looks for one, two or three other
lengths whose sum is exactly the gap, and uses such a combination as often as the
counts allow.  What has no exact complement goes to the tightest gap that holds it.
Every piece then finds its place from its running number among pieces of its
length, which the tasks that tokenize count on the way, so token ids stay where they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from keyrank.llm.tables import materialise, small_batches

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary, task int, own long"


class ByteLevelEncoder:
    """Token ids of a byte-level BPE tokenizer file, as little-endian 32-bit integers.

    The ids are those of ``tokenizers``, for files that number their tokens in the order of
    the merges, as trained ones do.  ``tiktoken`` works them out, in about a quarter of its
    time.  Texts are first cut at the file's added tokens, such as an end-of-text mark,
    which have ids of their own.
    """

    _WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

    def __init__(self, path: str):
        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        added = sorted(tokenizer.get_added_tokens_decoder().items(), key=lambda item: -len(item[1].content))
        self.added = {token.content: id.to_bytes(4, "little") for id, token in added}
        self.marks = regex.compile("|".join(map(self._mark, [token for _, token in added]))) if added else None
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        tokens = tokenizer.get_vocab(with_added_tokens=False).items()
        ranks = {bytes(map(letters.__getitem__, token)): id for token, id in tokens if letters.keys() >= set(token)}
        self.bpe = tiktoken.Encoding("file", pat_str=self._WORDS, mergeable_ranks=ranks, special_tokens={})

    @staticmethod
    def _mark(token: AddedToken) -> str:
        """A pattern for an added token with the spaces that it takes in."""
        content = regex.escape(token.content)
        if token.single_word:
            content = rf"(?<!\w){content}(?!\w)"
        return (r"\s*" if token.lstrip else "") + f"({content})" + (r"\s*" if token.rstrip else "")

    def encode(self, text: str) -> bytes:
        out, start = [], 0
        for mark in self.marks.finditer(text) if self.marks else ():
            out += [self._plain(text[start : mark.start()]), self.added[mark[mark.lastindex]]]
            start = mark.end()
        return b"".join([*out, self._plain(text[start:])]) if out else self._plain(text)

    def _plain(self, text: str) -> bytes:
        """The ids of a text without added tokens.  ``tiktoken`` refuses runs of about a
        million spaces, which the tokenizer itself takes."""
        try:
            ids = self.bpe.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4", copy=False).tobytes()


_encoders: dict[str, ByteLevelEncoder] = {}


def _encoder(path: str) -> ByteLevelEncoder:
    if path not in _encoders:
        _encoders[path] = ByteLevelEncoder(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every document, closed by ``end_id``, in pieces of at most
    ``capacity``.  A longer document is cut so that all its pieces but the first are
    full.  ``own`` numbers the pieces of one length within their ``task``, from 0.  A NULL
    text counts as empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
        schema = pa.schema(zip(("doc_id", "piece", "start", "length", "token_ids", "task", "own"), types))
        for batch in small_batches(batches):
            rows, held = [], 0
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(body.as_py() or "") + end
                n, start = len(ids) // 4, 0
                for k, stop in enumerate(range((n - 1) % capacity + 1, n + 1, capacity)):
                    length = stop - start
                    rows.append((doc, k, start, length, ids[4 * start : 4 * stop], task, seen[length]))
                    seen[length] += 1
                    start = stop
                held += len(ids)
                if held > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col(id).cast("long"), F.col(text).cast("string")).mapInArrow(encode, PIECE_SCHEMA)


def _complement(counts: np.ndarray, gap: int, most: int, parts: int) -> tuple[int, ...] | None:
    """Up to ``parts`` (1 to 3) available lengths of at most ``most`` that sum to
    ``gap``: as few as possible and the longest first, so that short pieces stay for
    later gaps."""
    there = counts > 0
    if gap <= most and there[gap]:
        return (gap,)

    def pair(total: int, top: int) -> tuple[int, int] | None:
        a = np.arange(min(total - 1, top), (total - 1) // 2, -1)
        fits = a[there[a] & there[total - a] & ((a * 2 != total) | (counts[a] > 1))]
        return (int(fits[0]), int(total - fits[0])) if len(fits) else None

    if parts > 1 and (found := pair(gap, most)):
        return found
    if parts > 2:
        for a in range(min(gap - 2, most), (gap - 1) // 3, -1):
            if there[a] and (found := pair(gap - a, a)):
                return (a, *found)
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, times): sequences holding pieces of these lengths, and how many there
    are of them.  Together they hold exactly ``counts`` pieces of each length.

    Combinations of three fill most gaps but use up short pieces that later gaps may
    need more.  Plans with at most one, two and three parts are compared, and the one
    with the fewest sequences wins."""
    plans = [_plan(counts, capacity, parts) for parts in (3, 2, 1)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(counts: dict[int, int], capacity: int, most_parts: int) -> list[tuple[tuple[int, ...], int]]:
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan, loose = [], {}
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1  # the piece to complete, so that it isn't its own complement
            rest = _complement(left, capacity - length, length, most_parts) if length < capacity else ()
            left[length] += 1
            times = 0
            if rest is not None:
                parts = (length, *rest)
                times = min(int(left[p]) // parts.count(p) for p in set(parts))
            if not times:
                loose[length] = int(left[length])
                left[length] = 0
                break
            plan.append((parts, times))
            for p in parts:
                left[p] -= times

    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length, n in sorted(loose.items(), reverse=True):
        while n:
            gap = min((g for g, bins in gaps.items() if g >= length and bins), default=None)
            if gap is None:
                each = min(capacity // length, n)
                gaps[capacity - each * length].append(((length,) * each, n // each))
                n %= each
                continue
            parts, times = gaps[gap].pop()
            each = min(gap // length, n)
            used = min(times, n // each)
            gaps[gap - each * length].append((parts + (length,) * each, used))
            if times > used:
                gaps[gap].append((parts, times - used))
            n -= used * each
    return plan + [b for bins in gaps.values() for b in bins]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """The written ``pieces`` with ``sequence_id`` and ``offset`` in place of ``task`` and
    ``own``: sequences of at most ``capacity`` tokens, filled from 0 without gaps.
    Equal rows each get a place of their own; an empty table stays empty."""
    spark = pieces.sparkSession
    each = Window.partitionBy("length").orderBy("task")
    sizes = pieces.groupBy("length", "task").count().withColumn("before", F.sum("count").over(each) - F.col("count"))
    sizes = materialise(sizes, "piece-counts")  # its true size decides how it is joined
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots, seen, sequence = [], defaultdict(int), 0
    for parts, times in plan_sequences(counts, capacity):
        offset = 0
        for length in parts:
            slots.append((length, seen[length], seen[length] + times, sequence - seen[length], offset))
            seen[length] += times
            offset += length
        sequence += times
    places = spark.createDataFrame(slots, "length long, first long, beyond long, shift long, offset long")

    return (
        pieces.join(sizes.drop("count"), ["length", "task"])
        .withColumn("number", F.col("before") + F.col("own"))
        .join(F.broadcast(places), "length")
        .where("number >= first AND number < beyond")
        .withColumn("sequence_id", F.col("number") + F.col("shift"))
        .select(*[c for c in pieces.columns if c not in ("task", "own")], "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize and pack every row of ``docs``: doc_id, piece, start, length, token_ids
    (little-endian 32-bit), sequence_id, offset.  A NULL or empty text is the end id
    alone; rows repeating an id are packed each for itself; other columns are not read."""
    return pack(materialise(token_pieces(docs, tokenizer_file, end_id, capacity, id, text), "token-pieces"), capacity)
