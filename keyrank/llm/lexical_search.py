"""Ranked search for words, over an index whose documents are grouped by length.

What a term adds to a document's score depends on its weight, on how often it occurs
there and on the document's length norm.  Documents of one norm form a stratum.  The
index keeps a stratum in blocks of about a megabyte of text, each with the documents
holding each term, grouped by the number of occurrences, most first.  So:

* an impact is worked out once per norm and number of occurrences, not per document;
* the first group of each term bounds what a question can score in a block.

A search task visits the blocks with the highest bounds first, and leaves out questions
that already have better documents than a block can offer.  Each task returns its best
documents of every question, and one small ranking per question merges them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyrank.llm.tables import materialise, rows_per_batch, small_batches

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_HELD_POSTINGS = 1 << 20  # of the blocks that a task puts in order
_SCORED_POSTINGS = 1 << 19  # that a task works on at once
_PAIRS_AT_ONCE = 1 << 20
_LONG_TEXT = 1 << 15  # bytes
_TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes.maketrans(UPPER.encode(), LOWER.encode()))

BLOCK = "norm long, postings binary"


def _pack(columns: dict[str, pa.Array]) -> bytes:
    """Arrays of any lengths as one compressed value.  So the rows of a scan take no more
    memory than they take on disk, and a task unpacks one block after another."""
    lists = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in columns.values()]
    batch = pa.RecordBatch.from_arrays(lists, list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _block(norm: int, docs: list[int], texts: list[bytes]) -> pa.RecordBatch:
    """The postings of documents of one norm.  ``members`` numbers them within ``docs``;
    a group holds those with equally many ``occurrences`` of one term."""
    words = [text.translate(_TO_TERMS).split() for text in texts]
    flat = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode()
    of = np.repeat(np.arange(len(docs)), [len(w) for w in words])
    pairs, count = np.unique(flat.indices.to_numpy().astype(np.int64) * len(docs) + of, return_counts=True)
    term, member = pairs // len(docs), pairs % len(docs)
    order = np.lexsort((member, -count, term))
    term, member, count = term[order], member[order], count[order]
    last = np.append((np.diff(term) != 0) | (np.diff(count) != 0), True)
    group_ends = np.flatnonzero(last) + 1
    group_term = term[last]
    term_ends = np.searchsorted(group_term, np.arange(len(flat.dictionary)), side="right")
    whole = {"term_ends": term_ends, "occurrences": count[last], "group_ends": group_ends, "members": member}
    postings = {"docs": pa.array(docs, pa.int64()), "terms": flat.dictionary} | {name: pa.array(x, pa.int32()) for name, x in whole.items()}
    return pa.RecordBatch.from_arrays([pa.array([norm], pa.int64()), pa.array([_pack(postings)], pa.binary())], ["norm", "postings"])


def _blocks(block_bytes: int):
    """A function that makes blocks of documents arriving in order of their norms."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norm, docs, texts, held = None, [], [], 0
        for batch in small_batches(batches):
            for m, doc, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if docs and (m != norm or held > block_bytes):
                    yield _block(norm, docs, texts)
                    docs, texts, held = [], [], 0
                norm, held = m, held + len(text)
                docs.append(doc)
                texts.append(text)
        if docs:
            yield _block(norm, docs, texts)

    return cut


def count_terms(texts: pa.Array) -> pa.Array:
    """How many terms each text has, repeats included; none if it is NULL."""
    pa.default_memory_pool().release_unused()  # what earlier batches and tasks left in this worker
    return pa.array([len((t.as_py() or b"").translate(_TO_TERMS).split()) for t in texts], pa.int64())


def index_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", block_bytes: int = 1 << 20) -> DataFrame:
    """An index of all terms of ``docs``, written below ``spark.checkpoint.dir``; one row
    per block of documents with about ``block_bytes`` of text.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with
    A-Z read as a-z.  Documents without terms are left out, as are rows without an id,
    which no search could name.  Rows sharing an id count one by one.  The norm is 100
    for a document of average length, 50 for an empty one, and linear in between and
    beyond.  Further columns of ``docs`` are not read.
    """
    base = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).cast("string").cast("binary").alias("text"))
    counted = base.where("doc_id IS NOT NULL").withColumn("n", F.arrow_udf(count_terms, "long")("text")).where("n > 0")
    total = counted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    norm = F.expr(f"50 + (50 * n * {total.docs}L) div {total.terms}L")
    # Ranges of norm and id: a norm shared by very many documents spreads over several tasks.
    # Long texts stay where they are read.  Few share a norm, and a range of nothing but the
    # longest ones would not fit a task.
    normed = counted.select(norm.alias("norm"), "doc_id", "text")
    is_long = F.octet_length("text") > _LONG_TEXT
    dealt = normed.where(~is_long).repartitionByRange("norm", "doc_id").union(normed.where(is_long))
    with rows_per_batch(docs.sparkSession, 256):
        return materialise(dealt.sortWithinPartitions("norm", "doc_id").mapInArrow(_blocks(block_bytes), BLOCK), "lexical-index")


class _Block:
    """One block of the index, and where the terms of the questions lie in it."""

    def __init__(self, norm: int, postings: pa.Buffer, vocabulary: pa.Array):
        row = pa.ipc.open_stream(postings).read_next_batch()
        array = lambda name: row.column(name).values.to_numpy()
        self.docs, self.members = array("docs"), array("members")
        first = lambda ends: np.concatenate([[0], ends]).astype(np.int64)
        self.term_ends, self.group_ends = first(array("term_ends")), first(array("group_ends"))
        self.place = pc.index_in(vocabulary, value_set=row.column("terms").values).fill_null(-1).to_numpy()
        distinct, which = np.unique(array("occurrences").astype(np.int64), return_inverse=True)
        self.impact = (1_000_000_000 * distinct // (1000 * distinct + 20 * norm))[which]

    def holders(self) -> np.ndarray:
        """For each term of the vocabulary the number of documents holding it."""
        ends = self.group_ends[self.term_ends]
        return np.where(self.place >= 0, np.diff(ends)[self.place], 0)


def _read(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array) -> Iterator[_Block]:
    for batch in small_batches(batches, rows=16):
        for norm, postings in zip(*batch.columns, strict=True):
            yield _Block(norm.as_py(), postings.as_buffer(), vocabulary)


@dataclass
class _Questions:
    """Questions as pairs of a question's number and a term's number in ``vocabulary``,
    ordered by question, with the weight of each pair's term."""

    ids: pa.Array
    vocabulary: pa.Array
    question: np.ndarray
    term: np.ndarray
    weight: np.ndarray | None = None


class _Best:
    """The best documents found so far for each question, at most ``top`` each."""

    def __init__(self, questions: int, top: int):
        self.top = top
        self.question = self.doc = self.score = np.zeros(0, np.int64)
        self.least = np.ones(questions, np.int64)  # a score below this cannot enter

    def add(self, question: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        question, doc, score = (np.concatenate(x) for x in ((self.question, question), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, question))
        question, doc, score = question[order], doc[order], score[order]
        rank = np.arange(len(question)) - np.searchsorted(question, question)
        self.least[question[rank == self.top - 1]] = score[rank == self.top - 1]
        keep = rank < self.top
        self.question, self.doc, self.score = question[keep], doc[keep], score[keep]


def _visit(block: _Block, bound: np.ndarray, asked: _Questions, best: _Best) -> None:
    """Score the documents of a block for every question that may still gain from it."""
    open_ = np.flatnonzero(bound >= best.least)
    gains = np.repeat(block.impact, np.diff(block.group_ends))
    # A question meets each posting at most once, which bounds the arrays below.
    at_once = max(1, _SCORED_POSTINGS // len(block.members))
    for at in range(0, len(open_), at_once):
        some = open_[at : at + at_once]
        number = np.full(len(bound), -1)
        number[some] = np.arange(len(some))
        place = block.place[asked.term]
        pairs = np.flatnonzero((place >= 0) & (number[asked.question] >= 0))
        place = place[pairs]
        start, end = block.group_ends[block.term_ends[place]], block.group_ends[block.term_ends[place + 1]]
        size = end - start
        posting = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        cell = np.repeat(number[asked.question[pairs]] * len(block.docs), size) + block.members[posting]
        # Sums stay whole numbers below 2**53 for questions of up to 200,000 terms.
        score = np.bincount(cell, np.repeat(asked.weight[pairs], size) * gains[posting], len(some) * len(block.docs))
        score = score.astype(np.int64).reshape(len(some), len(block.docs))
        row, column = np.nonzero(score >= best.least[some, None])
        best.add(some[row], block.docs[column], score[row, column])


def _ask(index: DataFrame, asked: _Questions, top: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of every task over the index."""
    spark = index.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value.vocabulary) + 1, np.int64)
        for block in _read(batches, shared.value.vocabulary):
            held[:-1] += block.holders()
            held[-1] += len(block.docs)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["term", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best = _Best(len(asked.ids), top)

        def visit_all(held: list[_Block]) -> None:
            bounds = []
            for block in held:
                place = block.place[asked.term]
                most = np.where(place >= 0, block.impact[block.term_ends[np.maximum(place, 0)]], 0)
                bounds.append(np.bincount(asked.question, asked.weight * most, len(asked.ids)).astype(np.int64))
            for i in sorted(range(len(held)), key=lambda i: -bounds[i].max(initial=0)):
                _visit(held[i], bounds[i], asked, best)

        held, size = [], 0
        for block in _read(batches, asked.vocabulary):
            held.append(block)
            size += len(block.members)
            if size > _HELD_POSTINGS:
                visit_all(held)
                held, size, block = [], 0, None
                pa.default_memory_pool().release_unused()
        visit_all(held)
        yield pa.RecordBatch.from_arrays([asked.ids.take(pa.array(best.question)), pa.array(best.doc), pa.array(best.score)], ["item_id", "doc_id", "score"])

    shared = spark.sparkContext.broadcast(asked)
    with rows_per_batch(spark, 8):
        counts = dict(index.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    docs = counts.get(len(asked.vocabulary), 0)
    weight = [math.floor(1000 * math.log((2 * docs + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(asked.vocabulary))]
    asked.weight = np.array(weight, np.int64)[asked.term]
    shared = spark.sparkContext.broadcast(asked)
    with rows_per_batch(spark, 8):
        return materialise(index.mapInArrow(search, "item_id long, doc_id long, score long"), "best-of-tasks")


def search(index: DataFrame, items: DataFrame, top: int = 50, id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``top`` documents of :func:`index_documents` for each row of ``items``:
    item_id, rank (from 1), doc_id, score.

    A document scores, for each term of the item that it holds, the term's weight times
    an impact that grows with its occurrences and falls with the document's norm.
    Documents without any of the terms are not returned; equal scores go by doc_id.

    Items are looked up in groups with about a million terms each, so that a group fits
    every task.  Rows sharing an item_id, or having none, ask one question together.
    Items without terms, NULL texts among them, have no results.
    """
    lowered = F.translate(F.col(text).cast("string"), UPPER, LOWER)
    pairs = materialise(
        items.select(F.col(id).cast("long").alias("item_id"), F.explode(F.regexp_extract_all(lowered, F.lit(TERM), 0)).alias("term")).distinct(),
        "question-terms",
    )
    groups = 1 + pairs.count() // _PAIRS_AT_ONCE
    found = None
    for group in range(groups):
        rows = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).orderBy("item_id").toArrow().combine_chunks()
        ids, terms = (rows.column(c).combine_chunks().dictionary_encode(null_encoding="encode") for c in ("item_id", "term"))
        asked = _Questions(ids.dictionary, terms.dictionary.cast(pa.binary()), ids.indices.to_numpy(), terms.indices.to_numpy())
        best = _ask(index, asked, top)
        found = best if found is None else found.union(best)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
