"""Document quality from a chain model over lines.

A linear-chain conditional random field calls every line good or bad.  Its features
describe the line and its neighbours, and one weight rewards neighbouring lines of the
same kind.  Forward-backward gives each line's probability of being good; their mean,
weighted by line length, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrank.llm.tables import small_batches
from keyrank.llm.words import chunks

_SYMBOLS = b"|#$%&*!<>=+~^{}[]\\/_@"
_DIGITS = b"0123456789"
FEATURES = 12


def line_features(line: bytes) -> list[float]:
    words = line.split()
    n = len(words)
    if not n:
        return [1.0, 1.0] + [0.0] * (FEATURES - 2)
    size = len(line)
    repeated = 1 - len(set(words)) / n
    symbols = 1 - len(line.translate(None, _SYMBOLS)) / size
    capitals = sum(map(bytes.isupper, words)) / n
    return [
        1.0,
        0.0,
        float(n < 4),
        repeated,
        float(n > 5 and repeated > 0.6),
        min(10 * symbols, 1.0),
        float(symbols > 0.02),
        capitals,
        float(capitals > 0.5),
        1 - len(line.translate(None, _DIGITS)) / size,
        min(size / n / 10, 3.0),
        float(words[-1][-1:] in b".!?:;"),
    ]


def document_lines(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of the lines before and after it, the line
    lengths, and the number of lines of each text (an empty text has one)."""
    lines = [t.split(b"\n") for t in texts]
    own = np.array([line_features(x) for doc in lines for x in doc])
    counts = np.array([len(doc) for doc in lines])
    ends = np.cumsum(counts)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[ends - counts] = 0
    after[ends - 1] = 0
    return np.hstack([own, before, after]), np.array([len(x) + 1.0 for doc in lines for x in doc]), counts


def _passed(odds: np.ndarray, stay: float) -> np.ndarray:
    """What the log odds of a line say about its neighbour."""
    return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)


def forward_backward(odds: np.ndarray, counts: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """For chains of ``counts`` lines with log odds of their own: each line's probability
    of being good, and the summed probability that neighbours are of one kind."""
    order = np.argsort(-counts, kind="stable")
    starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    left, right = np.zeros(len(odds)), np.zeros(len(odds))
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if len(sizes) else []
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        left[at] = _passed(odds[at - 1] + left[at - 1], stay)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        right[at - 1] = _passed(odds[at] + right[at], stay)
    good = 0.5 * (1 + np.tanh(0.5 * (odds + left + right)))
    later = np.ones(len(odds), bool)
    later[starts] = False
    b = np.flatnonzero(later)
    x, y = (odds + left)[b - 1], (odds + right)[b]
    same = np.logaddexp(x + y, 0) + stay
    return good, np.exp(same - np.logaddexp(same, np.logaddexp(x, y)))


@dataclass
class LineModel:
    weights: np.ndarray
    stay: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        features, lengths, counts = document_lines(texts)
        good, _ = forward_backward(features @ self.weights, counts, self.stay)
        starts = np.cumsum(counts) - counts
        return np.clip(np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts), 0, 1)


def fit_lines(texts: list[bytes], good: np.ndarray, penalty: float = 1.0, steps: int = 150) -> LineModel:
    """Maximum penalised likelihood when all lines of a document share its label."""
    features, _, counts = document_lines(texts)
    target = np.repeat(good.astype(float), counts)
    theta = np.zeros(features.shape[1] + 1)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        p, same = forward_backward(features @ theta[:-1], counts, theta[-1])
        slope = np.append((target - p) @ features, (1 - same).sum()) - penalty * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta = theta + 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:-1], float(theta[-1]))


def is_held_out(id: str) -> Column:
    """One in five documents, by a checksum of the id; their labels are never learned."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 4000) -> LineModel:
    """Fit on at most ``most_rows`` labelled documents that are not held out, picked by a
    hash of their id.  NULL labels are left out; without labels every text scores 0.5."""
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~is_held_out("doc_id"))
    chosen = chosen.select("doc_id", "quality").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", F.coalesce("text", F.lit("")).alias("text")).collect()
    if not rows:
        return LineModel(np.zeros(3 * FEATURES), 0.0)
    return fit_lines([r["text"].encode() for r in rows], np.array([r["quality"] > 0 for r in rows]))


def quality(docs: DataFrame, model: LineModel, least: float = 0.3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.  A NULL text counts
    as empty, which is one empty line.  Only the text is scored; other columns are not read."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            found = [model.scores(part) for part in chunks(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found or [np.zeros(0)]))], ["doc_id", "score"])

    scored = docs.select(F.col(id).cast("long"), F.col(text).cast("string")).mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
