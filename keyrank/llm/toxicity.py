"""Toxicity grades by cumulative-link ordinal regression.

One weight per word serves all grades, and each step between neighbouring grades has a
threshold of its own: P(grade > k) = sigmoid(words - threshold k).  The sum of these
probabilities is the expected severity.  Features are the distinct words of the whole
text, limited to a vocabulary that tells toxic documents from others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrank.llm.tables import small_batches

_EDGES = ".,;:!?()[]{}<>\"'`*#$%&|/\\-_~+=«»“”‘’…"


def distinct_words(text: str | None) -> set[str]:
    """The lower-case words of ``text``, without punctuation at their ends."""
    return {w.strip(_EDGES) for w in set((text or "").lower().split())} - {""}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: list[float]

    def exceeds(self, text: str | None) -> np.ndarray:
        """The probability of a grade above 0, above 1, and so on."""
        known = self.weights
        total = sum(known[w] for w in known.keys() & distinct_words(text))
        return _sigmoid(total - np.array(self.thresholds))


def fit_ordinal(row: np.ndarray, word: np.ndarray, n_words: int, grades: np.ndarray, penalty: float = 1.0, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights and increasing thresholds of greatest penalised likelihood, by gradient
    ascent with adaptive step sizes.  Document ``row[i]`` holds ``word[i]``; ``grades``
    run from 0 and each occurs."""
    n, top = len(grades), int(grades.max())
    above = np.array([(grades > k).mean() for k in range(top)])
    theta = np.concatenate([np.zeros(n_words), np.log((1 - above) / above)])
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    for step in range(1, steps + 1):
        w, cuts = theta[:-top], np.sort(theta[-top:])
        eta = np.bincount(row, w[word], n)
        fu = _sigmoid(np.concatenate([cuts, [np.inf]])[grades] - eta)
        fl = _sigmoid(np.concatenate([[-np.inf], cuts])[grades] - eta)
        p = np.maximum(fu - fl, 1e-9)
        at = np.bincount(grades + 1, fu * (1 - fu) / p, top + 2) - np.bincount(grades, fl * (1 - fl) / p, top + 2)
        slope = np.concatenate([np.bincount(word, (fu + fl - 1)[row], n_words) - penalty * w, at[1:-1]]) / n
        m = 0.9 * m + 0.1 * slope
        v = 0.99 * v + 0.01 * slope**2
        theta = np.concatenate([w, cuts]) + 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return theta[:-top], np.sort(theta[-top:])


def fit_severity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, vocabulary: int = 1024) -> SeverityModel:
    """Fit on at most ``most_rows`` labelled documents, picked by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; NULL is left out).
    The labels know no grades, so toxic documents are divided by how many words they hold
    that mark toxic documents: up to the median is grade 1, more is grade 2.  Without
    both kinds of label no document counts as toxic.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )
    words = F.udf(lambda t: sorted(distinct_words(t)), "array<string>", useArrow=True)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", words("text").alias("words")).persist()
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return SeverityModel({}, [np.inf])
    rate = lambda k: (F.col(f"n{k}") + 0.5) / (n[k] + 1)
    spread = F.sqrt(1 / (F.col("n0") + 0.5) + 1 / (F.col("n1") + 0.5))
    picked = (
        sample.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count_if(F.col("toxic") == 0).alias("n0"), F.count_if(F.col("toxic") == 1).alias("n1"))
        .where("n0 + n1 >= 5")
        .withColumn("z", F.log(rate(1) / rate(0)) / spread)
        .orderBy(F.desc(F.abs("z")), "word")
        .limit(vocabulary)
        .collect()
    )
    place = {r["word"]: i for i, r in enumerate(picked)}
    strong = np.array([r["z"] > 4 and r["n1"] > 10 * r["n0"] for r in picked], bool)
    known = F.array(*[F.lit(w) for w in place]) if place else F.array().cast("array<string>")
    rows = sample.select("toxic", F.array_intersect("words", known).alias("words")).collect()
    sample.unpersist()
    row = np.repeat(np.arange(len(rows)), [len(r["words"]) for r in rows])
    word = np.array([place[w] for r in rows for w in r["words"]], np.int64)
    toxic = np.array([r["toxic"] for r in rows])
    marks = np.bincount(row, strong[word], len(rows))
    grades = toxic + (toxic * (marks > np.median(marks[toxic == 1]))).astype(int)
    weights, thresholds = fit_ordinal(row, word, len(place), grades)
    return SeverityModel({w: float(weights[i]) for w, i in place.items()}, [float(t) for t in thresholds])


def severity(docs: DataFrame, model: SeverityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, expected_severity, toxic) for every row of ``docs``: the expected grade,
    and whether a grade above 0 is likelier than not.  NULL and empty texts have no
    words and so the lowest severity.  Other columns are not read."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [model.exceeds(t.as_py()) for t in batch.column(1)]
            expected, toxic = [float(p.sum()) for p in found], [bool(p[0] >= 0.5) for p in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(expected, pa.float64()), pa.array(toxic, pa.bool_())], ["doc_id", "expected_severity", "toxic"])

    return docs.select(F.col(id).cast("long"), F.col(text).cast("string")).mapInArrow(score, "doc_id long, expected_severity double, toxic boolean")
