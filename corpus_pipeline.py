"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of
tables, and returns what is left for the next one; the last returns packed token
pieces.  Run one after another with :func:`run`, which writes every stage's result
as Parquet below ``spark.checkpoint.dir``, so a lost executor never costs more than
the stage at work.

Rows with a NULL id or text pass through every filter; empty tables stay empty.  Exact
repeats of a row share its fate.  Further columns of ``documents`` are carried along to
the last stage, whatever their names, unless these start with an underscore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrank.llm.decontamination import drop_leaks, find_leaks
from keyrank.llm.near_duplicates import near_duplicates
from keyrank.llm.queries import packed_pieces
from keyrank.llm.site_lines import drop_boilerplate
from keyrank.llm.tables import materialise
from keyrank.llm.toxicity import fit_severity, severity
from keyrank.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows without an id stay."""
    found = materialise(dropped.select(F.col("doc_id").alias("_dropped_id")).distinct(), "dropped")
    return docs.join(found, F.col("doc_id") == F.col("_dropped_id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity grade is likelier 0 than above."""
    model = fit_severity(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, severity(docs, model).where("toxic"))


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many documents of their source share."""
    cleaned = drop_boilerplate(docs, removed="_lines_removed")
    if "n_chars" in docs.columns:
        length = F.when(F.col("_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.drop("_lines_removed")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return drop_leaks(docs, find_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1024 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_site_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
