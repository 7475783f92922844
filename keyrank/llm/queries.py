"""The operators applied to the tables of a corpus, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrank.llm.byte_pairs import decode_tokens, encode_texts
from keyrank.llm.decontamination import find_leaks
from keyrank.llm.lexical_search import index_documents, search
from keyrank.llm.line_quality import fit_quality, quality
from keyrank.llm.near_duplicates import near_duplicates
from keyrank.llm.neighbours import nearest_neighbours
from keyrank.llm.packing import pack_documents
from keyrank.llm.periodic_runs import periodic_runs
from keyrank.llm.site_lines import drop_boilerplate
from keyrank.llm.suffix_index import drop_repeats
from keyrank.llm.toxicity import fit_severity, severity
from keyrank.llm.url_filter import judge_urls
from keyrank.llm.warc import archive_folder, read_archives, write_archives
from keyrank.sources.tables import read_table


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document over links of 85% common three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, similarity=0.85)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, with a checksum of each piece."""
    return packed_pieces(read_table(spark, tables_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Token pieces of ``docs`` and their places in sequences of 1024 tokens.  The
    tokenizer file lies in the folder named by ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(docs, tokenizer, end_id=2, capacity=1024)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document repeats, word for word or with other parameters."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return severity(docs, fit_severity(docs, read_table(spark, tables_dir, "labels")))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that more than 5% of its source's documents share."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "n_lines_removed", "text")


URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the address of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    pages = read_table(spark, tables_dir, "pages")
    return read_archives(write_archives(pages, archive_folder(pages)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by id."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 100 bytes or more that occur earlier in the corpus."""
    kept = drop_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and checksums of all its runs and of
    the text without their repetitions."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.n").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("1000 * longest.n div -longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    index = index_documents(read_table(spark, tables_dir, "documents"))
    return search(index, read_table(spark, tables_dir, "benchmark"), top=50)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of the token ids of every document and of the bytes they decode to.  The
    file of ranks lies in the folder named by ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_tokens(encode_texts(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
