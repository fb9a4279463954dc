"""Text operators applied to whole tables: each job is ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    decontaminate,
    lines,
    packing,
    quality,
    ranking,
    simhash,
    tokens,
    toxicity,
    warc,
    wrappers,
)
from quarry.llm.common import read
from quarry.session import run_dir


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal and its near-duplicate component."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), width=3, max_distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token files, read them back and digest each document's ids."""
    files = tokens.write_token_files(read(spark, data_dir, "documents"), run_dir(spark, "token_files"),
                                     tokens.tokenizer_spec(tokenizer))
    return tokens.read_token_files(files).select(
        F.col("id").alias("doc_id"), "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place every document's tokens in sequences of at most 1024."""
    pieces = packing.document_pieces(read(spark, data_dir, "documents"), tokens.tokenizer_spec(tokenizer))
    return packing.pack(pieces).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels.

    ``held_out`` marks the third whose labels the model never sees.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit(docs, read(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, its text's evidence and the rate of its section.

    The languages of a source are its sections.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    scored = quality.score(docs, read(spark, data_dir, "labels"), docs["source"], docs["lang"])
    return scored.select("doc_id", "_quality.*").withColumn("keep", F.col("quality") >= 0.5)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    docs = read(spark, data_dir, "documents")
    return lines.remove_boilerplate(docs, docs["source"]).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the words that hold them."""
    return decontaminate.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return ranking.best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, found by its host's wrapper."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    found = wrappers.extract_text(pages, F.lower(F.regexp_extract("url", "^[^:/?#]+://([^/?#]*)", 1)))
    return found.select("page_id", "url", F.col("_text").alias("text"), F.length("_text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and describe each record."""
    records = warc.payload_records(read(spark, data_dir, "pages"))
    archives = warc.write_archives(warc.payload_chunks(records), run_dir(spark, "archives"))
    last = F.max_by(F.struct("id", "bytes", "digest", "record_type", "refers_to"), "chunk")
    return (warc.read_archives(archives).groupBy("path", "record").agg(last.alias("r")).select(
        F.col("r.id").alias("page_id"), F.col("r.bytes").alias("payload_bytes"),
        F.col("r.digest").alias("payload_digest"), "r.record_type", "r.refers_to"))
