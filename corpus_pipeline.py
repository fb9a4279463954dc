"""From raw documents to packed training sequences.

Each stage is ``(spark, docs, data_dir) -> DataFrame``. It works on all that the
stage before kept, and all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, lines, packing, quality, simhash, tokens
from quarry.llm.common import read, without_ids
from quarry.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier good than bad, by their text and their source's section."""
    return quality.good_documents(docs, read(spark, data_dir, "labels"), docs["source"], docs["lang"])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return lines.remove_boilerplate(docs, docs["source"]).withColumn("n_chars", F.length("text").cast("long"))


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, which tells rows apart whose ``doc_id`` is null or repeated.

    Keys ascend by ``doc_id``, nulls last. They hold the place of a row, so ``docs`` must
    be a stored table, whose rows stay in place.
    """
    return docs.withColumn("_key", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The row with the smallest id of each near-duplicate group."""
    rows = with_keys(docs)
    groups = simhash.near_duplicates(rows, id_col="_key", width=3, max_distance=2)
    return without_ids(rows, groups.filter("_key != component_id").select("_key"), "_key").drop("_key")


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = with_keys(docs)
    found = decontaminate.contaminated(rows, read(spark, data_dir, "benchmark"), id_col="_key")
    return without_ids(rows, found.select("_key").distinct(), "_key").drop("_key")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of at most 1024."""
    # Workers still hold memory of the earlier stages, so they remember fewer words.
    pieces = packing.document_pieces(docs, tokens.tokenizer_spec(), cached_words=50_000)
    return packing.pack(pieces).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is a table below the shared folder."""
    docs, folder = read(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
