"""The stages over the small tables: what goes and what stays."""

from __future__ import annotations

import os

import corpus_pipeline
from quarry.llm import jobs


def test_stages_decide(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns
        left = docs.count()
        assert left == before if name == "line_dedup" else before * 0.5 < left <= before
        before = left
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == before


def test_jobs_cover_all_documents(spark, sf0001):
    n = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).count()
    for job in (jobs.simhash_components, jobs.toxicity_scores, jobs.quality_scores, jobs.token_file_digests,
                jobs.documents_without_boilerplate):
        found = job(spark, sf0001)
        assert found.count() == n == found.select("doc_id").distinct().count()
    packed = jobs.packed_documents(spark, sf0001).groupBy("doc_id").sum("length")
    digests = jobs.token_file_digests(spark, sf0001).select("doc_id", "n_tokens")
    assert digests.exceptAll(packed).count() == 0 and packed.count() == n


def test_rows_without_own_ids_are_removed_too(spark, scratch):
    item = "seven grey herons stood along the frozen canal while nobody in town was awake"
    other = "an entirely different text about growing tomatoes on a small balcony in the north"
    rows = [(None, other), (None, other), (5, other), (5, other), (None, item), (7, item + " today"), (8, "short note")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    clean = corpus_pipeline.remove_benchmark_copies(spark, docs, scratch)
    assert clean.columns == docs.columns and sorted(r.text for r in clean.collect()) == sorted([other] * 4 + ["short note"])
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch).collect()
    assert [r.doc_id for r in single if r.text == other] == [5]
