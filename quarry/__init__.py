"""quarry: data-mining jobs on Spark DataFrames.

Table profiling, frequent itemsets and association rules, min-hash / LSH
similarity search, neighbourhood and ALS recommendation, link and friendship
graph scoring, name fingerprinting and clustering, validated ingestion and
streaming upserts.

Layout:
    quarry.sources    readers with declared schemas and report/CSV/table sinks
    quarry.functions  column expressions (name keys, hash families, signatures)
    quarry.operators  reusable DataFrame operators (profile, itemsets, lsh, ...)
    quarry.plans      named jobs over the project tables: (spark, data_dir) -> DataFrame
    quarry.streaming  Structured Streaming ingestion and upserts
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
