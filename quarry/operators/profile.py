"""Table profiling: counts, histograms, grade shares, unmatched keys, value counts.

Every operator is a single aggregate (partial on the map side, so hot keys are
combined before the shuffle) plus, for shares, a one-row total joined back.
The total is one row by construction, which is the only thing broadcast here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row: n_rows, every row counted."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_count(df: DataFrame, col: str, alias: str = "n_distinct") -> DataFrame:
    """Exact number of distinct values of ``col``; null counts as one value."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias(alias))


def score_bucket(c, top: int = 9) -> Column:
    """Ten-point bucket floor(score / 10), with every score of 90 and up in bucket 9."""
    col = F.col(c) if isinstance(c, str) else c
    return F.least(F.floor(col / 10), F.lit(top)).cast("int")


def score_histogram(df: DataFrame, col: str) -> DataFrame:
    """(bucket_low, label, n) per non-empty ten-point bucket of non-null scores."""
    b = score_bucket(col)
    counts = (df.filter(F.col(col).isNotNull()).groupBy(b.alias("b"))
              .agg(F.count(F.lit(1)).alias("n")))
    low = F.col("b") * 10
    label = F.when(F.col("b") == 9, F.lit("[90,100]")).otherwise(
        F.format_string("[%d,%d]", low, low + 9))
    return counts.select(low.cast("int").alias("bucket_low"), label.alias("label"), "n")


def _with_share(counts: DataFrame, n_col: str = "n") -> DataFrame:
    total = counts.agg(F.sum(n_col).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .withColumn("share", F.col(n_col) * 100.0 / F.col("_total"))
            .drop("_total"))


def derived_grade_share(df: DataFrame, col: str) -> DataFrame:
    """Letter grade from the score bucket (9 -> A, 8 -> B, ...) and its percent of rows."""
    counts = (df.filter(F.col(col).isNotNull())
              .groupBy(F.char(F.lit(74) - score_bucket(col)).alias("grade"))
              .agg(F.count(F.lit(1)).alias("n")))
    return _with_share(counts).select("grade", "share")


def valid_grade(c) -> Column:
    """'A' <= grade <= 'Z' in binary order; null is not valid."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce((col >= F.lit("A")) & (col <= F.lit("Z")), F.lit(False))


def grade_share(df: DataFrame, col: str) -> DataFrame:
    """Percent of all rows per stored grade value (null is a value), with validity."""
    counts = df.groupBy(F.col(col).alias("grade")).agg(F.count(F.lit(1)).alias("n"))
    return _with_share(counts).select("grade", valid_grade("grade").alias("valid"), "share")


def grade_share_within(df: DataFrame, group_col: str, col: str) -> DataFrame:
    """Percent of rows per (group, grade) within each group; nulls are values."""
    # The window runs over the aggregated counts: one row per (group, grade).
    counts = df.groupBy(group_col, col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(group_col))
    return counts.select(group_col, col, (F.col("n") * 100.0 / total).alias("share"))


def unmatched_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values of ``left`` equal to no value of ``right``; null equals null."""
    return left.select(key).subtract(right.select(key))


def group_count(df: DataFrame, keys: list[str], alias: str = "n") -> DataFrame:
    """Rows per composite key; null is an ordinary key value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def value_counts(df: DataFrame, col: str, order_col: str | None = None,
                 first_alias: str = "first") -> DataFrame:
    """Distinct values with their row count and, optionally, the smallest ``order_col``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if order_col:
        aggs.append(F.min(order_col).alias(first_alias))
    return df.groupBy(col).agg(*aggs)
