"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import BROADCAST_ROWS, checkpoint


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: Column, text_col: str = "text",
                      max_share: float = 0.1, min_pages: int = 2) -> DataFrame:
    """(site, line): hashes of the lines on more than ``max_share`` of a site's pages.

    A line counts once a page, whatever white space surrounds it, and needs
    ``min_pages`` pages, since a line on a single page is not repeated. Pages with
    the same text count as one: copies of a page don't make its lines boilerplate.
    """
    text = F.col(text_col).cast("string")
    found = F.array_distinct(F.transform(F.filter(_lines(text), lambda x: F.trim(x) != ""), _key))
    pages = (docs.select(site.alias("site"), F.xxhash64(text).alias("page"), found.alias("lines"))
             .filter("lines is not null").groupBy("site", "page").agg(F.first("lines").alias("lines")))
    # The null line of every page counts the pages.
    counts = checkpoint(
        pages.select("site", F.explode(F.array_append("lines", F.lit(None).cast("long"))).alias("line"))
        .groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages"))
        .filter(F.col("line").isNull() | (F.col("pages") >= min_pages)))
    totals = counts.filter("line is null").select(F.col("site").alias("of"), F.col("pages").alias("total"))
    return (counts.filter("line is not null").join(totals, F.col("site").eqNullSafe(F.col("of")))
            .filter(F.col("pages") > max_share * F.col("total")).select("site", "line"))


def remove_boilerplate(docs: DataFrame, site: Column, text_col: str = "text",
                       max_share: float = 0.1, min_pages: int = 2) -> DataFrame:
    """``docs`` with the boilerplate lines of their site taken out of ``text_col``.

    All rows and columns stay, in the order of their remaining lines. A text made of
    nothing but such lines keeps them, null and empty texts stay as they are, and rows
    with a null site form a site. A site has fewer such lines than the mean number of
    lines on a page over ``max_share``, so its set fits in one row.
    """
    lines = checkpoint(boilerplate_lines(docs, site, text_col, max_share, min_pages))
    sets = lines.groupBy(F.col("site").alias("_site")).agg(F.collect_list("line").alias("_drop"))
    if lines.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        sets = F.broadcast(sets)
    kept = F.filter(_lines(F.col(text_col)), lambda x: ~F.array_contains(F.col("_drop"), _key(x)))
    joined = docs.join(sets, site.eqNullSafe(F.col("_site")), "left").withColumn("_kept", kept)
    text = F.when(F.exists("_kept", lambda x: F.trim(x) != ""), F.array_join("_kept", "\n")).otherwise(docs[text_col])
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])
