"""Readers for delimited text inputs: header CSV, split lines, edge lists, cluster JSON."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# No text equals this noncharacter, so an empty field is null and "" stays an empty text.
_NO_TEXT = "\uffff"
_BROKEN = "_broken"


def read_csv(spark: SparkSession, paths, schema: T.StructType | None = None) -> DataFrame:
    """Header CSV from one or more paths; every column a string unless a schema is given.

    A quoted value may hold line breaks and doubled quotes. An empty field is null, a quoted
    empty one an empty string. Since a record may span lines, a file is read by one task:
    large exports should come in many files.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("lineSep", "\n").option("nullValue", _NO_TEXT))
    if schema is not None:
        reader = reader.schema(schema).option("mode", "PERMISSIVE")
    return reader.csv(paths)


def import_csv(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """The typed records of joined CSV exports.

    Such files repeat the header between records and hold leftovers of one field: both are
    dropped. A record with some fields missing keeps those that it has. A value that its
    column's type can't hold stops the import, so that nothing is lost unseen.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    reader = (spark.read.schema(texts.add(_BROKEN, T.StringType())).option("columnNameOfCorruptRecord", _BROKEN)
              .option("header", True).option("escape", '"').option("multiLine", True).option("lineSep", "\n")
              .option("nullValue", _NO_TEXT))
    names = schema.fieldNames()
    header = reduce(Column.__and__, [F.col(n).eqNullSafe(F.lit(n)) for n in names])
    one_field = F.col(_BROKEN).isNotNull() & ~F.regexp_replace(_BROKEN, '"[^"]*"', "").contains(",")
    return (reader.csv(paths).filter(~header & ~one_field)
            .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]))


def read_delimited(spark: SparkSession, paths, columns: list[str], sep: str = ",") -> DataFrame:
    """Split text lines on the text ``sep``; drop lines equal to the first line's header and short lines."""
    lines = spark.read.text(paths)
    parts = F.split(F.col("value"), re.escape(sep))
    header = F.lit(sep.join(columns))
    out = lines.filter(F.col("value") != header).filter(F.size(parts) >= 2)
    return out.select(*[F.get(parts, i).alias(c) for i, c in enumerate(columns)])


def read_lines(spark: SparkSession, path: str, with_index: bool = False) -> DataFrame:
    """One row per line; with ``with_index`` also its 0-based position in the file set."""
    if not with_index:
        return spark.read.text(path).withColumnRenamed("value", "line")
    rdd = spark.sparkContext.textFile(path).zipWithIndex()
    return rdd.toDF(T.StructType([
        T.StructField("line", T.StringType()), T.StructField("pos", T.LongType()),
    ]))


def read_edges(spark: SparkSession, path: str, sep: str = r"\s+",
               names: tuple[str, str] = ("src", "dst")) -> DataFrame:
    """Edge list text: two ids per line separated by ``sep``; blank lines are skipped."""
    parts = F.split(F.regexp_replace("value", r"^\s+|\s+$", ""), sep)
    return (spark.read.text(path)
            .filter(F.size(parts) >= 2)
            .select(F.get(parts, 0).alias(names[0]), F.get(parts, 1).alias(names[1])))


CURATED_SCHEMA = "title_ref bigint, canonical string, choices array<struct<name: string, n: bigint>>"


def read_curated_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Curated name clusters, one JSON document a line: title_ref, canonical name, choices (name, n)."""
    return spark.read.schema(CURATED_SCHEMA).json(path)


CLUSTER_SCHEMA = T.StructType([
    T.StructField("clusters", T.ArrayType(T.StructType([
        T.StructField("value", T.StringType()),
        T.StructField("choices", T.ArrayType(T.StructType([
            T.StructField("v", T.StringType()), T.StructField("c", T.LongType()),
        ]))),
    ]))),
])


def read_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Flatten a cluster-export JSON document to (cluster_id, canonical, name, n)."""
    doc = spark.read.schema(CLUSTER_SCHEMA).json(path)
    clusters = doc.select(F.posexplode("clusters").alias("cluster_id", "c"))
    return clusters.select(
        "cluster_id", F.col("c.value").alias("canonical"),
        F.inline("c.choices"),
    ).withColumnRenamed("v", "name").withColumnRenamed("c", "n")
