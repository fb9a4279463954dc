"""Sinks: sorted report lines, sorted header CSV and Parquet tables.

Sorted outputs use a global ``orderBy``; Spark range-partitions the rows and
writes the part files in order, so reading ``part-*`` in name order gives the
sorted report without funnelling everything through one task.
Every writer refuses to replace an existing folder: callers pass a new path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_report(df: DataFrame, path: str, line: Column, order_by: list,
                 header: str | None = None, separator: str = "\n") -> None:
    """Write one text per row, sorted by ``order_by``, each followed by ``separator``.

    With a space as separator the part files, in name order, make up a single line.
    ``header`` becomes the first line (for example ``Frequent itemset``); it is
    emitted as a row that sorts before every data row.
    """
    body = df.select(F.lit(1).alias("_part"), *[c.alias(f"_k{i}") if isinstance(c, Column)
                                                 else F.col(c).alias(f"_k{i}")
                                                 for i, c in enumerate(order_by)],
                     line.alias("value"))
    keys = [f"_k{i}" for i in range(len(order_by))]
    if header is not None:
        head = df.sparkSession.range(1).select(
            F.lit(0).alias("_part"),
            *[F.lit(None).cast(body.schema[k].dataType).alias(k) for k in keys],
            F.lit(header).alias("value"))
        body = head.unionByName(body)
    (body.orderBy("_part", *[F.col(k).asc_nulls_first() for k in keys])
         .select("value").write.mode("errorifexists").option("lineSep", separator).text(path))


def write_csv(df: DataFrame, path: str, order_by: list | None = None,
              header_names: dict[str, str] | None = None) -> None:
    """Sorted header CSV; ``header_names`` renames columns in the header only.

    Quotes are doubled and padding spaces stay, so ``read_csv`` gives the same texts.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if header_names:
        out = out.select(*[F.col(c).alias(header_names.get(c, c)) for c in df.columns])
    (out.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet table at a new path, optionally partitioned."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_table_once(df: DataFrame, path: str) -> str:
    """Parquet table at ``path``, unless an earlier run completed it; returns its folder.

    A table counts once Spark has marked it complete. What a stopped run left at ``path``,
    committed files included, is neither read nor removed: the table then takes the next
    free name, ``<path>-2`` and so on.
    """
    spark = df.sparkSession
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    folder, number = path, 1
    while (place := hadoop(folder)).getFileSystem(conf).exists(place):
        done = hadoop(folder, "_SUCCESS")
        if done.getFileSystem(conf).exists(done):
            return folder
        number += 1
        folder = f"{path}-{number}"
    df.write.mode("errorifexists").parquet(folder)
    return folder
