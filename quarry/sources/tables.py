"""Declared schemas of the project tables and a reader that enforces them.

Reading with a declared schema (never inference) keeps the column types stable
across deliveries and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "inspections": _schema(
        ("serial_number", S), ("activity_date", TS), ("facility_name", S), ("score", I),
        ("grade", S), ("service_code", I), ("service_description", S), ("owner_id", S),
        ("owner_name", S), ("program_status", S), ("facility_id", S),
        ("facility_address", S), ("facility_city", S), ("facility_zip", S),
        ("recorded_at", TS),
    ),
    "violations": _schema(
        ("serial_number", S), ("activity_date", TS), ("facility_name", S),
        ("violation_code", S), ("violation_description", S), ("points", I),
        ("violation_status", S), ("owner_id", S), ("owner_name", S),
        ("program_status", S), ("facility_id", S),
    ),
    "violation_codes": _schema(
        ("violation_code", S), ("description", S), ("points", I), ("severity", S),
    ),
    "ratings": _schema(("user_id", L), ("movie_id", L), ("rating", D), ("rated_at", TS)),
    "movies": _schema(
        ("movie_id", L), ("title", S), ("genres", T.ArrayType(S)), ("release_year", I),
    ),
    "web_links": _schema(("src_page", S), ("dst_page", S), ("crawled_at", TS)),
    "friendships": _schema(("person_a", S), ("person_b", S), ("since", TS)),
    "game_catalogue": _schema(
        ("app_id", L), ("name", S), ("developer", S), ("release_date", T.DateType()),
        ("price", D), ("about", S), ("title_ref", L),
    ),
}

TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream source path for ``path``, which may be a folder or a single file.

    A file stream treats a plain path as the folder whose files arrive. A table
    delivered as one Parquet file is named through a one-name glob
    (``<parent>/{<file>}``), so the stream reads that file instead of taking it
    as the base folder of a partitioned layout.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path
