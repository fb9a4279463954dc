"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import shared_dir
from quarry.sources.tables import table_path

BROADCAST_ROWS = 500_000
TEXT_BATCH_ROWS = 1000
TEXT_BATCH_BYTES = 1 << 24


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def text_batches(df: DataFrame) -> DataFrame:
    """``df``, after making the session hand texts to Python in batches of at most 1000 rows and 16 MB.

    Spark's default of 10,000 rows takes tens of megabytes of text in each worker. Smaller
    limits that the session has stay.
    """
    conf = df.sparkSession.conf
    for key, most in (("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_BATCH_ROWS),
                      ("spark.sql.execution.arrow.maxBytesPerBatch", TEXT_BATCH_BYTES)):
        if not 0 < int(conf.get(key).rstrip("b")) <= most:
            conf.set(key, str(most))
    return df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast when a count shows at most ``max_rows`` narrow rows.

    Larger frames are returned as they are, so that the join shuffles both sides.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the one-column frame ``ids``; null ids stay.

    ``ids`` are computed once, though they are counted before they are joined.
    """
    gone = broadcast_if_small(checkpoint(ids.toDF("_gone")))
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label 0 or 1) of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    The labels are chosen before the join, so that no text is shuffled to choose them.
    Null labels are left out, and only a label of 1 gives 1.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), (F.col(label_col) == 1).cast("int").alias("label"))
              .filter("label is not null").orderBy(F.xxhash64("_id"), "_id", "label").limit(max_rows))
    return (docs.select(F.col(id_col).alias("_own"), F.col(text_col).cast("string").alias("text"))
            .join(F.broadcast(chosen), F.col("_own") == F.col("_id")).select("text", "label"))
