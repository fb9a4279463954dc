"""Streaming upsert of inspection records into the current-version table.

Each micro-batch is cleaned and added to a versioned table keyed by
serial_number, which is read as the row with the latest recorded_at; the version
is named after the batch id, so a replayed batch is a no-op and the final table
does not depend on where the batch boundaries fell.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import clean_grade, clean_id
from quarry.operators.versioned import STREAM_VERSIONS, merge_latest, read_current
from quarry.sources.tables import SCHEMAS, stream_path

CURRENT_COLUMNS = ["serial_number", "activity_date", "facility_id", "facility_name", "score",
                   "grade", "recorded_at"]


def upsert_inspections(spark: SparkSession, source: str, out: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving inspection files into ``<out>/current``; resumable from ``<out>/_checkpoints``."""
    reader = spark.readStream.schema(SCHEMAS["inspections"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cleaned = (reader.parquet(stream_path(spark, source))
               .withColumn("facility_id", clean_id("facility_id"))
               .withColumn("grade", clean_grade("grade"))
               .select(*CURRENT_COLUMNS))
    table = os.path.join(out, "current")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table, ["serial_number"], ["recorded_at"], tag=f"{batch_id:012d}",
                     compact_after=STREAM_VERSIONS)

    query = (cleaned.writeStream.foreachBatch(merge).outputMode("append")
             .option("checkpointLocation", os.path.join(out, "_checkpoints", "current"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    current = read_current(spark, table, ["serial_number"], ["recorded_at"])
    if current is None:
        return spark.createDataFrame([], SCHEMAS["inspections"]).select(*CURRENT_COLUMNS)
    return current.select(*[F.col(c) for c in CURRENT_COLUMNS])
