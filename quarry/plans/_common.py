"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import run_dir, shared_dir


def output_dir(spark: SparkSession, job: str, out: str | None) -> str:
    """``out`` if given, else a new folder for this run below the shared folder."""
    return out if out else run_dir(spark, job)


def materialize(df: DataFrame) -> DataFrame:
    """Compute once into the reliable checkpoint folder and cut the lineage.

    Used where a result feeds both a written report and the returned frame, so
    the plan does not run twice.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
