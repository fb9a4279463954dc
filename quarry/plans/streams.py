"""Stream-fed jobs over the rating and inspection tables.

Each job treats ``<data_dir>/<table>.parquet`` as the stream's source and
drains what has arrived (``availableNow``), writing into a new run folder
unless ``out`` names one; calling a job again with the same ``out`` resumes
from its checkpoints.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import inspections
from quarry.plans._common import output_dir
from quarry.sources.tables import read_table, table_path
from quarry.streaming import inspections as insp_stream
from quarry.streaming import ratings as rating_stream


def ratings_stream_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct valid ratings appended once each to a clean table; the rest quarantined."""
    return rating_stream.ingest_ratings(spark, table_path(data_dir, "ratings"),
                                        output_dir(spark, "ratings_stream_ingest", out))


VALID_RATING = "rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

RATINGS_STREAM_INGEST_SQL = f"""
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE {VALID_RATING}
"""


def latest_ratings_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the ratings into the table of each user's current rating of each movie."""
    table = os.path.join(output_dir(spark, "latest_ratings_upsert", out), "current")
    rating_stream.merge_ratings(read_table(spark, data_dir, "ratings"), table)
    return rating_stream.current_ratings(spark, table)


LATEST_RATINGS_UPSERT_SQL = f"""
SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE {VALID_RATING}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
"""


def movie_rating_counts_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running count and mean of distinct valid ratings per movie, updated per micro-batch."""
    return rating_stream.movie_rating_counts(spark, table_path(data_dir, "ratings"),
                                             output_dir(spark, "movie_rating_counts_stream", out))


MOVIE_RATING_COUNTS_STREAM_SQL = f"""
SELECT movie_id, CAST(count(*) AS BIGINT) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE {VALID_RATING})
GROUP BY movie_id
"""


def daily_rating_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct valid ratings per UTC day of rating time, late arrivals included."""
    return rating_stream.daily_counts(spark, table_path(data_dir, "ratings"),
                                      output_dir(spark, "daily_rating_counts", out))


DAILY_RATING_COUNTS_SQL = f"""
SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_ratings
FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE {VALID_RATING})
GROUP BY 1
"""


def inspections_stream_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Latest version of each inspection serial number, merged batch by batch."""
    return insp_stream.upsert_inspections(spark, table_path(data_dir, "inspections"),
                                          output_dir(spark, "inspections_stream_upsert", out))


# The streamed upsert ends in exactly the current-version table.
INSPECTIONS_STREAM_UPSERT_SQL = inspections.INSPECTIONS_CURRENT_SQL
