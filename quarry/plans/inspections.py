"""Jobs over the health-inspection tables: profiling, validated ingestion and the
current-version table.

Table sizes drive the plans: inspections and violations grow with the data,
violation_codes is a fixed list of 120 codes and is the only table broadcast.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import utc_date, utc_month
from quarry.operators import profile
from quarry.operators.cleaning import clean_grade, clean_id, split_valid, tag_reasons
from quarry.operators.versioned import latest_per_key, merge_latest, read_current, version_name
from quarry.plans._common import materialize, output_dir
from quarry.sources.sinks import write_report, write_table_once
from quarry.sources.tables import TABLES, read_table

CLEAN_COLUMNS = ["serial_number", "activity_date", "facility_id", "facility_name", "score",
                 "grade", "recorded_at"]


def _inspections(spark, data_dir):
    return read_table(spark, data_dir, "inspections")


# ---------------------------------------------------------------- row counts

def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every project table (repeats and rows with nulls included)."""
    parts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "n_rows") for t in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {t}" for t in TABLES)


# ---------------------------------------------------------- distinct facilities

def distinct_facility_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct facility_id values as stored (null counts as one); report: the count."""
    result = materialize(profile.distinct_count(_inspections(spark, data_dir), "facility_id",
                                                "n_facilities"))
    write_report(result, output_dir(spark, "distinct_facility_count", out),
                 F.col("n_facilities").cast("string"), ["n_facilities"])
    return result


DISTINCT_FACILITY_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_facilities FROM (SELECT DISTINCT facility_id FROM inspections)
"""


# ---------------------------------------------------------- score histogram

def score_histogram_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows per ten-point score bucket (90 and up together); report lines 'label:n'."""
    result = materialize(profile.score_histogram(_inspections(spark, data_dir), "score"))
    write_report(result, output_dir(spark, "score_histogram_report", out),
                 F.concat_ws(":", "label", F.col("n").cast("string")), ["bucket_low"])
    return result


SCORE_HISTOGRAM_REPORT_SQL = """
WITH b AS (SELECT CAST(LEAST(floor(score / 10), 9) AS INT) AS b FROM inspections WHERE score IS NOT NULL)
SELECT CAST(b * 10 AS INT) AS bucket_low,
       CASE WHEN b = 9 THEN '[90,100]' ELSE '[' || (b * 10) || ',' || (b * 10 + 9) || ']' END AS label,
       CAST(count(*) AS BIGINT) AS n
FROM b GROUP BY b
"""


# ---------------------------------------------------------- grade shares

def derived_grade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of scored rows per letter derived from the score bucket (9 -> A)."""
    return profile.derived_grade_share(_inspections(spark, data_dir), "score")


DERIVED_GRADE_SHARE_SQL = """
WITH g AS (SELECT chr(CAST(74 - LEAST(floor(score / 10), 9) AS INT)) AS grade
           FROM inspections WHERE score IS NOT NULL)
SELECT grade, 100.0 * count(*) / (SELECT count(*) FROM g) AS share FROM g GROUP BY grade
"""


def grade_share_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Percent of all rows per stored grade; report lines 'grade:share', valid grades first."""
    result = materialize(profile.grade_share(_inspections(spark, data_dir), "grade"))
    line = F.concat_ws(":", F.coalesce(F.col("grade"), F.lit("None")),
                       F.format_string("%.2f", F.col("share")))
    write_report(result, output_dir(spark, "grade_share_report", out), line,
                 [~F.col("valid"), F.col("grade")])
    return result


GRADE_SHARE_REPORT_SQL = """
SELECT grade, COALESCE(grade >= 'A' AND grade <= 'Z', false) AS valid,
       100.0 * count(*) / (SELECT count(*) FROM inspections) AS share
FROM inspections GROUP BY grade
"""


def grade_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each facility city, percent of its rows per stored grade."""
    return profile.grade_share_within(_inspections(spark, data_dir), "facility_city", "grade")


GRADE_SHARE_BY_CITY_SQL = """
SELECT facility_city, grade,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY facility_city) AS share
FROM inspections GROUP BY facility_city, grade
"""


# ---------------------------------------------------------- facilities

def facilities_without_violations(spark: SparkSession, data_dir: str,
                                  out: str | None = None) -> DataFrame:
    """Distinct inspection facility ids never seen in violations; report: their count."""
    result = materialize(profile.unmatched_keys(
        _inspections(spark, data_dir), read_table(spark, data_dir, "violations"), "facility_id"))
    count = result.agg(F.count(F.lit(1)).alias("n"))
    write_report(count, output_dir(spark, "facilities_without_violations", out),
                 F.col("n").cast("string"), ["n"])
    return result


FACILITIES_WITHOUT_VIOLATIONS_SQL = """
SELECT facility_id FROM inspections EXCEPT SELECT facility_id FROM violations
"""


def facility_inspection_counts(spark: SparkSession, data_dir: str,
                               out: str | None = None) -> DataFrame:
    """Rows per (facility_id, facility_name) as stored; report 'id,name:n' in key order."""
    result = materialize(profile.group_count(_inspections(spark, data_dir),
                                             ["facility_id", "facility_name"]))
    line = F.format_string("%s,%s:%d", F.coalesce("facility_id", F.lit("None")),
                           F.coalesce("facility_name", F.lit("None")), F.col("n"))
    write_report(result, output_dir(spark, "facility_inspection_counts", out), line,
                 ["facility_id", "facility_name"])
    return result


FACILITY_INSPECTION_COUNTS_SQL = """
SELECT facility_id, facility_name, CAST(count(*) AS BIGINT) AS n
FROM inspections GROUP BY facility_id, facility_name
"""


def facility_name_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored facility names with their row count and earliest recorded_at."""
    return profile.value_counts(_inspections(spark, data_dir), "facility_name", "recorded_at",
                                "first_recorded_at")


FACILITY_NAME_VALUE_COUNTS_SQL = """
SELECT facility_name, CAST(count(*) AS BIGINT) AS n, min(recorded_at) AS first_recorded_at
FROM inspections GROUP BY facility_name
"""


def _codes(spark, data_dir):
    # violation_codes is a fixed list of 120 codes: a proven bound for broadcast.
    return F.broadcast(read_table(spark, data_dir, "violation_codes"))


def facility_violation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per violations facility: rows, points of exactly matching codes, unknown-code rows."""
    v = read_table(spark, data_dir, "violations").select("facility_id", "violation_code")
    codes = _codes(spark, data_dir).select("violation_code", F.col("points").alias("code_points"))
    joined = v.join(codes, "violation_code", "left")
    return joined.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("n_violations"),
        F.coalesce(F.sum("code_points"), F.lit(0)).cast("long").alias("total_points"),
        F.count_if(F.col("code_points").isNull()).alias("n_unknown_code"),
    )


FACILITY_VIOLATION_POINTS_SQL = """
SELECT v.facility_id, CAST(count(*) AS BIGINT) AS n_violations,
       CAST(COALESCE(sum(c.points), 0) AS BIGINT) AS total_points,
       CAST(count(*) FILTER (WHERE c.points IS NULL) AS BIGINT) AS n_unknown_code
FROM violations v LEFT JOIN violation_codes c ON v.violation_code = c.violation_code
GROUP BY v.facility_id
"""


# ---------------------------------------------------------- ingestion

def _cleaned_inspections(df: DataFrame) -> DataFrame:
    return df.withColumn("facility_id", clean_id("facility_id")).withColumn(
        "grade", clean_grade("grade"))


def ingest_inspections(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate scores, quarantine failures with a reason, write the distinct clean rows.

    Writes ``<out>/clean`` and ``<out>/quarantine``. A rerun keeps the tables that are
    complete and writes the others anew beside what a stop left (see ``write_table_once``).
    """
    out = output_dir(spark, "ingest_inspections", out)
    tagged = tag_reasons(_inspections(spark, data_dir), [
        ("score_missing", F.col("score").isNull()),
        ("score_out_of_range", ~F.col("score").between(0, 100)),
    ])
    valid, bad = split_valid(tagged)
    clean = _cleaned_inspections(valid).select(*CLEAN_COLUMNS).distinct()
    write_table_once(bad.distinct(), os.path.join(out, "quarantine"))
    return spark.read.parquet(write_table_once(clean, os.path.join(out, "clean")))


INGEST_INSPECTIONS_SQL = """
SELECT DISTINCT serial_number, activity_date,
       upper(regexp_replace(facility_id, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g')) AS facility_id,
       facility_name, score,
       NULLIF(upper(regexp_replace(grade, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g')), '') AS grade,
       recorded_at
FROM inspections WHERE score BETWEEN 0 AND 100
"""


def current_inspections(df: DataFrame) -> DataFrame:
    """Latest version (by recorded_at) of each serial number, ids and grades cleaned."""
    return latest_per_key(_cleaned_inspections(df).select(*CLEAN_COLUMNS), ["serial_number"],
                          ["recorded_at"])


def inspections_current(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upsert every inspection row into the current table keyed by serial_number."""
    target = os.path.join(output_dir(spark, "inspections_current", out), "current")
    merge_latest(_cleaned_inspections(_inspections(spark, data_dir)).select(*CLEAN_COLUMNS),
                 target, ["serial_number"], ["recorded_at"])
    return read_current(spark, target, ["serial_number"], ["recorded_at"])


INSPECTIONS_CURRENT_SQL = """
SELECT serial_number, activity_date,
       upper(regexp_replace(facility_id, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g')) AS facility_id,
       facility_name, score,
       NULLIF(upper(regexp_replace(grade, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g')), '') AS grade,
       recorded_at
FROM inspections
QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY recorded_at DESC) = 1
"""


VIOLATION_COLUMNS = ["serial_number", "activity_date", "facility_id", "violation_code", "points",
                     "violation_status"]


def ingest_violations(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Check violations against inspection serials and the code list; quarantine the rest.

    The serial check is a semi-join against the distinct inspection serials
    (both sides grow with the data, so it shuffles); the code check joins the
    broadcast code list. Missing points come from the code list. The checked rows are
    computed once for both outputs; a rerun into the same folder keeps complete tables.
    """
    out = output_dir(spark, "ingest_violations", out)
    v = (read_table(spark, data_dir, "violations")
         .withColumn("violation_code", clean_id("violation_code"))
         .withColumn("facility_id", clean_id("facility_id")))
    serials = (_inspections(spark, data_dir).select("serial_number").distinct()
               .withColumn("_known_serial", F.lit(True)))
    codes = _codes(spark, data_dir).select("violation_code", F.col("points").alias("_code_points"))
    joined = v.join(serials, "serial_number", "left").join(codes, "violation_code", "left")
    tagged = materialize(tag_reasons(joined, [
        ("unknown_inspection", F.col("_known_serial").isNull()),
        ("unknown_code", F.col("_code_points").isNull()),
    ]))
    valid, bad = split_valid(tagged)
    clean = (valid.withColumn("points", F.coalesce("points", "_code_points"))
             .select(*VIOLATION_COLUMNS).distinct())
    write_table_once(bad.drop("_known_serial", "_code_points").distinct(), os.path.join(out, "quarantine"))
    return spark.read.parquet(write_table_once(clean, os.path.join(out, "clean")))


INGEST_VIOLATIONS_SQL = """
WITH v AS (
  SELECT serial_number, activity_date,
         upper(regexp_replace(facility_id, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g')) AS facility_id,
         upper(regexp_replace(violation_code, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g')) AS violation_code,
         points, violation_status
  FROM violations)
SELECT DISTINCT v.serial_number, v.activity_date, v.facility_id, v.violation_code,
       COALESCE(v.points, c.points) AS points, v.violation_status
FROM v JOIN violation_codes c ON v.violation_code = c.violation_code
WHERE v.serial_number IN (SELECT serial_number FROM inspections)
"""


def inspection_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and count per UTC month of activity date over current versions scored 0..100."""
    current = current_inspections(_inspections(spark, data_dir))
    return (current.filter(F.col("score").between(0, 100))
            .groupBy(utc_month("activity_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_inspections"), F.avg("score").alias("mean_score")))


INSPECTION_MONTHLY_SCORES_SQL = """
WITH cur AS (
  SELECT * FROM inspections
  QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY recorded_at DESC) = 1)
SELECT CAST(date_trunc('month', activity_date AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_inspections, avg(score) AS mean_score
FROM cur WHERE score BETWEEN 0 AND 100 GROUP BY 1
"""


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility's latest score, the change since the one before, and the latest violations.

    Only a facility's last two inspections are ranked and joined with their violation codes.
    """
    scored = materialize(current_inspections(_inspections(spark, data_dir)).filter(F.col("score").between(0, 100)))
    latest_first = Window.partitionBy("facility_id").orderBy(F.desc("activity_date"), F.desc("serial_number"))
    last_two = materialize(scored.withColumn("place", F.row_number().over(latest_first)).filter("place <= 2")
                           .select("facility_id", "serial_number", "activity_date", "score", "place"))
    counts = scored.groupBy("facility_id").agg(F.count(F.lit(1)).alias("n_inspections"))
    last, before = F.col("place") == 1, F.col("place") == 2
    standing = last_two.groupBy("facility_id").agg(
        F.max(F.when(last, F.col("activity_date"))).alias("last_date"), F.max(F.when(last, F.col("score"))).alias("last_score"),
        F.max(F.when(before, F.col("score"))).alias("_score_before"))
    found = (read_table(spark, data_dir, "violations").select("serial_number", clean_id("violation_code").alias("code"))
             .join(last_two, "serial_number").groupBy("facility_id", "code")
             .agg(F.max(last).alias("in_last"), F.max(before).alias("in_before")).filter("in_last"))
    critical = _codes(spark, data_dir).filter("severity = 'critical'").select(F.col("violation_code").alias("code"), "severity")
    codes = found.join(critical, "code", "left").groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("n_codes"), F.count("severity").alias("n_critical"), F.count_if("in_before").alias("n_repeated"))
    return (counts.join(standing, "facility_id").join(codes, "facility_id", "left").select(
        "facility_id", "n_inspections", "last_date", "last_score",
        (F.col("last_score") - F.col("_score_before")).alias("score_change"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_codes", "n_critical", "n_repeated")]))


FACILITY_SCORECARD_SQL = f"""
WITH cur AS (SELECT * FROM ({INSPECTIONS_CURRENT_SQL}) WHERE score BETWEEN 0 AND 100),
r AS (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY activity_date DESC, serial_number DESC) AS place,
             count(*) OVER (PARTITION BY facility_id) AS n FROM cur),
c AS (SELECT DISTINCT serial_number, upper(trim(violation_code, ' \t\n\r\f')) AS code FROM violations)
SELECT a.facility_id, CAST(a.n AS BIGINT) AS n_inspections, a.activity_date AS last_date, a.score AS last_score,
       a.score - b.score AS score_change,
       (SELECT count(*) FROM c WHERE c.serial_number = a.serial_number) AS n_codes,
       (SELECT count(*) FROM c JOIN violation_codes v ON v.violation_code = c.code AND v.severity = 'critical'
        WHERE c.serial_number = a.serial_number) AS n_critical,
       (SELECT count(*) FROM c JOIN c d ON d.code = c.code AND d.serial_number = b.serial_number
        WHERE c.serial_number = a.serial_number) AS n_repeated
FROM r a LEFT JOIN r b ON b.facility_id = a.facility_id AND b.place = 2 WHERE a.place = 1
"""


def monthly_report_restatement(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each month's figures when it ended and now, after late and corrected records.

    Writes the report twice, each time as a version folder below ``out``: first with what
    was known when each month ended, then with today's figures. The last version is the
    report; it holds no line of the one before.
    """
    records = (_inspections(spark, data_dir).select("serial_number", "recorded_at", "activity_date", "score").distinct()
               .withColumn("month", utc_month("activity_date")))
    versions = Window.partitionBy("serial_number").orderBy("recorded_at", "activity_date", "score")
    ended = F.add_months("month", 1)
    replaced = F.lead("recorded_at").over(versions)
    known = records.withColumn("_next", replaced).filter(F.col("score").between(0, 100)).select(
        "month", "score", F.col("_next").isNull().alias("now"),
        ((utc_date("recorded_at") < ended) & F.coalesce(utc_date("_next") >= ended, F.lit(True))).alias("first"))
    result = materialize(known.filter("now or first").groupBy("month").agg(
        F.count_if("first").alias("first_n"), F.avg(F.when(F.col("first"), F.col("score"))).alias("first_mean"),
        F.count_if("now").alias("current_n"), F.avg(F.when(F.col("now"), F.col("score"))).alias("current_mean")))
    folder = output_dir(spark, "monthly_report", out)
    for kind in ("first", "current"):
        line = F.format_string("%s: %d inspections, mean score %.2f", F.col("month").cast("string"),
                               F.col(f"{kind}_n"), F.col(f"{kind}_mean"))
        write_report(result.filter(F.col(f"{kind}_n") > 0), os.path.join(folder, version_name()), line, ["month"])
    return result


MONTHLY_REPORT_RESTATEMENT_SQL = """
WITH r AS (SELECT DISTINCT serial_number, recorded_at, activity_date, score,
                  date_trunc('month', activity_date AT TIME ZONE 'UTC') AS month FROM inspections),
m AS (SELECT DISTINCT month FROM r),
a AS (SELECT m.month, r.score, r.month AS own FROM m JOIN r ON r.recorded_at AT TIME ZONE 'UTC' < m.month + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY m.month, serial_number ORDER BY recorded_at DESC) = 1),
f AS (SELECT month, count(*) AS n, avg(score) AS mean FROM a WHERE own = month AND score BETWEEN 0 AND 100 GROUP BY month),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY recorded_at DESC) = 1),
c AS (SELECT month, count(*) AS n, avg(score) AS mean FROM l WHERE score BETWEEN 0 AND 100 GROUP BY month)
SELECT CAST(month AS DATE) AS month, CAST(COALESCE(f.n, 0) AS BIGINT) AS first_n, f.mean AS first_mean,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS current_n, c.mean AS current_mean
FROM f FULL JOIN c USING (month)
"""
