"""Inspection and violation jobs against result SQL, plus small exact cases."""

from __future__ import annotations

import pytest

from quarry.plans import inspections as q
from tests.oracle import duck, normalize, read_report, rows_of

TABLES = ["inspections", "violations", "violation_codes", "ratings", "movies", "web_links",
          "friendships", "game_catalogue"]

CASES = [
    (q.table_row_counts, q.TABLE_ROW_COUNTS_SQL),
    (q.distinct_facility_count, q.DISTINCT_FACILITY_COUNT_SQL),
    (q.score_histogram_report, q.SCORE_HISTOGRAM_REPORT_SQL),
    (q.derived_grade_share, q.DERIVED_GRADE_SHARE_SQL),
    (q.grade_share_report, q.GRADE_SHARE_REPORT_SQL),
    (q.grade_share_by_city, q.GRADE_SHARE_BY_CITY_SQL),
    (q.facilities_without_violations, q.FACILITIES_WITHOUT_VIOLATIONS_SQL),
    (q.facility_inspection_counts, q.FACILITY_INSPECTION_COUNTS_SQL),
    (q.facility_name_value_counts, q.FACILITY_NAME_VALUE_COUNTS_SQL),
    (q.facility_violation_points, q.FACILITY_VIOLATION_POINTS_SQL),
    (q.ingest_inspections, q.INGEST_INSPECTIONS_SQL),
    (q.inspections_current, q.INSPECTIONS_CURRENT_SQL),
    (q.ingest_violations, q.INGEST_VIOLATIONS_SQL),
    (q.inspection_monthly_scores, q.INSPECTION_MONTHLY_SCORES_SQL),
    (q.facility_scorecard, q.FACILITY_SCORECARD_SQL),
    (q.monthly_report_restatement, q.MONTHLY_REPORT_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert rows_of(job(spark, data_dir)) == normalize(duck(data_dir, sql, TABLES))


def test_histogram_and_derived_grades_small(spark, scratch):
    df = spark.createDataFrame([(s,) for s in [69, 70, 89, 90, 100]], "score int")
    from quarry.operators import profile
    hist = {r.label: r.n for r in profile.score_histogram(df, "score").collect()}
    assert hist == {"[60,69]": 1, "[70,79]": 1, "[80,89]": 1, "[90,100]": 2}
    shares = {r.grade: r.share for r in profile.derived_grade_share(df, "score").collect()}
    assert shares == {"A": 40.0, "B": 20.0, "C": 20.0, "D": 20.0}
    neg = spark.createDataFrame([(-5,), (150,)], "score int")
    assert sorted(r.label for r in profile.score_histogram(neg, "score").collect()) == [
        "[-10,-1]", "[90,100]"]


def test_grade_validity(spark):
    from quarry.operators import profile
    df = spark.createDataFrame([(g,) for g in ["A", "AB", "ZA", "a", " ", "9", None, "A"]],
                               "grade string")
    got = {r.grade: (r.valid, r.share) for r in profile.grade_share(df, "grade").collect()}
    assert got["A"] == (True, 25.0)
    assert got["AB"][0] is True and got["ZA"][0] is False
    assert got[None][0] is False and got["a"][0] is False and got["9"][0] is False
    assert abs(sum(v[1] for v in got.values()) - 100.0) < 1e-9


def test_reports_written(spark, sf001, scratch):
    q.score_histogram_report(spark, sf001, out=f"{scratch}/hist")
    lines = read_report(f"{scratch}/hist")
    assert lines and all(":" in ln for ln in lines)
    lows = [int(ln.split(",")[0][1:]) for ln in lines]
    assert lows == sorted(lows)
    q.grade_share_report(spark, sf001, out=f"{scratch}/grades")
    lines = read_report(f"{scratch}/grades")
    grades = [ln.rsplit(":", 1)[0] for ln in lines]
    valid = [g for g in grades if "A" <= g <= "Z" and g != "None"]
    assert grades[: len(valid)] == sorted(valid)
    n = q.facilities_without_violations(spark, sf001, out=f"{scratch}/nofac").count()
    assert read_report(f"{scratch}/nofac") == [str(n)]


def test_ingest_quarantine_accounts_for_rows(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    clean = q.ingest_inspections(spark, data_dir, out=scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "score_missing", "score_out_of_range"}
    assert bad.filter("score between 0 and 100").count() == 0
    assert clean.filter("score is null or score < 0 or score > 100").count() == 0


def test_csv_keeps_padding_quotes_and_backslashes(spark, scratch):
    from quarry.sources.sinks import write_csv
    from quarry.sources.text import read_csv

    names = [' "Deluxe" \\ Edition ', "a,b", "plain", "tab\t"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    write_csv(df, f"{scratch}/out")
    assert sorted(r.name for r in read_csv(spark, f"{scratch}/out", df.schema).collect()) == sorted(names)


def test_ingest_resumes_in_the_same_folder(spark, sf0001, scratch):
    from quarry.plans.inspections import ingest_inspections

    first = ingest_inspections(spark, sf0001, out=f"{scratch}/out")
    rows = first.count()
    assert ingest_inspections(spark, sf0001, out=f"{scratch}/out").count() == rows > 0


@pytest.mark.parametrize("ingest", [q.ingest_inspections, q.ingest_violations])
def test_ingest_after_a_stop_between_committed_files(spark, sf0001, scratch, ingest):
    import os
    import shutil

    rows = rows_of(ingest(spark, sf0001, out=f"{scratch}/whole"))
    for name in ("clean", "quarantine"):
        os.makedirs(f"{scratch}/stopped/{name}")
        part = next(f for f in os.listdir(f"{scratch}/whole/{name}") if f.startswith("part-"))
        shutil.copy(f"{scratch}/whole/{name}/{part}", f"{scratch}/stopped/{name}")
    for _ in range(2):
        assert rows_of(ingest(spark, sf0001, out=f"{scratch}/stopped")) == rows
    assert sorted(os.listdir(f"{scratch}/stopped")) == ["clean", "clean-2", "quarantine", "quarantine-2"]


def test_restated_report_has_no_old_line(spark, scratch):
    import os

    day = "timestamp '2016-{} 12:00:00'".format
    rows = [("A", "01-30", "01-31", 90), ("A", "01-30", "02-05", 70), ("B", "01-31", "02-02", 100)]
    table = " union all ".join(f"select '{n}' serial_number, {day(a)} activity_date, {day(r)} recorded_at, {s} score"
                               for n, a, r, s in rows)
    spark.sql(table).write.parquet(f"{scratch}/inspections.parquet")
    found = q.monthly_report_restatement(spark, scratch, out=f"{scratch}/report").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 90.0, 2, 85.0)]
    first, current = sorted(os.listdir(f"{scratch}/report"))
    assert read_report(f"{scratch}/report/{first}") == ["2016-01-01: 1 inspections, mean score 90.00"]
    assert read_report(f"{scratch}/report/{current}") == ["2016-01-01: 2 inspections, mean score 85.00"]
