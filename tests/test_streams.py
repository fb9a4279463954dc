"""Stream-fed jobs: files arrive in two waves with a restart in between.

Every case drains the first wave, stops, then drains the second wave from the
same output folder, and finally reruns with nothing new. The result must equal
a plain-Python computation over all rows, with no row lost or written twice.
"""

from __future__ import annotations

import datetime as dt
import os
from quarry.sources.tables import SCHEMAS
from quarry.streaming import inspections as insp_stream

T0 = dt.datetime(2016, 3, 1, 12, 0, 0)

# Made-up ratings rows: valid half stars, exact repeats (also across waves),
# null, zero and out-of-range ratings, a re-rating, and a row far behind its
# neighbours in time.
WAVE_1 = [
    [(1, 10, 4.0, T0), (1, 10, 4.0, T0), (2, 10, 3.5, T0), (2, 11, None, T0)],
    [(3, 11, 0.0, T0), (3, 12, 5.0, T0 + dt.timedelta(days=1)), (4, 10, 10.0, T0)],
]
WAVE_2 = [
    [(1, 10, 4.0, T0), (1, 10, 2.5, T0 + dt.timedelta(days=2)), (5, 12, 0.5, T0)],
    [(6, 13, 1.0, T0 - dt.timedelta(days=400)), (2, 10, 3.5, T0), (7, 10, 4.25, T0)],
]


def _write_files(spark, folder, batches, schema, start):
    for i, rows in enumerate(batches, start):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:03d}"))


def _valid(r):
    return r[2] is not None and 0.5 <= r[2] <= 5.0 and (r[2] * 2) == int(r[2] * 2)


def _all_ratings():
    return [r for batch in WAVE_1 + WAVE_2 for r in batch]


def _drain_in_two_waves(spark, scratch, run):
    source = os.path.join(scratch, "incoming")
    out = os.path.join(scratch, "out")
    _write_files(spark, source, WAVE_1, SCHEMAS["ratings"], 0)
    run(source, out)
    _write_files(spark, source, WAVE_2, SCHEMAS["ratings"], len(WAVE_1))
    run(source, out)
    return run(source, out)


def _inspection(serial, recorded, score, grade, facility=" fa0000001 "):
    return (serial, T0, "Cafe", score, grade, 1, "ROUTINE", "OW1", "Owner", "ACTIVE", facility,
            "1 Main St", "TOWN", "90001", recorded)


def test_inspection_upsert_keeps_latest_across_restart(spark, scratch):
    # Made-up inspection records: a re-sent serial with a newer version that
    # arrives before an older one, an exact repeat, and a blank grade.
    later = T0 + dt.timedelta(days=30)
    wave_1 = [[_inspection("DA1", later, 95, "a "), _inspection("DA2", T0, 80, " ")]]
    wave_2 = [[_inspection("DA1", T0, 70, "C"), _inspection("DA2", T0, 80, " "),
               _inspection("DA3", T0, None, None)]]
    source = os.path.join(scratch, "incoming")
    out = os.path.join(scratch, "out")
    schema = SCHEMAS["inspections"]
    _write_files(spark, source, wave_1, schema, 0)
    insp_stream.upsert_inspections(spark, source + "/*", out, max_files_per_trigger=1)
    _write_files(spark, source, wave_2, schema, 1)
    insp_stream.upsert_inspections(spark, source + "/*", out, max_files_per_trigger=1)
    result = insp_stream.upsert_inspections(spark, source + "/*", out, max_files_per_trigger=1)
    got = {r.serial_number: (r.score, r.grade, r.facility_id, r.recorded_at) for r in result.collect()}
    assert got == {
        "DA1": (95, "A", "FA0000001", later),
        "DA2": (80, None, "FA0000001", T0),
        "DA3": (None, None, "FA0000001", T0),
    }
