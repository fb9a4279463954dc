"""CSV and JSON exports of the store catalogue, and titles resolved from its listings."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from quarry.plans import games
from quarry.sources.sinks import write_csv
from quarry.sources.tables import SCHEMAS
from quarry.sources.text import import_csv, read_csv
from tests.brute import token_key
from tests.oracle import read_report

# Made-up texts that CSV files tend to damage.
TEXTS = [None, "", " ", "a\nb", "a\r\nb\r", '"', '""', 'say ""hi"", ok', "a,b", "\\", '\\"', "\ttab\t", " é ", "null", "漢字 x", ","]


def test_csv_gives_every_text_back(spark, scratch):
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in TEXTS for b in TEXTS)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    write_csv(df.repartition(3), f"{scratch}/texts")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/texts", df.schema).collect())) == rows


def test_import_drops_only_headers_and_leftovers(spark, scratch):
    head = "app_id,name,developer,release_date,price,about,title_ref"
    files = {
        "a.csv": [head, '1,"A, B",x,2016-02-29,1.5,"two\nlines",7', head, "total", "2,only two", '"one, field"'],
        "b.csv": [head, '3,"",,,,,', '4,app_id,developer,,,"say ""hi"" \\",8', ""],
    }
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    found = import_csv(spark, scratch, SCHEMAS["game_catalogue"])
    assert found.schema == SCHEMAS["game_catalogue"]
    rows = {r.app_id: tuple(r)[1:] for r in found.collect()}
    assert rows.keys() == {1, 2, 3, 4}
    assert rows[1][0] == "A, B" and rows[1][2].isoformat() == "2016-02-29" and rows[1][3:] == (1.5, "two\nlines", 7)
    assert rows[2] == ("only two", None, None, None, None, None)
    assert rows[3] == ("", None, None, None, None, None)
    assert rows[4] == ("app_id", "developer", None, None, 'say "hi" \\', 8)


def test_curated_lines(spark, scratch):
    docs = [{"title_ref": 1, "canonical": "Fox", "choices": [{"name": "FOX", "n": 1}, {"name": "Fox", "n": 3}, {"name": "A\tfox ", "n": 1}]},
            {"title_ref": 2, "canonical": None, "choices": []}, {"title_ref": 3, "canonical": "Elk", "choices": [{"name": "Elk", "n": 2}]}]
    with open(f"{scratch}/titles.json", "w", encoding="utf-8") as f:
        f.writelines(json.dumps(d) + "\n" for d in docs)
    out = f"{scratch}/report"
    found = games.curated_cluster_lines(spark, f"{scratch}/titles.json", out)
    lines = {1: "Fox:Fox(3),A\tfox (1),FOX(1)", 3: "Elk:Elk(2)"}
    assert {r.title_ref: r.line for r in found.collect()} == lines
    assert read_report(out) == [lines[3], lines[1]]


def titles_by_comparing_all(rows, threshold=0.8):
    """Listings joined one by one: equal keys, or texts alike."""
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}

    title = {r["app_id"]: r["app_id"] for r in rows}

    def top(i):
        while title[i] != i:
            i = title[i]
        return i

    sets = {r["app_id"]: shingles(r["about"]) for r in rows}
    for a in rows:
        for b in rows:
            i, j = a["app_id"], b["app_id"]
            if i < j and top(i) != top(j):
                key = token_key(a["name"] or "")
                both = len(sets[i] & sets[j])
                if key and a["name"] and b["name"] and key == token_key(b["name"]) or (
                        both and both >= threshold * len(sets[i] | sets[j])):
                    title[max(top(i), top(j))] = min(top(i), top(j))
    return {i: top(i) for i in title}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_titles_equal_comparing_all_listings(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = pq.read_table(f"{data_dir}/game_catalogue.parquet", columns=["app_id", "name", "about"]).to_pylist()
    found = {r.app_id: r for r in games.game_title_resolution(spark, data_dir).collect()}
    assert {i: r.title_id for i, r in found.items()} == titles_by_comparing_all(rows)
    names = defaultdict(Counter)
    for row in rows:
        if row["name"] is not None:
            names[found[row["app_id"]].title_id][row["name"]] += 1
    for r in found.values():
        own = names[r.title_id]
        assert r.canonical == (min(own, key=lambda n, own=own: (-own[n], n.encode())) if own else None)
