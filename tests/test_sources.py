"""Text readers, each on small files that the test writes."""

from __future__ import annotations

import json

import pytest

from quarry.sources import text


def _file(scratch, name, content):
    path = f"{scratch}/{name}"
    with open(path, "w", encoding="utf-8") as out:
        out.write(content)
    return path


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_csv_with_quotes_and_commas(spark, scratch):
    path = _file(scratch, "a.csv", 'id,name\n1,"Joe ""J"" Doe, Inc"\n2,\n')
    assert _rows(text.read_csv(spark, path)) == [("1", 'Joe "J" Doe, Inc'), ("2", None)]
    assert _rows(text.read_csv(spark, path, "id int, name string"))[0][0] == 1


@pytest.mark.parametrize("sep", [",", "|", "::", "."])
def test_delimited_lines_split_on_the_text_itself(spark, scratch, sep):
    lines = [["user", "movie"], ["1", "2", "ignored"], ["short"], ["3", ""]]
    path = _file(scratch, "d.txt", "\n".join(sep.join(p) for p in lines))
    assert _rows(text.read_delimited(spark, path, ["user", "movie"], sep)) == [("1", "2"), ("3", "")]


def test_lines_with_positions(spark, scratch):
    path = _file(scratch, "l.txt", "b\n\na\n")
    assert _rows(text.read_lines(spark, path)) == [("b",), ("",), ("a",)]
    assert _rows(text.read_lines(spark, path, with_index=True)) == [("b", 0), ("", 1), ("a", 2)]


def test_edges_skip_blank_lines(spark, scratch):
    path = _file(scratch, "e.txt", "1 2\n\n 3\t4 \nalone\n")
    assert _rows(text.read_edges(spark, path)) == [("1", "2"), ("3", "4")]


def test_clusters_are_flattened(spark, scratch):
    doc = {"clusters": [{"value": "CAFE", "choices": [{"v": "CAFE", "c": 3}, {"v": "Cafe", "c": 1}]},
                        {"value": "BAR", "choices": [{"v": "BAR", "c": 2}]}]}
    found = text.read_clusters(spark, _file(scratch, "c.json", json.dumps(doc)))
    assert found.columns == ["cluster_id", "canonical", "name", "n"]
    assert _rows(found) == [(0, "CAFE", "CAFE", 3), (0, "CAFE", "Cafe", 1), (1, "BAR", "BAR", 2)]


def test_edge_lists_of_both_graphs(spark, scratch):
    from quarry.plans import links

    # Made-up lines: mixed separators, one field alone, repeats, and a handle with a space at its end.
    for name, text in {"links": "1 \t 2\n2\t1\n1 2\n3\n4 \n5 5\n\n", "friends": "b,a\na,b\na ,a\nc\nd,d\n"}.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    found = links.import_edge_lists(spark, f"{scratch}/links", f"{scratch}/friends", f"{scratch}/edges")
    assert sorted(map(tuple, found.collect())) == [
        ("friends", "a", "a "), ("friends", "a", "b"), ("links", "1", "2"), ("links", "2", "1"), ("links", "5", "5")]
