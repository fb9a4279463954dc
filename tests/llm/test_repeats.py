"""Runs of words against every stretch compared word by word."""

from __future__ import annotations

import random

import pytest

from quarry.llm.repeats import collapsed, find_runs, periodic_runs


def every_run(words, min_words, min_periods):
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            own = words[start:start + length]
            if end > start and length >= max(min_words, min_periods * period) and not any(
                    own[p:] == own[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randrange(5)):
        unit = [rng.choice([b"a", b"b", b"c"][:rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 7))]
        words += unit * rng.randrange(1, 9) + unit[:rng.randrange(len(unit) + 1)]
    return words


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (1, 3)])
def test_equals_comparing_all_words(limits):
    rng = random.Random(4)
    for _ in range(400):
        texts = [repetitive(rng) for _ in range(rng.randrange(5))]
        assert find_runs(texts, *limits) == [every_run(words, *limits) for words in texts]


def test_a_very_long_run():
    assert find_runs([[b"x", b"y"] * 100_000]) == [[(0, 200_000, 2)]]


def test_collapsing_keeps_the_first_period():
    words = b"see a b a b a b a b end".split()
    assert collapsed(words, find_runs([words])[0]) == b"see a b end"


def test_rows_without_words_and_repeated_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, " \t\n ", 0), (None, "la " * 7, 0), (4, "é x\x0b\x0cé  y", 0), (4, "é x\x0b\x0cé  y", 0)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.text) for r in found)) == [
        (0, [(0, 7, 1)], "la"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "é x é y"), (4, [], "é x é y")]
    assert periodic_runs(spark.createDataFrame([], "doc_id string, text string")).count() == 0
