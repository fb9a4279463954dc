"""Ranked search against a version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(SMALL))


def every_score(docs, items, k):
    own = [(name, Counter(terms(text))) for name, text in docs]
    n, total = sum(1 for _, c in own if c), sum(c.total() for _, c in own)
    holding = Counter(t for _, c in own for t in c)
    out = []
    for item, text in items:
        scored = []
        for name, c in own:
            score = 0
            for t in terms(text):
                if t in c:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                    m = 25 + 75 * c.total() * n // total
                    score += w * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, name is None, name or 0))
        out += [(item, rank, None if null else name, -score)
                for rank, (score, null, name) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_terms_of_odd_texts():
    for text in (None, "", "A-b_C9 É漢 ß\x00z\x7fİ", "  ", "é" * 5):
        assert ranking.terms_of(None if text is None else text.encode()) == [t.encode() for t in terms(text)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_scoring_everything(spark, monkeypatch, seed):
    monkeypatch.setattr(ranking, "GROUP_ITEMS", 7)
    rng = random.Random(seed)
    words = [f"W{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]

    def text(n):
        return " ".join(rng.choices(words, weights, k=rng.randrange(1, n)))

    docs = [(i, text(60)) for i in range(400)]
    docs += [(1000 + i, docs[i % 5][1]) for i in range(40)] + [(7, docs[7][1]), (None, text(30)), (None, None), (5000, "")]
    docs.append((6000, text(20_000)))
    items = [(i, text(12)) for i in range(20)] + [(50, None), (51, "nowhere"), (52, docs[3][1]), (53, "w1 w1 w1 W0")]
    rng.shuffle(docs)
    found = ranking.best_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string").repartition(3),
        spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, score int"), k=5)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(every_score(docs, items, 5), key=repr)


def test_blocks_rule_out_only_what_is_below():
    rng = np.random.default_rng(3)
    values = (rng.random((500, 40)) < 0.2) * rng.integers(1, 10 ** 6, (500, 40)).astype(np.float32)
    counts = [Counter(rng.integers(0, 40, 6).tolist()) for _ in range(9)]
    group = ranking.group_items(counts, np.arange(1, 41) * 100)[0]
    values = values[:, group.terms]
    values = values[ranking.by_likeness(values)]
    scores = values.astype(np.int64) @ group.weights
    least = np.sort(scores, axis=0)[-3]
    wanted = ranking.candidates(values, group, least)
    assert wanted[scores >= least].all() and not wanted[scores == 0].any()
    assert wanted.mean() < 0.5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.best_documents(docs, items).count() == 0
    assert ranking.best_documents(items.toDF("doc_id", "text"), items.limit(0)).count() == 0
