"""Spot signatures against a plain-Python definition."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quarry.llm import spotsigs

COMMON = {w for words in spotsigs.ANCHORS.values() for w in words.split()}


def spots(text):
    words = re.sub(r"[\W_]+", " ", (text or "").lower()).split()
    found = set()
    for i, word in enumerate(words):
        if word not in COMMON:
            continue
        chain, skipped = [], 0
        for later in words[i + 1:]:
            if later in COMMON:
                skipped += 1
                if skipped > spotsigs.MAX_SKIPPED:
                    break
            else:
                chain.append(later)
                skipped = 0
            if len(chain) == 2:
                found.add((word, *chain))
                break
    return frozenset(found) or frozenset([(" ".join(words),)])


def test_sets_equal_the_definition(spark):
    rng = random.Random(7)
    vocabulary = ["the", "of", "und", "la", "cat", "mat", "Größe", "theme", "offer", "x1", "dog,", "\n"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += [None, "", " . ", "alone", "Alone!", "the " * 30_000 + "end of it all", "the cat sat " * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn(
        "found", spotsigs.signatures(F.col("text"))).withColumn("name", spotsigs.fingerprint(F.col("found")))
    found = {r.id: r for r in rows.collect()}
    sets = {i: spots(t) for i, t in enumerate(texts)}
    for i in sets:
        assert len(found[i].found) == len(sets[i]), texts[i]
        for j in range(i):
            assert (found[i].name == found[j].name) == (sets[i] == sets[j])
    pairs = rows.alias("a").join(rows.alias("b"), F.col("a.id") == F.col("b.id") - 1).select(
        F.col("a.id"), spotsigs.likeness(F.col("a.found"), F.col("b.found")).alias("like")).collect()
    for r in pairs:
        a, b = sets[r.id], sets[r.id + 1]
        exact = len(a & b) / len(a | b)
        assert abs(r.like - exact) < 1e-9 or r.like == 0 and exact < 0.05


def test_near_copies_anywhere_share_a_class(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        base = [rng.choice(["the", "of", "und", *rng.sample(words, 3)]) for _ in range(rng.randrange(10, 90))]
        for _ in range(rng.randrange(1, 6)):
            copy = [rng.choice(words) if rng.random() < 0.08 else w for w in base]
            texts.append(" ".join(copy[:rng.randrange(len(copy) // 2, len(copy) + 1)]))
    texts += [None, "", "alone", "Alone!", texts[0]]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i or None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for least in (0.5, 0.7):
        found = {r.doc_id or 0: r.class_id for r in spotsigs.similar_documents(docs, least=least).collect()}
        sets, group = [spots(t) for t in texts], list(range(len(texts)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if len(a & b) >= least * len(a | b) - 1e-9:
                    group = [group[j] if g == group[i] else g for g in group]
        assert len(found) == len(texts) > len(set(group)) > 10
        assert len(set(zip(group, (found[i] for i in range(len(texts)))))) == len(set(group)) == len(set(found.values()))
    assert spotsigs.similar_documents(docs.limit(0)).count() == 0
