"""Toxicity, quality, line removal and decontamination on small tables made for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import decontaminate, lines, quality, toxicity

RNG = random.Random(8)
WORDS = ["".join(RNG.choice("bdfgklmnprst") + RNG.choice("aeiou") for _ in range(RNG.randrange(1, 4)))
         for _ in range(600)]


def prose(n, rng):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_toxicity_on_held_out_rows(spark):
    rng, rows = random.Random(1), []
    for i in range(900):
        toxic = i % 4 == 0
        text = prose(rng.randrange(20, 120), rng).split(" ")
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["grumf", "grumfing", "blarg", "SNORK!"]))  # made-up insults
        rows.append((i, " ".join(text), int(toxic), 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = toxicity.fit(docs, docs.filter("doc_id < 600"))
    assert 0 < len(model[0]) < 2000
    odd = spark.createDataFrame([(None, None, 0, 0.0), (5000, "", 0, 0.0), (5001, "ok " * 60_000, 0, 0.0)], docs.schema)
    found = toxicity.score(docs.filter("doc_id >= 600").union(odd), model).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 303 and all(0 <= s <= 1 for s in scores.values())
    good = sum((scores[i] >= 0.7) == (i % 4 == 0) for i in range(600, 900))
    assert good >= 290


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, toxic int")
    assert toxicity.score(docs, toxicity.fit(docs, docs)).first().score == 0.5


def test_quality_uses_text_and_section(spark):
    rng, rows = random.Random(2), []
    for i in range(1500):
        bad = i % 3 == 0
        text = " ".join(rng.choice(WORDS) + "%%%" for _ in range(40)) if bad else prose(40, rng)
        rows.append((i, text, ["a", "b", None][i % 3], "x", None if i > 900 else int(not bad), 1.5))
    rows += [(2000, None, "b", "x", None, 0.0), (2001, "", "lone", None, None, 0.0), (2002, prose(20_000, rng), "b", "y", None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int, rate double")
    found = {r.doc_id: r._quality for r in quality.score(docs, docs, F.col("source"), F.col("lang")).collect()}
    assert len(found) == len(rows)
    assert all((found[i].quality >= 0.5) == (i % 3 != 0) for i in range(901, 1500))
    assert found[0].section_rate < 0.2 < 0.8 < found[1].section_rate
    assert abs(found[2001].section_rate - 2 / 3) < 0.2
    kept = quality.good_documents(docs, docs, F.col("source"), F.col("lang"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, q in found.items() if q.quality >= 0.5}


def test_quality_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, quality int")
    assert quality.score(docs, docs, F.col("source"), F.lit(None)).count() == 0


def plain_removal(rows, share, least):
    """Line removal by direct counting."""
    out = []
    for _, text, site in rows:
        pages = {t for _, t, s in rows if s == site and t is not None}
        kept = []
        for line in (text or "").split("\n"):
            n = sum(line.strip(" ") in {x.strip(" ") for x in p.split("\n")} for p in pages)
            if not line.strip(" ") or n < least or n <= share * len(pages):
                kept.append(line)
        out.append("\n".join(kept) if any(x.strip(" ") for x in kept) else text)
    return out


def test_line_removal_equals_direct_counts(spark):
    rng, rows = random.Random(3), []
    for i in range(160):
        body = [prose(5, rng) for _ in range(rng.randrange(1, 5))]
        if i % 2:
            body.insert(rng.randrange(len(body) + 1), " menu home about ")
        if i % 5 == 0:
            body.append("shared notice")
        rows.append((i, "\n".join(body), ["a", "b", None][i % 3]))
    rows += [(900 + i, "one page\ncopied often", "a") for i in range(40)]
    rows += [(990, None, "a"), (991, "", "b"), (992, "menu home about", "a"), (993, "\n\n", None), (994, "x", "lone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = lines.remove_boilerplate(docs.withColumn("site", F.lit(1)), F.col("source"), min_pages=5)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert len(texts) == len(rows) and found.columns == ["doc_id", "text", "source", "site"]
    assert [texts[r[0]] for r in rows] == plain_removal(rows, 0.1, 5)
    assert "menu" not in texts[1] and texts[900] == "one page\ncopied often"


def test_small_sites_lose_repeated_lines(spark):
    rows = [(10 * n + i, f"menu\nown {n} {i}", f"site{n}") for n in (1, 2, 3, 9) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in lines.remove_boilerplate(docs, docs["source"]).collect()}
    assert found == {i: text if site == "site1" else text[5:] for i, text, site in rows}


def plain_alignment(item, passage):
    """Smith-Waterman by its definition."""
    h = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            h[i, j] = max(0, h[i - 1, j - 1] + (2 if a == b else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
    return h.max() / (2 * len(item))


def test_alignment_equals_the_definition():
    rng = np.random.default_rng(4)
    for _ in range(60):
        item, passage = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(1, 20))
        assert decontaminate.align(item, passage)[0] == plain_alignment(item, passage)


def test_copies_of_items_are_found(spark):
    rng = random.Random(5)
    items = [(i, prose(30, rng)) for i in range(12)] + [(50, None), (51, "too short"), (3, None)]
    rows = []
    for i in range(200):
        words = prose(rng.randrange(5, 200), rng).split(" ")
        if i < 100:
            copy = items[i % 10][1].upper().split(" ")
            for _ in range(i // 25):
                copy[rng.randrange(30)] = "changed"
            at = rng.randrange(len(words))
            words[at:at] = copy
        rows.append((i, ", ".join(words), 1))
    rows += [(900, None, 1), (901, "", 1), (None, items[11][1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (20_000, 4):
        found = decontaminate.contaminated(docs, bench, block_items=block).collect()
        assert sorted((r.doc_id or -1, r.item_id) for r in found) == sorted(
            [(i or -1, i % 10) for i in range(100)] + [(-1, 11)])
        for r in found:
            words = decontaminate.words_of(rows[r.doc_id][1] if r.doc_id is not None else items[11][1])
            part, item = words[r.first_word:r.end_word], items[r.item_id][1].split(" ")
            assert part[0] in item and part[-1] in item and 20 <= len(part) <= 33
    assert decontaminate.contaminated(docs.limit(0), bench).count() == 0
    assert decontaminate.contaminated(docs, bench.limit(0)).count() == 0


def test_edited_copies_are_found_beside_exact_ones(spark):
    rng = random.Random(11)
    items = [(i, prose(40, rng)) for i in range(20)]
    rows = []
    for i, text in items:
        edited = text.split(" ")
        for k in range(7):
            edited[3 + 5 * k + k // 2] = "changed"
        rows.append((i, f"{prose(30, rng)} {' '.join(edited)} {prose(30, rng)}"))
        if i % 2:
            rows.append((100 + i, f"{prose(30, rng)} {text}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((i, i % 100) for i, _ in rows)
    assert all(r.score == 1 if r.doc_id >= 100 else 0.7 <= r.score < 0.8 for r in found)


def test_search_equals_aligning_everything():
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(40)]
    for _ in range(30):
        items = {k: rng.choices(vocabulary, k=rng.choice([1, 3, 5, 6, 12, 30])) for k in range(8)}
        index = decontaminate.Items(items)
        index.index(np.array([rng.randrange(50) for _ in range(len(index.ids) + 1)]))
        for _ in range(12):
            text = rng.choices(vocabulary, k=rng.randrange(30))
            for k in rng.sample(range(8), 2):
                for word in items[k]:
                    # Words of a copy are missing, changed or followed by another now and then.
                    text += rng.choices([[word], [], ["other"], [word, "more"]], [12, 1, 1, 2])[0]
            line = index.line(" ".join(text))
            want = {k for k, own in index.words.items()
                    if decontaminate.align(own, line)[0] >= (0.7 if len(own) >= 5 else 1)}
            assert {k for k, *_ in index.matches(" ".join(text))} == want


def test_extra_and_changed_words(spark):
    rng = random.Random(13)
    long, short = prose(30, rng), "one two three four five"
    words = long.split(" ")
    spaced = " ".join(w + (" extra" if i % 2 else "") for i, w in enumerate(words))
    docs = spark.createDataFrame([(1, spaced), (2, "a one two changed four five b"), (3, "see four words")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, long), (2, short), (3, "four words")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.contaminated(docs, bench).collect()}
    assert {i: r.item_id for i, r in found.items()} == {1: 1, 2: 2, 3: 3} and found[2].score == 0.7
