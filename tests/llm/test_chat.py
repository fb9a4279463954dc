"""Formatted conversations: exact round trips of turns. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import chat

PIECES = ["[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "</s>", "<s>", "\\", "[", "<", " ", "a", "\n", "/INST]", "s>", "é"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=7).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", ""]), TEXTS), TEXTS), max_size=5))
def test_turns_come_back(turns):
    assert list(chat.turns_of("".join(chat.format_turn(*t) for t in turns))) == turns


def test_only_conflicts_are_escaped():
    assert chat.format_turn("user", "a [b] </p>") == "[INST] a [b] </p> [/INST]"
    assert chat.format_turn("assistant", "</s>") == "<\\/s></s>"
    assert chat.format_turn("assistant", "<\\/s>") == "<\\\\/s></s>"


@pytest.mark.parametrize("broken", ["[INST] open", "x", "[INST] a</s>", "[INST][/INST]", "[ROLE]a</s>", "[/INST]"])
def test_texts_outside_the_grammar(broken):
    with pytest.raises(ValueError):
        list(chat.turns_of(broken))


@pytest.mark.parametrize("part_chars", [chat.PART_CHARS, 40])
def test_digests_of_whole_tables(spark, scratch, part_chars):
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]),
             rng.choice([None, "", "</s>[INST] ok [/INST]", "so " * rng.randrange(9)]))
            for c in [*range(40), None] for t in range(rng.randrange(1, 6))]
    # One conversation holds a third of all rows; some rows repeat, some have no place.
    rows += [(3, t, "assistant", f"say {t}") for t in range(60)] + rows[:5] + [(4, None, "user", "first")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string")
    path = f"{scratch}/formatted"
    chat.format_conversations(turns.repartition(4), part_chars=part_chars).write.parquet(path)
    found = {r.conv_id: r for r in chat.conversation_digests(spark.read.parquet(path)).collect()}
    assert len(found) == 41
    for name, row in found.items():
        own = sorted((r[1:] for r in rows if r[0] == name), key=lambda r: [(x is not None, x or 0 if x is None else x) for x in r])
        text = "".join(f"{role or ''}\n{said or ''}\n" for _, role, said in own)
        said = "".join(t or "" for _, role, t in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(text.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(none)).count() == 0
