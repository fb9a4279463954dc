"""Token files: ids against the tokenizer itself, and exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import tokens

SPEC = tokens.tokenizer_spec()
PLAIN = Tokenizer.from_str(SPEC)
WORDS = tokens.Encoder(SPEC)


def ids(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'st \n\t  é漢1.!<|>🙂\x1c"), max_size=14), max_size=4))
def test_words_give_the_ids_of_whole_texts(texts):
    found = WORDS.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [ids(t) for t in texts]


def test_a_full_memory_keeps_ids_right():
    small = tokens.Encoder(SPEC, cached_words=3)
    for i in range(8):
        texts = [f"it's the word{i} of {i}", f"the word{i - 1} again\n", ""]
        assert [np.frombuffer(x, "<u4").tolist() for x in small.encode(texts)] == [ids(t) for t in texts]
        assert "the" in small.words


def test_ids_of_common_shapes():
    for text in ("it's we'll", " lead", "trail ", "a  b", "a \n b", "<|endoftext|> x", "x" * 3000, "", None):
        assert np.frombuffer(WORDS.encode([text])[0], "<u4").tolist() == ids(text)


def test_added_tokens_keep_their_id():
    texts = ["a <|endoftext|> b", "a<|endoftext|>", "<|endoftext|><|endoftext|>  b", "a <|endoftext> b"]
    found = [np.frombuffer(x, "<u4").tolist() for x in WORDS.encode(texts)]
    assert found == [ids(t) for t in texts]
    assert found[0] == [64, 220, 50256, 275] and [x.count(50256) for x in found] == [1, 1, 2, 0]


def test_files_round_trip(spark, scratch):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["the", "Ünder", "x1,", "\n"]) for _ in range(rng.randrange(50))), 0)
            for i in rng.sample(range(10_000), 300)]
    rows += [(20_000, None, 0), (20_001, "", 0), (20_002, "long words " * 30_000, 0), (None, "no id", 0),
             (20_001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    files = tokens.write_token_files(docs, os.path.join(scratch, "out"), SPEC)
    found = tokens.read_token_files(files).orderBy("start").collect()
    expected = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    start = 0
    for r, (i, text) in zip(found, expected, strict=True):
        assert (r.id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (i, start, [*ids(text), 2])
        start += len(r.ids) // 4
    listed = files.orderBy("file").collect()
    assert sum(f.tokens for f in listed) == start
    some = [r for r in found if r.id and r.id % 7 == 0]
    picked = [x for f in listed for x in tokens.read_documents(f.path, [r.id for r in some])]
    assert [(i, x) for i, _, x in picked] == [(r.id, r.ids) for r in some]
    assert zlib.crc32(found[0].ids) == zlib.crc32(np.array([*ids("no id"), 2], "<u4").tobytes())


def test_damage_is_found(spark, scratch):
    docs = spark.createDataFrame([(1, "some words to keep")], "doc_id long, text string")
    path = tokens.write_token_files(docs, os.path.join(scratch, "out"), SPEC).first().path
    data = bytearray(open(path, "rb").read())
    data[12] ^= 1  # made up for the test: a flipped bit among the ids
    with open(path, "wb") as f:
        f.write(data)
    with pytest.raises(ValueError, match="damaged"):
        list(tokens.read_documents(path))


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = tokens.write_token_files(docs, os.path.join(scratch, "out"), SPEC)
    assert tokens.read_token_files(files).count() == 0
