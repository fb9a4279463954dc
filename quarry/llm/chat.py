"""Conversations as training text that parses back to exactly the turns it was made from.

The text of a conversation is its turns in a row:

    [INST] what the user said [/INST]what the assistant said</s>[ROLE]name[/ROLE]what others said</s>

``turns_of`` is the grammar: it reads a text from left to right and accepts a control
string only where a turn opens or closes. A turn is rendered, parsed again and compared
with its source. Where they differ, its control strings are escaped by a backslash after
the first character (``[\\INST]``), and one that is already escaped gets one more.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import text_batches

CONTROL = re.compile(r"\[/?(?:INST|ROLE)\]|</?s>")
PLAIN = re.compile(r"(?<=\[)(?=\\*/?(?:INST|ROLE)\])|(?<=<)(?=\\*/?s>)")
ESCAPED = re.compile(r"(?<=\[)\\(?=\\*/?(?:INST|ROLE)\])|(?<=<)\\(?=\\*/?s>)")
PART_CHARS = 1 << 16
FORMATTED = "part long, whole boolean, text string, loss array<struct<start: int, length: int>>"

Turn = tuple[str, str]


def escape(text: str) -> str:
    return PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub("", text)


def turns_of(formatted: str) -> Iterator[Turn]:
    """The (role, text) turns of a formatted text; ValueError where it breaks the grammar."""
    marks, at = CONTROL.finditer(formatted), 0

    def expect(control: str) -> re.Match[str]:
        mark = next(marks, None)
        if mark is None or mark[0] != control:
            raise ValueError(f"no {control} for the turn at {at}")
        return mark

    while at < len(formatted):
        if formatted.startswith("[INST] ", at):
            role, start, mark = "user", expect("[INST]").end() + 1, expect("[/INST]")
            end = mark.start() - 1
            if end < start or formatted[end] != " ":
                raise ValueError(f"no space before the end of the turn at {at}")
        elif formatted.startswith("[ROLE]", at):
            opened, named = expect("[ROLE]"), expect("[/ROLE]")
            role, start, mark = unescape(formatted[opened.end():named.start()]), named.end(), expect("</s>")
            end = mark.start()
        else:
            role, start, mark = "assistant", at, expect("</s>")
            end = mark.start()
        yield role, unescape(formatted[start:end])
        at = mark.end()


def _parses_to(formatted: str, turns: list[Turn]) -> bool:
    try:
        return list(turns_of(formatted)) == turns
    except ValueError:
        return False


def _written(role: str, text: str) -> str:
    if role == "user":
        return f"[INST] {text} [/INST]"
    return f"{text}</s>" if role == "assistant" else f"[ROLE]{role}[/ROLE]{text}</s>"


def format_turn(role: str, text: str) -> str:
    """One turn, with as little escaped as it takes to read the same turn back."""
    for shown in ((role, text), (role, escape(text)), (escape(role), escape(text))):
        written = _written(*shown)
        if _parses_to(written, [(role, text)]):
            return written
    raise ValueError("the turn can't be read back")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", part_chars: int = PART_CHARS) -> DataFrame:
    """Formatted text of every conversation, in parts of about ``part_chars`` characters.

    Returns the conversation's id, ``part`` (ascending through a conversation), ``text``
    and ``loss``: the places of the assistant's texts in it. ``whole`` marks parts that are
    surely a whole conversation. Turns follow ``turn``, nulls first, equal ones by role and
    text. A null role or text is empty; other columns are ignored. Rows are sorted over all
    tasks by conversation and turn, so a very long conversation is split between tasks.
    """
    kind = turns.schema[conversation].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        rows: list[tuple] = []
        now, source, written, size, first = None, [], [], 0, True

        def close(whole: bool) -> None:
            formatted, at, loss = "".join(written), 0, []
            if not _parses_to(formatted, source):
                raise ValueError(f"conversation {now} can't be read back")
            for (said_by, _), piece in zip(source, written, strict=True):
                if said_by == "assistant":
                    loss.append({"start": at, "length": len(piece) - len("</s>")})
                at += len(piece)
            rows.append((now, next(numbers), whole, formatted, loss))

        for batch in batches:
            for name, said_by, said in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if source and (name != now or size >= part_chars):
                    # The task before may hold turns of its first conversation, the next one of its last.
                    close(whole=name != now and not first)
                    first, source, written, size = name == now, [], [], 0
                now = name
                source.append((said_by or "", said or ""))
                written.append(format_turn(*source[-1]))
                size += len(written[-1])
            yield packed(rows)
            rows.clear()
        if source:
            close(whole=False)
            yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        types = (id_type, pa.int64(), pa.bool_(), pa.string(),
                 pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          [conversation, "part", "whole", "text", "loss"])

    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    order = [F.col(c).asc_nulls_first() for c in ("c", "t", "r", "x")]
    rows = text_batches(turns).select(F.col(conversation).alias("c"), F.col(turn).alias("t"),
                                      F.col(role).alias("r"), F.col(text).alias("x"))
    return (rows.repartitionByRange(*order, F.monotonically_increasing_id()).sortWithinPartitions(*order)
            .select("c", "r", "x").mapInArrow(run, f"`{conversation}` {kind}, {FORMATTED}"))


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the formatted texts say: per conversation the turns and the text under the loss mask.

    Returns the id, n_turns long, turns_sha256 (of role, line break, text, line break of every
    turn), loss_chars long, loss_sha256 (the assistant's texts without escapes and with nothing
    between them) and formatted_chars long. Parts of a longer conversation pass one after
    another through its task and are never held together.
    """
    kind = formatted.schema[conversation].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list | None = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["whole"] or row[conversation] != state[0]:
                    if state:
                        done.append(state)
                    state = [row[conversation], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in turns_of(row["text"]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for place in row["loss"]:
                    text = unescape(row["text"][place["start"]:place["start"] + place["length"]])
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(row["text"])
            yield packed(done, batch.schema)
            schema = batch.schema
        if state:
            yield packed([state], schema)

    def packed(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], schema.field(conversation).type),
             pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2].hexdigest() for r in rows], pa.string()),
             pa.array([r[3] for r in rows], pa.int64()), pa.array([r[4].hexdigest() for r in rows], pa.string()),
             pa.array([r[5] for r in rows], pa.int64())],
            [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = (f"`{conversation}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    rows = text_batches(formatted).select(conversation, "part", "whole", "text", "loss")
    long = rows.filter("not whole").repartition(conversation).sortWithinPartitions(conversation, "part")
    return rows.filter("whole").mapInArrow(run, schema).union(long.mapInArrow(run, schema))
