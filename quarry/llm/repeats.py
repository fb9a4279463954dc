"""Stretches of words that repeat with a period, found on a grammar of the text.

A run is a stretch of words with smallest period q, at least ``min_periods`` periods and
``min_words`` words long, that no neighbouring word extends keeping the period. Its words
agree with those q places later over at least (min_periods - 1) * q places in a row. So
among the places 0, q, 2q, ... at least min_periods - 1 neighbours agree, and a comparison
of these alone, n/q for each period, finds a place in every run.

From there the grammar tells how far the agreement goes to both sides. ``Grammar``
shortens the words by recompression, which treats equal stretches alike wherever they
stand: it replaces blocks of one symbol, then pairs of symbols, and so on until one
symbol is left. A comparison climbs while whole symbols agree, so it takes a number of
steps that grows with the logarithm of the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import text_batches
from quarry.llm.tokens import text_slices

Run = tuple[int, int, int]
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Grammar:
    """Run-length grammar of a sequence whose first and last symbol occur only once."""

    def __init__(self, symbols: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        names = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
        self.levels: list[tuple[memoryview, memoryview, memoryview, bool]] = []
        blocks = True
        while len(names) > 1:
            if blocks:
                opens = np.concatenate(([True], names[1:] != names[:-1]))
            else:
                # Symbols are dealt to two sides; a pair joins one side's symbol with the other's after it.
                side = rng.integers(0, 2, int(names.max()) + 1).astype(bool)[names]
                ahead, back = side[:-1] & ~side[1:], ~side[:-1] & side[1:]
                opens = np.concatenate(([True], ~(ahead if ahead.sum() >= back.sum() else back)))
            children = np.concatenate((np.flatnonzero(opens), [len(names)]))
            sizes = np.diff(children)
            second = sizes if blocks else np.where(sizes > 1, names[children[1:] - 1] + 1, 0)
            parents = np.cumsum(opens) - 1
            self.levels.append((memoryview(names), memoryview(parents), memoryview(children), blocks))
            key = names[children[:-1]] * (int(second.max()) + 1) + second
            names = np.unique(key, return_inverse=True)[1].astype(np.int64)
            blocks = not blocks

    def agreement(self, x: int, y: int, step: int) -> int:
        """How many symbols agree from the places x and y on, to the right (1) or to the left (-1)."""
        start, level, up = x, 0, True
        while True:
            names, parents, children, blocks = self.levels[level]
            if names[x] != names[y]:
                up = False
                if level == 0:
                    return abs(x - start)
                level -= 1
                children = self.levels[level][2]
                x, y = (children[x], children[y]) if step > 0 else (children[x + 1] - 1, children[y + 1] - 1)
                continue
            a, b = parents[x], parents[y]
            if step > 0:
                left_x, left_y = children[a + 1] - x, children[b + 1] - y
            else:
                left_x, left_y = x - children[a] + 1, y - children[b] + 1
            if up and left_x == children[a + 1] - children[a] and left_y == children[b + 1] - children[b]:
                x, y, level = a, b, level + 1
            else:
                skip = min(left_x, left_y) if blocks else 1
                x, y = x + step * skip, y + step * skip


def grid_places(words: np.ndarray, longest: int, min_periods: int) -> Iterator[tuple[int, np.ndarray]]:
    """(period, places) where words agree with those one period later so often in a row that a run may lie there."""
    for period in range(1, longest // min_periods + 1):
        grid = words[::period]
        same = grid[:-1] == grid[1:]
        width = len(same) - min_periods + 2
        if width <= 0:
            return
        hit = same[:width].copy()
        for k in range(1, min_periods - 1):
            hit &= same[k:k + width]
        places = np.flatnonzero(hit) * period
        if period > 1 and min_periods > 2 and len(places):
            places = places[words[places + 1] == words[places + period + 1]]
        if len(places):
            yield period, places


def find_runs(texts: list[list[bytes]], min_words: int = 6, min_periods: int = 4) -> list[list[Run]]:
    """The (start, length, period) runs of each text's words, by start, then period."""
    first: dict[bytes, int] = {}
    parts, starts, at = [np.array([-1])], [], 1
    for words in texts:
        # A word's number is the place where it first occurred; each text ends with a number of its own.
        starts.append(at)
        parts.append(np.fromiter(map(first.setdefault, words, range(at, at + len(words))), np.int64, len(words)))
        at += len(words) + 1
        parts.append(np.array([at - 1]))
    words, begins = np.concatenate(parts), np.array(starts, np.int64)
    runs: list[list[Run]] = [[] for _ in texts]
    # Only texts with such places enter the grammar.
    used, found = np.zeros(len(texts), bool), []
    for period, places in grid_places(words, max(map(len, texts), default=0), min_periods):
        text = np.searchsorted(begins, places, "right")
        inside = text == np.searchsorted(begins, places + period * (min_periods - 1), "right")
        if inside.any():
            found.append((period, places[inside]))
            used[text[inside] - 1] = True
    if not found:
        return runs
    keep = np.repeat(np.concatenate(([True], used)), np.diff(np.concatenate(([0], begins, [len(words)]))))
    place_in = np.cumsum(keep) - 1
    grammar = Grammar(words[keep])
    seen: set[tuple[int, int]] = set()
    for period, places in found:
        agreed = 0
        for i in places.tolist():
            if i < agreed:
                continue
            x = int(place_in[i])
            after = grammar.agreement(x, x + period, 1)
            start = i - grammar.agreement(x - 1, x + period - 1, -1) if x else i
            agreed = i + after
            length = agreed + period - start
            # A multiple of a run's period gives the same stretch again.
            if length >= max(min_words, min_periods * period) and (start, length) not in seen:
                seen.add((start, length))
                text = int(np.searchsorted(begins, start, "right")) - 1
                runs[text].append((start - starts[text], length, period))
    for own in runs:
        own.sort(key=lambda run: (run[0], run[2]))
    return runs


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words without those that a run repeats: each run keeps its first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6,
                  min_periods: int = 4) -> DataFrame:
    """Each row's id, its ``runs`` (start, length, period; counted in words) and its ``text`` without repeats.

    Words are separated by ASCII white space; in the text that comes back one space stands
    between them. A null text has no words. There is one row per row of ``docs``, repeated
    and null ids included; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size=1 << 22):
                texts = [(t or b"").split() for t in part.column(1).to_pylist()]
                runs = find_runs(texts, min_words, min_periods)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0),
                     pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs],
                              pa.list_(RUN_TYPE)),
                     pa.array(map(collapsed, texts, runs), pa.binary())], [id_col, "runs", "text"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = text_batches(docs).select(id_col, F.col(text_col).cast("string").cast("binary")).mapInArrow(
        run, f"`{id_col}` {kind}, runs array<struct<start: long, length: long, period: long>>, text binary")
    return found.withColumn("text", F.col("text").cast("string"))
