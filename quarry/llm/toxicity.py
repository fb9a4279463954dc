"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import labelled_sample, text_batches
from quarry.llm.tokens import text_slices

SLOTS = 1 << 20
STEMS = (3, 4, 5, 7)
CACHED_WORDS = 300_000
WORD = re.compile(r"[^\W\d_]+")


class Hasher:
    """Hashes a text to the slots of its features.

    Features are the lower-case words, their stems (the first 3, 4, 5 and 7
    letters, which inflected forms share), pairs of neighbouring words and pairs
    with one word between them. Each counts once a text.
    """

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1024, 1 + len(STEMS)), np.int64)

    def _row(self, word: str) -> int:
        row = self.rows[word] = len(self.rows)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        data = xxhash.xxh32_intdigest
        own = data(word.encode())
        self.table[row] = [own, *(data(word[:n].encode(), n) if len(word) >= n else own for n in STEMS)]
        return row

    def slots(self, text: str | None) -> np.ndarray:
        if len(self.rows) > CACHED_WORDS:
            self.clear()
        words = WORD.findall((text or "").lower())
        for word in set(words).difference(self.rows):
            self._row(word)
        index = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        own = self.table[index, 0]
        pairs = own[:-1] * 0x9E3779B1 + own[1:]
        skips = own[:-2] * 0x85EBCA77 + own[2:]
        single = self.table[np.unique(index)].ravel()
        return np.unique(np.concatenate([single, pairs ^ pairs >> 29, skips ^ skips >> 31]) % SLOTS).astype(np.int32)


@lru_cache(maxsize=1)
def hasher() -> Hasher:
    """One hasher per worker process."""
    return Hasher()


def train(rows: Iterable[tuple[np.ndarray, int]], passes: int = 8, alpha: float = 1.0,
          beta: float = 1.0, l1: float = 8.0, l2: float = 1.0) -> tuple[np.ndarray, np.ndarray, float]:
    """(slots, weights, intercept) of the features that the L1 penalty leaves.

    FTRL-proximal: each coordinate has its own learning rate, from the sum of its
    squared gradients. Without rows of both labels all scores are the same.
    """
    rows = list(rows)
    share = (sum(y for _, y in rows) + 0.5) / (len(rows) + 1)
    bias = float(np.log(share / (1 - share)))
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(passes if 0 < sum(y for _, y in rows) < len(rows) else 0):
        for slots, label in rows:
            zs, ns = z[slots], n[slots]
            w = weights(zs, ns)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - label
            z[slots] = zs + error - (np.sqrt(ns + error * error) - np.sqrt(ns)) / alpha * w
            n[slots] = ns + error * error
    w = weights(z, n)
    kept = np.flatnonzero(w)
    return kept, w[kept], bias


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_rows: int = 12_000,
        id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, np.ndarray, float]:
    """Train on the texts of at most ``max_rows`` labelled documents.

    The rows are learned one after another in one task, so the bound also bounds that
    task. Returns what ``train`` does: a few thousand weights at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = Hasher()
        rows = [(hashed.slots(t), y) for b in batches for part in text_slices(b, 0)
                for t, y in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)]
        slots, weights, bias = train(rows)
        yield pa.RecordBatch.from_pydict({"slot": pa.array([-1, *slots.tolist()], pa.int32()),
                                          "weight": [bias, *weights.tolist()]})

    sample = labelled_sample(docs, labels, label_col, max_rows, id_col, text_col)
    rows = (sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "text")
            .mapInArrow(run, "slot int, weight double").collect())
    model = {r.slot: r.weight for r in rows} or {-1: 0.0}
    bias = model.pop(-1)
    return np.fromiter(model, np.int32, len(model)), np.fromiter(model.values(), float, len(model)), bias


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(id, score double) for every row: the chance that its text is toxic.

    Null and empty texts have no features and get the share of toxic training rows.
    """
    slots, weights, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(SLOTS)
        dense[slots] = weights
        for batch in batches:
            for part in text_slices(batch):
                sums = [dense[hasher().slots(t)].sum() for t in part.column(1).to_pylist()]
                chance = 1 / (1 + np.exp(-np.clip(bias + np.array(sums, float), -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(chance)], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return text_batches(docs).select(id_col, F.col(text_col).cast("string")).mapInArrow(
        run, f"id {kind}, score double").withColumnRenamed("id", id_col)
