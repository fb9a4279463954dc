"""Finds benchmark items in training documents, edited copies included."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import text_batches
from quarry.llm.tokens import text_slices

WORD = re.compile(r"[^\W_]+")
MATCH, CHANGE = 2, -1


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman score of the best local alignment, as a share of a perfect one, and its end.

    Equal words score 2; a changed, missing or additional word costs 1.
    """
    n = len(passage)
    steps = np.arange(n + 1)
    row = np.zeros(n + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.zeros(n + 1, np.int64)
        np.maximum(row[:-1] + np.where(passage == word, MATCH, CHANGE), row[1:] + CHANGE, out=new[1:])
        np.maximum(new, 0, out=new)
        # Words only the passage has: the best score to the left, less one for each.
        row = np.maximum.accumulate(new - CHANGE * steps) + CHANGE * steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best / (MATCH * len(item)), end


class Items:
    """A block of benchmark items with an index of their rarest words.

    An alignment that scores ``least`` leaves out at most n - least * n of an item's n
    words, so any n - least * n + 1 of them include one that every such copy has. The
    rarest in the documents serve as seeds. Items under ``min_words`` words need all of theirs.
    """

    def __init__(self, texts: dict[int, list[str]], least: float = 0.7, min_words: int = 5):
        self.ids: dict[str, int] = {}
        self.words = {k: np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words], np.int64)
                      for k, words in texts.items()}
        self.least = {k: least if len(words) >= min_words else 1 for k, words in texts.items()}
        self.index(np.zeros(len(self.ids) + 1, np.int64))

    def index(self, documents: np.ndarray) -> None:
        """Choose seeds by the number of documents that have each word."""
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, words in self.words.items():
            seeds = len(words) - math.ceil(self.least[k] * len(words) - 1e-9) + 1
            for i in np.argsort(documents[words], kind="stable")[:seeds].tolist():
                self.places[int(words[i])].append((k, i))
        self.seed = np.zeros(len(self.ids) + 1, bool)
        self.seed[list(self.places)] = True
        self.present = np.zeros(len(self.ids) + 1, bool)

    def line(self, text: str | None) -> np.ndarray:
        """A text's words as numbers; 0 is a word of no item."""
        words = words_of(text)
        return np.fromiter(map(self.ids.get, words, repeat(0)), np.int64, len(words))

    def _shared(self, item: np.ndarray, window: np.ndarray) -> int:
        """How many of the item's words the window has; an alignment scores no more than their share."""
        self.present[window] = True
        shared = np.count_nonzero(self.present[item])
        self.present[window] = False
        return shared

    def matches(self, text: str | None) -> Iterator[tuple[int, float, int, int]]:
        """(item, score, first word, word after the last) of the best copy of each item."""
        line = self.line(text)
        starts: dict[int, set[int]] = defaultdict(set)
        places = np.flatnonzero(self.seed[line])
        for place, word in zip(places.tolist(), line[places].tolist(), strict=True):
            for k, i in self.places[word]:
                starts[k].add(place - i)
        for k, own in starts.items():
            item, least = self.words[k], self.least[k]
            # A copy has at most this many words more than the item.
            slack = int(2 * (1 - least) * len(item) + 1e-9)
            windows: list[list[int]] = []
            for start in sorted(own):
                a, b = max(0, start - slack), start + len(item) + slack
                if windows and a <= windows[-1][1]:
                    windows[-1][1] = b
                else:
                    windows.append([a, b])
            found = [(*align(item, line[a:b]), a) for a, b in windows
                     if self._shared(item, line[a:b]) >= least * len(item) - 1e-9]
            if not found:
                continue
            score, end, a = max(found)
            end += a
            if score >= least:
                back = align(item[::-1], line[a:end][::-1])[1]
                yield k, score, end - back, end


def _documents_with(texts: DataFrame, index: Items) -> np.ndarray:
    """Number of documents that have each word of the items."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for part in text_slices(batch):
                for text in part.column(1).to_pylist():
                    found.update(map(index.ids.__getitem__, index.ids.keys() & set(words_of(text))))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.int64()), "n": pa.array(found.values(), pa.int64())})

    documents = np.zeros(len(index.ids) + 1, np.int64)
    for word, n in texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        documents[word] = n
    return documents


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", min_score: float = 0.7,
                 min_words: int = 5, block_items: int = 20_000) -> DataFrame:
    """(id, item_id, score, first_word, end_word) for each item that a document contains.

    A first scan counts the documents that have each of the items' words. The second joins
    documents and items on the items' rarest words, as many as it takes for every copy
    that reaches ``min_score`` to have one, and aligns the words around them with the
    item. ``score`` is the share of a perfect alignment, 1 for an exact copy and about
    0.7 if one word in five is changed. Case and punctuation don't count.

    The benchmark is taken in blocks of ``block_items``, each sent to all tasks.
    Documents without a match give no row; null and empty texts match nothing. Items
    under ``min_words`` words match only word for word, as parts of them occur by chance.
    Repeated items count once, repeated documents each time.
    """
    spark = docs.sparkSession
    texts = text_batches(docs).select(id_col, F.col(text_col).cast("string"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text")).distinct()
    blocks = max(1, -(-items.count() // block_items))
    kind, item_kind = texts.schema[0].dataType.simpleString(), items.schema[0].dataType.simpleString()
    found = spark.createDataFrame([], f"id {kind}, item_id {item_kind}, score double, first_word int, end_word int")
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        labels = [r.item for r in rows]
        index = Items({i: w for i, r in enumerate(rows) if (w := words_of(r.text))}, min_score, min_words)
        index.index(_documents_with(texts, index))

        def search(batches: Iterator[pa.RecordBatch], index: Items = index,
                   labels: list = labels, names: list[str] = found.columns) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    own, rows = [], []
                    for i, text in enumerate(part.column(1).to_pylist()):
                        for k, *rest in index.matches(text):
                            own.append(i)
                            rows.append((labels[k], *rest))
                    if rows:
                        item, score, first, end = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(pa.array(own)), pa.array(item), pa.array(score, pa.float64()),
                             pa.array(first, pa.int32()), pa.array(end, pa.int32())], names)

        found = found.union(texts.mapInArrow(search, found.schema))
    return found.withColumnRenamed("id", id_col)
