"""The best documents for each item of a query set, by a lexical score in whole numbers.

An item's score of a document sums, over the item's terms with repeats,
``weight(term) * ((10**9 * tf) div (1000 * tf + 8 * m))``: ``m`` grows with the document's
length. Postings are built for the items' terms only, a segment of documents at a time.

Within a segment each term's posting list is ordered by the similarity of its documents
and cut into blocks. A block keeps the greatest value that any of its documents has for
each term that shares an item with the list's own. These summaries times an item's weights
bound the score of every document in the block, so a block whose bound lies below the
item's k-th best score so far is skipped with all its documents, and nothing else is.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import checkpoint, text_batches
from quarry.llm.tokens import NO_ID, text_slices

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z change case.
TERM_BYTES = bytes(b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)).lower()
SEGMENT_ROWS = 4096
BLOCK_ROWS = 8
GROUP_ITEMS = 256
SET_BYTES = 1 << 24


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return (text or b"").translate(TERM_BYTES).split()


def weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` with terms have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Group(NamedTuple):
    """Some items of the query set and the terms they use."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray  # terms x items: weight times the term's number of occurrences
    used: list[tuple[np.ndarray, np.ndarray]]  # for each term: items that have it, terms that these have


def group_items(counts: list[Counter[int]], weights: np.ndarray) -> list[Group]:
    """Groups of at most 256 items, each with a table of weights."""
    groups = []
    for start in range(0, len(counts), GROUP_ITEMS):
        own = counts[start:start + GROUP_ITEMS]
        terms = np.array(sorted(set().union(*own)), np.int64)
        table = np.zeros((len(terms), len(own)), np.int64)
        for i, count in enumerate(own):
            table[np.searchsorted(terms, list(count)), i] = [weights[t] * n for t, n in count.items()]
        table = table[(table > 0).any(axis=1)] if len(terms) else table
        kept = [t for t in terms.tolist() if weights[t] > 0]
        used = [np.flatnonzero(row) for row in table]
        groups.append(Group(np.arange(start, start + len(own)), np.array(kept, np.int64), table,
                            [(items, np.flatnonzero(table[:, items].any(axis=1))) for items in used]))
    return groups


def by_likeness(values: np.ndarray) -> np.ndarray:
    """Row numbers in an order that puts like rows together: around the nearest of some rows."""
    rows = values / np.maximum(np.sqrt(np.einsum("ij,ij->i", values, values)), 1)[:, None]
    near = rows @ rows[::max(1, math.isqrt(len(rows)))].T
    best = near.argmax(axis=1)
    return np.lexsort((-near[np.arange(len(rows)), best], best))


def candidates(values: np.ndarray, group: Group, least: np.ndarray) -> np.ndarray:
    """rows x items: whether a row shares a term with the item and no block that holds it is below ``least``.

    ``values`` and summaries are whole numbers under 2**24, so single precision holds them exactly.
    """
    weights = group.weights.astype(np.float32)
    wanted = (values > 0).astype(np.float32) @ (weights > 0).astype(np.float32) > 0
    for t, (items, terms) in enumerate(group.used):
        rows = np.flatnonzero(values[:, t])
        if len(rows):
            summaries = np.maximum.reduceat(values[np.ix_(rows, terms)], np.arange(0, len(rows), BLOCK_ROWS), axis=0)
            # The margin covers the rounding of the sums.
            reached = summaries @ weights[np.ix_(terms, items)] * 1.001 >= least[items]
            if not reached.all():
                wanted[np.ix_(rows, items)] &= np.repeat(reached, BLOCK_ROWS, axis=0)[:len(rows)]
    return wanted


def _vectors(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, counts): a document's length in terms and how often it has each of ``numbers``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            for part in text_slices(batch):
                lengths, found = [], []
                for text in part.column(1).to_pylist():
                    terms = terms_of(text)
                    count = Counter(map(number, terms))
                    count.pop(None, None)
                    lengths.append(len(terms))
                    found.append(count)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lengths, pa.int64()),
                     pa.array([list(c) for c in found], pa.list_(pa.int32())),
                     pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))],
                    ["id", "n", "terms", "counts"])

    rows = text_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary"))
    return rows.mapInArrow(run, "id long, n long, terms array<int>, counts array<int>")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= SEGMENT_ROWS:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def _search(docs: DataFrame, counts: list[Counter[int]], numbers: dict[bytes, int], k: int, id_col: str,
            text_col: str) -> DataFrame:
    """(item, doc_id, score): the best k of each task's documents for each item of ``counts``."""
    vectors = checkpoint(_vectors(docs, numbers, id_col, text_col))
    documents, words = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([weight(documents, holding.get(t, 0)) for t in range(len(numbers))], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(group_items(counts, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        least = np.ones(len(counts))
        for segment in _segments(batches):
            ids = segment["id"].fill_null(-NO_ID - 1).to_numpy()
            lengths = segment["n"].to_numpy()
            # The middle factor of m, 75 * n * N div L, is in whole numbers.
            m = 25 + 75 * lengths * documents // max(words or 0, 1)
            terms, tf = (segment[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            rows = np.repeat(np.arange(len(ids)), segment["terms"].combine_chunks().value_lengths().to_numpy())
            impact = 1_000_000_000 * tf // (1000 * tf + 8 * m[rows])
            for group in shared.value:
                column = np.full(len(numbers), -1)
                column[group.terms] = np.arange(len(group.terms))
                here = column[terms] >= 0
                values = np.zeros((len(ids), len(group.terms)), np.float32)
                values[rows[here], column[terms[here]]] = impact[here]
                order = by_likeness(values)
                values = values[order]
                wanted = candidates(values, group, least[group.items])
                for i in np.flatnonzero(wanted.any(axis=0)):
                    item, own = int(group.items[i]), np.flatnonzero(group.weights[:, i])
                    chosen = np.flatnonzero(wanted[:, i])
                    scores = values[np.ix_(chosen, own)].astype(np.int64) @ group.weights[own, i]
                    old = best.get(item, (np.empty(0, np.int64), np.empty(0, np.int64)))
                    scores, names = np.concatenate((old[0], scores)), np.concatenate((old[1], ids[order[chosen]]))
                    top = np.lexsort((names, -scores))[:k]
                    best[item] = scores[top], names[top]
                    if len(top) == k:
                        least[item] = max(1, scores[top[-1]])
        for item, (scores, names) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(names), item), pa.int64()),
                 pa.array(names, pa.int64(), mask=names == -NO_ID - 1), pa.array(scores)],
                ["item", "doc_id", "score"])

    return vectors.mapInArrow(run, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank int, doc_id long, score long): each item's ``k`` best documents, fewer if fewer score above 0.

    Ranks start at 1; equal scores are ranked by ascending id, null ids last. Null and empty texts
    have no terms. Every row of ``items`` is an item, so rows with equal ids each have
    ranks of their own. Items are searched in sets of about 16 MB of text, each with one
    scan of ``docs``; their terms are what a task holds.
    """
    queries = checkpoint(items.select(F.monotonically_increasing_id().alias("row"), F.col(item_col).alias("name"),
                                      F.col(item_text).cast("string").cast("binary").alias("words")))
    sets = max(1, -(-(queries.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // SET_BYTES))
    found = None
    for number in range(sets):
        own = queries.filter(F.pmod(F.xxhash64("row"), F.lit(sets)) == number).collect()
        numbers: dict[bytes, int] = {}
        counts = [Counter(numbers.setdefault(t, len(numbers)) for t in terms_of(q.words)) for q in own]
        names = docs.sparkSession.createDataFrame([(i, q.row) for i, q in enumerate(own)], "item long, row long")
        part = _search(docs, counts, numbers, k, id_col, text_col).join(F.broadcast(names), "item")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(queries.select("row", "name"), "row")
            .select(F.col("name").alias(item_col), "rank", "doc_id", "score"))
