"""Near-duplicate documents by SimHash fingerprints and covering hash tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import checkpoint, text_batches
from quarry.llm.components import connected_components

BITS = 64
SEED = 42
_CHUNK = 1 << 16


def simhash(text: str | None, width: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles.

    ASCII capitals are lowered and words end at ASCII white space. A bit is 1 if
    it is set in more than half of the shingles' XXH64 values, repeated shingles
    included. A text of fewer than ``width`` words is one shingle; one without
    words, or a null, gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(width, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = 3) -> DataFrame:
    """(id, fingerprint long) for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_py(), width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return text_batches(docs).select(id_col, F.col(text_col).cast("string")).mapInArrow(
        run, f"id {kind}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which one misses any ``radius`` given bits.

    Bit i carries a non-zero vector of ``radius + 1`` bits, and the mask of each
    non-zero vector v keeps the bits whose vector has an odd product with v. For
    any ``radius`` vectors some v is orthogonal to all of them.
    """
    n = (1 << radius + 1) - 1
    return [_signed(sum(1 << i for i in range(BITS) if ((1 + i % n) & v).bit_count() % 2))
            for v in range(1, n + 1)]


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges (a, b) that join all fingerprints within an even ``max_distance``.

    ``prints`` has one row (id, fingerprint) per distinct fingerprint. Covering
    tables first find the fingerprints that share a bucket with another one: no
    pair within the distance is missed. Two of them are within the distance
    exactly if their balls of half that radius meet, so candidates are grouped by
    the points of their balls and tied to the smallest id of each point. A point
    has at most as many candidates as a ball has points, however many near copies
    there are, and no pairs are listed.
    """
    if max_distance % 2 or max_distance < 2:
        raise ValueError("max_distance must be 2 or a larger even number")
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in covering_masks(max_distance)])
    buckets = prints.select("id", "fingerprint", F.posexplode(keys).alias("table", "key"))
    shared = (buckets.groupBy("table", "key")
              .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .filter("low != high").select("table", "key"))
    candidates = buckets.join(shared, ["table", "key"], "left_semi").select("id", "fingerprint").distinct()
    flips = [_signed(sum(1 << i for i in bits))
             for n in range(max_distance // 2 + 1) for bits in combinations(range(BITS), n)]
    points = F.transform(F.array(*map(F.lit, flips)), lambda flip: flip.bitwiseXOR(F.col("fingerprint")))
    return (candidates.select("id", F.explode(points).alias("point"))
            .groupBy("point").agg(F.min("id").alias("a"), F.collect_list("id").alias("near"))
            .filter(F.size("near") > 1)
            .select("a", F.explode("near").alias("b")).filter("a != b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 3, max_distance: int = 2) -> DataFrame:
    """(id, fingerprint long, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that links lead to. Empty and null
    texts have fingerprint 0 and link like any other. A row without an id gets the
    component of its fingerprint, if an id has the same fingerprint, and links no
    others. Repeated ids keep their rows. Other columns of ``docs`` are not read.
    """
    prints = checkpoint(fingerprints(docs, id_col, text_col, width))
    distinct = prints.filter("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id"))
    parts = connected_components(near_links(distinct, max_distance))
    classes = (distinct.join(parts, distinct["id"] == parts["vertex"], "left")
               .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(classes, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")
