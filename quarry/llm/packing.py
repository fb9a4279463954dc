"""Packing of tokenised documents into sequences by a grouping genetic algorithm."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import checkpoint, text_batches
from quarry.llm.tokens import CACHED_WORDS, END_ID, encoder, text_slices

Bin = tuple[int, ...]


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first, which takes the rest."""
    first = n % size or min(n, size)
    return [(0, first)] + [(start, size) for start in range(first, n, size)]


def document_pieces(docs: DataFrame, spec: str, size: int = 1024, id_col: str = "doc_id",
                    text_col: str = "text", end_id: int = END_ID,
                    cached_words: int = CACHED_WORDS) -> DataFrame:
    """(id, piece int, start long, length long, ids_crc32 long) for every document.

    A document's ids end with ``end_id``; a null text is empty. Only documents over
    ``size`` ids are cut. Each worker remembers the ids of about ``cached_words``
    words, some 300 bytes each: fewer take less memory and more time.
    """
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec, cached_words)
        for batch in batches:
            for part in text_slices(batch):
                index, rows = [], []
                for i, ids in enumerate(encode.encode(part.column(1).to_pylist())):
                    ids += end
                    for k, (start, length) in enumerate(cut(len(ids) // 4, size)):
                        index.append(i)
                        rows.append((k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                columns = [pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(index)), *columns],
                    ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return text_batches(docs).select(id_col, F.col(text_col).cast("string")).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long")


# ------------------------------------------------------------- grouping algorithm

def best_fit(lengths: Iterable[int], size: int, bins: Iterable[Bin] = ()) -> list[Bin]:
    """Put each length into the fullest bin that has room, or a new one."""
    levels: dict[int, list[Bin]] = defaultdict(list)
    for b in bins:
        levels[size - sum(b)].append(b)
    spaces = sum(1 << space for space in levels)
    for length in lengths:
        fits = spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            b = levels[space].pop()
            if not levels[space]:
                spaces ^= 1 << space
        else:
            space, b = size, ()
        left = space - length
        if not levels[left]:
            spaces |= 1 << left
        levels[left].append((*b, length))
    return [b for same in levels.values() for b in same]


def crossover(first: list[Bin], second: list[Bin], stock: Counter[int], size: int,
              rng: random.Random) -> list[Bin]:
    """A child that takes over whole well-filled bins of both parents.

    Bins go in from the fullest down, half of the first parent's full ones and then
    the second's, as long as the documents in them are still unplaced: a bin with a
    duplicate is left out. Best fit places the displaced documents, longest first.
    Documents of one length are interchangeable, so ``stock`` counts lengths.
    """
    left, child = stock.copy(), []
    full = size - size // 256
    injected = [b for b in first if sum(b) >= full and rng.random() < 0.5]
    for b in injected + sorted((b for b in second if sum(b) >= full), key=sum, reverse=True):
        for i, length in enumerate(b):
            if not left[length]:
                left.update(b[:i])
                break
            left[length] -= 1
        else:
            child.append(b)
    loose = sorted(left.elements(), reverse=True)
    if rng.random() < 0.5:
        # Small swaps in the order let best fit try other combinations.
        for i in range(0, len(loose) - 8, 8):
            j = i + rng.randrange(8)
            loose[i], loose[j] = loose[j], loose[i]
    return best_fit(loose, size, child)


def waste(bins: list[Bin], size: int) -> tuple[int, int]:
    """Fewer bins are better; of as many, the less evenly spread room."""
    return len(bins), -sum((size - sum(b)) ** 2 for b in bins)


def evolve(lengths: list[int], size: int, elites: list[list[Bin]], generations: int = 24,
           population: int = 6, seed: int = 0) -> list[Bin]:
    """The best packing of ``lengths`` found on one island.

    ``elites`` are packings that migrate in: an own earlier one or other islands'.
    Their bins are used as far as this island's documents can fill them. Ends early
    at the lower bound, the total length over the size of a bin.
    """
    rng, stock = random.Random(seed), Counter(lengths)
    least = -(-sum(lengths) // size)
    people = [best_fit(sorted(lengths, reverse=True), size)]
    people += [crossover(elite, people[0], stock, size, rng) for elite in elites]
    for _ in range(generations):
        people.sort(key=lambda bins: waste(bins, size))
        if len(people[0]) <= least:
            break
        people = people[:population]
        one, two = people[0], rng.choice(people)
        people.append(crossover(*rng.sample([one, two], 2), stock, size, rng))
    return min(people, key=lambda bins: waste(bins, size))


# ------------------------------------------------------------------ distribution

def pack(pieces: DataFrame, size: int = 1024, island_pieces: int = 20_000,
         migrations: int = 1) -> DataFrame:
    """``pieces`` with sequence_id long and offset long: where each one lies.

    Full pieces are sequences of their own. The others are dealt at random to
    islands of about ``island_pieces``, so every island sees the same mix of lengths
    at any input size. After each round the islands' best packings migrate to the
    next island, which starts from them as well. Each island may leave one sequence
    partly filled.
    """
    pieces = checkpoint(pieces.withColumn("row", F.monotonically_increasing_id()))
    short = pieces.filter(F.col("length") < size)
    islands = max(1, -(-short.count() // island_pieces))
    # A stated number of partitions stays, so that small islands don't end up in one task.
    dealt = short.withColumn("island", F.pmod(F.xxhash64("row"), F.lit(islands))).repartition(islands, "island")

    def lengths_of(table: pa.Table) -> list[int]:
        return table.column("length").to_pylist()

    def elites_of(table: pa.Table) -> list[list[Bin]]:
        return [[tuple(b) for b in bins] for bins in table.column("bins").to_pylist()]

    def improve(key: tuple[pa.Scalar], own: pa.Table, elites: pa.Table) -> pa.Table:
        bins = evolve(lengths_of(own), size, elites_of(elites), seed=key[0].as_py())
        return pa.table({"island": pa.array([key[0].as_py()], pa.int64()),
                         "bins": pa.array([[list(b) for b in bins]], pa.list_(pa.list_(pa.int32())))})

    def place(key: tuple[pa.Scalar], own: pa.Table, elites: pa.Table) -> pa.Table:
        rows: dict[int, list[int]] = defaultdict(list)
        for i, length in enumerate(lengths_of(own)):
            rows[length].append(i)
        sequence, offset = [0] * own.num_rows, [0] * own.num_rows
        for k, b in enumerate(evolve(lengths_of(own), size, elites_of(elites), seed=key[0].as_py())):
            at = 0
            for length in b:
                i = rows[length].pop()
                sequence[i], offset[i], at = key[0].as_py() << 32 | k, at, at + length
        return (own.drop_columns(["island", "row"])
                .append_column("sequence_id", pa.array(sequence, pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())))

    spark = pieces.sparkSession
    elites = spark.createDataFrame([], "island long, bins array<array<int>>")
    for _ in range(migrations):
        found = checkpoint(dealt.select("island", "length").groupBy("island")
                           .cogroup(elites.groupBy("island")).applyInArrow(improve, elites.schema))
        moved = found.withColumn("island", F.pmod(F.col("island") + 1, F.lit(islands)))
        elites = found.union(moved) if islands > 1 else found
    names = [c for c in pieces.columns if c != "row"]
    kinds = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in names)
    packed = dealt.groupBy("island").cogroup(elites.groupBy("island")).applyInArrow(
        place, f"{kinds}, sequence_id long, offset long")
    alone = pieces.filter(F.col("length") >= size).select(
        *names, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.union(alone)
