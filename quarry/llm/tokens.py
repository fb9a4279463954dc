"""Token ids of documents, and files that hold them as independent zstandard frames.

A file holds one frame per document, in ascending order of id, then two skippable
frames: the width of an id in bytes with the document ids, and the seek table of
the zstandard seekable format (compressed size, size and checksum of each frame).
Any zstandard reader can decompress a file; ``read_documents`` decompresses only
the frames asked for.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, islice
from operator import not_

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.common import checkpoint, text_batches

END_ID = 2
NO_ID = -(1 << 63)
CACHED_WORDS = 700_000

# How byte-level BPE splits a text, and the characters that stand for its bytes.
PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: chr(b) for b in PRINTED} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in PRINTED)}


def tokenizer_spec(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, each new word only once.

    No token of a byte-level vocabulary spans the start of a space that a word
    follows, so the ids of a text are those of its space-separated words in a row.
    Texts in which white space follows a space or that hold an added token such as
    ``<|endoftext|>``, and other kinds of tokenizer, are encoded whole.
    """

    def __init__(self, spec: str, cached_words: int = CACHED_WORDS):
        self.cached_words = cached_words
        self.whole = Tokenizer.from_str(spec)
        self.whole.no_truncation()
        self.added = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.model = self.whole.model
        kind = str(self.whole.pre_tokenizer)
        self.by_word = (kind.startswith("ByteLevel(") and "add_prefix_space=False" in kind
                        and "use_regex=True" in kind and self.whole.normalizer is None)
        # A word stands for itself after a space; with a space before it, for itself alone.
        self.words: dict[str, bytes] = {}

    @property
    def id_bytes(self) -> int:
        """Bytes that hold any id of the vocabulary."""
        return 2 if self.whole.get_vocab_size() <= 1 << 16 else 4

    def _whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, word: str) -> bytes:
        """Ids of a new word; the model encodes each of its parts by itself, and each part is a word too."""
        text = word[1:] if word[0] == " " else " " + word
        if word[-1] in ".,:;!?" and word[:-1].isalpha():
            ids = (self.words.get(word[:-1]) or self._learn(word[:-1])) + (
                self.words.get(" " + word[-1]) or self._learn(" " + word[-1]))
        elif word.isalpha() or len(parts := PATTERN.findall(text)) == 1:
            shown = "Ġ" + word if word.isascii() and word.isalpha() else (
                text.encode().decode("latin-1").translate(BYTE_CHARS))
            found = [t.id for t in self.model.tokenize(shown)]
            ids = struct.pack(f"<{len(found)}I", *found)
        else:
            keys = [p[1:] if p[0] == " " else " " + p for p in parts]
            ids = b"".join([self.words.get(k) or self._learn(k) for k in keys])
        self.words[word] = ids
        return ids

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null is an empty text."""
        texts = [t or "" for t in texts]
        if not self.by_word:
            return [self._whole(t) for t in texts]
        split, found, new = [t.split(" ") for t in texts], [], set()
        if len(self.words) > self.cached_words:
            # Frequent words were met early; most of the later ones occurred once. Words in use stay too.
            kept = chain(self.words.keys() & set(chain.from_iterable(split)), islice(self.words, self.cached_words // 2))
            self.words = {w: self.words[w] for w in kept}
        for words in split:
            words[0] = " " + words[0]
            ids = list(map(self.words.get, words))
            gaps = list(compress(range(len(ids)), map(not_, ids)))
            new.update(map(words.__getitem__, gaps))
            found.append((ids, gaps))
        for word in new:
            if word and (word[0] == " " or not word[0].isspace()):
                self._learn(word)
        out = []
        for text, words, (ids, gaps) in zip(texts, split, found, strict=True):
            for i in gaps:
                ids[i] = self.words.get(words[i])
            whole = gaps and None in ids or any(token in text for token in self.added)
            out.append(self._whole(text) if whole else b"".join(ids))
        return out


@lru_cache(maxsize=1)
def encoder(spec: str, cached_words: int = CACHED_WORDS) -> Encoder:
    """One encoder per worker process, kept with its words for the tasks that follow."""
    return Encoder(spec, cached_words)


def text_slices(batch: pa.RecordBatch, column: int = 1, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``size`` bytes of text, so that few texts are copied at once."""
    lengths = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(column)])
    start = 0
    while start < batch.num_rows:
        done = lengths[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(lengths, done + size, "right")))
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()


# ------------------------------------------------------------------------ files

SEEK_MAGIC = 0x8F92EAB1
SEEK_FRAME = 0x184D2A5E
INDEX_FRAME = 0x184D2A50


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _write_file(out: pa.NativeFile, documents: Iterable[tuple[int | None, bytes]], id_bytes: int) -> tuple[int, int]:
    """Write the frames and the two tables; returns the numbers of documents and ids."""
    compressor = zstandard.ZstdCompressor(level=1)
    names, entries, total = [], [], 0
    for name, ids in documents:
        total += len(ids) // 4
        data = np.frombuffer(ids, "<u4").astype(f"<u{id_bytes}").tobytes()
        frame = compressor.compress(data)
        out.write(frame)
        names.append(NO_ID if name is None else name)
        entries.append((len(frame), len(data), _checksum(data)))
    index = struct.pack("<I", id_bytes) + np.array(names, "<i8").tobytes()
    out.write(struct.pack("<II", INDEX_FRAME, len(index)) + index)
    table = np.array(entries, "<u4").tobytes() + struct.pack("<IBI", len(entries), 0x80, SEEK_MAGIC)
    out.write(struct.pack("<II", SEEK_FRAME, len(table)) + table)
    return len(names), total


def _read_tables(file: pa.NativeFile) -> tuple[np.ndarray, np.ndarray, int]:
    """Document ids, (compressed size, size, checksum) of each frame, bytes per id."""
    size = file.size()
    n, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEK_MAGIC:
        raise ValueError("the file has no seek table")
    start = size - 9 - 12 * n
    entries = np.frombuffer(file.read_at(12 * n, start), "<u4").reshape(n, 3)
    index = file.read_at(8 * n + 4, start - 8 - 8 * n - 4)
    return np.frombuffer(index[4:], "<i8"), entries, struct.unpack("<I", index[:4])[0]


def read_documents(path: str, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(document id, ids before it in the file, its ids as unsigned 32-bit) in file order.

    With ``wanted``, only the frames of those documents are read and decompressed.
    A frame whose checksum differs raises ValueError.
    """
    store, inner = fs.FileSystem.from_uri(path)
    keep = None if wanted is None else set(wanted)
    with store.open_input_file(inner) as file:
        names, entries, id_bytes = _read_tables(file)
        decompressor = zstandard.ZstdDecompressor()
        at = np.concatenate(([0], np.cumsum(entries[:, 0], dtype=np.int64)))
        before = np.concatenate(([0], np.cumsum(entries[:, 1], dtype=np.int64))) // id_bytes
        for i, name in enumerate(names.tolist()):
            if keep is not None and name not in keep:
                continue
            data = decompressor.decompress(file.read_at(int(entries[i, 0]), int(at[i])),
                                           max_output_size=int(entries[i, 1]))
            if _checksum(data) != entries[i, 2]:
                raise ValueError(f"{path}: frame {i} is damaged")
            yield (None if name == NO_ID else name, int(before[i]),
                   np.frombuffer(data, f"<u{id_bytes}").astype("<u4").tobytes())


def write_token_files(docs: DataFrame, folder: str, spec: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode all texts, write them below ``folder`` and return the list of files.

    The ids of a document end with ``end_id``; a null text is empty. Files and the
    documents in them ascend by id, rows without an id first, repeated ids side by
    side. A file takes its name only when it is complete, so a task that runs again
    after a lost executor replaces it with the same contents.

    Returns (file int, path string, documents long, tokens long, start long), where
    ``start`` counts the ids in all files before.
    """
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec)
        store, root = fs.FileSystem.from_uri(folder)
        number = TaskContext.get().partitionId()
        name, draft = f"tokens-{number:06d}.zst", f"{root}/draft-{uuid.uuid4().hex}"

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for part in text_slices(batch):
                    ids = encode.encode(part.column(1).to_pylist())
                    yield from zip(part.column(0).to_pylist(), (x + end for x in ids), strict=True)

        store.create_dir(root, recursive=True)
        with store.open_output_stream(draft, compression=None) as out:
            n, total = _write_file(out, documents(), encode.id_bytes)
        if n:
            store.move(draft, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict(
                {"file": pa.array([number], pa.int32()), "path": [f"{folder}/{name}"],
                 "documents": [n], "tokens": [total]})
        else:
            store.delete_file(draft)

    rows = text_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    files = checkpoint(rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(
        run, "file int, path string, documents long, tokens long"))
    # One row per file: this window is as short as the list of files.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """(id long, start long, ids binary) of every document in the listed files."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows, size = [], 0
                for name, before, ids in read_documents(row["path"]):
                    rows.append((name, row["start"] + before, ids))
                    size += len(ids)
                    if size > 1 << 23:
                        yield packed(rows)
                        rows, size = [], 0
                yield packed(rows)

    def packed(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)],
            ["id", "start", "ids"])

    return (files.select("file", "path", "start").repartition(max(1, files.count()), "file")
            .mapInArrow(run, "id long, start long, ids binary"))
