"""WARC archives written from and read into tables of payload chunks."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import broadcast_if_small, checkpoint

CHUNK = 1 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "urn:x-page:"


def payload_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                    min_revisit: int = 1000) -> DataFrame:
    """(id, url, payload binary, digest, bytes, refers_to): one row per page.

    Of the pages with equal payloads of at least ``min_revisit`` bytes the one with the
    largest id is stored, and ``refers_to`` names it for the others. Null payloads are
    empty. Among repeated rows of that id each is stored; pages without an id are
    always stored.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "bytes": F.octet_length("payload").cast("long")})
    copies = (rows.filter(F.col("bytes") >= min_revisit).groupBy("digest")
              .agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n")).filter("n > 1")
              .select(F.col("digest").alias("_digest"), "last"))
    copies = broadcast_if_small(checkpoint(copies))
    return (rows.join(copies, F.col("digest") == F.col("_digest"), "left")
            .withColumn("refers_to", F.when(F.col("id") < F.col("last"), F.col("last")))
            .drop("_digest", "last"))


def payload_chunks(records: DataFrame, size: int = CHUNK) -> DataFrame:
    """The payloads as rows of at most ``size`` bytes, numbered from 0.

    The chunks of a record stay in one partition, one after another. Revisits have one empty chunk: their payload is in the record they refer to.
    """
    n = F.when(F.col("refers_to").isNotNull(), 0).otherwise(F.expr(f"greatest(0, (bytes - 1) div {size})"))
    rows = records.withColumn("chunk", F.explode(F.sequence(F.lit(0), n.cast("int"))))
    data = F.when(F.col("refers_to").isNull(), F.substring(F.col("payload"), F.col("chunk") * size + 1, F.lit(size)))
    return rows.select("id", "url", "digest", "bytes", "refers_to", "chunk",
                       F.coalesce(data, F.lit(b"")).alias("data"))


def _head(row: dict) -> bytes:
    """Header of a record, up to its payload."""
    revisit = row["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    name = "" if row["id"] is None else row["id"]
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{RECORD}{name}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {row['bytes']}",
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(HTTP) + (0 if revisit else row['bytes'])}"]
    if row["url"] is not None:
        lines.insert(3, "WARC-Target-URI: " + "".join(row["url"].split()))
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{RECORD}{row['refers_to']}>"]
    return "\r\n".join([*lines, "", ""]).encode() + HTTP


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write gzip archives below ``folder`` and return their (path string, records long).

    ``chunks`` come as ``payload_chunks`` leaves them, each record's together in order.
    A task writes one archive, one gzip member a record, and holds one chunk at a
    time. An archive takes its name when it is complete, so a repeated task replaces it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        draft, records, member = f"{root}/draft-{uuid.uuid4().hex}", 0, None
        store.create_dir(root, recursive=True)
        with store.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    if row["chunk"] == 0:
                        if member:
                            member.write(b"\r\n\r\n")
                            member.close()
                        member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0)
                        member.write(_head(row))
                        records += 1
                    member.write(row["data"])
            if member:
                member.write(b"\r\n\r\n")
                member.close()
        if records:
            store.move(draft, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})
        else:
            store.delete_file(draft)

    return checkpoint(chunks.mapInArrow(run, "path string, records long"))


def record_chunks(stream, size: int = CHUNK) -> Iterator[dict]:
    """Rows of the chunk table for every record of an open, decompressed archive.

    Each row carries the digest and length of the payload up to its end, so the last
    chunk of a record has those of the whole payload, and no record is held whole.
    """
    number = -1
    while line := stream.readline():
        if not line.strip():
            continue
        number += 1
        fields = {}
        while line := stream.readline().strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        left = int(fields["content-length"])
        while left and (line := stream.readline(left)):
            left -= len(line)
            if not line.strip():
                break
        declared = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        ident = {k: int(v) if (v := fields.get(f, "").strip("<>").removeprefix(RECORD)) else None
                 for k, f in (("id", "warc-record-id"), ("refers_to", "warc-refers-to"))}
        row = ident | {"record": number, "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"]}
        if row["record_type"] == "revisit":
            yield row | {"chunk": 0, "data": b"", "digest": declared, "bytes": int(fields["warc-payload-length"])}
            continue
        digest, done, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(size, left))
            digest.update(data)
            left, done = left - len(data), done + len(data)
            if not left and digest.hexdigest() != declared:
                raise ValueError(f"record {fields['warc-record-id']} is damaged")
            yield row | {"chunk": chunk, "data": data, "digest": digest.hexdigest(), "bytes": done}
            chunk += 1
            if not left:
                break
            if not data:
                raise ValueError(f"record {fields['warc-record-id']} ends early")


SCHEMA = pa.schema([("path", pa.string()), ("record", pa.int64()), ("id", pa.int64()), ("url", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()),
                    ("data", pa.binary()), ("digest", pa.string()), ("bytes", pa.int64())])


def read_archives(archives: DataFrame, size: int = CHUNK) -> DataFrame:
    """Chunk table of the listed archives: (path, record, id, url, record_type, refers_to,
    chunk, data, digest, bytes), where digest and bytes cover the payload up to the chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(inner, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in record_chunks(stream, size):
                        rows.append(row | {"path": path})
                        held += len(row["data"]) + 200
                        if held > 4 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(
        run, "path string, record long, id long, url string, record_type string, refers_to long, chunk int, "
             "data binary, digest string, bytes long")
