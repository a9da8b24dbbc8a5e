"""WARC archives with an index that comes first.

Every task writes the records of its partition to one archive file and returns an index
row for each: file, offset, length, URL and payload digest. The index table is what readers
start from: they choose records there, and each file's chosen byte ranges are sorted and
read together where they lie close to each other. Files of a task that is run again get a
new name, and only those of the attempt that counted are in the index.

A payload that many records share is stored once; the others are revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelling.llm.batches import extended, slices
from dwelling.session import materialize, work_dir

INDEX = "file string, offset long, length long, url string, payload_digest string, payload_bytes long, record_type string"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record: str, url: str, digest: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member of its own."""
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:record:{record}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:record:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", "Content-Length: "]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    return gzip.compress("\r\n".join(head).encode() + str(len(http)).encode() + b"\r\n\r\n" + http + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row and return the index, with the id column and ``refers_to`` added.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, those with the smallest id become response
    records and the others revisits of it. Null payloads are empty, null URLs empty text; a null id is never the
    smallest unless all are null. ``folder`` must be reachable by every task; the default is a new one in the
    session's shared work folder. Other columns are not archived.
    """
    spark = pages.sparkSession
    folder = folder or work_dir(spark, "warc")
    payload = F.coalesce(pages[f"`{payload_col}`"].cast("binary"), F.lit(b""))
    rows = pages.select(pages[f"`{id_col}`"].alias("id"), F.coalesce(pages[f"`{url_col}`"], F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    first = rows.groupBy("sha").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    first = materialize(first.where("n > 1").drop("n"), "first-records")
    revisit = (F.octet_length("payload") >= min_revisit_bytes) & F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    rows = rows.join(first, "sha", "left").select("id", "url", "payload", F.when(revisit, F.col("first")).alias("refers_to"))
    names = ["id", "refers_to", *(x.split()[0] for x in INDEX.split(", "))]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(base)
        name, out, offset = f"records-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in slices(batches):
            index = []
            ids, urls, payloads, refers = (batch.column(k).to_pylist() for k in range(4))
            out = out or store.open_output_stream(posixpath.join(base, name), compression=None)
            for key, url, data, origin in zip(ids, urls, payloads, refers):
                digest, kind = payload_digest(data), "response" if origin is None else "revisit"
                record = _record(kind, str(key), url, digest, date, data if origin is None else b"",
                                 None if origin is None else str(origin))
                out.write(record)
                index.append((name, offset, len(record), url, digest, len(data), kind))
                offset += len(record)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), *map(pa.array, zip(*index))], names)
        if out:
            out.close()

    schema = extended(rows.select("id", "refers_to").schema, INDEX)
    index = materialize(rows.mapInArrow(write, schema), "warc-index")
    return index.withColumn("file", F.concat(F.lit(folder + "/"), "file")).withColumnRenamed("id", id_col)


def _parsed(member: bytes) -> tuple[str, str, str | None, bytes]:
    """(type, digest, id it refers to, payload) of a record."""
    head, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    refers = fields.get("WARC-Refers-To")
    return (fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            refers and refers.removeprefix("<urn:record:").removesuffix(">"), body)


def read_records(index: DataFrame, max_gap: int = 64 << 10, max_read: int = 8 << 20) -> DataFrame:
    """Read the records that ``index`` selects; adds what the archives hold, as ``type``, ``digest``, ``refers`` and ``payload``.

    Ranges of one file that lie within ``max_gap`` bytes are read at once, up to ``max_read`` bytes. A revisit record's
    payload is null: ``refers`` names the record that has it.
    """
    spread = F.floor(F.col("offset") / max_read)  # a large file's ranges go to several tasks
    sorted_index = index.repartition("file", spread).sortWithinPartitions("file", "offset")
    at = {name: index.columns.index(name) for name in ("file", "offset", "length")}
    names = [*index.columns, "type", "digest", "refers", "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stores: dict[str, tuple] = {}
        for batch in slices(batches, 64 << 10):
            files, offsets, lengths = (batch.column(at[x]).to_pylist() for x in ("file", "offset", "length"))
            start = 0
            while start < batch.num_rows:
                stop = start + 1
                while (stop < batch.num_rows and files[stop] == files[start]
                       and offsets[stop] - offsets[stop - 1] - lengths[stop - 1] <= max_gap
                       and offsets[stop] + lengths[stop] - offsets[start] <= max_read):
                    stop += 1
                folder, _, name = files[start].rpartition("/")
                if folder not in stores:
                    stores[folder] = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
                store, base = stores[folder]
                with store.open_input_file(posixpath.join(base, name)) as source:
                    block = source.read_at(offsets[stop - 1] + lengths[stop - 1] - offsets[start], offsets[start])
                found = [_parsed(block[o - offsets[start]:o - offsets[start] + n])
                         for o, n in zip(offsets[start:stop], lengths[start:stop])]
                kinds, digests, refers, payloads = zip(*found)
                payloads = [None if kind == "revisit" else x for kind, x in zip(kinds, payloads)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, stop - start).columns, *(pa.array(x, pa.string()) for x in (kinds, digests, refers)),
                     pa.array(payloads, pa.binary())], names)
                start = stop

    return sorted_index.mapInArrow(read, extended(index.schema, "type string, digest string, refers string, payload binary"))
