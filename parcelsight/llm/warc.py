"""WARC archives of single Zstandard frames with a dictionary trained on the records.

Small records compress badly on their own. Each archive therefore starts with a skippable
frame that holds a dictionary built from its first records; every record is a frame of its
own, so a reader can start at any record once it has the dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path, stored
from .files import new_file, open_file

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
SAMPLE_BYTES = 4_000_000  # of an archive's first records, for its dictionary
RECORD_ID = "urn:x-page:"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit with only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<{RECORD_ID}{'' if page_id is None else page_id}>"),
            ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        head.append(("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url)))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def dictionary_of(records: list[bytes]) -> bytes:
    """A trained dictionary, or with too few records to train on the end of the records themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write one record for each page to archives in ``folder``; return (path, records) of each archive.

    The payload is the html in UTF-8, null as empty. Of pages with equal payloads of at least
    ``min_revisit_bytes`` the smallest page_id is the response and the others revisit it. Rows
    that repeat that page_id are responses too, and a page without an id is never revisited.
    An empty table makes no archive.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    first = (rows.where(F.col("size") >= min_revisit_bytes).groupBy(F.col("digest").alias("_digest"))
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    refers = F.expr("case when page_id is null or page_id > first then first end")
    rows = (rows.join(first, F.col("digest") == F.col("_digest"), "left").withColumn("refers_to", refers)
            .select("page_id", "url", F.expr("case when refers_to is null then payload end").alias("payload"), "size",
                    "digest", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, packer, waiting, size, count = None, None, None, [], 0, 0

        def start():
            path, out = new_file(folder, ".warc.zst")
            words = dictionary_of(waiting)
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
            packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words))
            for record in waiting:
                out.write(packer.compress(record))
            return path, out, packer

        for batch in batches:
            for row in zip(*batch.columns):
                i, u, payload, length, digest, refers = (v.as_py() for v in row)
                record = record_bytes(i, u, payload or b"", length, base64.b32encode(bytes.fromhex(digest)).decode(), refers, date)
                count += 1
                if packer is not None:
                    out.write(packer.compress(record))
                    continue
                waiting.append(record)
                size += len(record)
                if size >= SAMPLE_BYTES:
                    path, out, packer = start()
                    waiting = []
        if waiting:
            path, out, packer = start()
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([path]), pa.array([count], pa.int64())], ["path", "records"])

    return stored(rows.mapInArrow(write, "path string, records long"), "archives")


def records_in(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an open archive, one at a time."""
    _, size = struct.unpack("<II", stream.read(8))
    words = zstandard.ZstdCompressionDict(stream.read(size))
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=words).stream_reader(stream, read_across_frames=True), 1 << 18)
    while plain.readline():
        fields = {}
        while (line := plain.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            fields[name] = value
        yield fields, plain.read(int(fields["Content-Length"]))
        plain.read(4)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row for each record of the archives in ``path``: page_id, url, record_type,
    refers_to, payload_bytes, payload_digest and, if wanted, payload (null for revisits).

    A response's size and digest are taken from the payload as read; a revisit has those of
    the full payload in its header.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        schema = schema if with_payload else schema.remove(6)
        number = lambda value: int(value[len(RECORD_ID) + 1:-1]) if value and value != f"<{RECORD_ID}>" else None
        for batch in batches:
            for path in batch.column(0):
                rows, size = [], 0
                with open_file(path.as_py()) as stream:
                    for fields, block in records_in(stream):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        kind = fields["WARC-Type"]
                        if kind == "response":
                            length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        else:
                            length = int(head.rpartition(b"Content-Length: ")[2])
                            digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
                        rows.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
                                     number(fields.get("WARC-Refers-To")), length, digest, payload)[:len(schema)])
                        size += len(block) if with_payload else 100
                        if size > 8_000_000:
                            yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
    kinds = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    each = archives.select("path").repartition(max(1, archives.count()))
    return each.mapInArrow(read, kinds + (", payload binary" if with_payload else ""))


def round_trip(pages: DataFrame, **options) -> DataFrame:
    """Write ``pages`` to archives in the session's scratch storage and read their records back."""
    return read_archives(write_archives(pages, scratch_path(pages.sparkSession, "warc"), **options), with_payload=False)
