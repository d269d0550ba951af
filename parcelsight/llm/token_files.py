"""Token-id files: one array of ids with Elias-Fano coded document boundaries.

A file holds the ids of its documents end to end at fixed width, ready to be mapped into
memory. Where each document starts is a rising list of numbers, which Elias-Fano coding
stores in about two bits each more than their low bits; a sparse table over it answers where
document i starts without unpacking the list. Document ids are stored the same way.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path, stored
from .bpe import codec
from .files import new_file, open_file

STEP = 256  # one in so many entries has its place in the select table
FOOTER = "<8sQQQQBqQ"  # name, documents, ids, bytes of boundaries and of document ids, id width, least id, null ids
NAME = b"TOKENS01"
ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint8)


class EliasFano:
    """A rising list of numbers from 0: low bits side by side, high bits in unary."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, places: np.ndarray):
        self.count, self.width, self.low, self.high, self.places = count, width, low, high, places

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        count, last = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (last // max(1, count)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=np.uint8)
        high[ones] = 1
        return cls(count, width, np.packbits(bits.ravel(), bitorder="little"), np.packbits(high, bitorder="little"),
                   ones[::STEP].astype("<u4"))

    def tobytes(self) -> bytes:
        parts = [self.low.tobytes(), self.high.tobytes(), self.places.tobytes()]
        return struct.pack("<QBQQ", self.count, self.width, len(parts[0]), len(parts[1])) + b"".join(parts)

    @classmethod
    def frombytes(cls, data: bytes) -> EliasFano:
        count, width, low, high = struct.unpack_from("<QBQQ", data)
        raw = np.frombuffer(data, np.uint8, offset=25)
        return cls(count, width, raw[:low], raw[low:low + high], np.frombuffer(raw[low + high:].tobytes(), "<u4"))

    def __getitem__(self, i: int) -> int:
        """Entry ``i``, found from the nearest place in the select table."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        place, left = int(self.places[i // STEP]), i % STEP
        byte = place >> 3
        ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little")[place & 7:])
        if left < len(ones):
            place += int(ones[left])
        else:
            left, byte = left - len(ones), byte + 1
            while left >= (sums := np.cumsum(ONES[self.high[byte:byte + 64]]))[-1]:
                left, byte = left - int(sums[-1]), byte + 64
            within = int(np.searchsorted(sums, left, side="right"))
            left -= int(sums[within - 1]) if within else 0
            place = (byte + within) * 8 + int(np.flatnonzero(np.unpackbits(self.high[byte + within:byte + within + 1], bitorder="little"))[left])
        start = i * self.width
        chunk = int.from_bytes(self.low[start >> 3:(start + self.width + 7) >> 3].tobytes(), "little")
        return place - i << self.width | chunk >> (start & 7) & (1 << self.width) - 1

    def values(self) -> np.ndarray:
        """All entries."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count].astype(np.uint64)
        bits = np.unpackbits(self.low, bitorder="little", count=self.count * self.width).reshape(self.count, self.width)
        low = (bits.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (ones - np.arange(self.count, dtype=np.uint64) << np.uint64(self.width) | low).astype(np.int64)


class TokenFile:
    """An open token file: ``len``, the ids of document i, and where each one starts."""

    def __init__(self, path: str):
        self.stream = open_file(path)
        size = self.stream.size()
        self.stream.seek(size - struct.calcsize(FOOTER))
        name, self.count, self.ids, starts, docs, self.width, self.least, self.nulls = struct.unpack(FOOTER, self.stream.read(struct.calcsize(FOOTER)))
        if name != NAME:
            raise ValueError(f"{path} is no token file")
        self.stream.seek(self.ids * self.width)
        self.starts = EliasFano.frombytes(self.stream.read(starts))
        self.docs = EliasFano.frombytes(self.stream.read(docs))

    def __len__(self) -> int:
        return self.count

    def doc_ids(self) -> list[int | None]:
        return [None] * self.nulls + (self.docs.values() + self.least).tolist()

    def read(self, start: int, end: int) -> np.ndarray:
        self.stream.seek(start * self.width)
        return np.frombuffer(self.stream.read((end - start) * self.width), f"<u{self.width}")

    def __getitem__(self, i: int) -> np.ndarray:
        return self.read(self.starts[i], self.starts[i + 1])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write the ids of every whole text, each with ``end_id`` behind it, to files in ``folder`` in
    ascending order of doc_id; return (part, path, documents, tokens), one row a file.

    Null texts are empty. Documents without an id come first; repeated ids each return. The
    order is by Spark's range partitions, a file each. An empty table makes no file.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, ids, ends = None, None, [], [0]
        bpe = codec(tokenizer)
        width = 2 if bpe.tokenizer.get_vocab_size() <= 1 << 16 else 4
        for batch in batches:
            for one, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    path, out = new_file(folder, ".tokens")
                found = bpe.encode(t.as_py())
                out.write(np.append(found, end_id).astype(f"<u{width}").tobytes())
                ids.append(one)
                ends.append(ends[-1] + len(found) + 1)
        if out is None:
            return
        known = np.array([i for i in ids if i is not None], dtype=np.int64)
        least = int(known[0]) if len(known) else 0
        starts, docs = EliasFano.of(np.array(ends)).tobytes(), EliasFano.of(known - least).tobytes()
        out.write(starts + docs + struct.pack(FOOTER, NAME, len(ids), ends[-1], len(starts), len(docs), width, least, len(ids) - len(known)))
        out.close()
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([path]),
                               pa.array([len(ids)], pa.int64()), pa.array([ends[-1]], pa.int64())],
                              ["part", "path", "documents", "tokens"])

    ordered = rows.repartitionByRange(parts, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    return stored(ordered.mapInArrow(write, "part int, path string, documents long, tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row for each document of the files: doc_id, start (ids of all documents before it),
    n_tokens, and ids_crc32 of its ids as little-endian unsigned 32-bit integers."""
    start, rows = 0, []
    for part in sorted(files.collect(), key=lambda r: r["part"]):  # one short row a file
        rows.append((part["path"], start))
        start += part["tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                doc_ids = file.doc_ids()
                for i in range(0, len(file), 1024):
                    at = np.array([file.starts[n] for n in range(i, min(i + 1024, len(file)) + 1)])
                    ids = file.read(at[0], at[-1]).astype("<u4")
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1] - at[0], at[1:] - at[0])]
                    yield pa.record_batch([pa.array(doc_ids[i:i + 1024], pa.int64()), pa.array(base + at[:-1]), pa.array(np.diff(at)),
                                           pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
    table = files.sparkSession.createDataFrame(rows, "path string, base long").repartition(max(1, len(rows)))
    return table.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write token files to the session's scratch storage and read every document back from them."""
    return read_token_files(write_token_files(docs, scratch_path(docs.sparkSession, "tokens"), tokenizer))
