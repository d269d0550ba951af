"""Removal of repeated passages, with a count-min sketch as prefilter.

A window is a run of consecutive words. Windows that also start earlier in the corpus
are removed. Grouping every window of the corpus would shuffle several times its size,
so a first pass counts in a sketch: each window is counted under its anchor, the run of
few words inside it that hashes smallest, which equal windows share. Partition sketches
are merged; their counts are never too low, so a window that the sketch has once is
certainly unique. Only the others are grouped, exactly, in the second pass, by block of neighbours with the same anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WINDOW_WORDS = 20
ANCHOR_WORDS = 10
SKETCH_ROWS = 2
SKETCH_BITS = 26  # the finished filter has 2^26 bits a sketch row, 16 MB in all, at any size of the corpus
FACTOR = 0x9E3779B97F4A7C15
LAST = (1 << 63) - 1
FLUSH = 1_000_000  # counts that a task gathers before it hands them on
MANY_BLOCKS = 10_000  # different blocks of an anchor that one task compares


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word; words end at ASCII white space."""
    return np.fromiter(map(xxh3_64_intdigest, (text or "").encode().split()), np.uint64)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` words, built from runs of half the length."""
    if len(words) < n:
        return words[:0]
    if n == 1:
        return words
    half = run_hashes(words, n // 2)
    shifted = half[:len(words) - n + 1] * np.uint64(pow(FACTOR, n - n // 2, 1 << 64))
    second = half if n % 2 == 0 else run_hashes(words, n - n // 2)
    return shifted + second[n // 2:n // 2 + len(words) - n + 1]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def anchors(words: np.ndarray, window: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window the place of its anchor, the leftmost of its smallest runs; and all
    runs' hashes. Two equal windows have their anchors at different places."""
    runs = mixed(run_hashes(words, size))
    least = runs >> np.uint64(32) << np.uint64(32) | np.arange(len(runs), dtype=np.uint64)
    wanted, span = window - size + 1, 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), runs


def cells(runs: np.ndarray) -> list[np.ndarray]:
    """The cell of each run in each row of the sketch, of 2^32 cells."""
    again = mixed(runs * np.uint64(FACTOR))
    return [(again >> np.uint64(32)).astype(np.uint32), again.astype(np.uint32)]


def repeated_filter(texts: DataFrame, window: int, size: int, bits: int) -> np.ndarray:
    """The sketch of all texts, reduced to one bit for 2^(32-bits) neighbouring cells: whether
    one of them counts two or more. An array of bytes for each sketch row.

    A task sends only the cells it has met, in blocks by range; Spark merges each block on
    its own. What reaches the driver has the same size for any corpus.
    """
    spark = texts.sparkSession
    block_bits = min(14, max(4, (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: list[list[np.ndarray]] = [[] for _ in range(SKETCH_ROWS)]

        def flush() -> Iterator[pa.RecordBatch]:
            for row, parts in enumerate(met):
                if parts:
                    found, counts = np.unique(np.concatenate(parts), return_counts=True)
                    edges = np.searchsorted(found, np.arange(1, 1 << block_bits, dtype=np.uint64) << np.uint64(32 - block_bits))
                    blocks = [(b, c) for b, c in enumerate(zip(np.split(found, edges), np.split(counts > 1, edges))) if len(c[0])]
                    yield pa.record_batch([pa.array([row] * len(blocks), pa.int32()), pa.array([b for b, _ in blocks], pa.int32()),
                                           pa.array([c.tobytes() for _, (c, _) in blocks], pa.binary()),
                                           pa.array([c[m].tobytes() for _, (c, m) in blocks], pa.binary())],
                                          ["row", "block", "once", "more"])
                    parts.clear()
        size_now = 0
        for batch in batches:
            for text in batch.column(0):
                words = word_hashes(text.as_py())
                if len(words) < window:
                    continue
                places, runs = anchors(words, window, size)
                chosen = runs[places[np.r_[True, places[1:] != places[:-1]]]]
                for parts, c in zip(met, cells(chosen)):
                    parts.append(c)
                size_now += len(chosen)
                if size_now > FLUSH:
                    yield from flush()
                    size_now = 0
        yield from flush()

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        # Cells that a task met more than once are there twice.
        met = np.sort(np.frombuffer(b"".join(table.column(c)[i].as_py() for c in ("once", "more") for i in range(len(table))),
                                    dtype=np.uint32))
        again = met[1:][met[1:] == met[:-1]].astype(np.int64)
        marks = np.zeros(1 << (bits - block_bits), dtype=np.uint8)
        marks[(again >> (32 - bits)) & (len(marks) - 1)] = 1
        return pa.table({"row": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int32()),
                         "marks": pa.array([np.packbits(marks, bitorder="little").tobytes()], pa.binary())})

    merged = (texts.mapInArrow(sketch, "row int, block int, once binary, more binary").groupBy("row", "block")
              .applyInArrow(merge, "row int, block int, marks binary"))
    out = np.zeros((SKETCH_ROWS, 1 << block_bits, 1 << (bits - block_bits - 3)), dtype=np.uint8)
    for r in merged.toLocalIterator():
        out[r["row"], r["block"]] = np.frombuffer(r["marks"], dtype=np.uint8)
    return out.reshape(SKETCH_ROWS, -1)


def suspect_blocks(docs: DataFrame, marks, window: int, anchor_words: int, sketch_bits: int) -> DataFrame:
    """The windows that the sketch has more than once, in blocks of neighbours with one anchor.

    A row holds the block's first word and the 64-bit hashes of its windows; ``again`` has a
    byte for each, 1 if the same document has that window further up, or is null if none is.
    """
    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            rows, anchor, starts, keys, again = [], [], [], [], []
            for i, text in enumerate(batch.column(2)):
                words = word_hashes(text.as_py())
                if len(words) < window:
                    continue
                places, runs = anchors(words, window, anchor_words)
                first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
                chosen = runs[places[first]]
                maybe = np.ones(len(chosen), dtype=bool)
                for row, c in zip(marks.value, cells(chosen)):
                    c = c >> np.uint32(32 - sketch_bits)
                    maybe &= (row[c >> np.uint32(3)] >> (c & np.uint32(7)).astype(np.uint8) & 1).astype(bool)
                if not maybe.any():
                    continue
                found = run_hashes(words, window)
                repeat = np.ones(len(found), dtype=np.uint8)
                repeat[np.unique(found, return_index=True)[1]] = 0
                last = np.r_[first[1:], len(found)]
                for n in np.flatnonzero(maybe):
                    part = slice(first[n], last[n])
                    keys.append(found[part].tobytes())
                    again.append(repeat[part].tobytes() if repeat[part].any() else None)
                rows.append(np.full(int(maybe.sum()), i))
                anchor.append(chosen[maybe])
                starts.append(first[maybe])
            if rows:
                at = pa.array(np.concatenate(rows))
                yield pa.record_batch([batch.column(0).take(at), batch.column(1).take(at),
                                       pa.array(np.concatenate(anchor).view(np.int64)), pa.array(np.concatenate(starts).astype(np.int32)),
                                       pa.array(keys, pa.binary()), pa.array(again, pa.binary())],
                                      ["place", "text_hash", "anchor", "start", "keys", "again"])
    return docs.mapInArrow(suspects, "place long, text_hash long, anchor long, start int, keys binary, again binary")


def earlier_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For distinct blocks (anchor, keys, first) in the order of anchor and first: the blocks with
    windows that a block of a smaller document has too, as a byte for each window."""
    now, seen = None, {}
    for batch in batches:
        at, masks = [], []
        for i, (anchor, keys, first) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:3]))):
            if anchor != now:
                now, seen = anchor, {}
            keys = memoryview(keys).cast("q")
            mask = bytes([seen.setdefault(k, first) < first for k in keys])
            at.append(i)
            masks.append(mask if any(mask) else None)
        at = pa.array(at, pa.int64())
        yield pa.record_batch([batch.column(c).take(at) for c in (0, 3, 2)] + [pa.array(masks, pa.binary())],
                              ["anchor", "block", "first", "mask"])


def earlier_common_windows(blocks: DataFrame) -> DataFrame:
    """What ``earlier_windows`` finds, and the other blocks too, window by window: for anchors
    of a phrase that very many documents hold between different neighbours."""
    windows = (blocks.select("anchor", F.xxhash64("keys").alias("block"), "first", "keys", F.expr("int(length(keys) / 8)").alias("n"))
               .select("*", F.explode_outer(F.expr("sequence(0, n - 1)")).alias("at"))
               .withColumn("window", F.expr("substring(keys, at * 8 + 1, 8)")).drop("keys"))
    least = (windows.groupBy("anchor", "window").agg(F.min("first").alias("least"), F.max("first").alias("last"))
             .where("least < last").select(F.col("anchor").alias("its_anchor"), "window", "least"))
    # Joined by the window alone: Spark then shuffles both sides for it and can split a very common window.
    found = (windows.join(least, "window", "left").groupBy("anchor", "block", "first", "n")
             .agg(F.collect_set(F.expr("if(its_anchor = anchor and least < first, at, null)")).alias("found")))
    mask = F.expr("unhex(array_join(transform(sequence(0, n - 1), i -> if(array_contains(found, i), '01', '00')), ''))")
    return found.select("anchor", "block", "first", F.when(F.size("found") > 0, mask).alias("mask"))


def repeated_windows(df: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                     anchor_words: int = ANCHOR_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """One row (place, text_hash, hits) for each document with windows that start earlier, in a
    smaller doc_id or further up in the same document. ``place`` is the doc_id, for null the
    largest long; hits has runs of windows by their first word, with a byte for each window.

    Equal blocks are combined before the shuffle, so a passage that very many documents share
    costs one row a task. Each distinct block is then compared with those of its anchor, in
    one task unless the anchor has more than ``MANY_BLOCKS``.
    """
    docs = df.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("place"), F.xxhash64(text).alias("text_hash"),
                     F.col(text).alias("text"))
    marks = docs.sparkSession.sparkContext.broadcast(
        repeated_filter(docs.select("text"), window, anchor_words, sketch_bits))
    blocks = suspect_blocks(docs, marks, window, anchor_words, sketch_bits)
    # The null check, explode_outer and counting ``first`` keep the plans of all uses of the distinct
    # blocks alike up to their shuffle, so that it is made once.
    distinct = blocks.where("anchor is not null").groupBy("anchor", "keys").agg(F.min("place").alias("first"))
    common = distinct.groupBy("anchor").agg(F.count("first").alias("blocks")).where(F.col("blocks") > MANY_BLOCKS)
    distinct = distinct.join(F.broadcast(common), "anchor", "left")  # few anchors have that many
    known = (distinct.where("blocks is null").select("anchor", "keys", "first", F.xxhash64("keys").alias("block"))
             .repartition("anchor").sortWithinPartitions("anchor", "first")
             .mapInArrow(earlier_windows, "anchor long, block long, first long, mask binary")
             .union(earlier_common_windows(distinct.where("blocks is not null"))))
    whole = F.expr("cast(repeat('\\u0001', cast(length(keys) / 8 as int)) as binary)")
    hits = (blocks.withColumn("block", F.xxhash64("keys")).withColumn("whole", whole).drop("keys").join(known, ["anchor", "block"])
            .select("place", "text_hash", "start", F.when(F.col("place") > F.col("first"), F.col("whole"))
                    .otherwise(F.col("mask")).alias("mask"), "again").where("mask is not null or again is not null"))
    # A set, as rows with the same id and text bring the same hits.
    return hits.groupBy("place", "text_hash").agg(F.collect_set(F.struct("start", "mask", "again")).alias("hits"))


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                   anchor_words: int = ANCHOR_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``df`` with ``kept_text``, ``n_words`` and ``n_removed``.

    Every word under a window that starts earlier is removed. ``kept_text`` is the whole
    text, unchanged, where nothing was removed, else the kept words joined by one space.
    Null texts have no words and stay null. Of rows that repeat a doc_id none counts as
    earlier than the other. Rows without a doc_id, a whole number, count as the last. Columns that already have the new
    names are replaced.
    """
    made = ("kept_text", "n_words", "n_removed")
    found = repeated_windows(df, doc_id, text, window, anchor_words, sketch_bits)

    @F.arrow_udf("struct<kept_text:string,n_words:bigint,n_removed:bigint>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, hits in batches:
            kept, total, removed = [], [], []
            few = ((texts.slice(i, 500), hits.slice(i, 500)) for i in range(0, len(texts), 500))
            for t, found in (pair for a, b in few for pair in zip(a.to_pylist(), b.to_pylist())):
                words = (t or "").encode().split()
                total.append(len(words))
                if not found:
                    kept.append(t)
                    removed.append(0)
                    continue
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                for hit in found:
                    for mask in (hit["mask"], hit["again"]):
                        if mask:
                            at = hit["start"] + np.flatnonzero(np.frombuffer(mask, np.uint8))
                            edges[at] += 1
                            edges[at + window] -= 1
                stay = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                kept.append(b" ".join([words[i] for i in stay]).decode())
                removed.append(len(words) - len(stay))
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                                              pa.array(removed, pa.int64())], list(made))

    rest = [c for c in df.columns if c not in made]
    rows = df.select(F.struct(*rest).alias("row"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"),
                     F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("place"))
    return (rows.join(found, ["place", "text_hash"], "left").select("row", cut("text", "hits").alias("cut"))
            .select(*[F.col("row").getField(c).alias(c) for c in rest], "cut.*"))


def kept_digest(cut: DataFrame) -> DataFrame:
    """``cut`` with ``kept_sha256`` in place of the kept text: the digest of the kept words
    joined by one space, in UTF-8."""
    @F.arrow_udf("string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([hashlib.sha256(b" ".join((t.as_py() or "").encode().split())).hexdigest() for t in texts], pa.string())
    return cut.withColumn("kept_sha256", digest("kept_text")).drop("kept_text")
