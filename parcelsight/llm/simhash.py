"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

Two fingerprints of 64 bits that differ in at most three bits differ in at most one
bit in one of their halves. Each half is therefore indexed once as it is and once for
each of its bits left out; equal signatures bring all such pairs together, and the
whole fingerprints are compared before two documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..session import stored
from .components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
GROUP_LIMIT = 20_000  # fingerprints under one signature that a task compares; more are indexed again, finer


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, as an unsigned integer.

    A-Z count as lower case; words end at space, tab, line feed, vertical tab, form feed
    or carriage return. Shorter texts are one shingle; without a word the result is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, count, 65_536):  # keeps a very long text's bit table small
        bits = np.unpackbits(hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def with_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with ``fingerprint``, the SimHash of each whole text as a signed long."""
    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.array(found.view(np.int64))
    return df.withColumn("fingerprint", fingerprints(F.col(text)))


def _signatures(rows: DataFrame, width: int) -> DataFrame:
    """Rows (key, fp, free) once for each signature of the two segments of ``width`` bits
    that start at bit ``free``. The new ``free`` is the start of the segment not used."""
    whole, made = (1 << width) - 1, []
    for half in (0, 1):
        value = F.expr(f"shiftrightunsigned(fp, free + {half * width}) & {whole}")
        rest = F.col("free") + (1 - half) * width
        for slot in range(width + 1):  # the last slot keeps all bits
            kept = value.bitwiseAND(F.lit(whole & ~(1 << slot)))
            made.append(F.struct(F.xxhash64("key", F.lit(half * 64 + slot), kept).alias("key"), "fp", rest.alias("free")))
    return rows.select(F.explode(F.array(*made)).alias("_s")).select("_s.*")


def _spanning_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``values`` which reach each other in steps of at most
    ``max_bits`` bits; one fewer than the values of each such set."""
    ends, left = [(values[:0], values[:0])], values
    while len(left):
        edge, left = left[:1], left[1:]
        while len(edge) and len(left):
            reached = []
            for i in range(0, len(edge), 128):
                near = np.bitwise_count(edge[i:i + 128, None] ^ left[None]) <= max_bits
                hit = near.any(axis=0)
                ends.append((edge[i:i + 128][near.argmax(axis=0)[hit]], left[hit]))
                reached.append(left[hit])
                left = left[~hit]
                if not len(left):
                    break
            edge = np.concatenate(reached)
    return np.concatenate([e[0] for e in ends]), np.concatenate([e[1] for e in ends])


def _link(rows: DataFrame, max_bits: int, group_limit: int) -> DataFrame:
    """Links (a, b) among the fingerprints of each signature, with ``free`` -1; fingerprints
    of signatures with more than ``group_limit`` come back as (key, fp, free)."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(a, b, free):
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(free, pa.int32())],
                                   ["a", "b", "free"])

        def groups(keys, fps, free, last):
            """Handle the groups that are whole; return the rest."""
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
            end = len(keys) if last or not len(starts) else starts[-1]
            sizes = np.diff(np.r_[starts[starts < end], end])
            for start, size in zip(starts[:len(sizes)][sizes > 1], sizes[sizes > 1]):
                part = slice(start, start + size)
                if size > group_limit:
                    found.append(out(keys[part], fps[part], free[part]))
                elif size == 2:
                    pairs.append(start)
                else:
                    a, b = _spanning_links(fps[part], max_bits)
                    if len(a):
                        found.append(out(a, b, np.full(len(a), -1)))
            if pairs:
                at = np.array(pairs)
                a, b = fps[at], fps[at + 1]
                near = np.bitwise_count(a ^ b) <= max_bits
                found.append(out(a[near], b[near], np.full(near.sum(), -1)))
                pairs.clear()
            return keys[end:], fps[end:], free[end:]

        found, pairs, hot = [], [], None
        keys, fps, free = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32)
        for batch in batches:
            k, f, s = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if hot is not None:  # the rest of a group that is passed on
                n = int(np.searchsorted(k != hot, True)) if (k != hot).any() else len(k)
                found.append(out(k[:n], f[:n], s[:n]))
                hot = hot if n == len(k) else None
                k, f, s = k[n:], f[n:], s[n:]
            keys, fps, free = groups(np.r_[keys, k], np.r_[fps, f.view(np.uint64)], np.r_[free, s], False)
            if len(keys) > group_limit:
                found.append(out(keys, fps, free))
                hot, keys, fps, free = keys[0], keys[:0], fps[:0], free[:0]
            yield from found
            found.clear()
        groups(keys, fps, free, True)
        yield from found

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long, free int")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` at ``max_bits`` or fewer
    differing bits, three at most.

    Signatures that very many fingerprints share are indexed again by the half they do not
    fix, then by the quarter left; after that at most 2,048 different fingerprints can share
    one, so no group grows with the data.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments find fingerprints that differ in at most three bits")
    rows = prints.select(F.lit(0).cast("long").alias("key"), "fp", F.lit(0).alias("free"))
    links, parts = None, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for width in (32, 16, 8):
        # By a hash of it, or Spark would keep the few partitions that grouping by ``fp`` left.
        spread = rows.repartition(parts, F.xxhash64("fp"))
        found = stored(_link(_signatures(spread, width), max_bits, group_limit if width > 8 else 1 << 11), "near")
        near = found.where("free < 0").select("a", "b")
        links = near if links is None else links.union(near)
        rows = found.where("free >= 0").select(F.col("a").alias("key"), F.col("b").alias("fp"), "free")
        if rows.isEmpty():
            break
    return links


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """One row (doc_id, fingerprint long, component_id) for each row of ``df``.

    ``component_id`` is the smallest doc_id that a document reaches over links, its own
    included. Documents without a word share fingerprint 0 and are linked like any others.
    A row without an id takes part but names no component; repeated rows each return. An
    empty table gives an empty result.
    """
    docs = stored(with_fingerprints(df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text",
                                    shingle_words).select("doc_id", "fingerprint"), "fingerprints")
    first = docs.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first"))
    nodes = connected_components(fingerprint_links(first.select("fp"), max_bits, group_limit))
    rooted = (first.join(nodes, first.fp == nodes.node, "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(least, "root").select("fp", "component_id")
    return (docs.join(labels, docs.fingerprint == labels.fp, "left")
            .select("doc_id", "fingerprint", "component_id"))


def keep_first(df: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``df`` with only the smallest id of each group of near duplicates; rows without an id stay."""
    dropped = near_duplicates(df, doc_id, **options).where("doc_id > component_id").select(F.col("doc_id").alias(doc_id))
    return df.join(dropped.distinct(), doc_id, "left_anti").select(df.columns)
