"""Benchmark decontamination: a BM25 index of test items, queried by every passage.

Items are few and passages many, so the items are indexed and each training passage is
a query. Block-max WAND finds every item whose score passes the threshold without
scoring the others; the runs of words of such an item, and the words of its question and
its answer, are then compared with the passage before it counts as a leak.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
BLOCK = 2  # postings, or items, that share one bound
MIN_SCORE = 0.6  # of what the item's own text scores
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
MIN_WORDS = 0.5  # of the question's and of the answer's words; of two or more, one may always be missing
INDEX_CHARS = 20_000_000  # of item texts that one index holds; more items make more indexes
CELLS = 4_000_000  # passages times blocks of items whose bounds are added up at once


# Lower case, and a space for everything in ASCII that is neither letter nor digit.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's last sentence is its answer; an item of one sentence has only a question."""
    ends = [m.end() for m in re.finditer(r"[.?!]\s", text.rstrip())]
    return (words_of(text[:ends[-1]]), words_of(text[ends[-1]:])) if ends else (words_of(text), [])


def shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> set:
    """Runs of ``size`` words; of fewer words, the one run they make."""
    return set(zip(*(words[i:] for i in range(size)))) if len(words) >= size else {tuple(words)} if words else set()


class ItemIndex:
    """Impact-ordered knowledge of which words tell which items apart.

    Each posting holds an item and the word's BM25 weight in it as a share of the item's
    own score, so one threshold suits items of any length. A passage counts each word once.
    """

    def __init__(self, items: list[tuple[object, str]]):
        items = [(i, t) for i, t in items if words_of(t)]
        self.ids = [i for i, _ in items]
        self.runs = [shingles(words_of(t)) for _, t in items]
        self.parts = [[(shingles(p), shingles(p, 1)) for p in question_and_answer(t) if p] for _, t in items]
        items = [(i, words_of(t)) for i, t in items]
        self.longest = max((len(w) for _, w in items), default=0)
        lengths = np.array([len(w) for _, w in items], dtype=float)
        counts: dict[bytes, dict[int, int]] = {}
        for n, (_, words) in enumerate(items):
            for w in words:
                found = counts.setdefault(w, {})
                found[n] = found.get(n, 0) + 1
        own, weights = np.zeros(len(items)), {}
        for w, found in counts.items():
            idf = np.log(1 + (len(items) - len(found) + 0.5) / (len(found) + 0.5))
            at, tf = np.array(sorted(found)), np.array([found[n] for n in sorted(found)], dtype=float)
            value = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[at] / lengths.mean()))
            own[at] += value
            weights[w] = at, value
        self.term_of, self.postings, bounds = {}, [], []
        for w, (at, value) in weights.items():
            share = value / own[at]
            blocks = [(int(at[min(i + BLOCK, len(at)) - 1]), float(share[i:i + BLOCK].max())) for i in range(0, len(at), BLOCK)]
            self.term_of[w] = len(self.postings)
            self.postings.append((at.tolist(), share.tolist(), [b[0] for b in blocks], [b[1] for b in blocks]))
            bounds.append(share.max())
        self.bounds = np.array([*bounds, 0.0])  # the last is for words that no item has
        # The same bounds for blocks of neighbouring items, all words end to end.
        blocks = [np.unique(np.array(p[0]) // BLOCK, return_index=True) for p in self.postings]
        self.block_count = np.array([*(len(b[0]) for b in blocks), 0])
        self.block_start = np.r_[0, np.cumsum(self.block_count)]
        self.block_item = np.concatenate([b[0] for b in blocks] or [np.zeros(0, np.int64)])
        self.block_bound = np.concatenate([np.maximum.reduceat(p[1], b[1]) for b, p in zip(blocks, self.postings)] or [np.zeros(0)])

    def worth_a_search(self, terms: np.ndarray, passages: int, least: float) -> np.ndarray:
        """The passages for which the bounds of any block of items add up to ``least``."""
        half, size = np.arange(len(terms)) // self.longest, len(self.block_count)
        own = np.unique(np.concatenate([half * size + terms, (half - 1) * size + terms])[np.tile(terms >= 0, 2)])
        own = own[(own >= 0) & (own < passages * size)]
        passage, term = own // size, own % size
        count = self.block_count[term]
        at = np.arange(count.sum()) + np.repeat(self.block_start[term] - np.cumsum(count) + count, count)
        blocks = len(self.ids) // BLOCK + 1
        sums = np.bincount(np.repeat(passage, count) * blocks + self.block_item[at], self.block_bound[at], passages * blocks)
        return np.flatnonzero(sums.reshape(passages, blocks).max(axis=1) >= least - 1e-9)

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items that the terms score at ``least`` or more, by block-max WAND."""
        found, cursors = [], [[self.postings[t][0][0], 0, t] for t in terms]
        while cursors:
            cursors.sort()
            total = 0.0
            for pivot, (item, _, t) in enumerate(cursors):
                total += self.bounds[t]
                if total >= least - 1e-9:
                    break
            else:
                return found
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            # Bounds of the blocks that could hold the pivot item, and where the first of them ends.
            bound, ends = 0.0, []
            for _, _, t in cursors[:pivot + 1]:
                block = bisect_left(self.postings[t][2], item)
                if block < len(self.postings[t][2]):
                    bound += self.postings[t][3][block]
                    ends.append(self.postings[t][2][block] + 1)
            if bound >= least - 1e-9:
                if cursors[0][0] == item:
                    score = sum(self.postings[t][1][at] for _, at, t in cursors[:pivot + 1])
                    if score >= least - 1e-9:
                        found.append((item, score))
                    target = item + 1
                else:
                    target = item
            else:
                target = min([*ends, *(c[0] for c in cursors[pivot + 1:pivot + 2])], default=item + 1)
                target = max(target, item + 1)
            moved = []
            for c in cursors[:pivot + 1]:
                at = bisect_left(self.postings[c[2]][0], target, c[1])
                if at < len(self.postings[c[2]][0]):
                    moved.append([self.postings[c[2]][0][at], at, c[2]])
            cursors = moved + cursors[pivot + 1:]
        return found

    def overlap(self, item: int, passage: list[set]) -> float:
        """The share of the item's runs of words in a passage, given as its runs of each length.

        A copy in one piece is measured by all runs, so that a changed word counts the same
        in a short answer as elsewhere, but needs words of both question and answer; a part of
        one word needs that word. Where they stand apart, the runs of each count, the smaller
        share of the two.
        """
        def share(runs: set) -> float:
            return sum(r in passage[len(r) - 1] for r in runs) / len(runs)
        apart = min(share(runs) for runs, _ in self.parts[item])
        both = all(len(words - passage[0]) <= max(len(words) > 1, int((1 - MIN_WORDS) * len(words)))
                   for _, words in self.parts[item])
        return max(apart, share(self.runs[item])) if both else apart

    def leaks(self, text: str | None, min_score: float, min_overlap: float) -> dict[int, tuple[float, float]]:
        """Items that a passage of the text holds: number -> (score, overlap).

        Passages are twice as long as the longest item and start an item's length apart, so
        each place an item can stand at lies whole in one of them.
        """
        words = words_of(text)
        if not words or not self.ids:
            return {}
        terms = np.fromiter(map(self.term_of.get, words, repeat(-1)), np.int64, len(words))
        starts = np.arange(0, max(1, len(words) - self.longest), self.longest)
        ends = np.minimum(starts + 2 * self.longest, len(words))
        out: dict[int, tuple[float, float]] = {}
        few = max(1, CELLS // (len(self.ids) // BLOCK + 1))
        worth = (i + n for i in range(0, len(starts), few)
                 for n in self.worth_a_search(terms[starts[i]:ends[min(i + few, len(starts)) - 1]], len(starts[i:i + few]), min_score))
        for n in worth:
            start, end = starts[n], ends[n]
            own = set(terms[start:end].tolist()) - {-1}
            passage = None
            for item, score in self.search(sorted(own), min_score):
                passage = passage or [shingles(words[start:end], n) for n in range(1, SHINGLE_WORDS + 1)]
                overlap = self.overlap(item, passage)
                if overlap >= min_overlap and (score, overlap) > out.get(item, (0, 0)):
                    out[item] = score, overlap
        return out


def find_leaks(df: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP,
               index_chars: int = INDEX_CHARS) -> DataFrame:
    """One row (doc_id, item_id, score, overlap) for each test item that a document holds.

    ``score`` is BM25 as a share of the item's own, ``overlap`` the share of the item's
    five-word runs found in the passage (see ``ItemIndex.overlap``). Items without words and
    null texts match nothing; equal items each return. An index holds about ``index_chars``
    characters of items; a larger benchmark is split over several indexes, which all
    documents query in turn, so what is sent to the tasks at once stays bounded.
    """
    tests = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    chars = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // index_chars
    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {tests.schema['item_id'].dataType.simpleString()}"
    spark, out = df.sparkSession, None

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, shared.value.ids[n], *found) for i, t in enumerate(batch.column(1))
                        for n, found in sorted(shared.value.leaks(t.as_py(), min_score, min_overlap).items())]
                at, ids, scores, overlaps = zip(*rows) if rows else ((), (), (), ())
                yield pa.record_batch([batch.column(0).take(pa.array(at, pa.int64())), pa.array(ids, kind),
                                       pa.array(scores, pa.float64()), pa.array(overlaps, pa.float64())],
                                      ["doc_id", "item_id", "score", "overlap"])
        return run

    kind = pa.string() if "string" in kinds.split("item_id ")[1] else pa.int64() if "bigint" in kinds.split("item_id ")[1] else pa.int32()
    for part in range(parts):
        some = tests.where(F.expr(f"pmod(xxhash64(item_id, text), {parts}) = {part}")).collect()
        shared = spark.sparkContext.broadcast(ItemIndex(sorted(((r[0], r[1]) for r in some), key=str)))
        found = docs.mapInArrow(search(shared), f"{kinds}, score double, overlap double")
        out = found if out is None else out.union(found)
    return out


def drop_leaking(df: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``df`` without the documents that hold a test item; rows without an id stay."""
    leaking = find_leaks(df, items, doc_id, **options).select(F.col("doc_id").alias(doc_id)).distinct()
    return df.join(leaking, doc_id, "left_anti").select(df.columns)
