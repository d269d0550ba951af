"""What each filter of a chain costs, in every order of the filters.

Each document becomes a word of 32 bits: bit s tells whether it survives the subset s of up
to five filters. Counting the bits of all words by position gives the survivors of every
subset, for each part of the corpus and each label, and these counts answer every question
about an order of the filters: what each step removes, what an earlier one took from it,
and how much good is lost. No order is ever run.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOST_FILTERS = 5
PARTS_HELD = 4096  # parts whose counts a task gathers before it hands them on
LAST = (1 << 63) - 1
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"  # of code and tables
COUNTS = T.StructType([T.StructField(n, T.LongType()) for n in ("words", "different", "chars", "capitals", "symbols")])


def survival_word(failing: list[Column]) -> Column:
    """A long whose bit s is set if the document fails no filter of subset s; null is no failure."""
    subsets = range(1 << len(failing))
    lost = [F.when(fails, F.lit(sum(1 << s for s in subsets if s >> i & 1))).otherwise(F.lit(0)).cast("long")
            for i, fails in enumerate(failing)]
    return reduce(Column.bitwiseOR, lost).bitwiseXOR(F.lit((1 << len(subsets)) - 1).cast("long"))


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Carry-save adders turn three words of one weight into one that holds the sum bits and one,
    of twice the weight, that holds the carries, for all 32 positions at once. Only the two
    words or fewer that remain of each weight are taken apart.
    """
    counts, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * n:]])
        bits = np.unpackbits(words.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
        counts += weight * bits.sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(df: DataFrame, failing: list[Column], part: Column, marks: list[Column]) -> DataFrame:
    """Rows (part, subset, n0, n1, ...) for each part and each subset of the filters: how many
    documents survive it, and how many of those have each mark."""
    if not 1 <= len(failing) <= MOST_FILTERS:
        raise ValueError(f"a word has room for the subsets of one to {MOST_FILTERS} filters")
    marked = [F.when(m, 1 << i).otherwise(0) for i, m in enumerate(marks)]
    rows = df.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), survival_word(failing).alias("word"),
                     reduce(Column.bitwiseOR, marked, F.lit(0)).alias("marks"))
    columns, subsets, n_marks = [f"n{i}" for i in range(len(marks) + 1)], 1 << len(failing), len(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for name, counts in held.items():
                yield pa.record_batch([pa.array([name] * subsets, pa.string()), pa.array(range(subsets), pa.int32()),
                                       *(pa.array(c[:subsets]) for c in counts)], ["part", "subset", *columns])
            held.clear()

        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            code = parts.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            words = batch.column(1).to_numpy().astype(np.uint32)[order]
            marked = batch.column(2).to_numpy()[order]
            edges = np.searchsorted(code[order], np.arange(len(parts.dictionary) + 1))
            for name, start, end in zip(parts.dictionary.to_pylist(), edges, edges[1:]):
                own, its = words[start:end], marked[start:end]
                found = np.stack([bit_counts(own), *(bit_counts(own[its >> i & 1 == 1]) for i in range(n_marks))])
                held[name] = held[name] + found if name in held else found
            if len(held) > PARTS_HELD:
                yield from flush()
        yield from flush()

    counted = rows.mapInArrow(count, f"part string, subset int, {', '.join(f'{c} long' for c in columns)}")
    return counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in columns])


def audit_filters(df: DataFrame, filters: dict[str, Column], part: Column, marks: dict[str, Column]) -> DataFrame:
    """One row for each part, order of the filters and step, zeros included.

    ``filters`` maps a filter's name to the condition under which a document fails it, ``marks``
    a label to the condition that a document has it; null conditions count as false and a null
    part as empty text. ``filter_order`` joins the names in the order they apply, and a step's
    filter is the one at its place. The counts are: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail the filter but went earlier), ``unique_fails`` (fail this filter only),
    ``<mark>_lost`` (removed here, with the mark) and ``shapley`` (removed by the filter, summed
    over all orders). Repeated rows count each. An empty table gives an empty result.
    """
    names, places = list(filters), range(len(filters))
    subsets, whole = 1 << len(names), (1 << len(names)) - 1
    steps = [{"filter_order": "".join(names[i] for i in order), "step": n + 1, "filter": f,
              "before": sum(1 << i for i in order[:n]), "now": sum(1 << i for i in order[:n + 1])}
             for order in permutations(places) for n, f in enumerate(order)]
    survivors = subset_survivors(df, list(filters.values()), part, list(marks.values()))
    counts = [f"n{i}" for i in range(len(marks) + 1)]
    # At most 32 rows a part, in the order of the subsets.
    parts = survivors.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", *counts))).alias("s"))

    def kept(subset: int) -> Column:
        return F.col("s")[subset]["n0"]

    def orders_total(f: int) -> Column:
        without = [s for s in range(subsets) if not s >> f & 1]
        return reduce(Column.__add__, [(kept(s) - kept(s | 1 << f)) * (factorial(s.bit_count()) * factorial(len(names) - 1 - s.bit_count()))
                                       for s in without])

    step_type = "array<struct<filter_order:string,step:int,filter:int,before:int,now:int>>"
    rows = parts.select(
        "part", "s", F.array(*[kept(0) - kept(1 << f) for f in places]).alias("fails"),
        F.array(*[kept(whole ^ 1 << f) - kept(whole) for f in places]).alias("alone"),
        F.array(*[orders_total(f) for f in places]).alias("total"),
        F.explode(F.from_json(F.lit(json.dumps(steps)), step_type)).alias("at"))

    def gone(count: str) -> Column:
        return F.expr(f"s[at.before].{count} - s[at.now].{count}")
    return rows.select(
        "part", "at.filter_order", "at.step", F.expr("s[at.now].n0").alias("kept"), gone("n0").alias("removed"),
        (F.expr("fails[at.filter]") - gone("n0")).alias("redundant"), F.expr("alone[at.filter]").alias("unique_fails"),
        *[gone(c).alias(f"{m}_lost") for m, c in zip(marks, counts[1:])], F.expr("total[at.filter]").alias("shapley"))


def with_later_copies(df: DataFrame, doc_id: str, same: str, name: str = "later_copy") -> DataFrame:
    """``df`` with the boolean ``name``: whether a row with a smaller ``doc_id`` has the same value
    in ``same``. Rows without an id count as the last; of rows with one id none is earlier.

    The first row of each value is found by its id, so that a value which very many rows share is
    combined before the shuffle and never meets in one task.
    """
    place = F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST))
    rows = df.withColumn("_place", place)
    first = (rows.groupBy(F.col(same).alias("_same")).agg(F.min("_place").alias("_first")))
    return (rows.join(first, (F.col("_place") == F.col("_first")) & F.col(same).eqNullSafe(F.col("_same")), "left")
            .withColumn(name, F.col("_first").isNull()).drop("_place", "_same", "_first"))


@F.arrow_udf(COUNTS)
def text_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Numbers of words (they end at ASCII white space), different words, characters, A-Z, and
    symbols in each whole text; all zero for null."""
    names = COUNTS.names
    for texts in batches:
        found = np.zeros((len(texts), len(names)), dtype=np.int64)
        for row, text in zip(found, texts):
            text = text.as_py() or ""
            raw = text.encode()
            words = raw.split()
            row[:] = (len(words), len(set(words)), len(text), *(len(raw) - len(raw.translate(None, some)) for some in (CAPITALS, SYMBOLS)))
        yield pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], names)
