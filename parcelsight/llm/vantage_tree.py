"""Nearest neighbours by inner product over vantage-point trees, one for each shard.

A node splits its vectors by their distance from one of them, the vantage point. With the
distance of a query from that point, the triangle inequality rules out sides that cannot
hold anything nearer than what is already found. Inner products become distances by one
more coordinate that gives all vectors of a shard the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

SHARD_ROWS = 4096
QUERY_ROWS = 1024
LEAF_ROWS = 256
SLACK = 1e-9  # for rounding in bounds and in products of whole blocks


class VantageTree:
    """A tree over the rows of ``vectors``, kept as an order of rows and two distances a node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = (vectors ** 2).sum(axis=1)
        self.square = float(norms.max(initial=0))
        extra = np.sqrt(np.maximum(0, self.square - norms))
        order = np.arange(len(ids))
        self.inner, self.outer = np.zeros(len(ids)), np.zeros(len(ids))
        todo = [(0, len(ids))]
        while todo:
            low, high = todo.pop()
            if high - low <= LEAF_ROWS:
                continue
            point, others = order[low], order[low + 1:high]
            away = np.sqrt(np.maximum(0, 2 * self.square - 2 * (vectors[others] @ vectors[point] + extra[others] * extra[point])))
            half = len(others) // 2
            near = np.argpartition(away, half)
            order[low + 1:high] = others[near]
            self.inner[low], self.outer[low] = away[near[:half]].max(), away[near[half:]].min()
            todo += [(low + 1, low + 1 + half), (low + 1 + half, high)]
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` nearest rows of each query, itself left out; missing ones
        score minus infinity. A side is skipped if ``factor`` times its least possible distance
        is beyond the k-th found so far: 1 searches exactly, more is faster and may miss some."""
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        norms = (queries ** 2).sum(axis=1)

        def reach(q: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(0, norms[q] + self.square - 2 * best[q, -1])) + SLACK

        def offer(q: np.ndarray, rows: slice, products: np.ndarray) -> None:
            at, row = np.nonzero(products >= best[q, -1][:, None] - SLACK)
            row = row + rows.start
            other = self.ids[row] != query_ids[q[at]]
            at, row = at[other], row[other]
            if not len(at):
                return
            # Equal vectors must tie exactly, so what may enter is multiplied out pair by pair.
            exact = (queries[q[at]] * self.vectors[row]).sum(axis=1)
            hit = np.unique(at)
            at = np.r_[at, np.repeat(hit, k)]
            scores, ids = np.r_[exact, best[q[hit]].ravel()], np.r_[self.ids[row], found[q[hit]].ravel()]
            order = np.lexsort((ids, -scores, at))
            first = np.searchsorted(at[order], hit)
            take = order[first[:, None] + np.arange(k)]
            best[q[hit]], found[q[hit]] = scores[take], ids[take]

        def visit(low: int, high: int, q: np.ndarray) -> None:
            if not len(q) or high <= low:
                return
            if high - low <= LEAF_ROWS:
                offer(q, slice(low, high), queries[q] @ self.vectors[low:high].T)
                return
            products = queries[q] @ self.vectors[low]
            offer(q, slice(low, low + 1), products[:, None])
            away = np.sqrt(np.maximum(0, norms[q] + self.square - 2 * products))
            middle = low + 1 + (high - low - 1) // 2
            within = away <= (self.inner[low] + self.outer[low]) / 2
            visit(low + 1, middle, q[within])
            visit(middle, high, q[~within])
            visit(middle, high, q[within & (factor * (self.outer[low] - away) <= reach(q))])
            visit(low + 1, middle, q[~within & (factor * (away - self.inner[low]) <= reach(q))])

        visit(0, len(self.ids), np.arange(len(queries)))
        return best, found


def usable(vector: str) -> F.Column:
    """Whether a vector takes part: neither null nor zero, and all components finite."""
    return (F.col(vector).isNotNull() & (F.size(vector) > 0)
            & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def nearest(df: DataFrame, queries: F.Column, k: int = 20, factor: float = 1.0, vec_id: str = "vec_id",
            vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each row that ``queries`` selects, its ``k`` nearest other rows by inner product in
    double precision: (query_id, rank from 1, vec_id, score), ties to the smaller vec_id.

    Rows without an id and vectors that are null, empty, zero or hold null or non-finite
    components take no part; vectors are compared with those of the same length. A row's own
    id is never its neighbour. Of rows that repeat an id, the one with the smallest vector counts. Vectors are dealt out by a hash of their id to shards of about
    ``shard_rows``; blocks of queries meet every shard, and only the best of a shard go on.
    """
    rows = df.where(F.col(vec_id).isNotNull() & usable(vector)).select(
        F.col(vec_id).cast("long").alias("id"), F.size(vector).alias("dim"), F.col(vector).cast("array<double>").alias("v"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = stored(rows, "vectors")
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = 1 + count // shard_rows, 1 + asking // QUERY_ROWS

    def packed(table: DataFrame, parts: int) -> DataFrame:
        def pack(key: tuple, group: pa.Table) -> pa.Table:
            group = group.combine_chunks()
            ids = group.column("id").to_numpy()
            values = group.column("v").combine_chunks().flatten().to_numpy()
            if len(np.unique(ids)) < len(ids):  # rows of one id are all here
                order = np.lexsort((*values.reshape(len(ids), -1).T[::-1], ids))
                order = order[np.unique(ids[order], return_index=True)[1]]
                ids, values = ids[order], values.reshape(-1, key[0].as_py())[order]
            return pa.table({"dim": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([key[1].as_py()], pa.int64()),
                             "ids": pa.array([ids.tobytes()], pa.binary()), "vs": pa.array([values.tobytes()], pa.binary())})
        part = F.expr(f"pmod(xxhash64(id), {parts})")
        return table.withColumn("part", part).groupBy("dim", "part").applyInArrow(pack, "dim int, part long, ids binary, vs binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, of = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                dim, shard, ids, vs, asks, qs = (batch.column(c)[row].as_py() for c in
                                                 ("dim", "shard", "ids", "vs", "query_ids", "query_vs"))
                if (dim, shard) != of:  # blocks of queries for one shard follow each other
                    tree, of = VantageTree(np.frombuffer(ids, np.int64), np.frombuffer(vs).reshape(-1, dim)), (dim, shard)
                asks = np.frombuffer(asks, np.int64)
                scores, found = tree.search(asks, np.frombuffer(qs).reshape(-1, dim), k, factor)
                real = scores > -np.inf
                yield pa.record_batch([np.repeat(asks, k)[real.ravel()], found[real], scores[real]],
                                      ["query_id", "vec_id", "score"])

    trees = packed(rows, shards).withColumnRenamed("part", "shard").repartition(shards, "dim", "shard")
    asked = (packed(rows.where("asks"), blocks).select("dim", F.col("ids").alias("query_ids"), F.col("vs").alias("query_vs"),
                                                       F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"))
             .repartition(shards, "dim", "shard"))
    near = trees.join(asked, ["dim", "shard"]).mapInArrow(search, "query_id long, vec_id long, score double")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
