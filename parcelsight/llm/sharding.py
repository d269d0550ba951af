"""Shards of near-equal size by sampled splitters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .splitters import sampled_splitters


def shard_by_size(df: DataFrame, shards: int, size: str = "size", group: str = "text_crc32", row_id: str = "doc_id",
                  ranges: int | None = None) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are ordered by a hash of ``group``, then of ``row_id``, so rows of one group lie side
    by side, and the order is cut where each shard's share of all bytes is full: shard sizes
    differ by less than two rows. Splitters from a size-weighted sample deal the rows out to
    ranges that tasks number on their own; ranges that got more than twice their share are
    subdivided, down to single groups of rows that are equal in both columns.

    Null ids and groups hash like values; a null size counts as 0; repeated rows each get a
    slot. An empty table gives an empty result. Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = df.sparkSession
    ranges = ranges or max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rest = [c for c in df.columns if c not in ("shard", "slot")]
    low_bits = F.xxhash64(F.lit(1), row_id).bitwiseAND(F.lit(0xFFFFFFFF))
    rows = stored(df.select(*rest, F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
                            F.shiftleft(F.xxhash64(group), 32).bitwiseOR(low_bits).alias("_key")), "shard-rows")
    splitters = np.unique(np.array(sampled_splitters(rows, "_key", "_size", ranges, ["_key"]), dtype=np.int64))

    def dealt(table: DataFrame, at: np.ndarray) -> DataFrame:
        @F.arrow_udf("int")
        def range_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for keys in batches:
                yield pa.array(np.searchsorted(at, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))
        return table.withColumn("_range", range_of("_key"))

    while True:
        placed = dealt(rows, splitters)
        sums = {r[0]: r[1:] for r in placed.groupBy("_range").agg(
            F.sum("_size"), F.count("*"), F.min("_key"), F.max("_key")).collect()}
        total = sum(s[0] for s in sums.values())
        full = [r for r, (amount, _, least, most) in sums.items() if amount > 2 * total / ranges and least < most]
        more = sampled_splitters(placed.where(F.col("_range").isin(full)), "_key", "_size", 4 * len(full), ["_key"]) if full else []
        finer = np.union1d(splitters, np.array(more, dtype=np.int64))
        if len(finer) == len(splitters):
            break
        splitters = finer

    offsets, size_before, rows_before = [], 0, 0
    for r in sorted(sums):
        offsets.append((r, size_before, rows_before))
        size_before, rows_before = size_before + sums[r][0], rows_before + sums[r][1]
    before = spark.createDataFrame(offsets, "_range int, _size_before long, _rows_before long")  # one row a range
    order = Window.partitionBy("_range").orderBy("_key", F.xxhash64(*rest))
    share = F.expr(f"(_size_before + _sum - _size) * {shards} div {max(total, 1)}").cast("int")
    numbered = stored(placed.withColumn("_sum", F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                      .withColumn("_n", F.row_number().over(order))
                      .join(F.broadcast(before), "_range")
                      .select(*rest, F.least(share, F.lit(shards - 1)).alias("shard"),
                              (F.col("_rows_before") + F.col("_n") - 1).alias("_row")), "shards")
    first = numbered.groupBy("shard").agg(F.min("_row").alias("_first"))  # one row a shard
    return numbered.join(F.broadcast(first), "shard").select(*rest, "shard", (F.col("_row") - F.col("_first")).alias("slot"))
