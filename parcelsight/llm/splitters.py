"""Sampled splitters: boundaries that cut a table into ranges of about equal weight."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 64


def sampled_splitters(df: DataFrame, key: str, weight: str | None, ranges: int, spread: list[str],
                      samples_per_range: int = SAMPLES_PER_RANGE) -> list:
    """Quantiles of ``key``, at most ``ranges - 1``, from a sample that takes a row with a chance
    in proportion to ``weight`` (none: all alike). A heavy key may be a boundary several times.

    The sample is chosen by a hash of the ``spread`` columns, so reruns agree. It holds about
    ``samples_per_range`` keys a range whatever the size of the table.
    """
    size = F.col(weight).cast("double") if weight else F.lit(1.0)
    total = df.agg(F.sum(size)).first()[0]
    if not total:
        return []
    rate = ranges * samples_per_range / total
    draw = F.expr(f"pmod(xxhash64({', '.join(f'`{c}`' for c in spread)}, 17), 1000000007)") / 1000000007.0
    keys = sorted(r[0] for r in df.where(F.col(key).isNotNull() & (draw < size * rate)).select(key).toLocalIterator())
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []


def range_bounds(splitters: list, key) -> tuple[int, int]:
    """First and last range that can hold ``key``; more than one if it is a repeated boundary."""
    low = bisect_left(splitters, key)
    high = bisect_right(splitters, key)
    return (low + 1, high) if high > low + 1 else (high, high)
