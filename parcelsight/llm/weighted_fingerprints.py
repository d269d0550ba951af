"""Document fingerprints by consistent weighted sampling.

A document is a bag of words, each weighted by how often it occurs. For every sample each
word draws numbers that depend on the word and the sample alone: two from a gamma
distribution and a shift. They decide at which weights the word is a candidate, and how good
a one. The best candidate is the sample. Two documents draw the same one with a chance equal
to their generalised Jaccard similarity: the sum of the smaller weights over that of the larger.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

SAMPLES = 64
DIGITS = 4  # hexadecimal digits that a fingerprint keeps of each sample
DRAW_BITS = 16
TERMS_AT_ONCE = 1024  # words of a text whose draws are in memory together


@lru_cache(maxsize=1)
def draws() -> tuple[np.ndarray, ...]:
    """2^16 draws that words pick from by hash: spacing and logarithm of the size, both of gamma
    distributions with shape 2, and shift; and what they cost a word of weight one."""
    random = np.random.RandomState(1)  # its numbers never change
    spacing, size = random.gamma(2, size=(2, 1 << DRAW_BITS)).astype(np.float32)
    shift = random.uniform(size=1 << DRAW_BITS).astype(np.float32)
    return spacing, np.log(size), shift, np.log(size) - spacing * (1 - shift)


@lru_cache(maxsize=1)
def multipliers(samples: int) -> np.ndarray:
    """An odd number for each sample; the upper bits of its product with a word's hash are that word's pick."""
    return np.random.RandomState(2).randint(0, 1 << 63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def draw_samples(terms: np.ndarray, weights: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """For each sample a hash of the chosen term and its level, from terms given as rising 64-bit hashes."""
    spacing, log_size, shift, cost_of_one = draws()
    best, chosen = np.full(samples, np.inf, dtype=np.float32), np.zeros(samples, dtype=np.uint64)
    each = np.arange(samples)
    for start in range(0, len(terms), TERMS_AT_ONCE):
        some, weight = terms[start:start + TERMS_AT_ONCE], weights[start:start + TERMS_AT_ONCE]
        picks = (some[:, None] * multipliers(samples) >> np.uint64(64 - DRAW_BITS)).view(np.int64)
        cost, row_of = cost_of_one[picks], np.zeros(len(some), dtype=np.int64)
        heavy = np.flatnonzero(weight > 1)  # a weight of one always has level 0
        own = picks[heavy]
        levels = np.floor(np.log(weight[heavy, None]).astype(np.float32) / spacing[own] + shift[own])
        cost[heavy] = log_size[own] - spacing[own] * (levels - shift[own] + 1)
        at = cost.argmin(axis=0)
        row_of[heavy] = np.arange(1, len(heavy) + 1)
        reached = np.vstack([np.zeros(samples), levels])[row_of[at], each].astype(np.uint64)
        better = cost[at, each] < best
        best = np.where(better, cost[at, each], best)
        chosen = np.where(better, (some[at] + reached) * np.uint64(0xD6E8FEB86659FD93), chosen)
    return chosen


def fingerprint(text: str | None, samples: int = SAMPLES) -> str:
    """Hexadecimal fingerprint of a whole text; words end at ASCII white space. Without a word it is all zeros."""
    words = Counter((text or "").encode().split())
    terms = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    order = np.argsort(terms)  # equal bags draw alike, whatever the order of their words
    weights = np.fromiter(words.values(), np.float64, len(words))[order]
    return (draw_samples(terms[order], weights, samples) >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


def with_fingerprints(df: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``df`` with a fingerprint for each text column: ``columns`` maps its name to the new column's.

    Null and empty texts, and those of white space alone, share one fingerprint. Memory does not
    grow with the length of a text beyond its own words. Existing columns of the new names are
    replaced; repeated rows each get theirs.
    """
    @F.arrow_udf("string")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py(), samples) for t in texts], pa.string())
    return df.withColumns({new: prints(F.col(text)) for text, new in columns.items()})


def agreement(one: pa.Array, other: pa.Array) -> pa.Array:
    """Share of samples on which two fingerprints of one length agree, for each pair; null if either is."""
    known = np.flatnonzero(one.is_valid().to_numpy(False) & other.is_valid().to_numpy(False))
    found = np.full(len(one), None, dtype=object)
    if len(known):
        left, right = (np.array(c.take(pa.array(known)).to_pylist(), dtype="S").view(f"S{DIGITS}").reshape(len(known), -1) for c in (one, other))
        found[known] = (left == right).mean(axis=1)
    return pa.array(found, pa.float64())


@F.arrow_udf(T.DoubleType())
def likeness(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """``agreement`` of two columns, an estimate of the documents' generalised Jaccard similarity."""
    for one, other in batches:
        yield agreement(one, other)
