"""Language identification by rank-order profiles.

A language profile is the list of its most frequent character n-grams, most frequent
first. A text gets the language whose profile its own list is closest to by the
out-of-place distance: the sum over the text's n-grams of how far each stands from its
place in the profile, with the largest distance for n-grams that the profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
PROFILE_SIZE = 300  # n-grams of a profile, and at most as many of a text
SAMPLE_PER_LANGUAGE = 2000  # about how many labelled texts of a language the fit reads
GRAMS_AT_ONCE = 2_000_000  # that a task counts together
SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(text: str | None) -> np.ndarray:
    """The 1- to 3-grams of lower-cased letters within words padded by a space, repeats
    included, each packed into an integer of 21 bits a character."""
    codes = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    codes[~_letters()[codes]] = SPACE
    gap = codes == SPACE
    codes = codes[np.r_[True, ~(gap[1:] & gap[:-1])]]
    if len(codes) < 3:
        return codes[:0]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    return np.concatenate([codes[codes != SPACE], pairs, triples[codes[1:-1] != SPACE]])


def ranked(text: str | None, size: int = PROFILE_SIZE) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first, ties by code."""
    found, counts = np.unique(grams(text), return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


class RankProfiles:
    """Profiles of several languages, ready to compare texts with."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.size, self.by_code = size, {}
        for lang in sorted(profiles):
            codes = np.array(profiles[lang], dtype=np.int64)
            order = np.argsort(codes)
            self.by_code[lang] = codes[order], order

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score: 1 for a text that ranks as its profile, 0 for one that shares nothing."""
        top = ranked(text, self.size)
        if not len(top) or not self.by_code:
            return UNKNOWN, 0.0
        best, least, place = UNKNOWN, np.inf, np.arange(len(top))
        for lang, (codes, ranks) in self.by_code.items():
            at = np.minimum(np.searchsorted(codes, top), len(codes) - 1)
            out_of_place = np.where(codes[at] == top, np.abs(ranks[at] - place), self.size).sum()
            if out_of_place < least:
                best, least = lang, out_of_place
        return best, float(1 - least / (self.size * len(top)))


def fit_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE,
                 sample_per_language: int = SAMPLE_PER_LANGUAGE) -> RankProfiles:
    """Learn one profile for each language in ``lang``; rows without a text or label are skipped.

    The fit reads a sample of about ``sample_per_language`` different texts a language, chosen by
    a hash of the text so that reruns agree; copies count once. Only the finished profiles reach
    the driver.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hash")).dropna()
    share = rows.groupBy("lang").agg((F.lit(float(sample_per_language)) / F.approx_count_distinct("hash")).alias("share"))
    sample = (rows.join(F.broadcast(share), "lang")  # one row a language, as many as there are profiles
              .where(F.expr("pmod(hash, 1000000)") < F.col("share") * 1_000_000)
              .dropDuplicates(["lang", "hash"]).select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for one in sorted(set(langs)):
                texts, parts = batch.column(1).take(pa.array(np.flatnonzero(langs == one))), []
                for n, text in enumerate(texts, 1):
                    parts.append(grams(text.as_py()))
                    if n == len(texts) or sum(map(len, parts)) > GRAMS_AT_ONCE:
                        found, counts = np.unique(np.concatenate(parts), return_counts=True)
                        yield pa.record_batch([pa.array([one] * len(found), pa.string()), found, counts.astype(np.int64)],
                                              ["lang", "gram", "n"])
                        parts.clear()

    place = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (sample.mapInArrow(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("place", F.row_number().over(place)).where(F.col("place") <= size))
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return RankProfiles(profiles, size)


def identify_languages(df: DataFrame, profiles: RankProfiles, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Null, empty and letterless texts get ``und`` and 0, as does everything if no language
    was learned; ties go to the alphabetically first language. Repeated rows each return. Columns that already have
    these names are replaced.
    """
    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [profiles.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])
    rest = [c for c in df.columns if c not in ("lang_pred", "score")]
    return df.select(*rest, predicted(F.col(text)).alias("_language")).select(*rest, "_language.*")
