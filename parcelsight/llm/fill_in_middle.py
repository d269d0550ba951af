"""Fill-in-the-middle examples: texts whose middle part moves behind its surroundings.

A text is cut twice, and a model that reads prefix and suffix first learns to write what
stands between them. One match of a repeated group keeps the end of every repetition, which
gives the number of units in a text and the place of any cut without counting in Python.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_POINT = r"(?s:.)"
MARKERS = ("<P>", "<S>", "<M>")  # stand before prefix, suffix and middle
PLAIN_PERCENT = 10  # of the texts stay as they are
SUFFIX_FIRST_PERCENT = 20  # of the others begin with their suffix


def draws(doc_id: object, seed: str) -> tuple[int, ...]:
    """Four numbers below 2^32 that depend on the id and the seed alone; a null id counts as empty."""
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack_from(">4I", hashlib.sha256(key.encode()).digest())


class MiddleCutter:
    """Cuts texts between units, which a pattern without capture groups describes."""

    def __init__(self, unit: str = CODE_POINT, markers: tuple[str, str, str] = MARKERS, seed: str = "1",
                 plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT):
        if len(set(markers)) < 3 or any(not m or any(m.endswith(m[:i]) for i in range(1, len(m))) for m in markers):
            raise ValueError("markers must differ and none may end as it begins, or a text could not be restored")
        self.units = regex.compile(f"({unit})*+")
        self.markers, self.seed = markers, seed
        self.plain_percent, self.suffix_first_percent = plain_percent, suffix_first_percent

    def cut(self, doc_id: object, text: str | None) -> tuple[str, str, int, int | None, int | None]:
        """Output text, form, number of units, and characters of prefix and middle (none if plain)."""
        text = text or ""
        match = self.units.fullmatch(text)
        ends = match.ends(1) if match else []
        first, second, form, side = draws(doc_id, self.seed)
        if not ends or any(m in text for m in self.markers) or form % 100 >= 100 - self.plain_percent:
            return text, "plain", len(ends), None, None
        ends.append(0)  # the end of no unit at all, as entry -1
        low, high = (ends[k - 1] for k in sorted((first % len(ends), second % len(ends))))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        p, s, m = self.markers
        if side % 100 < self.suffix_first_percent:
            return f"{s}{suffix}{p}{prefix}{m}{middle}", "spm", len(ends) - 1, low, high - low
        return f"{p}{prefix}{s}{suffix}{m}{middle}", "psm", len(ends) - 1, low, high - low


def with_middles(df: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``df`` with ``fim_text`` and how it was made: ``form`` (psm: prefix, suffix, middle; spm: suffix
    first; plain: unchanged), ``n_units``, ``prefix_chars`` and ``middle_chars``.

    ``options`` are those of ``MiddleCutter``. Whether and where a text is cut depends on its id
    alone, so reruns agree and rows that repeat an id are cut alike. Empty and null texts become
    empty plain ones; texts that hold a marker, or that the units do not cover from end to end,
    stay plain. Columns that already have the new names are replaced. A text needs about 50 bytes
    of memory a unit while it is cut.
    """
    cutter = MiddleCutter(**options)
    made = {"fim_text": pa.string(), "form": pa.string(), "n_units": pa.int64(), "prefix_chars": pa.int64(),
            "middle_chars": pa.int64()}

    @F.arrow_udf("struct<fim_text:string,form:string,n_units:bigint,prefix_chars:bigint,middle_chars:bigint>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            found = zip(*(cutter.cut(i.as_py(), t.as_py()) for i, t in zip(ids, texts)))
            columns = list(found) or [()] * len(made)
            yield pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, made.values())], list(made))

    rest = [c for c in df.columns if c not in made]
    return df.withColumn("_cut", cut(doc_id, text)).select(*rest, "_cut.*")


def restored(fim_text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an output of ``with_middles`` was made from."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(fim_text, start, -1), end, 1)

    prefix, suffix, middle = markers  # each stands in the output once
    last = F.substring_index(fim_text, middle, -1)
    return (F.when(form == "psm", F.concat(between(prefix, suffix), last, between(suffix, middle)))
            .when(form == "spm", F.concat(between(prefix, middle), last, between(suffix, prefix))).otherwise(fim_text))
