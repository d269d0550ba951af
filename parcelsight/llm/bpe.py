"""Byte-pair encoding and decoding of whole texts by forced-boundary splitting.

A merge can never join two bytes that stand side by side in no vocabulary token.
Such a pair therefore marks a certain cut: the fragments on both sides are encoded
on their own and their ids put end to end, which gives exactly the ids of the whole
text, however long it is. Of the certain cuts, those before a space are used, as they
never fall inside a unit of the split pattern that runs before the merges.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies split a text before any merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FRAGMENT_BYTES = 2048
LONG_SPACE = 100_000  # characters of white space that the split pattern surely takes in one piece


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def unsettled() -> re.Pattern:
    """Matches characters that Unicode versions, and so libraries, may class differently."""
    old = unicodedata.ucd_3_2_0
    odd = [c for c in map(chr, range(0xD800)) if old.category(c) == "Cn" or old.category(c) != unicodedata.category(c)]
    return re.compile("[\x1c-\x1f\ud800-\U0010ffff" + re.escape("".join(odd)) + "]")


def has_long_space(text: str) -> bool:
    return len(text) > LONG_SPACE and max(map(len, re.findall(r"\s+", text)), default=0) > LONG_SPACE


class FragmentCodec:
    """Encodes and decodes as the tokenizer in a JSON file of the tokenizers library.

    Fragments go through the vocabulary's merges in one native call each. Those with
    characters that libraries class differently or very long white space, texts that spell
    out a special token, and tokenizers that are not plain byte-level BPE are left to the tokenizer itself.
    """

    def __init__(self, path: str, fragment_bytes: int = FRAGMENT_BYTES):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.fragment_bytes = fragment_bytes
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = [t.content for t in added.values()]
        spec = json.loads(self.tokenizer.to_str())
        before, model = spec["pre_tokenizer"] or {}, spec["model"]
        self.byte_level = (
            spec["normalizer"] is None and spec["post_processor"] is None and model["type"] == "BPE"
            and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
            and not model.get("dropout") and not model.get("ignore_merges"))
        if self.byte_level:
            self._read_vocabulary(added, model["merges"])

    def _read_vocabulary(self, added: dict, merges: list) -> None:
        alphabet = byte_alphabet()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = [b""] * (max([*vocabulary.values(), *added]) + 1)
        together = np.zeros((256, 256), dtype=bool)
        for token, i in vocabulary.items():
            self.token_bytes[i] = raw = bytes(alphabet[c] for c in token)
            together[list(raw[:-1]), list(raw[1:])] = True
        # cut_before_space[b]: no token holds byte b and then a space. Bytes of longer
        # characters and white space stay out: they may belong to a unit with the space.
        self.cut_before_space = ~together[:, 0x20]
        self.cut_before_space[[*range(0x21), *range(0x7F, 0x100)]] = False
        # Single bytes come first, then tokens in the order of the merges that make them.
        made = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
        order = [vocabulary[t] for t in dict.fromkeys([*(c for c in alphabet if c in vocabulary), *made])]
        self.byte_level = len(order) == len(vocabulary)
        self.merger = tiktoken.Encoding("fragments", pat_str=SPLIT, special_tokens={},
                                        mergeable_ranks={self.token_bytes[i]: rank for rank, i in enumerate(order)})
        self.id_of_rank = np.array(order, dtype="<u4")
        for i, token in added.items():
            self.token_bytes[i] = token.content.encode()

    def fragments(self, text: str) -> list[str]:
        """``text`` cut at certain cuts into pieces of ``fragment_bytes`` or a little more."""
        raw = text.encode()
        if len(raw) <= self.fragment_bytes:
            return [text]
        data = np.frombuffer(raw, dtype=np.uint8)
        cuts = np.flatnonzero((data[1:] == 0x20) & self.cut_before_space[data[:-1]]) + 1
        wanted = np.searchsorted(cuts, np.arange(self.fragment_bytes, len(raw), self.fragment_bytes))
        ends = [0, *np.unique(cuts[wanted[wanted < len(cuts)]]).tolist(), len(raw)]
        return [raw[a:b].decode() for a, b in zip(ends, ends[1:])]

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text (null: as the empty text), as little-endian unsigned 32-bit integers."""
        text = text or ""
        if not self.byte_level or any(t in text for t in self.added):
            return self._plain(text)
        odd = unsettled().search
        return np.concatenate([
            self._plain(f) if odd(f) or has_long_space(f) else self.id_of_rank[self.merger.encode_to_numpy(f, disallowed_special=())]
            for f in self.fragments(text)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included."""
        if not self.byte_level:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> FragmentCodec:
    """One codec for each file and Python worker."""
    return FragmentCodec(path)


def encode_texts(df: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the ids of each text as an int array. Null encodes as the empty text,
    to no ids; a column that is already called ``ids`` is replaced."""
    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [codec(path).encode(t.as_py()) for t in texts]
            ends = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
                np.concatenate(found or [np.empty(0, "<u4")]).astype(np.int32)))
    return df.withColumn(ids, encoded(F.col(text)))


def decode_ids(df: DataFrame, path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``df`` with the text of each id array; a null array gives null."""
    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in batches:
            yield pa.array([None if not a.is_valid else codec(path).decode(a.values.to_numpy()) for a in arrays],
                           pa.string())
    return df.withColumn(text, decoded(F.col(ids)))


def round_trip_digests(df: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded text in UTF-8) in place of the text.

    The ids are encoded, decoded and digested in one pass, so they never leave the task.
    """
    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for t in texts:
                ids = codec(path).encode(t.as_py())
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                             hashlib.sha256(codec(path).decode(ids).encode()).hexdigest()))
            n, a, b = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
                                             ["n_tokens", "ids_sha256", "decoded_sha256"])
    made = ["n_tokens", "ids_sha256", "decoded_sha256"]
    rest = [c for c in df.columns if c != text and c not in made]
    return df.select(*rest, digests(F.col(text)).alias("_digests")).select(*rest, "_digests.*")
