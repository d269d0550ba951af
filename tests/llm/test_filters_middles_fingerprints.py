"""Filter audit, fill-in-the-middle and weighted fingerprints against plain versions."""

import hashlib
import os
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelsight.llm import fill_in_middle, filter_audit, jobs, weighted_fingerprints


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not present")
    return path


def run_every_order(docs, names, marks):
    """Apply the filters one after the other; docs are (part, failed names, labels)."""
    out = {}
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        removed_in_all = Counter()
        for order in permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                removed_in_all[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in d[1] for d in own) - len(gone), sum(d[1] == {name} for d in own),
                    *(sum(m in d[2] for d in gone) for m in marks)]
        for key in [k for k in out if k[0] == part]:
            out[key].append(removed_in_all[key[1][key[2] - 1]])
    return out


def test_filter_interactions(spark, folder):
    table, labels = (pd.read_parquet(os.path.join(folder, f"{n}.parquet")) for n in ("documents", "labels"))
    marks = {i: {n for n, v in (("good", q), ("toxic", t)) if v == 1} for i, q, t in labels[["doc_id", "quality", "toxic"]].itertuples(index=False)}
    seen, docs = set(), []
    for i, text, source in table.sort_values("doc_id")[["doc_id", "text", "source"]].itertuples(index=False):
        text = text or ""
        words = text.encode().split()
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "E": text in seen,
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text))}
        seen.add(text)
        docs.append((source or "", {n for n, f in fails.items() if f}, marks.get(i, set())))
    found = {(r[0], r[1], r[2]): list(r[3:]) for r in jobs.filter_interactions(spark, folder).collect()}
    assert found == run_every_order(docs, "ABCDE", ["good", "toxic"])


def test_bit_counts():
    for n in (0, 1, 2, 3, 10, 1000):
        words = np.random.default_rng(n).integers(0, 1 << 32, n).astype(np.uint32)
        assert filter_audit.bit_counts(words).tolist() == [int((words >> np.uint32(b) & np.uint32(1)).sum()) for b in range(32)]


def test_audit_of_unusual_rows(spark):
    # Made up for the test: null conditions, parts and ids, repeated rows, clashing names, no rows.
    docs = spark.createDataFrame([(1, "x", None, True), (1, "x", None, True), (None, "x", "p", False), (None, "y", "p", None), (3, "x", "p", True)],
                                 "doc_id long, text string, part string, n0 boolean")
    copies = filter_audit.with_later_copies(docs, "doc_id", "text")
    assert sorted((r["doc_id"] or 0, r["text"], r["later_copy"]) for r in copies.collect()) == [
        (0, "x", True), (0, "y", False), (1, "x", False), (1, "x", False), (3, "x", True)]
    audit = filter_audit.audit_filters(copies, {"N": F.col("n0"), "L": F.col("later_copy")}, F.col("part"), {"first": F.col("doc_id") == 1})
    rows = [("" if r["part"] is None else r["part"], set(n for n, f in (("N", r["n0"]), ("L", r["later_copy"])) if f),
             {"first"} if r["doc_id"] == 1 else set()) for r in copies.collect()]
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in audit.collect()} == run_every_order(rows, "NL", ["first"])
    assert filter_audit.audit_filters(copies.where("false"), {"N": F.col("n0")}, F.col("part"), {}).count() == 0


def test_middles_to_fill(spark, folder):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.middles_to_fill(spark, folder).collect()}
    table = pd.read_parquet(os.path.join(folder, "documents.parquet"))
    assert len(found) == len(table)
    for i, text in zip(table.doc_id, table.text):
        text = text or ""
        n, key = len(text), digest(f"1:{i}")
        h1, h2, h3, h4 = (int(key[k:k + 8], 16) for k in (0, 8, 16, 24))
        a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            wanted = (n, "plain", None, None, digest(text))
        elif h4 % 100 < 20:
            wanted = (n, "spm", a, b - a, digest(f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"))
        else:
            wanted = (n, "psm", a, b - a, digest(f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"))
        assert found[i] == (*wanted, digest(text))


def test_middles_of_unusual_texts(spark):
    # Made up for the test: broken markers, markers, line ends, many scripts, no text, a very long text.
    texts = [None, "", "<P", "a<S>b", "<", "\r\n\n", "é \U0001f600 中", "x" * 3_000_000]
    docs = spark.createDataFrame([(i, t, "kept") for i in (None, *range(40)) for t in texts[:7]] + [(1, texts[7], "kept")],
                                 "doc_id long, text string, form string")
    made = fill_in_middle.with_middles(docs, plain_percent=0)
    back = made.withColumn("back", fill_in_middle.restored(F.col("fim_text"), F.col("form"))).collect()
    assert len(back) == 41 * 7 + 1 and all(r["back"] == (r["text"] or "") for r in back)
    assert {r["text"] for r in back if r["form"] == "plain"} == {None, "", "a<S>b"}
    by_word = fill_in_middle.with_middles(spark.createDataFrame([(i, "one two  three") for i in range(30)], "doc_id long, text string"),
                                          unit=r"\S+\s*").collect()
    assert {r["n_units"] for r in by_word} == {3} and {r["prefix_chars"] for r in by_word} <= {None, 0, 4, 9, 14}
    assert fill_in_middle.with_middles(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle.MiddleCutter(markers=("aba", "<S>", "<M>"))


def test_fingerprints_agree_as_often_as_the_bags_are_alike():
    rng = np.random.default_rng(3)
    for extra in (0, 40, 200):
        one = Counter({f"w{i}": int(n) for i, n in enumerate(rng.integers(1, 9, 150))})
        other = Counter({w: max(1, n + int(rng.integers(-2, 3))) for w, n in one.items()}) + Counter(f"x{i}" for i in range(extra))
        exact = sum((one & other).values()) / sum((one | other).values())
        a, b = (weighted_fingerprints.fingerprint(" ".join(c.elements()), 4096) for c in (one, other))
        same = np.mean([a[i:i + 4] == b[i:i + 4] for i in range(0, len(a), 4)])
        assert abs(same - exact) < 0.04


def test_fingerprints_of_unusual_texts(spark):
    # Made up for the test.
    texts = [None, "", " \n", "a", "a a", "b a b", "b b a", "word " * 300_000, " ".join(map(str, range(5000)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "fingerprint long, text string")
    made = weighted_fingerprints.with_fingerprints(docs, {"text": "print"})
    found = {r["fingerprint"]: r["print"] for r in made.collect()}
    assert found[0] == found[1] == found[2] == "0" * 256 and found[5] == found[6]
    assert len({found[i] for i in (0, 3, 4, 5, 7, 8)}) == 6
    pairs = made.withColumn("lost", F.when(F.col("text").isNotNull(), F.col("print")))
    like = {r[0]: r[1] for r in pairs.select("fingerprint", weighted_fingerprints.likeness("print", "lost")).collect()}
    assert like == {i: None if texts[i] is None else 1.0 for i in range(len(texts))}
    assert weighted_fingerprints.with_fingerprints(docs.where("false"), {"text": "print"}).count() == 0
