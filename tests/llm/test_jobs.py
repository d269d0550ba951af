"""Each job over whole tables, against a plain version that looks at every row or pair."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

from parcelsight.llm import jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not present")
    return path


def read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def texts(folder):
    docs = read(folder, "documents")
    return {i: t for i, t in zip(docs.doc_id, docs.text)}


def test_languages(spark, folder):
    docs, found = read(folder, "documents"), rows(jobs.languages(spark, folder), "doc_id")
    assert len(found) == len(docs)
    right = total = 0
    for i, text, lang in zip(docs.doc_id, docs.text, docs.lang):
        assert found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= found[i]["score"] <= 1
        if not text or not any(c.isalpha() for c in text):
            assert found[i]["lang_pred"] == "und"
        elif found[i]["held_out"] and lang:
            right, total = right + (found[i]["lang_pred"] == lang), total + 1
    assert right >= 0.95 * total > 0


def test_repeated_passages(spark, folder):
    found, seen = rows(jobs.repeated_passages(spark, folder), "doc_id"), set()
    for i, text in sorted(texts(folder).items()):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone)
        assert found[i] == {"doc_id": i, "n_words": len(words), "n_removed": len(gone),
                            "kept_sha256": hashlib.sha256(kept).hexdigest()}


def test_benchmark_leaks(spark, folder):
    def shingles(text):
        words = (text or "").lower().encode().split()
        return set(zip(*(words[n:] for n in range(5))))
    docs = {i: shingles(t) for i, t in texts(folder).items()}
    items = {i: shingles(t) for i, t in read(folder, "benchmark").itertuples(index=False)}
    whole = {(d, i) for d, a in docs.items() for i, b in items.items() if b and len(a & b) >= 0.95 * len(b)}
    part = {(d, i) for d, a in docs.items() for i, b in items.items() if b and len(a & b) >= 0.5 * len(b)}
    found = {(r["doc_id"], r["item_id"]) for r in jobs.benchmark_leaks(spark, folder).collect()}
    assert whole <= found <= part and whole


def test_shards(spark, folder):
    found, docs = jobs.shards(spark, folder).toPandas(), texts(folder)
    assert sorted(found.doc_id) == sorted(docs)
    for r in found.itertuples():
        raw = (docs[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(raw) + 1, zlib.crc32(raw), "bytes")
    for _, part in found.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    sizes = found.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8))
    assert sizes.max() - sizes.min() <= 2 * found["size"].max()


def test_archived_pages(spark, folder):
    found, first = rows(jobs.archived_pages(spark, folder), "page_id"), {}
    pages = read(folder, "pages").sort_values("page_id")
    for i, html in zip(pages.page_id, pages.html):
        raw = (html or "").encode()
        response = first.setdefault(raw, i)
        assert found[i] == {
            "page_id": i, "payload_bytes": len(raw), "payload_digest": base64.b32encode(hashlib.sha1(raw).digest()).decode(),
            "record_type": "response" if response == i else "revisit", "refers_to": None if response == i else response}
    assert len(found) == len(pages)


def test_tokens(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    places = rows(jobs.token_offsets(spark, folder), "doc_id")
    digests = rows(jobs.bpe_round_trip(spark, folder), "doc_id")
    start, docs = 0, texts(folder)
    assert len(places) == len(digests) == len(docs)
    for i, text in sorted(docs.items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert digests[i] == {"doc_id": i, "n_tokens": len(ids), "ids_sha256": hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                              "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest()}
        assert places[i] == {"doc_id": i, "start": start, "n_tokens": len(ids) + 1,
                             "ids_crc32": zlib.crc32(np.array([*ids, 0], "<u4").tobytes())}
        start += len(ids) + 1


def test_nearest_vectors(spark, folder):
    table = read(folder, "embeddings")
    good = [(i, np.array(v, dtype=float)) for i, v in zip(table.vec_id, table.embedding)
            if v is not None and all(x is not None for x in v)]
    good = [(i, v) for i, v in good if np.isfinite(v).all() and v.any()]
    found = {}
    for r in jobs.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    wanted = [i for i, _ in good if i % 20 == 0]
    assert sorted(found) == sorted(wanted)
    for i, v in good:
        if i % 20 == 0:
            near = sorted((-float((v * w).sum()), j) for j, w in good if j != i and len(w) == len(v))[:20]
            assert [(n + 1, j) for n, (_, j) in enumerate(near)] == [f[:2] for f in found[i]]
            assert np.allclose([-s for s, _ in near], [f[2] for f in found[i]], rtol=0, atol=1e-12)


def plain_fingerprint(text):
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    if not words:
        return 0
    runs = [words[n:n + 3] for n in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark, folder):
    found = rows(jobs.near_duplicate_documents(spark, folder), "doc_id")
    prints = {i: plain_fingerprint(t) for i, t in texts(folder).items()}
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], dtype=np.uint64)
    root = dict.fromkeys(ids)
    for n, i in enumerate(ids):  # every document reaches its component from the smallest id
        if root[i] is None:
            root[i], todo = i, [n]
            while todo:
                for m in np.flatnonzero(np.bitwise_count(values ^ values[todo.pop()]) <= 3):
                    if root[ids[m]] is None:
                        root[ids[m]] = i
                        todo.append(m)
    assert found == {i: {"doc_id": i, "fingerprint": f"{prints[i]:016x}", "component_id": root[i]} for i in ids}


def test_judged_urls(spark, folder):
    found, pages = rows(jobs.judged_urls(spark, folder), "page_id"), read(folder, "pages")
    assert len(found) == len(pages)
    for i, url in zip(pages.page_id, pages.url):
        rest = url.partition("://")[2] if url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].partition("#")[0].partition("?")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in jobs.URL_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert found[i] == {"page_id": i, "host": host, "path": path, "rule": rule, "verdict": verdict}
