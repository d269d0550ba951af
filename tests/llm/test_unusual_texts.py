"""Texts that whole tables rarely hold: near copies, very common phrases, very long runs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelsight.llm import bpe, decontamination, language_id, substring_dedup, token_files, vantage_tree


def test_leak_with_a_changed_word_in_a_short_answer(spark):
    # Items and documents are made up for the test.
    question = ("Which of the four rivers that cross the old northern province reaches the sea first when the "
                "snow in the high valleys melts early and the lower dams stay open all through spring?")
    items = spark.createDataFrame([(1, f"{question} The grey river Arlen."), (2, "Name the capital of the islands. Port Merrin.")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"Notes. {question} The grey river Arlen. More notes."),
        (2, f"Notes. {question} The grey river Orlen. More notes."),
        (3, f"Notes. {question} Nobody has measured it yet."),
        (4, "Name the capital of the islands. Here is the answer: Port Merrin."),
    ], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (4, 2)}


def test_a_one_word_answer_must_be_there(spark):
    # Made up for the test.
    question = "Which metal do the smiths of the upper valley mix with copper when they cast bells for the river towns?"
    items = spark.createDataFrame([(1, f"{question} Tin.")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"Notes. {question} Tin."), (2, f"Notes. {question} Nobody knows."), (3, question)],
                                 "doc_id long, text string")
    assert [r["doc_id"] for r in decontamination.find_leaks(docs, items).collect()] == [1]


def test_leaks_of_a_long_text_do_not_depend_on_how_many_passages_are_handled_at_once(monkeypatch):
    # Made up for the test: an item stands at several places of a long text.
    items = [(i, " ".join(f"w{i * 7 + n}" for n in range(30)) + f". Answer a{i}.") for i in range(50)]
    text = " ".join(f"{' '.join(f'x{i}y{n}' for n in range(i * 13))} {t}" for i, t in items[::7])
    index = decontamination.ItemIndex(items)
    whole = index.leaks(text, decontamination.MIN_SCORE, decontamination.MIN_OVERLAP)
    assert sorted(whole) == list(range(0, 50, 7))
    for cells in (1, 60, 200):
        monkeypatch.setattr(decontamination, "CELLS", cells)
        assert index.leaks(text, decontamination.MIN_SCORE, decontamination.MIN_OVERLAP) == whole


def test_common_phrase_between_different_neighbours(spark, monkeypatch):
    # Documents are made up for the test: one phrase in each, and some share a few words around it.
    phrase = [f"p{n}" for n in range(24)]
    docs = [(i, " ".join([*(f"a{i % 60}x{n}" for n in range(12)), *phrase, *(f"b{i % 70}x{n}" for n in range(12))]))
            for i in range(200)]
    most, plain = 20, substring_dedup.earlier_windows

    def few_of_an_anchor(batches):
        counts = {}

        def counted():
            for batch in batches:
                for anchor in batch.column(0).to_pylist():
                    counts[anchor] = counts.get(anchor, 0) + 1
                    assert counts[anchor] <= most, "one task compares all blocks of a common phrase"
                yield batch
        return plain(counted())
    monkeypatch.setattr(substring_dedup, "MANY_BLOCKS", most, raising=False)
    monkeypatch.setattr(substring_dedup, "earlier_windows", few_of_an_anchor)
    found = {r["doc_id"]: r["kept_text"] for r in substring_dedup.remove_repeats(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    seen = set()
    for i, text in docs:
        words, gone = text.split(), set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        assert found[i] == " ".join(w for n, w in enumerate(words) if n not in gone)


def test_rows_with_one_id_and_text_share_their_hits(spark):
    # Made up for the test: copies without an id, and copies with one.
    text = " ".join(f"w{n}" for n in range(60))
    docs = spark.createDataFrame([(1, text), *[(None, text)] * 40, *[(2, text)] * 40], "doc_id long, text string")
    hits = [[h["start"] for h in r["hits"]] for r in substring_dedup.repeated_windows(docs).collect()]
    assert len(hits) == 2 and all(len(h) == len(set(h)) for h in hits)
    removed = sorted(r["n_removed"] for r in substring_dedup.remove_repeats(docs).collect())
    assert removed == [0] + [60] * 80


@pytest.mark.parametrize("space", [" ", "\n"])
def test_ids_of_very_long_white_space(space):
    text = f"Some words, {space * 1_200_000}and more words."
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec = bpe.FragmentCodec(path)
    ids = codec.encode(text)
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == text


def test_language_needs_letters_and_learns_from_different_texts(spark):
    # Made up for the test: many copies of one text, a few others, and texts without a letter.
    rows = [("la casa es grande", "es")] * 400 + [(f"el perro {w} corre", "es") for w in ("negro", "blanco")] + [("the house is big", "en")]
    profiles = language_id.fit_profiles(spark.createDataFrame(rows, "text string, lang string"), sample_per_language=1000)
    assert profiles.predict("los perros corren")[0] == "es" and profiles.predict("this house")[0] == "en"
    flag = "\U0001f3f4\U000e0067\U000e0062\U000e007f"  # an emoji followed by tag characters
    assert [profiles.predict(t)[0] for t in (flag, "123 !?", None, "")] == ["und"] * 4
    ranks = profiles.by_code["es"]
    assert len(ranks[0]) == len(np.unique(np.concatenate([language_id.grams(t) for t in {r[0] for r in rows if r[1] == "es"}])))


def test_places_from_the_select_table():
    for values in ([0], [0, 0, 0, 7], list(range(0, 90_000, 7)), sorted(np.random.default_rng(1).integers(0, 1 << 40, 3000).tolist())):
        coded = token_files.EliasFano.frombytes(token_files.EliasFano.of(np.array(values)).tobytes())
        assert [coded[i] for i in range(len(values))] == values == coded.values().tolist()


def test_neighbours_of_repeated_ids(spark):
    # Made up for the test: each row stands there twice, one id with two vectors.
    rows = [(i, [float(i), 1.0]) for i in range(1, 40)] * 2 + [(40, [40.0, 1.0]), (40, [-40.0, 1.0])]
    found = vantage_tree.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 20, k=20).collect()
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"])] == list(range(39, 20, -1)) + [19]
