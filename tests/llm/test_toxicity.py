"""Disguised words are restored, and held-out labels predicted."""

from __future__ import annotations

import math
import zlib

import pyarrow.parquet as pq
import pytest

from tidemart.llm import deobfuscate, toxicity
from tidemart.llm.queries import toxicity_scores


@pytest.fixture(scope="module")
def characters(spark, corpus_dir):
    return deobfuscate.count_characters(spark.read.parquet(f"{corpus_dir}/documents.parquet"), "text")


def test_every_run_of_characters_is_counted_by_itself(documents):
    # Two scripts of many letters, so that their runs outnumber any small table.
    text = "".join(chr(0x4E00 + i * 7 % 20_000) for i in range(150_000))
    model = deobfuscate.count_characters(documents([text, "abcabd"]), "text")
    assert model.log_probability("ab", "c") == pytest.approx(math.log(1.05 / 7))
    unseen = {model.log_probability("ab", chr(0x4E00 + i)) for i in range(2000)}
    assert list(unseen) == [pytest.approx(math.log(0.05 / 7))]


# Disguised on purpose for this test.
@pytest.mark.parametrize("written,word", [("1d10t", "idiot"), ("l0ser", "loser"), ("$tup1d", "stupid"), ("tr@sh", "trash"),
                                          ("m.o.r.o.n", "moron"), ("sc*um", "scum"), ("iiidiooot", "idiot")])
def test_restores_disguised_words(characters, written, word):
    assert characters.restore(written) == word


# Disguised on purpose for this test.
@pytest.mark.parametrize("written,word", [("@$$hole", "asshole"), ("a$$", "ass"), ("@$$!", "ass"), ("iddiioott", "idiot"),
                                          ("(1d10t)", "idiot"), ("st" + "u" * 60 + "pid", "stupid"), ("letter", "letter")])
def test_every_disguised_word_is_decoded(characters, written, word):
    assert word in toxicity.Features(characters).of(written)


def test_a_word_is_read_once_whatever_encloses_it(characters, monkeypatch):
    read, restore = [], deobfuscate.CharacterModel.restore
    monkeypatch.setattr(deobfuscate.CharacterModel, "restore", lambda model, word: read.append(word) or restore(model, word))
    features = toxicity.Features(characters)
    assert "letter" in features.of("letter, «letter»") == features.of("letter. *letter*")
    assert read == ["letter"]


# Made-up words for this test.
def test_doubled_letters_are_settled_by_their_neighbours(characters):
    words = ["aabbaabb", "iddiioott", "oo", "llama", "all", "bookkeeper", "ssttaatteess", "éé", "ññandú", "lleett", "rabbittt"]
    whole = [characters._search(deobfuscate._DRAWN_OUT.sub(r"\1\1", w)) for w in words]
    assert [characters.restore(w) for w in words] == whole and whole != words


def test_numbers_are_no_words(characters):
    assert toxicity.Features(characters).of("455 1,455") == {"455", "1,455", "1,45*", "1,455*"}


# Insults made up for this test.
@pytest.mark.parametrize("text,words", [("you i d i o t there, a b c", ["idiot"]), ("you are a m o r o n", ["moron"]), ("y o u i d 1 o t", ["you", "idiot"]),
                                        ("à m o r o n", ["moron"]), ("so f a t", ["fat"]), ("1 2 3 4", [])])
def test_spaced_words(characters, text, words):
    known = dict.fromkeys(["a", "b", "c", "à", "you", "idiot", "moron", "fat"], -6.0)
    assert deobfuscate.spaced_words(text, characters, known) == words


def test_held_out_labels(spark, corpus_dir):
    truth = {r["doc_id"]: r["toxic"] for r in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()}
    rows = toxicity_scores(spark, corpus_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    assert sum(p == t for p, t in held) >= 0.95 * len(held)
    assert sum(p for p, t in held if t) >= 0.7 * sum(t for _, t in held)


def test_odd_texts(spark, documents):
    # Made-up comments for this test.
    rows = [(i, "you are a scoundrel" if i % 2 else "have a nice day", "en", "", 0) for i in range(40)]
    docs = documents(rows)
    model = toxicity.fit(docs, docs.selectExpr("*", "if(doc_id < 5, null, doc_id % 2) as toxic"))
    texts = [None, "", "what a sc0undrel", "s c o u n d r e l", "a fine day", "***", "x" * 300_000, "scoundrel " * 10_000,
             "you are a s c o u n d r e l"]
    got = {r.doc_id: r.toxicity for r in toxicity.with_scores(documents(texts), model).collect()}
    assert all(got[i] >= 0.7 for i in (2, 3, 7, 8)) and all(got[i] < 0.5 for i in (0, 1, 4, 5, 6))


def test_no_labels(documents):
    docs = documents(["text"])
    model = toxicity.fit(docs, docs.selectExpr("*", "cast(null as int) as toxic"))
    assert toxicity.with_scores(docs, model).first().toxicity == 0.5
    assert toxicity.with_scores(documents([]), model).count() == 0


def test_every_marked_word_is_kept(spark, documents):
    # Made-up words for this test.
    words = " ".join(f"w{i}x" for i in range(21_000))
    docs = documents([words] * 3 + ["a fine day"] * 3)
    model = toxicity.fit(docs, docs.selectExpr("*", "cast(doc_id < 3 as int) as toxic"))
    assert {f"w{i}x" for i in range(21_000)} <= set(model.numbers)
