"""Held-out accuracy, rejection and odd texts."""

from __future__ import annotations

import random
import string
import zlib

import pyarrow.parquet as pq

from tidemart.llm import language
from tidemart.llm.queries import language_labels


def test_held_out_accuracy(spark, corpus_dir):
    truth = {r["doc_id"]: r["lang"] for r in pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "lang"]).to_pylist()}
    rows = language_labels(spark, corpus_dir).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.rejected for r in held if r.lang_pred != language.UNKNOWN) <= 0.001 * len(held)


def test_other_languages_are_rejected(spark, corpus_dir, documents):
    model = language.fit(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    letters = random.Random(5)
    texts = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. "
             "Są oni obdarzeni rozumem i sumieniem i powinni postępować wobec innych w duchu braterstwa.",
             "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. "
             "Heille on annettu järki ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
             "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. "
             "Akıl ve vicdana sahiptirler ve birbirlerine karşı kardeşlik zihniyeti ile hareket etmelidirler.",
             " ".join("".join(letters.choices(string.ascii_lowercase, k=7)) for _ in range(300))]
    assert all(r.language.rejected for r in language.identify(documents(texts), model).collect())


def test_odd_texts(spark, documents):
    rows = [(i, f"the cat number {i} sat on the mat and the dog slept", "en", "", 0) for i in range(30)]
    rows += [(100 + i, f"der hund nummer {i} schlief und die katze sass auf der matte", "de", "", 0) for i in range(30)]
    model = language.fit(documents(rows + [(200, None, "en", "", 0), (201, "no language", None, "", 0)]))
    assert set(model.languages) == {"en", "de"}
    texts = [None, "", "12 + 34", "the dog sat", "der hund und die katze schlief auf der matte " * 50_000, "今日は晴れています", "½ ²"]
    got = {r.doc_id: r.language for r in language.identify(documents(texts), model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 6)] == ["und"] * 4 and all(got[i].rejected and got[i].score == 0 for i in (0, 1, 2, 6))
    assert (got[3].lang_pred, got[3].rejected) == ("en", False)
    assert (got[4].lang_pred, got[4].rejected) == ("de", False)
    assert got[5].rejected


def test_no_labelled_rows(spark, documents):
    model = language.fit(documents([(1, "text", None, "", 0)]))
    assert language.identify(documents(["text"]), model).first().language.lang_pred == "und"
    assert language.identify(documents([]), model).count() == 0
