"""Groups of equal texts against a plain rebuild."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from tidemart.llm import exact_dedup
from tidemart.llm.queries import exact_deduplication


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(texts: dict) -> dict:
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[normal(t)].append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def groups_of(docs) -> dict:
    return {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.duplicate_groups(docs).collect()}


def test_small_and_odd_texts(documents):
    long = "word " * 5000
    texts = ["a b", "a  b", "a\tb", "a\n\x0b b", "ab", None, "", " ", "  ", "a b ", "a b", long, long + " ", long + "x",
             "same length one", "same length two"]
    assert groups_of(documents(texts)) == expected(dict(enumerate(texts)))


def test_long_common_prefix(documents):
    texts = ["p" * 1000 + tail for tail in ("a", "b", "a", "c")]
    assert groups_of(documents(texts)) == expected(dict(enumerate(texts)))


def test_repeated_rows_and_null_ids(documents):
    row = (1, "text", "en", "web", 4)
    docs = documents([row, row, (None, "text", None, None, None), (None, "alone", None, None, None)])
    got = sorted(map(tuple, exact_dedup.duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(1, 1, 3), (1, 1, 3), (None, 1, 3), (None, None, 1)], key=str)


def test_one_result_for_each_row(spark, documents, tmp_path):
    row = (1, "text", "en", "web", 4)
    documents([row, row, (None, "alone", None, None, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(((r.doc_id, r.kept, r.text_sha256) for r in exact_deduplication(spark, str(tmp_path)).collect()), key=str)
    text, alone = (hashlib.sha256(t).hexdigest() for t in (b"text", b"alone"))
    assert got == [(1, True, text), (1, True, text), (None, True, alone)]


def test_clashing_column_names(spark):
    docs = spark.createDataFrame([(1, "x", 5, 6), (2, "x", 7, 8)], "doc_id long, text string, keep_id int, group_size int")
    assert groups_of(docs) == {1: (1, 2), 2: (1, 2)}


def test_empty_table(documents):
    assert groups_of(documents([])) == {}


def test_corpus(spark, corpus_dir, corpus):
    want = expected(corpus)
    got = exact_deduplication(spark, corpus_dir).collect()
    assert len(got) == len(corpus)
    for r in got:
        assert (r.keep_id, r.group_size) == want[r.doc_id]
        assert r.kept == (r.keep_id == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(normal(corpus[r.doc_id]).encode()).hexdigest()
    assert any(r.group_size > 1 for r in got)
