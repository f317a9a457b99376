"""Dropped lines against a plain rebuild of the rule."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemart.llm import line_dedup
from tidemart.llm.queries import line_deduplication

WHITE = " \t\n\x0b\x0c\r"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(texts: dict) -> dict:
    """{id: (lines, dropped, kept text)}"""
    holders = defaultdict(set)
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    for i, own in lines.items():
        for line in own:
            holders[line.strip(WHITE).translate(ASCII_LOWER)].add(i)
    out = {}
    for i, own in lines.items():
        kept = [x for x in own if not (len(k := x.strip(WHITE).translate(ASCII_LOWER)) >= 20
                                       and len(holders[k]) >= 3 and max(holders[k]) != i)]
        out[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    return out


def applied(docs) -> dict:
    out = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in out.collect()}


@pytest.mark.parametrize("broadcast_words", [0, line_dedup.BROADCAST_WORDS])
def test_small_and_odd_texts(documents, monkeypatch, broadcast_words):
    monkeypatch.setattr(line_dedup, "BROADCAST_WORDS", broadcast_words)
    shared, other = "a line that several documents share", "Une ligne PARTAGÉE par plusieurs textes"
    texts = [None, "", "\n\n", f"{shared}\nown", f"own\n {shared.upper()}\t\nmore\n{shared}", f"{shared}\r", shared,
             f"{other}\n{other}", other, f"x\n{other}", other.lower(), "short\nshort", "short", "short",
             "\n".join([shared] + ["filler line number %d" % i for i in range(300)] + [shared, other])]
    assert applied(documents(texts)) == expected(dict(enumerate(texts)))


def test_frequent_line(documents):
    """One line in every document takes the path for frequent lines."""
    texts = [f"the line found in each and every document\nline {i % 400} of some, not of all" for i in range(3000)]
    docs = documents(texts)
    assert line_dedup._frequent(line_dedup._occurrences(docs, "doc_id", "text", 20))
    assert applied(docs) == expected(dict(enumerate(texts)))


@pytest.mark.parametrize("filler", [0, 3000])
def test_rows_without_id_count_once(documents, filler):
    """The same on the path for rare lines and on the one for frequent lines."""
    shared, other = "a line of one row without an id", "a line of rows without an id only"
    rows = [(1, shared), (2, shared), (None, f"{shared}\n{other}"), (None, other), (3, other)] + [(10 + i, f"{i} is the number of this text\n{i % 7}")
                                                                                                for i in range(filler)]
    docs = documents([(i, t, None, None, None) for i, t in rows * (1 if filler else 2)])
    if filler:
        docs = docs.unionByName(documents([(i, shared, None, None, None) for i in range(1, 3)] * 400))
    got = {(r.doc_id, r.n_dropped) for r in line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).where("doc_id is null or doc_id < 4").collect()}
    assert got == {(1, 1), (2, 0), (None, 0), (3, 0)}


def test_other_columns_may_have_any_name(documents):
    docs = documents(["some line or other of the text"] * 3).withColumns({"_id": F.lit(1), "_keep": F.lit("x"), "bitmap": F.lit(2)})
    out = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).orderBy("doc_id").collect()
    assert [(r.n_dropped, r._id, r._keep, r.bitmap) for r in out] == [(1, 1, "x", 2), (1, 1, "x", 2), (0, 1, "x", 2)]


def test_empty_table(documents):
    assert applied(documents([])) == {}


def test_corpus(spark, corpus_dir, corpus):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_deduplication(spark, corpus_dir).collect()}
    assert got == {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in expected(corpus).items()}
    assert sum(d for _, d, _ in got.values()) > 0
