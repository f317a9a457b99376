"""Similar texts against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest

from tidemart.llm import near_dedup
from tidemart.llm.components import connected
from tidemart.llm.queries import near_duplicate_classes


def shingles(text):
    words = re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts: dict) -> dict:
    """{id: (class, links)} by comparing all pairs that share a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    links = {i: set() for i in texts}
    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j > i}:
            common = len(s & sets[j])
            if common >= 0.8 * (len(s) + len(sets[j]) - common):
                links[i].add(j)
                links[j].add(i)
    out = {}
    for i in sorted(texts):
        if i not in out:
            stack, seen = [i], {i}
            while stack:
                new = links[stack.pop()] - seen
                seen |= new
                stack += new
            out.update({j: (i, len(links[j])) for j in seen})
    return out


def classes(docs) -> dict:
    return {r.doc_id: (r.class_id, r.n_links) for r in near_dedup.near_duplicates(docs).collect()}


def test_odd_texts(documents):
    base = [f"word{i}" for i in range(60)]
    edited = base[:30] + ["changed"] + base[31:]
    texts = [" ".join(base), " ".join(edited), " ".join(base).upper(), None, "", "...", "one two", "One, two!", "one two three",
             " ".join(base[:30]), "x " * 100_000, "x " * 90_000]
    assert classes(documents(texts)) == expected(dict(enumerate(texts)))
    assert classes(documents([])) == {}


def test_rows_without_id(documents):
    rows = near_dedup.near_duplicates(documents([(None, "a b c", None, None, None), (4, "a b c", None, None, None)])).collect()
    assert sorted(map(tuple, rows), key=str) == [(4, 4, 0), (None, None, 0)]


def test_rows_that_share_an_id(documents):
    texts = ["a b c d e f", "g h i j k l", "a b c d e f"]
    rows = near_dedup.near_duplicates(documents([(i, t, None, None, None) for i, t in zip((1, 1, 2), texts, strict=True)])).collect()
    assert sorted((r.doc_id, r.class_id) for r in rows) == [(1, 1), (1, 1), (2, 1)]


def test_large_group_is_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", 10)
    random.seed(5)
    base = [f"w{i}" for i in range(100)]
    texts = {}
    for i in range(120):
        words = base[:]
        for _ in range(i % 3):
            words[random.randrange(100)] = f"edit{random.randrange(40)}"
        texts[i] = " ".join(words)
    got, want = classes(documents([texts[i] for i in range(120)])), expected(texts)
    assert {i: c for i, (c, _) in got.items()} == {i: c for i, (c, _) in want.items()}
    assert sum(n for _, n in got.values()) >= 0.99 * sum(n for _, n in want.values())
    assert all(got[i][1] <= want[i][1] for i in want)


@pytest.mark.parametrize("length", [1, 2, 40])
def test_components_of_paths(spark, length):
    edges = [(i, i + 1) for i in range(length)] + [(100, 105), (105, 103), (7000, 7000)]
    got = {r.vertex: r.component for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(length + 1), 0), 100: 100, 105: 100, 103: 100}


def test_corpus(spark, corpus_dir, corpus):
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(spark, corpus_dir).collect()}
    want = expected(corpus)
    assert set(got) == set(want)
    assert sum(got[i] == want[i] for i in want) >= 0.995 * len(want)
    assert sum(n for _, n in want.values()) > 50
