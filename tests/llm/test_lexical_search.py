"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tidemart.llm import lexical_search
from tidemart.llm.corpus import word_lists
from tidemart.llm.queries import ranked_documents

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return _TERM.findall((text or "").translate(_LOWER))


def every_score(docs, items, k=20):
    """docs, items: [(id, text)]; all results in order."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        asked, scored = terms(text), []
        for (doc, c), size in zip(counts, sizes, strict=True):
            m = 75 + 25 * size * n // total if total else 0
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in asked if c[t])
            if s > 0:
                scored.append((-s, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


def by_item(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0], r[1]))


def test_odd_texts(spark, documents):
    texts = ["the cat", "The CAT cat", None, "", "?!", "naïve Ünï 東京", "Ünï ünï", "the the the", "dog", "a1b2 x_y", "the cat"]
    docs = documents(texts + [(1 << 60, "the cat", None, None, None), (None, "the cat", None, None, None), (1, "The CAT cat", None, None, None)])
    items = [(1, "the cat"), (2, "Ünï"), (3, None), (4, "unseen words"), (5, "cat cat dog"), (6, "A1B2, y")]
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    got = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), k=4)
    assert by_item(got.collect()) == every_score(rows, items, k=4)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.search(documents([]), items).collect() == []
    assert lexical_search.search(documents(["word"]), items.limit(0)).collect() == []


def test_items_in_several_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 10)
    items = [(i, w) for i, w in enumerate(["red fox", "grey wolf", "fox", "wolf wolf red"])]
    texts = ["red wolf", "grey fox fox", "fox"]
    got = lexical_search.search(documents(texts), spark.createDataFrame(items, "item_id long, text string"))
    assert by_item(got.collect()) == every_score(list(enumerate(texts)), items)


def test_search_stops_early():
    """A clear winner is found without reading the whole lists."""
    rng = np.random.default_rng(3)
    impacts = rng.integers(1, 1000, 40_000)
    impacts[[4, 5]] = 1_000_000
    lists = lexical_search.ImpactLists(np.full(20_000, 2), np.tile([0, 1], 20_000), impacts, 2)
    scored = []

    class Counted(lexical_search.Best):
        def add(self, scores, documents):
            scored.extend(documents)
            super().add(scores, documents)

    best = Counted(1).within(np.arange(20_000), np.ones(20_000, bool))
    lists.search(np.array([3, 2]), best)
    assert best.ids.tolist() == [2] and len(scored) < 200


@pytest.mark.parametrize("size", [10, 5_000_000])
def test_long_texts_are_cut_between_words(size):
    text = b"some longer text withoutanybreakwhatsoever  and more end "
    assert [w for part in word_lists(text, size) for w in part] == text.split()


def test_corpus(spark, corpus_dir, corpus):
    items = [(r["item_id"], r["text"]) for r in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()]
    assert by_item(ranked_documents(spark, corpus_dir).collect()) == every_score(sorted(corpus.items()), items)
