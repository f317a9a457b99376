"""Phrases against counting every run of words, and the trie against a dictionary."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemart.llm.collocations import best_collocations, frequent_phrases
from tidemart.llm.double_array import Trie

_LOWER = {c: c + 32 for c in range(65, 91)}


def every_phrase(rows, min_count, longest=5, best=2000):
    """rows: (text, lang); the results by counting all runs of words."""
    counts = {}
    for text, lang in rows:
        f = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            f.update(words[i:i + n] for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in sorted(counts.items()):
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        inside = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f[p[i:j]] <= c}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return out


@given(st.lists(st.lists(st.integers(1, 30), min_size=1, max_size=4), max_size=60), st.lists(st.integers(0, 30), min_size=4, max_size=80))
@settings(max_examples=150, deadline=None)
def test_trie_knows_its_sequences(sequences, text):
    trie, known = Trie(30), {(i,): i for i in range(1, 31)}
    for length in range(2, 5):
        new = sorted({tuple(s[:length]) for s in sequences if len(s) >= length})
        if new:
            states = trie.add(np.array([known[s[:-1]] for s in new]), np.array([s[-1] for s in new]))
            known |= dict(zip(new, states.tolist(), strict=True))
    assert len(set(known.values())) == len(known)
    for length in range(1, 5):
        found = trie.walk(np.array(text, np.int32), length)
        assert found.tolist() == [known.get(tuple(text[i:i + length]), 0) for i in range(len(text) - length + 1)]


@pytest.mark.parametrize("trie_candidates", [0, 30, 1_000_000])
def test_odd_texts(spark, documents, trie_candidates):
    texts = ["New York city, new york City! the NEW york", "new york\tcity  hall\nnew york", None, "", " . ,;", "a a a a a a", "naïve Ünï naïve Ünï",
             "x.y x.y x y", "hot dog stand hot dog stand. hot dog stand", "ÉCOLE école ÉCOLE école", "the hot dog the hot dog"] * 2
    rows = [(i, t, [None, "en", "und"][i % 3], "web", 0) for i, t in enumerate(texts)]
    got = best_collocations(frequent_phrases(documents(rows), min_count=2, trie_candidates=trie_candidates), best=7)
    assert sorted(map(tuple, got.collect())) == every_phrase([(t, lang) for _, t, lang, _, _ in rows], 2, best=7)


def test_empty_table(spark, documents):
    assert best_collocations(frequent_phrases(documents([]))).collect() == []
    assert best_collocations(frequent_phrases(documents(["only once here"]))).collect() == []


@pytest.mark.parametrize("min_count, trie_candidates", [(100, 200_000), (15, 20_000)])
def test_corpus(spark, corpus_dir, min_count, trie_candidates):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang").collect()]
    got = best_collocations(frequent_phrases(docs, min_count=min_count, trie_candidates=trie_candidates))
    assert sorted(map(tuple, got.collect())) == every_phrase(rows, min_count)
