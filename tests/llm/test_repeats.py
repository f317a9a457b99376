"""Removed bytes against a check of every 400-byte string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tidemart.llm import repeats
from tidemart.llm.queries import repeated_passages


def expected(texts: dict) -> dict:
    """{id: (bytes, removed, spans, digest of the rest)}"""
    coded = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(hash(d[s:s + 400]) for d in coded.values() for s in range(len(d) - 399))
    out = {}
    for i, d in coded.items():
        gone = bytearray(len(d) + 1)
        end = 0
        for s in range(len(d) - 399):
            if seen[hash(d[s:s + 400])] > 1:
                for b in range(max(s, end), s + 400):
                    gone[b] = 1
                end = s + 400
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        spans = sum(gone[b] and not gone[b - 1] for b in range(len(d))) if d else 0
        out[i] = (len(d), len(d) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    return out


def removed(docs, **settings) -> dict:
    return {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in repeats.remove_repeats(docs, **settings).collect()}


def words(rng, count):
    return " ".join("".join(rng.choices("abcdeéñ", k=rng.randint(2, 9))) for _ in range(count))


@pytest.mark.parametrize("seed", range(3))
def test_planted_passages(documents, seed):
    """Passages around the limit, cut anywhere, alone or touching, in one text or several."""
    rng = random.Random(seed)
    passages = [words(rng, 200).encode().decode() for _ in range(4)]
    texts = []
    for i in range(40):
        text = words(rng, rng.randint(0, 120))
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randint(0, 300)
            text += p[a:a + rng.choice([200, 330, 350, 360, 370, 380, 400, 500, 700])] + words(rng, rng.randint(0, 30))
        texts.append(text)
    texts += [texts[0], texts[1], texts[1]]
    got, want = removed(documents(texts)), expected(dict(enumerate(texts)))
    assert got == want
    assert sum(r for _, r, _, _ in want.values()) > 0


def test_odd_texts(documents):
    rng = random.Random(9)
    once, twice = "".join(rng.choices("xyz", k=399)), "".join(rng.choices("xyz", k=400))
    texts = [None, "", once, once, twice, twice, "a" * 400, "a" * 401 + "b", "ab" * 700, "c" * 399, "d" * 5000, "é" * 300]
    assert removed(documents(texts)) == expected(dict(enumerate(texts)))
    assert removed(documents([])) == {}


def test_long_text_in_pieces(documents):
    rng = random.Random(4)
    long = words(rng, 2000)
    texts = [long, words(rng, 77) + long[2500:7100] + words(rng, 300), long[4000:4500]]
    assert removed(documents(texts), piece=1000) == expected(dict(enumerate(texts)))


def test_row_without_id(documents):
    text = "".join(random.Random(2).choices("xyz", k=500))
    rows = repeats.remove_repeats(documents([(None, text, None, None, None), (1, text, None, None, None)])).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in rows) == [(False, 0), (True, 0)]


def test_large_ids_beside_rows_without_id(documents):
    large = (1 << 53) + 1
    docs = documents([(large, "a", None, None, None), (None, "b", None, None, None), (large + 1, "c", None, None, None)])
    assert sorted((r.doc_id for r in repeats.remove_repeats(docs).collect()), key=str) == [large, large + 1, None]


def test_corpus(spark, corpus_dir, corpus):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_passages(spark, corpus_dir).collect()}
    want = expected(corpus)
    assert got == want
    assert sum(r for _, r, _, _ in want.values()) > 0
