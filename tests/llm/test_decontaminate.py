"""Copied and edited passages are found, clean texts are not; the alignment against a plain one."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tidemart.llm import decontaminate
from tidemart.llm.grams import shingles, word_hashes
from tidemart.llm.queries import benchmark_leaks


def plain_alignment(item, passage):
    above, best = [0] * (len(passage) + 1), 0
    for a in item:
        row = [0]
        for j, b in enumerate(passage):
            step = decontaminate.MATCH if a == b else decontaminate.MISMATCH
            row.append(max(0, above[j] + step, above[j + 1] + decontaminate.GAP, row[j] + decontaminate.GAP))
        above, best = row, max(best, *row)
    return best


def test_alignment_equals_the_plain_one():
    rng = np.random.default_rng(3)
    items, passages = rng.integers(1, 5, (50, 12)).astype(np.uint64), rng.integers(1, 5, (50, 20)).astype(np.uint64)
    want = [plain_alignment(a.tolist(), b.tolist()) for a, b in zip(items, passages, strict=True)]
    assert decontaminate.align(items, passages).tolist() == pytest.approx(want)


@pytest.fixture
def benchmark(spark):
    def make(rows):
        return spark.createDataFrame(list(enumerate(rows)), "item_id long, text string")
    return make


def test_edited_passages(documents, benchmark):
    random.seed(1)
    items = [" ".join(f"i{n}w{random.randrange(400)}" for _ in range(40)) for n in range(30)]
    filler = [f"f{i}" for i in range(2000)]
    texts, planted = [], {}
    for n, item in enumerate(items):
        words = item.split()
        for _ in range(n % 8):  # up to seven edits: replaced, dropped or added words
            at, kind = random.randrange(len(words)), random.randrange(3)
            words[at:at + (kind != 2)] = ["edit"] if kind else []
        planted[len(texts)] = n
        texts.append(" ".join(random.sample(filler, 300) + words + random.sample(filler, 300)))
        texts.append(" ".join(random.sample(filler, 300) + words[:8]))
    found = decontaminate.contaminated(documents(texts), benchmark(items)).collect()
    assert {r.doc_id: r.item_id for r in found} == planted and len(found) == len(planted)
    assert all(r.score == 1 for r in found if planted[r.doc_id] % 8 == 0)


@pytest.mark.parametrize("copies", [0, 3])
def test_copy_with_every_fifth_word_replaced(documents, benchmark, copies):
    item = [f"w{i}" for i in range(40)]
    edited = " ".join("edit" if i % 5 == 2 else w for i, w in enumerate(item))
    found = decontaminate.contaminated(documents([f"before {edited} after"] + [" ".join(item)] * copies), benchmark([" ".join(item)]))
    assert {r.doc_id: r.score for r in found.collect()} == {0: pytest.approx(0.7)} | dict.fromkeys(range(1, copies + 1), 1)


def test_shared_phrases_start_no_comparisons():
    shared = "which of the following is true".split()
    items = decontaminate.Items([(str(i), " ".join(shared + [f"i{i}w{j}" for j in range(20)])) for i in range(1000)])
    words, offsets = word_hashes([" ".join(["so", *shared, "or", "not"]), " ".join(shared + [f"i7w{j}" for j in range(20)])])
    assert len(decontaminate._candidates(items, words, offsets)) == 2000
    grams, counts = np.unique(shingles(words, offsets, decontaminate.SEED_WORDS)[0], return_counts=True)
    items.keep_rare(grams, counts)
    assert decontaminate._candidates(items, words, offsets)[["text", "item"]].to_numpy().tolist() == [[1, 7]]


def test_seeds_survive_any_edits_that_leave_a_third_of_the_trigrams():
    rng = np.random.default_rng(5)
    for length in (3, 5, 12, 25, 40, 300):
        items = decontaminate.Items([("item", " ".join(f"w{j}" for j in range(length)))])
        grams, size = items.grams.copy(), len(items.grams)
        # The worst case: only what an edit left in the copy occurs in the texts.
        kept = np.sort(rng.choice(grams, min(size, 23) // 3 + 1, replace=False))
        items.keep_rare(kept, np.full(len(kept), 5))
        assert len(items.grams) < size or size < 3
        assert np.isin(kept, items.grams).any()


def test_long_passage_of_a_longer_item(documents, benchmark):
    item = [f"w{i}" for i in range(500)]
    texts = [" ".join(["before"] * 50 + item[a:b] + ["after"] * 50) for a, b in ((150, 350), (470, 500), (0, 20))]
    found = decontaminate.contaminated(documents(texts), benchmark([" ".join(item)])).collect()
    assert {r.doc_id: r.score for r in found} == {0: pytest.approx(0.4), 1: pytest.approx(0.06)}


def test_odd_rows(documents, benchmark):
    item = "one passage of a test item with ten words here"
    texts = [None, "", item.upper(), f"x {item} y {item}", "one passage", item[:20], "word " * 200_000 + item]
    found = decontaminate.contaminated(documents(texts), benchmark([None, "", "two words", item, item])).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, j) for i in (2, 3, 6) for j in (3, 4)]
    assert decontaminate.contaminated(documents(texts), benchmark([])).collect() == []
    assert decontaminate.contaminated(documents([]), benchmark([item])).collect() == []


def test_large_ids_beside_rows_without_id(documents, benchmark):
    item = "one passage of a test item with ten words here"
    large = (1 << 53) + 1
    docs = documents([(large, item, None, None, None), (None, item, None, None, None), (large, item, None, None, None)])
    assert sorted((r.doc_id for r in decontaminate.contaminated(docs, benchmark([item])).collect()), key=str) == [large, large, None]


def test_items_in_blocks(documents, benchmark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 50)
    items = [f"item {i} has words {i} of its own {i * 7}" for i in range(9)]
    found = decontaminate.contaminated(documents(items), benchmark(items)).where("score = 1").collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(9)]


def test_corpus(spark, corpus_dir, corpus):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    verbatim = {(i, b["item_id"]) for i, t in corpus.items() for b in items if b["text"] in t}
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_leaks(spark, corpus_dir).collect()}
    assert verbatim and {k for k, s in found.items() if s == 1} >= verbatim
    assert len(found) <= len(verbatim) + 0.01 * len(corpus)
