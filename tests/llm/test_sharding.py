"""Even load, stable placement and little movement."""

from __future__ import annotations

from collections import Counter

import pytest

from tidemart.llm import sharding
from tidemart.llm.queries import SHARDS, shard_placement


def test_every_slot_is_claimed_evenly():
    load = Counter(sharding.slot_owners(SHARDS, 65_537))
    assert set(load) == set(range(64))
    assert max(load.values()) - min(load.values()) <= 1


def test_removing_a_shard_moves_few_other_slots():
    names = [f"s{i}" for i in range(20)]
    before = sharding.slot_owners(names, 10_007)
    after = sharding.slot_owners(names[:-1], 10_007)
    moved = sum(b != a for b, a in zip(before, after, strict=True) if b != 19)
    assert moved < 0.1 * 10_007


@pytest.mark.parametrize("shards,size", [([], 7), (["a", "a"], 7), (["a"], 8)])
def test_refuses_bad_settings(shards, size):
    with pytest.raises(ValueError):
        sharding.slot_owners(shards, size)


def test_placement_follows_the_table(documents):
    docs = documents([(1, "a", None, None, None), (1, "b", None, None, None), (None, None, None, None, None), (7, "", "", "", 0)])
    rows = sharding.assign_shards(docs, ["a", "b", "c"], table_size=101).collect()
    owners = sharding.slot_owners(["a", "b", "c"], 101)
    assert len(rows) == 4
    assert all("abc"[owners[r.slot]] == r.shard for r in rows)
    assert len({r.slot for r in rows if r.doc_id == 1}) == 1


def test_corpus_load(spark, corpus_dir, corpus):
    rows = shard_placement(spark, corpus_dir).collect()
    assert {r.doc_id for r in rows} == set(corpus) and len(rows) == len(corpus)
    assert max(Counter(r.shard for r in rows).values()) < 4 * len(corpus) / 64
