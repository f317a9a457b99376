"""The schedule keeps each source within one block of its share; every document appears once."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemart.llm import mixing


def largest_deviation(weights, blocks):
    """How many blocks any source is ever away from its weight, until the first one ends."""
    whole = sum(map(Fraction, weights))
    shares = [Fraction(w) / whole for w in weights]
    done, worst = np.zeros(len(weights), int), 0
    for source, number, slot in mixing.fair_schedule(dict(enumerate(weights)), dict(enumerate(blocks))):
        assert number == done[source]
        done[source] += 1
        near = np.array([float(w) for w in shares]) * (slot + 1) - done
        furthest = int(np.abs(near).argmax())
        worst = max(worst, abs(shares[furthest] * (slot + 1) - int(done[furthest])))
        if done[source] == blocks[source]:
            break
    return worst


@given(st.lists(st.floats(0.01, 1000), min_size=1, max_size=12))
@settings(max_examples=60, deadline=None)
def test_sources_stay_within_one_block_of_their_weight(weights):
    assert largest_deviation(weights, [400] * len(weights)) < 1


@pytest.mark.parametrize("weights", [[10] + [1] * 10, [0.9, 0.1], [999] + [1] * 999, [1] * 1000, [19] + [1] * 19])
def test_many_small_sources_do_not_displace_a_large_one(weights):
    assert largest_deviation(weights, [20_000 * w / sum(weights) // 1 + 1 for w in weights]) < 1


def test_every_block_is_scheduled_once():
    blocks = {"a": 7, "b": 0, None: 3}
    done = mixing.fair_schedule({"a": 1, "b": 5, None: 9, "absent": 100}, blocks)
    assert Counter(s for s, _, _ in done) == {"a": 7, None: 3}
    assert len({slot for _, _, slot in done}) == len(done)


def test_mix_follows_the_weights(spark, documents):
    rows = [(i, "x" * 10, "en", ("a", "b", None)[i % 3], 10) for i in range(3000)]
    weights = {"a": 5, "b": 3, None: 2}
    mixed = mixing.mix_sources(documents(rows), weights, block_chars=100).collect()
    assert Counter(r.doc_id for r in mixed) == Counter(range(3000))
    ordered = sorted(mixed, key=lambda r: (r.slot, r.place))
    share = Counter(r.source for r in ordered[:2000])  # no source has ended yet
    assert all(abs(share[s] - 2000 * w / 10) <= 10 for s, w in weights.items())


def test_files_keep_the_mix(spark, documents):
    docs = documents([(i, "word " * (i % 7), "en", f"s{i % 4}", 5) for i in range(200)] + [(5, None, None, "s1", None)] * 2)
    mixed = mixing.mix_sources(docs, block_chars=20)
    rows = mixing.in_mix_order(docs, mixed).collect()
    place = {r.doc_id: (r.slot, r.place) for r in sorted(mixed.collect(), key=lambda r: (-r.slot, -r.place))}
    assert len(rows) == 202 and docs.columns == rows[0].__fields__
    assert [place[r.doc_id] for r in rows] == sorted(place[r.doc_id] for r in rows)


def test_empty_table_and_bad_weights(documents):
    assert mixing.mix_sources(documents([])).collect() == []
    with pytest.raises(ValueError):
        mixing.fair_schedule({"a": 0}, {"a": 1})
    with pytest.raises(ValueError, match="no weight"):
        mixing.mix_sources(documents(["x"]), {"other": 1})


def test_other_columns_may_have_any_name(documents):
    docs = documents(["a b", "c"]).withColumns({"_id": F.lit(1), "slot": F.lit("x"), "row": F.lit(2)})
    assert sorted(mixing.in_mix_order(docs, mixing.mix_sources(docs)).collect()) == sorted(docs.collect())
