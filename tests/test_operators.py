"""Operators on small frames with worked cases and brute-force checks."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemart.operators import asof
from tidemart.operators.joins import translate_labels


def _ts(s):
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)


def _match(spark, left_secs, right_secs):
    left = spark.createDataFrame([(i, 1, _ts(s)) for i, s in enumerate(left_secs)], "lid int, k int, lt timestamp_ntz")
    right = spark.createDataFrame([(100 + i, 1, _ts(s)) for i, s in enumerate(right_secs)],
                                  "rid int, k int, rt timestamp_ntz")
    near = asof.asof_join(left, right, ["k"], "lt", "rt", ["lid"], "rid", 60.0)
    return {r.lid: r.rid for r in asof.match_one_to_one(near, "rid").collect()}


def test_asof_worked_cases(spark):
    assert _match(spark, [10], [5, 15]) == {0: 100}
    assert _match(spark, [8, 15], [10]) == {0: 100, 1: None}
    assert _match(spark, [5, 15], [10]) == {0: None, 1: None}
    assert _match(spark, [0], [61]) == {0: None}
    assert _match(spark, [0], [60]) == {0: 100}


def _brute(left, right, tol=60.0):
    picks = {}
    for i, ls in enumerate(left):
        cands = [(abs(rs - ls), rs, 100 + j) for j, rs in enumerate(right) if abs(rs - ls) <= tol]
        picks[i] = min(cands) if cands else None
    out = {}
    for i, p in picks.items():
        if p is None:
            out[i] = None
            continue
        rivals = [q[0] for q in picks.values() if q is not None and q[2] == p[2]]
        out[i] = p[2] if rivals.count(min(rivals)) == 1 and p[0] == min(rivals) else None
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 400), min_size=1, max_size=8), st.lists(st.integers(0, 400), min_size=0, max_size=8))
def test_asof_equals_brute_force(spark, left, right):
    if not right:
        right = [10_000]
    assert _match(spark, left, right) == _brute(left, right)


def test_labels_by_the_most_specific_pattern(spark, capsys):
    # Campaign names and label patterns made up for this test.
    names = ["brand_de_jobs", "brand_at", "brand", "other brand", "x", "", None, "brand_at", "100% remote"]
    patterns = [("brand%", "brand"), ("brand\\_de%", "german brand"), ("%brand", "ends in brand"), ("bran_", "five letters"), ("_", "one letter"),
                ("brand_at", "b"), ("brand_at", "a"), ("100\\%%", "whole"), (None, "none")]
    df = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    labels = spark.createDataFrame(patterns, "pattern string, label string")
    got = translate_labels(df, labels, "name")
    assert [r.label for r in got.orderBy("id").collect()] == ["german brand", "a", "ends in brand", "ends in brand", "one letter", None, None, "a", "whole"]
    got.explain()
    assert "NestedLoop" not in capsys.readouterr().out
    assert {r.label for r in translate_labels(df, labels.limit(0), "name").collect()} == {None}
