"""Idempotent writers on fresh folders: slice replacement, deletes, upserts, incremental loads."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tidemart.sources import writers
from tidemart.plans.loads import load_after_id_into, replace_fact_slice

SCHEMA = "id long, country_id short, date_diff int, v string"


def rows(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("id", "country_id", "date_diff", "v").collect())


def seed(spark, path, data):
    writers.rewrite_partitions(spark.createDataFrame(data, SCHEMA), path, ["date_diff"], reads_target=False)


def test_replace_slice_clears_missing_days_and_keeps_others(spark):
    path = tempfile.mkdtemp() + "/t"
    seed(spark, path, [(1, 1, 10, "old"), (2, 1, 11, "old"), (3, 2, 11, "other"), (4, 1, 12, "outside")])
    extract = spark.createDataFrame([(5, 1, 10, "new")], SCHEMA)
    cond = F.col("date_diff").between(10, 11) & (F.col("country_id") == 1)
    for _ in range(2):  # a rerun with the same extract gives the same target
        writers.replace_slice(extract, path, ["date_diff"], ["country_id", "date_diff"], slice_filter=cond)
        assert rows(spark, path) == [(3, 2, 11, "other"), (4, 1, 12, "outside"), (5, 1, 10, "new")]


def test_replace_slice_with_empty_extract_keeps_slice(spark):
    path = tempfile.mkdtemp() + "/t"
    seed(spark, path, [(1, 1, 10, "old")])
    empty = spark.createDataFrame([], SCHEMA)
    assert not writers.replace_slice(empty, path, ["date_diff"], ["country_id", "date_diff"],
                                     slice_filter=F.col("date_diff") == 10)
    assert rows(spark, path) == [(1, 1, 10, "old")]


def test_replace_fact_slice_with_predicate_null_counts_false(spark):
    path = tempfile.mkdtemp() + "/t"
    data = [(1, 1, 10, "a"), (2, 1, 10, None), (3, 1, 10, "b")]
    seed(spark, path, data)
    source = spark.createDataFrame([(9, 1, 10, "a")], SCHEMA)
    replace_fact_slice(source, path, [1], 10, 10, extra=F.col("v") == "a")
    assert rows(spark, path) == [(2, 1, 10, None), (3, 1, 10, "b"), (9, 1, 10, "a")]


def test_delete_where_needs_force_for_everything(spark):
    path = tempfile.mkdtemp() + "/t"
    seed(spark, path, [(1, 1, 10, "a"), (2, 1, 11, "b")])
    schema = spark.createDataFrame([], SCHEMA).schema
    try:
        writers.delete_where(spark, path, schema, None, ["date_diff"])
        raise AssertionError("an unfiltered delete must be refused")
    except ValueError:
        pass
    writers.delete_where(spark, path, schema, F.col("date_diff") == 10, ["date_diff"])
    assert rows(spark, path) == [(2, 1, 11, "b")]


def test_upsert_overwrites_nulls_and_keeps_columns(spark):
    stored = spark.createDataFrame([(1, "x", "2020-01-01"), (2, "y", "2020-01-02")], "k int, v string, created string")
    incoming = spark.createDataFrame([(1, None, "2024-01-01"), (3, "z", "2024-01-03")], "k int, v string, created string")
    got = sorted(tuple(r) for r in writers.upsert(stored, incoming, ["k"], keep=["created"]).collect())
    assert got == [(1, None, "2020-01-01"), (2, "y", "2020-01-02"), (3, "z", "2024-01-03")]


def test_insert_missing(spark):
    stored = spark.createDataFrame([(1, "x")], "k int, v string")
    incoming = spark.createDataFrame([(1, "changed"), (2, "new")], "k int, v string")
    assert sorted(tuple(r) for r in writers.insert_missing(stored, incoming, ["k"]).collect()) == [(1, "x"), (2, "new")]


def test_load_after_id_is_idempotent(spark):
    path = tempfile.mkdtemp() + "/t"
    seed(spark, path, [(1, 1, 10, "a"), (2, 1, 10, "b"), (5, 2, 11, "c")])
    source = spark.createDataFrame([(1, 1, 10, "a"), (2, 1, 10, "b"), (3, 1, 12, "new"), (5, 2, 11, "c"),
                                    (6, 2, 11, "new"), (1, 3, 10, "country")], SCHEMA)
    for _ in range(2):
        load_after_id_into(spark, source, path)
        assert rows(spark, path) == sorted(tuple(r) for r in source.collect())


def test_export_batches_are_consecutive(spark):
    df = spark.range(25_001).select(F.col("id").alias("obs_id"), F.lit(1.0).alias("x")).repartition(4)
    out, rejected = writers.export_records(df, {"obs_id": "external_id", "x": "value"}, "external_id", 10_000)
    counts = {r.batch: r.n for r in out.groupBy("batch").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {1: 10_000, 2: 10_000, 3: 5_001}
    first = out.where("batch = 1").agg(F.max("external_id")).first()[0]
    assert first == 9_999 and rejected.count() == 0
