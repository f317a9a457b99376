"""Rules that must not lose rows: deep trees, odd columns, large exports, repeated runs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from comparison import DATA_DIR
from tidemart.functions.text import clean_text, normalize_keyword
from tidemart.operators.joins import expand_wildcards
from tidemart.plans import  loads, payloads, tickets
from tidemart.sources.tables import read_sheet


def test_tree_of_seventy_levels(spark):
    node = {"id": 70, "name": "n70"}
    for i in range(69, 0, -1):
        node = {"id": i, "name": f"n{i}", "children": [node]}
    got = payloads.tree_edges(spark.createDataFrame([(json.dumps([node]),)], "json string")).collect()
    assert sorted((r.child_id, r.parent_id) for r in got) == [(i, i - 1 or None) for i in range(1, 71)]


def test_sheet_keeps_named_columns(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("_cost,_currency, name ,\n1,EUR,x,y\n")
    assert read_sheet(spark, str(tmp_path / "sheet.csv")).columns == ["_cost", "_currency", "name"]


def test_wildcards_keep_settings_without_country(spark):
    config = spark.createDataFrame([(None, 1), ("multi", 2), ("de", 3)], "country string, id_project int")
    dim = spark.createDataFrame([("fr", 2), ("it", 2)], "country string, id_project int")
    assert sorted(map(tuple, expand_wildcards(config, dim).collect()), key=str) == [("de", 3), ("fr", 2), ("it", 2), (None, 1)]


def test_text_loses_all_white_space_around(spark):
    df = spark.createDataFrame([("\t Two  words \n",)], "s string")
    assert tuple(df.select(clean_text("s"), normalize_keyword("s")).first()) == ("Two  words", "two words")


def test_batches_of_a_large_export_are_full_and_in_order(spark):
    n = 1_000_000
    obs = spark.range(n).select(F.col("id").alias("obs_id"), F.lit(1).alias("test_id"), F.lit("m").alias("metric_name"),
                                *[F.lit(1.0).alias(f"metric_{c}") for c in ("value", "numerator", "denominator")]).orderBy(F.xxhash64("obs_id"))
    out, rejected = loads.export_batches(obs)
    wrong = out.groupBy("batch").agg(F.count("*").alias("n"), F.min(F.col("external_id").cast("long")).alias("a"),
                                     F.max(F.col("external_id").cast("long")).alias("b")).where("n != 10000 or a != (batch - 1) * 10000 or b - a != 9999")
    assert (out.select("batch").distinct().count(), wrong.count(), rejected.count()) == (100, 0, 0)


def test_repeated_purge_archives_rows_once(spark, tmp_path):
    schema = "country_id short, id long, date_diff int"
    rows = spark.createDataFrame([(1, i, 10 + i % 5) for i in range(20)], schema)
    hot, archive = str(tmp_path / "hot"), str(tmp_path / "archive")
    rows.write.partitionBy("date_diff").parquet(hot)
    # As left by a run that failed after filling the archive.
    rows.where("date_diff < 12").write.partitionBy("date_diff").parquet(archive)
    for _ in range(2):
        loads.retention_split_job(spark, hot, archive, rows.schema, 12)
        assert spark.read.parquet(archive).count() == 8 and spark.read.parquet(hot).count() == 12


def test_deleted_tickets_leave_every_table(spark, tmp_path):
    removed = tickets.ticket_cascade_delete(spark, f"{DATA_DIR}/sf0.01", root=str(tmp_path)).select("ticket_id").collect()
    ids = [r.ticket_id for r in removed]
    assert ids
    for name in ("tickets", "status_events", "assignment_events", "reply_events"):
        assert spark.read.parquet(str(tmp_path / name)).where(F.col("ticket_id").isin(ids)).count() == 0


@pytest.mark.parametrize("days", [365, 60])
def test_purge_keeps_every_row(spark, days):
    out = loads.retention_purge(spark, f"{DATA_DIR}/sf0.001", days=days)
    assert out.count() == spark.read.parquet(f"{DATA_DIR}/sf0.001/session_away.parquet").count()


def test_second_copy_leaves_the_same_rows(spark, tmp_path):
    first, second = (sorted(map(tuple, loads.copy_tables(spark, f"{DATA_DIR}/sf0.001", root=str(tmp_path)).collect())) for _ in range(2))
    assert first == second
    source = spark.read.parquet(f"{DATA_DIR}/sf0.001/job_posting.parquet")
    copy = spark.read.parquet(str(tmp_path / "job_posting_copy"))
    assert copy.dtypes == source.dtypes and copy.isEmpty()
