"""Streams over several feed files, with a restart, equal the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from comparison import as_sorted_rows
from tidemart.plans.tickets import current_tickets
from tidemart.streaming import aways as away_stream
from tidemart.streaming import tickets as ticket_stream


def split_into_files(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order (later files hold later rows).

    Returns the file paths, written under a staging folder next to ``folder``.
    """
    from pyspark.sql import Window

    staged = folder + "_staged"
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    files = []
    for p in range(1, parts + 1):
        out = f"{staged}/part{p:02d}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        (name,) = [n for n in os.listdir(out) if n.endswith(".parquet")]
        files.append(f"{out}/{name}")
    return files


def feed(files, folder):
    """Hand files to the watched folder, in order."""
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(files):
        os.rename(path, f"{folder}/feed-{os.path.basename(os.path.dirname(path))}-{i:03d}.parquet")


def test_ticket_sync_stream_equals_batch_with_restart(spark, mid_dir):
    changes = spark.read.parquet(f"{mid_dir}/ticket_change.parquet")
    root = tempfile.mkdtemp()
    src = f"{root}/feed"
    parts = split_into_files(changes, "polled_at", 4, src)
    schema = changes.schema
    # First two files, stop, then the rest: progress resumes from the checkpoint.
    for group in [parts[:2], parts[2:]]:
        feed(group, src)
        q = ticket_stream.start_ticket_sync(spark, src, f"{root}/tickets", f"{root}/ckpt", schema,
                                            pattern="*.parquet", available_now=True, files_per_batch=1)
        q.awaitTermination()
    got = ticket_stream.read_tickets(spark, f"{root}/tickets").collect()
    assert as_sorted_rows(got) == as_sorted_rows(current_tickets(changes).collect())


def test_event_streams_equal_batch_with_restart_and_late_versions(spark, mid_dir, tmp_path):
    changes = spark.read.parquet(f"{mid_dir}/ticket_change.parquet")
    src = str(tmp_path / "feed")
    # Dealt by hash, so that many versions arrive after newer ones.
    parts = split_into_files(changes, F.xxhash64("ticket_id", "updated_at"), 3, src)
    tables = {kind: (str(tmp_path / kind), find) for kind, find in ticket_stream.EVENTS.items()}
    for group in [parts[:1], parts[1:]]:
        feed(group, src)
        q = ticket_stream.start_ticket_events(spark, src, str(tmp_path / "versions"), tables, str(tmp_path / "ckpt"), changes.schema,
                                              available_now=True, files_per_batch=1)
        q.awaitTermination()
    for path, find in tables.values():
        want = find(changes)
        assert as_sorted_rows(spark.read.parquet(path).select(*want.columns).collect()) == as_sorted_rows(want.collect())


def test_reply_and_assignment_events(spark, tmp_path):
    # Versions of one ticket, made up for this test: (updated, agent, group, first reply, last agent reply) as hours.
    versions = [(1, None, 7, None, None), (2, 5, 7, 2, 2), (3, None, 7, 2, 3), (4, 5, 8, 2, 3), (5, 5, 8, 2, 2)]
    hour = "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, {}, 0, 0)"
    columns = ["1L as ticket_id", "1 as status_id", "'' as subject", "'' as tags", "false as is_deleted",
               *(f"{hour.format('v.' + c)} as {name}" for c, name in [("u", "updated_at"), ("u", "polled_at"), ("f", "first_reply_at"), ("r", "agent_response_at")]),
               "v.a as agent_id", "v.g as group_id", f"{hour.format(0)} as created_at", "cast(null as timestamp_ntz) as status_updated_at",
               "cast(null as timestamp_ntz) as requester_response_at"]
    changes = spark.createDataFrame(versions, "u int, a long, g long, f int, r int").alias("v").selectExpr(*columns)
    assigned = ticket_stream.EVENTS["assignment"](changes).orderBy("event_time").collect()
    assert [(r.event_time.hour, r.agent_id, r.group_id) for r in assigned] == [(1, None, 7), (2, 5, None), (4, 5, 8)]
    replies = ticket_stream.EVENTS["reply"](changes).orderBy("reply_at").collect()
    assert [(r.reply_type, r.reply_at.hour) for r in replies] == [("first", 2), ("agent", 3)]


def test_away_daily_stream_equals_batch_with_restart(spark, mid_dir, tmp_path):
    aways = spark.read.parquet(f"{mid_dir}/session_away.parquet")
    src, totals = str(tmp_path / "feed"), str(tmp_path / "totals")
    parts = split_into_files(aways, "loaded_at", 5, src)
    for group in [parts[:2], parts[2:]]:
        feed(group, src)
        q = away_stream.start_away_daily(spark, src, totals, str(tmp_path / "ckpt"), aways.schema, available_now=True, files_per_batch=1)
        q.awaitTermination()
    want = away_stream.countable(aways).dropDuplicates(["country_id", "id"]).groupBy("country_id", "date_diff").agg(
        F.count("id"), F.countDistinct("id_project"), F.sum("click_price").cast("decimal(29,4)"))
    got = away_stream.read_totals(spark, totals).select("country_id", "date_diff", "aways", "projects", "revenue_local")
    assert as_sorted_rows(got.collect()) == as_sorted_rows(want.collect())
    # No row that counts came too late for the state, and the state forgets closed days.
    states = [s for p in q.recentProgress for s in p.stateOperators]
    assert sum(s.numRowsDroppedByWatermark for s in states) == 0 < sum(s.numRowsRemoved for s in states)


def away_rows(spark, rows):
    """Aways made up for a test: (id, event day in January 2024, day and hour of loading)."""
    values = ", ".join(f"(1S, {i}L, {45289 + day}, {i % 2}L, 0.5BD, timestamp_ntz'2024-01-{loaded}:00:00')" for i, day, loaded in rows)
    return spark.sql(f"select * from values {values} as t(country_id, id, date_diff, id_project, click_price, loaded_at)")


def test_aways_loaded_at_the_last_moment_count_once(spark, tmp_path):
    src, totals = str(tmp_path / "feed"), str(tmp_path / "totals")
    batches = [[(1, 1, "01 10"), (2, 1, "01 11")], [(3, 4, "03 23")], [(1, 1, "03 23"), (4, 1, "03 23")], [(5, 1, "04 00"), (6, 4, "04 01")],
               [(7, 9, "09 01")], [(8, 9, "09 02"), (9, 1, "09 02")]]
    for i, rows in enumerate(batches):
        df = away_rows(spark, rows)
        df.coalesce(1).write.mode("append").parquet(src)
        away_stream.start_away_daily(spark, src, totals, str(tmp_path / "ckpt"), df.schema, available_now=True).awaitTermination()
        if not i:
            assert [r.aways for r in away_stream.read_totals(spark, totals).collect()] == [2]
    got = {r.date_diff - 45289: (r.aways, r.projects, float(r.revenue_local)) for r in away_stream.read_totals(spark, totals).collect()}
    assert got == {1: (3, 2, 1.5), 4: (2, 2, 1.0), 9: (2, 2, 1.0)}


def test_status_stream_equals_the_batch_job(spark, mid_dir, tmp_path):
    from tidemart.plans.tickets import status_events, ticket_status_events
    from tidemart.streaming.tickets import refresh_events, ticket_status_stream

    want = as_sorted_rows(ticket_status_events(spark, mid_dir).collect())
    root = str(tmp_path / "status")
    assert as_sorted_rows(ticket_status_stream(spark, mid_dir, root).collect()) == want
    # The same rows once more, as after a failure.
    feed = spark.read.parquet(f"{mid_dir}/ticket_change.parquet")
    refresh_events(feed, f"{root}/versions", {"status": (f"{root}/events", status_events)})
    assert spark.read.parquet(f"{root}/events").count() == len(want)


def test_streams_read_tables_of_several_files(spark, mid_dir, tmp_path):
    """A table may be one file or a folder of files."""
    folder = str(tmp_path / "tables")
    for name in ("ticket_change", "session_away"):
        spark.read.parquet(f"{mid_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (ticket_stream.ticket_sync_stream, ticket_stream.ticket_status_stream, away_stream.away_daily_stream):
        found = as_sorted_rows(job(spark, folder).collect())
        assert found and found == as_sorted_rows(job(spark, mid_dir).collect())
