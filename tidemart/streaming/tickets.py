"""Structured Streaming over the polled ticket change feed.

The feed arrives as Parquet files. Each micro-batch is handled in
``foreachBatch`` against tables keyed by ticket:

- the ticket table keeps, per ticket, the greatest version seen (by
  updated_at, polled_at, tags), so a stale version arriving late never
  overwrites a newer one and replaying a batch changes nothing;
- the event tables are recomputed for the tickets a batch touches from
  all stored versions of those tickets, then swapped in for those
  tickets only, so the result equals the batch result for any split of
  the feed into micro-batches.

Tables are partitioned by a hash bucket of ticket_id, and a batch
rewrites only the buckets it touches. Progress is checkpointed, so a
restart resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.plans.tickets import VERSION_ORDER, assignment_events, distinct_versions, reply_events, shape_ticket, status_events
from tidemart.sources.tables import read_if_exists, read_table, stream_path
from tidemart.sources.writers import rewrite_partitions

# Tickets in one partition. Most changes concern recent tickets, so a batch rewrites few partitions however many there are.
TICKETS_PER_BUCKET = 1_000_000
POLL_INTERVAL = "2 minutes"


def _bucket(df: DataFrame, size: int = TICKETS_PER_BUCKET) -> DataFrame:
    return df.withColumn("bucket", F.coalesce(F.floor(F.col("ticket_id") / size), F.lit(-1)).cast("int"))


def feed_stream(spark: SparkSession, source_dir: str, schema, pattern: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Read the change feed folder as a stream of Parquet files."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def upsert_latest(batch: DataFrame, target: str, bucket_size: int = TICKETS_PER_BUCKET) -> None:
    """Merge a batch of versions into the ticket table, keeping the greatest version per ticket."""
    spark = batch.sparkSession
    v = distinct_versions(batch)
    keyed = v.withColumn("_version", F.struct(*[F.col(c) for c in VERSION_ORDER]))
    incoming = _bucket(shape_ticket(keyed, keep=("_version",)), bucket_size)
    stored = read_if_exists(spark, target, incoming.schema)
    touched = incoming.select("bucket").distinct()
    candidates = stored.join(touched, ["bucket"], "left_semi").unionByName(incoming)
    packed = F.struct(F.col("_version"), *[F.col(c) for c in candidates.columns if c not in ("_version", "ticket_id")])
    best = candidates.groupBy("ticket_id").agg(F.max(packed).alias("_r"))
    merged = best.select("ticket_id", "_r.*").select(*incoming.columns)
    rewrite_partitions(merged, target, ["bucket"])


def start_ticket_sync(spark: SparkSession, source_dir: str, target: str, checkpoint: str, schema,
                      pattern: str = "*.parquet", available_now: bool = False,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the ticket table current from the feed: every 2 minutes, or once over what is there."""
    stream = feed_stream(spark, source_dir, schema, pattern, files_per_batch)
    writer = (stream.writeStream.foreachBatch(lambda df, _: upsert_latest(df, target))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_INTERVAL)
    return writer.start()


def read_tickets(spark: SparkSession, target: str) -> DataFrame:
    t = spark.read.parquet(target)
    return t.select("ticket_id", "updated_at", "status_id", "agent_id", "group_id", "tags", "subject", "created_at",
                    "status_updated_at", "first_reply_at", "agent_response_at", "requester_response_at", "is_deleted")


def refresh_events(batch: DataFrame, versions: str, events: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]],
                   bucket_size: int = TICKETS_PER_BUCKET) -> None:
    """Store a batch's versions, then recompute the events of the tickets it touches.

    ``events`` maps a name to (table path, function from versions to
    events). Replaying a batch stores no new version and recomputes the
    same events.
    """
    spark = batch.sparkSession
    incoming = _bucket(distinct_versions(batch), bucket_size)
    stored = read_if_exists(spark, versions, incoming.schema)
    touched_buckets = incoming.select("bucket").distinct()
    all_versions = stored.join(touched_buckets, ["bucket"], "left_semi").unionByName(incoming).distinct()
    rewrite_partitions(all_versions, versions, ["bucket"])
    tickets = incoming.select("ticket_id").distinct()
    history = spark.read.parquet(versions).join(touched_buckets, ["bucket"], "left_semi") \
        .join(tickets, ["ticket_id"], "left_semi")
    for _, (path, fn) in events.items():
        fresh = _bucket(fn(history.drop("bucket")), bucket_size)
        old = read_if_exists(spark, path, fresh.schema)
        kept = old.join(touched_buckets, ["bucket"], "left_semi").join(tickets, ["ticket_id"], "left_anti")
        rewrite_partitions(kept.unionByName(fresh), path, ["bucket"], cleared=touched_buckets)


def start_ticket_events(spark: SparkSession, source_dir: str, versions: str,
                        events: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]], checkpoint: str, schema,
                        pattern: str = "*.parquet", available_now: bool = False,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain event tables from the feed; see :func:`refresh_events`."""
    stream = feed_stream(spark, source_dir, schema, pattern, files_per_batch)
    writer = (stream.writeStream.foreachBatch(lambda df, _: refresh_events(df, versions, events))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_INTERVAL)
    return writer.start()


def ticket_sync_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the ticket sync once over the feed file(s) present and return the ticket table."""
    from tidemart.session import workspace

    root = root or workspace(spark, "ticket_sync")
    schema = read_table(spark, base_dir, "ticket_change").schema
    q = start_ticket_sync(spark, stream_path(base_dir, "ticket_change"), f"{root}/tickets", f"{root}/_checkpoint", schema,
                          available_now=True)
    q.awaitTermination()
    return read_tickets(spark, f"{root}/tickets")


#: The event tables kept from the feed.
EVENTS = {"status": status_events, "assignment": assignment_events, "reply": reply_events}


def _event_table(spark: SparkSession, base_dir: str, kind: str, root: str | None) -> DataFrame:
    """Maintain one event table from the feed file(s) present and return it."""
    from tidemart.session import workspace

    root = root or workspace(spark, f"ticket_{kind}")
    feed = read_table(spark, base_dir, "ticket_change")
    q = start_ticket_events(spark, stream_path(base_dir, "ticket_change"), f"{root}/versions", {kind: (f"{root}/events", EVENTS[kind])},
                            f"{root}/_checkpoint", feed.schema, available_now=True)
    q.awaitTermination()
    events = EVENTS[kind](feed)
    return read_if_exists(spark, f"{root}/events", events.schema).select(*events.columns)


def ticket_status_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Status events, kept up to date from the change feed.

    The stream keeps every version seen, so a status change is found across
    batches, a version that arrives late corrects the events around it, and
    a replayed batch adds no rows.
    """
    return _event_table(spark, base_dir, "status", root)


def ticket_assignment_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Agent and group assignments, kept up to date from the change feed like the status events."""
    return _event_table(spark, base_dir, "assignment", root)


def ticket_reply_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """First and later agent replies, kept up to date from the change feed like the status events."""
    return _event_table(spark, base_dir, "reply", root)
