"""Support-ticket change feed: current state, change events, snapshots.

The feed holds one row per ticket version seen by polling; exact repeats
occur, and versions may be polled after newer ones. A ticket's versions
are ordered by (updated_at, polled_at, tags); its latest version is the
greatest. Every computation here is keyed by ticket_id, so a ticket's
history is one small group and the work spreads over all tickets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.text import clean_text, split_tags
from tidemart.operators.joins import attach_scalar
from tidemart.operators.windows import global_running_sum, latest_per_key, number_episodes_by_bucket
from tidemart.plans.common import table
from tidemart.session import discard, workspace
from tidemart.sources.writers import rewrite_partitions

VERSION_ORDER = ["updated_at", "polled_at", "tags"]
# Distinct versions equal on the version order are rare (a re-sent version
# with a changed field); the remaining columns break such ties so every
# ordering is total and results do not depend on partitioning.
TIE_BREAK = ["status_id", "agent_id", "group_id", "subject", "created_at", "status_updated_at", "first_reply_at",
             "agent_response_at", "requester_response_at", "is_deleted"]
TICKET_COLUMNS = ["ticket_id", "updated_at", "status_id", "agent_id", "group_id", "tags", "subject", "created_at",
                  "status_updated_at", "first_reply_at", "agent_response_at", "requester_response_at", "is_deleted"]


def distinct_versions(feed: DataFrame) -> DataFrame:
    """Drop exact repeats of a version."""
    return feed.dropDuplicates()


def _version_window() -> Window:
    return Window.partitionBy("ticket_id").orderBy(*[F.col(c).asc_nulls_first() for c in VERSION_ORDER + TIE_BREAK])


def latest_versions(feed: DataFrame) -> DataFrame:
    """The latest version of each ticket (greatest updated_at, then polled_at, then tags)."""
    return latest_per_key(distinct_versions(feed), ["ticket_id"], VERSION_ORDER)


def shape_ticket(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored ticket shape: subject cleaned (NUL cut, trimmed, empty NULL, 100 chars), tags as a sorted set."""
    return df.select("ticket_id", "updated_at", "status_id", "agent_id", "group_id", split_tags("tags").alias("tags"),
                     clean_text("subject", 100).alias("subject"), "created_at", "status_updated_at", "first_reply_at",
                     "agent_response_at", "requester_response_at", "is_deleted", *keep)


def current_tickets(feed: DataFrame) -> DataFrame:
    """One row per ticket with its latest version, deleted tickets kept and flagged."""
    return shape_ticket(latest_versions(feed))


def ticket_sync_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current ticket table computed from the whole feed in one batch."""
    return current_tickets(table(spark, base_dir, "ticket_change"))


def status_events(feed: DataFrame) -> DataFrame:
    """One event at a ticket's first version and at each version whose status differs from the previous one."""
    v = distinct_versions(feed)
    w = _version_window()
    prev = F.lag("status_id").over(w)
    first = F.row_number().over(w) == 1
    e = v.select("ticket_id", "updated_at", "status_id", prev.alias("previous_status_id"), first.alias("_first"),
                 F.coalesce("status_updated_at", "created_at").alias("event_time"))
    return e.where(F.col("_first") | ~F.col("status_id").eqNullSafe(F.col("previous_status_id"))).drop("_first")


def ticket_status_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_events(table(spark, base_dir, "ticket_change"))


def assignment_events(feed: DataFrame) -> DataFrame:
    """Agent and group assignments; a change to NULL (un-assignment) emits nothing."""
    v = distinct_versions(feed)
    w = _version_window()
    first = F.row_number().over(w) == 1

    def changed(c: str) -> Column:
        prev = F.lag(c).over(w)
        return F.when(F.col(c).isNotNull() & ~F.col(c).eqNullSafe(prev), F.col(c))

    e = v.select("ticket_id", "updated_at", first.alias("_first"), F.col("agent_id").alias("_a"),
                 F.col("group_id").alias("_g"), changed("agent_id").alias("_ca"), changed("group_id").alias("_cg"))
    agent = F.when(F.col("_first"), F.col("_a")).otherwise(F.col("_ca"))
    group = F.when(F.col("_first"), F.col("_g")).otherwise(F.col("_cg"))
    return (e.select("ticket_id", "updated_at", agent.alias("agent_id"), group.alias("group_id"),
                     F.col("updated_at").alias("event_time"))
            .where(F.col("agent_id").isNotNull() | F.col("group_id").isNotNull()))


def ticket_assignment_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return assignment_events(table(spark, base_dir, "ticket_change"))


def reply_events(feed: DataFrame) -> DataFrame:
    """The first reply of each ticket and every later agent reply newer than all before it."""
    v = distinct_versions(feed)
    w = _version_window()
    first_reply = (v.where(F.col("first_reply_at").isNotNull())
                   .groupBy("ticket_id").agg(F.min(F.struct(*[F.col(c) for c in VERSION_ORDER],
                                                            F.col("first_reply_at").alias("r"))).alias("_f"))
                   .select("ticket_id", F.col("_f.r").alias("first_reply")))
    prior = F.max("agent_response_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    agents = (v.select("ticket_id", "agent_response_at", prior.alias("_prior"))
              .join(first_reply, ["ticket_id"], "left")
              .where(F.col("agent_response_at").isNotNull()
                     & ~F.col("agent_response_at").eqNullSafe(F.col("first_reply"))
                     & (F.col("_prior").isNull() | (F.col("agent_response_at") > F.col("_prior")))
                     & (F.col("first_reply").isNull() | (F.col("agent_response_at") > F.col("first_reply"))))
              .select("ticket_id", F.lit("agent").alias("reply_type"), F.col("agent_response_at").alias("reply_at")))
    firsts = first_reply.select("ticket_id", F.lit("first").alias("reply_type"), F.col("first_reply").alias("reply_at"))
    return firsts.unionByName(agents).distinct()


def ticket_reply_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return reply_events(table(spark, base_dir, "ticket_change"))


def snapshot_at(feed: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    """Latest version per ticket among rows polled before ``cutoff``, deleted tickets left out."""
    f = feed if cutoff is None else feed.where(F.col("polled_at") < F.lit(cutoff).cast("timestamp_ntz"))
    return latest_versions(f).where(~F.col("is_deleted"))


def diff_snapshot(old: DataFrame, new: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """Label keys new, missing, changed or unchanged; two NULLs count as equal."""
    o = old.select(*keys, *[F.col(c).alias(f"o_{c}") for c in compare], F.lit(True).alias("_o"))
    n = new.select(*keys, *[F.col(c).alias(f"n_{c}") for c in compare], F.lit(True).alias("_n"))
    j = o.join(n, keys, "full")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    label = (F.when(F.col("_o").isNull(), "new").when(F.col("_n").isNull(), "missing")
             .when(same, "unchanged").otherwise("changed"))
    return j.select(*keys, label.alias("label"))


def ticket_snapshot_diff(spark: SparkSession, base_dir: str, old_cutoff: dt.datetime = dt.datetime(2024, 2, 15),
                         new_cutoff: dt.datetime | None = None) -> DataFrame:
    feed = table(spark, base_dir, "ticket_change")
    return diff_snapshot(snapshot_at(feed, old_cutoff), snapshot_at(feed, new_cutoff), ["ticket_id"],
                         ["status_id", "agent_id", "group_id", "tags"])


def agent_episodes(feed: DataFrame) -> DataFrame:
    """Spells during which a ticket stays with one agent (a NULL agent always starts a new spell).

    Versions are numbered per (ticket, day) and stitched across days, so a
    ticket with a very long history is not sorted in one task.
    """
    v = distinct_versions(feed)
    e = number_episodes_by_bucket(v, ["ticket_id"], VERSION_ORDER + TIE_BREAK, "agent_id")
    return e.groupBy("ticket_id", "episode").agg(
        F.first("agent_id", ignorenulls=True).alias("agent_id"), F.min("updated_at").alias("first_at"),
        F.max("updated_at").alias("last_at"), F.count(F.lit(1)).alias("versions"))


def ticket_agent_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return agent_episodes(table(spark, base_dir, "ticket_change"))


def daily_states(feed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(snapshot_date, ticket_id, status_id, agent_id, group_id) for every day in [first, last].

    Each day's state is the latest version among rows polled before the
    next midnight. Versions are reduced to one state per (ticket, poll
    day) with a running maximum over poll days, and each state is spread
    over the days until the ticket's next poll day: work per ticket is
    bounded by its versions and output days, with no join of days to rows.
    """
    v = distinct_versions(feed).withColumn("poll_day", F.to_date("polled_at"))
    key = F.struct(*[F.col(c) for c in VERSION_ORDER], "status_id", "agent_id", "group_id", "is_deleted")
    per_day = v.groupBy("ticket_id", "poll_day").agg(F.max(key).alias("_day_max"))
    w = Window.partitionBy("ticket_id").orderBy("poll_day")
    states = (per_day.withColumn("_state", F.max("_day_max").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_until", F.coalesce(F.date_sub(F.lead("poll_day").over(w), 1), F.lit(last))))
    lo = F.greatest(F.col("poll_day"), F.lit(first))
    hi = F.least(F.col("_until"), F.lit(last))
    spread = states.where(lo <= hi).withColumn("snapshot_date", F.explode(F.sequence(lo, hi)))
    return spread.where(~F.col("_state.is_deleted")).select(
        "snapshot_date", "ticket_id", F.col("_state.status_id").alias("status_id"),
        F.col("_state.agent_id").alias("agent_id"), F.col("_state.group_id").alias("group_id"))


def ticket_daily_snapshot(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2024, 1, 1),
                          last: dt.date = dt.date(2024, 3, 31), target: str | None = None) -> DataFrame:
    """Write dated ticket snapshots partitioned by date; rerunning a date rewrites only that partition."""
    states = daily_states(table(spark, base_dir, "ticket_change"), first, last)
    target = target or workspace(spark, "ticket_snapshot") + "/snapshot"
    rewrite_partitions(states, target, ["snapshot_date"], reads_target=False)
    return spark.read.schema(states.schema).parquet(target).select(*states.columns)


def _replace_table(rows: DataFrame, path: str) -> None:
    """Overwrite a stored table with rows that are read from it."""
    staged = workspace(rows.sparkSession, "replaced_table")
    rows.write.parquet(staged)
    rows.sparkSession.read.schema(rows.schema).parquet(staged).write.mode("overwrite").parquet(path)
    discard(rows.sparkSession, staged)


def ticket_cascade_delete(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Remove deleted tickets from the three event tables, then from the ticket table; report removals."""
    feed = table(spark, base_dir, "ticket_change")
    root = root or workspace(spark, "ticket_tables")
    tickets = current_tickets(feed)
    children = {"status": status_events(feed), "assignment": assignment_events(feed), "reply": reply_events(feed)}
    for name, events in children.items():
        events.write.mode("overwrite").parquet(f"{root}/{name}_events")
    tickets.write.mode("overwrite").parquet(f"{root}/tickets")
    deleted = (spark.read.parquet(f"{root}/tickets").where(F.col("is_deleted")).select("ticket_id"))
    deleted = deleted.checkpoint(eager=True)
    report, removals = deleted, {}
    # Children first, so a failure never leaves events pointing at a removed ticket.
    for name in children:
        stored = spark.read.parquet(f"{root}/{name}_events")
        removals[name] = stored.join(deleted, ["ticket_id"], "left_semi").groupBy("ticket_id").agg(
            F.count(F.lit(1)).alias(f"{name}_events_removed"))
        removals[name] = removals[name].checkpoint(eager=True)
        report = report.join(removals[name], ["ticket_id"], "left")
        _replace_table(stored.join(deleted, ["ticket_id"], "left_anti"), f"{root}/{name}_events")
    _replace_table(spark.read.parquet(f"{root}/tickets").join(deleted, ["ticket_id"], "left_anti"), f"{root}/tickets")
    cols = ["status_events_removed", "assignment_events_removed", "reply_events_removed"]
    return report.select("ticket_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def sync_hierarchy(stored: list[DataFrame], paths: DataFrame, levels: list[str]) -> list[DataFrame]:
    """Add unseen nodes of a fixed-depth hierarchy level by level, keeping existing ids.

    ``levels`` names the path columns from the top (client, category,
    request); ``stored[i]`` holds level i as (id, parent_id, name), with
    a NULL parent at the top. A path's node is new when no stored node of
    its level has the same parent and name; new nodes get ids after the
    level's current maximum, in (parent, name) order, from a distributed
    running count rather than one global window. Returns the updated
    levels.
    """
    out = []
    parent_nodes = None
    for depth, level in enumerate(levels):
        cand = paths.select(*levels[:depth + 1]).where(F.col(level).isNotNull()).distinct()
        if parent_nodes is None:
            cand = cand.select(F.lit(None).cast("long").alias("parent_id"), F.col(level).alias("name"))
        else:
            cand = cand.join(parent_nodes, levels[:depth]).select("parent_id", F.col(level).alias("name"))
        cand = cand.distinct()
        old = stored[depth].select(F.col("id").cast("long"), F.col("parent_id").cast("long"), "name")
        fresh = cand.join(old, (cand["name"] == old["name"]) & cand["parent_id"].eqNullSafe(old["parent_id"]), "left_anti")
        top = old.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
        keyed = fresh.withColumn("_key", F.concat_ws("\u0001", F.coalesce(F.col("parent_id").cast("string"), F.lit("")),
                                                     F.col("name"))).withColumn("_one", F.lit(1))
        numbered = global_running_sum(keyed, "_key", "_one", "_n")
        new = attach_scalar(numbered, top).select((F.col("_max") + F.col("_n")).cast("long").alias("id"),
                                                  "parent_id", "name")
        level_nodes = old.unionByName(new)
        out.append(level_nodes)
        # Path columns down to this level, resolved to this level's node id for the next level's parent.
        if parent_nodes is None:
            parent_nodes = level_nodes.select(F.col("name").alias(level), F.col("id").alias("parent_id"))
        else:
            parent_nodes = (parent_nodes.withColumnRenamed("parent_id", "_pid")
                            .join(level_nodes.select(F.col("parent_id").alias("_pid"), F.col("name").alias(level),
                                                     F.col("id").alias("parent_id")), ["_pid"])
                            .drop("_pid"))
    return out
