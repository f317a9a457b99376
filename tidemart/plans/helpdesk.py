"""Help-desk payloads: the ticket table, survey ratings and the hierarchy of ticket classes.

Tickets arrive as JSON with the help desk's own ids and names. A dictionary
maps them to ours: agents and groups by outside id, and classes by name, where
a class name (client, category, request) only holds below its parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.joins import bounded_broadcast
from tidemart.plans.feeds import records
from tidemart.plans.tickets import sync_hierarchy
from tidemart.session import cut_lineage, workspace
from tidemart.sources.writers import overwrite, upsert_table

CLASS_LEVELS = ["client", "category", "request"]
PAYLOAD = ("status int, priority int, updated_at string, responder_id bigint, group_id bigint, tags array<string>, "
           "stats struct<resolved_at string>, custom_fields struct<type_client string, type_category string, type_request string>")
# Ticket ids in one partition of the stored table: a load rewrites only the blocks whose tickets changed.
TICKET_BLOCK = 1_000_000


def _utc(text: str) -> Column:
    """A time with offset as UTC wall time, whatever the session's zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.try_to_timestamp(F.col(text)).cast("timestamp_ntz"))


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """The fields of each ticket's most recently polled payload."""
    latest = payloads.groupBy("ticket_id").agg(F.max_by("payload", F.struct("polled_at", "payload")).alias("_json"))
    return latest.select("ticket_id", F.from_json("_json", PAYLOAD).alias("p")).select("ticket_id", "p.*")


def _entries(dictionary: DataFrame, kind: str) -> DataFrame:
    rows = dictionary.where(F.col("kind") == kind)
    return rows.groupBy("parent_id", "source_value").agg(F.min("entry_id").alias("_entry"))


def _translate(rows: DataFrame, dictionary: DataFrame, kind: str, value: str, parent: str | None = None) -> DataFrame:
    """Add ``<kind>_id``: the entry for ``value``, below the entry in ``parent`` if given."""
    entries = _entries(dictionary, kind).select(F.col("_entry").alias(f"{kind}_id"), F.col("source_value").alias("_value"),
                                                F.col("parent_id").alias("_parent"))
    match = F.col(value).cast("string") == F.col("_value")
    if parent:
        match &= F.col(parent) == F.col("_parent")
    return rows.join(bounded_broadcast(entries), match, "left").drop("_value", "_parent")


def normalize_tickets(payloads: DataFrame, dictionary: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per ticket with our ids, and the number and last score of its survey ratings.

    Values that the dictionary lacks give NULL; so does a class whose parent is unknown.
    """
    rows = latest_payloads(payloads).select(
        "ticket_id", F.col("status").alias("status_id"), F.col("priority").alias("priority_id"),
        F.when(F.size("tags") > 0, F.array_join("tags", ", ")).alias("tags"), "updated_at",
        F.col("stats.resolved_at").alias("resolved_at"), F.col("responder_id").alias("_agent"), F.col("group_id").alias("_group"),
        *[F.col(f"custom_fields.type_{level}").alias(f"_{level}") for level in CLASS_LEVELS])
    rows = rows.withColumns({"updated_at": _utc("updated_at"), "resolved_at": _utc("resolved_at")})
    for kind, parent in (("agent", None), ("group", None), ("client", None), ("category", "client_id"), ("request", "category_id")):
        rows = _translate(rows, dictionary, kind, f"_{kind}", parent)
    scores = ratings.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("rating_count"),
                                              F.max_by("score", F.struct("created_at", "rating_id")).alias("last_score"))
    return rows.join(scores, "ticket_id", "left").select(
        "ticket_id", "status_id", "priority_id", "tags", "updated_at", "resolved_at", "agent_id", "group_id", "client_id",
        "category_id", "request_id", F.coalesce("rating_count", F.lit(0)).alias("rating_count"), "last_score")


def ticket_normalize_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the survey ratings, upsert the tickets of the polled payloads and return the stored ticket table."""
    root = root or workspace(spark, "helpdesk")
    ratings = records(spark, base_dir, "payload_feed", "ticket_rating").select("rating_id", "ticket_id", "score", "created_at")
    overwrite(ratings, f"{root}/ratings")
    tickets = normalize_tickets(records(spark, base_dir, "payload_feed", "ticket_payload"),
                                records(spark, base_dir, "payload_feed", "ticket_dictionary"), spark.read.schema(ratings.schema).parquet(f"{root}/ratings"))
    blocks = tickets.withColumn("ticket_block", F.floor(F.col("ticket_id") / TICKET_BLOCK))
    upsert_table(blocks, f"{root}/tickets", ["ticket_id"], partition_by=["ticket_block"])
    return spark.read.schema(blocks.schema).parquet(f"{root}/tickets").select(*tickets.columns)


def class_paths(payloads: DataFrame) -> DataFrame:
    """Distinct (client, category, request) names in payloads; a level counts only below given levels."""
    names = payloads.select(F.from_json("payload", PAYLOAD)["custom_fields"].alias("c"))
    client, category, request = (F.col(f"c.type_{level}") for level in CLASS_LEVELS)
    return names.select(client.alias("client"), F.when(client.isNotNull(), category).alias("category"),
                        F.when(client.isNotNull() & category.isNotNull(), request).alias("request")).distinct()


def ticket_class_sync(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Add classes first seen in ticket payloads to the dictionary; known classes keep their ids.

    Writes the extended dictionary (kind, entry_id, parent_id, source_value)
    and returns every class by name with its id and whether it is new.
    """
    dictionary = records(spark, base_dir, "payload_feed", "ticket_dictionary").select("kind", "entry_id", "parent_id", "source_value")
    known = [_entries(dictionary, level).select(F.col("_entry").alias("id"), "parent_id", F.col("source_value").alias("name"))
             for level in CLASS_LEVELS]
    paths = cut_lineage(class_paths(records(spark, base_dir, "payload_feed", "ticket_payload")))
    levels = [cut_lineage(level) for level in sync_hierarchy(known, paths, CLASS_LEVELS)]
    extended = dictionary.where(~F.col("kind").isin(CLASS_LEVELS))
    for kind, nodes in zip(CLASS_LEVELS, levels):
        extended = extended.unionByName(nodes.select(F.lit(kind).alias("kind"), F.col("id").alias("entry_id"), "parent_id",
                                                     F.col("name").alias("source_value")))
    overwrite(extended, target or workspace(spark, "ticket_dictionary"))

    out, above = None, None
    for depth, (level, nodes) in enumerate(zip(CLASS_LEVELS, levels)):
        old = known[depth].select("id", F.lit(False).alias("is_new"))
        named = nodes.withColumnRenamed("name", level).join(old, "id", "left").fillna(True, ["is_new"])
        if above is not None:
            named = named.join(above, "parent_id")
        above = named.select(F.col("id").alias("parent_id"), *CLASS_LEVELS[:depth + 1])
        rows = named.select(*CLASS_LEVELS[:depth + 1], *[F.lit(None).cast("string").alias(c) for c in CLASS_LEVELS[depth + 1:]],
                            F.col("id").alias("entry_id"), "is_new")
        out = rows if out is None else out.unionByName(rows)
    return out
