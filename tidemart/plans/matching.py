"""Reconcile our outbound clicks with a partner advertiser's click log.

Clocks differ by up to about a minute and the partner masks the last IP
octet, so clicks are matched on (country, project, masked IP, calendar
day) and time within 60 seconds, one-to-one. The as-of operators turn
the tolerance into minute buckets of the join key, so a busy project
behind one /24 block is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.text import mask_ip
from tidemart.operators.asof import asof_join, match_one_to_one
from tidemart.operators.joins import bounded_broadcast
from tidemart.plans.common import distinct_aways, table
from tidemart.session import cut_lineage, workspace
from tidemart.sources.writers import replace_slice

MATCH_KEYS = ["country_id", "id_project", "masked_ip", "day"]


def own_clicks(aways: DataFrame, sessions: DataFrame, partner: DataFrame) -> DataFrame:
    """Distinct aways of projects present in the partner log, with the masked IP of their session."""
    # Sent to every task if small: shuffled by project, a third of the aways could meet in one task.
    projects = bounded_broadcast(partner.select("id_project").distinct())
    a = distinct_aways(aways.join(projects, ["id_project"], "left_semi")).select(
        "country_id", F.col("id").alias("id_away"), "id_project", "id_session", F.col("date").alias("away_date"))
    ips = sessions.select("country_id", F.col("id").alias("id_session"), "ip")
    return (a.join(ips, ["country_id", "id_session"], "left")
            .select("country_id", "id_away", "id_project", "away_date", mask_ip("ip").alias("masked_ip"),
                    F.to_date("away_date").alias("day")))


def partner_clicks(partner: DataFrame) -> DataFrame:
    return (partner.dropDuplicates()
            .select("country_id", "id_project", "partner_click_id", F.col("datetime_prod").alias("partner_date"),
                    mask_ip("user_ip").alias("masked_ip"), F.to_date("datetime_prod").alias("day")))


def match_partner_clicks(aways: DataFrame, sessions: DataFrame, partner: DataFrame,
                         tolerance_s: float = 60.0) -> DataFrame:
    """One row per own away with its one-to-one partner click and delta (partner minus away) or NULLs."""
    # Own clicks and the nearest candidates are each read by several branches
    # of the plan; they are written once to the checkpoint folder instead of
    # rescanning and reshuffling the aways for every branch.
    own = cut_lineage(own_clicks(aways, sessions, partner))
    theirs = partner_clicks(partner)
    # NULL masked IPs never match: they are kept on the left and have no candidates.
    candidates = own.where(F.col("masked_ip").isNotNull())
    nearest = cut_lineage(asof_join(candidates, theirs.where(F.col("masked_ip").isNotNull()), MATCH_KEYS, "away_date",
                                    "partner_date", ["country_id", "id_away"], "partner_click_id", tolerance_s))
    unique = match_one_to_one(nearest, "partner_click_id")
    matched = unique.select("country_id", "id_away", "partner_click_id", "delta_seconds")
    return own.join(matched, ["country_id", "id_away"], "left").select(
        "country_id", "id_away", "id_project", "away_date", "partner_click_id", "delta_seconds", "day")


def partner_click_match(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Match and load the result by (country, calendar day) slices."""
    result = match_partner_clicks(table(spark, base_dir, "session_away"), table(spark, base_dir, "web_session"),
                                  table(spark, base_dir, "partner_click"))
    target = target or workspace(spark, "partner_match") + "/matches"
    replace_slice(result, target, ["day"], ["country_id", "day"])
    return spark.read.schema(result.schema).parquet(target).select(
        "country_id", "id_away", "id_project", "away_date", "partner_click_id", "delta_seconds")
