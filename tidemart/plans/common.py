"""Shared building blocks of the marketplace jobs: table access and the
clean views every mart starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.numbers import has_bits
from tidemart.operators.currency import usd_price
from tidemart.sources.tables import read_table

BOT_BIT = 1            # web_session.flags: robot traffic, left out of marts
EXTRACT_EXCLUDED_BIT = 4
MOBILE_SESSION_BIT = 16
AWAY_NOT_BILLABLE = 2 | 512
CLICK_NOT_BILLABLE = 16 | 4096


def table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, name, list(columns) or None)


def distinct_aways(aways: DataFrame) -> DataFrame:
    """One row per away: repeated deliveries share (country_id, id) and are identical."""
    return aways.dropDuplicates(["country_id", "id"])


def human_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions without the robot bit (NULL flags count as 0), as join keys."""
    return (sessions.where(~has_bits("flags", BOT_BIT, null_as=0))
            .select("country_id", F.col("id").alias("id_session")))


def priced_aways(spark: SparkSession, base_dir: str, aways: DataFrame | None = None) -> DataFrame:
    """Distinct aways with ``usd_price`` (exact decimal; NULL when price or rate is unknown)."""
    a = aways if aways is not None else table(spark, base_dir, "session_away")
    rates = table(spark, base_dir, "currency_rate")
    return usd_price(distinct_aways(a), rates)
