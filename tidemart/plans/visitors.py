"""Visitor marts: active users per period, retention cohorts, session gaps.

A visitor is (country_id, cookie_label). Visitor activity is long-tailed,
so per-visitor work first reduces sessions to distinct (visitor, day)
rows (map-side partial aggregation), and the session-order operator
splits heavy visitors across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.dates import from_day_number, period_start
from tidemart.functions.numbers import has_bits
from tidemart.operators.windows import ordered_neighbors
from tidemart.plans.common import BOT_BIT, table

GRAINS = ("day", "week", "month")


def active_users(sessions: DataFrame, grains=GRAINS) -> DataFrame:
    """Distinct visitors and sessions per (country_id, grain, period_start), robot sessions left out."""
    s = sessions.where(~has_bits("flags", BOT_BIT, null_as=0)).select("country_id", "cookie_label", "date_diff")
    day = from_day_number("date_diff")
    periods = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), period_start(day, g).alias("period_start"))
                                  for g in grains]))
    per_visitor = (s.groupBy("country_id", "date_diff", "cookie_label").agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("_p", periods).select("country_id", "cookie_label", "_n", "_p.grain", "_p.period_start")
                   .groupBy("country_id", "grain", "period_start", "cookie_label").agg(F.sum("_n").alias("_n")))
    return per_visitor.groupBy("country_id", "grain", "period_start").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_n").cast("long").alias("sessions"))


def active_users_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_users(table(spark, base_dir, "web_session"))


def retention_cohorts(sessions: DataFrame, horizons=(3, 7, 14)) -> DataFrame:
    """Cohorts by first-seen day with visitors returning within 1..h days for each horizon."""
    days = sessions.select("country_id", "cookie_label", "date_diff").distinct()
    w = Window.partitionBy("country_id", "cookie_label")
    firsts = days.withColumn("first_day", F.min("date_diff").over(w))
    per_visitor = firsts.groupBy("country_id", "cookie_label", "first_day").agg(
        F.min(F.when(F.col("date_diff") > F.col("first_day"), F.col("date_diff") - F.col("first_day"))).alias("_gap"))
    return per_visitor.groupBy("country_id", "first_day").agg(
        F.count(F.lit(1)).alias("cohort"),
        *[F.count(F.when(F.col("_gap") <= h, 1)).alias(f"returned_{h}") for h in horizons])


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention_cohorts(table(spark, base_dir, "web_session"))


def session_gaps(sessions: DataFrame) -> DataFrame:
    """Each session with the visitor's previous and next session and the day gap to the previous one."""
    s = sessions.select("country_id", "cookie_label", "start_date", "id", "date_diff")
    n = ordered_neighbors(s, ["country_id", "cookie_label"], ["start_date", "id"], ["id", "date_diff"])
    return n.select("country_id", "id", F.col("prev_id"), F.col("next_id"),
                    F.coalesce(F.col("date_diff") - F.col("prev_date_diff"), F.lit(0)).cast("int").alias("gap_days"))


def session_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_gaps(table(spark, base_dir, "web_session"))
