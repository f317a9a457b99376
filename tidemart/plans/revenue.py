"""Revenue and conversions of outbound clicks by project, placement and traffic source, and projects that compete for searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.numbers import has_bits
from tidemart.operators.currency import usd_price
from tidemart.plans.clickstream import load_mart_slices
from tidemart.plans.common import AWAY_NOT_BILLABLE, BOT_BIT, distinct_aways, human_sessions, table
from tidemart.plans.email import trackable_conversions
from tidemart.plans.feeds import records
from tidemart.session import workspace
from tidemart.sources.tables import read_if_exists

_SLICE = [T.StructField("country_id", T.ShortType()), T.StructField("date_diff", T.IntegerType())]
CONVERSIONS_SCHEMA = T.StructType([
    *_SLICE, *[T.StructField(c, T.LongType()) for c in ("id_project", "aways", "conversions", "trackable_aways")],
    *[T.StructField(c, T.DoubleType()) for c in ("trackable_revenue_usd", "conversion_rate")]])
PLACEMENT_SCHEMA = T.StructType([
    *_SLICE, T.StructField("placement", T.StringType()), T.StructField("id_traf_source", T.IntegerType()),
    *[T.StructField(c, T.LongType()) for c in ("aways", "paid_aways")], T.StructField("revenue_usd", T.DoubleType())])

#: Days before the newest one that a later run computes again, as rows and conversions arrive late.
RECOMPUTED_DAYS = 7


def billable() -> Column:
    """Whether a priced away is paid for: known flags without a free bit, and a price above 0."""
    return (F.col("flags").isNotNull() & (F.col("flags").bitwiseAND(AWAY_NOT_BILLABLE) == 0)
            & F.coalesce(F.col("usd_price") > 0, F.lit(False)))


def _revenue(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("usd_price"))), F.lit(0)).cast("double")


def project_conversions(aways: DataFrame, sessions: DataFrame, conversions: DataFrame, rates: DataFrame, since: int | None = None) -> DataFrame:
    """Aways and conversions per country, day and project, from day ``since`` on.

    Many projects never report conversions. Their aways would water down the
    rate, so an away is trackable only from its project's first converted
    away on.
    """
    reported = conversions.select("country_id", F.col("id_away").alias("id"), "date_diff", F.lit(True).alias("converted")).distinct()
    counted = distinct_aways(aways).join(reported, ["country_id", "id", "date_diff"], "left")
    recent = counted if since is None else counted.where(F.col("date_diff") >= since)
    tracked = trackable_conversions(recent, counted.where("converted")).join(human_sessions(sessions), ["country_id", "id_session"], "left_semi")
    totals = usd_price(tracked, rates).groupBy("country_id", "date_diff", "id_project").agg(
        F.count(F.lit(1)).alias("aways"), F.count("converted").alias("conversions"), F.count_if("trackable").alias("trackable_aways"),
        _revenue(F.col("trackable") & billable()).alias("trackable_revenue_usd"))
    return totals.withColumn("conversion_rate", F.expr("conversions / nullif(trackable_aways, 0)"))


def project_conversions_daily(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load conversions by project: all days into a new target, the newest days into one that has rows."""
    target = target or workspace(spark, "project_conversions") + "/mart"
    aways = table(spark, base_dir, "session_away")
    since = None
    if not read_if_exists(spark, target, CONVERSIONS_SCHEMA).isEmpty():
        since = aways.agg(F.max("date_diff")).first()[0] - RECOMPUTED_DAYS + 1
    totals = project_conversions(aways, table(spark, base_dir, "web_session"), records(spark, base_dir, "mail_feed", "away_conversion"),
                                 table(spark, base_dir, "currency_rate"), since)
    return load_mart_slices(totals, CONVERSIONS_SCHEMA, target, None if since is None else F.col("date_diff") >= since)


def revenue_by_placement(aways: DataFrame, clicks: DataFrame, sessions: DataFrame, rates: DataFrame) -> DataFrame:
    """Every away of a human session in one row per country, day, placement of the job ad and traffic source."""
    sources = sessions.where(~has_bits("flags", BOT_BIT, null_as=0)).select("country_id", F.col("id").alias("id_session"), "id_traf_source")
    from_click = clicks.select("country_id", F.col("id").alias("id_click"), "id_search", "id_recommend", "id_alertview")
    known = usd_price(distinct_aways(aways), rates).join(sources, ["country_id", "id_session"])
    # Aways without a click have nothing to look up; as NULL keys they would meet in one task.
    placed = known.where("id_click is not null").join(from_click, ["country_id", "id_click"], "left").unionByName(
        known.where("id_click is null"), allowMissingColumns=True)
    placement = (F.when(F.col("id_search").isNotNull(), "search").when(F.col("id_recommend").isNotNull(), "recommendation")
                 .when(F.col("id_alertview").isNotNull(), "alertview").when(F.col("letter_type").isNotNull(), "letter").otherwise("other"))
    return placed.groupBy("country_id", "date_diff", placement.alias("placement"), "id_traf_source").agg(
        F.count(F.lit(1)).alias("aways"), F.count_if(billable()).alias("paid_aways"), _revenue(billable()).alias("revenue_usd"))


def revenue_by_placement_and_source(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load daily revenue by placement and traffic source, country by country and day by day."""
    totals = revenue_by_placement(*(table(spark, base_dir, t) for t in ("session_away", "session_click", "web_session", "currency_rate")))
    return load_mart_slices(totals, PLACEMENT_SCHEMA, target or workspace(spark, "placement_revenue") + "/mart")


def rivals(searches: DataFrame, clicks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Projects whose ads were clicked from the same search, in both directions."""
    kept = searches.join(human_sessions(sessions), ["country_id", "id_session"], "left_semi").select("country_id", F.col("id").alias("id_search")).distinct()
    held = clicks.select("country_id", "id_search", "id_project").where("id_search is not null and id_project is not null").distinct().join(
        kept, ["country_id", "id_search"], "left_semi")
    other = held.withColumnRenamed("id_project", "id_rival")
    pairs = (held.join(other, ["country_id", "id_search"]).where("id_project < id_rival")
             .groupBy("country_id", "id_project", "id_rival").agg(F.count(F.lit(1)).alias("shared_searches")))
    both = pairs.unionByName(pairs.select("country_id", F.col("id_rival").alias("id_project"), F.col("id_project").alias("id_rival"), "shared_searches"))
    totals = held.groupBy("country_id", "id_project").agg(F.count(F.lit(1)).alias("searches"))
    return both.join(totals, ["country_id", "id_project"]).select(
        "country_id", "id_project", "id_rival", "shared_searches", "searches", (F.col("shared_searches") / F.col("searches")).alias("share"))


def search_rivals(spark: SparkSession, base_dir: str, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Which projects compete for the same searches, among searches of the given days."""
    searches = table(spark, base_dir, "session_search")
    if first_day is not None:
        searches = searches.where(F.col("date_diff") >= first_day)
    if last_day is not None:
        searches = searches.where(F.col("date_diff") <= last_day)
    return rivals(searches, table(spark, base_dir, "session_click"), table(spark, base_dir, "web_session"))
