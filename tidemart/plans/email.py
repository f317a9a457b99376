"""Email marts: the daily job-alert funnel.

An emailed job alert is viewed (alert view), a job in it is clicked,
the click opens a job page (JDP) or goes straight to the advertiser,
and the job page may lead on to an outbound click (away). Clicks carry
``id_alertview``; aways carry the click and job page they came from and,
for clicks made in a letter, its ``letter_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.currency import usd_price
from tidemart.operators.joins import align_outer, bounded_broadcast
from tidemart.plans.common import distinct_aways, table

# Letter types reported on their own: 1 is the job alert, 8 the letter whose job pages are counted too.
ALERT_LETTER = 1
JDP_LETTER = 8


def _days(df: DataFrame, first_day: int | None, last_day: int | None) -> DataFrame:
    if first_day is not None:
        df = df.where(F.col("date_diff") >= first_day)
    if last_day is not None:
        df = df.where(F.col("date_diff") <= last_day)
    return df


def email_funnel(clicks: DataFrame, aways: DataFrame, rates: DataFrame, first_day: int | None = None,
                 last_day: int | None = None) -> DataFrame:
    """Per (country_id, date_diff): the alert funnel and the letter-type totals.

    * ``alertview_cnt``: alert views with at least one click; ``click_cnt``: clicks from alert views;
    * ``jdp_cnt``, ``jdp_away_cnt``, ``jdp_away_revenue``: job pages opened from those clicks that led
      to an away, and those aways with their USD revenue;
    * ``serp_away_cnt``, ``serp_away_revenue``: every away of an alert click;
    * ``lt8_*``: aways (and their job pages) of letter type 8; ``lt1_away``: aways of letter type 1.

    Every measure is dated by its own event day. Alert clicks are
    joined to aways on (country_id, click id), leaving aways without a
    click out of that join so their NULL keys never meet in one task;
    repeated deliveries of an away are removed within the same
    partitions.
    """
    c = _days(clicks, first_day, last_day).where(F.col("id_alertview").isNotNull()) \
        .select("country_id", "date_diff", "id", "id_alertview")
    a = _days(aways, first_day, last_day).select("country_id", "id", "date_diff", "date", "id_click", "id_jdp",
                                                 "letter_type", "click_price", "id_currency")
    click_side = c.groupBy("country_id", "date_diff").agg(
        F.count_distinct("id_alertview").alias("alertview_cnt"), F.count_distinct("id").alias("click_cnt"))

    alert_keys = c.select("country_id", F.col("id").alias("id_click")).distinct()
    from_alert = (a.where(F.col("id_click").isNotNull()).join(alert_keys, ["country_id", "id_click"], "left_semi")
                  .dropDuplicates(["country_id", "id_click", "id"]))
    from_alert = usd_price(from_alert, rates).withColumn("usd", F.coalesce(F.col("usd_price").cast("double"),
                                                                           F.lit(0.0)))
    has_jdp = F.col("id_jdp").isNotNull()
    funnel = from_alert.groupBy("country_id", "date_diff").agg(
        F.count_distinct(F.when(has_jdp, F.col("id_jdp"))).alias("jdp_cnt"),
        F.count(F.when(has_jdp, F.lit(1))).alias("jdp_away_cnt"),
        F.sum(F.when(has_jdp, F.col("usd"))).alias("jdp_away_revenue"),
        F.count(F.lit(1)).alias("serp_away_cnt"),
        F.sum("usd").alias("serp_away_revenue"))

    letters = distinct_aways(a.where(F.col("letter_type").isin(ALERT_LETTER, JDP_LETTER)))
    letters = usd_price(letters, rates).withColumn("usd", F.coalesce(F.col("usd_price").cast("double"), F.lit(0.0)))
    lt8 = F.col("letter_type") == JDP_LETTER
    letter_side = letters.groupBy("country_id", "date_diff").agg(
        F.count(F.when(lt8, F.lit(1))).alias("lt8_away"),
        F.sum(F.when(lt8, F.col("usd"))).alias("lt8_revenue"),
        F.count_distinct(F.when(lt8, F.col("id_jdp"))).alias("lt8_jdp"),
        F.count(F.when(lt8 & has_jdp, F.lit(1))).alias("lt8_jdp_away"),
        F.sum(F.when(lt8 & has_jdp, F.col("usd"))).alias("lt8_jdp_away_revenue"),
        F.count(F.when(F.col("letter_type") == ALERT_LETTER, F.lit(1))).alias("lt1_away"))

    keys = ["country_id", "date_diff"]
    out = align_outer(align_outer(click_side, funnel, keys), letter_side, keys)
    return out.select("country_id", "date_diff", *[c for c in out.columns if c not in keys])


def email_funnel_daily(spark: SparkSession, base_dir: str, first_day: int | None = None,
                       last_day: int | None = None) -> DataFrame:
    """The daily alert funnel per country over the given day numbers (all days by default)."""
    return email_funnel(table(spark, base_dir, "session_click"), table(spark, base_dir, "session_away"),
                        table(spark, base_dir, "currency_rate"), first_day, last_day)


# At most this many active experiments make up an account's test signature.
SIGNATURE_TESTS = 7


def test_signature(assignments: DataFrame, tests: DataFrame, day: Column, limit: int = SIGNATURE_TESTS) -> DataFrame:
    """Per account: its active email experiments as ``test:group,`` text, highest test id first.

    A test is active on ``day`` when it has started and not ended (NULL
    end: still running). At most ``limit`` tests are kept; the trailing
    comma stays so signatures concatenate safely. The per-account list is
    bounded by the number of running tests, not by the data.
    """
    active = tests.where((F.col("date_start") <= day) & (F.col("date_end").isNull() | (F.col("date_end") >= day))) \
        .select(F.col("id").alias("id_test"))
    a = assignments.join(bounded_broadcast(active), ["id_test"], "left_semi")
    per = a.groupBy("country_id", "id_account").agg(
        F.sort_array(F.collect_set(F.struct(F.col("id_test"), F.col("id_group"))), asc=False).alias("_t"))
    parts = F.transform(F.slice(F.col("_t"), 1, limit),
                        lambda x: F.concat(x["id_test"].cast("string"), F.lit(":"), x["id_group"].cast("string"), F.lit(",")))
    return per.select("country_id", "id_account", F.array_join(parts, "").alias("test_signature"))


def trackable_conversions(aways: DataFrame, conversions: DataFrame) -> DataFrame:
    """Aways flagged ``trackable`` when their project already had a conversion on or before the away's day.

    A project's first converting day is one grouped minimum; it is joined
    back on (country, project), a small table sent to every task when it fits.
    """
    first = bounded_broadcast(conversions.groupBy("country_id", "id_project").agg(F.min("date_diff").alias("_first_conv")))
    out = aways.join(first, ["country_id", "id_project"], "left")
    return out.withColumn("trackable", F.coalesce(F.col("date_diff") >= F.col("_first_conv"), F.lit(False))) \
        .drop("_first_conv")
