"""Email experiments: which test groups an account is in on a day, and what its letters led to.

An account's running tests are folded into one signature ('12:1,9:0,').
Accounts carry the list of all their tests, a few at most, so the group of
any day is an expression over one row and facts join accounts only once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.numbers import has_bits
from tidemart.plans.common import BOT_BIT, priced_aways, table
from tidemart.plans.email import SIGNATURE_TESTS, trackable_conversions
from tidemart.plans.feeds import records

ACCOUNT = ["country_id", "id_account"]
GROUP = ["account_tests", "account_age", "account_active"]
EVENT = [*ACCOUNT, "day", "letter_type", "is_mobile"]
# Tasks that accounts of one country with the same tests are dealt to.
PARTS = 4


def account_profiles(assignments: DataFrame, accounts: DataFrame, info: DataFrame) -> DataFrame:
    """Each account in at least one test: its tests, when it was added and when it last visited."""
    tests = assignments.groupBy(*ACCOUNT).agg(F.sort_array(
        F.collect_set(F.struct("id_test", "id_group", "start_date", "stop_date")), asc=False).alias("_tests"))
    added = accounts.groupBy("country_id", F.col("id").alias("id_account")).agg(F.min("date_add").cast("date").alias("_added"))
    visits = info.groupBy(*ACCOUNT).agg(F.max("last_visit_date").alias("_visited"))
    return tests.join(added, ACCOUNT).join(visits, ACCOUNT, "left")


def with_groups(rows: DataFrame, day: Column) -> DataFrame:
    """Add test signature, age and activity as of ``day``; rows without a test running that day are left out."""
    running = F.filter("_tests", lambda t: (t["start_date"] <= day) & (t["stop_date"].isNull() | (t["stop_date"] >= day)))
    named = F.transform(F.slice("_running", 1, SIGNATURE_TESTS), lambda t: F.concat(t["id_test"], F.lit(":"), t["id_group"], F.lit(",")))
    age, idle = F.date_diff(day, "_added"), F.date_diff(day, "_visited")
    return rows.withColumn("_running", running).where(F.size("_running") > 0).withColumns({
        "account_tests": F.array_join(named, ""),
        "account_age": F.when(age <= 7, "new").when(age <= 29, "8-29 days").otherwise("30+ days"),
        "account_active": F.when(idle <= 7, "active last 7days").when(idle <= 29, "active last 8-29days").otherwise("active 30+ days"),
    })


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return account_profiles(records(spark, base_dir, "mail_feed", "email_assignment"), table(spark, base_dir, "account"),
                            records(spark, base_dir, "mail_feed", "account_info"))


def email_test_groups(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2024, 2, 15)) -> DataFrame:
    """The experiment group of every account with a test running on ``day``."""
    return with_groups(_profiles(spark, base_dir), F.lit(day)).select(*ACCOUNT, *GROUP)


def _counted(rows: DataFrame, metric: str, value: Column | None = None) -> DataFrame:
    """Rows of one metric; letter type and device are NULL where the rows have none."""
    blank = {c: F.lit(None).cast("int") for c in ("letter_type", "is_mobile") if c not in rows.columns}
    return rows.withColumns(blank).select(*EVENT, F.lit(metric).alias("metric_name"),
                                          (F.lit(1) if value is None else value).cast("double").alias("metric_cnt"))


def letter_metrics(letters: DataFrame, actions: DataFrame) -> DataFrame:
    """Letters sent, opened and clicked, and what readers did next. A visit counts as an open; both count on the day of sending."""
    letters = letters.dropDuplicates(["letter_id"]).select(*ACCOUNT, "letter_id", "letter_type", F.to_date("sent_at").alias("_sent"))
    done = actions.dropDuplicates(["action_id"]).select("letter_id", "kind", "is_mobile", F.to_date("action_at").alias("day")).join(letters, "letter_id")
    on_sending = done.withColumn("day", F.col("_sent"))
    opened = on_sending.where("kind in ('open', 'visit')").drop("is_mobile").dropDuplicates(["letter_id"])
    clicked = on_sending.where("kind = 'visit'").dropDuplicates(["letter_id", "is_mobile"])
    out = _counted(letters.withColumnRenamed("_sent", "day"), "letters_sent")
    out = out.unionByName(_counted(opened, "letters_opened")).unionByName(_counted(clicked, "letters_clicked"))
    for kind, metric in (("alertview", "alertviews"), ("click", "clicks"), ("jdp", "jdps"), ("apply", "applies")):
        out = out.unionByName(_counted(done.where(F.col("kind") == kind), metric))
    return out


def away_metrics(aways: DataFrame, clicks: DataFrame, conversions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Outbound clicks, conversions and revenue per account and day, by the way that led to them.

    ``aways`` are distinct and priced. Robots' sessions are left out.
    """
    alerts = clicks.where("id_alertview is not null").select("country_id", F.col("id").alias("_click"), F.lit(True).alias("_alert")).distinct()
    robots = sessions.where(has_bits("flags", BOT_BIT, null_as=0)).select("country_id", F.col("id").alias("id_session"))
    converted = conversions.select("country_id", F.col("id_away").alias("id"), F.lit(True).alias("_converted")).distinct()
    # Aways without a click get a key of their own, which matches nothing and spreads them over all tasks.
    own = aways.where("id_account is not null").join(robots, ["country_id", "id_session"], "left_anti").withColumn(
        "_click", F.coalesce("id_click", -F.col("id")))
    rows = own.join(alerts, ["country_id", "_click"], "left").join(converted, ["country_id", "id"], "left")
    first_away = aways.join(converted, ["country_id", "id"], "left_semi").select("country_id", "id_project", "date_diff")
    rows = trackable_conversions(rows, first_away)
    usd = F.coalesce(F.col("usd_price").cast("double"), F.lit(0.0))
    serp = F.col("_alert").isNotNull()
    ways = {"jdp": F.col("id_jdp").isNotNull(), "serp": serp, "letter": F.col("letter_type").isNotNull() & ~serp, "total": F.lit(True),
            "conversion": F.col("trackable")}
    sums = {f"{way}_aways": F.count(F.when(cond, 1)).cast("double") for way, cond in ways.items()}
    sums |= {f"{way}_revenue": F.sum(F.when(cond, usd)) for way, cond in ways.items()}
    sums["conversions"] = F.count("_converted").cast("double")
    mobile = has_bits("flags", 1, null_as=0).cast("int")
    wide = rows.groupBy(*ACCOUNT, F.date_add(F.lit("1900-01-01").cast("date"), F.col("date_diff")).alias("day"), "letter_type",
                        mobile.alias("is_mobile")).agg(*[c.alias(n) for n, c in sums.items()])
    return wide.unpivot(EVENT, list(sums), "metric_name", "metric_cnt").where("metric_cnt != 0")


def daily_members(profiles: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each account on every day. Accounts with the same tests share their groups and lie together, so that a task counts few of all groups."""
    tasks = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (profiles.repartition(tasks, "country_id", "_tests", F.pmod("id_account", F.lit(PARTS)))
            .withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last)))))


def email_abtest_daily(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Twenty metrics per day and experiment group: accounts, unsubscriptions, letters, reactions, outbound clicks, revenue."""
    profiles = _profiles(spark, base_dir)
    unsubscribed = records(spark, base_dir, "mail_feed", "account_info").where("unsub_date is not null").withColumnRenamed("unsub_date", "day")
    events = _counted(unsubscribed, "unsubscribed_accounts").unionByName(
        letter_metrics(records(spark, base_dir, "mail_feed", "letter_send"), records(spark, base_dir, "mail_feed", "letter_action"))).unionByName(
        away_metrics(priced_aways(spark, base_dir), table(spark, base_dir, "session_click"),
                     records(spark, base_dir, "mail_feed", "away_conversion"), table(spark, base_dir, "web_session")))
    in_span = F.col("day").between(F.lit(first), F.lit(last))
    per_account = events.where(in_span).groupBy(*EVENT, "metric_name").agg(F.sum("metric_cnt").alias("metric_cnt")).join(profiles, ACCOUNT)
    members = daily_members(profiles, first, last).withColumns(
        {"letter_type": F.lit(None).cast("int"), "is_mobile": F.lit(None).cast("int"), "metric_name": F.lit("test_accounts"), "metric_cnt": F.lit(1.0)})
    grouped = with_groups(per_account.unionByName(members), F.col("day"))
    return grouped.groupBy("country_id", "day", *GROUP, "letter_type", "is_mobile", "metric_name").agg(F.sum("metric_cnt").alias("metric_cnt"))
