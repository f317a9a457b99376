"""Advertiser reports: top clients against their budgets, and the daily
click-quality report a partner advertiser receives.

Both start from outbound clicks (aways), the largest fact table. The one
advertiser project that holds a large share of rows is only ever a
grouping key here (partial aggregation absorbs it), never a join key:
aways join sessions on the session id and the small rate and budget
dimensions are broadcast behind a row-count check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.dates import day_number_of, from_day_number
from tidemart.functions.numbers import has_bits
from tidemart.operators.currency import usd_price
from tidemart.operators.joins import bounded_broadcast
from tidemart.plans.common import AWAY_NOT_BILLABLE, BOT_BIT, distinct_aways, table
from tidemart.session import cut_lineage

WEEK_TOP = 25
MONTH_TOP = 15


def effective_budget(campaign_cnt: Column, campaign_with_budget_cnt: Column, campaign_budget: Column,
                     user_budget: Column) -> Column:
    """The monthly budget that limits an advertiser; 0 or NULL means "no cap".

    The campaigns' total limits if there is no account budget, or if it is
    below the account budget and either positive or set for every campaign.
    Otherwise the account budget does.
    """
    is_set = (campaign_budget > 0) | (campaign_cnt == campaign_with_budget_cnt)
    return F.when((user_budget == 0) | ((campaign_budget < user_budget) & is_set), campaign_budget).otherwise(user_budget)


def capped(potential: Column, budget: Column) -> Column:
    """Potential revenue limited by a budget; a budget of 0 or NULL does not cap."""
    return F.when(F.coalesce(budget, F.lit(0)) == 0, potential).otherwise(F.least(potential, budget))


def daily_project_revenue(aways: DataFrame, rates: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Per (country_id, id_project, date_diff): billable revenue and clicks, and the potential revenue of all aways.

    Potential revenue prices every away, billable or not: what the
    advertiser would pay without the non-billable rules.
    """
    a = aways.where((F.col("date_diff") >= first_day) & (F.col("date_diff") <= last_day))
    priced = usd_price(distinct_aways(a.select("country_id", "id", "date_diff", "date", "id_project", "flags",
                                                "click_price", "id_currency")), rates)
    billable = ~has_bits("flags", AWAY_NOT_BILLABLE, null_as=0)
    usd = F.col("usd_price").cast("double")
    return priced.groupBy("country_id", "id_project", "date_diff").agg(
        F.sum(F.when(billable, usd)).alias("revenue_usd"),
        F.count(F.when(billable, F.lit(1))).alias("clicks"),
        F.sum(usd).alias("potential_revenue_usd"))


def budgets_on(budgets: DataFrame | None, day: int, prefix: str) -> DataFrame | None:
    """Effective budget per (country_id, id_project) as read on ``day``."""
    if budgets is None:
        return None
    b = budgets.where(F.col("date_diff") == day)
    return b.groupBy("country_id", "id_project").agg(F.max(effective_budget(
        F.col("campaign_cnt"), F.col("campaign_with_budget_cnt"), F.col("campaign_budget_month_usd"),
        F.col("user_budget_month_usd"))).alias(f"{prefix}budget_usd"))


def _period_sums(daily: DataFrame, keys: list[str], current: tuple[int, int], previous: tuple[int, int]) -> DataFrame:
    def within(rng):
        return (F.col("date_diff") >= rng[0]) & (F.col("date_diff") <= rng[1])

    return daily.groupBy(*keys).agg(
        F.sum(F.when(within(current), F.col("revenue_usd"))).alias("revenue_usd"),
        F.sum(F.when(within(previous), F.col("revenue_usd"))).alias("previous_revenue_usd"),
        F.sum(F.when(within(current), F.col("clicks"))).alias("clicks"),
        F.sum(F.when(within(previous), F.col("clicks"))).alias("previous_clicks"),
        F.sum(F.when(within(current), F.col("potential_revenue_usd"))).alias("potential_revenue_usd"))


def _with_budgets(sums: DataFrame, keys: list[str], budgets: DataFrame | None, current_end: int,
                  previous_end: int) -> DataFrame:
    now, before = budgets_on(budgets, current_end, ""), budgets_on(budgets, previous_end, "previous_")
    if now is None:
        sums = sums.withColumn("budget_usd", F.lit(None).cast("double")) \
            .withColumn("previous_budget_usd", F.lit(None).cast("double"))
    else:
        if keys == ["id_project"]:
            now = now.groupBy("id_project").agg(F.sum("budget_usd").alias("budget_usd"))
            before = before.groupBy("id_project").agg(F.sum("previous_budget_usd").alias("previous_budget_usd"))
        sums = sums.join(bounded_broadcast(now), keys, "left").join(bounded_broadcast(before), keys, "left")
    return sums


def top_clients(daily: DataFrame, budgets: DataFrame | None, as_of: dt.date, grain: str = "week",
                k: int | None = None) -> DataFrame:
    """Top advertisers by potential revenue capped by their effective budget.

    ``grain='week'``: per country and project, the 7 days before
    ``as_of`` against the 7 days before those, budgets read on each
    period's last day; top 25. ``grain='month'``: per project over all
    countries, the last complete calendar month against the one before;
    top 15. Rows without revenue in the current period are left out.
    """
    end = day_number_of(as_of) - 1
    if grain == "week":
        current, previous = (end - 6, end), (end - 13, end - 7)
        keys = ["country_id", "id_project"]
        k = k or WEEK_TOP
    elif grain == "month":
        month_end = as_of.replace(day=1) - dt.timedelta(days=1)
        month_start = month_end.replace(day=1)
        prev_end = month_start - dt.timedelta(days=1)
        current = (day_number_of(month_start), day_number_of(month_end))
        previous = (day_number_of(prev_end.replace(day=1)), day_number_of(prev_end))
        keys = ["id_project"]
        k = k or MONTH_TOP
    else:
        raise ValueError(f"unknown grain {grain!r}")
    window = daily.where((F.col("date_diff") >= previous[0]) & (F.col("date_diff") <= current[1]))
    sums = _with_budgets(_period_sums(window, keys, current, previous), keys, budgets, current[1], previous[1])
    sums = sums.where(F.col("revenue_usd").isNotNull())
    sums = sums.withColumn("capped_potential_revenue_usd", capped(F.col("potential_revenue_usd"), F.col("budget_usd")))
    order = [F.col("capped_potential_revenue_usd").desc_nulls_last(), F.col("revenue_usd").desc()] + \
        [F.col(c).asc() for c in keys]
    top = sums.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    if "country_id" not in keys:
        ranked = ranked.withColumn("country_id", F.lit(None).cast("smallint"))
    return ranked.select(
        F.lit(grain).alias("grain"), "rank", "country_id", "id_project",
        from_day_number(F.lit(current[0])).alias("period_start"), from_day_number(F.lit(current[1])).alias("period_end"),
        "revenue_usd", "previous_revenue_usd",
        (F.col("revenue_usd") - F.coalesce(F.col("previous_revenue_usd"), F.lit(0.0))).alias("revenue_change_usd"),
        F.col("clicks").cast("long").alias("clicks"), F.col("previous_clicks").cast("long").alias("previous_clicks"),
        "potential_revenue_usd", "budget_usd", "previous_budget_usd", "capped_potential_revenue_usd")


def last_event_day(aways: DataFrame) -> dt.date:
    """The day after the newest away: the report date when none is given."""
    last = aways.agg(F.max("date_diff").alias("d")).first()["d"]
    return dt.date(1900, 1, 1) + dt.timedelta(days=int(last) + 1)


def top_clients_budget_report(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                              budgets: DataFrame | None = None) -> DataFrame:
    """Weekly (top 25) and monthly (top 15) top-client rows in one table, keyed by ``grain``.

    Without a budget table every advertiser is uncapped. The daily
    per-project totals are written once to the checkpoint folder and both
    grains read them.
    """
    aways = table(spark, base_dir, "session_away")
    as_of = as_of or last_event_day(aways)
    first = day_number_of((as_of.replace(day=1) - dt.timedelta(days=1)).replace(day=1)) - 31
    daily = daily_project_revenue(aways, table(spark, base_dir, "currency_rate"), min(first, day_number_of(as_of) - 14),
                                  day_number_of(as_of) - 1)
    # One row per country, project and day: small, and read by both grains.
    daily = cut_lineage(daily)
    return top_clients(daily, budgets, as_of, "week").unionByName(top_clients(daily, budgets, as_of, "month"))


# Click kinds of the quality report, in report order.
QUALITY_KINDS = ["bot", "non_billable", "duplicate", "foreign"]


def home_country_codes(sessions: DataFrame) -> DataFrame:
    """Per country_id, the most common IP country code of its sessions (ties: the smaller code).

    The result has one row per country and is broadcast by its users.
    """
    code = F.upper(F.trim(F.col("ip_cc")))
    counts = (sessions.select("country_id", code.alias("code")).where(F.col("code").isNotNull() & (F.col("code") != ""))
              .groupBy("country_id", "code").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("country_id").agg(F.min_by("code", F.struct(-F.col("n"), F.col("code"))).alias("home_code"))


def classify_clicks(aways: DataFrame, sessions: DataFrame, rates: DataFrame) -> DataFrame:
    """Each distinct away with USD cost and one boolean per quality problem.

    * bot: its session carries the robot bit;
    * non_billable: the away is flagged not billable (expired job or rule);
    * duplicate: not the first away of the same session to the same
      project that day (first by time, then id);
    * foreign: the session's IP country differs from the country's home code.
    A certified click has none of them.

    Aways and sessions meet in one shuffle on (country_id, id_session);
    the duplicate window and the removal of repeated deliveries run in
    the same partitions.
    """
    s = sessions.select("country_id", F.col("id").alias("id_session"), "flags", "ip_cc") \
        .withColumnRenamed("flags", "session_flags")
    a = aways.select("country_id", "id", "id_session", "id_project", "date_diff", "date", "flags", "click_price",
                     "id_currency")
    home = bounded_broadcast(home_country_codes(sessions))
    joined = a.join(s, ["country_id", "id_session"], "left")
    w = Window.partitionBy("country_id", "id_session", "id_project", "date_diff").orderBy("date", "id")
    marked = joined.withColumn("_prev_id", F.lag("id").over(w)).withColumn("_rank", F.dense_rank().over(w))
    unique = marked.where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("id")))
    unique = unique.join(home, ["country_id"], "left")
    ip_code = F.upper(F.trim(F.col("ip_cc")))
    flagged = unique.select(
        "country_id", "id_project", "date_diff", "date", "click_price", "id_currency",
        F.coalesce(has_bits("session_flags", BOT_BIT), F.lit(False)).alias("bot"),
        has_bits("flags", AWAY_NOT_BILLABLE, null_as=0).alias("non_billable"),
        (F.col("_rank") > 1).alias("duplicate"),
        F.coalesce((ip_code != F.col("home_code")) & (ip_code != ""), F.lit(False)).alias("foreign"))
    return usd_price(flagged, rates).withColumn("cost_usd", F.coalesce(F.col("usd_price").cast("double"), F.lit(0.0)))


def click_quality_report(classified: DataFrame) -> DataFrame:
    """Per (country_id, id_project, day): total clicks, count, percent of total and cost per kind, certified clicks and revenue."""
    certified = ~(F.col("bot") | F.col("non_billable") | F.col("duplicate") | F.col("foreign"))
    aggs = [F.count(F.lit(1)).alias("total_click_cnt")]
    for kind in QUALITY_KINDS:
        aggs += [F.count(F.when(F.col(kind), F.lit(1))).alias(f"{kind}_click_cnt"),
                 F.coalesce(F.sum(F.when(F.col(kind), F.col("cost_usd"))), F.lit(0.0)).alias(f"{kind}_click_cost")]
    aggs += [F.count(F.when(certified, F.lit(1))).alias("certified_click_cnt"),
             F.coalesce(F.sum(F.when(certified, F.col("cost_usd"))), F.lit(0.0)).alias("certified_revenue")]
    out = classified.groupBy("country_id", "id_project", "date_diff").agg(*aggs)
    cols = ["country_id", "id_project", from_day_number(F.col("date_diff")).alias("date"), "total_click_cnt"]
    for kind in QUALITY_KINDS:
        cols += [f"{kind}_click_cnt",
                 F.round(F.lit(100.0) * F.col(f"{kind}_click_cnt") / F.col("total_click_cnt"), 2)
                 .alias(f"{kind}_click_percent"), f"{kind}_click_cost"]
    return out.select(*cols, "certified_click_cnt", "certified_revenue")


def affiliate_click_quality(spark: SparkSession, base_dir: str, first_day: int | None = None,
                            last_day: int | None = None) -> DataFrame:
    """Daily click-quality report per advertiser project over the given day numbers (all days by default)."""
    aways = table(spark, base_dir, "session_away")
    if first_day is not None:
        aways = aways.where(F.col("date_diff") >= first_day)
    if last_day is not None:
        aways = aways.where(F.col("date_diff") <= last_day)
    classified = classify_clicks(aways, table(spark, base_dir, "web_session"), table(spark, base_dir, "currency_rate"))
    return click_quality_report(classified)


# Advertising platforms of the campaign click report and the suffix their campaign names get.
AD_PLATFORM_SUFFIXES = {"adwords": "", "facebook": "_facebook", "bing": "_bing"}


def unify_ad_clicks(platform_clicks: dict[str, DataFrame], labels: DataFrame, since: str | None = None) -> DataFrame:
    """Clicks per campaign across advertising platforms, with channel labels.

    ``platform_clicks`` maps a platform to its (campaign_name, day,
    clicks) rows; names get the platform's suffix so campaigns of the same
    name stay apart. ``labels`` maps a campaign name to its channel
    (campaign_name, label_id, traffic_source_name, type, label, source,
    device) and is broadcast behind a row-count check.
    """
    parts = []
    for platform, df in platform_clicks.items():
        rows = df if since is None else df.where(F.col("day") >= F.lit(since).cast("date"))
        name = F.concat(F.col("campaign_name"), F.lit(AD_PLATFORM_SUFFIXES.get(platform, f"_{platform}")))
        parts.append(rows.groupBy(name.alias("campaign_name")).agg(F.sum("clicks").alias("clicks"))
                     .withColumn("source", F.lit(platform)))
    clicks = parts[0]
    for p in parts[1:]:
        clicks = clicks.unionByName(p)
    lab = bounded_broadcast(labels.withColumnRenamed("source", "labels_source"))
    return clicks.join(lab, ["campaign_name"], "left").select(
        "source", "campaign_name", "clicks", *[c for c in lab.columns if c != "campaign_name"])
