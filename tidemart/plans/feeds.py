"""Jobs over the record feeds: mail, market, sales and payload records.

A feed table holds records of several kinds. Each kind fills a struct column
of its own; ids shared with other tables stand beside it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.plans import advertisers, affiliates, crm, lineage, mail, outreach, reviews
from tidemart.plans.common import table
from tidemart.session import workspace
from tidemart.sources.writers import append, overwrite, replace_slice

log = logging.getLogger(__name__)


def records(spark: SparkSession, base_dir: str, feed: str, kind: str) -> DataFrame:
    """All records of one kind, with their fields and the ids beside them as columns."""
    rows = table(spark, base_dir, feed)
    beside = [f.name for f in rows.schema.fields if not isinstance(f.dataType, T.StructType)]
    return rows.where(F.col(kind).isNotNull()).select(*beside, f"{kind}.*")


def crm_case_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each support case with the number of emails, calls, tasks and visits spent on it."""
    cases = records(spark, base_dir, "sales_feed", "crm_case")
    activity = records(spark, base_dir, "sales_feed", "crm_activity").where("case_id is not null")
    names = [f"{kind}s" for kind in ("email", "call", "task", "visit")]
    counts = activity.groupBy("case_id").agg(*[F.count(F.when(F.col("kind") == n[:-1].capitalize(), 1)).alias(n) for n in names])
    return cases.join(counts, "case_id", "left").fillna(0, names).select("case_id", "account_id", "subject", "created_at", *names)


def crm_opportunity_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sales opportunity with its account and its best finished activity."""
    accounts = records(spark, base_dir, "sales_feed", "crm_account").withColumnRenamed("account_id", "id")
    opportunities = records(spark, base_dir, "sales_feed", "crm_opportunity").select(
        F.col("opportunity_id").alias("id"), F.col("account_id").alias("id_account"), "title", "amount", "stage", "created_at")
    activities = records(spark, base_dir, "sales_feed", "crm_activity").where("opportunity_id is not null").select(
        F.col("activity_id").alias("id"), F.col("opportunity_id").alias("id_opportunity"), F.col("kind").alias("type"), "result",
        F.coalesce("due_at", "started_at").alias("completed_at"), (F.col("status") == "Finished").alias("is_finished"))
    return crm.opportunity_view(accounts, opportunities, activities)


def crm_account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each CRM customer with the contacts that reach it through an opportunity or a support case."""
    accounts, opportunities, cases, activities = (records(spark, base_dir, "sales_feed", f"crm_{kind}").drop("record_id")
                                                  for kind in ("account", "opportunity", "case", "activity"))
    return crm.account_activity(accounts, opportunities, cases, activities)


def affiliate_conversion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two target actions side by side per partner, day and sub-source."""
    actions = records(spark, base_dir, "market_feed", "affiliate_action").withColumnRenamed("report_date", "date")
    return affiliates.conversion_report(actions)


def ad_platform_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per campaign of three advertising platforms with their channel labels."""
    reports = records(spark, base_dir, "market_feed", "ad_platform_report").withColumnRenamed("report_date", "day")
    labels = records(spark, base_dir, "market_feed", "campaign_label").select(
        "campaign_name", "label_id", "traffic_source_name", "type", "label", "device")
    return advertisers.unify_ad_clicks({p: reports.where(F.col("platform") == p) for p in advertisers.AD_PLATFORM_SUFFIXES}, labels)


def _status_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(spark, base_dir, "sales_feed", "domain_status_log").select(
        F.col("log_id").alias("id"), F.col("domain_id").alias("id_domain"), F.col("account_id").alias("id_account"),
        "old_status", "new_status", F.col("created_at").alias("dt_created"))


def outreach_ownership_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest spell of each agent on each link-building domain."""
    return outreach.ownership_summary(_status_log(spark, base_dir))


def outreach_status_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every status change of the link-building domains with lost, rejected and winning-link flags."""
    domains = records(spark, base_dir, "sales_feed", "outreach_domain").select(
        F.col("domain_id").alias("id"), F.col("account_id").alias("id_account"), F.col("status_id").alias("id_status"), F.col("last_at").alias("last_dt"))
    links = records(spark, base_dir, "sales_feed", "outreach_link").select(
        F.col("link_id").alias("id"), F.col("domain_id").alias("id_domain"), F.col("account_id").alias("id_account"),
        F.col("created_at").alias("created"), F.col("deleted_at").alias("date_deleted"), "donor_url")
    return outreach.status_funnel(_status_log(spark, base_dir), domains, links)


def outreach_link_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placed links of the current and the last closed pay period, with their agent's latest spell on the domain."""
    links = records(spark, base_dir, "sales_feed", "outreach_link").drop("record_id")
    domains = records(spark, base_dir, "sales_feed", "outreach_domain").select("domain_id", "domain", F.col("status_id").alias("domain_status"))
    return outreach.link_report(links, domains, _status_log(spark, base_dir))


def mail_reputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reputation, problem IPs and delivery errors per sending domain and day."""
    stats = records(spark, base_dir, "mail_feed", "mailbox_stat").select(
        "domain", F.date_format("stat_date", "yyyyMMdd").alias("date"), F.col("payload").alias("json"))
    return mail.mail_reputation(stats)


def sender_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """The busiest mail hosts of each day with bounces and sender score."""
    letters = records(spark, base_dir, "mail_feed", "letter_send").select(
        F.col("host_name").alias("hostname"), F.col("sent_at").alias("event_time"), "status")
    return mail.sender_delivery(letters, records(spark, base_dir, "mail_feed", "sender_score_line"))


def page_reviews_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews embedded in the pages of a review site."""
    return reviews.extract_page_reviews(records(spark, base_dir, "payload_feed", "review_page"))


def app_rating_summary(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Worldwide rating of the app per store and day; the countries' own scores are stored beside it."""
    summary, countries = reviews.worldwide_ratings(records(spark, base_dir, "payload_feed", "store_rating"))
    root = root or workspace(spark, "app_ratings")
    overwrite(countries, f"{root}/countries")
    overwrite(summary, f"{root}/summary")
    return spark.read.schema(summary.schema).parquet(f"{root}/summary")


def app_review_sync(spark: SparkSession, base_dir: str, target: str | None = None, zone: str = "+02:00") -> DataFrame:
    """Bring the stored reviews up to date with both stores' listings; reviews no longer listed are marked deleted.

    Stored times are wall times of ``zone``. Returns the new table with
    the kind of change of each review.
    """
    stored = records(spark, base_dir, "payload_feed", "stored_review").drop("record_id")
    fresh = reviews.store_reviews(records(spark, base_dir, "payload_feed", "store_review"),
                                  records(spark, base_dir, "payload_feed", "territory"), zone)
    compared = ["country_code", "score", "review_text", "published_at", "response_at", "is_deleted"]
    synced = reviews.sync_soft_delete(stored, fresh, compare=compared)
    target = target or workspace(spark, "app_reviews")
    overwrite(synced, target)
    return spark.read.schema(synced.schema).parquet(target)


def dashboard_lineage(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the six tables of BI lineage; returns every workbook with the database tables behind its data sources."""
    entries = records(spark, base_dir, "payload_feed", "bi_metadata")
    is_source = F.col("kind").isin("published", "embedded")
    tables = lineage.dashboard_lineage(
        entries.where(is_source), entries.where(~is_source), json_col="payload", published=F.col("kind") == "published",
        custom_sql=F.col("kind") == "custom_sql", with_url_only=False)
    root = root or workspace(spark, "dashboard_lineage")
    for name, rows in tables.items():
        overwrite(rows, f"{root}/{name}")
    books, wb_ds, ds_pt, names = (spark.read.schema(tables[n].schema).parquet(f"{root}/{n}") for n in ("workbooks", "wb_ds", "ds_pt", "database_tables"))
    return (books.select(F.col("id").alias("workbook_id"), F.col("name").alias("workbook")).join(wb_ds, "workbook_id")
            .join(ds_pt, "datasource_id").join(names, "physical_table_id")
            .select("workbook_id", "workbook", "datasource_id", "table_schema", "table_name").distinct())


def etl_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source and target tables of every ETL transformation."""
    files = records(spark, base_dir, "payload_feed", "etl_definition").where(F.lower("kind").startswith("trans"))
    return lineage.transformation_lineage(files)


def table_refresh_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which scheduled ETL job fills which warehouse table, when, and from which databases."""
    definitions = records(spark, base_dir, "payload_feed", "etl_definition")
    schedule = records(spark, base_dir, "payload_feed", "etl_schedule").select("job_name", "job_directory", "cron").distinct()
    return lineage.refresh_schedule(definitions.where("kind = 'job'"), definitions.where("kind = 'transformation'"), schedule)


def sql_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables written and procedures called by every SQL script."""
    return lineage.sql_references(records(spark, base_dir, "payload_feed", "sql_script").select("script_id", "sql_text"), "sql_text")


def onboarding_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each employer got after registering: posting step, documents sent, email confirmed."""
    steps = records(spark, base_dir, "sales_feed", "employer_moderation").where("action_type = 3").dropDuplicates(["moderation_id"])
    counts = steps.groupBy("employer_id").agg(F.count(F.when(F.col("moderation_status") == 0, 1)).alias("documents"),
                                              F.count(F.when(F.col("moderation_status") == 1, 1)).alias("confirm_email"))
    return records(spark, base_dir, "sales_feed", "employer").join(counts, "employer_id", "left").select(
        "employer_id", "country_code", "company_name", F.coalesce("job_step", F.lit(0)).alias("step"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("documents", "confirm_email")],
        "register_device", "moderation_status", F.to_date("created_at").alias("registered_on"))


def registration_email_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the job seekers who signed up on a day got by email, each counted once per step."""
    account = ["country_id", "id_account"]
    accounts = table(spark, base_dir, "account").select("country_id", F.col("id").alias("id_account"), "date_add", "verify_date")
    actions = records(spark, base_dir, "mail_feed", "letter_action").groupBy("letter_id").agg(
        F.max(F.col("kind").isin("open", "visit")).alias("opened"), F.max(F.col("kind") == "visit").alias("visited"),
        F.max(F.col("kind") == "apply").alias("applied"))
    letters = records(spark, base_dir, "mail_feed", "letter_send").where("status = 'sent'").select(*account, "letter_id", "sent_at")
    steps = ["opened", "visited", "applied"]
    reached = (letters.join(accounts, account).where("sent_at >= date_add").join(actions, "letter_id", "left")
               .groupBy(*account).agg(F.lit(True).alias("mailed"), *[F.max(s).alias(s) for s in steps]))
    left = records(spark, base_dir, "mail_feed", "account_info").where("unsub_date is not null").select(*account, F.lit(True).alias("unsubscribed")).distinct()
    return (accounts.join(reached, account, "left").join(left, account, "left")
            .groupBy("country_id", F.to_date("date_add").alias("signup_date"))
            .agg(F.count(F.lit(1)).alias("registered"), F.count("verify_date").alias("verified"),
                 *[F.count_if(s).alias(s) for s in ("mailed", *steps, "unsubscribed")]))


def net_clicks_by_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid clicks per country and price in US dollars, without test and duplicate clicks."""
    visible = records(spark, base_dir, "market_feed", "project_info").where("not hide_in_search").select("id_project").distinct()
    stats = records(spark, base_dir, "market_feed", "click_stat").where("click_price > 0").join(visible, "id_project", "left_semi")
    net = F.col("click_count") - F.coalesce("test_count", F.lit(0)) - F.coalesce("duplicated_count", F.lit(0))
    priced = stats.withColumn("_net", net).where("_net > 0").withColumn("_price", F.col("total_value") / F.col("click_count").cast("decimal(19,0)"))
    return priced.groupBy("country_id", F.round("_price", 4).cast("decimal(19,4)").alias("price_usd")).agg(
        F.sum("_net").alias("clicks"), F.sum(F.col("_price").cast("double") * F.col("_net")).alias("revenue_usd"))


def _rates_by_name(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """(currency, price_date, rate) for every pair that has one: that day's value, else the current one."""
    wanted = prices.select("currency", "price_date").distinct().join(
        rates.select("id_currency", F.col("name").alias("currency")).distinct(), "currency")
    on_day = rates.where("rate_date is not null").groupBy("id_currency", F.col("rate_date").alias("price_date")).agg(F.max("value_to_usd").alias("_day"))
    current = rates.where("rate_date is null").groupBy("id_currency").agg(F.max("value_to_usd").alias("_now"))
    return (wanted.join(on_day, ["id_currency", "price_date"], "left").join(current, "id_currency", "left")
            .groupBy("currency", "price_date").agg(F.max(F.coalesce("_day", "_now")).alias("rate")))


def affiliate_price_floor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum click price per country and day: the mean of the publishers' minimum prices without outliers."""
    prices = records(spark, base_dir, "market_feed", "publisher_price")
    rated = prices.join(_rates_by_name(prices, table(spark, base_dir, "currency_rate")), ["currency", "price_date"], "left")
    missing = [r[0] for r in rated.where("rate is null").select("currency").distinct().collect()]
    if missing:
        log.warning("currencies without a rate: %s", ", ".join(sorted(missing)))
    usd = rated.where("rate is not null").withColumn("_usd", F.col("min_cpc") * F.col("rate"))
    place = ["country_id", "price_date"]
    quartile = usd.groupBy(*place).agg(*[F.percentile(F.col("_usd").cast("double"), q).alias(n) for q, n in ((0.25, "_q1"), (0.75, "_q3"))])
    reach = 1.5 * (F.col("_q3") - F.col("_q1"))
    inside = usd.join(quartile, place).where(F.col("_usd").cast("double").between(F.col("_q1") - reach, F.col("_q3") + reach))
    means = inside.groupBy(*place, "update_type").agg(F.avg("_usd").alias("mean"), F.count(F.lit(1)).alias("prices"))
    best = means.groupBy(*place).agg(F.max_by(F.struct("mean", "prices"), "update_type").alias("_b"))
    return best.select(*place, F.when(F.col("_b.mean") <= 0.05, F.round("_b.mean", 3)).otherwise(F.round("_b.mean", 2)).cast("double")
                       .alias("floor_usd"), F.col("_b.prices").alias("prices"))


def campaign_comment_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the newest day's campaign comments, replacing that day in the target."""
    comments = records(spark, base_dir, "market_feed", "campaign_comment").where("comment != ''").select(
        "comment_id", F.try_to_date("date", "M/d/yyyy").alias("comment_date"), "country", "comment")
    newest = comments.agg(F.max("comment_date").alias("_newest"))
    rows = comments.join(F.broadcast(newest), F.col("comment_date") == F.col("_newest")).drop("_newest")
    target = target or workspace(spark, "campaign_comments")
    replace_slice(rows, target, ["comment_date"], ["comment_date"])
    loaded = spark.read.schema(rows.schema).parquet(target).join(F.broadcast(newest), F.col("comment_date") == F.col("_newest"))
    return loaded.select("comment_id", "comment_date", "country", "comment")


def _number(text: str) -> Column:
    return F.trim(text).try_cast("double")


def finance_plan_load(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 2, 10), target: str | None = None) -> DataFrame:
    """Append the plan rows of the current and later months to the plan table; returns the rows added."""
    month = F.try_to_date(F.concat_ws("-", F.trim("year"), F.trim("month"), F.lit("1")), "yyyy-M-d")
    rows = records(spark, base_dir, "market_feed", "plan_row").withColumn("plan_month", month).where(
        F.col("plan_month") >= F.lit(as_of.replace(day=1))).select(
        "row_id", "country", "plan_month", "channel", *[_number(c).alias(c) for c in ("sessions", "revenue", "cost", "budget")],
        F.lit(as_of).alias("date_add"))
    append(rows, target or workspace(spark, "finance_plan"))
    return rows
