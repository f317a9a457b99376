"""Loading jobs: slice replacement, upserts, incremental loads, restatement
of late rows, retention, extracts and schema conformance.

Each job writes to a target under the session's checkpoint folder (or a
given path) through the idempotent writers and returns the target as it
stands afterwards, so a rerun can be compared with the first run.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.dates import day_number_of, from_day_number
from tidemart.functions.numbers import finite_or_null, has_bits
from tidemart.operators.joins import bounded_broadcast
from tidemart.plans.clickstream import load_mart_slices
from tidemart.plans.common import EXTRACT_EXCLUDED_BIT, MOBILE_SESSION_BIT, distinct_aways, table
from tidemart.session import workspace
from tidemart.sources.tables import read_if_exists
from tidemart.sources.writers import (_global_row_number, conform, delete_where, insert_missing_table, overwrite,
                                      replace_slice, rewrite_partitions, upsert_table)

log = logging.getLogger(__name__)

LOAD_COLUMNS = ["id", "country_id", "date_diff", "loaded_at"]


def slice_filter(countries: Sequence[int] | None, start: int, end: int, extra: Column | None = None) -> Column:
    """Countries (None: all) x inclusive day range x optional predicate (NULL counts as false)."""
    cond = F.col("date_diff").between(start, end)
    if countries is not None:
        cond = cond & F.col("country_id").isin(list(countries))
    if extra is not None:
        cond = cond & F.coalesce(extra, F.lit(False))
    return cond


def replace_fact_slice(source: DataFrame, target: str, countries: Sequence[int] | None = None,
                       start: int = 45340, end: int = 45350, extra: Column | None = None) -> DataFrame:
    """Replace a (countries x day range x predicate) slice of a stored fact table with a fresh extract.

    Stored rows inside the slice are removed, days the extract lacks
    included; an empty extract leaves the target as it is. Only the day
    partitions holding slice rows are rewritten. Returns the target.
    """
    spark = source.sparkSession
    cond = slice_filter(countries, start, end, extra)
    replace_slice(source.where(cond), target, ["date_diff"], ["country_id", "date_diff"], slice_filter=cond)
    return spark.read.schema(source.schema).parquet(target)


def normalized_email(df: DataFrame) -> DataFrame:
    """Emails trimmed and lower-cased, as stored by the account loads."""
    return df.withColumn("email", F.lower(F.trim(F.col("email"))))


def upsert_accounts(incoming: DataFrame, target: str, keep: Sequence[str] = ("date_add",)) -> DataFrame:
    """Upsert accounts by (country_id, id): new keys inserted, NULLs overwrite, ``keep`` columns stay stored."""
    spark = incoming.sparkSession
    upsert_table(normalized_email(incoming), target, ["country_id", "id"], keep=list(keep))
    return spark.read.schema(incoming.schema).parquet(target)


def insert_new_accounts(incoming: DataFrame, target: str) -> DataFrame:
    """Append only accounts whose (country_id, id) is not stored yet."""
    spark = incoming.sparkSession
    insert_missing_table(normalized_email(incoming), target, ["country_id", "id"])
    return spark.read.schema(incoming.schema).parquet(target)


def load_after_id_into(spark: SparkSession, source: DataFrame, target: str, start_id: int | None = None) -> DataFrame:
    """Resume each country's load after the highest stored id; stored rows above it are replaced.

    The resume points (one row per country) are read from the target
    first and turned into a predicate on the source, which Spark pushes
    into the Parquet scan; countries absent from the target load every row.
    """
    stored = spark.read.schema(source.schema).parquet(target)
    points = {r["country_id"]: (start_id if start_id is not None else r["m"])
              for r in stored.groupBy("country_id").agg(F.max("id").alias("m")).collect()}
    above = F.lit(False)
    for country, m in points.items():
        above = above | ((F.col("country_id") == country) & (F.col("id") > m))
    fresh = (above | ~F.col("country_id").isin(list(points))) if points else F.lit(True)
    new_rows = source.where(fresh)
    # Stored rows above the resume point (only possible with a given start id) are dropped too.
    touched = new_rows.select("date_diff").unionByName(stored.where(above).select("date_diff")).distinct()
    kept = stored.join(touched, ["date_diff"], "left_semi").where(~above)
    rewrite_partitions(kept.unionByName(new_rows), target, ["date_diff"], cleared=touched)
    return spark.read.schema(source.schema).parquet(target)


def daily_away_totals(aways: DataFrame, at: dt.datetime, complete_after_hours: int = 48) -> DataFrame:
    """Per (country_id, date_diff): distinct aways loaded before ``at``, and whether the day is complete."""
    loaded = aways.where(F.col("loaded_at") < F.lit(at).cast("timestamp_ntz"))
    per = loaded.groupBy("country_id", "date_diff", "id").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("country_id", "date_diff").agg(F.count(F.lit(1)).alias("aways"))
    day_end = F.date_add(from_day_number("date_diff"), 1).cast("timestamp_ntz")
    complete = F.lit(at).cast("timestamp_ntz") >= day_end + F.expr(f"INTERVAL {complete_after_hours} HOURS")
    return per.withColumn("complete", complete)


TOTALS_SCHEMA = T.StructType([
    T.StructField("country_id", T.ShortType()), T.StructField("date_diff", T.IntegerType()),
    T.StructField("aways", T.LongType()), T.StructField("complete", T.BooleanType()),
])


def reload_incomplete(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per country, keep stored days before the earliest incomplete one and take fresh totals from there on.

    With no incomplete day the restart is the day after the last stored
    day; countries with nothing stored take every fresh day.
    """
    restart = stored.groupBy("country_id").agg(F.coalesce(
        F.min(F.when(~F.col("complete"), F.col("date_diff"))), F.max("date_diff") + 1).alias("_restart"))
    kept = stored.join(restart, ["country_id"]).where(F.col("date_diff") < F.col("_restart")).drop("_restart")
    new = fresh.join(restart, ["country_id"], "left").where(
        F.col("_restart").isNull() | (F.col("date_diff") >= F.col("_restart"))).drop("_restart")
    return kept.unionByName(new)


def reload_incomplete_into(aways: DataFrame, target: str, run_at: dt.datetime) -> DataFrame:
    """Restart each country's stored daily totals from its earliest provisional day with totals at ``run_at``."""
    spark = aways.sparkSession
    stored = spark.read.schema(TOTALS_SCHEMA).parquet(target)
    result = reload_incomplete(stored, daily_away_totals(aways, run_at))
    rewrite_partitions(result.select(*TOTALS_SCHEMA.names), target, ["country_id"])
    return spark.read.schema(TOTALS_SCHEMA).parquet(target).select(*TOTALS_SCHEMA.names)


def monthly_project_report(aways: DataFrame) -> DataFrame:
    """Distinct aways per (country_id, calendar month, id_project)."""
    month = F.trunc(from_day_number("date_diff"), "month")
    per = aways.groupBy("country_id", month.alias("month"), "id_project", "id").agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy("country_id", "month", "id_project").agg(F.count(F.lit(1)).alias("aways"))


def load_closed_month(aways: DataFrame, target: str, as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Reload the monthly report only when the newest closed month is in the source but not yet in the target.

    The gate reads one month of the source (a pushed-down day range) and
    one month of the target; the report is rebuilt only when it opens.
    """
    spark = aways.sparkSession
    this_month = as_of.replace(day=1)
    closed = (this_month - dt.timedelta(days=1)).replace(day=1)
    lo, hi = day_number_of(closed), day_number_of(this_month) - 1
    in_source = not aways.where(F.col("date_diff").between(lo, hi)).isEmpty()
    in_target = not spark.read.parquet(target).where(F.col("month") == F.lit(closed)).isEmpty()
    if in_source and not in_target:
        staged = workspace(spark, "closed_month_stage")
        report = monthly_project_report(aways.where(F.col("date_diff") < day_number_of(this_month)))
        report.write.mode("overwrite").parquet(staged)
        spark.read.parquet(staged).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("country_id", "month", "id_project", "aways")


def retention_split_job(spark: SparkSession, hot: str, archive: str, schema: T.StructType, cutoff: int) -> None:
    """Move rows older than ``cutoff`` from the hot table to the archive.

    A run that failed between the two steps can be repeated: archived rows
    with the key of a moving row are replaced, not added again.
    """
    old = F.col("date_diff") < cutoff
    moving = spark.read.schema(schema).parquet(hot).where(old)
    archived = read_if_exists(spark, archive, schema)
    days = moving.select("date_diff").distinct()
    others = archived.join(days, "date_diff", "left_semi").join(moving.select("country_id", "id"), ["country_id", "id"], "left_anti")
    rewrite_partitions(moving.unionByName(others), archive, ["date_diff"])
    delete_where(spark, hot, schema, old, ["date_diff"])


def retention_purge(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 3, 31), days: int = 365,
                    root: str | None = None) -> DataFrame:
    """Move away rows older than ``as_of - days`` (day number) from the hot table to the archive."""
    aways = table(spark, base_dir, "session_away")
    root = root or workspace(spark, "retention")
    hot, archive = f"{root}/hot", f"{root}/archive"
    rewrite_partitions(aways, hot, ["date_diff"], reads_target=False)
    retention_split_job(spark, hot, archive, aways.schema, day_number_of(as_of) - days)
    kept, moved = (read_if_exists(spark, path, aways.schema).select(*LOAD_COLUMNS[:3]).withColumn("tier", F.lit(tier))
                   for path, tier in ((hot, "hot"), (archive, "archive")))
    return kept.unionByName(moved)


SESSION_EXTRACT_SCHEMA = T.StructType([
    T.StructField("country_id", T.ShortType()), T.StructField("id", T.LongType()),
    T.StructField("date_diff", T.IntegerType()), T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("cookie_label", T.LongType()), T.StructField("ip", T.StringType()),
    T.StructField("flags", T.IntegerType()), T.StructField("id_traf_source", T.IntegerType()),
    T.StructField("start_day", T.DateType()), T.StructField("is_mobile", T.BooleanType()),
])


def session_extract_load(spark: SparkSession, base_dir: str, first_day: int | None = None,
                         last_day: int | None = None, target: str | None = None) -> DataFrame:
    """Sessions of a day range without the excluded bit (NULL flags dropped), loaded by day slices."""
    s = table(spark, base_dir, "web_session")
    rng = None
    if first_day is not None or last_day is not None:
        rng = F.col("date_diff").between(first_day if first_day is not None else -(1 << 30),
                                         last_day if last_day is not None else (1 << 30))
        s = s.where(rng)
    kept = s.where(F.col("flags").isNotNull() & ~has_bits("flags", EXTRACT_EXCLUDED_BIT))
    out = kept.withColumn("start_day", F.to_date("start_date")).withColumn(
        "is_mobile", has_bits("flags", MOBILE_SESSION_BIT))
    target = target or workspace(spark, "session_extract") + "/session"
    return load_mart_slices(out, SESSION_EXTRACT_SCHEMA, target, rng)


SESSION_TARGET_SCHEMA = T.StructType([
    T.StructField("country_id", T.IntegerType()), T.StructField("id", T.LongType()),
    T.StructField("date_diff", T.LongType()), T.StructField("flags", T.ShortType()),
    T.StructField("ip_cc", T.StringType()), T.StructField("first_visit_date_diff", T.IntegerType()),
    T.StructField("landing_page", T.StringType()),
])


def conform_session_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session rows fitted to the fixed target schema (by name, ignoring case)."""
    return conform(table(spark, base_dir, "web_session"), SESSION_TARGET_SCHEMA)


def export_batches(obs: DataFrame, batch_size: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Observations shaped for a bulk upload, numbered into batches in obs_id order; and the rejected rows."""
    accepted = obs.where(F.col("obs_id").isNotNull())
    rejected = obs.where(F.col("obs_id").isNull())
    numbered = _global_row_number(accepted.select("obs_id", "test_id", "metric_name", "metric_value",
                                                  "metric_numerator", "metric_denominator"), F.col("obs_id"))
    out = numbered.select(
        F.col("obs_id").cast("decimal(20,0)").cast("string").alias("external_id"), "test_id", "metric_name",
        finite_or_null("metric_value").alias("value"), finite_or_null("metric_numerator").alias("numerator"),
        finite_or_null("metric_denominator").alias("denominator"),
        (F.floor((F.col("_rn") - 1) / batch_size) + 1).cast("int").alias("batch"))
    return out, rejected


def experiment_export_batches(spark: SparkSession, base_dir: str, batch_size: int = 10_000,
                              target: str | None = None) -> DataFrame:
    """Write one file per upload batch and report the rejected rows."""
    out, rejected = export_batches(table(spark, base_dir, "ab_observation"), batch_size)
    target = target or workspace(spark, "experiment_export") + "/batches"
    out.repartition("batch").write.mode("overwrite").partitionBy("batch").json(target)
    n_rejected = rejected.count()
    log.info("experiment export: %d rows rejected for a missing external id", n_rejected)
    return out


def restated_totals(aways: DataFrame, lookback_days: int = 7, until: dt.date | None = None) -> DataFrame:
    """Day totals as left by nightly restatement of the last ``lookback_days`` event days, up to the run of ``until``.

    The last run that recomputes event day D runs at midnight D + lookback
    and sees rows loaded before it, so the value of D counts exactly those
    rows; one pass gives the state after any number of runs.
    """
    last_run = F.date_add(from_day_number("date_diff"), lookback_days)
    if until is not None:
        last_run = F.least(last_run, F.lit(until))
    d = distinct_aways(aways.where((F.col("loaded_at") < last_run.cast("timestamp_ntz")) & (from_day_number("date_diff") < last_run)))
    return d.groupBy("country_id", "date_diff").agg(F.count(F.lit(1)).alias("aways"),
                                                   F.sum("click_price").cast("decimal(29,4)").alias("revenue_local"))


def restate_run(aways: DataFrame, run_at: dt.date, lookback_days: int = 7) -> DataFrame:
    """One nightly run: totals of event days 1..lookback before ``run_at`` from rows loaded before it."""
    end = day_number_of(run_at)
    rows = aways.where((F.col("date_diff") >= end - lookback_days) & (F.col("date_diff") <= end - 1)
                       & (F.col("loaded_at") < F.lit(run_at).cast("timestamp_ntz")))
    return distinct_aways(rows).groupBy("country_id", "date_diff").agg(
        F.count(F.lit(1)).alias("aways"), F.sum("click_price").cast("decimal(29,4)").alias("revenue_local"))


def restate_into(aways: DataFrame, run_at: dt.date, target: str, lookback_days: int = 7) -> None:
    """Replace the recomputed day slices of the target (days with no rows left are cleared)."""
    end = day_number_of(run_at)
    totals = restate_run(aways, run_at, lookback_days)
    replace_slice(totals, target, ["date_diff"], ["country_id", "date_diff"],
                  slice_filter=F.col("date_diff").between(end - lookback_days, end - 1))


def late_row_restatement(spark: SparkSession, base_dir: str, lookback_days: int = 7, target: str | None = None, nights: int = 3) -> DataFrame:
    """Nightly restatement until no run changes anything any more; returns the totals of the target.

    All but the last ``nights`` runs are made up for in one pass over the
    rows; those then run as they would each night and replace their days.
    """
    aways = table(spark, base_dir, "session_away")
    newest = aways.agg(F.max(from_day_number("date_diff"))).first()[0]
    target = target or workspace(spark, "restated_totals")
    before = None if newest is None else newest + dt.timedelta(days=lookback_days + 1 - nights)
    totals = restated_totals(aways, lookback_days, before)
    replace_slice(totals, target, ["date_diff"], ["country_id", "date_diff"])
    for night in range(1, nights + 1 if before else 1):
        restate_into(aways, before + dt.timedelta(days=night), target, lookback_days)
    return read_if_exists(spark, target, totals.schema).select(*totals.columns)


def route_rows(sessions: DataFrame, min_sessions: int = 100) -> DataFrame:
    """Route each session by its IP country code if that code is common enough, else by its own country."""
    code = F.lower(F.trim(F.col("ip_cc")))
    s = sessions.select("country_id", "id", code.alias("_code"))
    valid = s.where(F.col("_code").isNotNull()).groupBy("_code").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") >= min_sessions).select("_code", F.lit(True).alias("_valid"))
    j = s.join(bounded_broadcast(valid), ["_code"], "left")
    route = F.when(F.col("_valid"), F.col("_code")).otherwise(F.concat(F.lit("c"), F.col("country_id").cast("string")))
    return j.select("country_id", "id", route.alias("route"))


def session_route_by_country(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Route sessions by IP country and write them partitioned by route."""
    routed = route_rows(table(spark, base_dir, "web_session"))
    target = target or workspace(spark, "session_route") + "/session"
    # Range partitioning keeps a route that holds a large share of sessions spread over several tasks.
    routed.repartitionByRange("route", "country_id", "id").write.mode("overwrite").partitionBy("route").parquet(target)
    return spark.read.schema(routed.schema).parquet(target).select("country_id", "id", "route")


class TableCopy(NamedTuple):
    """One copy: the source table, its target, and optionally columns and a filter; ``false`` copies the structure only."""

    source: str
    target: str
    columns: Sequence[str] = ()
    where: str | None = None


TABLE_COPIES = [
    TableCopy("account", "account_copy"),
    TableCopy("session_click", "paid_click_copy", ["id", "country_id", "id_project", "click_price"], "click_price > 0"),
    TableCopy("job_posting", "job_posting_copy", where="false"),
    TableCopy("currency_rate", "current_rate_copy", where="rate_date IS NULL"),
]


def copy_tables(spark: SparkSession, base_dir: str, copies: Sequence[TableCopy] = TABLE_COPIES, root: str | None = None) -> DataFrame:
    """Replace each target with the chosen part of its source; report columns and rows as counted in the target."""
    root = root or workspace(spark, "table_copies")
    report = None
    for copy in copies:
        rows = table(spark, base_dir, copy.source, *copy.columns)
        overwrite(rows.where(copy.where) if copy.where else rows, f"{root}/{copy.target}")
        written = spark.read.parquet(f"{root}/{copy.target}")
        line = written.agg(F.lit(copy.target).alias("target_table"), F.lit(len(written.columns)).alias("column_count"),
                           F.count(F.lit(1)).alias("row_count"))
        report = line if report is None else report.unionByName(line)
    return report
