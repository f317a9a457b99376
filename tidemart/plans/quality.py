"""Data-quality checks: count reconciliation with repair, mart
discrepancies, freshness, unknown codes, key skew, day-number
consistency and integral float columns.

Checks aggregate first and compare the small aggregates; only repairs
touch fact rows, and only for the slices that differ.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.dates import day_number_of, to_day_number
from tidemart.plans.clickstream import click_metric
from tidemart.plans.common import table
from tidemart.session import cut_lineage, workspace

FACT_TABLES = ["web_session", "session_search", "session_click", "session_away"]
TIMESTAMP_COLUMN = {"web_session": "start_date", "session_search": "date", "session_click": "date",
                    "session_away": "date"}


class ReconciliationError(RuntimeError):
    """Raised when slices still differ after the allowed repair rounds."""


def _counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def reconcile_counts(source: DataFrame, copy_path: str, slice_keys: Sequence[str] = ("country_id", "date_diff"),
                     row_keys: Sequence[str] = ("country_id", "id"), max_rounds: int = 2) -> DataFrame:
    """Compare per-slice row counts of a source and its stored copy and repair differing slices.

    A round inserts, for every slice that differs, the source rows whose
    key is missing from the copy. Returns one row per slice with the
    counts before and after and the number of rounds used; raises
    :class:`ReconciliationError` if any slice still differs.
    """
    spark = source.sparkSession
    sk, rk = list(slice_keys), list(row_keys)
    src_counts = _counts(source, sk, "source_rows").persist()

    def copy() -> DataFrame:
        return spark.read.schema(source.schema).parquet(copy_path)

    before = _counts(copy(), sk, "copy_rows_before").checkpoint(eager=True)
    rounds = spark.createDataFrame([], T.StructType([T.StructField(c, source.schema[c].dataType) for c in sk]
                                                    + [T.StructField("rounds", T.IntegerType())]))
    for r in range(1, max_rounds + 1):
        now = _counts(copy(), sk, "_copy")
        differing = (src_counts.join(now, sk, "full")
                     .where(~F.coalesce(F.col("source_rows"), F.lit(0)).eqNullSafe(F.coalesce(F.col("_copy"), F.lit(0))))
                     .select(*sk)).checkpoint(eager=True)
        if differing.isEmpty():
            break
        missing = (source.join(differing, sk, "left_semi")
                   .join(copy().join(differing, sk, "left_semi").select(*rk), rk, "left_anti"))
        staged = workspace(spark, "reconcile_repair")
        missing.write.mode("overwrite").parquet(staged)
        spark.read.schema(source.schema).parquet(staged).write.mode("append").parquet(copy_path)
        rounds = rounds.unionByName(differing.withColumn("rounds", F.lit(r)))
    used = rounds.groupBy(*sk).agg(F.max("rounds").alias("rounds"))
    after = _counts(copy(), sk, "copy_rows_after")
    out = (src_counts.join(before, sk, "full").join(after, sk, "full").join(used, sk, "left")
           .select(*sk, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                          for c in ["source_rows", "copy_rows_before", "copy_rows_after"]],
                   F.coalesce(F.col("rounds"), F.lit(0)).cast("int").alias("rounds")))
    out = out.checkpoint(eager=True)
    left = out.where(F.col("copy_rows_after") != F.col("source_rows")).limit(5).collect()
    src_counts.unpersist()
    if left:
        raise ReconciliationError(f"row counts still differ after {max_rounds} rounds: {left}")
    return out


def reconcile_metrics(a: DataFrame, b: DataFrame, keys: Sequence[str], measures: Sequence[str],
                      tolerance: float = 1e-6) -> DataFrame:
    """Per-key totals of two versions of a mart side by side, keeping keys where a measure differs.

    Missing keys count as 0 on their side.
    """
    k = list(keys)
    ta = a.groupBy(*k).agg(*[F.sum(m).alias(f"{m}_a") for m in measures])
    tb = b.groupBy(*k).agg(*[F.sum(m).alias(f"{m}_b") for m in measures])
    j = ta.join(tb, k, "full")
    for m in measures:
        j = j.withColumn(f"{m}_a", F.coalesce(F.col(f"{m}_a"), F.lit(0))).withColumn(
            f"{m}_b", F.coalesce(F.col(f"{m}_b"), F.lit(0)))
    differs = F.lit(False)
    for m in measures:
        differs = differs | (F.abs(F.col(f"{m}_a") - F.col(f"{m}_b")) > tolerance)
    return j.where(differs)


def metric_reconciliation(spark: SparkSession, base_dir: str, cutoff: dt.datetime = dt.datetime(2024, 3, 15)) -> DataFrame:
    """Daily aways and revenue of the click mart built from all rows against one from rows loaded by ``cutoff``."""
    sessions, clicks = table(spark, base_dir, "web_session"), table(spark, base_dir, "session_click")
    aways, rates = table(spark, base_dir, "session_away"), table(spark, base_dir, "currency_rate")
    a = click_metric(sessions, clicks, aways, rates)
    b = click_metric(sessions, clicks, aways.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")), rates)
    d = reconcile_metrics(a.withColumnRenamed("revenue_usd", "revenue"), b.withColumnRenamed("revenue_usd", "revenue"),
                          ["country_id", "date_diff"], ["aways", "revenue"])
    return d.select("country_id", "date_diff", F.col("aways_a").cast("long"), F.col("aways_b").cast("long"),
                    F.col("revenue_a").cast("double"), F.col("revenue_b").cast("double"),
                    (F.col("aways_a") - F.col("aways_b")).cast("long").alias("aways_diff"))


def check_freshness(tables: dict[str, DataFrame], day_number: int) -> DataFrame:
    """(country_id, table_name) without a row on ``day_number``, plus a '*' row per country listing them.

    Countries are those present in any checked table. Each table is
    scanned once into one row per country saying whether it has a row on
    the day; that small frame is written to the checkpoint folder and both
    the missing rows and the per-country summary are derived from it.
    """
    presence = None
    for name, df in tables.items():
        p = (df.groupBy("country_id").agg(F.max(F.when(F.col("date_diff") == day_number, 1).otherwise(0)).alias("_has"))
             .withColumn("table_name", F.lit(name)))
        presence = p if presence is None else presence.unionByName(p)
    presence = cut_lineage(presence)
    names = F.array(*[F.lit(n) for n in tables])
    grid = presence.select("country_id").distinct().select("country_id", F.explode(names).alias("table_name"))
    rows = (grid.join(presence, ["country_id", "table_name"], "left")
            .where(F.coalesce(F.col("_has"), F.lit(0)) == 0)
            .select("country_id", "table_name", F.lit(None).cast("string").alias("missing")))
    summary = rows.groupBy("country_id").agg(F.array_join(F.array_sort(F.collect_set("table_name")), ", ").alias("missing")) \
        .withColumn("table_name", F.lit("*"))
    return rows.unionByName(summary.select("country_id", "table_name", "missing"))


def table_freshness(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    yesterday = day_number_of(as_of - dt.timedelta(days=1))
    tables = {name: table(spark, base_dir, name, "country_id", "date_diff") for name in FACT_TABLES}
    return check_freshness(tables, yesterday)


def unknown_codes(facts: dict[str, DataFrame], dictionary: DataFrame, code: str) -> DataFrame:
    """Per fact table, non-null codes missing from the dictionary, with the number of rows carrying them."""
    known = dictionary.select(code).distinct()
    out = None
    for name, df in facts.items():
        counts = df.where(F.col(code).isNotNull()).groupBy(code).agg(F.count(F.lit(1)).alias("rows"))
        unknown = counts.join(known, [code], "left_anti").select(F.lit(name).alias("table_name"), code, "rows")
        out = unknown if out is None else out.unionByName(unknown)
    return out


def unknown_currency_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    facts = {name: table(spark, base_dir, name, "id_currency") for name in ["session_click", "session_away"]}
    return unknown_codes(facts, table(spark, base_dir, "currency_rate"), "id_currency")


def key_skew(df: DataFrame, keys: Sequence[str], buckets: int = 64, threshold: float = 20.0) -> DataFrame:
    """Spread rows over ``buckets`` by xxhash64 (seed 42, Spark's ``xxhash64``) of the key values, pmod n.

    skew_pct = 100 * (max - mean) / max over all n bucket counts, empty
    buckets counting as 0.
    """
    spark = df.sparkSession
    b = df.select(F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"))
    all_b = spark.range(buckets).select(F.col("id").alias("bucket"))
    full = all_b.join(b, ["bucket"], "left").fillna(0, subset=["n"])
    s = full.agg(F.sum("n").alias("rows"), F.max("n").alias("max_bucket"))
    mean = F.col("rows") / F.lit(float(buckets))
    skew = F.when(F.col("max_bucket") > 0, 100.0 * (F.col("max_bucket") - mean) / F.col("max_bucket")).otherwise(0.0)
    return s.select(F.lit(",".join(keys)).alias("key"), F.col("rows").cast("long"), F.col("max_bucket").cast("long"),
                    mean.alias("mean_bucket"), skew.alias("skew_pct"), (skew > threshold).alias("skewed"))


def key_skew_report(spark: SparkSession, base_dir: str, keys: Sequence[str] = ("id_project",), buckets: int = 64,
                    threshold: float = 20.0) -> DataFrame:
    return key_skew(table(spark, base_dir, "session_away", *keys), list(keys), buckets, threshold)


def day_number_check(df: DataFrame, ts_col: str) -> DataFrame:
    """Rows with ``_bad``: date_diff or timestamp NULL, or date_diff not the timestamp's day number."""
    bad = (F.col("date_diff").isNull() | F.col(ts_col).isNull()
           | (F.col("date_diff") != to_day_number(F.col(ts_col))))
    return df.withColumn("_bad", F.coalesce(bad, F.lit(True)))


def day_number_consistency(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per table and country: rows and rows whose day number disagrees with their timestamp (quarantined)."""
    quarantine = quarantine or workspace(spark, "quarantine")
    out = None
    for name in FACT_TABLES:
        checked = day_number_check(table(spark, base_dir, name), TIMESTAMP_COLUMN[name])
        checked.where(F.col("_bad")).drop("_bad").write.mode("overwrite").parquet(f"{quarantine}/{name}")
        stats = checked.groupBy("country_id").agg(F.count(F.lit(1)).alias("rows"),
                                                  F.count(F.when(F.col("_bad"), 1)).alias("bad_rows"))
        stats = stats.select(F.lit(name).alias("table_name"), "country_id", "rows", "bad_rows")
        out = stats if out is None else out.unionByName(stats)
    return out


INT64_LIMIT = 9.223372036854775807e18


def integral_columns(df: DataFrame) -> DataFrame:
    """For every float/double column: whether all non-null values are finite, whole and fit int64; and the count."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    aggs = []
    for c in floats:
        v = F.col(c).cast("double")
        ok = (~F.isnan(v) & (F.abs(v) < INT64_LIMIT) & (v == F.floor(v)))
        aggs += [F.coalesce(F.bool_and(F.when(v.isNotNull(), ok)), F.lit(True)).alias(f"{c}__ok"),
                 F.count(v).alias(f"{c}__n")]
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__ok").alias("integral"),
                                           F.col(f"{c}__n").alias("non_null")) for c in floats]))
    return one.select(stacked.alias("s")).select("s.*")


def integral_float_columns(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Find integral float columns of the observation table and write it with those cast to bigint."""
    obs = table(spark, base_dir, "ab_observation")
    report = integral_columns(obs).checkpoint(eager=True)
    integral = {r["column_name"] for r in report.where(F.col("integral")).collect()}
    target = target or workspace(spark, "integral_columns") + "/ab_observation"
    obs.select(*[F.col(c).cast("bigint").alias(c) if c in integral else F.col(c) for c in obs.columns]) \
        .write.mode("overwrite").parquet(target)
    return report
