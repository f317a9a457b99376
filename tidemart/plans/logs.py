"""CDN request logs to job-traffic records.

Lines are JSON; a few are truncated. Parsing uses a declared schema with
a corrupt-record column, so bad lines are counted and dropped without
failing the job, and everything stays in JVM expressions.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.text import country_from_host, query_params
from tidemart.plans.common import table
from tidemart.session import workspace
from tidemart.sources.writers import replace_slice

log = logging.getLogger(__name__)

EDGE_LOG_SCHEMA = T.StructType([
    T.StructField("@timestamp", T.StringType()),
    T.StructField("source", T.StructType([T.StructField("ip", T.StringType())])),
    T.StructField("user_agent", T.StructType([T.StructField("original", T.StringType())])),
    T.StructField("url", T.StructType([T.StructField("domain", T.StringType()), T.StructField("path", T.StringType()),
                                       T.StructField("query", T.StringType())])),
    T.StructField("http", T.StructType([T.StructField("response", T.StructType([
        T.StructField("status_code", T.IntegerType())]))])),
    T.StructField("security", T.StructType([
        T.StructField("bot", T.StructType([T.StructField("score", T.StringType()),
                                           T.StructField("verified", T.BooleanType())])),
        T.StructField("firewall", T.StructType([T.StructField("score", T.StringType())]))])),
    T.StructField("_corrupt", T.StringType()),
])

UTM_KEYS = ["utm_source", "utm_medium", "utm_campaign"]
# Path prefixes and the record type each one gives.
RECORD_TYPES = [("/external/", 1), ("/desc/", 2), ("/away/", 3)]
MARKER_PARAM = "mk"
TRAFFIC_DAY_SHIFT_HOURS = 6


def parse_lines(raw: DataFrame) -> DataFrame:
    """Distinct lines parsed against the log schema; ``_bad`` marks unparseable ones.

    Each line is parsed once, before the de-duplication: the parsed struct
    travels with its line, so later filters on it run on the parsed value
    instead of repeating the parse inside every predicate.
    """
    parsed = raw.select("line", F.from_json("line", EDGE_LOG_SCHEMA, {"mode": "PERMISSIVE",
                                                                      "columnNameOfCorruptRecord": "_corrupt"}).alias("j"))
    distinct = parsed.dropDuplicates(["line"]).select("j")
    return distinct.withColumn("_bad", F.col("j").isNull() | F.col("j._corrupt").isNotNull())


def job_traffic(raw: DataFrame, seen: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """(records, bad lines). Records are external, desc and away requests (the last two with the marker).

    With ``seen``, the number of distinct unparseable lines is recorded as
    ``bad_lines`` by whichever action first runs the records, so counting
    them needs no second pass over the log.
    """
    p = parse_lines(raw)
    if seen is not None:
        p = p.observe(seen, F.count_if(F.col("_bad")).alias("bad_lines"))
    bad = p.where(F.col("_bad"))
    j = p.where(~F.col("_bad")).select("j.*")
    path = F.col("url.path")
    params = query_params(F.col("url.query"))
    rtype = None
    for prefix, code in RECORD_TYPES:
        rtype = (F.when(path.startswith(prefix), F.lit(code)) if rtype is None
                 else rtype.when(path.startswith(prefix), F.lit(code)))
    j = j.withColumn("_params", params).withColumn("record_type", rtype)
    keep = (F.col("record_type") == 1) | (F.col("record_type").isin(2, 3) & F.map_contains_key("_params", MARKER_PARAM))
    j = j.where(F.coalesce(keep, F.lit(False)))
    event_time = F.to_timestamp(F.col("`@timestamp`"))
    out = j.select(
        event_time.alias("event_time"),
        F.to_date(event_time - F.expr(f"INTERVAL {TRAFFIC_DAY_SHIFT_HOURS} HOURS")).alias("traffic_day"),
        country_from_host(F.col("url.domain")).alias("country"),
        F.col("record_type").cast("int"),
        F.regexp_extract(path, r"^/[a-z]+/(\d+)", 1).try_cast("bigint").alias("job_id"),
        F.col("source.ip").alias("ip"), F.col("user_agent.original").alias("user_agent"),
        *[F.col("_params")[k].alias(k) for k in UTM_KEYS],
        F.map_filter("_params", lambda k, v: ~k.isin(*UTM_KEYS)).alias("params"),
        F.col("security.bot.score").try_cast("int").alias("bot_score"),
        F.col("security.firewall.score").try_cast("int").alias("firewall_score"))
    return out, bad


def edge_log_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Parse the logs, report dropped lines, and replace the target's rows per traffic day."""
    seen = Observation("edge_log_lines")
    records, _ = job_traffic(table(spark, base_dir, "edge_log"), seen)
    target = target or workspace(spark, "edge_log") + "/traffic"
    replace_slice(records, target, ["traffic_day"], ["traffic_day"])
    log.info("edge log: %d unparseable lines dropped", seen.get.get("bad_lines", 0))
    return spark.read.schema(records.schema).parquet(target).select(*records.columns)
