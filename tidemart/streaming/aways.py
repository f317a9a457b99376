"""Daily outbound-click totals from the arriving away stream.

Rows arrive in load order. A row counts for its event day only if it is
loaded before the end of that day plus the allowed lateness; later rows
are ignored, so a day's total is final once its lateness has passed and
does not depend on how the stream was cut into batches.

Spark's state store holds the totals of the open days and the keys of
their rows, so that a row delivered twice counts once. The watermark trails
the newest event day by ``OPEN_DAYS`` more than the lateness: no row that
still counts is ever behind it, and what lies behind it is dropped from the
state. Each micro-batch emits the totals that changed, which replace their
country-day slices of the totals table; a repeated batch writes the same
totals again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.dates import from_day_number
from tidemart.sources.tables import read_if_exists, read_table, stream_path
from tidemart.sources.writers import replace_slice

LATENESS_DAYS = 2

#: The day under way, and one more as a country's day may begin before that of the load clock.
OPEN_DAYS = 2
TOTALS = "country_id smallint, date_diff int, aways bigint, projects bigint, revenue_local decimal(29,4)"


def countable(rows: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Rows loaded before the end of their event day plus the lateness."""
    deadline = F.date_add(from_day_number("date_diff"), 1 + lateness_days).cast("timestamp_ntz")
    return rows.where(F.col("loaded_at") < deadline)


def running_totals(aways: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """aways, distinct projects and local revenue per (country_id, date_diff) of a stream of aways.

    The set of projects that a day's state holds is bounded by the number
    of advertiser projects in a country.
    """
    rows = (countable(aways, lateness_days).withColumn("day", from_day_number("date_diff").cast("timestamp"))
            .withWatermark("day", f"{lateness_days + OPEN_DAYS} days")
            .dropDuplicatesWithinWatermark(["country_id", "id"]))
    return rows.groupBy("day", F.col("country_id").cast("smallint").alias("country_id"), F.col("date_diff").cast("int").alias("date_diff")).agg(
        F.count(F.lit(1)).alias("aways"), F.size(F.collect_set("id_project")).cast("long").alias("projects"),
        F.sum("click_price").cast("decimal(29,4)").alias("revenue_local")).drop("day")


def start_away_daily(spark: SparkSession, source_dir: str, totals: str, checkpoint: str, schema, pattern: str = "*.parquet",
                     available_now: bool = False, every: str = "1 minute", files_per_batch: int | None = None,
                     lateness_days: int = LATENESS_DAYS) -> StreamingQuery:
    """Keep the totals table current from a folder whose files arrive in load order."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def replace_changed(changed: DataFrame, _: int) -> None:
        # The totals are read more than once, the state only here.
        replace_slice(changed.checkpoint(eager=True), totals, ["date_diff"], ["country_id", "date_diff"])

    writer = (running_totals(reader.parquet(source_dir), lateness_days).writeStream.outputMode("update")
              .foreachBatch(replace_changed).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def read_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The totals table; empty before the first row has been counted."""
    return read_if_exists(spark, totals, spark.createDataFrame([], TOTALS).schema)


def away_daily_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the daily away counts once over the file(s) present and return the totals."""
    from tidemart.session import workspace

    root = root or workspace(spark, "away_daily")
    schema = read_table(spark, base_dir, "session_away").schema
    q = start_away_daily(spark, stream_path(base_dir, "session_away"), f"{root}/totals", f"{root}/_checkpoint", schema, available_now=True)
    q.awaitTermination()
    return read_totals(spark, f"{root}/totals")
