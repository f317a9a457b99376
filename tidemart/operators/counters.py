"""Monotone counters sampled over time: increases with reset handling.

A monitoring counter only grows until its process restarts and it
starts again from zero. The increase between two samples is their
difference, or the new value itself when the value dropped (a reset).
Samples are split into time buckets so the per-sample window runs over
small partitions even when one series holds most samples; the
increases across bucket edges are then taken from the first and last
sample of each bucket, a window over one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _step(value: Column, previous: Column) -> Column:
    return F.when(previous.isNull(), F.lit(0.0)).when(value >= previous, value - previous).otherwise(value)


def counter_increase(samples: DataFrame, series: Sequence[str], ts_col: str = "ts", value_col: str = "value",
                     offset_hours: int = 0, bucket: str = "hour") -> DataFrame:
    """Total increase of each counter series per local day (``ts`` shifted by ``offset_hours``).

    The first sample of a series has no predecessor and adds nothing;
    samples with a NULL value are ignored. Buckets never straddle local
    midnight, and an increase across a bucket edge counts on the later
    bucket's day.
    """
    keys = list(series)
    local = F.col(ts_col) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    s = samples.where(F.col(value_col).isNotNull()).select(
        *keys, F.col(ts_col).alias("_ts"), F.col(value_col).cast("double").alias("_v"),
        F.date_trunc(bucket, local).alias("_bucket"))
    inner = Window.partitionBy(*keys, "_bucket").orderBy("_ts", "_v")
    s = s.withColumn("_inc", _step(F.col("_v"), F.lag("_v").over(inner)))
    per_bucket = s.groupBy(*keys, "_bucket").agg(
        F.sum("_inc").alias("_inside"), F.min_by("_v", F.struct("_ts", "_v")).alias("_first"),
        F.max_by("_v", F.struct("_ts", "_v")).alias("_last"))
    edges = Window.partitionBy(*keys).orderBy("_bucket")
    per_bucket = per_bucket.withColumn("_edge", _step(F.col("_first"), F.lag("_last").over(edges)))
    return per_bucket.groupBy(*keys, F.to_date("_bucket").alias("day")).agg(
        (F.sum("_inside") + F.sum("_edge")).alias("increase"))
