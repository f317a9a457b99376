"""Affiliate partner reports: target-action conversions per partner sub-source.

The partner's daily statistics come one row per (partner, day,
sub-source, target action); the report puts two target actions side by
side, with conversion rates and the partner's benchmark counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The two target actions of the report, with the column prefix each gets.
TARGET_ACTIONS = [("Apply", "a"), ("Click apply", "ca")]
# Sub-source label of the per-day subtotal rows the source already carries.
SUBTOTAL_LABEL = "Total by date"
UNDEFINED_SUB_SOURCE = "undefined"
MEASURES = ["click_cnt", "conversion_cnt", "conversion_rate", "benchmark_click_cnt", "benchmark_conversion_cnt"]


def conversion_report(stats: DataFrame, actions: Sequence[tuple[str, str]] = TARGET_ACTIONS) -> DataFrame:
    """Per (partner, date, sub_source): clicks, conversions, rate (percent, 2 dp) and benchmarks of each action.

    Subtotal rows are dropped; a missing sub-source is reported as
    ``undefined``; a side without rows shows zeros.
    """
    keep = stats.where(~F.coalesce(F.col("sub_source") == SUBTOTAL_LABEL, F.lit(False)))
    base = keep.groupBy("partner", F.to_date("date").alias("date"),
                        F.coalesce(F.col("sub_source"), F.lit(UNDEFINED_SUB_SOURCE)).alias("sub_source"),
                        "target_action").agg(
        F.sum("click_cnt").alias("click_cnt"), F.sum("conversion_cnt").alias("conversion_cnt"),
        F.sum("benchmark_click_cnt").alias("benchmark_click_cnt"),
        F.sum("benchmark_conversion_cnt").alias("benchmark_conversion_cnt"))
    base = base.withColumn("conversion_rate", F.when(F.col("click_cnt") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("conversion_cnt") / F.col("click_cnt"), 4) * 100))
    keys = ["partner", "date", "sub_source"]
    out = None
    for action, prefix in actions:
        side = base.where(F.col("target_action") == action).select(
            *keys, *[F.col(m).alias(f"{prefix}_{m}") for m in MEASURES])
        out = side if out is None else out.join(side, keys, "full")
    measure_cols = [c for c in out.columns if c not in keys]
    return out.fillna(0, subset=measure_cols).select(*keys, *measure_cols)
