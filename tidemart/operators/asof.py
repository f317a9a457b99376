"""Nearest-in-time matching between two event logs.

Spark has no as-of join in the DataFrame API. Both operators here turn
the time tolerance into an equi-join: each row gets the tolerance-wide
time buckets it can match, so the join key is (match keys, bucket) and
a key shared by many rows (a busy project behind one masked IP block)
is still split across tasks by time. Candidate pairs are bounded by the
tolerance, never all pairs of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _micros(c: str):
    return F.unix_micros(F.col(c).cast("timestamp"))


def candidate_pairs(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str,
                    tolerance_s: float) -> DataFrame:
    """All (left, right) pairs with equal ``by`` keys and |right - left| <= tolerance.

    Returns left columns, right columns (prefixed ``r_`` where names
    clash) and ``delta_seconds`` = right time - left time.
    """
    width = int(max(tolerance_s, 1) * 1_000_000)
    lb = left.withColumn("_lt", _micros(left_on)).withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("_lt") / width) - 1, F.floor(F.col("_lt") / width) + 1)))
    rcols = [c for c in right.columns if c not in by]
    rren = right.select(*by, *[F.col(c).alias(f"r_{c}" if c in left.columns else c) for c in rcols])
    ron = f"r_{right_on}" if right_on in left.columns else right_on
    rb = rren.withColumn("_rt", _micros(ron)).withColumn("_bucket", F.floor(F.col("_rt") / width))
    pairs = lb.join(rb, list(by) + ["_bucket"], "inner")
    delta = (F.col("_rt") - F.col("_lt"))
    pairs = pairs.where(F.abs(delta) <= int(tolerance_s * 1_000_000))
    return pairs.withColumn("delta_seconds", delta / 1e6).drop("_bucket", "_lt", "_rt")


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str,
              left_id: Sequence[str], right_id: str, tolerance_s: float = 60.0) -> DataFrame:
    """Each left row with its nearest right row within the tolerance (inclusive).

    Ties on distance go to the earlier right time, then the smaller right
    id. Left rows without a candidate keep NULL right columns and a NULL
    ``delta_seconds``. The pick is a grouped min over a struct, keyed by
    the left id, so no window has to hold a whole match key.
    """
    pairs = candidate_pairs(left, right, by, left_on, right_on, tolerance_s)
    ron = f"r_{right_on}" if right_on in left.columns else right_on
    rid = f"r_{right_id}" if right_id in left.columns else right_id
    best = (pairs.groupBy(*left_id).agg(F.min(F.struct(
        F.abs(F.col("delta_seconds")).alias("dist"), F.col(ron).alias("rt"), F.col(rid).alias("rid"),
        F.col("delta_seconds").alias("delta"))).alias("_best"))
        .select(*left_id, F.col("_best.rid").alias(rid), F.col("_best.delta").alias("delta_seconds"),
                F.col("_best.dist").alias("_dist")))
    return left.join(best, list(left_id), "left")


def match_one_to_one(matched: DataFrame, right_id: str, dist_col: str = "_dist") -> DataFrame:
    """Keep a right row only with the left row strictly closest to it.

    ``matched`` is the output of :func:`asof_join`. Among the left rows
    that picked the same right row, the unique closest keeps it; when
    several are equally close, all lose it. Losers stay, unmatched, with
    no second choice.
    """
    # Claimants per (right row, distance), then the smallest distance with its
    # claimant count: two partial-aggregated shuffles, no window.
    per_distance = (matched.where(F.col(right_id).isNotNull())
                    .groupBy(right_id, dist_col).agg(F.count(F.lit(1)).alias("_n")))
    winners = (per_distance.groupBy(right_id).agg(F.min(F.struct(F.col(dist_col).alias("d"), F.col("_n").alias("n"))).alias("_b"))
               .where(F.col("_b.n") == 1).select(right_id, F.col("_b.d").alias("_min")))
    out = matched.join(winners, [right_id], "left")
    keep = F.col("_min").isNotNull() & (F.col(dist_col) == F.col("_min"))
    return (out.withColumn(right_id, F.when(keep, F.col(right_id)))
            .withColumn("delta_seconds", F.when(keep, F.col("delta_seconds")))
            .drop("_min", dist_col))
