"""Interleaving of sources to target weights by proportionate fair scheduling.

Each source is cut into blocks of equal size. Block i of a source with
weight w may not start before slot i / w and must be done by (i + 1) / w;
serving the earliest deadline among the released blocks keeps every source
within one block of its target share at any time. Every block of the corpus
gets its slot in this way, so no rounding adds up. No document is dropped or
repeated: when a source ends, its slots stay empty and the others go on.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemart.llm.corpus import Scratch, stored, text_of

BLOCK_CHARS = 100_000

#: Blocks of a schedule; in a larger corpus the blocks grow. Also the largest number of sources.
MAX_BLOCKS = 1_000_000

#: Rows that one task puts in order; a source of any size is split into so many parts.
PART_ROWS = 5_000


def fair_schedule(weights: Mapping, blocks: Mapping) -> list[tuple]:
    """(source, number of its block, slot) for all ``blocks`` of the sources, by earliest deadline among released blocks."""
    if any(not w > 0 or math.isinf(w) for w in weights.values()):
        raise ValueError("weights must be positive")
    # Whole numbers in the same proportion keep release times and deadlines exact.
    exact = {s: Fraction(weights[s]) for s in blocks}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    shares = {s: int(w * scale) for s, w in exact.items()}
    whole, out, slot = sum(shares.values()), [], 0
    waiting = [(0, n, s, 0) for n, s in enumerate(blocks) if blocks[s]]
    heapq.heapify(waiting)
    ready: list[tuple] = []
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, n, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * whole // shares[s]), n, s, i))
        _, n, s, i = heapq.heappop(ready)
        out.append((s, i, slot))
        slot += 1
        if i + 1 < blocks[s]:
            heapq.heappush(waiting, ((i + 1) * whole // shares[s], n, s, i + 1))
    return out


def mix_sources(docs: DataFrame, weights: Mapping | None = None, power: float = 0.5, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(id, source, block, slot, place) for every row: sort by slot and place to read the mix.

    ``weights`` maps sources to target weights; by default they follow the
    given power of the sources' characters: 1 keeps the shares, 0 makes them
    equal. Within a source the order is a hash of the id. Rows without a
    source are a source of their own, named by null; a source without a
    weight is an error. Empty texts count as one character. Rows that share
    an id keep an order of their own.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    size = F.greatest(F.length(text_of(text_col)), F.lit(1)).cast("long")
    sized = scratch.stored(docs.select(F.col(id_col).alias("_id"), F.col(source_col).cast("string").alias("_source"),
                                       size.alias("_size"), F.xxhash64(F.lit("mix"), id_col).alias("_order")), "mix-sizes")
    rows = sized.groupBy("_source").agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("rows")).limit(MAX_BLOCKS + 1).collect()
    sizes = {r["_source"]: r["size"] for r in sorted(rows, key=lambda r: (r["_source"] is None, r["_source"]))}
    if len(sizes) > MAX_BLOCKS:
        raise ValueError(f"more than {MAX_BLOCKS} sources")
    weights = {s: float(n) ** power for s, n in sizes.items()} if weights is None else weights
    if missing := [s for s in sizes if s not in weights]:
        raise ValueError(f"a source has no weight: {missing[0]}")
    block_chars = max(block_chars, -(-sum(sizes.values()) // MAX_BLOCKS))
    numbers = {s: i for i, s in enumerate(sizes)}
    slots = fair_schedule(weights, {s: -(-n // block_chars) for s, n in sizes.items()})
    schedule = spark.createDataFrame(pd.DataFrame([(numbers[s], i, t) for s, i, t in slots], columns=["_n", "block", "slot"], dtype="int64"),
                                     "_n long, block long, slot long")
    known = spark.createDataFrame([(s, i) for s, i in numbers.items()], "_name string, _number long")
    parts = max(1, math.ceil(sum(r["rows"] for r in rows) / PART_ROWS))
    dealt = sized.withColumn("_part", F.expr(f"cast((cast(_order as double) / 18446744073709551616D + 0.5D) * {parts} as int)"))
    before = W.partitionBy("_source").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = (dealt.groupBy("_source", "_part").agg(F.sum("_size").alias("_sum"))
              .select(F.col("_source").alias("_s"), F.col("_part").alias("_p"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = W.partitionBy("_source", "_part").orderBy("_order", "_id", "_size").rowsBetween(W.unboundedPreceding, -1)
    placed = (dealt.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0)))
              .join(starts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
              .withColumn("place", F.col("_start") + F.col("_before"))
              .withColumn("block", F.expr(f"place div {int(block_chars)}"))
              .join(F.broadcast(known), F.col("_source").eqNullSafe(F.col("_name"))))
    timed = placed.join(F.broadcast(schedule), (F.col("_number") == F.col("_n")) & (placed["block"] == schedule["block"]))
    result = stored(timed.select(F.col("_id").alias(id_col), F.col("_source").alias(source_col), placed["block"], "slot", "place"), "mix")
    scratch.clear()
    return result


def in_mix_order(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` sorted by their place in the mix; written out, the files follow that order."""
    first = mixed.groupBy(F.col(id_col).alias("id")).agg(F.min(F.struct("slot", "place")).alias("at"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return (rows.join(first, F.col("row")[id_col].eqNullSafe(F.col("id"))).repartitionByRange("at.slot", "at.place")
            .sortWithinPartitions("at.slot", "at.place").select("row.*"))
