"""Placement of documents on shards by a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its
own (a start and a step derived from its name). The shards take turns, each
claiming its next free slot, until the table is full. A document hashes to
a slot, so placing it is one lookup in a broadcast table; when a shard is
added or removed, few other documents move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table: a prime, well above 100 times the number of shards for an even load.
TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def slot_owners(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot the number of the shard that claimed it."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be named, each once")
    if not _is_prime(table_size) or table_size < len(shards):
        raise ValueError("the table size must be a prime not below the number of shards")
    digests = [hashlib.sha256(str(s).encode()).digest() for s in shards]
    slot = [int.from_bytes(d[:8], "big") % table_size for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (table_size - 1) + 1 for d in digests]
    owner, free = [-1] * table_size, table_size
    while free:
        for s in range(len(shards)):
            while owner[slot[s]] >= 0:
                slot[s] = (slot[s] + step[s]) % table_size
            owner[slot[s]] = s
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """(slot, shard): one row for each slot."""
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, table_size)))), ",")
    names = F.array(*[F.lit(str(s)) for s in shards])
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "_owner"))
            .select("slot", F.get(names, F.col("_owner").cast("int")).alias("shard")))


def assign_shards(docs: DataFrame, shards: Sequence[str], id_col: str = "doc_id", table_size: int = TABLE_SIZE) -> DataFrame:
    """(id, slot, shard) for every row of ``docs``.

    Equal ids share a shard; null ids hash like any other value. The
    lookup table has ``table_size`` short rows, so broadcasting it is safe
    at any size of ``docs``, which are neither shuffled nor collected.
    """
    placed = docs.select(id_col, F.pmod(F.xxhash64(id_col), F.lit(table_size)).cast("int").alias("slot"))
    return placed.join(F.broadcast(lookup_table(docs.sparkSession, shards, table_size)), "slot").select(id_col, "slot", "shard")
