"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when they are identical after each run of white space is
replaced by one space. A first scan notes the length and a prefix hash of
every text; only texts that share both with another one are hashed whole
in a second scan. That scan recognises them by a bitmap of fixed size, so
no text is ever shuffled; a false positive of the bitmap costs one hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.corpus import Scratch, stored, text_of

PREFIX_CHARS = 256

#: Bits of the candidate bitmap: 4,096 rows of 4 KB, 16 MB at most.
BITMAP_BITS = 1 << 27


def single_spaced(text: Column) -> Column:
    """Each run of white space becomes one space (single spaces need no replacement)."""
    return F.regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " ")


def _repeated_prefixes(keys: DataFrame) -> DataFrame:
    """(length, prefix hash) pairs of more than one text, looked for among repeated lengths only."""
    # Counting both first lets hundreds of copies of one text shrink to a row before they meet.
    prefixes = keys.groupBy("_len", "_prefix").agg(F.count(F.lit(1)).alias("_n"))
    lengths = prefixes.groupBy("_len").agg(F.sum("_n").alias("_total")).where("_total > 1").select("_len")
    return prefixes.join(lengths, "_len", "left_semi").where("_n > 1")


def _bitmap_index() -> Column:
    return F.pmod(F.xxhash64("_len", "_prefix"), F.lit(BITMAP_BITS)) + 1


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_col: str | None = None) -> DataFrame:
    """For every row of ``docs``: its id, ``keep_id`` and ``group_size``.

    ``keep_id`` is the smallest id among the rows of equal text, itself
    for a unique text. Null texts count as empty. Rows that share an id
    share its fate; null ids are kept only when no other id holds the text
    (``keep_id`` is then null). An empty table gives an empty result.
    ``digest_col`` names one more column for the SHA-256 (lowercase hex) of
    each row's text after white space is unified.
    """
    scratch = Scratch(docs.sparkSession)
    text = single_spaced(text_of(text_col))
    shaped = docs.select(F.col(id_col).alias("_id"), text.alias("_text")).select(
        "*", F.length("_text").alias("_len"), F.xxhash64(F.substring("_text", 1, PREFIX_CHARS)).alias("_prefix"))
    index = _bitmap_index()
    candidates = (_repeated_prefixes(scratch.stored(shaped.select("_len", "_prefix"), "text-lengths"))
                  .groupBy(F.bitmap_bucket_number(index).alias("_bucket"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position(index)).alias("_bits")))
    position = F.bitmap_bit_position(index)
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_position div 8 as int) + 1, 1)")), 16, 10).cast("int")
    is_candidate = F.coalesce(F.expr("shiftright(_byte, cast(_position % 8 as int)) & 1") == 1, F.lit(False))
    hashed = (shaped.withColumns({"_bucket": F.bitmap_bucket_number(index), "_position": position})
              .join(F.broadcast(candidates), "_bucket", "left").withColumn("_byte", byte)
              .select("_id", F.when(is_candidate, F.sha2("_text", 256)).alias("_hash"),
                      *([F.sha2("_text", 256).alias("_digest")] if digest_col else [])))
    # A text that was not hashed is alone: a key of its own spares it the company of all other nulls.
    keyed = scratch.stored(hashed, "text-hashes").withColumn("_key", F.coalesce("_hash", F.concat(F.lit("#"), F.col("_id"))))
    # Written first, so that the join reads them as they are and can split the copies of one text among tasks.
    groups = scratch.stored(keyed.where("_hash is not null").groupBy("_key").agg(
        F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"), "text-groups")
    result = keyed.join(groups, "_key", "left").select(
        F.col("_id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        *([F.col("_digest").alias(digest_col)] if digest_col else []))
    result = stored(result, "duplicate-groups")
    scratch.clear()
    return result
