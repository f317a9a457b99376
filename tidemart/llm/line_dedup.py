"""Removal of lines that many documents repeat, decided on hashes instead of text.

Lines are compared without surrounding white space and without ASCII case.
Their hashes are range-partitioned and sorted by document and position, so
one pass over each partition meets the holders of a line in order and sees
the first of them, which keeps it. What leaves the operator is a bitmap per
document, compressed by leaving out every word of 64 lines that all stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemart.llm.corpus import WHITE_SPACE, Scratch, stored, text_of

MIN_CHARS = 20
MIN_DOCS = 3

#: A line with at least this part of what a task gets of all (sampled) lines takes the path for frequent lines.
FREQUENT_PART = 0.2
FREQUENT_SAMPLE = 0.02

#: Bitmaps of at most so many 64-bit words in all are sent to every task (32 MB).
BROADCAST_WORDS = 1 << 22

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without surrounding white space, A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() is fast but also changes other alphabets, so it serves pure ASCII lines only.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _occurrences(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(document, position, 128-bit hash) of every line long enough to count."""
    lines = docs.select(F.col(id_col).alias("_id"), F.posexplode(F.split(text_of(text_col), "\n")).alias("_pos", "_line"))
    keyed = lines.select("_id", "_pos", line_key(F.col("_line")).alias("_key")).where(F.char_length("_key") >= min_chars)
    return keyed.select("_id", "_pos", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(1), "_key").alias("_h2"))


def _frequent(lines: DataFrame) -> list[int]:
    """Hashes of lines so frequent that one task should not sort all their occurrences.

    The sample decides only which path a line takes; both give the same result.
    """
    sample = lines.sample(FREQUENT_SAMPLE, seed=1).groupBy("_h1").agg(F.count(F.lit(1)).alias("_n"))
    total = sample.agg(F.sum("_n")).first()[0] or 0
    least = max(10, total * FREQUENT_PART / int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return [r[0] for r in sample.where(F.col("_n") >= least).select("_h1").collect()]


def dropped_lines(lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(document, position) of all lines held by ``min_docs`` documents or more, outside the largest id holding it."""
    frequent = F.col("_h1").isin(_frequent(lines))
    holder = W.partitionBy("_h1", "_h2")
    by_document = holder.orderBy(F.col("_id").desc())
    ranged = (lines.where(~frequent).repartitionByRange("_h1", "_h2")
              .sortWithinPartitions("_h1", "_h2", F.col("_id").desc(), "_pos"))
    rare = (ranged.withColumn("_rank", F.dense_rank().over(by_document)).withColumn("_docs", F.max("_rank").over(holder))
            .where((F.col("_docs") >= min_docs) & (F.col("_rank") > 1)))
    # Frequent lines are summed up before the shuffle; their summary has few rows for each task.
    many = lines.where(frequent)
    summary = (many.groupBy("_h1", "_h2").agg(F.max("_id").alias("_keeper"), 
                                                   (F.count_distinct("_id") + F.max(F.col("_id").isNull().cast("int"))).alias("_docs"))
               .where(F.col("_docs") >= min_docs))
    common = many.join(F.broadcast(summary), ["_h1", "_h2"]).where(~F.col("_id").eqNullSafe(F.col("_keeper")))
    return rare.select("_id", "_pos").unionByName(common.select("_id", "_pos"))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                 min_docs: int = MIN_DOCS) -> DataFrame:
    """One row for each document that loses lines: id, ``n_dropped`` and ``bitmap``.

    ``bitmap`` lists (word, keep): bit i of ``keep`` tells whether line
    64 * word + i stays. Words not listed and documents without a row
    keep all lines. A line held by several documents stays wherever the
    largest id has it. Null texts are one empty line; lines under
    ``min_chars`` code points always stay. Rows without an id count as one
    document, but keep all their lines. Other ids must be unique, unless
    whole rows are repeated: those lose the same lines.
    """
    scratch = Scratch(docs.sparkSession)
    dropped = dropped_lines(scratch.stored(_occurrences(docs, id_col, text_col, min_chars), "line-hashes"), min_docs)
    words = (dropped.groupBy("_id", F.expr("_pos div 64").cast("int").alias("word"))
             .agg(F.expr("~bit_or(shiftleft(1L, _pos % 64))").alias("keep")))
    bitmaps = stored(words.groupBy(F.col("_id").alias(id_col)).agg(
        F.sum(F.bit_count(F.bitwise_not("keep"))).cast("long").alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", "keep"))).alias("bitmap")), "line-bitmaps")
    scratch.clear()
    return bitmaps


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the kept lines as text, plus ``n_lines`` (before dropping) and ``n_dropped``."""
    gaps_filled = F.expr("""flatten(zip_with(bitmap, concat(array(-1), slice(bitmap.word, 1, size(bitmap) - 1)),
        (b, before) -> concat(array_repeat(-1L, b.word - before - 1), array(b.keep))))""")
    dense = bitmaps.select(F.col(id_col).alias("_id"), F.col("n_dropped").alias("_dropped"), gaps_filled.alias("_keep"))
    # Bitmaps of a known small size go to the texts; otherwise both are shuffled.
    words = dense.agg(F.sum(F.size("_keep") + 4)).first()[0] or 0
    dense = F.broadcast(dense) if words <= BROADCAST_WORDS else dense.hint("merge")
    written = F.coalesce(F.col("_row")[text_col].cast("string"), F.lit(""))
    kept = F.filter(F.split(written, "\n"), lambda _, i: F.coalesce(
        F.call_function("shiftright", F.get("_keep", F.floor(i / 64).cast("int")), i % 64).bitwiseAND(F.lit(1)),
        F.lit(1)) == 1)
    # Each row travels as a whole, so its columns may have any name.
    rows = docs.select(F.struct(*docs.columns).alias("_row")).join(dense, F.col("_row")[id_col] == F.col("_id"), "left")
    return rows.select(
        F.col("_row").withField("n_lines", (F.length(written) - F.length(F.replace(written, F.lit("\n"), F.lit(""))) + 1).cast("long"))
        .withField("n_dropped", F.coalesce("_dropped", F.lit(0)).cast("long"))
        .withField(text_col, F.when(F.col("_keep").isNull(), written).otherwise(F.array_join(kept, "\n"))).alias("_row")).select("_row.*")
