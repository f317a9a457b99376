"""Token ids of a corpus as binary blocks with compressed document boundaries.

The ids of all documents follow one another in order, each document closed
by an end id. They are stored in blocks, one row of a Parquet folder each, so
Spark's own commit protects the files and any file system can hold them:

    shard, block   place of the block in the corpus
    doc_ids        ids of its documents in order
    boundaries     Elias-Fano code of the end of each document in the block
    width, ids     bytes of an id (2 or 4), and the ids in little-endian order
    n_tokens       how many ids the block holds
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemart.llm.corpus import python_ready, small_side, text_of
from tidemart.llm.elias_fano import Boundaries, encode
from tidemart.llm.text_ids import text_encoder

#: A block is closed once it has so many ids; a longer document fills a block of its own.
BLOCK_TOKENS = 1 << 18

_BLOCK = "shard int, block int, doc_ids array<long>, boundaries binary, width int, ids binary, n_tokens long"
_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("boundaries", pa.binary()),
                    ("width", pa.int32()), ("ids", pa.binary()), ("n_tokens", pa.int64())])


def _block(shard: int, number: int, ids: list, coded: list[np.ndarray]) -> pa.RecordBatch:
    data = np.concatenate(coded)
    width = 2 if data.max() < 1 << 16 else 4
    ends = np.cumsum([len(c) for c in coded])
    row = {"shard": shard, "block": number, "doc_ids": ids, "boundaries": encode(ends), "width": width,
           "ids": data.astype(f"<u{width}").tobytes(), "n_tokens": len(data)}
    return pa.RecordBatch.from_pylist([row], _ARROW)


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", order: list[Column] | None = None) -> None:
    """Encode every text and write the blocks to ``path``.

    Documents are range-partitioned by ``order`` (the id by default), and
    each partition becomes a shard of consecutive documents. Null texts
    count as empty and hold only the end id. Rows that share an id are all
    written, null ids first.
    """
    by = order or [F.col(id_col)]
    keys = [f"_key{i}" for i in range(len(by))]
    ranged = (docs.select(F.col(id_col).cast("long").alias("_id"), text_of(text_col).alias("_text"),
                          *[c.alias(k) for c, k in zip(by, keys, strict=True)])
              .repartitionByRange(*keys).sortWithinPartitions(*keys, "_id", "_text")
              .select(F.spark_partition_id().alias("_shard"), "_id", "_text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, number = text_encoder(tokenizer_json), np.array([end_id], dtype="<u4").tobytes(), 0
        shard, ids, coded, size = 0, [], [], 0
        for batch in batches:
            for shard, doc, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids.append(doc)
                coded.append(np.frombuffer(encoder.encode(text) + end, dtype="<u4"))
                size += len(coded[-1])
                if size >= BLOCK_TOKENS:
                    yield _block(shard, number, ids, coded)
                    number, ids, coded, size = number + 1, [], [], 0
        if ids:
            yield _block(shard, number, ids, coded)

    python_ready(ranged).mapInArrow(blocks, _BLOCK).write.parquet(path)


def block_starts(stored: DataFrame) -> DataFrame:
    """(shard, block, first): ids before each block. Only one row for each shard meets in one task."""
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("_sum"))
    before = totals.select("shard", F.coalesce(F.sum("_sum").over(
        W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("_shard_first"))
    inside = F.sum("n_tokens").over(W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, -1))
    return (stored.select("shard", "block", F.coalesce(inside, F.lit(0)).alias("_inside")).join(before, "shard")
            .select("shard", "block", (F.col("_shard_first") + F.col("_inside")).alias("first")))


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row for each stored document: id, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the document's ids as 32-bit little-endian integers, end id included.
    """
    stored = spark.read.schema(_BLOCK).parquet(path)
    located = stored.join(small_side(block_starts(stored)), ["shard", "block"])

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = Boundaries(row.boundaries).all().astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                data = np.frombuffer(row.ids, dtype=f"<u{row.width}").astype("<u4")
                yield pd.DataFrame({
                    id_col: pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], dtype="Int64"),
                    "start": row.first + starts, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(data[a:b]) for a, b in zip(starts, ends, strict=True)]})

    return python_ready(located).mapInPandas(documents, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")


def read_ids(row, i: int) -> np.ndarray:
    """Ids of the i-th document of one stored block, found through its boundaries alone."""
    ends = Boundaries(row["boundaries"])
    start, end = ends.select(i - 1) if i else 0, ends.select(i)
    return np.frombuffer(row["ids"], dtype=f"<u{row['width']}", count=end - start, offset=start * row["width"])
