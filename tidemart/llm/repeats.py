"""Removal of long byte strings that occur more than once in a corpus.

A string of 400 bytes is repeated if it also starts anywhere else. Such
strings share every prefix and suffix, so groups of equal content are refined
in three steps, each looking only at what the step before left undecided:

1. Each string is tied to its anchor, the 32 bytes inside it with the least
   hash. Neighbouring strings with one anchor form a region. Regions whose
   anchor occurs once hold nothing repeated; equal regions are repeated whole.
2. The other regions are cut into nodes of 16 neighbouring strings. Nothing in
   a node is repeated unless the 385 bytes common to its strings are.
3. The strings of the remaining nodes are compared one by one, by the common
   bytes and the few beside them.

The work grows with the length of the texts, whatever the number of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.corpus import Scratch, python_ready, stored, text_of
from tidemart.llm.grams import mix, powers

LENGTH = 400
ANCHOR = 32
NODE = 16

#: Start places handled at once; longer texts are cut into overlapping pieces.
PIECE = 1 << 19
_SPAN = LENGTH - ANCHOR + 1
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODE = np.random.default_rng(20240202).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOW = np.uint64((1 << 32) - 1)


class Buffer:
    """Pieces of several texts side by side, with hashes of any part in constant time."""

    def __init__(self) -> None:
        self._parts: list[bytes] = [bytes(NODE)]
        self.size = NODE
        self.owner: list[int] = []
        self.base: list[int] = []  # place in the text of the piece's first start
        self.start: list[int] = []  # and in the buffer
        self.count: list[int] = []

    def add(self, owner: int, text: bytes, base: int, count: int) -> None:
        """A piece with ``count`` start places from ``base`` on, and the bytes around them."""
        lead = min(NODE, base)
        part = text[base - lead:base + count + 2 * LENGTH + NODE]
        self.owner.append(owner)
        self.base.append(base)
        self.start.append(self.size + lead)
        self.count.append(count)
        self._parts.append(part + bytes(NODE))
        self.size += len(part) + NODE

    def finish(self) -> "Buffer":
        self.data = np.frombuffer(b"".join(self._parts) + bytes(2 * LENGTH), dtype=np.uint8)
        self._sum = np.concatenate([[np.uint64(0)], np.cumsum(_CODE[self.data] * powers(_BASE, len(self.data)), dtype=np.uint64)])
        self._back = powers(_INVERSE, len(self.data))
        return self

    def hash(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``first`` up to ``last``."""
        return (self._sum[last] - self._sum[first]) * self._back[first]


def _buffers(texts: list[bytes], size: int) -> Iterator[Buffer]:
    buffer = Buffer()
    for i, text in enumerate(texts):
        places = len(text) - LENGTH + 1
        for base in range(0, places, size):
            buffer.add(i, text, base, min(size, places - base))
            if buffer.size >= size:
                yield buffer.finish()
                buffer = Buffer()
    if buffer.owner:
        yield buffer.finish()


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    count = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1:width - 1 + count])


def _regions(buffer: Buffer) -> pd.DataFrame:
    """Runs of neighbouring strings with the same anchor."""
    places = np.arange(len(buffer.data) - ANCHOR + 1)
    grams = mix(buffer.hash(places, places + ANCHOR))
    # The later of equal anchors wins, wherever the string stands.
    least = _sliding_minimum((grams & ~_LOW) | (_LOW - places.astype(np.uint64)), _SPAN)
    counts = np.array(buffer.count)
    piece = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.array(buffer.start)[piece] + inside
    anchor = (_LOW - (least[start] & _LOW)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])]))
    size = np.diff(np.concatenate([first, [len(piece)]]))
    begin, anchor = start[first], anchor[first]
    shape = (anchor - begin) * 512 + size
    return pd.DataFrame({
        "_doc": np.array(buffer.owner)[piece[first]], "_first": np.array(buffer.base)[piece[first]] + inside[first],
        "_size": size, "_back": anchor - begin, "_anchor": grams[anchor].astype(np.int64),
        "_content": mix(buffer.hash(begin, begin + size - 1 + LENGTH) + shape.astype(np.uint64) * _BASE).astype(np.int64)})


def _nodes(buffer: Buffer, rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes of the given regions of a buffer (``_piece`` tells whose they are)."""
    piece = rows["_piece"].to_numpy()
    shift = np.array(buffer.start)[piece] - np.array(buffer.base)[piece]
    begin, size = rows["_first"].to_numpy() + shift, rows["_size"].to_numpy()
    anchor = begin + rows["_back"].to_numpy()
    low, high = (anchor - begin - size + 1) // NODE, (anchor - begin) // NODE
    many = high - low + 1
    of = np.repeat(np.arange(len(rows)), many)
    number = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many)
    last = anchor[of] - NODE * number
    first = last - NODE + 1
    beside = np.concatenate([np.arange(NODE - 1), LENGTH + np.arange(NODE - 1)])
    edges = buffer.data[first[:, None] + beside].tobytes()
    width = len(beside)
    return pd.DataFrame({
        "_doc": rows["_doc"].to_numpy()[of], "_start": first - shift[of], "_number": number,
        "_from": np.maximum(begin[of] - first, 0), "_to": np.minimum(begin[of] + size[of] - 1 - first, NODE - 1),
        "_core": buffer.hash(last, first + LENGTH).astype(np.int64), "_anchor": rows["_anchor"].to_numpy()[of],
        "_edges": [edges[i:i + width] for i in range(0, len(edges), width)]})


def _find_regions(texts: DataFrame, piece: int) -> DataFrame:
    def regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["_id"].to_numpy()
            for buffer in _buffers([t.encode() for t in batch["_text"]], piece):
                found = _regions(buffer)
                yield found.assign(_doc=ids[found["_doc"]])

    return texts.mapInPandas(regions, "_doc long, _first long, _size int, _back int, _anchor long, _content long")


def _find_nodes(texts: DataFrame, regions: DataFrame, piece: int) -> DataFrame:
    lists = regions.groupBy("_doc").agg(F.collect_list(F.struct("_first", "_size", "_back", "_anchor")).alias("_regions"))

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["_id"].to_numpy()
            wanted = [pd.DataFrame(list(r)).sort_values("_first") for r in batch["_regions"]]
            for buffer in _buffers([t.encode() for t in batch["_text"]], piece):
                parts = []
                for number, (owner, base, count) in enumerate(zip(buffer.owner, buffer.base, buffer.count, strict=True)):
                    a, b = np.searchsorted(wanted[owner]["_first"], [base, base + count])
                    parts.append(wanted[owner].iloc[a:b].assign(_doc=ids[owner], _piece=number))
                yield _nodes(buffer, pd.concat(parts, ignore_index=True))

    return texts.join(lists, F.col("_id") == F.col("_doc")).select("_id", "_text", "_regions").mapInPandas(
        nodes, "_doc long, _start long, _number int, _from int, _to int, _core long, _anchor long, _edges binary")


def repeated_starts(texts: DataFrame, piece: int = PIECE) -> DataFrame:
    """(document, first, last): runs of places where a repeated string starts; ``texts`` has ``_id`` and ``_text``."""
    scratch = Scratch(texts.sparkSession)
    # Tables to join with are written first: a join between two plain exchanges can split a frequent key.
    regions = scratch.stored(_find_regions(texts, piece), "regions")
    anchors = scratch.stored(regions.groupBy("_anchor").agg(
        F.count(F.lit(1)).alias("_n"), (F.min("_content") != F.max("_content")).alias("_mixed")).where("_n > 1")
        .selectExpr("~_anchor as _key", "_mixed"), "anchors")
    # Joined by another value than the groups below, which are therefore summed up before they are shuffled.
    shared = regions.join(anchors, F.bitwise_not("_anchor") == F.col("_key")).drop("_key")
    contents = scratch.stored(shared.where("_mixed").groupBy("_anchor", "_content").agg(
        F.count(F.lit(1)).alias("_copies"), F.min(F.struct("_doc", "_first", "_size", "_back")).alias("_one")), "region-contents")
    whole = shared.where("not _mixed").unionByName(
        shared.where("_mixed").join(contents.where("_copies > 1").select("_anchor", "_content"), ["_anchor", "_content"], "left_semi"))
    # One region stands for all equal ones: they are repeated themselves, but others may share a part with them.
    nodes = scratch.stored(_find_nodes(texts, contents.select("_one.*", "_anchor"), piece), "nodes")
    core = ["_anchor", "_number", "_core"]
    same = [*core, "_from", "_to", "_edges"]
    # Equal nodes are repeated whole, and one of them stands for all in the last comparison.
    distinct = scratch.stored(nodes.groupBy(*same).agg(F.count(F.lit(1)).alias("_copies"), F.min("_doc").alias("_doc"),
                                               F.min("_start").alias("_start")), "distinct-nodes")
    equal = nodes.join(distinct.where("_copies > 1").select(*same), same, "left_semi")
    cores = scratch.stored(distinct.groupBy(*core).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "cores")
    strings = scratch.stored(distinct.join(cores, core, "left_semi").withColumn("_at", F.explode(F.sequence("_from", "_to"))).select(
        *core, "_at", F.expr(f"substring(_edges, _at + 1, {NODE - 1})").alias("_beside"),
        "_doc", (F.col("_start") + F.col("_at")).alias("_first"), (F.col("_copies") == 1).alias("_alone")), "strings")
    text = [*core, "_at", "_beside"]
    again = scratch.stored(strings.groupBy(*text).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "repeated-strings")
    single = strings.where("_alone").join(again, text, "left_semi")
    found = (whole.selectExpr("_doc", "_first", "_first + _size - 1 as _last")
             .unionByName(equal.selectExpr("_doc", "_start + _from as _first", "_start + _to as _last"))
             .unionByName(single.selectExpr("_doc", "_first", "_first as _last")))
    found = stored(found, "repeated-starts")
    scratch.clear()
    return found


def _spans(starts: np.ndarray, size: int) -> np.ndarray:
    """Removed byte ranges (first, end), joined where they touch, from runs of start places."""
    starts = starts[np.argsort(starts[:, 0], kind="stable")]
    first, end = starts[:, 0], np.minimum(np.maximum.accumulate(starts[:, 1]) + LENGTH, size)
    new = np.concatenate([[True], first[1:] > end[:-1]])
    return np.stack([first[new], end[np.concatenate([new[1:], [True]])]], axis=1)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", piece: int = PIECE) -> DataFrame:
    """(id, ``n_bytes``, ``n_removed``, ``spans``, ``kept``, ``kept_sha256``) for every row of ``docs``.

    ``spans`` are the removed ranges of UTF-8 bytes and ``kept`` is the rest
    (binary, as a range may cut a character). Null texts count as empty;
    texts under 400 bytes and rows without an id lose nothing. Ids must be
    unique: of rows that share an id, all lose the ranges found in any.
    """
    texts = python_ready(docs.select(F.col(id_col).cast("long").alias("_id"), text_of(text_col).alias("_text")))
    long = texts.where(F.col("_id").isNotNull() & (F.octet_length("_text") >= LENGTH))
    starts = repeated_starts(long, piece).groupBy("_doc").agg(F.collect_list(F.array("_first", "_last")).alias("_starts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch["_id"], batch["_text"], batch["_starts"], strict=True):
                data = text.encode()
                spans = _spans(np.array(list(runs)), len(data)).tolist() if runs is not None else []
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc, len(data), len(data) - len(kept), spans, kept,
                             hashlib.sha256(kept).hexdigest()))
                if len(rows) == 500:
                    yield _result(rows)
                    rows = []
            yield _result(rows)

    def _result(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["_id", "n_bytes", "n_removed", "spans", "kept", "kept_sha256"])

    return texts.join(starts, F.col("_id") == F.col("_doc"), "left").select(F.col("_id").cast("string"), "_text", "_starts").mapInPandas(
        cut, "_id string, n_bytes long, n_removed long, spans array<array<long>>, kept binary, kept_sha256 string").select(
        F.col("_id").cast("long").alias(id_col), "n_bytes", "n_removed", "spans", "kept", "kept_sha256")
