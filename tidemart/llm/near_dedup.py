"""Near-duplicate texts: a similarity join of word-shingle sets along chosen paths.

Two texts are similar when the Jaccard similarity of their sets of five-word
shingles is at least 0.8. Texts with the same set form one copy class, which
takes part once. The classes are split by a sampled shingle, one of the set
chosen by a random order; similar sets choose the same one with a chance
equal to their similarity. Large buckets are split again by another sampled
shingle, small ones are compared set by set. Independent runs repeat this
until a pair at the threshold is missed no more often than the target allows.

A bucket that stays large is compared in pairs of blocks, each a task of its
own. Links are counted where they are found, in the first run that brings a
pair together, and never listed pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.components import connected
from tidemart.llm.corpus import python_ready, small_side, stored, text_of
from tidemart.llm.grams import mix, parts, powers, shingle_sets

SHINGLE_WORDS = 5
SIMILARITY = 0.8
DEPTH = 3
RECALL = 0.995

#: Buckets up to this size are compared at once, larger ones are split while a path has steps left.
SMALL_BUCKET = 50
#: Sets in one block of a bucket that stays large.
BLOCK = 400
_COLUMNS = 4096


def runs_for(recall: float, similarity: float = SIMILARITY, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with the wanted probability, even on full-length paths."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def _describe(docs: DataFrame, runs: int, words: int) -> DataFrame:
    """(id, two hashes of the shingle set, sampled shingles of all runs) for texts that have words."""
    factors = powers(np.uint64(0x9E3779B97F4A7C15), runs * DEPTH + 1)[1:]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["_text"].to_list(), batch["_id"].to_numpy()
            for part in parts(texts):
                sets = shingle_sets(texts[part], words)
                full = [i for i, s in enumerate(sets) if len(s)]
                if not full:
                    continue
                joined = np.concatenate([sets[i] for i in full])
                starts = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
                sampled = np.array([np.minimum.reduceat(joined * f, starts) for f in factors]).T.astype(np.int64)
                yield pd.DataFrame({"_id": ids[part][full], "_k1": np.add.reduceat(joined, starts).astype(np.int64),
                                    "_k2": np.add.reduceat(mix(joined), starts).astype(np.int64), "_sampled": list(sampled)})

    return docs.mapInPandas(describe, "_id long, _k1 long, _k2 long, _sampled array<long>")


def _buckets(classes: DataFrame, runs: int) -> DataFrame:
    """(class, run, bucket, members) for all buckets of two classes or more."""
    steps = [F.col("_sampled")[F.col("_run") * DEPTH + d] for d in range(DEPTH)]
    paths = classes.select("_v", "_sampled", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("_run"))
    paths = paths.withColumn("_p0", F.xxhash64("_run", steps[0]))
    for d in range(1, DEPTH):
        paths = paths.withColumn(f"_p{d}", F.xxhash64(f"_p{d - 1}", steps[d]))
    paths = stored(paths.drop("_sampled"), "paths").withColumn("_bucket", F.col("_p0"))
    for d in range(1, DEPTH):
        sizes = paths.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
        large = sizes.where(F.col("_n") > SMALL_BUCKET).select("_bucket", F.lit(True).alias("_split"))
        paths = (paths.join(large, "_bucket", "left")
                 .withColumn("_bucket", F.when(F.col("_split"), F.col(f"_p{d}")).otherwise(F.col("_bucket"))).drop("_split"))
    paths = stored(paths.select("_v", "_run", "_bucket"), "buckets")
    sizes = paths.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_members")).where("_members > 1")
    return stored(paths.join(sizes, "_bucket"), "shared-buckets")


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets are similar, as a symmetric matrix."""
    sizes = np.array([len(s) for s in sets])
    joined = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(joined, return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    use = shared[token]
    token, owner = number[token[use]], owner[use]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(token, [first, first + _COLUMNS])
        has = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        has[owner[a:b], token[a:b] - first] = 1
        common += has @ has.T
    return common >= similarity / (1 + similarity) * (sizes[:, None] + sizes[None, :]) - 1e-3


def _labels(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The smallest name in each component of a small graph."""
    labels = names.copy()
    reach = linked | np.eye(len(names), dtype=bool)
    while True:
        after = np.where(reach, labels[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (after == labels).all():
            return labels
        labels = after


def _compare(run: int, low: int, high: int, rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of each member of one bucket (or pair of its blocks) that no earlier run has found."""
    linked = _similar([np.frombuffer(s, "<u4") for s in rows["_set"]], similarity)
    np.fill_diagonal(linked, False)
    if low != high:
        block = rows["_block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    met = np.zeros_like(linked)
    places = np.array(rows["_places"].to_list())
    for earlier in range(run):
        at = places[:, earlier]
        met |= (at[:, None] == at[None, :]) & (at != 0)[:, None]
    names = rows["_v"].to_numpy()
    out = pd.DataFrame({"_v": names, "_links": (linked & ~met) @ rows["_copies"].to_numpy(), "_to": _labels(linked, names)})
    return out[linked.any(axis=1)]


def _links(docs: DataFrame, classes: DataFrame, runs: int, words: int, similarity: float) -> DataFrame:
    """(class, links, another class it is connected to) found in each bucket."""
    buckets = _buckets(classes, runs)
    places = buckets.groupBy("_v").agg(F.map_from_entries(F.collect_list(F.struct("_run", "_bucket"))).alias("_at")).select(
        "_v", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.try_element_at("_at", r), F.lit(0))).alias("_places"))
    wanted = stored(places.join(classes.select("_v", "_copies"), "_v"), "compared-classes")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["_text"].to_list()
            for part in parts(texts):
                yield pd.DataFrame({"_v": batch["_id"].to_numpy()[part], "_set": [
                    np.unique((s >> np.uint64(32)).astype("<u4")).tobytes() for s in shingle_sets(texts[part], words)]})

    texts = docs.join(small_side(wanted.select(F.col("_v").alias("_id"))), "_id", "left_semi")
    members = wanted.join(texts.mapInPandas(sets, "_v long, _set binary").dropDuplicates(["_v"]), "_v")
    blocks = F.ceil(F.col("_members") / BLOCK).cast("int")
    dealt = (buckets.withColumn("_blocks", blocks).withColumn("_block", F.pmod(F.xxhash64("_v"), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select("_v", "_run", "_bucket", "_block", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")))
    keys = ["_bucket", "_low", "_high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            found, rest = groups(rows, last=False)
            yield from found
        if rest is not None:
            yield from groups(rest, last=True)[0]

    def groups(rows: pd.DataFrame, last: bool) -> tuple[list[pd.DataFrame], pd.DataFrame]:
        """Results of the complete groups in sorted rows, and the rows of a group that may go on."""
        key = rows[keys].to_numpy()
        starts = np.concatenate([[0], np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1, [len(rows)]])
        whole = len(starts) - 1 if last else len(starts) - 2
        done = [_compare(int(rows["_run"].iat[a]), *key[a][1:], rows.iloc[a:b], similarity)
                for a, b in zip(starts[:whole], starts[1:whole + 1], strict=True) if b - a > 1]
        return [pd.concat(done)] if done else [], rows.iloc[starts[whole]:]

    return (dealt.join(members, "_v").repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(compare, "_v long, _links long, _to long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                    words: int = SHINGLE_WORDS, recall: float = RECALL) -> DataFrame:
    """(id, ``class_id``, ``n_links``) for every row of ``docs``.

    ``n_links`` counts the other documents similar to this one, copies
    included. Documents connected by links share ``class_id``, the smallest
    id among them. Texts without words are similar to none; rows without an
    id are not compared and have a null class. Of rows that share an id, one
    text at least is compared, and they share a class.
    """
    python_ready(docs)
    runs = runs_for(recall, similarity)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("_id"), text_of(text_col).alias("_text"))
    described = stored(_describe(texts, runs, words), "shingle-sets")
    classes = stored(described.groupBy("_k1", "_k2").agg(
        F.min("_id").alias("_v"), F.count(F.lit(1)).alias("_copies"), F.any_value("_sampled").alias("_sampled")), "copy-classes")
    links = stored(_links(texts, classes.dropDuplicates(["_v"]), runs, words, similarity), "links")
    component = connected(links.selectExpr("_v as a", "_to as b"))
    joined = (classes.select("_k1", "_k2", "_v", "_copies")
              .join(links.groupBy("_v").agg(F.sum("_links").alias("_links")), "_v", "left")
              .join(component, F.col("_v") == F.col("vertex"), "left")
              .select("_k1", "_k2", F.coalesce("component", "_v").alias("_class"),
                      (F.col("_copies") - 1 + F.coalesce("_links", F.lit(0))).alias("_links")))
    known = described.select("_id", "_k1", "_k2").join(joined, ["_k1", "_k2"]).groupBy("_id").agg(
        F.min("_class").alias("_class"), F.max("_links").alias("_links"))
    return docs.select(F.col(id_col).alias("_doc")).join(known, F.col("_doc") == F.col("_id"), "left").select(
        F.col("_doc").alias(id_col), F.coalesce("_class", "_doc").alias("class_id"), F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"))
