"""The corpus operators applied to the tables of a folder, one function each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import (collocations, decontaminate, exact_dedup, language, lexical_search, line_dedup, mixing, near_dedup, repeats,
                          sharding, token_store, toxicity)
from tidemart.llm.corpus import small_side
from tidemart.session import workspace
from tidemart.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]


#: The id that closes each document in the token files.
END_ID = 2


def tokenizer_json() -> str:
    """The byte-level tokenizer of the folder that TOKENIZER_DIR names, as text that tasks can carry."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def line_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document after lines held by three or more documents are dropped: counts and the digest of what stays."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    out = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in a mix whose sources weigh as the square root of their size."""
    return mixing.mix_sources(_documents(spark, sf_dir))


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document among 64."""
    return sharding.assign_shards(_documents(spark, sf_dir), SHARDS)


def fold(folds: int) -> Column:
    """The part of the documents a row belongs to when models are tested on rows they did not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the fifth of them held out."""
    docs = _documents(spark, sf_dir)
    model = language.fit(docs.where(fold(5) != 0))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "language.lang_pred", "language.score", "language.rejected")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token files of the corpus in document order and report each document as read back."""
    path = workspace(spark, "token-files")
    token_store.write_tokens(_documents(spark, sf_dir), path, tokenizer_json(), END_ID)
    return token_store.read_documents(spark, path)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the labels of the third held out."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"])
    model = toxicity.fit(docs, docs.where(fold(3) != 1).join(small_side(labels), "doc_id"))
    return toxicity.with_scores(docs, model, result="score").select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the long byte strings that occur elsewhere too: counts and the digest of what stays."""
    return repeats.remove_repeats(_documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates of every document and how many documents are similar to it."""
    return near_dedup.near_duplicates(_documents(spark, sf_dir))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, copied or edited."""
    return decontaminate.contaminated(_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))


def exact_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one kept of its group of equal texts, the group's size and the text's digest."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    return exact_dedup.duplicate_groups(docs, digest_col="text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.search(_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.best_collocations(collocations.frequent_phrases(_documents(spark, sf_dir)))
