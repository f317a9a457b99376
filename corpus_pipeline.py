"""Prepare a corpus of documents for training, stage by stage.

Each stage takes the session, the documents that the stage before kept and
the folder of tables, and returns documents with the same columns; the last
one writes the token files and reports what they hold. ``run`` applies all
stages to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import decontaminate, language, mixing, near_dedup, token_store
from tidemart.llm.corpus import small_side, stored
from tidemart.llm.queries import END_ID, tokenizer_json
from tidemart.session import workspace
from tidemart.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts that are null, without letters or unlike any language go."""
    model = language.fit(docs)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return language.identify(rows, model).where("not language.rejected").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest id. Rows without an id stay."""
    classes = near_dedup.near_duplicates(docs).where("doc_id is not null and doc_id != class_id").select("doc_id")
    kept = docs.join(small_side(stored(classes, "near-copies")), "doc_id", "left_anti")
    # Of rows that share an id, one stays as well.
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    repeated = stored(repeated, "repeated-ids")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    single = kept.join(repeated, "doc_id", "left_anti")
    first = (kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
             .agg(F.min_by(F.struct(*docs.columns), F.xxhash64("text")).alias("row")).select("row.*"))
    return single.select(*docs.columns).unionByName(first)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item. Rows without an id stay."""
    found = decontaminate.contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(small_side(stored(found.distinct(), "leaks")), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in files whose order interleaves the sources by their target weights."""
    return mixing.in_mix_order(docs, mixing.mix_sources(docs))


def file_order(docs: DataFrame) -> list[Column]:
    """Sort keys that follow the order of rows in the files they were read from; the id for other rows."""
    place = [F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long"), F.col("_metadata.file_name"),
             F.col("_metadata.row_index")]
    try:
        docs.select(*place)
    except AnalysisException:
        return [F.col("doc_id")]
    return place


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in the order of the mix and report each document as read back."""
    path = workspace(spark, "token-files")
    token_store.write_tokens(docs, path, tokenizer_json(), END_ID, order=file_order(docs))
    return token_store.read_documents(spark, path)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("source_mix", mixed_sources),
    ("token_files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = workspace(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
