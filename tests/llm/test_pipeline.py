"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline


def test_stages_on_the_corpus(spark, corpus_dir, corpus, tmp_path):
    docs, left = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, corpus_dir)
        assert name == "token_files" or out.columns == columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert len(left[-1]) == docs.count()
    known, unique, clean, mixed, written = left
    assert known == set(corpus)
    assert len(unique) < len(known)
    items = [r["text"] for r in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()]
    leaked = {i for i in unique if any(t in corpus[i] for t in items)}
    assert clean == unique - leaked
    assert clean == mixed == written
    # The token files follow the order of the mix.
    rows = sorted(docs.collect(), key=lambda r: r.start)
    order = [r.doc_id for r in spark.read.parquet(str(tmp_path / "source_mix")).coalesce(1).collect()]
    assert Counter(order) == Counter(r.doc_id for r in rows)
    assert [r.doc_id for r in rows] != sorted(order)


def test_odd_rows(spark, documents, corpus_dir):
    row = (1, "the same row, twice in the table, with some more words", "en", "web", 3)
    docs = documents([row, row, (None, "a row without id, with some words in the table", None, None, None), (3, None, "en", "web", 0), (4, "", None, None, 0),
                      (5, "another text of a few words", "en", None, None)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus_dir)
    assert sorted((r.doc_id for r in docs.collect()), key=str) == [1, 5, None]
    empty = documents([])
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, corpus_dir)
    assert empty.count() == 0
