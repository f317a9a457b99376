"""Small document tables for the tests of the corpus operators."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tidemart.session import build_session, checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="tidemart-llm-tests")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """{doc_id: text} of the corpus table."""
    table = pq.read_table(os.path.join(corpus_dir, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] for r in table}


@pytest.fixture
def documents(spark):
    """Make a documents table from texts, or from whole rows."""
    def make(rows):
        full = [r if isinstance(r, tuple) else (i, r, "en", "web", len(r or "")) for i, r in enumerate(rows)]
        return spark.createDataFrame(full, SCHEMA)
    return make
