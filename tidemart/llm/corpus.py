"""What the corpus operators share: white space, stored intermediate tables, checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.session import discard, ship_package, workspace

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Rows of at most 64 bytes that may be sent to every executor (about 64 MB).
BROADCAST_ROWS = 1_000_000

#: Bytes of a text that are cut into words at once.
PIECE_BYTES = 1 << 22


def text_of(text_col: str) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and continue from the files.

    Later steps then read single columns, and a lost executor costs no
    recomputation of the steps before.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Stored tables that are deleted as soon as the result made from them is stored itself."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._paths = spark, []

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        path = workspace(self._spark, name)
        self._paths.append(path)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        while self._paths:
            discard(self._spark, self._paths.pop())


def small_side(narrow: DataFrame) -> DataFrame:
    """Mark a stored frame of narrow rows for broadcast if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(narrow) if narrow.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else narrow


def python_ready(df: DataFrame) -> DataFrame:
    """``df`` itself, once executors can import this package."""
    ship_package(df.sparkSession)
    return df


def word_lists(clean: bytes, piece_bytes: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text whose separators are spaces; a long text comes in pieces cut between words."""
    start = 0
    while len(clean) - start > piece_bytes:
        end = clean.rfind(b" ", start, start + piece_bytes)
        end = end if end >= 0 else clean.find(b" ", start + piece_bytes)
        if end < 0:
            break
        yield clean[start:end].split()
        start = end + 1
    yield clean[start:].split()
