"""Readers: Parquet tables by name, countries stored apart, JDBC, spreadsheets.

Every fact table carries ``country_id``; ids repeat across countries, so
readers never drop it and joins always include it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """What a stream reads to get one Parquet table, be it a file or a folder of files: a stream takes a single file only by a pattern."""
    return f"{base_dir.rstrip('/')}/{name}{{.parquet}}"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None,
               where: Column | None = None) -> DataFrame:
    """Scan one Parquet table; the projection and filter reach the scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return df


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a stored target, or an empty frame of ``schema`` if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_countries(spark: SparkSession, path: str, schema: str, countries: Iterable[int] | None = None) -> DataFrame:
    """One table from the folders ``country_id=<id>`` that each country is stored in.

    ``schema`` names the columns to read, ``country_id`` included; those that
    a country lacks are NULL there. With ``countries``, only their folders are
    opened; a country without a folder has no rows.
    """
    chosen = "*" if countries is None else f"{{{','.join(map(str, sorted(set(countries)))) or '-'}}}"
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/country_id={chosen}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_sql(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
             fetch_size: int = 400_000, partition_column: str | None = None, lower_bound: int | None = None,
             upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Parameterised JDBC scan; with a partition column the scan is split into ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    # A subquery may be read in ranges, which the "query" option does not allow.
    is_query = table_or_query.lstrip().lower().startswith(("select", "with"))
    reader = reader.option("dbtable", f"({table_or_query}) AS extract" if is_query else table_or_query)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Spreadsheet export as CSV: header names trimmed, unnamed columns dropped."""
    raw = spark.read.option("header", True).csv(path)
    keep = [c for c in raw.columns if c.strip() and not c.strip().lower().startswith("unnamed") and not re.fullmatch(r"_c\d+", c)]
    return raw.select(*[F.col(f"`{c}`").alias(c.strip()) for c in keep])


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write an extract as Snappy Parquet and continue from the written files."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return df.sparkSession.read.parquet(path)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by name, padding absent columns with typed NULLs."""
    out = None
    for df in frames:
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("no frames given")
    return out
