"""Idempotent writers for partitioned Parquet targets.

Targets are Parquet folders partitioned by their slice columns (usually
``country_id`` and ``date_diff``). Plain Parquet has no MERGE, so every
change stages the new content of the touched partitions in a folder of
its own and then swaps those partitions in with dynamic partition
overwrite; untouched partitions are never rewritten. A partition that
ends up empty is cleared with Spark's static ``INSERT OVERWRITE``.
Writers assume one writer per target at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.session import cut_lineage, discard, prepare, workspace
from pyspark.sql.utils import AnalysisException



def _staging(spark: SparkSession) -> str:
    return workspace(spark, "staging")


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value) if not hasattr(value, "isoformat") else f"'{value.isoformat()}'"


def conform(df: DataFrame, schema: T.StructType, ignore_case: bool = True) -> DataFrame:
    """Fit ``df`` to ``schema``: target order and types, absent columns NULL, extras dropped.

    Values that do not fit the target type become NULL (``try_cast``), so
    one bad value never fails a load.
    """
    by_name = {(c.lower() if ignore_case else c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_name.get(field.name.lower() if ignore_case else field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Bulk append to a Parquet (or CSV/JSON) target."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Truncate and reload a whole target."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_many(df: DataFrame, targets: Sequence[tuple[str, Sequence[str]]]) -> None:
    """Deliver one result to several targets, computing it once."""
    cached = df.persist()
    try:
        for path, partition_by in targets:
            overwrite(cached, path, partition_by)
    finally:
        cached.unpersist()


def _clear_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str],
                      keys: list) -> None:
    """Empty the given partitions of a target with static INSERT OVERWRITE."""
    if not keys:
        return
    data_cols = [f for f in schema.fields if f.name not in partition_by]
    part_cols = [schema[c] for c in partition_by]
    name = f"tidemart_target_{uuid.uuid4().hex[:12]}"
    ddl_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + part_cols)
    spark.sql(f"CREATE TABLE {name} ({ddl_cols}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) "
              f"LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for key in keys:
            spec = ", ".join(f"{c} = {_sql_literal(key[c])}" for c in partition_by)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored target, or None when it has never been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite") -> None:
    """Partitioned write; range-partitioned on the partition columns so each task
    writes a contiguous run of partitions and a large partition is split across tasks."""
    order = list(partition_by) + [c for c in ("country_id",) if c in df.columns and c not in partition_by]
    atomic = [f.name for f in df.schema.fields if isinstance(f.dataType, T.AtomicType)]
    # The hash lets a partition of any size be cut, even where all other keys are equal.
    (df.repartitionByRange(*order, F.xxhash64(*atomic)).sortWithinPartitions(*order).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def rewrite_partitions(new_rows: DataFrame, path: str, partition_by: Sequence[str],
                       cleared: DataFrame | None = None, reads_target: bool = True) -> None:
    """Swap in the partitions present in ``new_rows``; empty those listed in ``cleared``.

    When ``new_rows`` reads from the target itself it is staged first, so
    the target is never read and overwritten by the same job.
    """
    spark = new_rows.sparkSession
    prepare(spark)
    source = new_rows
    if reads_target:
        staging = _staging(spark)
        new_rows.write.mode("overwrite").parquet(staging)
        source = spark.read.schema(new_rows.schema).parquet(staging).select(*new_rows.columns)
    empty_keys = []
    if cleared is not None:
        # Keys are taken before the swap: ``cleared`` may read the target.
        # Only partition keys of a bounded slice reach the driver, never rows.
        written = source.select(*partition_by).distinct()
        empty_keys = [r.asDict() for r in cleared.select(*partition_by).distinct()
                      .join(written, list(partition_by), "left_anti").collect()]
    _write_partitions(source, path, partition_by)
    _clear_partitions(spark, path, new_rows.schema, partition_by, empty_keys)
    if reads_target:
        discard(spark, staging)


def replace_slice(extract: DataFrame, path: str, partition_by: Sequence[str] = ("date_diff",),
                  slice_keys: Sequence[str] = ("country_id", "date_diff"),
                  slice_filter: Column | None = None) -> bool:
    """Replace slices of a partitioned target with ``extract``.

    Without ``slice_filter`` the slice is every (``slice_keys``)
    combination present in the extract. With it (countries, day range,
    extra predicate; NULL counts as false) the slice is every stored row
    matching it, so days the extract lacks are cleared too. Stored rows outside the
    slice are kept. Only physical partitions (``partition_by``) that hold
    slice rows are rewritten. An empty extract leaves the target
    unchanged. Returns whether anything was written.
    """
    spark = extract.sparkSession
    # Stage the extract once: the emptiness check and the write then read
    # files instead of evaluating the extract's plan twice.
    staging = None
    if not extract.is_cached:
        staging = _staging(spark)
        extract.write.mode("overwrite").parquet(staging)
        extract = spark.read.schema(extract.schema).parquet(staging).select(*extract.columns)
    try:
        return _replace_staged(extract, path, partition_by, slice_keys, slice_filter)
    finally:
        if staging is not None:
            discard(spark, staging)


def _replace_staged(extract: DataFrame, path: str, partition_by: Sequence[str], slice_keys: Sequence[str],
                    slice_filter: Column | None) -> bool:
    if extract.isEmpty():
        return False
    stored = _stored(extract.sparkSession, path, extract.schema)
    if stored is None:
        rewrite_partitions(extract, path, partition_by, reads_target=False)
        return True
    in_filter = F.coalesce(slice_filter, F.lit(False)) if slice_filter is not None else F.lit(False)
    ext_keys = extract.select(*slice_keys).distinct()
    touched = extract.select(*partition_by)
    if slice_filter is not None:
        touched = touched.unionByName(stored.where(in_filter).select(*partition_by))
    touched = touched.distinct()
    kept = stored.join(touched, list(partition_by), "left_semi")
    if slice_filter is not None:
        # The predicate alone defines the slice: rows of the same day and
        # country that fall outside it are kept.
        kept = kept.where(~in_filter)
    else:
        kept = kept.join(ext_keys, list(slice_keys), "left_anti")
    new_rows = kept.select(*extract.columns).unionByName(extract)
    rewrite_partitions(new_rows, path, partition_by, cleared=touched)
    return True


def delete_where(spark: SparkSession, path: str, schema: T.StructType, predicate: Column | None,
                 partition_by: Sequence[str], force: bool = False) -> None:
    """Remove rows matching ``predicate`` (NULL counts as false); unfiltered deletes need ``force``."""
    if predicate is None and not force:
        raise ValueError("refusing an unfiltered delete without force=True")
    stored = _stored(spark, path, schema)
    if stored is None:
        return
    pred = F.coalesce(predicate, F.lit(False)) if predicate is not None else F.lit(True)
    touched = stored.where(pred).select(*partition_by).distinct()
    kept = stored.where(~pred).join(touched, list(partition_by), "left_semi")
    rewrite_partitions(kept, path, partition_by, cleared=touched)


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Merge ``incoming`` into ``stored`` by key.

    New keys are inserted as they are; for existing keys every non-key
    column takes the incoming value, NULL included, except the ``keep``
    columns, which keep the stored value. One full outer join on the key.
    """
    cols = stored.columns
    inc = incoming.select(*cols).withColumn("_in", F.lit(True))
    old = stored.withColumn("_old", F.lit(True))
    joined = old.alias("o").join(inc.alias("i"), list(keys), "full")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in keep:
            out.append(F.when(F.col("o._old"), F.col(f"o.{c}")).otherwise(F.col(f"i.{c}")).alias(c))
        else:
            out.append(F.when(F.col("i._in"), F.col(f"i.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    return joined.select(*out)


def insert_missing(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows unchanged plus incoming rows whose key is not stored."""
    new = incoming.select(*stored.columns).join(stored.select(*keys), list(keys), "left_anti")
    return stored.unionByName(new)


def upsert_table(incoming: DataFrame, path: str, keys: Sequence[str], keep: Sequence[str] = (),
                 partition_by: Sequence[str] = ("country_id",)) -> None:
    """Upsert ``incoming`` into a stored partitioned table, rewriting only touched partitions."""
    spark = incoming.sparkSession
    stored = _stored(spark, path, incoming.schema)
    if stored is None:
        rewrite_partitions(incoming, path, partition_by, reads_target=False)
        return
    touched = incoming.select(*partition_by).distinct()
    merged = upsert(stored.join(touched, list(partition_by), "left_semi"), incoming, keys, keep)
    rewrite_partitions(merged, path, partition_by)


def insert_missing_table(incoming: DataFrame, path: str, keys: Sequence[str], partition: str | None = None) -> None:
    """Append incoming rows whose key is not stored yet (a left anti join against the stored keys).

    With ``partition``, a column that equal keys always share and that has
    few values, such as a day, only the partitions of incoming rows are read.
    """
    spark = incoming.sparkSession
    stored = _stored(spark, path, incoming.schema)
    if stored is not None and partition:
        stored = stored.where(F.col(partition).isin([r[0] for r in incoming.select(partition).distinct().collect()]))
    new = incoming if stored is None else incoming.join(stored.select(*keys), list(keys), "left_anti")
    staged_path = _staging(spark)
    new.write.mode("overwrite").parquet(staged_path)
    append(spark.read.schema(incoming.schema).parquet(staged_path), path, [partition] if partition else [])
    discard(spark, staged_path)


def split_by_existence(incoming: DataFrame, stored: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose key is stored, rows whose key is new)."""
    k = stored.select(*keys)
    return incoming.join(k, list(keys), "left_semi"), incoming.join(k, list(keys), "left_anti")


def resume_points(target: DataFrame, group: str, id_col: str) -> DataFrame:
    """Highest stored id per group: the point an incremental load resumes after."""
    return target.groupBy(group).agg(F.max(id_col).alias("_resume_after"))


def load_after_id(target: DataFrame, source: DataFrame, group: str = "country_id", id_col: str = "id",
                  start_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Incremental load after the stored maximum id per group.

    Returns (kept stored rows, new source rows). Stored rows above the
    resume point are dropped and source rows above it appended; groups
    absent from the target load every row. The resume point is a small
    per-group table joined to the source, so the bound filters the scan
    before the exchange.
    """
    if start_id is not None:
        points = target.select(group).distinct().withColumn("_resume_after", F.lit(start_id))
    else:
        points = resume_points(target, group, id_col)
    bound = F.coalesce(F.col("_resume_after"), F.lit(None))
    kept = (target.join(points, [group], "left")
            .where(F.col("_resume_after").isNull() | (F.col(id_col) <= bound)).drop("_resume_after"))
    new = (source.join(points, [group], "left")
           .where(F.col("_resume_after").isNull() | (F.col(id_col) > bound)).drop("_resume_after"))
    return kept, new


def retention_split(df: DataFrame, day_col: str, cutoff) -> tuple[DataFrame, DataFrame]:
    """(hot rows, rows to archive): rows strictly older than ``cutoff`` move; the cutoff day stays."""
    old = F.col(day_col) < F.lit(cutoff)
    return df.where(~F.coalesce(old, F.lit(False))), df.where(F.coalesce(old, F.lit(False)))


def write_snapshot(df: DataFrame, path: str, as_of, date_col: str = "snapshot_date") -> None:
    """Stamp the current state with a date; rerunning that date replaces only it."""
    stamped = df.withColumn(date_col, F.lit(as_of).cast("date"))
    rewrite_partitions(stamped, path, [date_col])


def export_records(df: DataFrame, mapping: dict[str, str], external_id: str, batch_size: int = 10_000,
                   order_by: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Prepare rows for a bulk API upload.

    Columns are renamed by ``mapping``, non-finite doubles become NULL,
    rows without the external id are rejected, and accepted rows are
    numbered into consecutive batches of ``batch_size`` in id order.
    Returns (accepted with ``batch``, rejected).
    """
    cols = []
    for src, dst in mapping.items():
        c = F.col(src)
        dtype = dict(df.dtypes)[src]
        if dtype in ("double", "float"):
            c = F.when(F.isnan(c) | c.isin(float("inf"), float("-inf")), None).otherwise(c)
        cols.append(c.alias(dst))
    shaped = df.select(*cols)
    accepted = shaped.where(F.col(external_id).isNotNull())
    rejected = shaped.where(F.col(external_id).isNull())
    order = F.col(order_by or external_id)
    # zipWithIndex-style numbering: a global row number over the sort order,
    # computed with per-partition counts, so no single task sees every row.
    numbered = _global_row_number(accepted, order)
    batched = numbered.withColumn("batch", ((F.col("_rn") - 1) / batch_size).cast("int") + 1).drop("_rn")
    return batched, rejected


def _global_row_number(df: DataFrame, order: Column) -> DataFrame:
    """1-based row number in ``order`` over the whole frame without a single-partition window.

    Range-partition on the order, number rows within each partition, and
    add the row counts of all earlier partitions (a small table with one
    row per partition).
    """
    # Written once: the counts and the rows must see the same partitions.
    ranged = df.repartitionByRange(order).sortWithinPartitions(order)
    local = cut_lineage(ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
    from pyspark.sql import Window as W
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(
        W.orderBy("_pid").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    within = F.row_number().over(W.partitionBy("_pid").orderBy("_mid"))
    return (local.join(F.broadcast(offsets), "_pid").withColumn("_rn", within + F.col("_off"))
            .drop("_pid", "_mid", "_off"))
