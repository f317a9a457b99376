"""Join operators: size-checked broadcast, star lookups, OR-joins, bridges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are shipped to every task instead of
# shuffling the fact side; larger ones fall back to a shuffled join.
BROADCAST_ROW_LIMIT = 2_000_000


_SIZE_CHECKS: dict[tuple, bool] = {}


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``dim`` only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the dimension, never
    the fact side, and is remembered per plan for the session. Above the
    bound the frame is returned unhinted and Catalyst/AQE choose a
    shuffled join.
    """
    key = (dim.sparkSession.sparkContext.applicationId, dim.semanticHash(), max_rows)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        small = dim.limit(max_rows + 1).count() <= max_rows
        _SIZE_CHECKS[key] = small
    return F.broadcast(dim) if small else dim


def join_facts(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on composite keys (always include country_id and the day where they exist)."""
    return left.join(right, list(keys), how)


def enrich(fact: DataFrame, lookups: Sequence[tuple[DataFrame, Column | Sequence[str], str | None]]) -> DataFrame:
    """Left-join a chain of dimensions; each lookup is (dim, condition or keys, alias)."""
    out = fact
    for dim, on, alias in lookups:
        d = bounded_broadcast(dim)
        if alias:
            d = d.alias(alias)
        out = out.join(d, on if isinstance(on, Column) else list(on), "left")
    return out


def align_outer(a: DataFrame, b: DataFrame, keys: Sequence[str], fill: dict | None = None) -> DataFrame:
    """Full outer join on keys (coalesced by the USING join), measures zero-filled."""
    out = a.join(b, list(keys), "full")
    return out.fillna(fill) if fill else out.fillna(0, subset=[c for c in out.columns if c not in keys])


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a rate or a period bound) to every row."""
    return df.crossJoin(F.broadcast(one_row.limit(1)))


def join_any_key(rows: DataFrame, owners: Sequence[DataFrame], keep: Sequence[str]) -> DataFrame:
    """Rows with every owner that any of their keys leads to, each owner once per row.

    Each frame of ``owners`` has one key column, also found in ``rows``, and
    the same further columns that name the owner. One equi-join per key takes
    the place of ``ON a = x OR b = y``, which would compare all pairs.
    ``keep`` must tell rows apart; rows that no key leads anywhere are left out.
    """
    found = None
    for owner in owners:
        (key,) = [c for c in owner.columns if c in rows.columns]
        led = rows.join(owner, key).select(*keep, *[c for c in owner.columns if c != key])
        found = led if found is None else found.unionByName(led)
    return found.distinct()


def attach_parent(df: DataFrame, areas: DataFrame, region_col: str = "id_region", country_col: str = "country_id",
                  prefix: str = "area") -> DataFrame:
    """Attach an area and each of its parents (``parent_ids``): several parents multiply rows.

    A missing area, a NULL or empty parent list gives one row with NULL
    parent columns.
    """
    a = areas.select(
        F.col("country_id").alias("_a_country"), F.col("id").alias("_a_id"),
        F.col("name").alias(f"{prefix}_name"), F.col("order_value").alias(f"{prefix}_order_value"),
        F.col("is_city").alias(f"{prefix}_is_city"), F.col("is_toplevel").alias(f"{prefix}_is_toplevel"),
        F.col("parent_ids").alias("_parents"))
    parents = areas.select(F.col("country_id").alias("_p_country"), F.col("id").alias("_p_id"),
                           F.col("name").alias("parent_name"))
    on_area = (F.col(country_col) == F.col("_a_country")) & (F.col(region_col) == F.col("_a_id"))
    with_area = df.join(bounded_broadcast(a), on_area, "left")
    exploded = with_area.withColumn("parent_id", F.explode_outer("_parents"))
    on_parent = (F.col(country_col) == F.col("_p_country")) & (F.col("parent_id") == F.col("_p_id"))
    out = exploded.join(bounded_broadcast(parents), on_parent, "left")
    return out.drop("_a_country", "_a_id", "_parents", "_p_country", "_p_id")


def translate_labels(df: DataFrame, labels: DataFrame, text_col: str, pattern_col: str = "pattern") -> DataFrame:
    """``df`` with the columns of ``labels`` whose LIKE pattern fits its text best.

    Of several patterns that match, the one with the most characters besides
    wildcards counts, and of equally long ones the first in order. Every row
    stays once; the label is NULL where nothing matches. Patterns are looked up
    by what they begin with, and each distinct text once.
    """
    known = labels.where(F.col(pattern_col).isNotNull()).withColumn("_start", F.regexp_extract(pattern_col, r"^[^%_\\]*", 0))
    # One number for each length of a pattern's fixed beginning.
    lengths = [r[0] for r in known.select(F.length("_start")).distinct().collect()] or [0]
    texts = df.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    starts = texts.withColumn("_start", F.explode(F.array_distinct(F.array(*[F.left("_text", F.lit(n)) for n in lengths]))))
    fixed = F.length(F.regexp_replace(pattern_col, "[%_]", ""))
    best = F.min(F.struct((-fixed).alias("_rank"), *[F.col(c) for c in (pattern_col, *[c for c in labels.columns if c != pattern_col])]))
    found = (starts.join(bounded_broadcast(known), "_start").where(F.like("_text", F.col(pattern_col)))
             .groupBy("_text").agg(best.alias("_best")))
    return df.join(found, F.col(text_col) == F.col("_text"), "left").select(*[df[c] for c in df.columns], *[F.col("_best")[c].alias(c) for c in labels.columns])


def expand_wildcards(config: DataFrame, dim: DataFrame, country_col: str = "country", key: str = "id_project",
                     wildcard: str = "multi") -> DataFrame:
    """Settings filed under the wildcard country expand to every country that has the key."""
    plain = config.where(~F.col(country_col).eqNullSafe(F.lit(wildcard)))
    wild = config.where(F.col(country_col) == wildcard).drop(country_col)
    expanded = wild.join(dim.select(country_col, key).distinct(), [key], "inner")
    return plain.unionByName(expanded.select(*config.columns))
