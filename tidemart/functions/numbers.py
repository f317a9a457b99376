"""Flag bits, safe numbers, rounding and device classes as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_bits(c, mask: int, null_as: int | None = None) -> Column:
    """True when any bit of ``mask`` is set. NULL stays NULL unless ``null_as`` fills it."""
    v = _col(c) if null_as is None else F.coalesce(_col(c), F.lit(null_as))
    return (v.bitwiseAND(F.lit(mask)) != 0)


def bits_clear(c, mask: int, null_as: int | None = None) -> Column:
    """True when every bit of ``mask`` is clear. NULL gives NULL (false in a filter) unless filled."""
    v = _col(c) if null_as is None else F.coalesce(_col(c), F.lit(null_as))
    return (v.bitwiseAND(F.lit(mask)) == 0)


def filter_flags(c, all_set: int = 0, none_set: int = 0, null_as: int | None = None) -> Column:
    """Bits in ``all_set`` are all set and bits in ``none_set`` all clear; NULL rows drop unless filled."""
    v = _col(c) if null_as is None else F.coalesce(_col(c), F.lit(null_as))
    cond = F.lit(True)
    if all_set:
        cond = cond & (v.bitwiseAND(F.lit(all_set)) == all_set)
    if none_set:
        cond = cond & (v.bitwiseAND(F.lit(none_set)) == 0)
    return F.coalesce(cond & v.isNotNull(), F.lit(False))


def pack_flags(mapping: dict) -> Column:
    """Boolean columns to one bit mask: {column: bit}."""
    out = F.lit(0)
    for name, bit in mapping.items():
        out = out + F.when(_col(name), F.lit(bit)).otherwise(F.lit(0))
    return out


def safe_number(c, dtype: str = "double", default=None) -> Column:
    """Unparseable, overflowing, NaN or infinite values become ``default`` (NULL by default)."""
    v = _col(c).try_cast(dtype)
    if dtype in ("double", "float"):
        v = F.when(F.isnan(v) | v.isin(float("inf"), float("-inf")), None).otherwise(v)
    return F.coalesce(v, F.lit(default)) if default is not None else v


def finite_or_null(c) -> Column:
    v = _col(c)
    return F.when(F.isnan(v) | v.isin(float("inf"), float("-inf")), None).otherwise(v)


def scale_round(c, factor: float = 1.0, digits: int = 2, clamp: float | None = None) -> Column:
    """Multiply, optionally clamp to [-clamp, clamp] (NULL stays NULL), round half-up."""
    v = _col(c) * F.lit(factor)
    if clamp is not None:
        v = F.when(v.isNull(), None).otherwise(F.least(F.greatest(v, F.lit(-clamp)), F.lit(clamp)))
    return F.round(v, digits)


def price_precision(floor) -> Column:
    """Price rounding digits: 3 when the floor is at most 0.05, else 2."""
    return F.when(_col(floor) <= 0.05, F.lit(3)).otherwise(F.lit(2))


def classify_device(flags="flags", source="source") -> Column:
    """Mobile flag bit 1 gives 1; otherwise source below 1000 is 0 (desktop), 1000 and above 2 (app)."""
    f = F.coalesce(_col(flags), F.lit(0))
    return (F.when(f.bitwiseAND(1) != 0, F.lit(1))
            .when(_col(source) < 1000, F.lit(0))
            .when(_col(source) >= 1000, F.lit(2)))


def bucket_recency(c, as_of) -> Column:
    """Age buckets in days: '0-7', '8-29', else '30+' (NULL lands in 30+)."""
    age = F.datediff(F.lit(as_of).cast("date"), F.to_date(_col(c)))
    return F.when(age <= 7, "0-7").when(age <= 29, "8-29").otherwise("30+")
