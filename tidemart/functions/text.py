"""Text, identifier and URL helpers as Column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\x0b\x0c\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c, max_len: int | None = 100, reject_long: bool = False, strip_quotes: bool = False) -> Column:
    """Cut at the first NUL, trim, empty to NULL, optionally strip quotes; cut or reject long text."""
    s = F.substring_index(_col(c), "\u0000", 1)
    if strip_quotes:
        s = F.translate(s, "\"'", "")
    s = F.btrim(s, F.lit(WHITE_SPACE))
    s = F.when(F.length(s) == 0, None).otherwise(s)
    if max_len is not None:
        if reject_long:
            s = F.when(F.length(s) > max_len, None).otherwise(s)
        else:
            s = F.substring(s, 1, max_len)
    return s


def normalize_keyword(c) -> Column:
    """Trim, collapse inner white-space runs, lower-case; empty becomes NULL."""
    s = F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
    return F.when(F.length(s) == 0, None).otherwise(s)


def split_tags(c) -> Column:
    """Comma list to a sorted array of distinct, non-empty, trimmed, lower-cased tags."""
    parts = F.transform(F.split(_col(c), ","), lambda t: F.lower(F.trim(t)))
    return F.array_sort(F.array_distinct(F.filter(parts, lambda t: F.length(t) > 0)))


def strip_html(c) -> Column:
    """Replace each tag with a space."""
    return F.regexp_replace(_col(c), r"<[^>]*>", " ")


def extract_token(c, sep: str, index: int) -> Column:
    """The ``index``-th (1-based, negative from the end) token of a delimited id string."""
    return F.try_element_at(F.split(_col(c), _escape(sep)), F.lit(index))


def _escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def extract_ids(c, upper: int = 2_000_000_000) -> Column:
    """All digit runs with 0 < n < ``upper`` as bigints; none found gives NULL."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\d+)"), 1)
    nums = F.transform(runs, lambda r: r.try_cast("decimal(38,0)"))
    kept = F.filter(nums, lambda n: (n > 0) & (n < upper))
    ids = F.transform(kept, lambda n: n.cast("bigint"))
    return F.when(F.size(ids) > 0, ids)


def mask_ip(c) -> Column:
    """First three dot-separated parts plus '.0'; NULL stays NULL."""
    ip = _col(c)
    return F.when(ip.isNotNull(), F.concat(F.substring_index(ip, ".", 3), F.lit(".0")))


def url_decode_plus(c) -> Column:
    """Percent-decode with '+' as space; a bad escape keeps the raw text."""
    return F.coalesce(F.try_url_decode(_col(c)), _col(c))


def query_params(c) -> Column:
    """Query string to a name -> value map.

    Split on '&' into name=value, percent-decode both ('+' is space, a bad
    escape keeps the raw text), drop empty values, first value per name
    wins.
    """
    pairs = F.filter(F.split(F.coalesce(_col(c), F.lit("")), "&"), lambda p: F.length(p) > 0)
    kv = F.transform(pairs, lambda p: F.struct(
        url_decode_plus(F.substring_index(p, "=", 1)).alias("k"),
        F.when(F.instr(p, "=") > 0, url_decode_plus(F.substring(p, F.instr(p, "=") + 1, 1 << 30))).alias("v")))
    kept = F.filter(kv, lambda e: e["v"].isNotNull() & (F.length(e["v"]) > 0))
    # Position of the first occurrence of each name decides the winner.
    indexed = F.transform(kept, lambda e, i: F.struct(e["k"].alias("k"), e["v"].alias("v"), i.alias("i")))
    firsts = F.filter(indexed, lambda e: F.array_position(F.transform(kept, lambda x: x["k"]), e["k"]) == e["i"] + 1)
    return F.map_from_entries(F.transform(firsts, lambda e: F.struct(e["k"], e["v"])))


def country_from_host(c, apex: str = "jobsearch.example", default: str = "us",
                      aliases: dict | None = None) -> Column:
    """First host label as country code; the bare apex domain is ``default``; aliases such as gb -> uk."""
    host = F.lower(F.trim(_col(c)))
    label = F.when(host == apex, F.lit(default)).otherwise(F.substring_index(host, ".", 1))
    for src, dst in (aliases if aliases is not None else {"gb": "uk"}).items():
        label = F.when(label == src, F.lit(dst)).otherwise(label)
    return label


def split_table_name(c) -> tuple[Column, Column]:
    """Strip quotes and brackets; the last two dotted parts are (schema, table)."""
    parts = F.split(F.translate(_col(c), "\"[]`", ""), r"\.")
    return F.try_element_at(parts, F.lit(-2)), F.try_element_at(parts, F.lit(-1))


def contains_any(c, words) -> Column:
    """Lower-cased substring test against a word list (OR of contains)."""
    low = F.lower(_col(c))
    out = F.lit(False)
    for w in words:
        out = out | F.coalesce(low.contains(w), F.lit(False))
    return out
