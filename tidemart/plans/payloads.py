"""Semi-structured payloads to tables: exchange-rate quote maps and
category trees of any depth.

Payloads arrive as DataFrames of landed documents (one row per API
response), never through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_fx_quotes(payloads: DataFrame) -> DataFrame:
    """(rate_date, base, quotes map) records to (rate_date, base, currency, rate).

    The currency is the last three letters of the quote key (base plus
    currency); the rate to the base is 1 / quote.
    """
    q = payloads.select("rate_date", "base", F.explode("quotes").alias("key", "quote"))
    return q.select("rate_date", "base", F.substring(F.col("key"), -3, 3).alias("currency"),
                    F.try_divide(F.lit(1.0), F.col("quote")).alias("rate"))


def upsert_fx_columns(stored: DataFrame | None, flat: DataFrame,
                      columns: dict[str, str] = {"USD": "to_usd", "EUR": "to_eur"}) -> DataFrame:
    """Upsert flattened quotes by (rate_date, currency); each base updates only its own column."""
    keys = ["rate_date", "currency"]
    out = stored
    for base, col in columns.items():
        inc = flat.where(F.col("base") == base).groupBy(*keys).agg(F.max("rate").alias(f"_new_{col}"))
        if out is None:
            out = inc.select(*keys, *[(F.col(f"_new_{col}") if c == col else F.lit(None).cast("double")).alias(c)
                                     for c in columns.values()])
            continue
        j = out.join(inc, keys, "full")
        out = j.select(*keys, *[(F.coalesce(F.col(f"_new_{col}"), F.col(col)) if c == col else F.col(c)).alias(c)
                                for c in columns.values()])
    return out


def tree_edges(payloads: DataFrame, json_col: str = "json") -> DataFrame:
    """Nested {id, name, children} JSON arrays to distinct (parent_id, child_id, child_name, depth) edges.

    Each payload is parsed once into a VARIANT and flattened level by
    level; every level is one explode over all payloads, and the loop
    stops at the first empty level (the tree's depth).
    """
    level = (payloads.select(F.explode(F.variant_get(F.parse_json(json_col), "$", "array<variant>")).alias("node"))
             .select(F.lit(None).cast("bigint").alias("parent_id"), "node", F.lit(1).alias("depth")))
    edges = None
    while True:
        cur = level.select("parent_id", F.variant_get("node", "$.id", "bigint").alias("child_id"),
                           F.variant_get("node", "$.name", "string").alias("child_name"), "depth", "node")
        cur = cur.checkpoint(eager=True)
        out = cur.select("parent_id", "child_id", "child_name", "depth")
        edges = out if edges is None else edges.unionByName(out)
        level = cur.select(F.col("child_id").alias("parent_id"),
                           F.explode(F.variant_get("node", "$.children", "array<variant>")).alias("node"),
                           (F.col("depth") + 1).alias("depth"))
        if level.isEmpty():
            return edges.distinct()


FX_SCHEMA = T.StructType([T.StructField("rate_date", T.DateType()), T.StructField("currency", T.StringType()),
                          T.StructField("to_usd", T.DoubleType()), T.StructField("to_eur", T.DoubleType())])


TRENDS_SCHEMA = T.ArrayType(T.ArrayType(T.StructType([
    T.StructField("result", T.ArrayType(T.StructType([
        T.StructField("check_url", T.StringType()),
        T.StructField("items", T.ArrayType(T.StructType([
            T.StructField("data", T.ArrayType(T.StructType([
                T.StructField("timestamp", T.LongType()),
                T.StructField("values", T.ArrayType(T.DoubleType()))])))])))])))])))


def flatten_trends(payloads: DataFrame, json_col: str = "json", keys: tuple[str, ...] = ("country", "keyword")) -> DataFrame:
    """Search-trend responses to (keys..., date, value, check_url) rows.

    A response holds tasks; the first entry of each task holds results,
    each result items, each item dated points with a list of values. The
    first value of a point is its value; points whose first value is
    NULL are skipped. Dates are the UTC days of the point timestamps
    (epoch seconds).
    """
    tasks = payloads.select(*keys, F.explode(F.from_json(F.col(json_col), TRENDS_SCHEMA)).alias("task"))
    results = tasks.select(*keys, F.explode(F.get(F.col("task"), 0)["result"]).alias("r"))
    items = results.select(*keys, F.col("r.check_url").alias("check_url"), F.explode("r.items").alias("i"))
    points = items.select(*keys, "check_url", F.explode("i.data").alias("p"))
    value = F.get(F.col("p.values"), 0)
    return points.where(value.isNotNull()).select(
        *keys, F.to_date(F.timestamp_seconds(F.col("p.timestamp"))).alias("date"), value.alias("value"), "check_url")


WEB_REPORT_SCHEMA = T.StructType([
    T.StructField("dimensionHeaders", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("metricHeaders", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("dimensionValues", T.ArrayType(T.StructType([T.StructField("value", T.StringType())]))),
        T.StructField("metricValues", T.ArrayType(T.StructType([T.StructField("value", T.StringType())])))]))),
])


def flatten_web_report(payloads: DataFrame, dimensions: dict[str, str], metrics: dict[str, str],
                       json_col: str = "json", keep: tuple[str, ...] = ()) -> DataFrame:
    """Web-analytics report responses to one row per report row with named columns.

    Values are positional: the i-th dimension value belongs to the i-th
    dimension header. ``dimensions`` and ``metrics`` map header names to
    output column names (metrics become doubles); a header absent from a
    report gives NULL. A ``date`` dimension in ``yyyyMMdd`` form becomes a
    date. ``keep`` columns of the payload frame are carried along.
    """
    rep = payloads.select(*keep, F.from_json(F.col(json_col), WEB_REPORT_SCHEMA).alias("rep"))
    rows = rep.select(*keep, F.col("rep.dimensionHeaders.name").alias("_dn"), F.col("rep.metricHeaders.name").alias("_mn"),
                      F.explode("rep.rows").alias("_row"))
    named = rows.select(*keep, F.map_from_arrays("_dn", F.col("_row.dimensionValues.value")).alias("_d"),
                        F.map_from_arrays("_mn", F.col("_row.metricValues.value")).alias("_m"))
    cols = []
    for header, out in dimensions.items():
        v = F.col("_d")[header]
        cols.append((F.to_date(v, "yyyyMMdd") if header == "date" else v).alias(out))
    cols += [F.col("_m")[header].try_cast("double").alias(out) for header, out in metrics.items()]
    return named.select(*keep, *cols)


def refine_page_type(df: DataFrame, page_col: str, path_col: str, rules: list[tuple[str, str]]) -> DataFrame:
    """Replace ``page_col`` by the name of the first (path pattern, name) rule the path matches."""
    refined = None
    for pattern, name in rules:
        cond = F.coalesce(F.col(path_col).rlike(pattern), F.lit(False))
        refined = F.when(cond, F.lit(name)) if refined is None else refined.when(cond, F.lit(name))
    return df if refined is None else df.withColumn(page_col, refined.otherwise(F.col(page_col)))


TRAFFIC_RULES_SCHEMA = T.MapType(T.StringType(), T.ArrayType(T.StringType()))


def flatten_traffic_rules(payloads: DataFrame, json_col: str = "json", country_col: str = "country") -> DataFrame:
    """Per-country {project id: [allowed country codes]} maps to allowed-traffic rows.

    A project allowing one country (its own) gives one ``not allowed``
    row with ``none``; a longer list gives one ``partially allowed`` row
    per listed country other than the project's own.
    """
    m = payloads.select(F.lower(F.trim(F.col(country_col))).alias("country_code"),
                        F.explode(F.from_json(F.col(json_col), TRAFFIC_RULES_SCHEMA)).alias("project_id", "allowed"))
    m = m.withColumn("_n", F.size("allowed"))
    single = m.where(F.col("_n") == 1).select("country_code", "project_id", F.lit("not allowed").alias("allow_nonlocal_traffic"),
                                              F.lit("none").alias("allowed_country"))
    several = (m.where(F.col("_n") > 1).select("country_code", "project_id", F.explode("allowed").alias("allowed_country"))
               .where(F.lower(F.trim(F.col("allowed_country"))) != F.col("country_code"))
               .select("country_code", "project_id", F.lit("partially allowed").alias("allow_nonlocal_traffic"),
                       "allowed_country"))
    return single.unionByName(several)


AD_REPORT_SCHEMA = T.StructType([
    T.StructField("headers", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                       T.StructField("currencyCode", T.StringType())]))),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("cells", T.ArrayType(T.StructType([T.StructField("value", T.StringType())])))]))),
])


def ad_report_column(name: Column, currency: Column) -> Column:
    """Column name of a report header: lower case, money headers suffixed with their currency, DATE as action_date."""
    base = F.when(F.upper(name) == "DATE", F.lit("ACTION_DATE")).otherwise(name)
    return F.lower(F.when(currency.isNull(), base).otherwise(F.concat(base, F.lit("_"), currency)))


def flatten_ad_report(payloads: DataFrame, columns: list[str], json_col: str = "json",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Ad-revenue reports (headers, rows of cells) to rows with the named ``columns``.

    Cells are positional: the i-th cell belongs to the i-th header. A
    listed column the report lacks is NULL; ``action_date`` becomes a date.
    """
    rep = payloads.select(*keep, F.from_json(F.col(json_col), AD_REPORT_SCHEMA).alias("rep"))
    names = F.transform(F.col("rep.headers"), lambda h: ad_report_column(h["name"], h["currencyCode"]))
    rows = rep.select(*keep, names.alias("_names"), F.explode("rep.rows").alias("_row"))
    named = rows.select(*keep, F.map_from_arrays("_names", F.col("_row.cells.value")).alias("_v"))
    return named.select(*keep, *[(F.to_date(F.col("_v")[c]) if c == "action_date" else F.col("_v")[c]).alias(c)
                                 for c in columns])


def join_currency_versions(first: DataFrame, second: DataFrame, shared: list[str]) -> DataFrame:
    """The same report fetched in two currencies, joined on the shared (non-money) columns."""
    return first.join(second, shared, "inner")


CAMPAIGN_COST_SCHEMA = T.StructType([
    T.StructField("platform", T.StringType()), T.StructField("campaign_id", T.StringType()),
    T.StructField("campaign_name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("impressions", T.LongType()), T.StructField("clicks", T.LongType()),
    T.StructField("cost", T.DoubleType()), T.StructField("cost_usd", T.DoubleType()),
    T.StructField("daily_budget", T.DoubleType()), T.StructField("currency", T.StringType()),
    T.StructField("countries", T.StringType()),
])

_MICROS_SCHEMA = ("struct<campaign: struct<id: bigint, name: string>, date: string, "
                  "metrics: struct<impressions: bigint, clicks: bigint, cost_micros: bigint>>")
_URN_SCHEMA = ("struct<pivotValues: array<string>, dateRange: struct<start: struct<year: int, month: int, day: int>>, "
               "impressions: string, clicks: string, costInLocalCurrency: string, costInUsd: string>")
_BUDGET_SCHEMA = ("struct<id: bigint, name: string, dailyBudgetAmount: struct<amount: string, currency: string>, "
                  "countriesOrRegions: array<string>, startTime: string>")


def _cost_rows(**cols) -> list:
    return [cols.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CAMPAIGN_COST_SCHEMA.fields]


def normalize_ad_campaigns(payloads: DataFrame, shape: str, json_col: str = "json") -> DataFrame:
    """Campaign cost or budget records of one payload shape to the common campaign-cost schema.

    * ``micros``: costs in millionths of the account currency, per campaign and day;
    * ``urn``: campaign as the last part of a URN, the day as a (year, month, day) struct, numbers as text
      (unparseable text counts as 0);
    * ``budget``: campaigns with a nested daily budget (amount, currency) and a list of countries.
    """
    if shape == "micros":
        r = payloads.select(F.from_json(F.col(json_col), _MICROS_SCHEMA).alias("r")).select("r.*")
        return r.select(*_cost_rows(platform=F.lit("micros"), campaign_id=F.col("campaign.id"),
                                    campaign_name=F.col("campaign.name"), date=F.to_date("date"),
                                    impressions=F.col("metrics.impressions"), clicks=F.col("metrics.clicks"),
                                    cost=F.col("metrics.cost_micros") / F.lit(1_000_000)))
    if shape == "urn":
        r = payloads.select(F.from_json(F.col(json_col), _URN_SCHEMA).alias("r")).select("r.*")

        def number(c: str) -> Column:
            return F.coalesce(F.col(c).try_cast("double"), F.lit(0.0))

        start = F.col("dateRange.start")
        return r.select(*_cost_rows(platform=F.lit("urn"),
                                    campaign_id=F.element_at(F.split(F.get(F.col("pivotValues"), 0), ":"), -1),
                                    date=F.make_date(start["year"], start["month"], start["day"]),
                                    impressions=number("impressions"), clicks=number("clicks"),
                                    cost=number("costInLocalCurrency"), cost_usd=number("costInUsd")))
    if shape == "budget":
        r = payloads.select(F.from_json(F.col(json_col), _BUDGET_SCHEMA).alias("r")).select("r.*")
        return r.select(*_cost_rows(platform=F.lit("budget"), campaign_id=F.col("id"), campaign_name=F.col("name"),
                                    date=F.to_date(F.col("startTime")),
                                    daily_budget=F.col("dailyBudgetAmount.amount").try_cast("double"),
                                    currency=F.col("dailyBudgetAmount.currency"),
                                    countries=F.array_join(F.coalesce(F.col("countriesOrRegions"),
                                                                      F.array().cast("array<string>")), ", ")))
    raise ValueError(f"unknown payload shape {shape!r}")
