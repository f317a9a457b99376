"""Exchange-rate lookups and currency conversion.

Rates are a small dated dimension (one row per currency and day plus a
current row with NULL ``rate_date``); it does not grow with the fact
tables, and is broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.operators.joins import bounded_broadcast


def rate_tables(rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dated rates, current rates), each with the highest value per key."""
    dated = (rates.where(F.col("rate_date").isNotNull())
             .groupBy("id_currency", "rate_date").agg(F.max("value_to_usd").alias("_rate_day")))
    current = (rates.where(F.col("rate_date").isNull())
               .groupBy("id_currency").agg(F.max("value_to_usd").alias("_rate_now")))
    return dated, current


def with_usd_rate(df: DataFrame, rates: DataFrame, day: Column, currency_col: str = "id_currency",
                  out: str = "rate_usd") -> DataFrame:
    """Attach that day's rate to USD for each row's currency, else the current rate."""
    dated, current = rate_tables(rates)
    dated = bounded_broadcast(dated.withColumnRenamed("id_currency", "_rc").withColumnRenamed("rate_date", "_rd"))
    current = bounded_broadcast(current.withColumnRenamed("id_currency", "_rc2"))
    joined = (df.withColumn("_day", day)
              .join(dated, (F.col(currency_col) == F.col("_rc")) & (F.col("_day") == F.col("_rd")), "left")
              .join(current, F.col(currency_col) == F.col("_rc2"), "left"))
    return (joined.withColumn(out, F.coalesce(F.col("_rate_day"), F.col("_rate_now")))
            .drop("_day", "_rc", "_rd", "_rc2", "_rate_day", "_rate_now"))


def usd_price(df: DataFrame, rates: DataFrame, price_col: str = "click_price", ts_col: str = "date",
              out: str = "usd_price") -> DataFrame:
    """Price times the rate of its calendar day (else the current rate); NULL when either is unknown.

    Kept as an exact decimal so sums do not depend on summation order.
    """
    withrate = with_usd_rate(df, rates, F.to_date(F.col(ts_col)))
    return withrate.withColumn(out, F.col(price_col) * F.col("rate_usd")).drop("rate_usd")


def eur_rates(rates: DataFrame, name: str = "EUR") -> DataFrame:
    """Per day, the USD value of the row named exactly ``name`` with the lowest currency id that day."""
    named = rates.where((F.col("name") == name) & F.col("rate_date").isNotNull())
    return named.groupBy("rate_date").agg(F.min_by("value_to_usd", "id_currency").alias("eur_to_usd"))


def currency_names(rates: DataFrame) -> DataFrame:
    """One name per currency id (the current row's, else any dated row's)."""
    return rates.groupBy("id_currency").agg(
        F.coalesce(F.max(F.when(F.col("rate_date").isNull(), F.col("name"))), F.max("name")).alias("currency_name"))


def convert_currency(df: DataFrame, rates: DataFrame, amount_col: str, currency_col: str, day: Column,
                     to: str = "USD") -> DataFrame:
    """Convert an amount to USD (multiply by the day's rate) or EUR.

    To EUR: amounts already in EUR are kept, others are taken to USD and
    divided by that day's EUR rate; rows of days without an EUR rate get
    NULL.
    """
    usd = with_usd_rate(df, rates, day, currency_col)
    usd = usd.withColumn("amount_usd", F.col(amount_col) * F.col("rate_usd"))
    if to == "USD":
        return usd.drop("rate_usd")
    names = bounded_broadcast(currency_names(rates).withColumnRenamed("id_currency", "_cid"))
    eur = bounded_broadcast(eur_rates(rates).withColumnRenamed("rate_date", "_eur_day"))
    out = (usd.withColumn("_d", day).join(names, F.col(currency_col) == F.col("_cid"), "left")
           .join(eur, F.col("_d") == F.col("_eur_day"), "left"))
    return out.withColumn("amount_eur", eur_amount(F.col(amount_col), F.col("amount_usd"), F.col("currency_name"),
                                                   F.col("eur_to_usd"))) \
        .drop("rate_usd", "_cid", "_eur_day", "_d", "eur_to_usd", "currency_name")


def eur_amount(local: Column, usd: Column, currency_name: Column, eur_to_usd: Column) -> Column:
    """EUR amounts stay as they are, others are USD over the day's EUR rate; no EUR rate that day gives NULL."""
    converted = F.when(currency_name == "EUR", local.cast("double")).otherwise(
        F.try_divide(usd.cast("double"), eur_to_usd.cast("double")))
    return F.when(eur_to_usd.isNotNull(), converted)
