"""Column helpers on hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemart.functions import dates, numbers, text


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("x")).collect()]


def test_day_numbers_round_trip(spark):
    got = one(spark, dates.to_day_number("d"), [(dt.date(1970, 1, 1),), (dt.date(2024, 1, 1),), (None,)], "d date")
    assert got == [25567, 45290, None]
    back = one(spark, dates.from_day_number("n"), [(45290,), (0,)], "n int")
    assert back == [dt.date(2024, 1, 1), dt.date(1900, 1, 1)]
    assert dates.day_number_of(dt.date(2024, 1, 1)) == 45290


def test_period_bounds():
    assert dates.period_bounds(dt.date(2024, 1, 8), "week") == (dt.date(2024, 1, 1), dt.date(2024, 1, 7))
    assert dates.period_bounds(dt.date(2024, 1, 9), "week") == (dt.date(2024, 1, 8), dt.date(2024, 1, 14))
    assert dates.period_bounds(dt.date(2024, 3, 1), "month") == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert dates.period_bounds(dt.date(2024, 3, 15), "previous_month") == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def test_period_start(spark):
    got = one(spark, dates.period_start("d", "week"), [(dt.date(2024, 1, 10),), (dt.date(2024, 1, 7),)], "d date")
    assert got == [dt.date(2024, 1, 8), dt.date(2024, 1, 1)]


def test_mask_ip(spark):
    got = one(spark, text.mask_ip("ip"), [("192.0.2.77",), (None,), ("10.1.2",)], "ip string")
    assert got == ["192.0.2.0", None, "10.1.2.0"]


def test_extract_ids(spark):
    got = one(spark, text.extract_ids("s"), [("12, 0, 3000000000, x7",), ("none",), (None,)], "s string")
    assert got == [[12, 7], None, None]


def test_query_params(spark):
    got = one(spark, text.query_params("q"), [("a=1&a=2&b=&c=x+y",), ("bad=%zz&ok=%41",), ("",), (None,)], "q string")
    assert got[0] == {"a": "1", "c": "x y"}
    assert got[1] == {"bad": "%zz", "ok": "A"}
    assert got[2] == {} and got[3] == {}


def test_country_from_host(spark):
    data = [("pl.jobsearch.example",), ("jobsearch.example",), ("gb.jobsearch.example",), ("UK.jobsearch.example",)]
    assert one(spark, text.country_from_host("h"), data, "h string") == ["pl", "us", "uk", "uk"]


def test_clean_text_and_tags(spark):
    # Made-up subjects: a NUL byte, blanks and a long line.
    data = [("  hello\u0000world ",), ("   ",), ("x" * 150,), (None,)]
    got = one(spark, text.clean_text("s", 100), data, "s string")
    assert got == ["hello", None, "x" * 100, None]
    tags = one(spark, text.split_tags("t"), [("b, A,,a ,c,",), ("",)], "t string")
    assert tags == [["a", "b", "c"], []]


def test_normalize_keyword(spark):
    got = one(spark, text.normalize_keyword("k"), [("  Senior   DEVELOPER ",), ("   ",), ("Ärzte",)], "k string")
    assert got == ["senior developer", None, "ärzte"]


def test_flags(spark):
    data = [(1,), (0,), (None,), (17,)]
    assert one(spark, numbers.has_bits("f", 1, null_as=0), data, "f int") == [True, False, False, True]
    assert one(spark, numbers.filter_flags("f", none_set=16), data, "f int") == [True, True, False, False]
    dev = spark.createDataFrame([(1, 5), (0, 5), (None, 1500), (0, None)], "flags int, source int") \
        .select(numbers.classify_device()).collect()
    assert [r[0] for r in dev] == [1, 0, 2, None]


def test_safe_number(spark):
    got = one(spark, numbers.safe_number("s", "int"), [("12",), ("x",), ("99999999999",)], "s string")
    assert got == [12, None, None]
    got = one(spark, numbers.finite_or_null("v"), [(float("inf"),), (float("nan"),), (1.5,)], "v double")
    assert got == [None, None, 1.5]


def test_times_in_any_form(spark):
    from tidemart.functions.dates import parse_time

    texts = ["2024-03-01T10:00:00+02:00", "2024-03-01 08:00:00", "1709280000", "1709280000000", "01.03.2024", "20240301", "soon", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(F.date_format(parse_time("t"), "yyyy-MM-dd HH").alias("t")).collect()
    assert [r.t for r in got] == ["2024-03-01 08"] * 4 + ["2024-03-01 00"] * 2 + [None] * 2
