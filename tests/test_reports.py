"""Advertiser reports, URL classes, counters and payload flatteners on small frames built here."""

from __future__ import annotations

import datetime as dt
import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemart.functions.dates import day_number_of
from tidemart.operators.counters import counter_increase
from tidemart.plans import advertisers, payloads, urls

DAILY = "country_id smallint, id_project bigint, date_diff int, revenue_usd double, clicks long, potential_revenue_usd double"
BUDGETS = ("country_id smallint, id_project bigint, date_diff int, campaign_cnt int, campaign_with_budget_cnt int, "
           "campaign_budget_month_usd double, user_budget_month_usd double, is_unlim_cmp int")


def test_effective_budget_rules(spark):
    rows = [(2, 2, 50.0, 100.0, 0), (2, 1, 50.0, 100.0, 0), (2, 1, 0.0, 100.0, 1), (2, 1, 80.0, 0.0, 0),
            (2, 1, 0.0, 100.0, 0), (None, 1, None, None, None)]
    df = spark.createDataFrame(rows, "n int, nb int, cb double, ub double, unlim int")
    got = [r.b for r in df.select(advertisers.effective_budget(F.col("n"), F.col("nb"), F.col("cb"), F.col("ub")).alias("b")).collect()]
    assert got == [50.0, 50.0, 100.0, 80.0, 100.0, None]


def test_top_clients_week_caps_by_budget(spark):
    as_of = dt.date(2024, 3, 15)
    end = day_number_of(as_of) - 1
    daily = spark.createDataFrame([
        (1, 10, end, 5.0, 1, 500.0),          # large potential, capped to 20 below
        (1, 10, end - 8, 2.0, 1, 2.0),        # previous week
        (1, 11, end - 1, 30.0, 3, 40.0),      # no budget row: uncapped
        (2, 10, end - 3, 1.0, 1, 1.0),
        (2, 12, end - 10, 9.0, 1, 9.0),       # previous week only: left out
    ], DAILY)
    budgets = spark.createDataFrame([(1, 10, end, 1, 1, 20.0, 100.0, 0), (1, 10, end - 7, 1, 1, 0.0, 0.0, 0)], BUDGETS)
    got = advertisers.top_clients(daily, budgets, as_of, "week").collect()
    assert [(r.country_id, r.id_project) for r in got] == [(1, 11), (1, 10), (2, 10)]
    first, second = got[0], got[1]
    assert first.capped_potential_revenue_usd == 40.0 and first.budget_usd is None
    assert second.capped_potential_revenue_usd == 20.0 and second.previous_revenue_usd == 2.0
    assert second.revenue_change_usd == 3.0 and second.previous_budget_usd == 0.0
    assert [r.rank for r in got] == [1, 2, 3]


def test_top_clients_month_is_per_project_over_full_months(spark):
    as_of = dt.date(2024, 3, 10)
    feb = day_number_of(dt.date(2024, 2, 10))
    jan = day_number_of(dt.date(2024, 1, 31))
    mar = day_number_of(dt.date(2024, 3, 2))
    daily = spark.createDataFrame([(1, 7, feb, 1.0, 1, 1.0), (2, 7, feb, 2.0, 1, 2.0), (1, 7, jan, 4.0, 2, 4.0),
                                   (1, 8, mar, 9.0, 1, 9.0)], DAILY)
    got = advertisers.top_clients(daily, None, as_of, "month").collect()
    assert len(got) == 1
    r = got[0]
    assert (r.id_project, r.country_id, r.revenue_usd, r.previous_revenue_usd, r.clicks) == (7, None, 3.0, 4.0, 2)
    assert (r.period_start, r.period_end) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def test_click_quality_kinds(spark):
    # Made-up sessions and aways: one bot session, one foreign IP, a repeated click and a repeated delivery.
    sessions = spark.createDataFrame([
        (1, 1, 0, "UA"), (2, 1, 1, "UA"), (3, 1, None, " pl"), (4, 1, 0, "ua"), (5, 1, 0, None)],
        "id bigint, country_id smallint, flags int, ip_cc string")
    t = dt.datetime(2024, 1, 2, 10, 0)
    away = "id bigint, country_id smallint, id_session bigint, id_project bigint, date_diff int, date timestamp, " \
           "flags int, click_price decimal(19,4), id_currency int"
    aways = spark.createDataFrame([
        (1, 1, 1, 9, 45291, t, 0, None, None),
        (2, 1, 2, 9, 45291, t, 0, None, None),
        (3, 1, 3, 9, 45291, t, None, None, None),
        (4, 1, 4, 9, 45291, t, 2, None, None),
        (5, 1, 1, 9, 45291, t + dt.timedelta(minutes=1), 0, None, None),
        (5, 1, 1, 9, 45291, t + dt.timedelta(minutes=1), 0, None, None),
        (6, 1, 5, 9, 45291, t, 0, None, None)], away)
    rates = spark.createDataFrame([], "id_currency int, name string, rate_date date, value_to_usd decimal(18,9)")
    r = advertisers.click_quality_report(advertisers.classify_clicks(aways, sessions, rates)).first()
    assert r.total_click_cnt == 6
    assert (r.bot_click_cnt, r.non_billable_click_cnt, r.duplicate_click_cnt, r.foreign_click_cnt) == (1, 1, 1, 1)
    assert r.certified_click_cnt == 2 and r.bot_click_percent == round(100 / 6, 2)


def test_url_classes(spark):
    words = spark.createDataFrame([("de", 1, "jobs"), ("de", 2, "stellen angebote")], urls.SEARCH_WORD_SCHEMA)
    cases = [
        ("de", "https://www.site.example/jobs-koch/berlin", 1, "koch", "berlin", None),
        ("de", "/m/stellen-angebote-b%C3%A4cker", 1, "bäcker", None, None),
        ("de", "/jobs/bayern?main", 2, None, "bayern", None),
        ("de", "/jobs-acme+gmbh?comp", 3, None, None, "acme-gmbh"),
        ("de", "/company/-12/acme-gmbh", 4, None, None, "acme gmbh"),
        ("de", "/jdp/5/koch", 5, None, None, None),
        ("de", "/desc/5/koch", 6, None, None, None),
        ("de", "/away/5/x", 7, None, None, None),
        ("de", "/other?x=1", 8, None, None, None),
        ("de", "/other", 9, None, None, None),
        ("fr", "/search/nurse", 1, None, "nurse", None),
        ("fr", "/emploi-x", 9, None, None, None),
        ("de", "/JOBS-arzt/", 1, "arzt", None, None),
        ("de", "/jobsuche/berlin", 9, None, None, None),
        ("de", "/jdp/5/koch?from=mail", 8, None, None, None),
        ("de", "/", 9, None, None, None),
    ]
    df = spark.createDataFrame([(c, u) for c, u, *_ in cases], "country string, url string")
    got = {r.url: (r.type_id, r.keyword, r.region, r.company) for r in urls.classify_urls(df, words).collect()}
    assert got == {u: (t, k, g, c) for _, u, t, k, g, c in cases}


def _brute_increase(samples, offset_hours):
    out = {}
    for key in {s[0] for s in samples}:
        series = sorted((ts, v) for k, ts, v in samples if k == key and v is not None)
        prev = None
        for ts, v in series:
            inc = 0.0 if prev is None else (v - prev if v >= prev else v)
            day = (ts + dt.timedelta(hours=offset_hours)).date()
            out[(key, day)] = out.get((key, day), 0.0) + inc
            prev = v
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60 * 60 * 24 * 3),
                          st.one_of(st.none(), st.integers(0, 50))), min_size=1, max_size=40, unique_by=lambda t: (t[0], t[1])))
def test_counter_increase_matches_brute_force(spark, rows):
    base = dt.datetime(2024, 1, 1)
    samples = [(k, base + dt.timedelta(seconds=s), None if v is None else float(v)) for k, s, v in rows]
    df = spark.createDataFrame(samples, "k string, ts timestamp, value double")
    got = {(r.k, r.day): r.increase for r in counter_increase(df, ["k"], offset_hours=3).collect()}
    expected = _brute_increase(samples, 3)
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in expected.items() if v}


def point(ts, vals):
    return {"timestamp": ts, "values": vals}


def test_trends_skip_null_first_values(spark):
    doc = [[{"result": [{"check_url": "u", "items": [{"data": [point(86400 * 2, [3.0, 1.0]), point(86400 * 3, [None, 2.0]),
                                                              point(86400 * 4, [])]}]}]}]]
    df = spark.createDataFrame([("ua", "cook", json.dumps(doc))], "country string, keyword string, json string")
    got = [(r.date, r.value) for r in payloads.flatten_trends(df).collect()]
    assert got == [(dt.date(1970, 1, 3), 3.0)]


def test_web_report_round_trip(spark):
    random.seed(3)
    rows = [(f"2024010{random.randint(1, 9)}", f"/career/{i}/skills" if i % 3 == 0 else f"/p/{i}", str(i * 2))
            for i in range(20)]
    doc = {"dimensionHeaders": [{"name": "date"}, {"name": "landingPage"}], "metricHeaders": [{"name": "sessions"}],
           "rows": [{"dimensionValues": [{"value": d}, {"value": p}], "metricValues": [{"value": m}]} for d, p, m in rows]}
    df = spark.createDataFrame([("site", json.dumps(doc))], "domain string, json string")
    flat = payloads.flatten_web_report(df, {"date": "day", "landingPage": "page"}, {"sessions": "n", "users": "u"},
                                       keep=("domain",))
    flat = payloads.refine_page_type(flat.withColumn("page_name", F.lit("career")), "page_name", "page",
                                     [(r"/career/.+/skills", "career-skills")])
    got = sorted((r.day.strftime("%Y%m%d"), r.page, str(int(r.n)), r.u, r.page_name) for r in flat.collect())
    expected = sorted((d, p, m, None, "career-skills" if "skills" in p else "career") for d, p, m in rows)
    assert got == expected


def test_traffic_rules(spark):
    df = spark.createDataFrame([("UA", json.dumps({"1": ["ua"], "2": ["ua", "pl", "de"], "3": []}))],
                               "country string, json string")
    got = sorted(tuple(r) for r in payloads.flatten_traffic_rules(df).collect())
    assert got == [("ua", "1", "not allowed", "none"), ("ua", "2", "partially allowed", "de"),
                   ("ua", "2", "partially allowed", "pl")]


def test_ad_report_columns_and_currency_join(spark):
    def report(currency, earnings):
        heads = [{"name": "DATE"}, {"name": "COUNTRY_CODE"}, {"name": "CLICKS"},
                 {"name": "ESTIMATED_EARNINGS", "currencyCode": currency}]
        rows = [{"cells": [{"value": "2024-01-02"}, {"value": "ua"}, {"value": "3"}, {"value": earnings[0]}]},
                {"cells": [{"value": "2024-01-02"}, {"value": "pl"}, {"value": "1"}, {"value": earnings[1]}]}]
        return spark.createDataFrame([(json.dumps({"headers": heads, "rows": rows}),)], "json string")

    shared = ["action_date", "country_code", "clicks"]
    usd = payloads.flatten_ad_report(report("USD", ["1.5", "0.25"]), shared + ["estimated_earnings_usd"])
    eur = payloads.flatten_ad_report(report("EUR", ["1.4", "0.2"]), shared + ["estimated_earnings_eur", "missing"])
    got = sorted(tuple(r) for r in payloads.join_currency_versions(usd, eur.drop("missing"), shared).collect())
    assert got == [(dt.date(2024, 1, 2), "pl", "1", "0.25", "0.2"), (dt.date(2024, 1, 2), "ua", "3", "1.5", "1.4")]
    assert eur.first()["missing"] is None


def test_campaign_payload_shapes(spark):
    micros = spark.createDataFrame([(json.dumps({"campaign": {"id": 5, "name": "spring"}, "date": "2024-01-03",
                                                 "metrics": {"impressions": 10, "clicks": 2, "cost_micros": 1250000}}),)],
                                   "json string")
    urn = spark.createDataFrame([(json.dumps({"pivotValues": ["urn:li:sponsoredCampaign:77"],
                                              "dateRange": {"start": {"year": 2024, "month": 2, "day": 9}},
                                              "impressions": "4", "clicks": "n/a", "costInLocalCurrency": "3.5",
                                              "costInUsd": "3.9"}),)], "json string")
    budget = spark.createDataFrame([(json.dumps({"id": 9, "name": "app", "dailyBudgetAmount": {"amount": "20",
                                                                                                "currency": "EUR"},
                                                 "countriesOrRegions": ["DE", "AT"], "startTime": "2024-01-01"}),),
                                    (json.dumps({"id": 10, "name": "no budget"}),)], "json string")
    m = payloads.normalize_ad_campaigns(micros, "micros").first()
    assert (m.campaign_id, m.date, m.clicks, m.cost) == ("5", dt.date(2024, 1, 3), 2, 1.25)
    u = payloads.normalize_ad_campaigns(urn, "urn").first()
    assert (u.campaign_id, u.date, u.impressions, u.clicks, u.cost, u.cost_usd) == ("77", dt.date(2024, 2, 9), 4, 0, 3.5, 3.9)
    b = sorted(payloads.normalize_ad_campaigns(budget, "budget").collect(), key=lambda r: int(r.campaign_id))
    assert (b[0].daily_budget, b[0].currency, b[0].countries) == (20.0, "EUR", "DE, AT")
    assert (b[1].campaign_id, b[1].daily_budget, b[1].countries) == ("10", None, "")
    assert payloads.normalize_ad_campaigns(budget, "budget").columns == [f.name for f in payloads.CAMPAIGN_COST_SCHEMA]
