"""Outreach, CRM, lineage and mail-reputation views on small frames built here (all names and values made up)."""

from __future__ import annotations

import datetime as dt
import json

from tidemart.plans import crm, outreach

LOG = "id long, id_domain long, id_account long, old_status int, new_status int, dt_created timestamp"


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_ownership_summary_takes_each_owners_latest_episode(spark):
    log = spark.createDataFrame([
        (1, 7, 100, 1, 2, t(1)), (2, 7, 100, 2, 3, t(3)),      # owner 100, first episode
        (3, 7, 200, 3, 40, t(4)),                               # owner 200, domain lost
        (4, 7, 100, 40, 5, t(6)), (5, 7, 100, 5, 6, t(6, 5)),   # owner 100 again: its latest episode
        (6, 8, 300, 1, 32, t(2)),                               # another domain, rejected, same-day episode
    ], LOG)
    got = {(r.id_domain, r.id_account): r for r in outreach.ownership_summary(log).collect()}
    a = got[(7, 100)]
    assert (a.episode, a.first_status_in_work, a.last_status_in_work, a.days_processing) == (3, 40, 6, 1)
    assert (a.domain_lost_status, a.domain_rejected_status, a.num_account_work_w_domain) == (1, 0, 2)
    b = got[(7, 200)]
    assert (b.episode, b.first_status_in_work, b.last_status_in_work) == (2, 3, 40)
    c = got[(8, 300)]
    assert (c.days_processing, c.domain_rejected_status, c.num_account_work_w_domain) == (1, 1, 1)


def test_status_funnel_flags_and_winning_link(spark):
    log = spark.createDataFrame([(1, 7, 100, 1, 35, t(1)), (2, 7, 100, 35, 36, t(2)), (3, 8, 200, 1, 2, t(2))], LOG)
    domains = spark.createDataFrame([(7, 100, 36, t(2)), (8, 200, 2, t(2))],
                                    "id long, id_account long, id_status int, last_dt timestamp")
    links = spark.createDataFrame([(50, 7, 100, t(2), "https://donor.example/a", None),
                                   (51, 7, 100, t(2), "https://donor.example/b", t(3)),
                                   (52, 7, 999, t(2), "https://donor.example/c", None)],
                                  "id long, id_domain long, id_account long, created timestamp, donor_url string, "
                                  "date_deleted timestamp")
    rows = {r.id: r for r in outreach.status_funnel(log, domains, links).collect()}
    assert len(rows) == 3
    assert (rows[1].domain_hard_reject, rows[1].domain_easy_reject, rows[1].domain_rejected_status) == (1, 0, 1)
    assert rows[2].closed_won_link_id == 50 and rows[3].closed_won_link_id is None


def test_opportunity_best_activity(spark):
    accounts = spark.createDataFrame([(1, "Acme")], "id long, name string")
    opps = spark.createDataFrame([(10, 1, "open"), (11, 1, "won"), (12, 2, "lost")], "id long, id_account long, stage string")
    acts = spark.createDataFrame([
        (1, 10, "call", None, t(5), True), (2, 10, "email", "reply", t(2), True), (3, 10, "visit", "deal", t(9), False),
        (4, 11, "call", None, t(1), True), (5, 11, "call", None, t(3), True),
    ], "id long, id_opportunity long, type string, result string, completed_at timestamp, is_finished boolean")
    got = {r.id_opportunity: (r.account_name, r.activity_id) for r in crm.opportunity_view(accounts, opps, acts).collect()}
    assert got == {10: ("Acme", 2), 11: ("Acme", 5), 12: (None, None)}


def test_case_activity_counts_are_zero_filled(spark):
    cases = spark.createDataFrame([(1,), (2,)], "id long")
    acts = spark.createDataFrame([(1, 1, "Email"), (1, 1, "Email"), (2, 1, " call "), (3, 1, "Task")],
                                 "id long, id_case long, type string")
    got = {r.id_case: (r.emails, r.calls, r.tasks, r.visits) for r in crm.case_activity_summary(cases, acts).collect()}
    assert got == {1: (1, 1, 1, 0), 2: (0, 0, 0, 0)}


TRANS = """<transformation><info><name>load_clicks</name><directory>/etl</directory></info>
<connection><name>src</name><type>POSTGRESQL</type><server>db1</server><database>raw</database></connection>
<connection><name>dst</name><type>MSSQL</type><server>db2</server><database>dwh</database></connection>
<order><hop><from>read_a</from><to>write</to><enabled>Y</enabled></hop>
<hop><from>read_b</from><to>write</to><enabled>N</enabled></hop></order>
<step><name>read_a</name><type>TableInput</type><connection>src</connection><sql>select * from a</sql></step>
<step><name>read_b</name><type>TableInput</type><connection>src</connection><sql>select * from b</sql></step>
<step><name>write</name><type>TableOutput</type><connection>dst</connection><schema>mart</schema><table>clicks</table>
<truncate>Y</truncate></step>
<step><name>upsert</name><type>InsertUpdate</type><connection>dst</connection><lookup><schema>mart</schema>
<table>users</table></lookup></step>
<step><name>run</name><type>ExecSQL</type><connection>dst</connection><sql>call mart.rebuild()</sql></step>
</transformation>"""

JOB = """<job><name>nightly</name><directory>/jobs</directory>
<hops><hop><from>start</from><to>t2</to><enabled>N</enabled></hop></hops>
<entries><entry><name>t1</name><type>TRANS</type><transname>load_clicks</transname>
<directory>${Internal.Entry.Current.Directory}/sub</directory></entry>
<entry><name>t2</name><type>TRANS</type><transname>old</transname><directory>/x</directory></entry>
<entry><name>start</name><type>SPECIAL</type></entry></entries></job>"""


def test_review_payloads_and_soft_delete_sync(spark):
    from tidemart.plans import reviews

    # Made-up store payloads and a made-up stored table.
    apple = {"data": [{"id": "a1", "attributes": {"territory": "DEU", "rating": 4, "title": "Good", "body": "Works",
                                                   "createdDate": "2024-01-02T10:00:00"}},
                      {"id": "a2", "attributes": {"territory": "XYZ", "rating": 1, "title": "Bad", "body": "Crashes",
                                                   "createdDate": "2024-01-03T10:00:00"},
                       "responseDate": "2024-01-04T09:00:00"}]}
    play = {"reviews": [{"reviewId": "g1", "score": 5, "content": "Great", "at": "2024-01-05T00:00:00"}]}
    terr = spark.createDataFrame([("DEU", "DE")], "alpha3 string, alpha2 string")
    fresh = reviews.normalize_app_store(spark.createDataFrame([(json.dumps(apple),)], "json string"), terr).unionByName(
        reviews.normalize_google_play(spark.createDataFrame([("en", json.dumps(play))], "lang string, json string")))
    got = {r.review_id: (r.platform_type, r.country_code, r.language_code, r.score, r.review_text) for r in fresh.collect()}
    assert got == {"a1": (1, "de", None, 4, "Good. Works"), "a2": (1, "xyz", None, 1, "Bad. Crashes"),
                   "g1": (2, None, "en", 5, "Great")}
    stored = spark.createDataFrame([
        (1, "a1", None, "de", 3, "Good. Works", dt.datetime(2024, 1, 2, 10), None, False, 77),
        (2, "g0", "en", None, 2, "Old", dt.datetime(2023, 12, 1), None, False, None),
    ], reviews.REVIEW_SCHEMA)
    synced = {r.review_id: r for r in reviews.sync_soft_delete(stored, fresh).collect()}
    assert {k: r.change for k, r in synced.items()} == {"a1": "changed", "a2": "new", "g1": "new", "g0": "deleted"}
    assert (synced["a1"].score, synced["a1"].ticket_id) == (4, 77)
    assert synced["g0"].is_deleted and not synced["a1"].is_deleted
    table = spark.createDataFrame([tuple(r[c] for c in reviews.REVIEW_SCHEMA.fieldNames()) for r in synced.values()],
                                  reviews.REVIEW_SCHEMA)
    hist = {r.platform_type: (r.histogram, r.ratings) for r in reviews.score_histograms(table).collect()}
    assert hist == {1: ([1, 0, 0, 1, 0], 2), 2: ([0, 0, 0, 0, 1], 1)}
    modes = {r.platform_type: r.mode for r in reviews.modal_scores(table).collect()}
    assert modes == {1: 1, 2: 5}


def test_page_reviews(spark):
    from tidemart.plans import reviews

    # A made-up review page.
    data = {"props": {"pageProps": {"reviews": [
        {"id": "r1", "rating": 5, "language": "en", "dates": {"publishedDate": "2024-01-02T23:30:00Z"},
         "consumer": {"countryCode": "GB"}},
        {"id": "r2", "rating": 2, "language": "de", "dates": {"publishedDate": "2024-01-03T08:00:00Z"},
         "reply": {"publishedDate": "2024-01-04T08:00:00Z"}, "consumer": {"countryCode": "DE"}}]}}}
    html = ('<html><div class="x" data-rating-component="true"><p class="y"> 4,3</p></div>'
            f'<script id="__NEXT_DATA__" type="application/json">{json.dumps(data)}</script></html>')
    pages = spark.createDataFrame([(1, html), (2, "<html>no reviews</html>")], "page_id long, html string")
    got = sorted(tuple(r) for r in reviews.extract_page_reviews(pages).collect())
    assert got == [(1, "r1", dt.date(2024, 1, 2), None, 5, "GB", "en"),
                   (1, "r2", dt.date(2024, 1, 3), dt.date(2024, 1, 4), 2, "DE", "de")]
    assert {r.page_id: r.score for r in reviews.page_scores(pages).collect()} == {1: 4.3, 2: None}


def test_conversion_report_puts_actions_side_by_side(spark):
    from tidemart.plans import affiliates

    stats = spark.createDataFrame([
        ("p1", "2024-01-02", "s1", "Apply", 10, 2, 100, 5), ("p1", "2024-01-02", "s1", "Apply", 10, 1, 0, 0),
        ("p1", "2024-01-02", "s1", "Click apply", 4, 4, 0, 0), ("p1", "2024-01-02", None, "Apply", 0, 0, 0, 0),
        ("p1", "2024-01-02", "Total by date", "Apply", 99, 99, 0, 0), ("p1", "2024-01-02", "s2", "Click apply", 3, 1, 0, 0),
    ], "partner string, date string, sub_source string, target_action string, click_cnt long, conversion_cnt long, "
       "benchmark_click_cnt long, benchmark_conversion_cnt long")
    got = {r.sub_source: (r.a_click_cnt, r.a_conversion_cnt, r.a_conversion_rate, r.ca_click_cnt, r.ca_conversion_rate)
           for r in affiliates.conversion_report(stats).collect()}
    assert got == {"s1": (20, 3, 15.0, 4, 100.0), "undefined": (0, 0, 0.0, 0, 0.0), "s2": (0, 0, 0.0, 3, 33.33)}


def test_unify_ad_clicks(spark):
    from tidemart.plans import advertisers

    schema = "campaign_name string, day date, clicks long"
    d = dt.date(2024, 1, 5)
    platforms = {"adwords": spark.createDataFrame([("brand", d, 3), ("brand", d, 2)], schema),
                 "facebook": spark.createDataFrame([("brand", d, 7)], schema),
                 "bing": spark.createDataFrame([("generic", dt.date(2020, 1, 1), 9)], schema)}
    labels = spark.createDataFrame([("brand_facebook", 12, "Social", "paid", "fb", "meta", "mobile")],
                                   "campaign_name string, label_id int, traffic_source_name string, type string, "
                                   "label string, source string, device string")
    got = {r.campaign_name: (r.source, r.clicks, r.label_id)
           for r in advertisers.unify_ad_clicks(platforms, labels, since="2021-01-01").collect()}
    assert got == {"brand": ("adwords", 5, None), "brand_facebook": ("facebook", 7, 12)}


def test_email_test_signature_and_trackable_conversions(spark):
    from pyspark.sql import functions as F

    from tidemart.plans import email

    tests = spark.createDataFrame([(i, dt.date(2024, 1, 1), None if i != 3 else dt.date(2024, 1, 2)) for i in range(1, 10)],
                                  "id int, date_start date, date_end date")
    assign = spark.createDataFrame([(1, 5, i, i % 2) for i in range(1, 10)] + [(1, 6, 3, 1)],
                                   "country_id int, id_account long, id_test int, id_group int")
    got = {r.id_account: r.test_signature for r in email.test_signature(assign, tests, F.lit(dt.date(2024, 1, 10))).collect()}
    assert got == {5: "9:1,8:0,7:1,6:0,5:1,4:0,2:0,"}
    aways = spark.createDataFrame([(1, 10, 45300), (1, 10, 45310), (1, 11, 45310)], "country_id int, id_project long, date_diff int")
    conv = spark.createDataFrame([(1, 10, 45305), (1, 10, 45320)], "country_id int, id_project long, date_diff int")
    flags = sorted((r.id_project, r.date_diff, r.trackable) for r in email.trackable_conversions(aways, conv).collect())
    assert flags == [(10, 45300, False), (10, 45310, True), (11, 45310, False)]


def test_checks_and_audit_state(spark):
    bulk = spark.createDataFrame([(1, dt.date(2024, 1, 2), 10), (1, dt.date(2024, 1, 2), 5)], "id_account long, day date, checks long")
    plugin = spark.createDataFrame([(1, t(2, 3)), (2, t(3, 1))], "id_account long, event_time timestamp")
    accounts = spark.createDataFrame([(1, "Ann"), (2, "Bo")], "id long, name string")
    got = sorted((r.id_account, r.day, r.bulk_checks, r.plugin_checks, r.checks, r.account_name)
                 for r in outreach.checks_per_agent(bulk, plugin, accounts).collect())
    assert got == [(1, dt.date(2024, 1, 2), 15, 1, 16, "Ann"), (2, dt.date(2024, 1, 3), 0, 1, 1, "Bo")]
    ents = spark.createDataFrame([(1,), (2,)], "id long")
    log = spark.createDataFrame([(1, "team", t(1), "a", "b"), (1, "team", t(3), "b", "c"), (1, "delete", t(2), None, None),
                                 (1, "rename", t(4), "x", "y")],
                                "id_entity long, action string, changed_at timestamp, old_value string, new_value string")
    got = {r.id_entity: (r.deleted_at, r.old_team, r.new_team) for r in outreach.state_from_audit_log(ents, log).collect()}
    assert got == {1: (t(2), "b", "c"), 2: (None, None, None)}


def test_sync_hierarchy_keeps_ids_and_numbers_new_nodes(spark):
    from tidemart.plans import tickets

    node = "id long, parent_id long, name string"
    clients = spark.createDataFrame([(1, None, "acme")], node)
    categories = spark.createDataFrame([(10, 1, "billing")], node)
    requests = spark.createDataFrame([], node)
    paths = spark.createDataFrame([("acme", "billing", "refund"), ("acme", "login", "reset"), ("beta", "billing", "refund"),
                                   ("acme", "billing", "refund"), ("beta", None, None)],
                                  "client string, category string, request string")
    c, g, r = tickets.sync_hierarchy([clients, categories, requests], paths, ["client", "category", "request"])
    assert sorted(tuple(x) for x in c.collect()) == [(1, None, "acme"), (2, None, "beta")]
    assert sorted(tuple(x) for x in g.collect()) == [(10, 1, "billing"), (11, 1, "login"), (12, 2, "billing")]
    assert sorted(tuple(x) for x in r.collect()) == [(1, 10, "refund"), (2, 11, "reset"), (3, 12, "refund")]


def test_accounts_with_the_same_tests_are_counted_together(spark):
    from pyspark.sql import functions as F

    from tidemart.plans.email_tests import PARTS, daily_members

    profiles = spark.range(0, 400, 1, 8).selectExpr("1 as country_id", "id as id_account", "array(struct(7 as id_test, 1 as id_group)) as _tests")
    days = daily_members(profiles, dt.date(2024, 1, 1), dt.date(2024, 1, 3)).withColumn("task", F.spark_partition_id())
    assert days.count() == 3 * 400 and days.select("task").distinct().count() <= PARTS
