"""Help-desk classes, email experiment metrics and review syncing on small made-up records."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemart.plans import email_tests, helpdesk, reviews


def _payload(client, category, request):
    return json.dumps({"custom_fields": {"type_client": client, "type_category": category, "type_request": request}})


def _feed(spark, path, payloads, entries):
    """A payload feed of made-up ticket payloads and dictionary entries."""
    schema = ("record_id long, ticket_payload struct<ticket_id: long, polled_at: timestamp_ntz, payload: string>, "
              "ticket_dictionary struct<kind: string, entry_id: long, parent_id: long, source_value: string>")
    rows = [(i, (i, dt.datetime(2024, 1, 1), p), None) for i, p in enumerate(payloads)]
    rows += [(100 + i, None, e) for i, e in enumerate(entries)]
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{path}/payload_feed.parquet")


def test_class_sync_adds_unseen_classes_below_their_parents(spark, tmp_path):
    known = [("client", 1, None, "A"), ("category", 10, 1, "x"), ("request", 100, 10, "r"), ("agent", 5, None, "77"), ("client", 2, None, "Unused")]
    _feed(spark, tmp_path, [_payload("A", "x", "r"), _payload("B", "x", "r"), _payload("B", "x", "r"), _payload("A", None, "lost"),
                            _payload(None, "lost", None), _payload("A", "y", None), "not json"], known)
    target = str(tmp_path / "dictionary")
    rows = helpdesk.ticket_class_sync(spark, str(tmp_path), target).collect()
    assert {(r.client, r.category, r.request): r.is_new for r in rows} == {
        ("A", None, None): False, ("Unused", None, None): False, ("B", None, None): True, ("A", "x", None): False,
        ("A", "y", None): True, ("B", "x", None): True, ("A", "x", "r"): False, ("B", "x", "r"): True}
    assert {r.entry_id for r in rows if not r.is_new} == {1, 2, 10, 100}
    stored = [tuple(r) for r in spark.read.parquet(target).select("kind", "entry_id", "parent_id", "source_value").collect()]
    assert set(known) <= set(stored) and len(stored) == 9

    _feed(spark, tmp_path / "again", [_payload("B", "x", "r")], stored)
    again = helpdesk.ticket_class_sync(spark, str(tmp_path / "again")).collect()
    assert len(again) == 8 and not any(r.is_new for r in again)


def test_letter_metrics_count_each_letter_once_on_the_day_of_sending(spark):
    sent, later = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 3, 9)
    letters = spark.createDataFrame([(1, 7, 50, 8, sent), (1, 7, 51, 8, sent)], "country_id int, id_account long, letter_id long, letter_type int, sent_at timestamp_ntz")
    actions = spark.createDataFrame(
        [(1, 50, "open", 0, later), (1, 50, "open", 0, later), (2, 50, "visit", 1, later), (3, 51, "visit", None, later), (4, 51, "jdp", 0, later)],
        "action_id long, letter_id long, kind string, is_mobile int, action_at timestamp_ntz")
    rows = email_tests.letter_metrics(letters, actions).groupBy("metric_name", "day").agg(F.sum("metric_cnt").alias("n")).collect()
    assert {(r.metric_name, r.day.day): r.n for r in rows} == {
        ("letters_sent", 1): 2, ("letters_opened", 1): 2, ("letters_clicked", 1): 2, ("jdps", 3): 1}


def test_away_metrics_split_by_the_way_to_the_advertiser(spark):
    # (id, session, account, click, job page, letter type, project, price)
    aways = spark.createDataFrame(
        [(1, 1, 7, 30, None, None, 5, 1.0), (2, 1, 7, None, 40, 8, 5, 2.0), (3, 2, 7, None, None, None, 5, 4.0), (4, 1, 7, None, None, None, 6, None)],
        "id long, id_session long, id_account long, id_click long, id_jdp long, letter_type int, id_project long, usd_price double") \
        .withColumns({"country_id": F.lit(1), "date_diff": F.lit(45290), "flags": F.lit(None).cast("int")})
    clicks = spark.createDataFrame([(1, 30, 9)], "country_id int, id long, id_alertview long")
    conversions = spark.createDataFrame([(1, 2), (1, 2)], "country_id int, id_away long")
    sessions = spark.createDataFrame([(1, 1, None), (1, 2, 1)], "country_id int, id long, flags int")  # the second is a robot's
    got = email_tests.away_metrics(aways, clicks, conversions, sessions).groupBy("metric_name").agg(F.sum("metric_cnt").alias("n")).collect()
    assert {r.metric_name: r.n for r in got} == {
        "serp_aways": 1, "serp_revenue": 1, "jdp_aways": 1, "jdp_revenue": 2, "letter_aways": 1, "letter_revenue": 2, "total_aways": 3,
        "total_revenue": 3, "conversion_aways": 2, "conversion_revenue": 3, "conversions": 1}


def test_reviews_of_both_stores_take_the_stored_shape(spark):
    payloads = spark.createDataFrame([
        (1, json.dumps({"reviewId": "a", "score": 4, "content": "fine", "at": "2024-03-13T09:29:17", "repliedAt": None})),
        (2, json.dumps({"id": "b", "attributes": {"rating": 1, "title": "slow", "body": "very", "territory": "ITA",
                                                  "createdDate": "2024-02-22T05:23:52-08:00"}}))], "platform_type int, payload string")
    territories = spark.createDataFrame([("ITA", "it")], "territory string, country_code string")
    got = {r.review_id: r for r in reviews.store_reviews(payloads, territories, "Europe/Kyiv").collect()}
    assert (got["a"].score, got["a"].review_text, got["a"].published_at) == (4, "fine", dt.datetime(2024, 3, 13, 9, 29, 17))
    assert (got["b"].country_code, got["b"].review_text, got["b"].published_at) == ("it", "slow. very", dt.datetime(2024, 2, 22, 15, 23, 52))
