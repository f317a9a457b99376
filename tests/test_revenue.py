"""Later runs of loads that recompute the newest days."""

from __future__ import annotations

import datetime as dt
import shutil

from comparison import as_sorted_rows
from tidemart.plans import loads, revenue


def test_later_run_replaces_the_newest_days_only(spark, small_dir, tmp_path):
    whole = revenue.project_conversions_daily(spark, small_dir).collect()
    last = max(r.date_diff for r in whole)
    # The rows arrive in two parts: at first without those of the last days and without half the conversions.
    folder, target = tmp_path / "tables", str(tmp_path / "mart")
    folder.mkdir()
    for name in ("web_session", "currency_rate"):
        shutil.copy(f"{small_dir}/{name}.parquet", folder)
    spark.read.parquet(f"{small_dir}/session_away.parquet").where(f"date_diff <= {last - 3}").write.parquet(str(folder / "session_away.parquet"))
    spark.read.parquet(f"{small_dir}/mail_feed.parquet").where("record_id % 2 = 0").write.parquet(str(folder / "mail_feed.parquet"))
    first = revenue.project_conversions_daily(spark, str(folder), target).collect()
    second = revenue.project_conversions_daily(spark, small_dir, target).collect()
    closed = last - revenue.RECOMPUTED_DAYS
    assert as_sorted_rows(r for r in second if r.date_diff > closed) == as_sorted_rows(r for r in whole if r.date_diff > closed)
    assert as_sorted_rows(r for r in second if r.date_diff <= closed) == as_sorted_rows(r for r in first if r.date_diff <= closed)


def test_nightly_restatement_leaves_older_days(spark, tmp_path):
    def away(i, day, loaded):
        return i, 1, 45290 + day, dt.datetime(2024, 1, 1) + dt.timedelta(days=loaded), 2.0

    aways = spark.createDataFrame([away(1, 0, 0), away(2, 0, 9), away(3, 5, 5), away(4, 5, 9), away(5, 5, 11)],
                                  "id long, country_id int, date_diff int, loaded_at timestamp_ntz, click_price double")
    target = str(tmp_path / "totals")
    for run in (1, 6, 10):
        loads.restate_into(aways, dt.date(2024, 1, 1) + dt.timedelta(days=run), target)
    # The row of the first day that came after nine days is too late, that of the last one has not come yet.
    assert sorted((r.date_diff, r.aways) for r in spark.read.parquet(target).collect()) == [(45290, 1), (45295, 2)]
    done = loads.restated_totals(aways, until=dt.date(2024, 1, 11))
    assert sorted((r.date_diff, r.aways) for r in done.collect()) == [(45290, 1), (45295, 2)]
