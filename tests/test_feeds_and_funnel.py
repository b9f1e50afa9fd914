"""CSV feeds with declared schemas, and the social video funnel."""

from __future__ import annotations

import datetime as dt
import os

from adledger.operators import platform
from adledger.sources.feeds import US_DATES, read_feed


def test_read_feed_parses_us_dates_and_keeps_bad_rows(spark, scratch):
    # Made-up offline spend sheet for the test; the last row has a malformed amount.
    path = os.path.join(scratch, "offline.csv")
    with open(path, "w") as fh:
        fh.write("date,channel,spend\n3/7/2025,radio,120.5\n12/31/2024,print,80\nnot a date,tv,abc\n")
    df = read_feed(spark, path, "date date, channel string, spend double", date_format=US_DATES)
    rows = {r["channel"]: r for r in df.collect()}
    assert rows["radio"]["date"] == dt.date(2025, 3, 7) and rows["radio"]["spend"] == 120.5
    assert rows["print"]["date"] == dt.date(2024, 12, 31)
    assert rows["tv"]["_corrupt_record"] is not None


def test_video_funnel_sums_milestones_without_fan_out(spark):
    d = dt.date(2025, 5, 1)
    feed = "date date, ad_id string, action_video_type string, value double"
    plays = spark.createDataFrame([(d, "11", "total", 100.0), (d, "11", "auto", 5.0), (d, "12", "total", 40.0)], feed)
    p25 = spark.createDataFrame([(d, "11", "total", 60.0), (d, "11", "total", 10.0), (d, "99", "total", 1.0)], feed)
    p100 = spark.createDataFrame([(d, "12", "total", 8.0)], feed)
    report = spark.createDataFrame([(d, 1, 2, 3, 11)],
                                   "date_day date, account_id long, campaign_id long, ad_set_id long, ad_id long")
    out = {r["ad_id"]: r for r in platform.video_funnel(plays, {"25": p25, "100": p100}, report).collect()}
    assert set(out) == {11, 12}
    assert out[11]["video_play"] == 100 and out[11]["video_p25"] == 70 and out[11]["video_p100"] is None
    assert out[11]["campaign_id"] == 2 and out[12]["campaign_id"] is None and out[12]["video_p100"] == 8
