"""Days that a platform sends again, restated counts, and tables stored otherwise than declared."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adledger.operators import checks
from adledger.plans import feed_jobs, history_jobs, platform_jobs, schema_jobs
from builders import frame

DAY = dt.date(2025, 4, 1)
FEEDS = (
    "feed string, level string, entity_id long, account_id long, date date, updated_time timestamp,"
    " _fivetran_synced timestamp, name string, status string, objective string, campaign_id long,"
    " optimization_goal string, bid_strategy string, billing_event string, ad_set_id long, bid_type string,"
    " impressions long, reach long, inline_link_clicks long, spend double, cpc double, frequency double,"
    " clicks long, cpm double, ctr double, milestone string, action_video_type string, value double"
)


def stored(df, folder, name):
    df.write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def social_dir(spark, tmp_path_factory):
    """One invented ad that ran in two ad sets; its day was sent twice, and its plays restated from 7 to 8."""
    folder = str(tmp_path_factory.mktemp("social"))
    rows = [{"date_day": DAY, "account_id": 1, "campaign_id": 2, "ad_set_id": s, "ad_id": 9, "impressions": 50,
             "clicks": 1, "spend": 2.0} for s in (3, 4)]
    stored(frame(spark, "social_ad_report", rows + rows), folder, "social_ad_report")
    stored(frame(spark, "social_actions", [
        {"date": DAY, "ad_id": "9", "action_type": "video_view", "value": 10.0}]), folder, "social_actions")
    stamp = dt.datetime(2025, 4, 2)
    video = [{"feed": "video", "level": "ad", "entity_id": 9, "account_id": 1, "date": DAY, "milestone": m,
              "updated_time": stamp + dt.timedelta(hours=h), "_fivetran_synced": stamp, "action_video_type": "total",
              "value": v} for m, h, v in (("play", 0, 7.0), ("play", 1, 8.0), ("p25", 0, 4.0), ("p25", 0, 4.0))]
    reach = {"feed": "daily", "level": "campaign", "entity_id": 2, "account_id": 1, "date": DAY, "updated_time": stamp,
             "_fivetran_synced": stamp, "reach": 33}
    feeds = [tuple(row.get(part.split()[0]) for part in FEEDS.split(",")) for row in [*video, reach]]
    stored(spark.createDataFrame(feeds, FEEDS), folder, "social_feeds")
    stored(frame(spark, "ad_report", []), folder, "ad_report")
    stats = ("date date, advertiser_id long, campaign_id long, ad_group_id long, ad_id long, campaign_name string,"
             " ad_group_name string, ad_name string, device string, cost double, impressions long, clicks long,"
             " video_views long, video_views_p_25 long, video_views_p_50 long, video_views_p_75 long, video_views_p_100 long")
    devices = [(DAY, 1, 5, 6, 7, "c", None, "a", d, 1.0, 100, 2, v, 4, 3, 2, 1) for d, v in (("tv", 9), ("phone", None))]
    stored(spark.createDataFrame(devices, stats), folder, "video_platform_stats")
    return folder


def test_a_day_sent_twice_counts_once_at_every_level(spark, social_dir):
    ads = platform_jobs.social_ad_daily(spark, social_dir).collect()
    assert [(r.impressions, r.video_view_3_sec, r.video_play, r.video_p25) for r in ads] == [(50, 10.0, 8.0, 4.0)] * 2
    [campaign] = platform_jobs.social_campaign_daily(spark, social_dir).collect()
    assert (campaign.impressions, campaign.video_view_3_sec, campaign.video_play, campaign.reach_daily) == (100, 10.0, 8.0, 33)
    stack = platform_jobs.social_level_stack(spark, social_dir).groupBy("table_level").agg(F.sum("impressions")).collect()
    assert {tuple(r) for r in stack} == {("ad", 100), ("ad_set", 100), ("campaign", 100)}
    assert feed_jobs.propagated_reach(spark, social_dir).count() == 5


def test_a_restated_count_replaces_the_earlier_one(spark, social_dir):
    plays = feed_jobs.social_performance_daily(spark, social_dir).select("level", "video_play").distinct().collect()
    assert {tuple(r) for r in plays} == {("ad", 8.0), ("ad_set", 8.0), ("campaign", 8.0)}
    assert {r.video_play for r in feed_jobs.video_funnel(spark, social_dir).collect()} == {8.0}


def test_mart_holds_each_ad_day_once(spark, social_dir):
    rows = {(r.source_relation, r.ad_group_id): r for r in platform_jobs.cross_platform_mart(spark, social_dir).collect()}
    assert set(rows) == {("facebook_ads", "3"), ("facebook_ads", "4"), ("video_platform", "6")}
    assert [rows["facebook_ads", s].video_play for s in "34"] == [None, 8]  # in one of its ad sets
    assert [rows["facebook_ads", s].impressions for s in "34"] == [50, 50]
    tv = rows["video_platform", "6"]
    assert (tv.impressions, tv.clicks, tv.spend, tv.video_view, tv.video_play, tv.video_views_p_25) == (200, 4, 2.0, 9, 200, 8)


def test_inventory_reports_columns_as_stored(spark, small_dir, tmp_path):
    for name in schema_jobs.ALL_TABLES:
        table = spark.read.parquet(f"{small_dir}/{name}.parquet").limit(1)
        if name == "campaign_history":
            table = table.selectExpr("float(budget) AS Budget", "* EXCEPT (budget, updated_at)")
        stored(table, str(tmp_path), name)
    found = schema_jobs.table_column_inventory(spark, str(tmp_path)).where("table_name = 'campaign_history'").collect()
    assert tuple(found[0])[1:] == ("Budget", "float", 1)
    assert "updated_at" not in {r.column_name for r in found}


def test_histories_without_time_columns(spark, small_dir, tmp_path):
    campaigns = spark.read.parquet(f"{small_dir}/campaign_history.parquet")
    stored(campaigns.drop("updated_at", "_fivetran_synced"), str(tmp_path), "campaign_history")
    stored(spark.read.parquet(f"{small_dir}/ad_history.parquet"), str(tmp_path), "ad_history")
    stored(campaigns.select("budget"), str(tmp_path), "other_history")
    latest = history_jobs.dedupe_history_no_time(spark, str(tmp_path))
    assert latest.count() == campaigns.select("campaign_id").distinct().count()
    summary = {r.table_name: r for r in history_jobs.dedupe_all_histories(spark, str(tmp_path)).collect()}
    assert summary["ad_history"].error is None and summary["ad_history"].rows_out
    assert "neither updated_at" in summary["campaign_history"].error and summary["campaign_history"].rows_out is None
    assert "no id column" in summary["other_history"].error


def test_errors_below_a_billionth_are_zero(spark):
    ratios = spark.createDataFrame([(1.0, 1.0 - 4e-10), (1.0, 1.0 - 2.123456789e-3)], "imps double, cost double")
    errors = [r[0] for r in ratios.select(checks._error(F.col("imps"), F.col("cost"))).collect()]
    assert errors == [0.0, 1.0 - (1.0 - 2.123456789e-3)]
