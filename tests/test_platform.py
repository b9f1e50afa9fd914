"""Platform marts: running reach, level stack, social roll-ups and the cross-platform mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adledger.operators import platform
from adledger.plans import platform_jobs


def test_propagate_reach_matches_descending_range_window(spark):
    rows = []
    for i in range(60):
        day = dt.date(2025, 1, 1 + i % 10)
        rows.append((1, 10 + i % 2, 100 + i % 3, 1000 + i % 5, day, None if i % 7 == 0 else float(i * 13 % 50),
                     "c", None if i % 11 == 0 else "s", "a"))
    df = spark.createDataFrame(rows, "account_id long, campaign_id long, ad_set_id long, ad_id long, date_day date, "
                                     "lifetime_reach double, campaign_name string, ad_set_name string, ad_name string")
    got = platform.propagate_reach(df)
    want = df
    for col_name, keys, name in platform.REACH_LEVELS:
        w = Window.partitionBy(*keys).orderBy(F.col("date_day").desc())
        want = want.withColumn(col_name, F.when(F.col(name).isNotNull(), F.max("lifetime_reach").over(w)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_social_levels_sum_to_the_same_totals(spark, small_dir):
    jobs = (platform_jobs.social_ad_daily, platform_jobs.social_adset_daily, platform_jobs.social_campaign_daily)
    measures = ("impressions", "page_engagement", "video_play")
    totals = [tuple(job(spark, small_dir).agg(*[F.sum(c) for c in measures]).first()) for job in jobs]
    assert totals[0] == totals[1] == totals[2] and None not in totals[0]
    report = spark.read.parquet(f"{small_dir}/social_ad_report.parquet")
    assert totals[0][0] == report.distinct().agg(F.sum("impressions")).first()[0]


def test_level_stack_spans_and_stamp(spark, small_dir):
    run = dt.datetime(2025, 7, 1, 12, 0, 0)
    stack = platform_jobs.social_level_stack(spark, small_dir, run_time=run)
    assert {r["run_time"] for r in stack.select("run_time").distinct().collect()} == {"2025-07-01 05:00:00"}
    bad = stack.filter((F.col("date_day") < F.col("start_date_reporting"))
                       | (F.col("date_day") > F.col("end_date_reporting")))
    assert bad.count() == 0


def test_cross_platform_mart_counts_everything_once(spark, small_dir):
    mart = platform_jobs.cross_platform_mart(spark, small_dir)
    assert mart.count() == mart.select("source_relation", "date_day", "campaign_id", "ad_group_id", "ad_id").distinct().count()
    tables = {"tiktok_ads": "ad_report", "facebook_ads": "social_ad_report", "video_platform": "video_platform_stats"}
    sums = {r[0]: tuple(r)[1:] for r in mart.groupBy("source_relation").agg(F.sum("impressions"), F.sum("clicks")).collect()}
    for source, name in tables.items():
        table = spark.read.parquet(f"{small_dir}/{name}.parquet").distinct()
        assert sums[source] == tuple(table.agg(F.sum("impressions"), F.sum("clicks")).first())
    plays = mart.where("source_relation = 'tiktok_ads'").agg(F.sum("video_play")).first()[0]
    report = spark.read.parquet(f"{small_dir}/ad_report.parquet").distinct()
    assert plays == report.agg(F.sum("video_play_actions")).first()[0]
    flagged = mart.filter(F.col("video_flag") == "video").select("campaign_name", "ad_group_name", "ad_name").collect()
    assert all(any("video" in (v or "").lower() for v in r) for r in flagged)


def test_infer_clicks_and_latest_lifetime(spark):
    basic = spark.createDataFrame([(10.0, 2.5), (3.0, 0.0), (None, 1.0)], "spend double, cpc double")
    assert [r["clicks_all"] for r in platform.infer_clicks(basic).collect()] == [4.0, None, None]
    t0 = dt.datetime(2025, 1, 1)
    lifetime = spark.createDataFrame(
        [("1", "9", t0, 5, 50, 40, 1.0), ("1", "9", t0 + dt.timedelta(days=1), 7, 70, 60, 2.0)],
        "account_id string, campaign_id string, _fivetran_synced timestamp, clicks long, impressions long, "
        "reach long, spend double")
    out = platform.latest_lifetime(lifetime, ["account_id", "campaign_id"]).collect()
    assert len(out) == 1 and out[0]["lifetime_reach"] == 60 and out[0]["account_id"] == 1


def test_attach_lifetime_reach_uses_the_rows_own_level_and_never_duplicates(spark):
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    stack = spark.createDataFrame([
        (d1, 1, 10, 100, 1000, platform.LEVEL_TAGS["ad"]),
        (d1, 1, 10, 100, None, platform.LEVEL_TAGS["ad_set"]),
        (d1, 1, 10, None, None, platform.LEVEL_TAGS["campaign"]),
        (d2, 1, 10, None, None, platform.LEVEL_TAGS["campaign"]),
    ], "date_day date, account_id long, campaign_id long, ad_set_id long, ad_id long, table_level string")
    snaps = spark.createDataFrame([
        ("ad", "1", "1000", d1, 5), ("ad_set", "1", "100", d1, 7), ("ad_set", "1", "100", d1, 9),
        ("campaign", "1", "10", d1, 20), ("campaign", "1", "100", d1, 99), ("ad", "2", "1000", d1, 55),
    ], "grain string, account_id string, entity_id string, date_day date, reach long")
    out = platform.attach_lifetime_reach(stack, snaps)
    assert out.count() == 4
    got = {(r["table_level"], r["date_day"]): r["lifetime_reach"] for r in out.collect()}
    assert got[(platform.LEVEL_TAGS["ad"], d1)] == 5
    assert got[(platform.LEVEL_TAGS["ad_set"], d1)] == 9
    assert got[(platform.LEVEL_TAGS["campaign"], d1)] == 20
    assert got[(platform.LEVEL_TAGS["campaign"], d2)] is None
