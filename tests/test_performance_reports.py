"""Results by the settings of the day, by creative and by completed view, and conflicting rates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adledger.operators import checks, platform, reporting
from adledger.plans import cost_jobs, feed_jobs
from builders import d, frame


def at(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.combine(d(day), dt.time(hour))


def test_results_follow_the_settings_of_the_day(spark):
    report = frame(spark, "ad_report", [
        {"date_day": d(day), "ad_group_id": 1, "campaign_id": 5, "ad_id": a, "spend": 2.0, "impressions": 10, "clicks": 1}
        for day in ("2025-01-01", "2025-01-02", "2025-01-03", "2025-02-01") for a in (7, 8)])
    report = report.union(report.limit(3))  # sent again
    groups = frame(spark, "adgroup_history", [
        {"adgroup_id": 1, "updated_at": at(day, hour), "_fivetran_synced": at(day, sync), "optimization_goal": goal}
        for day, hour, sync, goal in (("2025-01-02", 1, 1, "early"), ("2025-01-02", 23, 1, "old"), ("2025-01-02", 23, 2, "CLICK"),
                                      ("2025-02-01", 0, 0, None))])
    campaigns = frame(spark, "campaign_history", [
        {"campaign_id": 5, "updated_at": at("2025-01-03", 0), "_fivetran_synced": at("2025-01-03"), "objective_type": "REACH"}])
    rows = {(r.month.month, r.objective_type, r.optimization_goal): (r.ad_groups, r.spend, r.impressions, r.cost_per_click)
            for r in platform.goal_performance(report, groups, campaigns).collect()}
    assert rows == {(1, None, None): (1, 4.0, 20, 2.0), (1, None, "CLICK"): (1, 4.0, 20, 2.0),
                    (1, "REACH", "CLICK"): (1, 4.0, 20, 2.0), (2, "REACH", None): (1, 4.0, 20, 2.0)}


def test_sums_over_goals_and_funnels_lose_nothing(spark, small_dir):
    report = spark.read.parquet(f"{small_dir}/ad_report.parquet").distinct()
    want = report.agg(F.sum("impressions"), F.sum("clicks")).first()
    assert feed_jobs.goal_performance(spark, small_dir).agg(F.sum("impressions"), F.sum("clicks")).first() == want
    funnel = feed_jobs.video_completion_cost(spark, small_dir)
    assert funnel.count() == funnel.select("source", "month", "campaign_id").distinct().count()
    sums = {r[0]: r[1:] for r in funnel.groupBy("source").agg(F.sum("impressions"), F.sum("p100")).collect()}
    assert sums["short_video"] == tuple(report.agg(F.sum("impressions"), F.sum("video_views_p_100")).first())
    stats = spark.read.parquet(f"{small_dir}/video_platform_stats.parquet")
    assert sums["video"] == tuple(stats.agg(F.sum("impressions"), F.sum("video_views_p_100")).first())


def test_spellings_of_a_creative_are_one(spark):
    ddl = "name string, date date, impressions long, clicks long, cost double"
    ads = spark.createDataFrame([("10712_Snap-Pack_970x250", d("2025-01-02"), 100, 1, 2.0), (None, d("2025-01-01"), 5, None, None)], ddl)
    dsp = spark.createDataFrame([("7_snap pack_1x1", d("2025-01-01"), 100, 3, None)], ddl)
    rows = {r.creative_key: tuple(r)[1:] for r in reporting.creative_performance(ads, dsp).collect()}
    assert rows == {"snappack": (200, 4, 2.0, d("2025-01-01"), d("2025-01-02"), 0.02, 10.0),
                    None: (5, None, None, d("2025-01-01"), d("2025-01-01"), None, None)}


def test_rates_that_contradict_the_plan(spark, small_dir):
    ddl = ("package_id string, package_roadblock string, p_cost_method string, p_pkg_total_planned_cost double,"
           " p_pkg_total_planned_imps long, flight_date_flag int, total_inflight_impressions long, rate_raw string,"
           " impressions long, daily_recalculated_cost double")
    rows = [("a", "x_5.00", "CPM", 100.0, 10_000, 0, 500, "5.00", 100, 0.5), ("a", "x_5.00", "CPM", 100.0, 10_000, 0, 500, "5.00", 400, 2.0),
            ("b", "x_10.05", "CPM", 100.0, 10_000, 0, 500, "10.05", 500, 5.0), ("c", "x", "CPM", 100.0, 10_000, 0, 500, None, 500, None),
            ("d", "x_1", "CPM", 100.0, 10_000, 1, 500, "1", 500, 0.0), ("e", "x_1", "CPM", 100.0, 100, 0, 500, "1", 500, 0.0)]
    found = checks.rate_conflicts(spark.createDataFrame(rows, ddl)).collect()
    assert [(r.package_id, r.impressions, r.billed_cost, r.plan_cost, r.cost_gap) for r in found] == [
        ("a", 500, 2.5, pytest.approx(5.0), pytest.approx(-2.5)), ("c", 500, None, pytest.approx(5.0), None)]
    assert cost_jobs.rate_conflicts(spark, small_dir).columns[:4] == [
        "package_id", "package_roadblock", "p_pkg_total_planned_cost", "p_pkg_total_planned_imps"]
