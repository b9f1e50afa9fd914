"""Jobs over folders of tables whose files differ from the declared form."""

from __future__ import annotations

import pytest
from builders import d, frame
from pyspark.sql import functions as F

from adledger.operators import ml, platform
from adledger.plans import cost_jobs, dsp_jobs, feed_jobs, schema_jobs
from adledger.sources.tables import find_tables, list_table_names, read_table, register_tables


def test_undeclared_columns_are_kept(spark, small_dir, scratch):
    root = f"{scratch}/wider"
    for name in ("dsp_feed", "dsp_master"):
        read_table(spark, small_dir, name).withColumn("seat", F.lit("s1")).write.parquet(f"{root}/{name}.parquet")
    assert "seat" in {r["column_name"] for r in schema_jobs.schema_diff(spark, root).collect()}
    merged = dsp_jobs.dsp_master_merge(spark, root)
    assert merged.where("seat = 's1'").count() > 0
    with pytest.raises(ValueError, match="lacks the columns day"):
        read_table(spark, root, "dsp_feed").drop("day").write.parquet(f"{root}/narrow/dsp_feed.parquet")
        read_table(spark, f"{root}/narrow", "dsp_feed")


def test_stream_reads_a_feed_of_many_files(spark, small_dir, scratch):
    root = f"{scratch}/parts"
    read_table(spark, small_dir, "dsp_feed").repartition(6).write.parquet(f"{root}/dsp_feed.parquet")
    read_table(spark, small_dir, "dsp_master").write.parquet(f"{root}/dsp_master.parquet")
    streamed = dsp_jobs.dsp_feed_stream_merge(spark, root)
    batch = dsp_jobs.dsp_master_merge(spark, root).select(streamed.columns)
    assert streamed.exceptAll(batch).count() == batch.exceptAll(streamed).count() == 0


def test_proration_keeps_every_plan_row_and_null_ids_find_nothing(spark, scratch):
    root = f"{scratch}/two-plans"
    day = {"package_id": "p", "package_roadblock": "P CPM 5", "placement_id": "x", "impressions": 10, "clicks": 0}
    rows = [day | {"date": d("2025-04-01")}, day | {"date": d("2025-04-02")}]
    plan = {"package_id": "p", "start_date": d("2025-04-01"), "end_date": d("2025-04-10"), "total_days": 10,
            "planned_cost_pk": 100.0, "planned_imps_pk": 1000}
    frame(spark, "ad_delivery", rows).write.parquet(f"{root}/ad_delivery.parquet")
    frame(spark, "media_plan", [plan | {"cost_method": m} for m in ("CPM", "CPC")]).write.parquet(
        f"{root}/media_plan.parquet")
    found = cost_jobs.package_proration(spark, root).collect()
    # Ended, so the whole budget counts; 2 active days of 10 give a fifth of the impressions.
    assert [(r["active_days"], r["prorated_planned_cost_pk"], r["prorated_planned_imps_pk"]) for r in found] == [
        (2, 100.0, 200.0)] * 2
    assert cost_jobs.package_drill_down(spark, root, None, None).count() == 0
    assert cost_jobs.package_drill_down(spark, root, "p", "x").count() == 4  # two days, two plan rows


def test_split_depends_on_rows_alone(spark):
    rows = spark.range(50_000).selectExpr("id % 20000 AS a", "id % 7 AS b")
    test = ml.hash_split(rows).where("split = 'test'").drop("split")
    again = ml.hash_split(rows.repartition(13, "b")).where("split = 'test'").drop("split")
    assert test.exceptAll(again).count() == again.exceptAll(test).count() == 0
    assert abs(test.count() / 50_000 - 0.2) < 0.01


def test_regression_is_exact_for_thousands_of_levels(spark):
    rows = spark.range(4400).selectExpr("concat('c', id % 2200) AS campaign", "double(id % 2200 % 7) AS clicks")
    found = {r["metric"]: r["value"] for r in ml.fit_and_score(spark, rows, rows, ["campaign"], [], "clicks").collect()}
    # Every level is fitted exactly; without an intercept the overall mean is what remains.
    mean = rows.agg(F.avg("clicks")).first()[0]
    assert found["rmse"] == pytest.approx(mean, rel=1e-6) and found["n_test"] == 4400


def test_feed_reports_on_given_rows(spark, small_dir):
    feed = read_table(spark, small_dir, "short_video_feeds").distinct().toPandas()
    lifetime = feed[feed["feed"] == "lifetime"]
    reach = {(r["level"], r["entity_id"]): r["lifetime_reach"] for r in feed_jobs.lifetime_reach(spark, small_dir).collect()}
    want = lifetime.groupby(["level", "entity_id"])["reach"].max()
    assert {k: v for k, v in reach.items() if v is not None} == {k: int(v) for k, v in want.dropna().items()}
    pages = feed_jobs.landing_page_daily(spark, small_dir).toPandas()
    assert pages["impressions"].sum() == feed[feed["feed"] == "landing_page"]["impressions"].sum()
    latest = feed_jobs.campaign_latest(spark, small_dir).toPandas()
    assert sorted(latest["campaign_id"]) == sorted(set(lifetime[lifetime["level"] == "campaign"]["entity_id"]))


def test_monthly_spend_loses_nothing(spark, small_dir):
    found = feed_jobs.monthly_media_spend(spark, small_dir).groupBy("source").agg(F.sum("cost")).collect()
    cost = {r[0]: r[1] for r in found}
    for source, table, column in (("offline", "offline_spend", "spend"), ("dsp", "dsp_master", "media_cost"),
                                  ("video", "video_platform_stats", "cost")):
        assert cost[source] == pytest.approx(read_table(spark, small_dir, table).agg(F.sum(column)).first()[0])


def test_tables_are_found_by_name_and_usable_in_sql(spark, small_dir):
    names = list_table_names(spark, small_dir)
    assert find_tables(names, like="ad%_history") == ["ad_history", "adgroup_history"]
    with pytest.warns(UserWarning, match="no_such"):
        assert find_tables(names, names=["ad_tags", "no_such"]) == ["ad_tags"]
    with pytest.raises(ValueError, match="no table matches"):
        find_tables(names, like="nothing%")
    assert register_tables(spark, small_dir, ["ad_tags"]) == ["ad_tags"]
    assert spark.sql("SELECT count(*) FROM ad_tags").first()[0] == read_table(spark, small_dir, "ad_tags").count()
