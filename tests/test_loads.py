"""Deduplication, the DSP upsert and its stream form."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adledger.operators import dedupe, load
from adledger.plans import dsp_jobs, history_jobs
from adledger.streaming.dsp_merge import MASTER_OUTPUT, StreamMerge
from builders import d, frame

T0 = dt.datetime(2025, 1, 1, 12)


def test_latest_per_key_tie_breaks_and_collapses_copies(spark):
    rows = [
        {"campaign_id": 1, "updated_at": T0, "_fivetran_synced": T0, "campaign_name": "a", "budget": 1.0},
        {"campaign_id": 1, "updated_at": T0, "_fivetran_synced": T0, "campaign_name": "b", "budget": None},
        {"campaign_id": 1, "updated_at": T0, "_fivetran_synced": T0, "campaign_name": "b", "budget": None},
        {"campaign_id": 2, "updated_at": None, "_fivetran_synced": T0, "campaign_name": "old"},
        {"campaign_id": 2, "updated_at": T0, "_fivetran_synced": None, "campaign_name": "new"},
    ]
    df = frame(spark, "campaign_history", rows)
    out = {r["campaign_id"]: r for r in dedupe.latest_per_key(df, ["campaign_id"], list(dedupe.TIME_COLUMNS)).collect()}
    assert out[1]["campaign_name"] == "b" and out[2]["campaign_name"] == "new"
    again = dedupe.latest_per_key(spark.createDataFrame(list(out.values()), df.schema), ["campaign_id"],
                                  list(dedupe.TIME_COLUMNS))
    assert again.count() == 2


def test_history_key_inference_and_errors(spark):
    ad = frame(spark, "ad_history", [{"ad_id": 1, "updated_at": T0}])
    assert dedupe.infer_history_key("ad_history", ad) == "ad_id"
    assert dedupe.infer_history_key("ad_group_history", ad) == "ad_id"
    no_time = ad.drop("updated_at", "_fivetran_synced")
    with pytest.raises(dedupe.HistoryKeyError):
        dedupe.dedupe_history(no_time, "ad_history", require="any")
    with pytest.raises(dedupe.HistoryKeyError):
        dedupe.dedupe_history(ad.drop("_fivetran_synced"), "ad_history", require="both")
    assert dedupe.dedupe_history(no_time, "ad_history", require="none").count() == 1
    with pytest.raises(dedupe.HistoryKeyError):
        dedupe.infer_history_key("video_history", ad.drop("ad_id", "video_id"))


def test_dedupe_all_histories_reports_each_table(spark, small_dir, scratch):
    out = history_jobs.dedupe_all_histories(spark, small_dir, out_root=os.path.join(scratch, "deduped"))
    rows = {r["table_name"]: r for r in out.collect()}
    assert set(rows) == {"campaign_history", "adgroup_history", "ad_history"}
    for name, r in rows.items():
        assert r["error"] is None
        written = spark.read.parquet(os.path.join(scratch, "deduped", f"{name}_deduped"))
        assert written.count() == r["rows_out"] == written.select(r["id_column"]).distinct().count()


def test_upsert_updates_inserts_and_is_idempotent(spark):
    master = frame(spark, "dsp_master", [
        {"date": d("2025-06-20"), "campaign": "c", "placement": "p", "creative_name": "x", "impressions": 1,
         "key": "m1", "creative_grouping": None},
        {"date": d("2025-06-20"), "campaign": "c", "placement": "p", "creative_name": "x", "impressions": 2,
         "key": "m2", "creative_grouping": None},
        {"date": d("2025-01-01"), "campaign": "c", "placement": "p", "creative_name": "x", "impressions": 3,
         "key": "old"},
    ])
    feed = frame(spark, "dsp_feed", [
        {"day": d("2025-06-20"), "campaign_name": "c", "placement": "p", "creative_name": "x", "impressions": 9,
         "delivered_spend": None, "gmail_dt": T0, "latest_record": 1},
        {"day": d("2025-06-21"), "campaign_name": "c", "placement": "p", "creative_name": "y", "impressions": 7,
         "gmail_dt": T0, "latest_record": 1},
    ])
    as_of = d("2025-06-30")
    merged = dsp_jobs.merge_master(master, feed, as_of)
    rows = sorted(((r["key"], r["impressions"]) for r in merged.collect()), key=lambda t: (t[0] or "", t[1]))
    assert rows == [(None, 7), ("m1", 9), ("m2", 9), ("old", 3)]
    twice = dsp_jobs.merge_master(spark.createDataFrame(merged.collect(), merged.schema), feed, as_of)
    assert twice.exceptAll(merged).count() == 0 and merged.exceptAll(twice).count() == 0
    shuffled = load.upsert(master, load.recent_restatements(feed, as_of), since=load.window_start(as_of),
                           broadcast_bytes=0)
    assert shuffled.exceptAll(merged).count() == 0 and merged.exceptAll(shuffled).count() == 0
    log = load.merge_log(master, load.recent_restatements(feed, as_of), T0, since=load.window_start(as_of))
    assert sorted((r["action"], r["matched_rows"]) for r in log.collect()) == [("INSERT", 0), ("UPDATE", 2)]


def test_stream_merge_equals_batch_merge_across_splits_and_restart(spark, small_dir, scratch):
    feed = dsp_jobs.read_table(spark, small_dir, "dsp_feed")
    master = dsp_jobs.read_table(spark, small_dir, "dsp_master")
    batch = dsp_jobs.merge_master(master, feed).select(MASTER_OUTPUT)
    pulls = os.path.join(scratch, "pulls")
    parts = feed.withColumn("_part", F.pmod(F.xxhash64("meta_data_date_pull", "n"), F.lit(4)))
    for i in range(4):
        parts.filter(F.col("_part") == 3 - i).drop("_part").coalesce(1).write.parquet(os.path.join(pulls, f"p{i}"))
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    files = sorted(os.path.join(pulls, p, f) for p in os.listdir(pulls) for f in os.listdir(os.path.join(pulls, p))
                   if f.endswith(".parquet"))
    root = os.path.join(scratch, "stream")
    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(arrivals, f"pull{i}.parquet"))
    StreamMerge(spark, master, root, dsp_jobs.DEFAULT_AS_OF).run(arrivals)
    for i, f in enumerate(files[2:], start=2):
        os.link(f, os.path.join(arrivals, f"pull{i}.parquet"))
    merge = StreamMerge(spark, master, root, dsp_jobs.DEFAULT_AS_OF)
    merge.run(arrivals)
    streamed = merge.result()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    # One more pull of one day writes that day alone.
    before = merge.store.days()
    late = feed.where((F.col("latest_record") == 1) & (F.col("day") >= F.lit(merge.since))).orderBy("day", "n").limit(1)
    late = late.withColumns({"gmail_dt": F.lit(dt.datetime(2025, 7, 1)), "impressions": F.lit(123456789).cast("long")})
    late.coalesce(1).write.parquet(os.path.join(pulls, "late"))
    [name] = [f for f in os.listdir(os.path.join(pulls, "late")) if f.endswith(".parquet")]
    os.link(os.path.join(pulls, "late", name), os.path.join(arrivals, "pull9.parquet"))
    merge.run(arrivals)
    after = merge.store.days()
    assert [day for day in after if after[day] != before.get(day)] == [late.first()["day"]]
    whole = dsp_jobs.merge_master(master, feed.unionByName(late)).select(MASTER_OUTPUT)
    assert merge.result().exceptAll(whole).count() == 0 and whole.exceptAll(merge.result()).count() == 0


def test_feed_validation_splits_every_row(spark, scratch):
    feed = frame(spark, "dsp_feed", [
        {"day": d("2025-06-01"), "impressions": 1, "gmail_dt": T0, "latest_record": 1,
         "meta_data_date_pull": "2025-06-02"},
        {"day": None, "impressions": -1, "gmail_dt": T0, "latest_record": 2, "meta_data_date_pull": "2025-13-01"},
    ])
    out = {r["impressions"]: r for r in load.validate_feed(feed).collect()}
    assert out[1]["reason"] is None and out[1]["pull_date"] == d("2025-06-02")
    assert out[-1]["reason"] == "day_missing,impressions_invalid,latest_record_invalid,pull_date_invalid"


def test_dedupe_all_histories_reports_a_failing_table_and_runs_the_rest(spark, scratch):
    folder = os.path.join(scratch, "histories")
    frame(spark, "campaign_history", [
        {"campaign_id": 1, "updated_at": T0, "_fivetran_synced": T0, "campaign_name": "a"},
        {"campaign_id": 1, "updated_at": T0 + dt.timedelta(days=1), "_fivetran_synced": T0, "campaign_name": "b"},
    ]).write.parquet(os.path.join(folder, "campaign_history.parquet"))
    spark.createDataFrame([("v1", 100)], "video_id string, width long").write.parquet(
        os.path.join(folder, "video_history.parquet"))
    out = {r["table_name"]: r for r in history_jobs.dedupe_all_histories(
        spark, folder, out_root=os.path.join(scratch, "histories_out")).collect()}
    assert out["campaign_history"]["rows_out"] == 1 and out["campaign_history"]["error"] is None
    assert out["video_history"]["rows_out"] is None and "updated_at" in out["video_history"]["error"]
