"""Tables stored by day, and the nightly run that keeps them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adledger.plans import dsp_jobs, refresh_jobs
from adledger.plans.cost_jobs import costed_rows
from adledger.sources.daily import DailyStore
from builders import d

SCHEMA = "name string, date date, n long"


def rows_of(spark, *rows):
    return spark.createDataFrame([(name, d(day) if day else None, n) for name, day, n in rows], SCHEMA)


def test_only_changed_days_are_written(spark, tmp_path):
    store = DailyStore(spark, str(tmp_path))
    first = rows_of(spark, ("a", "2025-01-01", 1), ("a", "2025-01-01", 1), ("b", "2025-01-02", 2), ("c", None, 3))
    assert store.read(first.schema).collect() == []
    assert set(store.update(first)) == {d("2025-01-01"), d("2025-01-02"), None}
    assert store.update(first.orderBy(F.desc("n"))) == []
    assert sorted(map(tuple, store.read(first.schema).collect()), key=str) == sorted(map(tuple, first.collect()), key=str)

    second = rows_of(spark, ("a", "2025-01-01", 1), ("b", "2025-01-02", 2), ("e", "2025-01-03", None))
    assert set(store.update(second)) == {d("2025-01-01"), d("2025-01-03"), None}
    assert sorted(map(tuple, store.read(first.schema).collect())) == sorted(map(tuple, second.collect()))
    assert store.update(rows_of(spark, ("z", "2025-01-03", 9)), [d("2025-01-03")]) == [d("2025-01-03")]
    assert {r.name for r in store.read(first.schema).collect()} == {"a", "b", "z"}


def test_a_one_day_report_reads_one_day(spark, tmp_path):
    store = DailyStore(spark, str(tmp_path))
    rows = rows_of(spark, *[("a", f"2025-01-{i:02}", i) for i in range(1, 8)])
    store.update(rows)
    assert [p.rsplit("/", 2)[1] for p in store.read(rows.schema, [d("2025-01-03")]).inputFiles()] == ["date=2025-01-03"]
    plan = store.read(rows.schema).where("date = DATE '2025-01-03'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_nightly_run_writes_what_changed_and_equals_a_full_run(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    first = refresh_jobs.refresh(spark, small_dir, root)
    assert first["dsp"] and first["ad_server"]
    assert refresh_jobs.refresh(spark, small_dir, root) == {"quarantine": [], "dsp": [], "ad_server": []}

    # A late pull restates one day, and a row with a broken date of its pull arrives.
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("dsp_master", "ad_delivery", "media_plan"):
        os.symlink(f"{small_dir}/{name}.parquet", tables / f"{name}.parquet")
    feed = spark.read.parquet(f"{small_dir}/dsp_feed.parquet")
    last = feed.where("latest_record = 1 AND impressions > 0").orderBy(F.desc("day"), "n").limit(1)
    late = last.withColumns({"gmail_dt": F.lit(dt.datetime(2025, 7, 1)), "impressions": F.lit(987654321).cast("long")})
    broken = last.withColumn("meta_data_date_pull", F.lit("yesterday"))
    feed.unionByName(late).unionByName(broken).write.parquet(str(tables / "dsp_feed.parquet"))
    day = last.first()["day"]
    assert refresh_jobs.refresh(spark, str(tables), root) == {"quarantine": [day], "dsp": [day], "ad_server": []}

    totals = refresh_jobs.stored_totals(spark, root)
    full = refresh_jobs.nightly_delivery_refresh(spark, str(tables), root=str(tmp_path / "other"))
    assert {tuple(r)[:6] for r in totals.collect()} == {tuple(r)[:6] for r in full.collect()}
    one = refresh_jobs.stored_totals(spark, root, [day])
    assert {r.date for r in one.collect()} == {day}
    assert {tuple(r)[:6] for r in one.collect()} == {tuple(r)[:6] for r in totals.where(F.col("date") == day).collect()}

    costed = costed_rows(spark, small_dir, dsp_jobs.DEFAULT_AS_OF).groupBy("campaign").agg(
        F.count("*"), F.sum("daily_recalculated_cost")).collect()
    stored = totals.where("source = 'ad_server'").groupBy("campaign").agg(F.sum("n_rows"), F.sum("cost")).collect()
    assert len(costed) > 2
    assert {r[0]: r[1] for r in stored} == {r[0]: r[1] for r in costed}
    assert {r[0]: r[2] for r in stored} == pytest.approx({r[0]: r[2] for r in costed})
