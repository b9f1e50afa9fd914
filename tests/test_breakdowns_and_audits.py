"""Summaries by any dimensions, URL tags, column profiles and the offline spend sheet."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adledger.operators import checks, cost, reporting, utm
from adledger.plans import feed_jobs
from adledger.sources.tables import read_table
from builders import d, frame


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("dims", [["plan_campaign", "utm_source"], ["date", "channel_group", "cost_flag"], []])
def test_breakdown_equals_counting_topic_rows_once(spark, data_root, folder, dims):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    delivery, plan, tags = [read_table(spark, path, n) for n in ("ad_delivery", "media_plan", "ad_tags")]
    # The ad names each row, so that the topic's copies of a row can be told from others.
    delivery = spark.createDataFrame(
        delivery.withColumn("ad", F.monotonically_increasing_id().cast("string")).collect(), delivery.schema)
    placement_cost = cost.placement_day_cost(delivery, plan)
    got = reporting.summarize_topic(delivery, placement_cost, tags, plan, dims)
    topic = reporting.delivery_topic(delivery, placement_cost, tags, plan).toPandas()
    want = {}
    for row in topic.astype(object).where(topic.notna(), None).to_dict("records"):
        rows, days, flags = want.setdefault(tuple(row[c] for c in dims), ({}, {}, set()))
        rows[row["ad"]] = (row["impressions"], row["clicks"])
        days[row["package_id"], row["placement_id"], row["date"]] = row["daily_cost"]
        flags.add(row["cost_flag"])

    def total(values):
        values = [v for v in values if v is not None]
        return sum(values) if values else None

    assert got.count() == len(want)
    for row in got.collect():
        rows, days, flags = want[tuple(row[: len(dims)])]
        assert row["n_rows"] == len(rows)
        assert (row["impressions"], row["clicks"]) == tuple(total(v[i] for v in rows.values()) for i in (0, 1))
        assert row["cost"] == (None if total(days.values()) is None else pytest.approx(total(days.values())))
        assert row["cost_flags"] == ", ".join(sorted(flags - {None}))


def test_a_row_with_two_tags_and_two_plans_counts_once(spark):
    day = d("2025-01-05")
    delivery = frame(spark, "ad_delivery", [
        {"date": day, "package_id": "p", "placement_id": "1", "placement": "x", "impressions": 10, "clicks": c} for c in (1, 2)])
    tags = frame(spark, "ad_tags", [{"Ad_Name": a, "Placement_Name": "x", "_UTM_Source": s, "_UTM_Medium": "m"}
                                    for a, s in (("a", "s"), ("b", "t"))])
    plan = frame(spark, "media_plan", [{"package_id": "p", "campaign_name": "c", "planned_cost_pk": v} for v in (1.0, 2.0)])
    priced = spark.createDataFrame([("p", "1", day, 5.0, "CPM")],
                                   "package_id string, placement_id string, date date, daily_cost double, cost_flag string")
    for dims, groups in ((["plan_campaign", "utm_medium"], 1), (["utm_source"], 2), (["impressions"], 1), ([], 1)):
        rows = reporting.summarize_topic(delivery, priced, tags, plan, dims).collect()
        assert [tuple(r)[len(dims):] for r in rows] == [(2, 20, 3, 5.0, "CPM")] * groups
    with pytest.raises(ValueError, match="no column site"):
        reporting.summarize_topic(delivery, priced, tags, plan, ["site"])


def test_url_tags_are_read_in_any_order_and_decoded(spark):
    urls = {
        "https://a.example/?utm_source=s&utm_medium=m&utm_campaign=c&utm_content=x&utm_term=t": (["s", "m", "c", "x", "t"], "", "", ""),
        "https://a.example/?UTM_Term=a%20b+c&utm_source=%C3%A9&x=1#utm_medium=no": (
            ["é", None, None, None, "a b c"], "utm_medium, utm_campaign, utm_content", "", "utm_source, utm_medium, utm_term"),
        "https://a.example/?utm_source=&utm_source=b%FF&utm_source=c&utm_medium=5%&utm_campaign&utm_content=a=b&utm_term=%EF%BF%BD": (
            ["b%FF", "5%", None, "a=b", "�"], "utm_campaign", "utm_source", "utm_source, utm_term"),
        "no query": ([None] * 5, "utm_source, utm_medium, utm_campaign, utm_content, utm_term", "", ""),
    }
    rows = utm.audit_url_tags(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    for row in rows:
        tags, missing, repeated, misread = urls[row.url]
        assert list(row)[1:6] == tags
        assert (row.missing_tags, row.repeated_tags) == (missing, repeated)
        if "#" not in row.url:
            assert row.misread_tags == misread


def test_profile_counts_every_value(spark):
    rows = [("hot", [i % 3, None], 0.5) for i in range(500)] + [(f"v{i}", None, None) for i in range(30)] + [(None, [], 1.0), ("", [], 2.0)]
    table = spark.createDataFrame(rows, "Name string, list array<int>, x double")
    found = {(r.table_name, r.column_name): r for r in checks.profile_columns({"t": table, "empty": table.limit(0)}).collect()}
    assert len(found) == 6
    for i, column in enumerate(table.columns):
        row = found["t", column]
        counts = Counter(str(r[i]) for r in rows if r[i] is not None)
        assert (row.n_rows, row.n_nulls, row.n_distinct) == (532, sum(r[i] is None for r in rows), len(counts))
        assert row.top_counts == sorted(counts.values(), reverse=True)[:10]
        assert tuple(found["empty", column])[2:] == (0, 0, 0, [], [])
    assert found["t", "Name"].top_values[0] == "hot"


def test_offline_sheet_keeps_text_and_sets_bad_rows_aside(spark, tmp_path):
    # An invented sheet, with deliberately broken rows.
    lines = [
        "date,channel,business_unit,campaign,partner,placement,spend,impressions",
        '3/7/2025," Radio, FM ",,"He said ""hi""","two\r\nlines",Zürich,120.5,1000',
        "12/31/2024,print,b,c,p,x,,0",
        "2/30/2025,tv,b,c,p,x,1,1",
        "3/7/25,tv,b,c,p,x,abc,1.5",
    ]
    (tmp_path / "in.csv").write_bytes("\n".join(lines).encode())
    good = feed_jobs.load_offline_spend(spark, str(tmp_path / "in.csv"), str(tmp_path / "out")).collect()
    assert {tuple(r) for r in good} == {
        (dt.date(2025, 3, 7), " Radio, FM ", None, 'He said "hi"', "two\r\nlines", "Zürich", 120.5, 1000, 120.5),
        (dt.date(2024, 12, 31), "print", "b", "c", "p", "x", None, 0, None),
    }
    bad = {r.date: r for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()}
    assert bad["2/30/2025"].reasons == "date_invalid"
    assert bad["3/7/25"].reasons == "date_invalid,spend_invalid,impressions_invalid" and bad["3/7/25"].spend == "abc"
