"""Delivery without UTM tags: the reasons, and agreement with the tagged tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adledger.operators import utm
from adledger.plans import utm_jobs
from builders import d, frame, rows_of

TAGS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]


def test_each_reason(spark):
    costed = rows_of(
        spark, "campaign string, placement string, ad string, impressions bigint, daily_recalculated_cost double",
        [{"campaign": "c", "placement": "p", "ad": ad, "impressions": 10, "daily_recalculated_cost": 2.0}
         for ad in ("tagged", "tagged", "empty", "empty", "unknown", "Tagged", None)])
    ad_tags = frame(spark, "ad_tags", [
        {"Ad_Name": "tagged"}, {"Ad_Name": "tagged", "_UTM_Term": "t"}, {"Ad_Name": "empty"}, {"Ad_Name": "empty"},
        {"_UTM_Term": "of no ad"}])
    dsp = frame(spark, "dsp_master", [
        {"date": d("2025-01-01"), "campaign": campaign, "placement": placement, "creative_name": creative, "impressions": 5}
        for campaign, placement, creative in [
            ("c", "Home", "Spring"), ("c", "Home", "Empty"), ("c", "HOME", "Big-Sale"), ("c", "Home", "Autumn"),
            ("c", "Away", "Spring"), ("c", "Home", None), ("Ritual x", "Away", "Spring"), (None, "Away", "Spring")]])
    utms = rows_of(
        spark, "placement string, cleaned_creative_name string, raw_creative_name string, utm_source string, "
               "utm_medium string, utm_campaign string, utm_content string, utm_term string",
        [{"placement": "home", "cleaned_creative_name": light, "raw_creative_name": raw, "utm_source": tag}
         for light, raw, tag in [("spring", "Spring", "s"), ("spring", "Spring", None), ("empty", "Empty", None),
                                 ("bigsale!", "Big-Sale", "s")]])
    found = utm.untagged_delivery(costed, ad_tags, dsp, utms).collect()
    assert {(r.source, r.placement, r.creative): (r.reason, r.n_rows, r.impressions, r.cost) for r in found} == {
        ("ad_server", "p", "empty"): ("empty_tags", 2, 20, 4.0),
        ("ad_server", "p", "unknown"): ("no_creative", 1, 10, 2.0),
        ("ad_server", "p", "Tagged"): ("no_creative", 1, 10, 2.0),
        ("ad_server", "p", None): ("no_name", 1, 10, 2.0),
        ("dsp", "Home", "Empty"): ("empty_tags", 1, 5, None),
        ("dsp", "HOME", "Big-Sale"): ("key_style", 1, 5, None),
        ("dsp", "Home", "Autumn"): ("no_creative", 1, 5, None),
        ("dsp", "Away", "Spring"): ("no_placement", 1, 5, None),
        ("dsp", "Home", None): ("no_name", 1, 5, None),
    }
    assert len(found) == 9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_holds_what_the_tagged_tables_leave_untagged(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    found = [tuple(r)[:4] for r in utm_jobs.untagged_delivery(spark, path).collect()]
    tagged = F.max(F.coalesce(*TAGS).isNotNull()).alias("tagged")
    want = set()
    for source, rows, creative in (("ad_server", utm_jobs.ad_server_with_utms(spark, path), "ad"),
                                   ("dsp", utm_jobs.dsp_with_utms(spark, path), "creative_name")):
        for r in rows.groupBy("campaign", "placement", creative).agg(tagged).where("NOT tagged").collect():
            want.add((source, *r[:3]))
    assert len(found) == len(want) and set(found) == want
