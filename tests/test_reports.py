"""Cost, reconciliation and report operators on rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import d, frame, rows_of

from adledger.operators import checks, cost, dedupe, load, platform, reporting, social, utm
from adledger.sources.tables import publish_view


def delivery_rows(spark, rows):
    """Rows of (package, name, placement, date, impressions, clicks)."""
    names = ["package_id", "package_roadblock", "placement_id", "date", "impressions", "clicks"]
    return frame(spark, "ad_delivery", [dict(zip(names, r, strict=True)) | {"date": d(r[3])} for r in rows])


def plan_rows(spark, rows):
    """Rows of (package, method, start, end, planned impressions, planned cost) and further columns."""
    return frame(spark, "media_plan", [
        {"package_id": p, "cost_method": m, "start_date": d(a), "end_date": d(b), "planned_imps_pk": i,
         "planned_cost_pk": c, "total_days": (d(b) - d(a)).days + 1, **more}
        for p, m, a, b, i, c, more in rows
    ])


def test_placement_days_take_the_greatest_rate_and_plan_row(spark):
    delivery = delivery_rows(spark, [
        ("a", "A CPM 9.00", "p", "2025-03-01", 1000, 1),
        ("a", "A CPM 12.00", "p", "2025-03-01", 500, None),
        ("b", "B flat", "p", "2025-03-02", 100, 0),
        ("c", "C 3", "p", "2025-03-01", 5, 0),
        (None, "N 3", "p", "2025-03-01", 7, 0),
        ("o", "O CPM 1", "p", "2025-03-01", 150, 0),
        ("o", "O CPM 1", "p", "2025-03-02", 50, 0),
        ("o", "O CPM 1", "q", "2025-03-02", 0, 0),
    ])
    plan = plan_rows(spark, [
        ("a", "CPM", "2025-03-01", "2025-03-31", 10000, 100.0, {}),
        ("b", "Flat", "2025-03-01", "2025-03-10", 0, 50.0, {}),
        ("b", "Flat", "2025-03-01", "2025-03-10", 0, 70.0, {}),
        ("o", "CPM", "2025-03-01", "2025-03-31", 100, 10.0, {}),
    ])
    rows = cost.placement_day_cost(delivery, plan, "2025-05-05").collect()
    got = {(r["package_id"], r["date"].day): (r["impressions"], r["pkg_total_delivered_imps"], r["daily_cost"],
                                              r["cost_flag"]) for r in rows}
    assert got == {
        ("a", 1): (1500, 1500, 18.0, "CPM_STANDARD"),  # 12 for a thousand, not 9
        ("b", 2): (200, 200, 7.0, "FLAT_DAILY"),  # counted for both plan rows, priced by the dearer
        ("c", 1): (5, 5, 0.0, "UNKNOWN"),
        (None, 1): (7, 7, 0.0, "UNKNOWN"),
        ("o", 1): (150, 200, 7.5, "CPM_OVERDELIVERY"),
        ("o", 2): (50, 200, 2.5, "CPM_OVERDELIVERY"),
    }


def test_topic_keeps_every_delivery_row_and_carries_no_spend(spark):
    delivery = delivery_rows(spark, [
        ("a", "A CPM 10", "p", "2025-03-01", 1000, 1),
        ("a", "A CPM 10", "p", "2025-03-01", 1000, 1),
        ("a", "A CPM 10", "p", "2025-03-01", 0, 0),
        ("a", "A CPM 10", "q", "2025-03-01", 0, 0),
        (None, "N 3", "p", "2025-03-01", 7, 0),
    ])
    plan = plan_rows(spark, [("a", "CPM", "2025-03-01", "2025-03-31", 10000, 100.0, {})])
    placement_cost = cost.placement_day_cost(delivery, plan, "2025-05-05")
    assert "media_cost" not in placement_cost.columns  # nothing is priced by it
    topic = reporting.delivery_topic(delivery, placement_cost, frame(spark, "ad_tags", []), plan).collect()
    assert sorted((r.package_id or "", r.placement_id, r.impressions, r.daily_cost or 0, r.cost_flag or "") for r in topic) == [
        ("", "p", 7, 0, ""), ("a", "p", 0, 20.0, "CPM_STANDARD"), ("a", "p", 1000, 20.0, "CPM_STANDARD"),
        ("a", "p", 1000, 20.0, "CPM_STANDARD"), ("a", "q", 0, 0, ""),
    ]


def test_shares_and_pacing(spark):
    delivery = delivery_rows(spark, [
        ("s", "S CPM 5", "p", "2025-03-01", 30, 0), ("s", "S CPM 5", "q", "2025-03-01", 10, 0),
        ("s", "S CPM 5", "p", "2025-03-02", 60, 0),
    ])
    plan = plan_rows(spark, [("s", "CPM", "2025-03-01", "2025-03-01", 50, 20.0, {"planned_daily_spend_pk": 20.0})])
    rows = cost.enrich(cost.attach_plan(delivery, plan, "2025-05-05"), daily=True)
    row = cost.pacing(cost.shares(rows)).where("impressions = 30").first()
    assert (row["pkg_daily_imps_perc"], row["pkg_total_imps_perc"], row["pkg_inflight_imps_perc"]) == (0.75, 0.3, 0.75)
    assert (row["days_live"], row["cpm_overdelivery_flag"]) == (1, 1)
    assert row["daily_cpm"] == pytest.approx(20 / 30 * 1000)


def test_live_pacing_counts_from_the_plan_rows_own_start(spark):
    delivery = delivery_rows(spark, [
        ("l", "L", "p", "2025-05-01", 40, 0), ("l", "L", "p", "2025-05-04", 10, 0), ("l", "L", "p", "2025-05-04", 10, 0),
        ("l", "L", "p", "2025-05-06", 999, 0), (None, "L", "p", "2025-05-04", 999, 0),
    ])
    late = ("l", "CPM", "2025-05-04", "2025-05-07", 80, 1.0, {})
    plan = plan_rows(spark, [
        ("l", "CPM", "2025-05-01", "2025-05-10", 100, 1.0, {}), late, late,
        ("idle", "CPM", "2025-05-05", "2025-05-05", 10, 1.0, {}),
        ("over", "CPM", "2025-05-01", "2025-05-04", 10, 1.0, {}),
        ("free", "CPM", "2025-05-01", "2025-05-09", 0, 1.0, {}),
    ])
    got = {(r["package_id"], r["start_date"].day): (r["delivered_imps"], r["flight_days"], r["elapsed_days"],
                                                    r["expected_imps"], r["pacing"], r["projected_imps"])
           for r in cost.live_pacing(delivery, plan, "2025-05-05").collect()}
    assert got == {
        ("l", 1): (60, 10, 5, 50.0, 1.2, 120.0),
        ("l", 4): (20, 4, 2, 40.0, 0.5, 40.0),
        ("idle", 5): (0, 1, 1, 10.0, 0.0, 0.0),
    }


def test_summary_counts_each_row_once_in_each_channel(spark):
    delivery = delivery_rows(spark, [
        ("x", "X", "p", "2025-03-01", 10, 1), ("x", "X", "p", "2025-03-01", 10, 1), ("y", "Y", "p", "2025-03-01", 5, None),
        ("z", "Z", "p", "2025-03-01", 1, None), (None, "N", "p", "2025-03-01", 2, None),
    ])
    plan = plan_rows(spark, [
        (p, "CPM", "2025-03-01", "2025-03-31", 1, 1.0, {"channel_group": c})
        for p, c in [("x", "Video"), ("x", "Video"), ("x", "Audio"), ("y", "Video")]
    ])
    got = {r["channel_group"]: tuple(r)[2:] for r in reporting.summarize_by_channel(delivery, plan).collect()}
    assert got == {"Video": (3, 25, 2, "x, y"), "Audio": (2, 20, 2, "x"), None: (2, 3, None, "z")}


def test_tie_out_of_one_day(spark):
    delivery = delivery_rows(spark, [
        ("x", "X", "p1", "2025-03-15", 10, 0), ("x", "X", "p1", "2025-03-15", 0, 0), ("x", "X", "p1", "2025-03-16", 99, 0),
        (None, "N", "p2", "2025-03-15", 3, 0), ("x", "X", "p3", "2025-03-15", 0, 0),
    ])
    plan = plan_rows(spark, [("x", "CPM", "2025-03-01", "2025-03-31", 1, 1.0, {}),
                             ("x", "CPM", "2025-03-20", "2025-03-31", 1, 1.0, {})])
    day = dt.date(2025, 3, 15)
    got = {tuple(r) for r in reporting.impression_tie_out(delivery, plan, day).collect()}
    assert got == {("p1", 10, 20, 10, -10), ("p2", 3, 3, 0, 0), ("p3", 0, 0, 0, 0)}
    assert reporting.impression_tie_out(delivery, plan, day, ["p2"]).count() == 1


COSTED = """package_id string, p_package_friendly string, flight_status_flag string, daily_recalculated_cost double,
    p_pkg_total_planned_cost double, total_inflight_impressions long, p_pkg_total_planned_imps long,
    p_cost_method string, p_advertiser_name string"""


def test_reconciliation(spark):
    costed = spark.createDataFrame([
        ("a", "A", "ended", 60.4, 100.0, 900, 1000, "CPM", "adv"), ("a", "A", "ended", 55.0, 100.0, 900, 1000, "CPM", "adv"),
        ("b", "B", "ended", 5.0, 100.0, 50, 1000, "CPM", "adv"), ("c", "C", "live", 50.0, 100.0, 500, 1000, "CPM", "adv"),
        ("e", "E", "ended", 120.0, 100.0, 1500, 1000, "Flat", "adv"),
    ], COSTED)
    found = checks.reconcile_by_package(costed).collect()
    # b spent a twentieth of its plan and c is live, so neither is listed; the widest gap comes first.
    assert [(r["package_id"], r["imps_diff_pct"], r["cost_diff_pct"], r["cost_diff"]) for r in found] == [
        ("e", 1.5, 1.2, 20.0), ("a", 0.9, 1.15, 15.0)]
    assert [r["package_id"] for r in checks.unexplained_overspend(costed).collect()] == ["a"]
    total = checks.reconcile(costed, []).first()
    assert (total["total_recalculated_cost"], total["cost_diff_pct"], total["cost_diff"]) == (290.4, 2.9, 190.0)


def test_model_comparison(spark):
    pair = spark.createDataFrame(
        [("p", 50.0, 20.0, 500, 1000, 100.0), ("p", 30.0, 20.0, 500, 1000, 100.0), ("q", 10.0, 10.0, 100, 100, 10.0)],
        "package_id string, cost_a double, cost_b double, total_inflight_impressions long,"
        " p_pkg_total_planned_imps long, p_pkg_total_planned_cost double")
    per_package = checks.compare_models(pair)
    got = {r["package_id"]: (r["a_error"], r["b_error"], r["error_quotient"]) for r in per_package.collect()}
    assert got["p"] == pytest.approx((-0.3, 0.1, -3.0)) and got["q"] == (0, 0, None)
    assert checks.compare_models_overall(per_package).first()["error_quotient"] == pytest.approx(-3.0)


def test_late_restatements_beside_what_was_merged(spark):
    def pull(campaign, days_late, spend, current, day="2025-01-01"):
        return {"day": d(day), "campaign_name": campaign, "delivered_spend": spend, "impressions": 10 * days_late,
                "gmail_dt": dt.datetime(2025, 1, 1, 23, 30) + dt.timedelta(days=days_late), "latest_record": current}

    feed = frame(spark, "dsp_feed", [
        pull("late", 5, 1.0, 0), pull("late", 30, 2.0, 0), pull("late", 31, 5.0, 1), pull("late", 31, 5.0, 1),
        pull("new", 40, 3.0, 1),
        pull("in time", 3, 1.0, 1), pull("in time", 50, 9.0, 0),
        pull("unknown", 3, None, 0), pull("unknown", 33, 4.0, 1),
    ])
    columns = ["campaign_name", "days_late", "final_spend", "merged_spend", "spend_change", "impressions_change"]
    got = {tuple(r) for r in load.missed_restatements(feed).select(columns).collect()}
    assert got == {("late", 31, 5.0, 2.0, 3.0, 10), ("new", 40, 3.0, None, None, None),
                   ("unknown", 33, 4.0, None, None, 300)}


def test_tags_by_ad_and_by_creative_keep_every_match(spark):
    costed = spark.createDataFrame([("A", "p", "c"), ("B", "p", None), (None, "p", "c")],
                                   "ad string, placement_id string, creative string")
    tags = frame(spark, "ad_tags", [{"Ad_Name": "A", "_UTM_Source": "s1"}, {"Ad_Name": "A", "_UTM_Source": "s2"},
                                    {"Ad_Name": None, "_UTM_Source": "s3"}])
    got = {(r["ad"], r["utm_source"], r["utm_key"]) for r in utm.attach_utms_by_ad(costed, tags).collect()}
    assert got == {("A", "s1", "p || c"), ("A", "s2", "p || c"), ("B", None, None), (None, None, "p || c")}

    dsp = spark.createDataFrame(
        [("Spring", "home || road"), ("Summer", "home || trip"), ("xGEx", "home || road"), ("Ritual 1", "home || road"),
         (None, "home || road"), ("Spring", None)], "campaign string, del_key string")
    names = ["placement", "cleaned_creative_name", "utm_source", "creative_name", "package_name", "id", "utm_medium",
             "utm_campaign", "utm_term", "utm_content"]
    utms = spark.createDataFrame([("Home", "road", "s1", *[None] * 7), ("HOME", "road", "s2", *[None] * 7),
                                  (None, "road", "s3", *[None] * 7)], ", ".join(f"{n} string" for n in names))
    got = sorted((r["campaign"], r["del_key"] or "", r["utm_source"] or "")
                 for r in utm.attach_utms_by_creative(dsp, utms).collect())
    assert got == [("Spring", "", ""), ("Spring", "home || road", "s1"), ("Spring", "home || road", "s2"),
                   ("Summer", "home || trip", "")]


def test_delivery_report_takes_both_sources_above_the_threshold(spark):
    tags = ", ".join(f"{c} string" for c in reporting.UTM_COLUMNS)
    server = spark.createDataFrame(
        [(d("2025-01-02"), "c", "x CPM", "pl", *"12345", 4.0, 11, 1, "cr"), (d("2025-01-02"), "c", "x CPM", "pl", *"12345", 4.0, 10, 1, "cr"),
         (d("2024-12-31"), "c", "x CPM", "pl", *"12345", 4.0, 99, 1, "cr"), (d("2025-01-02"), "c", "x cpm", "pl", *"12345", 4.0, 99, 1, "cr")],
        f"date date, campaign string, package_roadblock string, placement_name string, {tags},"
        " daily_recalculated_cost double, impressions long, clicks long, creative string")
    dsp = spark.createDataFrame(
        [(d("2025-01-03"), "c", "y CPM", "dp", *"12345", 2.0, 20, 2, "Road-Trip", "roadtrip")],
        f"date date, campaign string, package_roadblock string, placement string, {tags}, media_cost double,"
        " impressions long, clicks long, creative_name string, cleaned_creative_name string")
    since = dt.date(2025, 1, 1)
    report = reporting.delivery_report(server, dsp, since, "%CPM%", creative_in_placement=True)
    got = {(r["placement_name"], r["cost"], r["impressions"], r["creative"]) for r in report.collect()}
    assert got == {("pl", 4.0, 11, "cr"), ("dp -- Road-Trip", 2.0, 20, "roadtrip")}
    plain = reporting.delivery_report(server, dsp, since, "%CPM%")
    assert {r["placement_name"] for r in plain.collect()} == {"pl", "dp"}
    rolled = reporting.utm_rollup(report.union(report)).where("placement_name = 'pl'").first()
    assert (rolled["cost"], rolled["impressions"], rolled["clicks"]) == (8.0, 22, 2)


def test_action_pivot_sums_repeats_and_keeps_unmatched_ads(spark):
    day = d("2025-01-01")
    report = frame(spark, "social_ad_report", [{"date_day": day, "account_id": 1, "campaign_id": 2, "ad_set_id": 3,
                                                "ad_id": 4}] * 2)
    actions = frame(spark, "social_actions", [
        {"date": day, "ad_id": ad, "action_type": kind, "value": v} for ad, kind, v in
        [("4", "video_view", 5.0), ("4", "video_view", 7.0), ("4", "video_view", None), ("4", "purchase", 1.0),
         ("4", "other", 9.0), ("9", "page_engagement", 2.0)]])
    got = {r["ad_id"]: (r["campaign_id"], r["video_view"], r["purchase"], r["page_engagement"])
           for r in social.pivot_actions(actions, report).collect()}
    assert got == {4: (2, 12.0, 1.0, None), 9: (None, None, None, 2.0)}


def test_current_entities_take_the_newest_version_of_each(spark):
    def version(day, **values):
        return {"updated_at": dt.datetime(2025, 1, day), **values}

    campaigns = frame(spark, "campaign_history", [version(1, campaign_id=1, campaign_name="old"),
                                                  version(2, campaign_id=1, campaign_name="new")])
    groups = frame(spark, "adgroup_history", [version(1, adgroup_id=2, optimization_goal="CLICK")])
    ads = frame(spark, "ad_history", [version(2, ad_id=3, adgroup_id=2, campaign_id=1, ad_name="b"),
                                      version(1, ad_id=3, adgroup_id=9, campaign_id=9, ad_name="a"),
                                      version(1, ad_id=4, adgroup_id=9, campaign_id=1)])
    got = {r["ad_id"]: (r["ad_name"], r["campaign_name"], r["optimization_goal"])
           for r in dedupe.current_entities(campaigns, groups, ads).collect()}
    assert got == {3: ("b", "new", "CLICK"), 4: (None, "new", None)}


FEEDS = """feed string, level string, entity_id long, account_id long, date date, updated_time timestamp,
    _fivetran_synced timestamp, milestone string, action_video_type string, value double, reach long,
    frequency double, objective string, optimization_goal string"""


def test_social_performance_counts_an_ad_once_and_takes_the_newest_rows(spark):
    day, next_day = d("2025-01-01"), d("2025-01-02")
    ad = {"account_id": 1, "campaign_id": 2, "ad_set_id": 3, "ad_id": 4, "clicks": 1, "impressions": 10, "spend": 1.0}
    report = frame(spark, "social_ad_report", [
        ad | {"date_day": day}, ad | {"date_day": day}, ad | {"date_day": day, "conversion_domain": "x"},
        ad | {"date_day": day, "ad_set_id": 5}, ad | {"date_day": next_day}])

    def row(feed, level, entity, hour, **values):
        return {"feed": feed, "level": level, "entity_id": entity, "account_id": 1, "date": day,
                "updated_time": dt.datetime(2025, 1, 3, hour), **values}

    play = {"milestone": "play", "action_video_type": "total", "value": 7.0}
    feeds = rows_of(spark, FEEDS, [
        row("video", "ad", 4, 1, **play), row("video", "ad", 4, 1, **play),
        row("video", "ad", 4, 1, **play | {"action_video_type": "click_to_play"}),
        row("daily", "campaign", 2, 1, reach=5), row("daily", "campaign", 2, 2, reach=6),
        row("lifetime", "ad", 4, 1, reach=50), row("version", "ad_set", 3, 1, optimization_goal="REACH"),
        row("version", "campaign", 2, 1, objective="old"), row("version", "campaign", 2, 2, objective="new"),
    ])
    columns = ["clicks", "video_play", "reach_daily", "lifetime_reach", "objective", "optimization_goal"]
    rows = platform.social_performance(report, feeds).collect()
    got = {(r["level"], r["date_day"].day, r["ad_set_id"]): tuple(r[c] for c in columns) for r in rows}
    assert got == {
        ("ad", 1, 3): (2, 7.0, None, 50, "new", "REACH"), ("ad", 1, 5): (1, 7.0, None, 50, "new", None),
        ("ad", 2, 3): (1, None, None, 50, "new", "REACH"),
        ("ad_set", 1, 3): (2, 7.0, None, None, "new", "REACH"), ("ad_set", 1, 5): (1, 7.0, None, None, "new", None),
        ("ad_set", 2, 3): (1, None, None, None, "new", "REACH"),
        ("campaign", 1, None): (3, 7.0, 6, None, "new", None), ("campaign", 2, None): (1, None, None, None, "new", None),
    }
    assert {(r["start_date_reporting"], r["end_date_reporting"]) for r in rows if r["level"] == "campaign"} == {
        (day, next_day)}


def test_published_views_are_replaced_and_described(spark):
    publish_view(spark.range(3), "published_numbers", "The writer's first")
    publish_view(spark.range(5), "published_numbers", "The writer's second")
    view = spark.catalog.getTable("published_numbers")
    assert (view.description, view.isTemporary, spark.table("published_numbers").count()) == (
        "The writer's second", False, 5)
