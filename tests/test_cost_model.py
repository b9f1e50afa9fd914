"""Cost model on a hand-worked fixture: ten delivery rows, seven packages, as of 2025-05-05."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adledger.operators import cost
from builders import d, frame

# (package, name with the rate as its last number, placement, date, impressions)
DELIVERY = [
    ("pkg1", "Package one CPM 5", "pl1", "2025-04-01", 1000),
    ("pkg1", "Package one CPM 5", "pl1", "2025-04-03", 300),
    ("pkgZ", "Zero CPM 7", "plZ", "2025-04-02", 0),
    ("pkgLive", "Live flat fee", "pl1", "2025-05-05", 600),
    ("pkgLive", "Live flat fee", "pl2", "2025-05-04", 400),
    ("pkgLeap", "Leap CPM 4", "pl1", "2024-02-29", 800),
    ("pkgFIO", "Future flat fee", "pl1", "2025-06-01", 500),
    ("pkgFIO", "Future flat fee", "pl1", "2025-06-05", 300),
    ("pkgU", "Under CPM 10", "pl1", "2025-04-01", 200),
    ("pkgUF", "Under flat fee", "pl1", "2025-04-02", 100),
]
# (package, method, start, end, planned impressions, planned cost)
PLAN = [
    ("pkg1", "CPM", "2025-04-01", "2025-04-02", 10000, 50.0),
    ("pkgZ", "CPM", "2025-04-01", "2025-04-05", 5000, 35.0),
    ("pkgLive", "Flat", "2025-05-01", "2025-05-10", 0, 100.0),
    ("pkgLeap", "CPM", "2024-02-28", "2024-03-02", 3000, 12.0),
    ("pkgFIO", "Flat", "2025-06-01", "2025-06-02", 1000, 50.0),
    ("pkgU", "CPM", "2025-04-01", "2025-04-03", 5000, 50.0),
    ("pkgUF", "Flat", "2025-04-01", "2025-04-02", 1000, 120.0),
]
# Expected current-model cost and label, and rate-card cost, per (package, date).
EXPECTED = {
    ("pkg1", "2025-04-01"): (5.0, "CPM_STANDARD", 5.0),
    ("pkg1", "2025-04-03"): (0.0, "OUT_OF_FLIGHT", 1.5),
    ("pkgZ", "2025-04-02"): (None, None, 0.0),
    ("pkgLive", "2025-05-05"): (12.0, "FLAT_DAILY", 10.0),
    ("pkgLive", "2025-05-04"): (8.0, "FLAT_DAILY", 10.0),
    ("pkgLeap", "2024-02-29"): (3.2, "CPM_STANDARD", 3.2),
    ("pkgFIO", "2025-06-01"): (50.0, "FLAT_RATIO", 25.0),
    ("pkgFIO", "2025-06-05"): (0.0, "OUT_OF_FLIGHT", 15.0),
    ("pkgU", "2025-04-01"): (2.0, "CPM_STANDARD", 2.0),
    ("pkgUF", "2025-04-02"): (120.0, "FLAT_RATIO", 12.0),
}


@pytest.fixture(scope="module")
def inputs(spark):
    delivery = frame(spark, "ad_delivery", [
        {"package_id": p, "package_roadblock": n, "placement_id": pl, "date": d(day), "impressions": i,
         "clicks": 0, "total_conversions": 0, "ad": f"{p}-{pl}"}
        for p, n, pl, day, i in DELIVERY
    ])
    plan = frame(spark, "media_plan", [
        {"package_id": p, "cost_method": m, "start_date": d(s), "end_date": d(e),
         "total_days": (d(e) - d(s)).days + 1, "planned_imps_pk": imps, "planned_cost_pk": c}
        for p, m, s, e, imps, c in PLAN
    ])
    return delivery, plan


def test_current_model_costs_and_labels(inputs):
    delivery, plan = inputs
    rows = cost.cost_model(delivery, plan, "2025-05-05").collect()
    got = {(r["package_id"], r["date"].isoformat()): (r["daily_recalculated_cost"], r["daily_recalculated_cost_flag"])
           for r in rows}
    want = {k: v[:2] for k, v in EXPECTED.items() if v[0] is not None}
    assert set(got) == set(want), "zero-impression rows are dropped, every other row kept once"
    for k, (c, label) in want.items():
        assert got[k][0] == pytest.approx(c), k
        assert got[k][1] == label, k


def test_rate_card_costs(inputs):
    delivery, plan = inputs
    rows = cost.rate_card_cost(delivery, plan).collect()
    got = {(r["package_id"], r["date"].isoformat()): r["daily_cost"] for r in rows}
    assert got == pytest.approx({k: v[2] for k, v in EXPECTED.items()})


def test_email_packages_extend_flight_case_sensitively(spark):
    delivery = frame(spark, "ad_delivery", [
        {"package_id": "e", "package_roadblock": "newsletter email 5", "placement_id": "p", "date": d("2025-05-20"),
         "impressions": 10},
        {"package_id": "E", "package_roadblock": "newsletter Email 5", "placement_id": "p", "date": d("2025-05-20"),
         "impressions": 10},
    ])
    plan = frame(spark, "media_plan", [
        {"package_id": k, "cost_method": "CPM", "start_date": d("2025-04-01"), "end_date": d("2025-04-30"),
         "total_days": 30, "planned_imps_pk": 100, "planned_cost_pk": 1.0} for k in ("e", "E")
    ])
    rows = {r["package_id"]: r for r in cost.attach_plan(delivery, plan, "2025-05-05").collect()}
    assert rows["e"]["p_end_date"] == d("2025-06-29") and rows["e"]["flight_date_flag"] == 0
    assert rows["e"]["flight_status_flag"] == "live"
    assert rows["E"]["p_end_date"] == d("2025-04-30") and rows["E"]["flight_date_flag"] == 1


def test_overdelivered_cpm_sums_to_plan_and_plan_fanout(spark):
    delivery = frame(spark, "ad_delivery", [
        {"package_id": "o", "package_roadblock": "over CPM 9", "placement_id": f"p{i}", "date": d("2025-03-01"),
         "impressions": 700 + i} for i in range(3)
    ] + [{"package_id": None, "package_roadblock": "orphan 3", "placement_id": "x", "date": d("2025-03-01"),
          "impressions": 5}])
    plan = frame(spark, "media_plan", [
        {"package_id": "o", "cost_method": "CPM", "start_date": d("2025-01-01"), "end_date": d("2025-03-31"),
         "total_days": 90, "planned_imps_pk": 1000, "planned_cost_pk": 40.0},
    ])
    rows = cost.cost_model(delivery, plan, "2025-05-05")
    total = rows.filter(F.col("package_id") == "o").agg(F.sum("daily_recalculated_cost")).first()[0]
    assert total == pytest.approx(40.0)
    orphan = rows.filter(F.col("package_id").isNull()).first()
    assert orphan["daily_recalculated_cost_flag"] == "OUT_OF_FLIGHT" and orphan["daily_recalculated_cost"] == 0
    assert orphan["pkg_total_imps"] is None
    daily = cost.enrich(cost.attach_plan(delivery, plan, "2025-05-05"), daily=True)
    assert daily.filter(F.col("package_id").isNull()).first()["pkg_daily_imps"] == 5
    doubled = plan.unionByName(plan)
    assert cost.cost_model(delivery, doubled, "2025-05-05").count() == 2 * 3 + 1


def test_rate_text_examples(spark):
    names = ["CPM $7.00", "Flat 1,250.00", "Banner 12_300x250", "no digits", "rate 5.50\n"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(cost.rate_text(F.col("n"))).collect()]
    assert got == ["7.00", "250.00", "250", None, "5.50"]


def test_budget_cap_never_exceeds_budget(spark):
    rows = [("k", f"p{j}", d(f"2025-01-0{i}"), None if c is None else float(c), 100.0)
            for i, costs in [(1, [30, 50]), (2, [40, None]), (3, [10, 5])] for j, c in enumerate(costs)]
    df = spark.createDataFrame(
        rows,
        "package_id string, placement_id string, date date, daily_cost double, p_pkg_total_planned_cost double",
    )
    out = {(r["date"].day, r["placement_id"]): r for r in cost.cap_to_budget(df).collect()}
    assert out[(1, "p0")]["capped_cost"] == 30 and out[(1, "p1")]["capped_cost"] == 50
    assert out[(2, "p0")]["capped_cost"] == 20 and out[(2, "p0")]["running_cost"] == 120
    assert out[(2, "p1")]["capped_cost"] is None
    assert out[(3, "p0")]["capped_cost"] == 0
    first = spark.createDataFrame([("k", "p", d("2025-01-01"), 500.0, 100.0)], df.schema)
    assert cost.cap_to_budget(first).first()["capped_cost"] == 0
    assert cost.cap_to_budget(first, fill_first_row=True).first()["capped_cost"] == 100


def test_a_package_day_longer_than_a_run_has_the_same_running_totals(spark, monkeypatch):
    rows = [("p" if i % 3 else None, d("2025-01-01") if i % 10 else d("2025-01-02"), f"{i:04}", None if i % 7 == 0 else float(i), 9e3)
            for i in range(300)]
    df = spark.createDataFrame(
        rows, "package_id string, date date, placement_id string, daily_cost double, p_pkg_total_planned_cost double")
    monkeypatch.setattr(cost, "RUN_ROWS", 7)
    out = {r["placement_id"]: r["running_cost"] for r in cost.cap_to_budget(df.repartition(5)).collect()}
    for package in ("p", None):
        total = None
        for row in sorted((r for r in rows if r[0] == package), key=lambda r: (r[1], r[2])):
            total = (total or 0) + row[3] if row[3] is not None else total
            assert out[row[2]] == total
