"""Delivery reports and the reporting topic.

The topic joins delivery to placement-day cost, UTM tags by placement and
plan rows by package; the tag and plan joins may fan out.  Summaries that
must count each delivery row once are therefore summed before any join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.text import strict_creative_key
from adledger.operators.cost import attach_plan
from adledger.operators.joins import broadcast_if_small

REPORT_COLUMNS = [
    "date", "campaign", "package_roadblock", "placement_name", "utm_source", "utm_medium", "utm_campaign",
    "utm_content", "utm_term", "cost", "impressions", "clicks", "creative",
]
UTM_COLUMNS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]


def _report_filter(since, package_like: str, min_impressions: int):
    return (
        (F.col("date") >= F.lit(since))
        & F.col("package_roadblock").like(package_like)
        & (F.col("impressions") > min_impressions)
    )


def delivery_report(ad_server: DataFrame, dsp: DataFrame, since: _dt.date, package_like: str,
                    min_impressions: int = 10, creative_in_placement: bool = False) -> DataFrame:
    """Ad-server and DSP rows in one report (bag union by name), filtered on both sides.

    ``ad_server``: costed rows with the ad tag lookup; ``dsp``: DSP rows with
    sheet UTM tags.  With ``creative_in_placement`` DSP placements read
    ``placement -- creative`` and the creative is the cleaned key.
    """
    keep = _report_filter(since, package_like, min_impressions)
    a = ad_server.filter(keep).select(
        "date", "campaign", "package_roadblock", "placement_name", *UTM_COLUMNS,
        F.col("daily_recalculated_cost").alias("cost"), "impressions", "clicks", "creative",
    )
    if creative_in_placement:
        placement = F.concat(F.col("placement"), F.lit(" -- "), F.col("creative_name"))
        creative = F.col("cleaned_creative_name")
    else:
        placement = F.col("placement")
        creative = F.col("creative_name")
    d = dsp.filter(keep).select(
        "date", "campaign", "package_roadblock", placement.alias("placement_name"), *UTM_COLUMNS,
        F.col("media_cost").alias("cost"), "impressions", "clicks", creative.alias("creative"),
    )
    return a.unionByName(d).select(REPORT_COLUMNS)


def utm_rollup(report: DataFrame) -> DataFrame:
    """Cost, impressions and clicks by date, campaign, placement and the five tags (NULL is a value)."""
    return report.groupBy("date", "campaign", "placement_name", *UTM_COLUMNS).agg(
        F.sum("cost").alias("cost"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )


def delivery_topic(delivery: DataFrame, placement_cost: DataFrame, tags: DataFrame, plan: DataFrame
                   ) -> DataFrame:
    """Every delivery row left-joined to placement-day cost (at most one match), tag rows by
    placement name (many-to-many) and plan rows by package (many-to-one, fan-out kept)."""
    c = placement_cost.select(
        F.col("package_id").alias("_c_pkg"), F.col("placement_id").alias("_c_pl"), F.col("date").alias("_c_date"),
        "daily_cost", "cost_flag",
    )
    t = tags.filter(F.col("Placement_Name").isNotNull()).select(
        F.col("Placement_Name").alias("_t_placement"),
        F.col("_UTM_Source").alias("utm_source"), F.col("_UTM_Medium").alias("utm_medium"),
        F.col("_UTM_Campaign").alias("utm_campaign"), F.col("_UTM_Content").alias("utm_content"),
        F.col("_UTM_Term").alias("utm_term"),
    )
    p = plan.select(
        F.col("package_id").alias("_p_pkg"), "p_package_friendly", F.col("campaign_name").alias("plan_campaign"),
        "channel_group",
    )
    t, p = broadcast_if_small(t), broadcast_if_small(p)
    out = (
        delivery.join(c, (delivery["package_id"] == c["_c_pkg"]) & (delivery["placement_id"] == c["_c_pl"])
                      & (delivery["date"] == c["_c_date"]), "left")
        .join(t, delivery["placement"] == t["_t_placement"], "left")
        .join(p, delivery["package_id"] == p["_p_pkg"], "left")
    )
    cols = [
        "date", "package_id", "placement_id", "placement", "ad", "impressions", "clicks", "daily_cost", "cost_flag",
        *UTM_COLUMNS, "p_package_friendly", "plan_campaign", "channel_group",
    ]
    return out.select(cols)


def creative_performance(ad_server: DataFrame, dsp: DataFrame) -> DataFrame:
    """Delivery and cost of each creative over both sources, whatever its size, number or spelling.

    Each side has ``name, date, impressions, clicks, cost``.  Sums by name come
    first, so that each name is reduced to its key once.
    """
    names = ad_server.unionByName(dsp).groupBy("name").agg(
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "cost")],
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return names.groupBy(strict_creative_key(F.col("name")).alias("creative_key")).agg(
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "cost")],
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
    ).withColumns({"click_rate": F.try_divide("clicks", "impressions"),
                   "cpm": F.try_divide("cost", "impressions") * 1000})


#: Where the topic's columns come from, if not from delivery: tag columns and plan columns.
TAG_COLUMNS = {f"utm_{t}": f"_UTM_{t.capitalize()}" for t in ("source", "medium", "campaign", "content", "term")}
PLAN_COLUMNS = {"p_package_friendly": "p_package_friendly", "plan_campaign": "campaign_name",
                "channel_group": "channel_group"}


def summarize_topic(delivery: DataFrame, placement_cost: DataFrame, tags: DataFrame, plan: DataFrame,
                    dims: list[str]) -> DataFrame:
    """Rows, impressions, clicks and cost of the reporting topic by any of its columns, nothing counted twice.

    The topic repeats a delivery row for every tag row and plan row that it
    meets.  Here delivery meets only the distinct dimension values of its
    placement and of its package, so it comes once to each group, and a
    placement-day's cost is taken once per group.  Delivery is summed before it
    meets anything.  Without ``dims`` there is one row with the totals.  A
    dimension that is named like a measure gets the suffix ``_value``.
    """
    unknown = set(dims) - {"date", "package_id", "placement_id", "placement", "ad", "impressions", "clicks",
                           "daily_cost", "cost_flag", *TAG_COLUMNS, *PLAN_COLUMNS}
    if unknown:
        raise ValueError(f"the reporting topic has no column {', '.join(sorted(unknown))}")
    place = ["package_id", "placement_id", "date"]
    own = [c for c in dict.fromkeys([*dims, "placement", *place]) if c in delivery.columns]
    rows = delivery.groupBy(*[F.col(c).alias(f"d_{c}") for c in own]).agg(
        F.count("*").alias("_rows"), F.sum("impressions").alias("_impressions"), F.sum("clicks").alias("_clicks"))
    cost = placement_cost.select(*[F.col(c).alias(f"_c_{c}") for c in place], F.col("daily_cost").alias("d_daily_cost"),
                                 F.col("cost_flag").alias("d_cost_flag"))
    rows = rows.join(cost, [F.col(f"d_{c}") == F.col(f"_c_{c}") for c in place], "left")
    for lookup, key, match, columns in ((tags, "Placement_Name", "d_placement", TAG_COLUMNS),
                                        (plan, "package_id", "d_package_id", PLAN_COLUMNS)):
        asked = [F.col(columns[c]).alias(f"d_{c}") for c in dims if c in columns]
        if asked:
            values = broadcast_if_small(lookup.select(F.col(key).alias("_key"), *asked).distinct())
            rows = rows.join(values, F.col(match) == F.col("_key"), "left").drop("_key")
    groups = [f"d_{c}" for c in dims]
    days = rows.groupBy(*dict.fromkeys([*groups, *[f"d_{c}" for c in place]])).agg(
        *[F.sum(c).alias(c) for c in ("_rows", "_impressions", "_clicks")],
        F.max("d_daily_cost").alias("_cost"), F.max("d_cost_flag").alias("_flag"))
    measures = ["n_rows", "impressions", "clicks", "cost", "cost_flags"]
    return days.groupBy(*groups).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("n_rows"), F.sum("_impressions").alias("impressions"),
        F.sum("_clicks").alias("clicks"), F.sum("_cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_set("_flag")), ", ").alias("cost_flags"),  # a handful of labels
    ).select(*[F.col(f"d_{c}").alias(f"{c}_value" if c in measures else c) for c in dims], *measures)


def summarize_by_channel(delivery: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows, sums and sorted package ids of delivery by plan channel and date.

    Every delivery row counts once in each channel that its package is planned
    for; without a plan the channel is NULL.  Delivery is summed by package and
    day first, and only those sums meet the plan.
    """
    days = delivery.groupBy("package_id", "date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    channels = plan.select(F.col("package_id").alias("_pkg"), "channel_group").distinct()
    return days.join(channels, days["package_id"] == channels["_pkg"], "left").groupBy("channel_group", "date").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "impressions", "clicks")],
        F.array_join(F.array_sort(F.collect_list("package_id")), ", ").alias("packages"),
    )


def impression_tie_out(delivery: DataFrame, plan: DataFrame, day: _dt.date, placements: list[str] = ()) -> DataFrame:
    """For one day: impressions per placement before and after costing, billable ones and the gap.

    Costing keeps rows with impressions, once for each plan row; those in
    flight are billable.  That takes the day's rows and the plan, but no prices.
    """
    d = delivery.filter(F.col("date") == F.lit(day))
    if placements:
        d = d.filter(F.col("placement_id").isin(list(placements)))
    before = d.groupBy("placement_id").agg(F.sum("impressions").alias("delivered_imps"))
    after = attach_plan(d, plan).groupBy(F.col("placement_id").alias("_pl")).agg(
        F.sum("impressions").alias("_costed"),
        F.sum(F.when(F.col("flight_date_flag") == 0, F.col("impressions"))).alias("_billable"),
    )
    out = before.join(after, before["placement_id"].eqNullSafe(after["_pl"]), "left")
    costed_imps = F.coalesce(F.col("_costed"), F.lit(0)).cast("bigint")
    return out.select(
        "placement_id",
        "delivered_imps",
        costed_imps.alias("costed_imps"),
        F.coalesce(F.col("_billable"), F.lit(0)).cast("bigint").alias("billable_imps"),
        (F.col("delivered_imps") - costed_imps).alias("gap"),
    )
