"""Social and short-video platform marts.

Hierarchy ids reach action rows through a DISTINCT bridge of the ad report
(built once per job); action metrics are pivoted with conditional sums in a
single aggregation, so no pivot-value discovery job runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION_TYPES = ["page_engagement", "post_reaction", "post_engagement", "video_view", "purchase"]  # pivoted types
THREE_SECOND_VIEW = "video_view"  # action type counting 3-second video views
HIERARCHY = ["account_id", "campaign_id", "ad_set_id", "ad_id"]


def hierarchy_bridge(report: DataFrame) -> DataFrame:
    """Distinct (date_day, account, campaign, ad set, ad) of the ad report, with the ad id as text."""
    return (
        report.select("date_day", *HIERARCHY)
        .distinct()
        .select(
            F.col("date_day").alias("_b_date"),
            F.col("ad_id").cast("string").alias("_b_ad"),
            *[F.col(c).alias(f"_b_{c}") for c in HIERARCHY],
        )
    )


def _with_bridge(actions: DataFrame, bridge: DataFrame) -> DataFrame:
    return actions.join(
        bridge, (actions["date"] == bridge["_b_date"]) & (actions["ad_id"] == bridge["_b_ad"]), "left"
    )


def pivot_actions(actions: DataFrame, report: DataFrame, types: list[str] = ACTION_TYPES) -> DataFrame:
    """Action values summed per ad-day with hierarchy ids, one column per action type (NULL if absent)."""
    rows = _with_bridge(actions, hierarchy_bridge(report))
    grouped = rows.groupBy(
        "date",
        F.col("_b_account_id").alias("account_id"),
        F.col("_b_campaign_id").alias("campaign_id"),
        F.col("_b_ad_set_id").alias("ad_set_id"),
        F.col("ad_id").try_cast("bigint").alias("ad_id"),
    )
    return grouped.agg(*[F.sum(F.when(F.col("action_type") == t, F.col("value"))).alias(t) for t in types])


def three_second_views(actions: DataFrame, report: DataFrame) -> DataFrame:
    """3-second view actions with campaign and ad-set ids; repeats kept, unmatched ids NULL."""
    rows = _with_bridge(actions.filter(F.col("action_type") == THREE_SECOND_VIEW), hierarchy_bridge(report))
    return rows.select(
        F.col("ad_id"), F.col("_b_campaign_id").alias("campaign_id"), F.col("_b_ad_set_id").alias("ad_set_id"),
        "date", "action_type", "value",
    )


def keyword_flag(cols: list[str], pattern: str = "video", flag: str = "video") -> Column:
    """``flag`` when any of ``cols`` contains ``pattern`` in any case, else NULL."""
    pat = pattern.lower()
    hit = None
    for c in cols:
        h = F.coalesce(F.lower(F.col(c)).contains(pat), F.lit(False))
        hit = h if hit is None else hit | h
    return F.when(hit, F.lit(flag))


def filter_campaigns(df: DataFrame, like: str, col: str = "campaign_name") -> DataFrame:
    """Rows whose campaign name matches a SQL LIKE naming convention (NULL names dropped)."""
    return df.filter(F.col(col).like(like))

