"""Delivery reports, the reporting topic and their summaries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators import checks, cost, reporting
from adledger.plans import utm_jobs
from adledger.sources.tables import publish_view, read_table

REPORT_SINCE = _dt.date(2025, 1, 1)  # report start used by the mart
REPORT_PACKAGE_LIKE = "%CPM%"  # packages in the mart (LIKE, case-sensitive)
REPORT_MIN_IMPRESSIONS = 10  # rows at or below this are left out
TIE_OUT_DAY = _dt.date(2025, 3, 15)


def delivery_report(spark: SparkSession, data_dir: str, since=REPORT_SINCE, package_like: str = REPORT_PACKAGE_LIKE,
                    min_impressions: int = REPORT_MIN_IMPRESSIONS, as_of=None) -> DataFrame:
    """Ad-server and DSP delivery with cost and UTM tags, filtered by date, package and impressions."""
    return reporting.delivery_report(
        utm_jobs.ad_server_with_utms(spark, data_dir, as_of), utm_jobs.dsp_with_utms(spark, data_dir),
        since, package_like, min_impressions,
    )


def delivery_report_creative(spark: SparkSession, data_dir: str, since=REPORT_SINCE,
                             package_like: str = REPORT_PACKAGE_LIKE, min_impressions: int = REPORT_MIN_IMPRESSIONS,
                             as_of=None) -> DataFrame:
    """As ``delivery_report``; DSP placements carry their creative and the creative is the cleaned key."""
    return reporting.delivery_report(
        utm_jobs.ad_server_with_utms(spark, data_dir, as_of), utm_jobs.dsp_with_utms(spark, data_dir),
        since, package_like, min_impressions, creative_in_placement=True,
    )


def utm_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.utm_rollup(delivery_report_creative(spark, data_dir))


def _topic(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    delivery = read_table(spark, data_dir, "ad_delivery")
    plan = read_table(spark, data_dir, "media_plan")
    placement_cost = cost.placement_day_cost(delivery, plan, as_of)
    return reporting.delivery_topic(delivery, placement_cost, read_table(spark, data_dir, "ad_tags"), plan)


def delivery_topic(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _topic(spark, data_dir, as_of=as_of)


def topic_breakdown(spark: SparkSession, data_dir: str, dims: list[str] = ("plan_campaign", "utm_source"),
                    as_of=None) -> DataFrame:
    """Cost and delivery by any columns of the reporting topic, with nothing counted twice."""
    delivery, plan, tags = [read_table(spark, data_dir, name) for name in ("ad_delivery", "media_plan", "ad_tags")]
    return reporting.summarize_topic(delivery, cost.placement_day_cost(delivery, plan, as_of), tags, plan, list(dims))


def creative_performance(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Impressions, clicks and cost of each creative across ad server and DSP."""
    costed = cost.cost_model(read_table(spark, data_dir, "ad_delivery"), read_table(spark, data_dir, "media_plan"), as_of)
    return reporting.creative_performance(
        costed.select(F.col("ad").alias("name"), "date", "impressions", "clicks",
                      F.col("daily_recalculated_cost").alias("cost")),
        read_table(spark, data_dir, "dsp_master").select(
            F.col("creative_name").alias("name"), "date", "impressions", "clicks", F.col("media_cost").alias("cost")))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, impressions, clicks and packages by channel and date, each delivery row counted once."""
    return reporting.summarize_by_channel(
        read_table(spark, data_dir, "ad_delivery"), read_table(spark, data_dir, "media_plan")
    )


def package_campaign_impressions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Distinct package name, plan campaign and row impressions, largest first."""
    return (
        _topic(spark, data_dir, as_of=as_of)
        .select("p_package_friendly", "plan_campaign", "impressions")
        .distinct()
        .orderBy(F.col("impressions").desc_nulls_last(), "p_package_friendly", "plan_campaign")
    )


def impression_tie_out(spark: SparkSession, data_dir: str, day=TIE_OUT_DAY, placements: list[str] = ()
                       ) -> DataFrame:
    """One day's impressions per placement before and after costing."""
    return reporting.impression_tie_out(
        read_table(spark, data_dir, "ad_delivery"), read_table(spark, data_dir, "media_plan"), day, placements
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate and fan-out score of the ad -> tag lookup, per delivery ad."""
    return checks.duplicate_audit(
        read_table(spark, data_dir, "ad_delivery"), read_table(spark, data_dir, "ad_tags"), "ad", "Ad_Name"
    ).select("ad", "n", "m", "score")


def reporting_views(spark: SparkSession, data_dir: str, prefix: str = "report_") -> DataFrame:
    """Publish the UTM-tagged delivery results as described catalog views, and list them with their row counts."""
    results = {
        "delivery_with_ad_utms": (utm_jobs.delivery_with_ad_utms,
                                  "Costed ad-server delivery with the UTM tags of its ad"),
        "dsp_delivery_with_utms": (utm_jobs.dsp_delivery_with_utms,
                                   "DSP delivery with the UTM tags of its placement and creative"),
        "delivery_report_creative": (delivery_report_creative,
                                     "Ad-server and DSP delivery with cost, UTM tags and creative"),
        "utm_rollup": (utm_rollup, "Cost, impressions and clicks by day, campaign, placement and UTM tags"),
    }
    listed = []
    for query, (job, description) in results.items():
        publish_view(job(spark, data_dir), prefix + query, description)
        view = spark.catalog.getTable(prefix + query)
        listed.append((query, view.name, view.description, spark.table(view.name).count()))
    return spark.createDataFrame(listed, "query string, view_name string, description string, n_rows bigint")
