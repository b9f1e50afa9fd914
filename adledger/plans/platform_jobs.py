"""Platform jobs over the social and short-video reports, and delivery analytics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators import cost, ml, platform, social
from adledger.operators.joins import computed_once
from adledger.sources.tables import read_table

CAMPAIGN_CONVENTION_LIKE = "%_gs_%"  # naming convention kept by the filtered mart (SQL LIKE)


def social_action_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.pivot_actions(read_table(spark, data_dir, "social_actions"),
                                read_table(spark, data_dir, "social_ad_report"))


def three_second_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.three_second_views(read_table(spark, data_dir, "social_actions"),
                                     read_table(spark, data_dir, "social_ad_report"))


def video_keyword_flag(spark: SparkSession, data_dir: str, pattern: str = "video") -> DataFrame:
    """Short-video ad-day rows flagged 'video' when a campaign, ad-group or ad name mentions ``pattern``."""
    report = read_table(spark, data_dir, "ad_report")
    return report.select(
        "date_day", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name", "ad_id", "ad_name",
        "impressions", "spend",
        social.keyword_flag(["campaign_name", "ad_group_name", "ad_name"], pattern).alias("video_flag"),
    )


def campaign_name_filter(spark: SparkSession, data_dir: str, like: str = CAMPAIGN_CONVENTION_LIKE) -> DataFrame:
    report = read_table(spark, data_dir, "social_ad_report")
    return social.filter_campaigns(report, like).select(
        "date_day", "account_id", "campaign_id", "campaign_name", "ad_set_id", "ad_id", "clicks", "impressions", "spend"
    )


PROFILE_MEASURES = {
    "avg_impressions": "impressions",
    "avg_clicks": "clicks",
    "avg_total_conversions": "total_conversions",
    "avg_video_plays": "rich_media_video_plays",
}
SPLIT_COLUMNS = [
    "date", "site", "advertiser", "campaign", "placement_id", "impressions", "rich_media_video_plays",
    "rich_media_video_completions", "clicks",
]
REQUIRED = ["site", "advertiser", "campaign", "impressions", "rich_media_video_plays",
            "rich_media_video_completions", "clicks"]
CATEGORICAL = ["site", "advertiser", "campaign"]
NUMERIC = ["impressions", "rich_media_video_plays", "rich_media_video_completions"]


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.profile(read_table(spark, data_dir, "ad_delivery"), "site", PROFILE_MEASURES)


def train_test_split(spark: SparkSession, data_dir: str, test_share: float = 0.2) -> DataFrame:
    """Complete delivery rows tagged train or test, 80/20, from a hash of each row's values."""
    rows = read_table(spark, data_dir, "ad_delivery").select(SPLIT_COLUMNS).dropna(subset=REQUIRED)
    return ml.hash_split(rows, test_share)


def click_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit (no intercept) of clicks on encoded delivery features; test-split metrics."""
    split = train_test_split(spark, data_dir)
    cols = CATEGORICAL + NUMERIC + ["clicks"]
    train = split.filter(F.col("split") == "train").select(cols)
    test = split.filter(F.col("split") == "test").select(cols)
    return ml.fit_and_score(spark, train, test, CATEGORICAL, NUMERIC, "clicks")


# ---------------------------------------------------------------------------
# Social level reports, the cross-platform video fact and mart, unified delivery


SOCIAL_LEVELS = ("ad", "ad_set", "campaign")


def _social_levels(spark: SparkSession, data_dir: str, levels=SOCIAL_LEVELS) -> dict[str, DataFrame]:
    report, actions, feeds = [
        read_table(spark, data_dir, name) for name in ("social_ad_report", "social_actions", "social_feeds")]
    ad_actions = platform.ad_day_actions(actions)
    if len(levels) > 1:
        ad_actions = computed_once(ad_actions)
    return {level: platform.social_daily(report, ad_actions, feeds, level) for level in levels}


def social_ad_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social ad-days with actions, 3-second views, reach, current settings, video funnel and lifetime reach."""
    return _social_levels(spark, data_dir, ["ad"])["ad"]


def social_adset_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``social_ad_daily`` by ad set: ad metrics summed up, reach from the ad sets' own feeds."""
    return _social_levels(spark, data_dir, ["ad_set"])["ad_set"]


def social_campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``social_ad_daily`` by campaign: ad metrics summed up, reach from the campaigns' own feeds."""
    return _social_levels(spark, data_dir, ["campaign"])["campaign"]


def social_level_stack(spark: SparkSession, data_dir: str, run_time: _dt.datetime | None = None) -> DataFrame:
    """The three social level reports in one table with reporting spans and a Los Angeles run stamp."""
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return platform.stack_levels(_social_levels(spark, data_dir), run_time)


def _video_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Both ad reports and the video platform's statistics, and the video fact made of them."""
    short_video, report, stats, actions, feeds = [
        read_table(spark, data_dir, name)
        for name in ("ad_report", "social_ad_report", "video_platform_stats", "social_actions", "social_feeds")]
    video = platform.unify_video(
        platform.video_platform_rows(stats), platform.short_video_video_rows(short_video.distinct()),
        platform.social_video_rows(actions, report, feeds))
    return short_video, report, stats, video


def unified_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-day video metrics of the video, short-video and social platforms in one fact, ids as text."""
    return _video_inputs(spark, data_dir)[-1]


def cross_platform_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-day delivery of the three platforms with the video flag and seven video metrics."""
    *reports, video = _video_inputs(spark, data_dir)
    return platform.cross_platform_mart(platform.ad_report_union(*reports), video)


def unified_delivery(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Costed ad-server delivery and DSP master rows in one table of shared and source-specific columns."""
    delivery = read_table(spark, data_dir, "ad_delivery")
    costed = cost.cost_model(delivery, read_table(spark, data_dir, "media_plan"), as_of).select(
        "date", "advertiser", "campaign", "site", "package_roadblock", "package_id", "placement_id", "placement",
        "KEY", "ad", "creative", "impressions", "clicks", "total_conversions", "rich_media_video_plays",
        "rich_media_video_completions", "media_cost", "daily_recalculated_cost", "daily_recalculated_cost_flag",
    )
    return platform.unify_delivery(costed, read_table(spark, data_dir, "dsp_master"))
