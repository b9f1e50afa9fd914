"""Jobs over the short-video, social and video platforms' own feeds.

``short_video_feeds`` and ``social_feeds`` hold several exports of a platform
in one table, told apart by ``feed`` and ``level``.  Platforms send days
again, so exact copies count once everywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators import cost, dedupe, platform
from adledger.operators.joins import computed_once
from adledger.plans import platform_jobs
from adledger.sources.feeds import read_offline_spend
from adledger.sources.tables import fresh_location, read_table, write_table

SHORT_VIDEO_IDS = {"ad": "ad_id", "ad_group": "adgroup_id", "campaign": "campaign_id"}
LIFETIME_COLUMNS = ["date", "_fivetran_synced", "spend", "impressions", "clicks", "reach", "video_watched_2_s",
                    "video_watched_6_s", "engagements", "result"]
DAILY_COLUMNS = ["advertiser_id", "campaign_id", "spend", "impressions", "clicks", "reach", "video_watched_2_s",
                 "video_watched_6_s", "video_views_p_25", "video_views_p_50", "video_views_p_75"]
LANDING_PAGE = ["date_day", "advertiser_id", "base_url", "utm_source", "utm_medium", "utm_campaign", "utm_content",
                "utm_term"]
SOCIAL_LEVELS = ["ad", "ad_set", "campaign"]


def _feed(spark: SparkSession, data_dir: str, table: str, feed: str) -> DataFrame:
    return read_table(spark, data_dir, table).where(F.col("feed") == feed).distinct()


def _stacked(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------------------
# Short-video platform

def _lifetime(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    rows = _feed(spark, data_dir, "short_video_feeds", "lifetime")
    return {level: rows.where(F.col("level") == level).select(F.col("entity_id").alias(key), *LIFETIME_COLUMNS)
            for level, key in SHORT_VIDEO_IDS.items()}


def stack_lifetime_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad, ad-group and campaign lifetime snapshots in one table, with the level they came from."""
    return platform.stack_lifetime_reports(**_lifetime(spark, data_dir))


def lifetime_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest lifetime reach of every ad, ad group and campaign, each from its own level's snapshots."""
    stack = stack_lifetime_reports(spark, data_dir)
    return _stacked([
        platform.lifetime_reach(stack, level).select(
            F.lit(level).alias("level"), F.col(key).alias("entity_id"),
            F.col(f"reach_{level}_lifetime").alias("lifetime_reach"))
        for level, key in SHORT_VIDEO_IDS.items()
    ])


def campaign_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest lifetime snapshot of each campaign with its current metadata and hook rate."""
    return platform.campaign_latest(_lifetime(spark, data_dir)["campaign"],
                                    read_table(spark, data_dir, "campaign_history"))


def stack_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reports by ad, ad group, campaign, advertiser and landing page in one tagged table."""
    daily = _feed(spark, data_dir, "short_video_feeds", "daily")
    grains = {"ad_report": read_table(spark, data_dir, "ad_report").distinct()}
    for level, key in {"ad_group": "ad_group_id", "campaign": None, "advertiser": None}.items():
        own = [F.col("entity_id").alias(key)] if key else []  # the others' ids are columns already
        grains[f"{level}_report"] = daily.where(F.col("level") == level).select(
            F.col("date").alias("date_day"), *own, *[
                F.col("entity_id").alias(c) if c == f"{level}_id" else F.col(c) for c in DAILY_COLUMNS])
    grains["url_report"] = landing_page_daily(spark, data_dir).drop("ads")
    return platform.stack_daily_reports(grains)


def landing_page_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-video delivery per day, landing page and UTM tags, as tagged; ads without a page keep NULL."""
    rows = _feed(spark, data_dir, "short_video_feeds", "landing_page").withColumnRenamed("date", "date_day")
    return rows.groupBy(LANDING_PAGE).agg(
        F.count_distinct("entity_id").alias("ads"), *[F.sum(c).alias(c) for c in ("spend", "impressions", "clicks")])


def short_video_ad_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-day report with current settings and the lifetime reach of ad, ad group and campaign."""
    entities = dedupe.current_entities(*[read_table(spark, data_dir, f"{t}_history")
                                         for t in ("campaign", "adgroup", "ad")])
    return platform.short_video_ad_daily(read_table(spark, data_dir, "ad_report").distinct(), entities,
                                         stack_lifetime_reports(spark, data_dir))


# ---------------------------------------------------------------------------
# Social platform

def current_social_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current attributes of every social ad with those of its ad set and campaign."""
    versions = _feed(spark, data_dir, "social_feeds", "version")
    return platform.current_social_entities(*[versions.where(F.col("level") == level) for level in SOCIAL_LEVELS])


def social_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily social delivery at three levels with reach, current settings, video funnel and lifetime reach."""
    return platform.social_performance(read_table(spark, data_dir, "social_ad_report"),
                                       read_table(spark, data_dir, "social_feeds"))


def latest_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest lifetime snapshot of each social account's ads, ad sets and campaigns."""
    return platform.latest_lifetime(_feed(spark, data_dir, "social_feeds", "lifetime"),
                                    ["account_id", "level", "entity_id"])


def inferred_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clicks per day and ad, ad set or campaign, inferred from spend and cost per click."""
    daily = _feed(spark, data_dir, "social_feeds", "daily")
    return platform.infer_clicks(daily.select("level", "account_id", "entity_id", "date", "spend", "cpc"))


def video_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social video plays per ad-day with the plays that reached each milestone."""
    video = dedupe.latest_per_key(
        _feed(spark, data_dir, "social_feeds", "video").select(
            "date", F.col("entity_id").cast("string").alias("ad_id"), "action_video_type", "milestone", "updated_time",
            "_fivetran_synced", "value"),
        ["date", "ad_id", "action_video_type", "milestone"], ["updated_time", "_fivetran_synced"])
    return platform.video_funnel(
        video.where("milestone = 'play'"),
        {m: video.where(F.col("milestone") == f"p{m}") for m in platform.MILESTONES},
        read_table(spark, data_dir, "social_ad_report"))


def propagated_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """The social level stack with each level's lifetime reach carried back over earlier days."""
    snapshots = _feed(spark, data_dir, "social_feeds", "lifetime").select(
        F.col("level").alias("grain"), "account_id", "entity_id", F.col("date").alias("date_day"), "reach")
    levels = platform_jobs.social_level_stack(spark, data_dir).drop("lifetime_reach")  # here by day
    stack = platform.attach_lifetime_reach(levels, snapshots)
    return platform.propagate_reach(computed_once(stack))


# ---------------------------------------------------------------------------
# Video platform and all paid media

def video_platform_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The video platform's rows of the cross-platform video fact, one per ad and day."""
    return platform.video_platform_rows(read_table(spark, data_dir, "video_platform_stats"))


def video_completion_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly video funnel and cost per completed view of every campaign on the three video platforms."""
    steps = {p: f"video_views_p_{p[1:]}" for p in ("p25", "p50", "p75", "p100")}
    social = social_performance_daily(spark, data_dir).where("level = 'campaign'")
    return platform.completion_cost({
        "video": read_table(spark, data_dir, "video_platform_stats").select(
            "date", "campaign_id", "cost", "impressions", F.col("impressions").alias("plays"),
            *[F.col(c).alias(p) for p, c in steps.items()]),
        "short_video": read_table(spark, data_dir, "ad_report").distinct().select(
            F.col("date_day").alias("date"), "campaign_id", F.col("spend").alias("cost"), "impressions",
            F.col("video_play_actions").alias("plays"), *[F.col(c).alias(p) for p, c in steps.items()]),
        "social": social.select(
            F.col("date_day").alias("date"), "campaign_id", F.col("spend").alias("cost"), "impressions",
            F.col("video_play").alias("plays"), *[F.col(f"video_{p}").alias(p) for p in steps]),
    })


def goal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-video results by the objective and optimisation goal in force on each day."""
    return platform.goal_performance(*[
        read_table(spark, data_dir, name) for name in ("ad_report", "adgroup_history", "campaign_history")])


def monthly_media_spend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Cost, impressions and clicks of every paid source and month, digital and offline.

    Offline spend whose date cannot be read keeps a row with NULL month.
    """
    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    costed = cost.cost_model(table("ad_delivery"), table("media_plan"), as_of)
    day = F.regexp_extract("date", r"^\s*(\d{1,2}/\d{1,2}/\d{4})\s*$", 1)
    offline = table("offline_spend").withColumn("date", F.try_to_timestamp(F.nullif(day, F.lit("")), F.lit("M/d/yyyy")))
    none = F.lit(None).cast("bigint")
    sources = {
        "ad_server": (costed, "date", "daily_recalculated_cost", F.col("clicks")),
        "dsp": (table("dsp_master"), "date", "media_cost", F.col("clicks")),
        "video": (table("video_platform_stats"), "date", "cost", F.col("clicks")),
        "short_video": (table("ad_report").distinct(), "date_day", "spend", F.col("clicks")),
        "social": (table("social_ad_report").distinct(), "date_day", "spend", F.col("clicks")),
        "offline": (offline, "date", "spend", none),
    }
    return _stacked([
        rows.groupBy(F.lit(name).alias("source"), F.trunc(date, "month").alias("month")).agg(
            F.sum(spend).alias("cost"), F.sum("impressions").alias("impressions"), F.sum(clicks).alias("clicks"))
        for name, (rows, date, spend, clicks) in sources.items()
    ])


def load_offline_spend(spark: SparkSession, csv_path: str, root: str | None = None) -> DataFrame:
    """Load the offline spend sheet from CSV files into a typed table; bad rows go to a quarantine beside it."""
    root = root or fresh_location(spark, "offline_spend")
    good, bad = read_offline_spend(spark, csv_path)
    bad.write.parquet(f"{root}/quarantine")
    return write_table(good, f"{root}/offline_spend")
