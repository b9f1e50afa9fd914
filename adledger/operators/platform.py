"""Platform marts: short-video lifetime and daily stacks, social level reports,
the cross-platform video fact and mart, and the unified delivery table.

Per-entity first/last days and running maxima are computed on aggregated
(entity, day) rows and joined back, never with a window over a whole
entity, so one large campaign does not sort on a single task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adledger.operators import dedupe, social
from adledger.operators.joins import computed_once
from adledger.operators.schema import union_aligned

# ---------------------------------------------------------------------------
# Short-video platform

LIFETIME_SOURCES = {  # grain -> (lineage name, id column)
    "ad": ("ad_report_lifetime", "ad_id"),
    "ad_group": ("adgroup_report_lifetime", "adgroup_id"),
    "campaign": ("campaign_report_lifetime", "campaign_id"),
}


def stack_lifetime_reports(ad: DataFrame, ad_group: DataFrame, campaign: DataFrame) -> DataFrame:
    """Lifetime snapshots of three grains in one table; other grains' ids are NULL, lineage in source_table."""
    frames = {LIFETIME_SOURCES["ad"][0]: ad, LIFETIME_SOURCES["ad_group"][0]: ad_group,
              LIFETIME_SOURCES["campaign"][0]: campaign}
    return union_aligned(frames, order="first")


def lifetime_reach(stack: DataFrame, level: str) -> DataFrame:
    """Maximum lifetime reach per id of one grain, from that grain's own rows only."""
    source, key = LIFETIME_SOURCES[level]
    return stack.filter(F.col("source_table") == source).groupBy(key).agg(
        F.max("reach").alias(f"reach_{level}_lifetime")
    )


def stack_daily_reports(grains: dict[str, DataFrame]) -> DataFrame:
    """Daily reports of several grains in one table, tagged by ``report_grain`` so sums never mix grains."""
    return union_aligned(grains, source_col="report_grain", order="first")


def short_video_ad_daily(report: DataFrame, entities: DataFrame, stack: DataFrame) -> DataFrame:
    """Ad-day report with the ad's current settings and lifetime reach at ad, ad-group and campaign level.

    ``entities`` has one row per ad (``dedupe.current_entities``).
    """
    settings = entities.select(
        "ad_id", "video_id", "objective_type", "optimization_goal", "optimization_event", "adgroup_optimization_event")
    out = report.join(settings, "ad_id", "left")
    for level, report_key in (("ad", "ad_id"), ("ad_group", "ad_group_id"), ("campaign", "campaign_id")):
        reach = lifetime_reach(stack, level).withColumnRenamed(LIFETIME_SOURCES[level][1], report_key)
        out = out.join(reach, report_key, "left")
    return out


def campaign_latest(campaign_lifetime: DataFrame, campaign_history: DataFrame) -> DataFrame:
    """Newest lifetime snapshot per campaign (by date, then sync time) with its current metadata.

    ``hook_rate`` is 2-second views per impression.
    """
    newest = dedupe.latest_per_key(campaign_lifetime, ["campaign_id"], ["date", "_fivetran_synced"])
    metadata = dedupe.dedupe_history(campaign_history, "campaign_history").select(
        "campaign_id", "advertiser_id", "campaign_name", "objective_type", "budget", "updated_at")
    return newest.join(metadata, "campaign_id", "left").select(
        "campaign_id", "date", "reach", "impressions", "clicks", "video_watched_2_s", "engagements",
        F.try_divide("video_watched_2_s", "impressions").alias("hook_rate"),
        "advertiser_id", "campaign_name", "objective_type", "budget", "updated_at")


def goal_performance(report: DataFrame, ad_groups: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Monthly results by the objective and optimisation goal that governed each day.

    Copies of report rows count once.  Delivery is summed by ad group and day
    before it meets the settings, each day exactly one version of them.
    """
    days = report.distinct().groupBy("date_day", "ad_group_id", "campaign_id").agg(
        *[F.sum(c).alias(c) for c in ("spend", "impressions", "clicks")])
    for history, key, column, settings in (
        (ad_groups, "adgroup_id", "ad_group_id", ["optimization_goal", "optimization_event"]),
        (campaigns, "campaign_id", "campaign_id", ["objective_type"]),
    ):
        span = dedupe.settings_by_day(history, key, settings).withColumnRenamed(key, "_key")
        governs = (F.col("date_day") >= F.col("from_day")) & (
            F.col("to_day").isNull() | (F.col("date_day") < F.col("to_day")))
        days = days.join(span, (F.col(column) == F.col("_key")) & governs, "left").drop("_key", "from_day", "to_day")
    return days.groupBy(
        F.trunc("date_day", "month").alias("month"), "objective_type", "optimization_goal", "optimization_event"
    ).agg(
        F.count_distinct("ad_group_id").alias("ad_groups"),
        *[F.sum(c).alias(c) for c in ("spend", "impressions", "clicks")],
    ).withColumn("cost_per_click", F.try_divide("spend", "clicks"))


# ---------------------------------------------------------------------------
# Social platform

SOCIAL_METRICS = ["clicks", "impressions", "spend", "conversions", "conversions_value"]
LEVEL_KEYS = {
    "ad": ["account_id", "campaign_id", "ad_set_id", "ad_id"],
    "ad_set": ["account_id", "campaign_id", "ad_set_id"],
    "campaign": ["account_id", "campaign_id"],
}
LEVEL_NAMES = {
    "ad": ["account_name", "campaign_name", "ad_set_name", "ad_name"],
    "ad_set": ["account_name", "campaign_name", "ad_set_name"],
    "campaign": ["account_name", "campaign_name"],
}
LEVEL_TAGS = {level: level for level in LEVEL_KEYS}
VIDEO_STEPS = ["play", "p25", "p50", "p75", "p95", "p100"]


def ad_day_actions(actions: DataFrame) -> DataFrame:
    """Action sums and 3-second views per day and ad."""
    sums = [F.sum(F.when(F.col("action_type") == t, F.col("value"))).alias(t) for t in social.ACTION_TYPES]
    return actions.groupBy(F.col("date").alias("date_day"), F.col("ad_id").try_cast("bigint").alias("ad_id")).agg(
        *sums).withColumn("video_view_3_sec", F.col("video_view"))


def social_daily(report: DataFrame, ad_actions: DataFrame, feeds: DataFrame, level: str = "ad") -> DataFrame:
    """Social delivery per day and ad, ad set or campaign with actions, reach, settings and video funnel.

    Days that were sent again count once.  ``ad_actions`` (``ad_day_actions``)
    are summed over the distinct ads of a row, so an ad that ran in two ad sets
    counts once in its campaign.  ``feeds`` is as in ``social_performance``.
    """
    keys = ["date_day", *LEVEL_KEYS[level]]
    sent = report.distinct()
    base = sent.groupBy(*keys).agg(
        *[F.max(n).alias(n) for n in LEVEL_NAMES[level]], *[F.sum(m).alias(m) for m in SOCIAL_METRICS])
    ads = sent.select(*dict.fromkeys([*keys, "ad_id"])).distinct()
    acts = ads.join(ad_actions, ["date_day", "ad_id"]).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in [*social.ACTION_TYPES, "video_view_3_sec"]])
    rest = social_performance(report, feeds, [level])
    known = {"level", "ad_set_id", "ad_id", *base.columns} - set(keys)
    return base.join(acts, keys, "left").join(rest.drop(*known), keys, "left")


def run_stamp(run_time: _dt.datetime, zone: str = "America/Los_Angeles") -> Column:
    """The run time (UTC) as 'yyyy-MM-dd HH:mm:ss' wall-clock text in ``zone``."""
    return F.date_format(F.from_utc_timestamp(F.lit(run_time).cast("timestamp"), zone), "yyyy-MM-dd HH:mm:ss")


def stack_levels(levels: dict[str, DataFrame], run_time: _dt.datetime) -> DataFrame:
    """Ad, ad-set and campaign reports in one table, tagged by ``table_level`` and stamped with the run time."""
    parts = [df.withColumns({"table_level": F.lit(LEVEL_TAGS[level]), "run_time": run_stamp(run_time)})
             for level, df in levels.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def attach_lifetime_reach(stack: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Adds ``lifetime_reach``: each stack row's own-level lifetime reach on its day.

    ``snapshots`` holds ``(grain, account_id, entity_id, date_day, reach)``
    with grain ``ad``, ``ad_set`` or ``campaign``.  Several snapshots of one
    entity-day (repeated syncs) collapse to their largest reach before the
    join, so no stack row is ever duplicated.  A row whose level has no
    snapshot that day gets NULL.
    """
    tag = F.col("table_level")
    entity = (F.when(tag == LEVEL_TAGS["ad"], F.col("ad_id"))
              .when(tag == LEVEL_TAGS["ad_set"], F.col("ad_set_id"))
              .when(tag == LEVEL_TAGS["campaign"], F.col("campaign_id")))
    level_of = F.create_map(*[x for g, t in LEVEL_TAGS.items() for x in (F.lit(g), F.lit(t))])
    reach = snapshots.groupBy(
        level_of[F.col("grain")].alias("_r_level"), F.col("account_id").cast("bigint").alias("_r_account"),
        F.col("entity_id").cast("bigint").alias("_r_entity"), F.col("date_day").alias("_r_day"),
    ).agg(F.max("reach").alias("lifetime_reach"))
    keyed = stack.withColumn("_entity", entity)
    cond = ((keyed["table_level"] == reach["_r_level"]) & (keyed["account_id"] == reach["_r_account"])
            & (keyed["_entity"] == reach["_r_entity"]) & (keyed["date_day"] == reach["_r_day"]))
    return keyed.join(reach, cond, "left").drop("_entity", "_r_level", "_r_account", "_r_entity", "_r_day")


REACH_LEVELS = [  # output column, keys of the level, name column that must be present
    ("reach_clft", ["account_id", "campaign_id"], "campaign_name"),
    ("reach_aglft", ["account_id", "campaign_id", "ad_set_id"], "ad_set_name"),
    ("reach_alft", ["account_id", "campaign_id", "ad_set_id", "ad_id"], "ad_name"),
]


def propagate_reach(stack: DataFrame, value: str = "lifetime_reach") -> DataFrame:
    """Running maximum of ``value`` per level over days from the row's own day onwards.

    Equivalent to MAX() OVER (PARTITION BY level keys ORDER BY date_day DESC)
    with its default RANGE frame (same-day peers included).  The stack is
    reduced once to (ad keys, day) maxima; each level's running maximum is
    computed on that small table of entity-days (saved once, as four steps
    read it), and the three results come back to the stack in a single join
    on the ad keys and day.
    """
    finest = REACH_LEVELS[-1][1]
    day = computed_once(stack.groupBy(*finest, "date_day").agg(F.max(value).alias("_m")))
    combined = day.select(*finest, "date_day")
    for col_name, keys, _ in REACH_LEVELS:
        level_day = day.groupBy(*keys, "date_day").agg(F.max("_m").alias("_lm"))
        w = Window.partitionBy(*keys).orderBy(F.col("date_day").desc())
        running = level_day.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col("date_day").alias("_r_day"),
                                   F.max("_lm").over(w).alias(f"_run_{col_name}"))
        cond = combined["date_day"].eqNullSafe(running["_r_day"])
        for k in keys:
            cond = cond & combined[k].eqNullSafe(running[f"_r_{k}"])
        combined = combined.join(running, cond, "left").drop("_r_day", *[f"_r_{k}" for k in keys])
    lookup = combined.select(*[F.col(k).alias(f"_c_{k}") for k in finest], F.col("date_day").alias("_c_day"),
                             *[f"_run_{c}" for c, _, _ in REACH_LEVELS])
    cond = stack["date_day"].eqNullSafe(lookup["_c_day"])
    for k in finest:
        cond = cond & stack[k].eqNullSafe(lookup[f"_c_{k}"])
    out = stack.join(lookup, cond, "left")
    return out.select(
        *stack.columns,
        *[F.when(F.col(name).isNotNull(), F.col(f"_run_{c}")).alias(c) for c, _, name in REACH_LEVELS],
    )


# ---------------------------------------------------------------------------
# Cross-platform video fact and mart

VIDEO_COLUMNS = [
    "source_relation", "date_day", "advertiser_id", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name",
    "ad_id", "ad_name", "video_view", "hookrate_num", "video_play", "video_views_p_25", "video_views_p_50",
    "video_views_p_75", "video_views_p_100",
]


def short_video_video_rows(report: DataFrame) -> DataFrame:
    """Short-video ad-days as video-fact rows: 2-second views are the hook numerator, play actions the plays."""
    return report.select(
        F.lit("tiktok_ads").alias("source_relation"), "date_day", "advertiser_id",
        F.col("campaign_id").cast("string").alias("campaign_id"), "campaign_name",
        F.col("ad_group_id").cast("string").alias("ad_group_id"), "ad_group_name",
        F.col("ad_id").cast("string").alias("ad_id"), "ad_name",
        F.lit(None).cast("bigint").alias("video_view"),
        F.col("video_watched_2_s").alias("hookrate_num"),
        F.col("video_play_actions").alias("video_play"),
        "video_views_p_25", "video_views_p_50", "video_views_p_75", "video_views_p_100",
    )


def video_milestones(feeds: DataFrame) -> DataFrame:
    """Social video plays and milestones per day and ad; a restated count replaces the earlier one."""
    counts = feeds.where("feed = 'video' AND action_video_type = 'total'").select(
        F.col("date").alias("date_day"), F.col("entity_id").alias("ad_id"), "milestone", "updated_time",
        "_fivetran_synced", "value")
    newest = dedupe.latest_per_key(counts, ["date_day", "ad_id", "milestone"], ["updated_time", "_fivetran_synced"])
    return newest.groupBy("date_day", "ad_id").agg(
        *[F.sum(F.when(F.col("milestone") == m, F.col("value"))).alias(f"video_{m}") for m in VIDEO_STEPS])


def social_video_rows(actions: DataFrame, report: DataFrame, feeds: DataFrame) -> DataFrame:
    """Social ad-days as video-fact rows: 3-second views are the hook numerator, plays come from the video feed.

    An ad-day has one row, in the ad set with the greatest id if it ran in several.
    """
    days = ad_day_actions(actions).where("ad_id IS NOT NULL").join(
        video_milestones(feeds), ["date_day", "ad_id"], "full_outer")
    place = F.max(F.struct("ad_set_id", "campaign_id", "account_id", "ad_set_name", "campaign_name", "ad_name"))
    named = report.groupBy("date_day", "ad_id").agg(place.alias("in"))
    return days.join(named, ["date_day", "ad_id"], "left").select(
        F.lit("facebook_ads").alias("source_relation"), "date_day", F.col("in.account_id").alias("advertiser_id"),
        F.col("in.campaign_id").cast("string").alias("campaign_id"), F.col("in.campaign_name").alias("campaign_name"),
        F.col("in.ad_set_id").cast("string").alias("ad_group_id"), F.col("in.ad_set_name").alias("ad_group_name"),
        F.col("ad_id").cast("string").alias("ad_id"), F.col("in.ad_name").alias("ad_name"),
        F.col("video_view").cast("bigint").alias("video_view"),
        F.col("video_view_3_sec").cast("bigint").alias("hookrate_num"),
        F.col("video_play").cast("bigint").alias("video_play"),
        *[F.col(f"video_p{p}").cast("bigint").alias(f"video_views_p_{p}") for p in (25, 50, 75, 100)],
    )


def unify_video(*sources: DataFrame) -> DataFrame:
    """One video fact from several platforms, union by name, ids as text."""
    out = sources[0].select(VIDEO_COLUMNS)
    for s in sources[1:]:
        out = out.unionByName(s.select(VIDEO_COLUMNS))
    return out


def ad_report_union(short_video: DataFrame, social_report: DataFrame, video_stats: DataFrame) -> DataFrame:
    """Delivery of all three platforms, one row per source, day and ad with its ids as text.

    Copies of report rows count once; the video platform's devices are summed.
    """
    sources = {
        "tiktok_ads": (short_video.distinct(), {}),
        "facebook_ads": (social_report.distinct(), {"ad_group_id": "ad_set_id", "ad_group_name": "ad_set_name"}),
        "video_platform": (video_stats, {"date_day": "date", "spend": "cost"}),
    }
    parts = []
    for source, (rows, held_as) in sources.items():
        def column(name: str, held_as=held_as) -> Column:
            return F.col(held_as.get(name, name))

        parts.append(rows.groupBy(
            F.lit(source).alias("source_relation"), column("date_day").alias("date_day"),
            *[column(c).cast("string").alias(c) for c in ("campaign_id", "ad_group_id", "ad_id")],
        ).agg(
            *[F.max(column(c)).alias(c) for c in ("campaign_name", "ad_group_name", "ad_name")],
            *[F.sum(column(c)).alias(c) for c in ("impressions", "clicks", "spend")],
        ))
    return reduce(lambda a, b: a.unionByName(b), parts)


def cross_platform_mart(ad_report: DataFrame, video: DataFrame, pattern: str = "video") -> DataFrame:
    """Delivery with the video flag and seven video metrics, joined on source, day and three ids.

    Video rows are summed per key first, so a repeated video row never
    multiplies delivery.
    """
    keys = ["source_relation", "date_day", "campaign_id", "ad_group_id", "ad_id"]
    metrics = ["video_play", "video_view", "video_views_p_25", "video_views_p_50", "video_views_p_75",
               "video_views_p_100", "hookrate_num"]
    v = video.groupBy(*[F.col(k).alias(f"_v_{k}") for k in keys]).agg(*[F.sum(m).alias(m) for m in metrics])
    flagged = ad_report.withColumn(
        "video_flag", social.keyword_flag(["campaign_name", "ad_group_name", "ad_name"], pattern))
    cond = None
    for k in keys:
        c = flagged[k] == v[f"_v_{k}"]
        cond = c if cond is None else cond & c
    return flagged.join(v, cond, "left").drop(*[f"_v_{k}" for k in keys])


def infer_clicks(basic: DataFrame) -> DataFrame:
    """``clicks_all`` = spend / cost per click, rounded to a whole click (NULL on a zero or NULL cpc)."""
    return basic.withColumn("clicks_all", F.round(F.try_divide(F.col("spend"), F.col("cpc")), 0))


LIFETIME_METRICS = {  # feed column -> published name
    "clicks": "lifetime_clicks_all", "impressions": "lifetime_impressions", "reach": "lifetime_reach",
    "cpc": "lifetime_cpc_all", "cpm": "lifetime_cpm", "ctr": "lifetime_ctr_all", "frequency": "lifetime_frequency",
    "spend": "lifetime_spend",
}


def latest_lifetime(lifetime: DataFrame, keys: list[str]) -> DataFrame:
    """Newest snapshot per ``keys`` with the eight metrics renamed lifetime_*.

    Newest is by date, if there is one, then by sync time.  Ids may come as text.
    """
    order = [c for c in ("date", "_fivetran_synced") if c in lifetime.columns]
    newest = dedupe.latest_per_key(lifetime, keys, order)
    ids = [F.col(k).cast("bigint").alias(k) if k.endswith("_id") else F.col(k) for k in keys]
    metrics = [F.col(src).alias(dst) for src, dst in LIFETIME_METRICS.items() if src in lifetime.columns]
    return newest.select(*ids, *order[:-1], *metrics)


def current_social_entities(ads: DataFrame, ad_sets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Latest version of each ad with its ad set's and campaign's latest, if they are of the same account."""
    ad, ad_set, campaign = (
        dedupe.latest_per_key(rows, ["entity_id"], ["updated_time", "_fivetran_synced"])
        for rows in (ads, ad_sets, campaigns))
    ad = ad.select(F.col("entity_id").alias("ad_id"), "account_id", "ad_set_id", "campaign_id",
                   F.col("name").alias("ad_name"), F.col("status").alias("ad_status"), "bid_type")
    ad_set = ad_set.select(F.col("entity_id").alias("ad_set_id"), "account_id", F.col("name").alias("ad_set_name"),
                           "optimization_goal", "bid_strategy", "billing_event")
    campaign = campaign.select(F.col("entity_id").alias("campaign_id"), "account_id",
                               F.col("name").alias("campaign_name"), "objective")
    return ad.join(ad_set, ["ad_set_id", "account_id"], "left").join(
        campaign, ["campaign_id", "account_id"], "left").select(
        "ad_id", "account_id", "ad_set_id", "campaign_id", "ad_name", "ad_status", "bid_type", "ad_set_name",
        "optimization_goal", "bid_strategy", "billing_event", "campaign_name", "objective")


def social_performance(report: DataFrame, feeds: DataFrame, levels: Iterable[str] = LEVEL_KEYS) -> DataFrame:
    """Social delivery per day by ad, ad set and campaign with reach, settings, video funnel and lifetime reach.

    ``feeds`` holds the platform's further exports, told apart by ``feed`` and
    ``level``.  Exact copies count once, and of several rows for one entity the
    newest.  Plays are summed over the distinct ads of a row.
    """
    ids = ["account_id", "campaign_id", "ad_set_id", "ad_id"]
    newest = ["updated_time", "_fivetran_synced"]
    none = F.lit(None).cast("bigint")

    def level(name: str, ad_set, ad, entity: str):
        return F.struct(F.lit(name).alias("level"), ad_set.alias("ad_set_id"), ad.alias("ad_id"),
                        F.col(entity).alias("entity_id"))

    entities = {
        "ad": level("ad", F.col("ad_set_id"), F.col("ad_id"), "ad_id"),
        "ad_set": level("ad_set", F.col("ad_set_id"), none, "ad_set_id"),
        "campaign": level("campaign", none, none, "campaign_id"),
    }
    rows = report.distinct().select(
        F.col("date_day").alias("date"), "account_id", "campaign_id", F.col("ad_id").alias("_ad"), "clicks",
        "impressions", "spend", F.inline(F.array(*[entities[name] for name in levels])),
    )
    feeds = feeds.distinct()

    def feed(name: str) -> DataFrame:
        return feeds.where(F.col("feed") == name)

    video = video_milestones(feeds).withColumnsRenamed({"date_day": "date", "ad_id": "_ad"})
    daily = dedupe.latest_per_key(feed("daily"), ["level", "date", "account_id", "entity_id"], newest).select(
        "level", "date", "account_id", "entity_id", F.col("reach").alias("reach_daily"),
        F.col("frequency").alias("frequency_daily"))
    lifetime = dedupe.latest_per_key(feed("lifetime"), ["level", "account_id", "entity_id"], newest).select(
        "level", "account_id", "entity_id", F.col("reach").alias("lifetime_reach"),
        F.col("frequency").alias("lifetime_frequency"))
    versions = dedupe.latest_per_key(feed("version"), ["level", "entity_id"], newest)
    campaign = versions.where("level = 'campaign'").select(
        F.col("entity_id").alias("campaign_id"), "account_id", "objective")
    ad_set = versions.where("level = 'ad_set'").select(
        F.col("entity_id").alias("_ad_set"), "account_id", "optimization_goal")

    metrics = ["clicks", "impressions", "spend"]
    keys = ["level", "date", *ids, "entity_id"]
    per_ad = rows.groupBy(*keys, "_ad").agg(*[F.sum(m).alias(m) for m in metrics])
    totals = per_ad.join(video, ["date", "_ad"], "left").groupBy(*keys).agg(
        *[F.sum(m).alias(m) for m in [*metrics, *[f"video_{s}" for s in VIDEO_STEPS]]])
    # One row per entity and day is left, so a partition holds no more rows than there are days.
    span = Window.partitionBy("level", *ids)
    return (
        totals.withColumns({"start_date_reporting": F.min("date").over(span),
                            "end_date_reporting": F.max("date").over(span)})
        .join(daily, ["level", "date", "account_id", "entity_id"], "left")
        .join(lifetime, ["level", "account_id", "entity_id"], "left")
        .join(campaign, ["campaign_id", "account_id"], "left")
        .withColumn("_ad_set", F.col("ad_set_id"))
        .join(ad_set, ["_ad_set", "account_id"], "left")
        .select("level", F.col("date").alias("date_day"), *ids, *metrics, "reach_daily", "frequency_daily",
                *[f"video_{s}" for s in VIDEO_STEPS], "lifetime_reach", "lifetime_frequency", "objective",
                "optimization_goal", "start_date_reporting", "end_date_reporting")
    )


def video_platform_rows(stats: DataFrame) -> DataFrame:
    """The video platform's rows of the video fact; devices are summed and an impression is a play."""
    ids = [F.col(c).cast("string").alias(c) if c in ("campaign_id", "ad_group_id", "ad_id") else F.col(c)
           for c in ("advertiser_id", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name", "ad_id",
                     "ad_name")]
    return stats.groupBy(F.lit("video_platform").alias("source_relation"), F.col("date").alias("date_day"), *ids).agg(
        F.sum("video_views").alias("video_view"), F.lit(None).cast("bigint").alias("hookrate_num"),
        F.sum("impressions").alias("video_play"),
        *[F.sum(f"video_views_p_{p}").alias(f"video_views_p_{p}") for p in (25, 50, 75, 100)])


def completion_cost(sources: dict[str, DataFrame]) -> DataFrame:
    """What a completed view costs, by source, month and campaign.

    Each source has ``date, campaign_id, cost, impressions, plays`` and the views
    that reached 25, 50, 75 and 100 % (``p25`` to ``p100``).
    """
    views = ["plays", "p25", "p50", "p75", "p100"]
    parts = [
        rows.groupBy(F.lit(source).alias("source"), F.trunc("date", "month").alias("month"),
                     F.col("campaign_id").cast("string").alias("campaign_id")).agg(
            F.sum("cost").alias("cost"), F.sum("impressions").alias("impressions"),
            *[F.sum(v).cast("double").alias(v) for v in views])
        for source, rows in sources.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).withColumns({
        "completion_rate": F.try_divide("p100", "plays"), "cost_per_completion": F.try_divide("cost", "p100")})


# ---------------------------------------------------------------------------
# Ad server and DSP in one delivery table

def unify_delivery(ad_server: DataFrame, dsp: DataFrame) -> DataFrame:
    """Ad-server and DSP delivery in one table: shared columns by name, source-specific ones
    NULL on the other source; the two key columns come out as ``dcm_key`` and ``key``."""
    a = ad_server.withColumnRenamed("KEY", "dcm_key").withColumns(
        {"cost": F.col("daily_recalculated_cost"), "source": F.lit("ad_server")})
    d = dsp.withColumns({"cost": F.col("media_cost"), "source": F.lit("dsp")})
    return a.unionByName(d, allowMissingColumns=True)


MILESTONES = ["25", "50", "75", "95", "100"]  # completion milestones of the social video feeds (percent)


def video_funnel(plays: DataFrame, milestones: dict[str, DataFrame], report: DataFrame,
                 video_type: str = "total") -> DataFrame:
    """Video plays per ad-day joined to the 25/50/75/95/100 % milestone counts, with hierarchy ids.

    Each feed is ``(date, ad_id string, action_video_type, value)``; only
    ``video_type`` rows count.  Milestones are summed per key before the
    join, so a repeated milestone row never multiplies plays; a milestone
    without a play row is dropped, as plays drive the funnel.  All feeds
    go through one shuffle on the ad-day key.
    """
    keys = ["date", "ad_id", "action_video_type"]
    feeds = [plays.select(*keys, "value", F.lit("play").alias("_feed"))]
    feeds += [m.select(*keys, "value", F.lit(pct).alias("_feed")) for pct, m in milestones.items()
              if pct in MILESTONES and m is not None]
    rows = feeds[0]
    for f in feeds[1:]:
        rows = rows.unionByName(f)
    # One aggregation over all feeds replaces a join per milestone: each
    # feed is summed per key, so repeated rows never multiply plays.
    feed = F.col("_feed")
    base = (
        rows.filter(F.col("action_video_type") == video_type)
        .groupBy(*keys)
        .agg(
            F.max(F.when(feed == "play", F.lit(True))).alias("_played"),
            F.sum(F.when(feed == "play", F.col("value"))).alias("video_play"),
            *[F.sum(F.when(feed == p, F.col("value"))).cast("double").alias(f"video_p{p}") for p in MILESTONES],
        )
        .filter(F.col("_played"))
    )
    bridge = social.hierarchy_bridge(report)
    out = base.join(bridge, (base["date"] == bridge["_b_date"]) & (base["ad_id"] == bridge["_b_ad"]), "left")
    return out.select(
        "date", F.col("_b_account_id").alias("account_id"), F.col("_b_campaign_id").alias("campaign_id"),
        F.col("_b_ad_set_id").alias("ad_set_id"), F.col("ad_id").try_cast("bigint").alias("ad_id"),
        "action_video_type", "video_play", *[f"video_p{p}" for p in MILESTONES],
    )
