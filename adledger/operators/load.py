"""Incremental DSP load: newest restatements, upsert into the master, merge log.

The master is never rewritten in place: the merged result goes to a new
location.  Only master rows inside the look-back window can match a
restatement, so rows older than the window pass through without joining or
shuffling.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.operators.dedupe import latest_per_key
from adledger.operators.joins import BROADCAST_BYTE_LIMIT, check_size

# Feed key column -> master key column.
KEY_MAP = [
    ("day", "date"),
    ("campaign_name", "campaign"),
    ("line_item_name", "package_roadblock"),
    ("basis_tactic", "tactic"),
    ("placement", "placement"),
    ("creative_name", "creative_name"),
    ("creative_grouping_creative_grouping", "creative_grouping"),
    ("basis_dsp_tactic_group", "basis_dsp_tactic_group"),
]
# Feed metric column -> master metric column (overwritten on a match, NULL included).
METRIC_MAP = [
    ("impressions", "impressions"),
    ("clicks", "clicks"),
    ("delivered_spend", "media_cost"),
    ("video_audio_plays", "video_audio_plays"),
    ("video_views", "video_views"),
    ("video_audio_fully_played", "video_audio_fully_played"),
    ("viewable_impressions", "viewable_impressions"),
]
FEED_KEYS = [f for f, _ in KEY_MAP]
VERSION_ORDER = ["gmail_dt", "meta_data_date_pull"]  # newest pull first
LOOKBACK_DAYS = 30

RESTATEMENT_COLUMNS = FEED_KEYS + [
    "delivered_spend", "impressions", "clicks", "video_audio_plays", "video_views", "video_audio_fully_played",
    "viewable_impressions", "gmail_dt", "latest_record",
]


def window_start(as_of, days: int = LOOKBACK_DAYS) -> _dt.date:
    as_of = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
    return as_of - _dt.timedelta(days=days)


def current_pull_rows(feed: DataFrame, since: _dt.date) -> DataFrame:
    """Rows marked current in their pull, for days on or after ``since``."""
    return feed.filter((F.col("latest_record") == 1) & (F.col("day") >= F.lit(since)))


def newest_per_key(feed: DataFrame) -> DataFrame:
    """Newest row per 8-column key (NULL equals NULL): by email time, then pull date, then the rest."""
    return latest_per_key(feed, FEED_KEYS, VERSION_ORDER)


def recent_restatements(feed: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    return newest_per_key(current_pull_rows(feed, window_start(as_of, days)))


def missed_restatements(feed: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Keys whose final row arrived more than ``days`` days late, beside what was merged in time.

    The final row is the newest current one.  What was merged is the newest row
    that came in time, current or not, as later pulls take that mark away; it is
    NULL if none did.  Days are counted in UTC.
    """
    late = (F.floor(F.unix_seconds("gmail_dt") / 86400) - F.unix_date("day")).cast("int")
    rest = [c for c in feed.columns if c not in FEED_KEYS and c not in VERSION_ORDER]
    row = F.struct(*VERSION_ORDER, *rest, "days_late")
    found = feed.withColumn("days_late", late).groupBy(*FEED_KEYS).agg(
        F.max(F.when(F.col("latest_record") == 1, row)).alias("final"),
        F.max(F.when(F.col("days_late") <= days, row)).alias("merged"),
    )
    spend = [F.col(f"{side}.delivered_spend") for side in ("final", "merged")]
    impressions = [F.col(f"{side}.impressions") for side in ("final", "merged")]
    return found.where(F.col("final.days_late") > days).select(
        *FEED_KEYS,
        F.col("final.days_late").alias("days_late"),
        spend[0].alias("final_spend"), spend[1].alias("merged_spend"), (spend[0] - spend[1]).alias("spend_change"),
        impressions[0].alias("final_impressions"), impressions[1].alias("merged_impressions"),
        (impressions[0] - impressions[1]).alias("impressions_change"),
    )


def _split_master(master: DataFrame, since: _dt.date | None) -> tuple[DataFrame, DataFrame | None]:
    if since is None:
        return master, None
    # Plain comparisons, so that both reach the Parquet scan.
    date = F.col("date")
    return master.filter(date >= F.lit(since)), master.filter((date < F.lit(since)) | date.isNull())


def _source_side(source: DataFrame) -> DataFrame:
    return source.select(
        *[F.col(f).alias(f"_s_{m}") for f, m in KEY_MAP],
        *[F.col(f).alias(f"_s_{m}") for f, m in METRIC_MAP],
        F.lit(True).alias("_s_hit"),
    )


def _key_condition(master: DataFrame, src: DataFrame) -> Column:
    cond = None
    for _, m in KEY_MAP:
        c = master[m].eqNullSafe(src[f"_s_{m}"])
        cond = c if cond is None else cond & c
    return cond


def upsert(master: DataFrame, source: DataFrame, since: _dt.date | None = None,
           broadcast_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Merge one-row-per-key ``source`` (feed columns) into ``master``.

    Matched master rows (every copy) take the source's seven metrics, NULLs
    included; other columns stay.  Unmatched source rows are inserted with
    keys and metrics, other columns NULL.  Nothing is deleted.  Keys compare
    NULL-safely, so a reload of the same source changes nothing.  Master
    rows before ``since`` cannot match and skip the join.

    The merge is a left join of master rows to the source, plus the source
    rows whose key that join never matched, rather than one full outer
    join: the source (one row per key) is broadcast when its size is proven
    small, so master rows never shuffle, and otherwise the left join lets
    AQE split a key holding many master copies.  ``broadcast_bytes`` is the
    largest source that is broadcast.
    """
    touch, keep = _split_master(master, since)
    s, small = check_size(_source_side(source), broadcast_bytes, materialize=True)
    joined = touch.join(F.broadcast(s) if small else s, _key_condition(touch, s), "left")
    keys = {mc for _, mc in KEY_MAP}
    metrics = {mc for _, mc in METRIC_MAP}
    updated = joined.select(*[
        F.when(F.col("_s_hit").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in metrics
        else F.col(c)
        for c in master.columns
    ])
    # Source keys that found a master row, read off the same join (at most
    # one row per source key after the map-side distinct), so the master's
    # own keys are never shuffled.
    matched = joined.filter(F.col("_s_hit").isNotNull()).select(
        *[F.col(f"_s_{m}").alias(f"_k_{m}") for _, m in KEY_MAP]).distinct()
    if small:
        matched = F.broadcast(matched)  # never more rows than the source
    cond = None
    for _, m in KEY_MAP:
        c = s[f"_s_{m}"].eqNullSafe(matched[f"_k_{m}"])
        cond = c if cond is None else cond & c
    new_rows = s.join(matched, cond, "left_anti")
    inserted = new_rows.select(*[
        F.col(f"_s_{c}").cast(master.schema[c].dataType).alias(c) if c in keys | metrics
        else F.lit(None).cast(master.schema[c].dataType).alias(c)
        for c in master.columns
    ])
    merged = updated.unionByName(inserted)
    return merged if keep is None else keep.unionByName(merged)


def merge_log(master: DataFrame, source: DataFrame, log_time, since: _dt.date | None = None) -> DataFrame:
    """One row per source row: its keys, UPDATE or INSERT, and how many master rows it matched.

    Master rows are counted per key before the join, so the log never fans out.
    """
    touch, _ = _split_master(master, since)
    counts = touch.groupBy(*[F.col(m).alias(f"_m_{m}") for _, m in KEY_MAP]).agg(
        F.count(F.lit(1)).alias("_n")
    )
    cond = None
    for f, m in KEY_MAP:
        c = source[f].eqNullSafe(counts[f"_m_{m}"])
        cond = c if cond is None else cond & c
    joined = source.join(counts, cond, "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select(
        *FEED_KEYS,
        F.when(n > 0, "UPDATE").otherwise("INSERT").alias("action"),
        n.alias("matched_rows"),
        F.lit(log_time).cast("timestamp").alias("log_time"),
    )


# Feed validation rules, in reporting order: (name, failure predicate).
def feed_rules() -> list[tuple[str, Column]]:
    pull = F.col("meta_data_date_pull")
    valid_pull = pull.rlike(r"^\d{4}-\d{2}-\d{2}\z") & F.try_to_date(pull, "yyyy-MM-dd").isNotNull()
    return [
        ("day_missing", F.col("day").isNull()),
        ("impressions_invalid", F.col("impressions").isNull() | (F.col("impressions") < 0)),
        ("gmail_dt_missing", F.col("gmail_dt").isNull()),
        ("latest_record_invalid", ~F.coalesce(F.col("latest_record").isin(0, 1), F.lit(False))),
        ("pull_date_invalid", ~F.coalesce(valid_pull, F.lit(False))),
    ]


def validate_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with ``reason`` (failed rules, comma-separated; NULL when valid) and ``pull_date``."""
    rules = feed_rules()
    reasons = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules]))
    return feed.withColumns(
        {
            "reason": F.when(F.size(reasons) > 0, F.array_join(reasons, ",")),
            "pull_date": F.try_to_date(F.col("meta_data_date_pull"), "yyyy-MM-dd"),
        }
    )
