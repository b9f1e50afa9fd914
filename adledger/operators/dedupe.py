"""Reduce change histories to the latest version per key.

The latest row per key is taken with ``max(struct(order..., rest...))``
inside an aggregation rather than ``row_number()`` over a window: the
aggregation combines map-side, so a key with millions of versions never
sorts on one task, and ties are broken deterministically by the remaining
columns (NULL lowest) instead of arbitrarily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIME_COLUMNS = ("updated_at", "_fivetran_synced")  # newest-first order of a history table


class HistoryKeyError(ValueError):
    """A history table lacks the id or time columns its deduplication needs."""


def _has(df: DataFrame, name: str) -> str | None:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per ``keys`` value: greatest on ``order_by``, then on the other columns in table order.

    NULL sorts lowest everywhere; exact duplicate rows collapse to one;
    NULL keys form a group of their own.  Column order is kept.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = list(order_by) + rest
    top = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_top")
    agg = df.groupBy(*keys).agg(top)
    return agg.select(*[F.col(c) if c in keys else F.col(f"_top.{c}").alias(c) for c in df.columns])


def infer_history_key(table_name: str, df: DataFrame) -> str:
    """Id column of a history table, inferred from its name.

    The first existing column wins: ``<first token>_id``, ``<all tokens but
    the last>_id``, ``<name without _history>_id``; otherwise ``id``, which
    must exist.
    """
    tokens = table_name.split("_")
    candidates = [f"{tokens[0]}_id"]
    if len(tokens) > 1:
        candidates.append("_".join(tokens[:-1]) + "_id")
    if table_name.endswith("_history"):
        candidates.append(table_name[: -len("_history")] + "_id")
    candidates.append("id")
    for cand in candidates:
        found = _has(df, cand)
        if found:
            return found
    raise HistoryKeyError(f"{table_name}: no id column among {', '.join(candidates)}")


def dedupe_history(df: DataFrame, table_name: str, require: str = "any", keys: list[str] | None = None,
                   mark: bool = False) -> DataFrame:
    """Latest version per id of a change-history table.

    ``require='any'``  id inferred from the name; order by whichever time
                       columns exist, error if neither.
    ``require='both'`` id is ``<first token>_id``; both time columns required.
    ``require='none'`` id is ``<first token>_id``; time columns optional.
    ``mark`` appends ``dedupe = 1``.
    """
    times = [t for t in (_has(df, c) for c in TIME_COLUMNS) if t]
    if keys is None:
        if require == "any":
            keys = [infer_history_key(table_name, df)]
        else:
            key = _has(df, table_name.split("_")[0] + "_id")
            if key is None:
                raise HistoryKeyError(f"{table_name}: id column {table_name.split('_')[0]}_id is missing")
            keys = [key]
    if require == "any" and not times:
        raise HistoryKeyError(f"{table_name}: neither updated_at nor _fivetran_synced exists")
    if require == "both" and len(times) < 2:
        raise HistoryKeyError(f"{table_name}: both updated_at and _fivetran_synced are required")
    out = latest_per_key(df, keys, times)
    return out.withColumn("dedupe", F.lit(1)) if mark else out


def settings_by_day(history: DataFrame, key: str, settings: list[str]) -> DataFrame:
    """The settings in force at the end of each UTC day, as spans: ``key``, the settings, ``from_day, to_day``.

    ``to_day`` is the first day that the next version governs, NULL for the last
    one.  Of several versions of a day the latest counts, with ties broken as in
    ``latest_per_key``; so a span's order needs one row for each day of changes.
    """
    times = list(TIME_COLUMNS)
    last = latest_per_key(history.withColumn("from_day", F.to_date("updated_at")), [key, "from_day"], times)
    to_day = F.lead("from_day").over(Window.partitionBy(key).orderBy("from_day"))
    return last.where("from_day IS NOT NULL").select(key, *settings, "from_day", to_day.alias("to_day"))


def current_entities(campaigns: DataFrame, ad_groups: DataFrame, ads: DataFrame) -> DataFrame:
    """Current ad attributes with their ad group's and campaign's, one row per ad."""
    ad = dedupe_history(ads, "ad_history")
    grp = dedupe_history(ad_groups, "adgroup_history").select(
        F.col("adgroup_id").alias("_g_id"), "optimization_goal",
        F.col("optimization_event").alias("adgroup_optimization_event"),
    )
    camp = dedupe_history(campaigns, "campaign_history").select(
        F.col("campaign_id").alias("_c_id"), "campaign_name", "objective_type"
    )
    out = ad.join(grp, ad["adgroup_id"] == grp["_g_id"], "left").join(camp, ad["campaign_id"] == camp["_c_id"], "left")
    return out.select(
        "ad_id", "adgroup_id", "campaign_id", "advertiser_id", "ad_name", "video_id", "optimization_event",
        "optimization_goal", "adgroup_optimization_event", "campaign_name", "objective_type",
    )
