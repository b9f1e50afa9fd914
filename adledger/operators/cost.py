"""Cost model: reprice ad-server delivery against the media plan.

Pipeline (lazy, but for package totals, which are saved and measured first):

1. ``attach_plan``      keep rows with impressions, left-join the plan, flag
                        the flight window and pull the rate from the name.
2. ``package_totals``   package totals by *aggregation* (partial aggregation
                        before the shuffle), never by a window over a whole
                        package: one package may hold a large share of rows.
3. ``enrich``           broadcast those totals (one row per package, size
                        checked) back to the rows, so delivery never shuffles.
4. ``price_rows``       the pricing table: a projection, no self-join.

Money is computed in doubles, as the plan stores it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adledger.functions.text import RATE_PATTERN, extract_first
from adledger.operators.joins import broadcast_if_small, computed_once

# Business constants of the current cost model.
EMAIL_PACKAGE_LIKE = "%email%"  # packages whose flight is extended (case-sensitive LIKE)
EMAIL_EXTENSION_DAYS = 60  # days added to an email package's end date
DEFAULT_AS_OF = _dt.date(2025, 5, 5)  # the day that flights are judged by, unless given

# Plan column -> name on the costed rows.
PLAN_FIELDS = [
    ("cost_method", "p_cost_method"),
    ("p_package_friendly", "p_package_friendly"),
    ("start_date", "p_start_date"),
    ("end_date", "_plan_end_date"),
    ("total_days", "p_total_days"),
    ("planned_daily_spend_pk", "p_pkg_daily_planned_cost"),
    ("planned_cost_pk", "p_pkg_total_planned_cost"),
    ("planned_daily_impressions_pk", "p_pkg_daily_planned_imps"),
    ("planned_imps_pk", "p_pkg_total_planned_imps"),
    ("channel_group", "p_channel_group"),
    ("advertiser_name", "p_advertiser_name"),
    ("campaign_name", "p_campaign_name"),
]

COSTED_COLUMNS = [
    "date", "package_id", "placement_id", "ad", "package_roadblock", "impressions", "clicks",
    "total_conversions", "p_cost_method", "p_start_date", "p_end_date", "p_pkg_total_planned_cost",
    "p_pkg_total_planned_imps", "p_total_days", "flight_date_flag", "flight_status_flag", "rate_raw",
    "pkg_total_imps", "total_inflight_impressions", "prorated_planned_cost_pk",
    "daily_recalculated_cost", "daily_recalculated_cost_flag", "daily_recalculated_imps",
]


def as_date(value) -> _dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def plan_lookup(plan: DataFrame) -> DataFrame:
    """Plan columns renamed to their ``p_*`` names, keyed by ``_plan_package_id``."""
    return plan.select(
        F.col("package_id").alias("_plan_package_id"),
        *[F.col(src).alias(dst) for src, dst in PLAN_FIELDS],
    )


def flight_end(package_name: Column, end_date: Column, email_like: str = EMAIL_PACKAGE_LIKE,
               extension_days: int = EMAIL_EXTENSION_DAYS) -> Column:
    """End of the flight, moved out for packages whose name matches ``email_like``."""
    return F.when(package_name.like(email_like), F.date_add(end_date, extension_days)).otherwise(end_date)


def rate_text(package_name: Column) -> Column:
    """The contracted rate as written: the last number in the package name."""
    return extract_first(package_name, RATE_PATTERN)


def rate_value(rate_raw: Column) -> Column:
    return rate_raw.try_cast("double")


def join_plan(delivery: DataFrame, plan: DataFrame) -> DataFrame:
    """Left-join plan rows on ``package_id`` (k plan rows give k rows; NULL ids match nothing)."""
    lookup = broadcast_if_small(plan_lookup(plan))
    return delivery.join(lookup, delivery["package_id"] == lookup["_plan_package_id"], "left").drop(
        "_plan_package_id"
    )


def attach_plan(delivery: DataFrame, plan: DataFrame, as_of=None, email_like: str = EMAIL_PACKAGE_LIKE,
                extension_days: int = EMAIL_EXTENSION_DAYS) -> DataFrame:
    """Delivery rows with impressions, the plan's ``p_*`` fields and flight flags."""
    as_of = as_date(as_of)
    rows = join_plan(delivery.filter(F.col("impressions") > 0), plan)
    end = flight_end(F.col("package_roadblock"), F.col("_plan_end_date"), email_like, extension_days)
    return (
        rows.withColumn("p_end_date", end)
        .drop("_plan_end_date")
        .withColumns(
            {
                "flight_date_flag": F.when(F.col("date").between(F.col("p_start_date"), F.col("p_end_date")), 0)
                .otherwise(1),
                "flight_status_flag": F.when(
                    F.lit(as_of).between(F.col("p_start_date"), F.col("p_end_date")), "live"
                ).otherwise("ended"),
                "rate_raw": rate_text(F.col("package_roadblock")),
            }
        )
    )


def _in_flight() -> Column:
    return F.col("flight_date_flag") == 0


def package_day_totals(rows: DataFrame) -> DataFrame:
    """Impressions per package and day (NULL package_id is a group of its own)."""
    return rows.groupBy("package_id", "date").agg(F.sum("impressions").alias("pkg_daily_imps"))


def package_totals(rows: DataFrame) -> DataFrame:
    """Per non-NULL package: d_min_date, d_max_date, min/max in-flight date, T, I, A and days_live.

    A plain aggregation, combined map-side: a package holding a large share
    of all rows never lands whole on one task.
    """
    in_flight = _in_flight()
    return rows.filter(F.col("package_id").isNotNull()).groupBy("package_id").agg(
        F.min("date").alias("d_min_date"),
        F.max("date").alias("d_max_date"),
        F.min(F.when(in_flight, F.col("date"))).alias("min_flight_date"),
        F.max(F.when(in_flight, F.col("date"))).alias("max_flight_date"),
        F.sum("impressions").alias("total_impressions"),
        F.sum(F.when(in_flight, F.col("impressions")).otherwise(F.lit(0))).alias("total_inflight_impressions"),
    ).withColumns(
        {
            "active_days": F.datediff("d_max_date", "d_min_date") + 1,
            "days_live": F.datediff("max_flight_date", "min_flight_date") + 1,
        }
    )


def package_rollup(rows: DataFrame) -> DataFrame:
    """Per package: delivery and in-flight dates, T, I, distinct placements, A, days live."""
    in_flight = _in_flight()
    return rows.groupBy("package_id").agg(
        F.min("date").alias("d_min_date"),
        F.max("date").alias("d_max_date"),
        F.min(F.when(in_flight, F.col("date"))).alias("min_flight_date"),
        F.max(F.when(in_flight, F.col("date"))).alias("max_flight_date"),
        F.sum("impressions").alias("total_impressions"),
        F.sum(F.when(in_flight, F.col("impressions")).otherwise(F.lit(0))).alias("total_inflight_impressions"),
        F.count_distinct("placement_id").alias("n_of_placements"),
    ).withColumns(
        {
            "active_days": F.datediff("d_max_date", "d_min_date") + 1,
            "days_live": F.datediff("max_flight_date", "min_flight_date") + 1,
        }
    )


def enrich(rows: DataFrame, daily: bool = False) -> DataFrame:
    """Attach package totals (T, I, A, dates) to each row; with ``daily`` also ``pkg_daily_imps``.

    Package totals have one row per package, so they are broadcast once they
    are measured to be small and the delivery rows never shuffle; beyond the
    bound the join falls back to a shuffle.  A NULL package id gets NULL
    totals (it matches no plan).  Package-day sums group NULL ids together
    and are joined only when asked for.
    """
    totals = package_totals(rows)
    totals = totals.select([F.col(c).alias(f"_s_{c}") for c in totals.columns])
    totals = broadcast_if_small(totals, materialize=True)
    out = rows.join(totals, rows["package_id"] == totals["_s_package_id"], "left")
    names = [c.removeprefix("_s_") for c in totals.columns if c != "_s_package_id"]
    out = out.select(
        *rows.columns,
        *[F.col(f"_s_{c}").alias("pkg_total_imps" if c == "total_impressions" else c) for c in names],
    )
    if daily:
        day = package_day_totals(rows)
        day = day.select(F.col("package_id").alias("_d_pkg"), F.col("date").alias("_d_date"), "pkg_daily_imps")
        out = out.join(day, out["package_id"].eqNullSafe(day["_d_pkg"]) & (out["date"] == day["_d_date"]), "left")
        out = out.drop("_d_pkg", "_d_date")
    return out


def prorate(df: DataFrame, active_days: str = "active_days") -> DataFrame:
    """Prorated planned cost (B') and impressions of each row's plan row.

    B' = NULL when N is NULL or 0; B / N * A for a live flight; otherwise B.
    Planned impressions = NULL when N is NULL or 0; else min(A, N) * P / N.
    """
    n = F.col("p_total_days")
    a = F.col(active_days)
    b = F.col("p_pkg_total_planned_cost")
    p = F.col("p_pkg_total_planned_imps")
    no_days = n.isNull() | (n == 0)
    return df.withColumns(
        {
            "prorated_planned_cost_pk": F.when(no_days, F.lit(None).cast("double"))
            .when(F.col("flight_status_flag") == "live", b / n * a)
            .otherwise(b),
            "prorated_planned_imps_pk": F.when(no_days, F.lit(None).cast("double")).otherwise(
                F.least(a, n) * p / n
            ),
        }
    )


def shares(df: DataFrame) -> DataFrame:
    """Each row's share of its package-day, package and in-flight package impressions
    (needs ``enrich(..., daily=True)``)."""
    i = F.col("impressions")
    return df.withColumns(
        {
            "pkg_daily_imps_perc": F.try_divide(i, F.col("pkg_daily_imps")),
            "pkg_total_imps_perc": F.try_divide(i, F.col("pkg_total_imps")),
            "pkg_inflight_imps_perc": F.try_divide(i, F.col("total_inflight_impressions")),
        }
    )


def pacing(df: DataFrame) -> DataFrame:
    """Days live, CPM over-delivery flag (T > P) and daily CPM of the plan."""
    over = (F.col("p_cost_method") == "CPM") & (F.col("pkg_total_imps") > F.col("p_pkg_total_planned_imps"))
    return df.withColumns(
        {
            "cpm_overdelivery_flag": F.when(over, 1).otherwise(0),
            "daily_cpm": F.try_divide(F.col("p_pkg_daily_planned_cost"), F.col("impressions")) * 1000,
        }
    )


def price_rows(df: DataFrame, flat_share: str = "inflight") -> DataFrame:
    """Cost, pricing label and billable impressions of each row; first match wins.

    ``flat_share='inflight'`` (current model) spreads a Flat fee by in-flight
    share, B' * i / I.  ``flat_share='total'`` spreads a Flat fee with no
    planned impressions by share of all package impressions, B' * i / T, so
    the out-of-flight share goes unbilled.
    """
    i = F.col("impressions")
    big_t = F.col("pkg_total_imps")
    big_i = F.col("total_inflight_impressions")
    p = F.col("p_pkg_total_planned_imps")
    b = F.col("p_pkg_total_planned_cost")
    b_prorated = F.col("prorated_planned_cost_pk")
    method = F.col("p_cost_method")
    rate = rate_value(F.col("rate_raw"))
    out = F.col("flight_date_flag") == 1

    flat_inflight = b_prorated * F.try_divide(i, big_i)
    if flat_share == "inflight":
        flat = flat_inflight
    elif flat_share == "total":
        flat = F.when(p == 0, b_prorated * F.try_divide(i, big_t)).otherwise(flat_inflight)
    else:
        raise ValueError(f"flat_share must be 'inflight' or 'total', not {flat_share!r}")

    cost = (
        F.when(out, F.lit(0.0))
        .when(method == "CPM", F.when(big_i > p, F.try_divide(b, big_i) * i).otherwise(rate * i / 1000))
        .when(method == "CPC", rate * F.col("clicks"))
        .when(method == "CPA", rate * F.col("total_conversions"))
        .when(method == "Flat", flat)
        .otherwise(F.lit(0.0))
    )
    return df.withColumns(
        {
            "daily_recalculated_cost": cost.cast("double"),
            "daily_recalculated_cost_flag": pricing_label(method, big_t, p, out),
            "daily_recalculated_imps": F.when(out, F.lit(0).cast("bigint")).otherwise(i),
        }
    )


def pricing_label(method: Column, total: Column, planned: Column, out_of_flight: Column) -> Column:
    return (
        F.when(out_of_flight, "OUT_OF_FLIGHT")
        .when((method == "CPM") & (total > planned), "CPM_OVERDELIVERY")
        .when(method == "CPM", "CPM_STANDARD")
        .when(method == "CPC", "CPC")
        .when(method == "CPA", "CPA")
        .when((method == "Flat") & (planned == 0), "FLAT_DAILY")
        .when(method == "Flat", "FLAT_RATIO")
        .otherwise("UNKNOWN")
    )


def cost_model(delivery: DataFrame, plan: DataFrame, as_of=None, flat_share: str = "inflight") -> DataFrame:
    """Every positive-impression delivery row, priced: one output row per row and plan row.

    Returns all intermediate fields (package totals, proration, pacing, the
    plan's ``p_*`` fields); select ``COSTED_COLUMNS`` for the published table.
    """
    rows = enrich(attach_plan(delivery, plan, as_of))
    return price_rows(pacing(prorate(rows)), flat_share=flat_share)


def cost_model_pair(delivery: DataFrame, plan: DataFrame, as_of=None) -> DataFrame:
    """Costed rows carrying both models' cost: ``cost_a`` (current) and ``cost_b`` (total share).

    The two models differ only in one Flat case, so both are one projection
    over the same rows, with no second pipeline and no join between them.
    """
    rows = prorate(enrich(attach_plan(delivery, plan, as_of)))
    a = price_rows(rows, "inflight").withColumnRenamed("daily_recalculated_cost", "cost_a")
    return price_rows(a.drop("daily_recalculated_cost_flag", "daily_recalculated_imps"), "total").withColumnRenamed(
        "daily_recalculated_cost", "cost_b"
    )


def live_pacing(delivery: DataFrame, plan: DataFrame, as_of=None) -> DataFrame:
    """Each plan row that is live on ``as_of``: impressions delivered since its start against those due by now.

    Exact copies of a plan row count once; rows without planned impressions are
    left out.  The flight is the planned one, also for email packages.
    """
    today = F.lit(as_date(as_of))
    live = plan.distinct().where(today.between(F.col("start_date"), F.col("end_date")) & (F.col("planned_imps_pk") > 0))
    days = delivery.where(F.col("date") <= today).groupBy(F.col("package_id").alias("_pkg"), "date").agg(
        F.sum("impressions").alias("_imps"))
    starts = live.select("package_id", "start_date").distinct()
    delivered = starts.join(
        days, (F.col("package_id") == F.col("_pkg")) & (F.col("date") >= F.col("start_date"))
    ).groupBy("package_id", "start_date").agg(F.sum("_imps").alias("_delivered"))
    flight, elapsed, done = F.col("flight_days"), F.col("elapsed_days"), F.col("delivered_imps")
    return live.join(delivered, ["package_id", "start_date"], "left").select(
        "package_id", "p_package_friendly", "cost_method", "start_date", "end_date", "planned_imps_pk",
        "planned_cost_pk", F.coalesce("_delivered", F.lit(0)).alias("delivered_imps"),
        (F.datediff("end_date", "start_date") + 1).alias("flight_days"),
        (F.datediff(today, "start_date") + 1).alias("elapsed_days"),
    ).withColumn("expected_imps", F.col("planned_imps_pk") * elapsed / flight).withColumns(
        {"pacing": done / F.col("expected_imps"), "projected_imps": done * flight / elapsed})


# ---------------------------------------------------------------------------
# Older models, priced at placement-day grain


def placement_days(delivery: DataFrame, plan: DataFrame, email_like: str = EMAIL_PACKAGE_LIKE,
                   extension_days: int = EMAIL_EXTENSION_DAYS) -> DataFrame:
    """Delivery per package, placement and day, with the plan row and the rate that price it.

    A package with k plan rows counts its delivery k times, and the greatest
    of them (method, start, end, cost, impressions, days in turn; NULL lowest)
    sets the price.  Of several rates in the names the greatest number counts.
    Delivery is summed before it meets the plan, so it is read and shuffled once.
    """
    name = F.col("package_roadblock")
    days = delivery.groupBy("package_id", "placement_id", "date").agg(
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "total_conversions", "media_cost")],
        F.max(rate_value(rate_text(name))).alias("rate"),
        F.max(name.like(email_like)).alias("_extended"),
    )
    order = ["p_cost_method", "p_start_date", "_plan_end_date", "p_pkg_total_planned_cost",
             "p_pkg_total_planned_imps", "p_total_days"]
    greatest = plan_lookup(plan).groupBy("_plan_package_id").agg(
        F.max(F.struct(*order)).alias("_plan"), F.count(F.lit(1)).alias("_plan_rows")
    ).select("_plan_package_id", "_plan_rows", "_plan.*")
    greatest = broadcast_if_small(greatest, materialize=True)
    times = F.coalesce("_plan_rows", F.lit(1))
    end = F.when(F.col("_extended"), F.date_add("_plan_end_date", extension_days)).otherwise(F.col("_plan_end_date"))
    return days.join(greatest, days["package_id"] == greatest["_plan_package_id"], "left").select(
        "package_id", "placement_id", "date",
        *[(F.col(c) * times).alias(c) for c in ("impressions", "clicks", "total_conversions", "media_cost")],
        "rate", *[c for c in order if c != "_plan_end_date"], end.alias("p_end_date"),
    )


def placement_day_cost(delivery: DataFrame, plan: DataFrame, as_of=None) -> DataFrame:
    """Older model: placement-day totals priced against total package impressions (T).

    Out of flight (date before start or after the extended end) costs 0; a
    row with no plan counts as in flight and prices as UNKNOWN.  CPM caps at
    B / T when T > P; Flat with P = 0 charges B / N per placement-day; other
    Flat charges B' * i / T.
    """
    days = placement_days(delivery.filter(F.col("impressions") > 0), plan)
    days = computed_once(days.drop("media_cost"))  # no price depends on it, so it is not summed
    totals = days.groupBy(F.col("package_id").alias("_pkg")).agg(
        F.sum("impressions").alias("pkg_total_delivered_imps"),
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("active_days"),
    )
    totals = broadcast_if_small(totals, materialize=True)
    g = days.join(totals, days["package_id"].eqNullSafe(totals["_pkg"]), "left").drop("_pkg")
    live = F.lit(as_date(as_of)).between(F.col("p_start_date"), F.col("p_end_date"))
    g = prorate(g.withColumn("flight_status_flag", F.when(live, "live").otherwise("ended")))
    i = F.col("impressions")
    big_t = F.col("pkg_total_delivered_imps")
    p = F.col("p_pkg_total_planned_imps")
    b = F.col("p_pkg_total_planned_cost")
    method = F.col("p_cost_method")
    rate = F.col("rate")
    out = (F.col("date") < F.col("p_start_date")) | (F.col("date") > F.col("p_end_date"))
    out = F.coalesce(out, F.lit(False))
    cost = (
        F.when(out, F.lit(0.0))
        .when(method == "CPM", F.when(big_t > p, F.try_divide(b, big_t) * i).otherwise(rate * i / 1000))
        .when(method == "CPC", rate * F.col("clicks"))
        .when(method == "CPA", rate * F.col("total_conversions"))
        .when(method == "Flat", F.when(p == 0, F.try_divide(b, F.col("p_total_days"))).otherwise(
            F.col("prorated_planned_cost_pk") * F.try_divide(i, big_t)))
        .otherwise(F.lit(0.0))
    )
    return g.withColumns(
        {
            "flight_date_flag": F.when(out, 1).otherwise(0),
            "daily_cost": cost.cast("double"),
            "cost_flag": pricing_label(method, big_t, p, out),
        }
    )


def rate_card_cost(delivery: DataFrame, plan: DataFrame) -> DataFrame:
    """Oldest model: every delivery row (zero impressions too) priced at placement-day grain
    from the rate card, with no flight test and no CPM cap."""
    g = placement_days(delivery, plan).withColumnRenamed("media_cost", "cost")
    method = F.col("p_cost_method")
    rate = F.col("rate")
    b = F.col("p_pkg_total_planned_cost")
    p = F.col("p_pkg_total_planned_imps")
    daily = (
        F.when(method == "CPM", rate * F.col("impressions") / 1000)
        .when(method == "CPC", rate * F.col("clicks"))
        .when(method == "CPA", rate * F.col("total_conversions"))
        .when(method == "Flat", F.when(p == 0, F.try_divide(b, F.col("p_total_days"))).otherwise(
            b * F.try_divide(F.col("impressions"), p)))
        .otherwise(F.lit(0.0))
    )
    return g.withColumn("daily_cost", daily.cast("double"))


RUN_ROWS = 100_000  # rows of one key that a task sums up


def cap_to_budget(df: DataFrame, key: str = "package_id", order: tuple[str, ...] = ("date", "placement_id"),
                  cost: str = "daily_cost", budget: str = "p_pkg_total_planned_cost",
                  fill_first_row: bool = False) -> DataFrame:
    """Cap running spend within ``key`` (ordered by ``order``) at ``budget``.

    A row gets its full cost while the running total S stays within budget,
    the remaining budget (budget - S0) on the row that crosses it, 0 after.
    S0, the spend before the row, is NULL on the first row, so a first row
    that alone exceeds the budget gets 0 unless ``fill_first_row``.

    Rows are sorted by ``key`` and ``order`` over many tasks, and numbered in
    runs of at most ``RUN_ROWS``.  Running totals are those within a run plus the
    totals of the key's earlier runs, so no key and no day has to fit in one task.
    """
    c = F.col(cost)
    df = computed_once(  # keeps the numbers as they are
        df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
        .withColumn("_row", F.monotonically_increasing_id())
    ).withColumn("_run", F.floor(F.col("_row") / RUN_ROWS))
    earlier = Window.partitionBy(key).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = df.groupBy(key, "_run").agg(F.sum(c).alias("_sum"), F.count(c).alias("_n")).select(
        F.col(key).alias("_k"), F.col("_run").alias("_r"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0)).alias("_before_sum"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before_n"),
    )
    inner = Window.partitionBy(key, "_run").orderBy("_row")
    upto = inner.rowsBetween(Window.unboundedPreceding, 0)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumns(
        {
            "_in_sum": F.coalesce(F.sum(c).over(upto), F.lit(0.0)),
            "_in_n": F.count(c).over(upto),
            "_in_prev_sum": F.coalesce(F.sum(c).over(before), F.lit(0.0)),
            "_in_prev_n": F.coalesce(F.count(c).over(before), F.lit(0)),
        }
    )
    rows = rows.join(runs, rows[key].eqNullSafe(runs["_k"]) & (rows["_run"] == runs["_r"]), "left")
    total_n = F.col("_before_n") + F.col("_in_n")
    s = F.when(total_n > 0, F.col("_before_sum") + F.col("_in_sum"))
    prior_n = F.col("_before_n") + F.col("_in_prev_n")
    s0 = F.when(prior_n > 0, F.col("_before_sum") + F.col("_in_prev_sum"))
    bud = F.col(budget)
    capped = (
        F.when(c.isNull() | bud.isNull(), F.lit(None).cast("double"))
        .when(s <= bud, c)
        .when(s0 < bud, bud - s0)
        .when(F.lit(fill_first_row) & s0.isNull(), bud)
        .otherwise(F.lit(0.0))
    )
    return rows.withColumns({"running_cost": s, "capped_cost": capped}).drop(
        "_row", "_run", "_k", "_r", "_before_sum", "_before_n", "_in_sum", "_in_n", "_in_prev_sum", "_in_prev_n"
    )
