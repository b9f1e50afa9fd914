"""Cost-model jobs over a folder of tables (``ad_delivery``, ``media_plan``).

Each job takes ``(spark, data_dir)`` plus parameters and returns a
DataFrame; jobs that publish a table write it first and return a scan of
the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators import checks, cost
from adledger.sources.tables import fresh_location, publish_view, read_table, write_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ad_delivery"), read_table(spark, data_dir, "media_plan")


def costed_rows(spark: SparkSession, data_dir: str, as_of=None, flat_share: str = "inflight") -> DataFrame:
    """All costed rows with every intermediate field (not written)."""
    delivery, plan = _inputs(spark, data_dir)
    return cost.cost_model(delivery, plan, as_of, flat_share)


def costed_delivery(spark: SparkSession, data_dir: str, as_of=None, name: str = "costed_delivery") -> DataFrame:
    """Reprice every day of delivery and publish the costed table, in place of the previous one."""
    table = costed_rows(spark, data_dir, as_of).select(cost.COSTED_COLUMNS)
    return publish_view(table, name, "Ad-server delivery priced against the media plan")


def delivery_with_plan(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Delivery rows with impressions, plan fields, the email flight extension and flight flags."""
    delivery, plan = _inputs(spark, data_dir)
    return cost.attach_plan(delivery, plan, as_of).select(
        "date", "package_id", "placement_id", "ad", "package_roadblock", "impressions", "p_cost_method",
        "p_package_friendly", "p_start_date", "p_end_date", "p_total_days", "p_pkg_total_planned_cost",
        "p_pkg_total_planned_imps", "flight_date_flag", "flight_status_flag",
    )


def package_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contracted rate of each distinct package name in delivery."""
    names = read_table(spark, data_dir, "ad_delivery").select("package_roadblock").filter(
        F.col("package_roadblock").isNotNull()
    ).distinct()
    raw = cost.rate_text(F.col("package_roadblock"))
    return names.select("package_roadblock", raw.alias("rate_raw"), cost.rate_value(raw).alias("rate"))


def package_rollup(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    delivery, plan = _inputs(spark, data_dir)
    return cost.package_rollup(cost.attach_plan(delivery, plan, as_of)).select(
        "package_id", "d_min_date", "d_max_date", "min_flight_date", "max_flight_date", "total_impressions",
        "total_inflight_impressions", "n_of_placements", "active_days", "days_live",
    )


def _enriched(spark: SparkSession, data_dir: str, as_of=None, daily: bool = False) -> DataFrame:
    delivery, plan = _inputs(spark, data_dir)
    return cost.enrich(cost.attach_plan(delivery, plan, as_of), daily=daily)


def impression_shares(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cost.shares(_enriched(spark, data_dir, as_of, daily=True)).select(
        "date", "package_id", "placement_id", "ad", "impressions", "pkg_daily_imps", "pkg_daily_imps_perc",
        "pkg_total_imps_perc", "pkg_inflight_imps_perc",
    )


def package_proration(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Prorated planned cost and impressions per package and plan row present in delivery."""
    delivery, plan = _inputs(spark, data_dir)
    rows = cost.attach_plan(delivery, plan, as_of)
    # One row stands for each package, so that every plan row appears once.
    packages = delivery.where("impressions > 0").groupBy("package_id").agg(
        *[F.any_value(c).alias(c) for c in delivery.columns if c not in ("package_id", "impressions")],
        F.max("impressions").alias("impressions"),
    )
    per_plan_row = cost.attach_plan(packages.select(delivery.columns), plan, as_of).select(
        "package_id", "flight_status_flag", "p_total_days", "p_pkg_total_planned_cost", "p_pkg_total_planned_imps"
    )
    rollup = cost.package_rollup(rows).select(F.col("package_id").alias("_pkg"), "active_days")
    joined = per_plan_row.join(rollup, per_plan_row["package_id"].eqNullSafe(rollup["_pkg"]), "left").drop("_pkg")
    return cost.prorate(joined).select(
        "package_id", "flight_status_flag", "p_total_days", "active_days", "p_pkg_total_planned_cost",
        "p_pkg_total_planned_imps", "prorated_planned_cost_pk", "prorated_planned_imps_pk",
    )


def pacing_fields(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cost.pacing(_enriched(spark, data_dir, as_of)).select(
        "date", "package_id", "placement_id", "ad", "impressions", "days_live", "cpm_overdelivery_flag", "daily_cpm"
    )


def live_package_pacing(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Live packages with delivered and due impressions, furthest behind first."""
    delivery, plan = _inputs(spark, data_dir)
    return cost.live_pacing(delivery, plan, as_of).orderBy("pacing")


def pricing_path(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return costed_rows(spark, data_dir, as_of).select(
        "date", "package_id", "placement_id", "ad", "impressions", "p_cost_method", "daily_recalculated_cost",
        "daily_recalculated_cost_flag", "daily_recalculated_imps",
    )


def costed_delivery_total_share(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return costed_rows(spark, data_dir, as_of, flat_share="total").select(
        "date", "package_id", "placement_id", "ad", "impressions", "daily_recalculated_cost",
        "daily_recalculated_cost_flag", "daily_recalculated_imps",
    )


def rate_card_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    delivery, plan = _inputs(spark, data_dir)
    return cost.rate_card_cost(delivery, plan).select(
        "package_id", "placement_id", "date", "impressions", "clicks", "total_conversions", "cost", "daily_cost"
    )


def budget_capped_cost(spark: SparkSession, data_dir: str, fill_first_row: bool = False) -> DataFrame:
    """Cap each placement-day's rate-card cost at the package budget, in date then placement order."""
    delivery, plan = _inputs(spark, data_dir)
    capped = cost.cap_to_budget(cost.rate_card_cost(delivery, plan), fill_first_row=fill_first_row)
    return capped.select(
        "package_id", "placement_id", "date", F.col("daily_cost").alias("cost"), "running_cost", "capped_cost"
    )


def placement_day_cost(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    delivery, plan = _inputs(spark, data_dir)
    return cost.placement_day_cost(delivery, plan, as_of).select(
        "package_id", "placement_id", "date", "impressions", "clicks", "total_conversions",
        "pkg_total_delivered_imps", "flight_date_flag", "daily_cost", "cost_flag",
    )


def reconcile_by_package(spark: SparkSession, data_dir: str, as_of=None, min_ratio: float = 0.1) -> DataFrame:
    return checks.reconcile_by_package(costed_rows(spark, data_dir, as_of), min_ratio=min_ratio)


def reconcile_by_pricing_path(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return checks.reconcile(costed_rows(spark, data_dir, as_of), ["daily_recalculated_cost_flag"]).select(
        "daily_recalculated_cost_flag", "total_recalculated_cost", "planned_cost_pk", "total_recalculated_imps",
        "planned_imps_pk", "imps_diff_pct", "cost_diff_pct", "cost_diff",
    )


def reconcile_overall(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return checks.reconcile(costed_rows(spark, data_dir, as_of), []).select(
        "total_recalculated_cost", "planned_cost_pk", "total_recalculated_imps", "planned_imps_pk",
        "imps_diff_pct", "cost_diff_pct", "cost_diff",
    )


def unexplained_overspend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return checks.unexplained_overspend(costed_rows(spark, data_dir, as_of))


#: Stands for the ids of the top reconciliation finding.
TOP_FINDING = "(top finding)"


def package_drill_down(spark: SparkSession, data_dir: str, package_id: str | None = TOP_FINDING,
                       placement_id: str | None = TOP_FINDING, as_of=None) -> DataFrame:
    """Costed rows of one package and placement.

    A NULL id matches nothing.  Without ids, drills into the top reconciliation finding: the
    ended package with the largest cost gap, and its placement with the most
    recalculated cost.  Only that one pair of ids reaches the driver.
    """
    costed = costed_rows(spark, data_dir, as_of)
    if package_id == placement_id == TOP_FINDING:
        package_id = placement_id = None
        top = (
            checks.reconcile_by_package(costed)
            .orderBy(F.col("cost_diff").desc_nulls_last(), F.col("package_id").asc_nulls_last(),
                     F.col("p_package_friendly").asc_nulls_last())
            .select("package_id")
            .limit(1)
            .collect()
        )
        if top:
            package_id = top[0]["package_id"]
            placement = (
                costed.filter(F.col("package_id") == package_id)
                .groupBy("placement_id")
                .agg(F.sum("daily_recalculated_cost").alias("c"))
                .orderBy(F.col("c").desc_nulls_last(), F.col("placement_id").asc_nulls_last())
                .limit(1)
                .collect()
            )
            placement_id = placement[0]["placement_id"] if placement else None
    return checks.drill_down(costed, package_id, placement_id).select(
        "date", "package_id", "placement_id", "ad", "impressions", "daily_recalculated_cost",
        "daily_recalculated_cost_flag", "daily_recalculated_imps",
    )


def compare_cost_models(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    delivery, plan = _inputs(spark, data_dir)
    return checks.compare_models(cost.cost_model_pair(delivery, plan, as_of)).select(
        "package_id", "a_imps_ratio", "a_cost_ratio", "b_imps_ratio", "b_cost_ratio", "a_error", "b_error",
        "error_quotient",
    )


def compare_cost_models_overall(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return checks.compare_models_overall(compare_cost_models(spark, data_dir, as_of)).select(
        "a_imps_ratio_sum", "a_cost_ratio_sum", "b_imps_ratio_sum", "b_cost_ratio_sum", "a_error", "b_error",
        "error_quotient",
    )


KNOWN_COST_METHODS = ["CPM", "CPC", "CPA", "Flat"]  # pricing methods the cost model prices


def plan_checks(spark: SparkSession, data_dir: str, as_of=None, raise_on_failure: bool = False,
                out_path: str | None = None) -> DataFrame:
    """Named checks on the plan and the costed rows; writes the check table.

    With ``raise_on_failure`` the job raises ``DataCheckError`` naming every
    failed rule after the table is written.
    """
    delivery, plan = _inputs(spark, data_dir)
    counts = plan.groupBy("package_id").agg(F.count(F.lit(1)).alias("_n"))
    plan_n = plan.join(counts.withColumnRenamed("package_id", "_pkg"),
                       plan["package_id"].eqNullSafe(F.col("_pkg")), "left")
    plan_rules = checks.evaluate_rules(
        plan_n,
        [
            checks.Rule("plan_package_unique", F.col("_n") > 1),
            checks.Rule("plan_days_positive", F.col("total_days").isNull() | (F.col("total_days") <= 0)),
            checks.Rule("plan_dates_ordered", F.col("end_date") < F.col("start_date")),
            checks.Rule("known_cost_method", ~F.col("cost_method").isin(KNOWN_COST_METHODS)),
        ],
    )
    costed = cost.cost_model(delivery, plan, as_of)
    c = F.col("daily_recalculated_cost")
    flag = F.col("flight_date_flag")
    cost_rules = checks.evaluate_rules(
        costed,
        [
            checks.Rule("cost_not_negative", c < 0),
            checks.Rule("out_of_flight_free", (flag == 1) & (c != 0)),
            checks.Rule("cost_not_null_in_flight", (flag == 0) & c.isNull()),
        ],
    )
    result = write_table(plan_rules.unionByName(cost_rules), out_path or fresh_location(spark, "plan_checks"))
    if raise_on_failure:
        checks.raise_on_failures(result)
    return result


def rate_conflicts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """CPM packages billed at a rate that contradicts their plan, with the cost at stake."""
    return checks.rate_conflicts(costed_rows(spark, data_dir, as_of))
