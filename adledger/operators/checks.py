"""Reconciliation of costed delivery against plan, model comparison and data checks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.operators.joins import computed_once


def _measures(cost_col: str = "daily_recalculated_cost") -> list[Column]:
    return [
        F.sum(cost_col).alias("total_recalculated_cost"),
        F.max("p_pkg_total_planned_cost").alias("planned_cost_pk"),
        F.max("total_inflight_impressions").alias("total_recalculated_imps"),
        F.max("p_pkg_total_planned_imps").alias("planned_imps_pk"),
    ]


def _ratios(df: DataFrame) -> DataFrame:
    cost = F.col("total_recalculated_cost")
    plan_cost = F.col("planned_cost_pk")
    return df.withColumns(
        {
            "imps_diff_pct": F.round(F.try_divide(F.col("total_recalculated_imps"), F.col("planned_imps_pk")), 2),
            "cost_diff_pct": F.round(F.try_divide(cost, plan_cost), 2),
            "cost_diff": F.round(F.abs(F.round(cost) - plan_cost), 2),
        }
    )


def reconcile(costed: DataFrame, by: list[str], status: str | None = None,
              min_ratio: float | None = None, extra: list[Column] = ()) -> DataFrame:
    """Cost and in-flight impressions against plan, grouped by ``by``.

    ``imps_diff_pct`` and ``cost_diff_pct`` are ratios (delivered / planned,
    rounded to 2 places, half away from zero); ``cost_diff`` is the rounded
    absolute gap.  Above package level summed cost is compared with the
    largest single plan, as the report has always done.
    """
    rows = costed if status is None else costed.filter(F.col("flight_status_flag") == status)
    grouped = rows.groupBy(*by).agg(*_measures(), *extra) if by else rows.agg(*_measures(), *extra)
    out = _ratios(grouped)
    if min_ratio is not None:
        out = out.filter(F.col("cost_diff_pct") > min_ratio)
    return out


def reconcile_by_package(costed: DataFrame, status: str = "ended", min_ratio: float | None = 0.1) -> DataFrame:
    """Packages (of one status) whose cost ratio exceeds ``min_ratio``; largest gap first."""
    out = reconcile(
        costed,
        ["package_id", "p_package_friendly", "flight_status_flag"],
        status=status,
        min_ratio=min_ratio,
        extra=[F.max("p_cost_method").alias("cost_method"), F.max("p_advertiser_name").alias("advertiser")],
    )
    return out.select(
        "package_id", "p_package_friendly", "flight_status_flag", "total_recalculated_cost", "planned_cost_pk",
        "cost_method", "advertiser", "total_recalculated_imps", "planned_imps_pk", "imps_diff_pct",
        "cost_diff_pct", "cost_diff",
    ).orderBy(F.col("cost_diff").desc_nulls_last())


def unexplained_overspend(costed: DataFrame) -> DataFrame:
    """Ended packages whose cost ratio exceeds 1 and exceeds their impression ratio."""
    out = reconcile_by_package(costed, status="ended", min_ratio=None)
    return out.filter(
        (F.col("cost_diff_pct") > 1) & (F.col("cost_diff_pct") > F.col("imps_diff_pct"))
    ).select(
        "package_id", "p_package_friendly", "total_recalculated_cost", "planned_cost_pk",
        "total_recalculated_imps", "planned_imps_pk", "imps_diff_pct", "cost_diff_pct", "cost_diff",
    ).orderBy(F.col("cost_diff").desc_nulls_last())


def drill_down(costed: DataFrame, package_id: str | None, placement_id: str | None) -> DataFrame:
    """The costed rows of one package and placement (exact match; NULL matches nothing)."""
    return costed.filter(
        (F.col("package_id") == F.lit(package_id).cast("string"))
        & (F.col("placement_id") == F.lit(placement_id).cast("string"))
    )


def compare_models(pair: DataFrame) -> DataFrame:
    """Per package, each model's impression and cost ratios, their errors and the error quotient.

    ``pair`` carries both models' costs on the same rows (``cost_a``,
    ``cost_b``), so one aggregation serves both sides.
    """
    g = pair.groupBy("package_id").agg(
        F.sum("cost_a").alias("_cost_a"),
        F.sum("cost_b").alias("_cost_b"),
        F.max("total_inflight_impressions").alias("_imps"),
        F.max("p_pkg_total_planned_imps").alias("_planned_imps"),
        F.max("p_pkg_total_planned_cost").alias("_planned_cost"),
    )
    imps_ratio = F.try_divide(F.col("_imps"), F.col("_planned_imps"))
    out = g.select(
        "package_id",
        imps_ratio.alias("a_imps_ratio"),
        F.try_divide(F.col("_cost_a"), F.col("_planned_cost")).alias("a_cost_ratio"),
        imps_ratio.alias("b_imps_ratio"),
        F.try_divide(F.col("_cost_b"), F.col("_planned_cost")).alias("b_cost_ratio"),
    )
    return out.withColumns(
        {
            "a_error": _error(F.col("a_imps_ratio"), F.col("a_cost_ratio")),
            "b_error": _error(F.col("b_imps_ratio"), F.col("b_cost_ratio")),
        }
    ).withColumn("error_quotient", F.try_divide(F.col("a_error"), F.col("b_error")))


#: Differences that are zero in exact arithmetic come out of floating-point sums as +-1e-17.
LEAST_ERROR = 1e-9


def _error(imps_ratio, cost_ratio):
    error = imps_ratio - cost_ratio
    return F.when(F.abs(error) < LEAST_ERROR, 0.0).otherwise(error)


def compare_models_overall(per_package: DataFrame) -> DataFrame:
    """One row: each side's ratio sums, their errors and the quotient (aggregated first)."""
    s = per_package.agg(
        F.sum("a_imps_ratio").alias("a_imps_ratio_sum"),
        F.sum("a_cost_ratio").alias("a_cost_ratio_sum"),
        F.sum("b_imps_ratio").alias("b_imps_ratio_sum"),
        F.sum("b_cost_ratio").alias("b_cost_ratio_sum"),
    )
    return s.withColumns(
        {
            "a_error": _error(F.col("a_imps_ratio_sum"), F.col("a_cost_ratio_sum")),
            "b_error": _error(F.col("b_imps_ratio_sum"), F.col("b_cost_ratio_sum")),
        }
    ).withColumn("error_quotient", F.try_divide(F.col("a_error"), F.col("b_error")))


def duplicate_audit(source: DataFrame, other: DataFrame, source_key: str, other_key: str) -> DataFrame:
    """Per source key: n source rows, m matching lookup rows and the fan-out score.

    score = max(m, 1) * n * (n + 1) / 2 is the sum of row numbers after a
    left join; 1 means the key is unique and the lookup does not fan out.
    Both sides are counted before they meet, so no join multiplies rows.
    """
    n = source.groupBy(F.col(source_key).alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    m = other.filter(F.col(other_key).isNotNull()).groupBy(F.col(other_key).alias("_okey")).agg(
        F.count(F.lit(1)).alias("m")
    )
    out = n.join(m, n["_key"] == m["_okey"], "left").select(
        F.col("_key").alias(source_key), "n", F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("m")
    )
    return out.withColumn(
        "score", F.expr("CAST(greatest(m, 1) * (CAST(n AS DECIMAL(19, 0)) * (n + 1) div 2) AS BIGINT)")
    )


@dataclass(frozen=True)
class Rule:
    """A named failure predicate; a row fails when it is true or NULL."""

    name: str
    failing: Column


class DataCheckError(AssertionError):
    """Raised when one or more data checks fail."""


def evaluate_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule, failing_rows, passed — from a single aggregation over ``df``."""
    agg = df.agg(*[F.count_if(F.coalesce(r.failing, F.lit(True))).alias(f"_r{i}") for i, r in enumerate(rules)])
    stacked = F.array(
        *[F.struct(F.lit(r.name).alias("rule"), F.col(f"_r{i}").cast("bigint").alias("failing_rows"))
          for i, r in enumerate(rules)]
    )
    return agg.select(F.inline(stacked)).withColumn("passed", F.col("failing_rows") == 0)


def raise_on_failures(checks: DataFrame) -> None:
    """Raise ``DataCheckError`` naming every failed rule (collects one row per rule)."""
    failed = [(r["rule"], r["failing_rows"]) for r in checks.filter(~F.col("passed")).collect()]
    if failed:
        detail = ", ".join(f"{name} ({n} rows)" for name, n in sorted(failed))
        raise DataCheckError(f"data checks failed: {detail}")


def rate_conflicts(costed: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """CPM packages billed at a rate in their name that contradicts the plan, largest gap first.

    Looks at rows that are priced by that rate: in flight, with planned
    impressions that are not used up.  A name without a rate conflicts, too.
    """
    planned, booked = F.col("p_pkg_total_planned_cost"), F.col("p_pkg_total_planned_imps")
    name_rate, plan_rate = F.col("name_rate"), F.col("plan_rate")
    rows = costed.where(
        (F.col("flight_date_flag") == 0) & (F.col("p_cost_method") == "CPM") & (booked > 0)
        & (F.col("total_inflight_impressions") <= booked)
    ).withColumns({"name_rate": F.col("rate_raw").try_cast("double"), "plan_rate": planned / booked * 1000})
    found = rows.where(name_rate.isNull() | (F.abs(name_rate - plan_rate) > tolerance * plan_rate)).groupBy(
        "package_id", "package_roadblock", planned, booked, "name_rate", "plan_rate"
    ).agg(F.sum("impressions").alias("impressions"), F.sum("daily_recalculated_cost").alias("billed_cost"))
    due = F.col("impressions") * plan_rate / 1000
    gap = F.when(name_rate.isNotNull(), F.col("billed_cost") - F.col("plan_cost"))
    return found.withColumn("plan_cost", due).withColumn("cost_gap", gap).orderBy(F.abs("cost_gap").desc_nulls_last())


def profile_columns(tables: dict[str, DataFrame], most: int = 10) -> DataFrame:
    """NULLs, distinct values and most frequent values of every column of some tables.

    Each table is read once.  Its columns become rows of column and value, which
    are counted together, so a value that fills a column is summed where it is
    read.  The top values are picked from these counts, ``most`` in every task
    before any meet.
    """
    columns, values = [], []
    for name, table in tables.items():
        cells = []
        for field in table.schema:
            cell = F.col(f"`{field.name}`")
            nested = isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))
            text = F.when(cell.isNotNull(), F.to_json(cell) if nested else cell.cast("string"))
            cells.append(F.struct(F.lit(len(columns)).alias("id"), text.alias("value")))
            columns.append((len(columns), name, field.name))
        values.append(table.select(F.inline(F.array(*cells))))
    counts = computed_once(reduce(lambda a, b: a.union(b), values).groupBy("id", "value").agg(F.count("*").alias("n")))
    stats = counts.groupBy("id").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_nulls"),
        F.count("value").alias("n_distinct"))
    order = Window.partitionBy("id").orderBy(F.desc("n"), "value")
    ranked = counts.where("value IS NOT NULL").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    top = ranked.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "n", "value"))).alias("top"))
    names = counts.sparkSession.createDataFrame(columns, "id int, table_name string, column_name string")
    zero = F.lit(0).cast("long")
    return names.join(stats, "id", "left").join(top, "id", "left").select(
        "table_name", "column_name", *[F.coalesce(c, zero).alias(c) for c in ("n_rows", "n_nulls", "n_distinct")],
        F.coalesce("top.n", F.array().cast("array<bigint>")).alias("top_counts"),
        F.coalesce("top.value", F.array().cast("array<string>")).alias("top_values"))
