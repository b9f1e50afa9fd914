"""Unions, inventory reports, the split, the regression and data checks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adledger.operators import checks, ml, schema
from adledger.plans import cost_jobs, platform_jobs, schema_jobs
from adledger.sources.tables import column_inventory


def test_union_aligned_casts_to_first_type_and_keeps_rows(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, Name string")
    b = spark.createDataFrame([("7", 2.5), ("oops", None)], "id string, score double")
    out = schema.union_aligned({"b_tbl": b, "a_tbl": a}, order="sorted")
    assert out.columns == ["Name", "id", "score", "source_table"]
    assert dict(out.dtypes)["id"] == "string"
    out2 = schema.union_aligned({"a_tbl": a, "b_tbl": b}, order="first")
    assert out2.columns == ["id", "Name", "score", "source_table"] and dict(out2.dtypes)["id"] == "bigint"
    assert sorted((r["id"], r["source_table"]) for r in out2.collect() if r["id"] is not None) == [
        (1, "a_tbl"), (7, "b_tbl")]
    assert out2.count() == 3


def test_inventory_reports(spark):
    t1 = spark.createDataFrame([], "ID bigint, name string")
    t2 = spark.createDataFrame([], "id string, other int")
    inv = column_inventory(spark, {"t1": t1, "t2": t2})
    diff = {r["column_name"]: r for r in schema.schema_diff(inv, "t1", "t2").collect()}
    assert diff["id"]["status"] == "common" and diff["id"]["type_a"] == "bigint" and diff["id"]["type_b"] == "string"
    assert diff["other"]["status"] == "only_in_b" and diff["name"]["status"] == "only_in_a"
    usage = schema.column_usage(inv).collect()
    assert usage[0]["column_name"] == "id" and usage[0]["tables"] == "t1, t2" and usage[0]["data_types"] == "bigint, string"
    presence = {r["column_name"]: r for r in schema.column_presence(inv, ["t1", "t2"]).collect()}
    assert presence["name"]["t1"] == "Yes" and presence["name"]["t2"] == "No"
    assert [r["column_name"] for r in schema.common_columns(inv, ["t1", "t2"]).collect()] == ["id"]


def test_history_union_shape(spark, small_dir):
    out = schema_jobs.history_union(spark, small_dir)
    assert out.columns[0] == "_fivetran_synced" and out.columns[-1] == "source_table"
    total = sum(spark.read.parquet(f"{small_dir}/{t}.parquet").count() for t in schema_jobs.HISTORY_TABLES)
    assert out.count() == total


def test_hash_split_is_reproducible_and_keeps_copies_together(spark, small_dir):
    a = platform_jobs.train_test_split(spark, small_dir)
    b = platform_jobs.train_test_split(spark, small_dir).repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.filter(F.col("split") == "test").count() / a.count()
    assert abs(share - 0.2) <= 0.01
    mixed = a.groupBy(*[c for c in a.columns if c != "split"]).agg(F.count_distinct("split").alias("k"))
    assert mixed.filter(F.col("k") > 1).count() == 0


def test_regression_matches_brute_force_least_squares(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        site = ["a", "b", "c"][i % 3]
        adv = ["x", "y"][i % 2]
        imps = float(rng.integers(1, 1000))
        clicks = 0.01 * imps + (2.0 if site == "a" else 0.0) + rng.normal()
        rows.append((site, adv, imps, clicks, "test" if i % 5 == 0 else "train"))
    rows.append(("unseen", "x", 10.0, 1.0, "test"))
    df = spark.createDataFrame(rows, "site string, adv string, imps double, clicks double, split string")
    train = df.filter(F.col("split") == "train").drop("split")
    test = df.filter(F.col("split") == "test").drop("split")
    got = {r["metric"]: r["value"] for r in ml.fit_and_score(spark, train, test, ["site", "adv"], ["imps"],
                                                              "clicks").collect()}
    tr = [r for r in rows if r[4] == "train"]
    te = [r for r in rows if r[4] == "test"]
    levels = {0: sorted({r[0] for r in tr}), 1: sorted({r[1] for r in tr})}

    def enc(rs):
        return np.array([[float(r[0] == s) for s in levels[0]] + [float(r[1] == s) for s in levels[1]] + [r[2]]
                         for r in rs])

    x = enc(tr)
    mu, sd = x.mean(0), x.std(0, ddof=1)
    coef = np.linalg.lstsq((x - mu) / sd, np.array([r[3] for r in tr]), rcond=None)[0]
    pred = ((enc(te) - mu) / sd) @ coef
    y = np.array([r[3] for r in te])
    assert got["n_test"] == len(te)
    assert got["rmse"] == pytest.approx(np.sqrt(np.mean((y - pred) ** 2)), rel=1e-6)
    assert got["mae"] == pytest.approx(np.mean(np.abs(y - pred)), rel=1e-6)
    assert got["r2"] == pytest.approx(1 - np.sum((y - pred) ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-6)


def test_rules_count_nulls_as_failures_and_raise(spark, small_dir, scratch):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "v int")
    out = {r["rule"]: r for r in checks.evaluate_rules(df, [checks.Rule("positive", F.col("v") <= 0)]).collect()}
    assert out["positive"]["failing_rows"] == 2 and not out["positive"]["passed"]
    with pytest.raises(checks.DataCheckError) as err:
        cost_jobs.plan_checks(spark, small_dir, raise_on_failure=True, out_path=f"{scratch}/checks")
    written = spark.read.parquet(f"{scratch}/checks")
    assert written.count() == 7
    failed = [r["rule"] for r in written.filter(~F.col("passed")).collect()]
    assert failed and all(name in str(err.value) for name in failed)


def test_duplicate_audit_score(spark):
    src = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,)], "ad string")
    tags = spark.createDataFrame([("a",), ("a",), (None,)], "Ad_Name string")
    out = {r["ad"]: (r["n"], r["m"], r["score"]) for r in checks.duplicate_audit(src, tags, "ad", "Ad_Name").collect()}
    assert out == {"a": (3, 2, 12), "b": (1, 0, 1), None: (1, 0, 1)}
