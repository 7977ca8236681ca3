"""Balanced running sums against a plain cumulative sum, with one group holding most rows."""

import numpy as np
import pandas as pd

from tessera.operators.prefix import running_sum


def test_running_sum_matches_cumsum_with_a_hot_group(spark):
    rng = np.random.default_rng(3)
    n = 5000
    group = np.where(rng.random(n) < 0.7, 1, rng.integers(2, 6, n))
    order = rng.permutation(n)
    value = rng.integers(-3, 4, n)
    pdf = pd.DataFrame({"g": group.astype("int64"), "k": order.astype("int64"), "v": value.astype("int64")})
    got = running_sum(spark.createDataFrame(pdf), "k", ["v"], group=["g"], pieces=16).toPandas()
    want = pdf.sort_values(["g", "k"]).assign(run_v=lambda d: d.groupby("g")["v"].cumsum())
    merged = want.merge(got, on=["g", "k", "v"], suffixes=("", "_got"))
    assert len(merged) == n
    assert (merged["run_v"] == merged["run_v_got"]).all()


def test_running_sum_without_group(spark):
    pdf = pd.DataFrame({"k": list(range(100)), "v": [1] * 100})
    got = running_sum(spark.createDataFrame(pdf), "k", ["v"], pieces=8).toPandas().sort_values("k")
    assert list(got["run_v"]) == list(range(1, 101))


def test_previous_row_matches_shift_with_a_hot_group(spark):
    from tessera.operators.prefix import previous_row
    rng = np.random.default_rng(5)
    n = 3000
    group = np.where(rng.random(n) < 0.6, 1, rng.integers(2, 9, n))
    pdf = pd.DataFrame({"g": group.astype("int64"), "k": rng.permutation(n).astype("int64"),
                        "v": rng.integers(0, 100, n).astype("int64")})
    got = previous_row(spark.createDataFrame(pdf), "k", ["v", "k"], group=["g"], pieces=12).toPandas()
    want = pdf.sort_values(["g", "k"]).assign(prev_v=lambda d: d.groupby("g")["v"].shift(),
                                              prev_k=lambda d: d.groupby("g")["k"].shift())
    merged = want.merge(got, on=["g", "k", "v"], suffixes=("", "_got"))
    assert len(merged) == n
    for c in ("prev_v", "prev_k"):
        assert merged[c].fillna(-1).astype("int64").tolist() == merged[f"{c}_got"].fillna(-1).astype("int64").tolist()


def test_rows_are_never_shuffled_on_the_group_alone(spark):
    rows = spark.range(1000).selectExpr("id % 2 AS g", "id AS k", "1 AS v")
    plan = running_sum(rows, "k", ["v"], group=["g"])._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(g" in line]
    # Shuffles on the group alone carry one row per piece, or the cut points, which both branches use.
    alone = [line for line in shuffles if "__piece" not in line.split("hashpartitioning(")[1].split(")")[0]]
    assert shuffles and len(alone) <= 3
