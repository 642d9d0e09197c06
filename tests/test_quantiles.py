"""Exact quantiles against a brute-force sort, grouped and ungrouped, with ties, nulls and NaN."""

import math
import random

import pytest

from basketlens.operators import cleaning
from basketlens.operators.quantiles import approx_quantiles, exact_quantiles


def brute(values, p):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    if not vals:
        return None
    k = math.ceil(p * len(vals))
    return vals[max(k, 1) - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grouped_exact_matches_sort(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g, n in [("big", 5000), ("small", 7), ("one", 1), ("ties", 300)]:
        for _ in range(n):
            if g == "ties":
                v = float(rnd.choice([1, 2, 2, 2, 3]))
            else:
                v = round(rnd.lognormvariate(3, 1.2), 2)
            rows.append((g, v))
    rows += [("big", None), ("big", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75}
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in ("big", "small", "one", "ties"):
        values = [v for gg, v in rows if gg == g]
        for name, p in probs.items():
            assert got[g][name] == brute(values, p), (g, name)


def test_global_exact_matches_sort(spark):
    rnd = random.Random(7)
    values = [float(rnd.randint(1, 60)) for _ in range(20000)] + [80000.0, 0.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = exact_quantiles(df, "v", {"a": 0.25, "b": 0.75, "c": 1.0}).first()
    assert (row["a"], row["b"], row["c"]) == (brute(values, 0.25), brute(values, 0.75), brute(values, 1.0))


def test_global_exact_empty_is_one_null_row(spark):
    df = spark.createDataFrame([], "v double")
    rows = exact_quantiles(df, "v", {"a": 0.5}).collect()
    assert len(rows) == 1 and rows[0]["a"] is None and rows[0]["n"] == 0


def test_approx_within_rank_error(spark):
    values = list(range(1, 10001))
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    row = approx_quantiles(df, "v", {"q": 0.25}, accuracy=100).first()
    assert abs(row["q"] - 2500) <= 0.01 * len(values) + 1


def test_fences_keep_edges_and_equal_values(spark):
    df = spark.createDataFrame([(q,) for q in [5, 5, 5, 5]], "quantity int")
    assert cleaning.drop_outliers(df).count() == 4
    rows = [(q,) for q in [1, 2, 3, 4, 5, 6, 7, 8, 100]]
    df = spark.createDataFrame(rows, "quantity int")
    b = cleaning.iqr_bounds(df).first()
    kept = sorted(r["quantity"] for r in cleaning.drop_outliers(df).collect())
    assert kept == [q for (q,) in rows if b["lower"] <= q <= b["upper"]]
    assert (b["q1"], b["q3"]) == (3.0, 7.0)


def test_many_distinct_values_over_many_partitions(spark):
    rnd = random.Random(3)
    values = [rnd.random() * 1000 for _ in range(20000)]
    df = spark.createDataFrame([(None, v) for v in values] + [("x", 4.0)], "g string, v double")
    probs = {"a": 0.25, "b": 0.5, "low": 0.0, "high": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    assert [got[None][name] for name in probs] == [brute(values, p) for p in probs.values()]
    assert (got[None]["n"], got["x"]["n"], got["x"]["a"]) == (20000, 1, 4.0)
    row = exact_quantiles(df.where("g IS NULL"), "v", {"a": 0.25, "b": 0.5}).first()
    assert (row["a"], row["b"]) == (brute(values, 0.25), brute(values, 0.5))
