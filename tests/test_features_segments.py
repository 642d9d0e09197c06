"""Features, scaling and segmentation on small tables built here."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from basketlens.operators import features as FT
from basketlens.operators import segmentation as S
from basketlens.operators.rfm import rfm


def test_calendar_weekend_is_friday_and_saturday(spark):
    rows = [(1, datetime.datetime(2011, 12, 9, 10, 0)), (2, datetime.datetime(2011, 12, 11, 23, 59)), (3, None)]
    df = spark.createDataFrame(rows, "customer_id bigint, last_purchase_ts timestamp")
    got = {r["customer_id"]: r for r in FT.calendar_features(df).collect()}
    assert got[1]["is_weekend"] == 1 and got[1]["day_of_week"] == 6
    assert got[2]["is_weekend"] == 0 and got[2]["purchase_hour"] == 23
    assert got[3]["is_weekend"] == 0 and got[3]["purchase_hour"] is None


def test_country_index_order_and_null(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "country string")
    got = [r["country_index"] for r in FT.index_country(df).collect()]
    assert got == [2.0, 1.0, 0.0, 0.0, 3.0]


def test_standard_scale(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    got = sorted(r["scaled_features"] for r in FT.standard_scale(df, size=2).collect())
    assert got == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_recency_across_midnight_and_two_countries(spark):
    # Made-up typed lines: one customer buying under two countries, around midnight.
    rows = [
        ("1", 1, datetime.datetime(2022, 1, 1, 23, 59), 1.0, 7, "A"),
        ("2", 1, datetime.datetime(2022, 1, 2, 0, 1), 1.005, 7, "B"),
        ("3", 1, datetime.datetime(2022, 1, 2, 0, 1), 2.0, 7, "B"),
    ]
    df = spark.createDataFrame(
        rows, "invoice_no string, quantity int, invoice_ts timestamp, unit_price double, customer_id bigint, country string"
    )
    got = {r["country"]: r for r in rfm(df).collect()}
    assert got["A"]["recency_days"] == 1 and got["B"]["recency_days"] == 0
    assert got["B"]["frequency"] == 2 and got["B"]["monetary"] == 3.01


def planted(spark, n=150, seed=3):
    """Made-up RFM rows in three well separated groups."""
    rnd = random.Random(seed)
    centres = [(10, 1, 100), (300, 2, 200), (150, 40, 5000)]
    rows = []
    cid = 0
    for g, (r, f, m) in enumerate(centres):
        for _ in range(n):
            rows.append((cid, "X", int(r + rnd.gauss(0, 3)), int(f + abs(rnd.gauss(0, 0.5))), m + rnd.gauss(0, 5), g))
            cid += 1
    return spark.createDataFrame(
        rows, "customer_id bigint, country string, recency_days int, frequency bigint, monetary double, truth int"
    )


def test_select_k_recovers_planted_groups(spark):
    df = planted(spark)
    scaled = S.scale_train_test(S.train_test_split(S.model_input(df)))
    scaled = scaled.join(df.select("customer_id", "truth"), "customer_id")
    sweep = S.select_k(scaled)
    assert sweep.best_k == 3
    pairs = {(r["truth"], r["prediction"]) for r in sweep.predictions.select("truth", "prediction").collect()}
    assert len(pairs) == 3 and len({p for _, p in pairs}) == 3
    model = S.fit_gmm(scaled.where(F.col("split") == "train"), 3)
    weights = [r["weight"] for r in S.gmm_weights(model).collect()]
    assert sum(weights) == pytest.approx(1.0, abs=1e-9)
    gmm_pred = S.assign_gmm(model, scaled.where(F.col("split") == "test"))
    pairs = {(r["truth"], r["prediction"]) for r in gmm_pred.collect()}
    assert len(pairs) == 3


def test_silhouette_equals_all_pairs(spark):
    """Named groups, one of a single point, and a point without a group, which is left out."""
    rows = [([float(i % 7), float(i * i % 11)], "abc"[i % 3]) for i in range(30)] + [([20.0, 1.0], "d"), ([3.0, 3.0], None)]
    groups = {}
    for x, g in rows:
        groups.setdefault(g, []).append(x)
    del groups[None]
    distance = lambda x, points: sum((x[0] - y[0]) ** 2 + (x[1] - y[1]) ** 2 for y in points)
    scores = []
    for g, points in groups.items():
        for x in points:
            b = min(distance(x, other) / len(other) for h, other in groups.items() if h != g)
            a = distance(x, points) / max(len(points) - 1, 1)
            scores.append((b - a) / max(a, b) if len(points) > 1 else 0.0)
    df = spark.createDataFrame(rows, "scaled array<double>, tier string")
    assert S.silhouette(df, group="tier").first()["silhouette"] == pytest.approx(sum(scores) / len(scores), abs=1e-9)


def test_silhouette_single_group_is_null(spark):
    df = spark.createDataFrame([([0.0, 1.0], 0), ([1.0, 1.0], 0)], "scaled array<double>, prediction int")
    assert S.silhouette(df).first()["silhouette"] is None


def test_split_is_stable_and_complete(spark):
    df = planted(spark, n=40)
    a = S.train_test_split(df).select("customer_id", "split")
    b = S.train_test_split(df.repartition(7)).select("customer_id", "split")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() == df.count()


def test_model_input_edges(spark):
    rows = [(1, "X", 1, 1, 9999.99), (2, "X", 1, 1, 10000.0), (3, "X", 1, 1, float("nan")), (4, "X", None, 1, 5.0)]
    df = spark.createDataFrame(rows, "customer_id bigint, country string, recency_days int, frequency bigint, monetary double")
    assert [r["customer_id"] for r in S.model_input(df).collect()] == [1]


def test_utc_parts_at_day_edges(spark):
    from basketlens.functions.timeparts import utc_day, utc_hour

    rows = [
        (datetime.datetime(1969, 12, 31, 23, 59, 59, 999999), -1, 23),
        (datetime.datetime(1970, 1, 1, 0, 0), 0, 0),
        (datetime.datetime(2023, 12, 23, 23, 59, 59, 999999), 19714, 23),
        (datetime.datetime(2023, 12, 24, 0, 0), 19715, 0),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "ts timestamp")
    got = [(r["d"], r["h"]) for r in df.select(utc_day(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h")).collect()]
    assert got == [(r[1], r[2]) for r in rows]


def test_random_split_covers_every_row(spark):
    df = planted(spark, n=30)
    out = S.train_test_split(df, method="random")
    assert out.count() == df.count()
    assert {r["split"] for r in out.select("split").distinct().collect()} <= {"train", "test"}


def test_time_parsers_ignore_session_zone(spark):
    from basketlens.functions.timeparts import parse_fixed_then_iso, parse_fixed_utc

    texts = ["2022-01-03 07:07:00", "2022-02-30 07:07:00", "2022-1-3 07:07:00", "12/1/2009 7:45",
             "2023-07-26T11:05:00.000Z", "2023-07-26T11:05:00", "2023-07-26T11:05:00+02:00", "", "n/a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [(r["a"], r["b"]) for r in df.select(
            F.unix_micros(parse_fixed_utc(F.col("t"))).alias("a"),
            F.unix_micros(parse_fixed_then_iso(F.col("t"))).alias("b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    utc = datetime.timezone.utc

    def micros(*args):
        return int(datetime.datetime(*args, tzinfo=utc).timestamp() * 1_000_000)

    assert got[0] == (micros(2022, 1, 3, 7, 7), micros(2022, 1, 3, 7, 7))
    assert got[1] == (None, None) and got[2] == (None, None) and got[3] == (None, None)
    assert got[4] == (None, micros(2023, 7, 26, 11, 5)) and got[5] == (None, micros(2023, 7, 26, 11, 5))
    assert got[6] == (None, micros(2023, 7, 26, 9, 5))
    assert got[7] == (None, None) and got[8] == (None, None)
