"""Demand forecasts and product offers: facts recounted in Python, quality against simple guesses."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import demand, recommendations
from basketlens.plans import products
from basketlens.plans.cleaning import CLEAN_LINES_CTES
from basketlens.session import Staging, output_dir

from .compare import duckdb_rows
from .conftest import data_root

PRODUCT = "regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]?')"
DAY = "CAST(timezone('UTC', invoice_ts) AS DATE)"

SOLD_SQL = f"""
WITH {CLEAN_LINES_CTES},
sold AS (
  SELECT DISTINCT i.* FROM invoice_lines i, fences
  WHERE quantity > 0 AND unit_price > 0 AND {PRODUCT} AND epoch_us(invoice_ts) <> 0 AND quantity BETWEEN lower AND upper
)
SELECT stock_code, {DAY} AS day, quantity FROM sold
"""

BOUGHT_SQL = f"""
WITH {CLEAN_LINES_CTES}
SELECT customer_id, stock_code, date_diff('day', {DAY}, (SELECT max({DAY}) FROM typed)) AS age FROM typed WHERE {PRODUCT}
"""

mean = lambda values: sum(values) / len(values)


@pytest.fixture(scope="module")
def large() -> str:
    return os.path.join(data_root(), "sf0.1")


def check_units(rows, data_dir):
    _, sold = duckdb_rows(data_dir, SOLD_SQL)
    latest = max(day for _, day, _ in sold)
    units, history = defaultdict(int), set()
    for code, day, quantity in sold:
        age = (latest - day).days
        units[code, latest - dt.timedelta(days=age // 7 * 7 + 6)] += quantity
        if age >= 28:
            history.add(code)
    weeks = [latest - dt.timedelta(days=7 * w + 6) for w in range(4)]
    assert len(rows) == 4 * len(history)
    assert {(r.stock_code, r.week_start): r.units for r in rows} == {(c, w): units[c, w] for c in history for w in weeks}
    assert all(0 <= r.forecast < float("inf") for r in rows)
    return units, latest


def test_demand_of_odd_rows(spark, odd):
    check_units(products.demand_forecast(spark, odd).collect(), odd)


def test_demand_beats_last_week_and_mean(spark, large):
    rows = products.demand_forecast(spark, large).collect()
    units, latest = check_units(rows, large)
    last_week = latest - dt.timedelta(days=34)
    error = lambda guess: mean([(guess(r) - r.units) ** 2 for r in rows])
    usual = mean([r.forecast for r in rows])
    errors = error(lambda r: r.forecast), error(lambda r: units[r.stock_code, last_week]), error(lambda r: usual)
    assert errors[0] < 0.8 * min(errors[1:])
    quality = spark.read.parquet(output_dir(spark, "demand_quality", large)).first()
    assert tuple(quality) == pytest.approx((len(rows), *errors))
    ahead = spark.read.parquet(output_dir(spark, "demand_ahead", large))
    starts = {r.week_start for r in ahead.select("week_start").distinct().collect()}
    assert starts == {latest + dt.timedelta(days=1 + 7 * w) for w in range(4)}


def test_demand_without_enough_history(spark):
    schema = "stock_code string, quantity int, age int"
    for rows, expected in (([], {}), ([("10001", 8, 30), ("10001", 2, 3), ("10002", 5, 1)], {0: 2, 1: 0, 2: 0, 3: 0})):
        weekly = demand.product_weeks(spark.createDataFrame(rows, schema))
        model = demand.fit_demand(demand.demand_examples(weekly, [8, 12]))
        got = demand.forecast_demand(model, demand.demand_examples(weekly, [4])).collect()
        assert model is None and {r.week: r.units for r in got} == expected
        assert all(r.forecast == 2 for r in got)  # eight units in the last four known weeks


def check_offers(rows, data_dir):
    """Offers keep the rules and hits are right; returns customers' hits and what chance would give them."""
    _, bought = duckdb_rows(data_dir, BOUGHT_SQL)
    own, since, offered = defaultdict(set), defaultdict(set), defaultdict(dict)
    for customer, code, age in bought:
        (own if age > 90 else since)[customer].add(code)
    catalog = set().union(*own.values())
    for r in rows:
        offered[r.customer_id][r.rank] = r.stock_code
        assert r.hit == (r.stock_code in since[r.customer_id])
    assert set(offered) == {c for c in own if catalog - own[c]}
    result = []
    for customer, ranks in offered.items():
        left = catalog - own[customer]
        assert sorted(ranks) == list(range(1, min(10, len(left)) + 1))
        assert len(set(ranks.values())) == len(ranks) and set(ranks.values()) <= left
        if since[customer] & left:
            result.append((mean([code in since[customer] for code in ranks.values()]), len(since[customer] & left) / len(left)))
    return result


def test_offers_of_odd_rows(spark, odd):
    check_offers(products.product_recommendations(spark, odd).collect(), odd)


def test_offers_beat_chance(spark, large):
    result = check_offers(products.product_recommendations(spark, large).collect(), large)
    assert len(result) >= 1000
    hits, chance = map(mean, zip(*result))
    print("hits", hits, "chance", chance)
    assert hits >= 2 * chance


def test_offers_of_few_rows(spark):
    schema = "customer_id long, stock_code string, invoice_no string"
    assert recommendations.recommend(spark.createDataFrame([], schema)).count() == 0
    # Ids beyond 32 bits; the first customer owns everything, the others lack one product each.
    big = 2**40
    rows = [(big, "a", "1"), (big, "b", "1"), (big + 1, "a", "2"), (big + 2, "b", "3"), (big + 2, "b", "3")]
    got = recommendations.recommend(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == [(big + 1, 1, "b"), (big + 2, 1, "a")]


def test_offers_are_ranked_where_the_purchases_are(spark):
    # Made-up purchases: even customers buy even products, odd ones odd products, each lacks two or three of ten.
    rows = [(c, p, 1.0) for c in range(40) for p in range(20) if p % 2 == c % 2 and (c + p // 2) % 4]
    lines = spark.createDataFrame(rows, "customer_id long, product int, weight double")
    baskets = lines.groupBy("customer_id").agg(F.collect_list(F.struct("product", "weight")).alias("items")).localCheckpoint()
    factors = recommendations.product_factors(baskets, 20, 2)
    ranked = baskets.mapInArrow(recommendations.best_products(factors, np.ones(20), 12), "customer_id long, rank int, product int")
    assert "Exchange" not in ranked._jdf.queryExecution().executedPlan().toString()
    offered = defaultdict(dict)
    for r in ranked.collect():
        offered[r.customer_id][r["rank"]] = r["product"]
    for c in range(40):
        own = {p for p in range(20) if (c, p, 1.0) in rows}
        missing = {p for p in range(20) if p % 2 == c % 2} - own
        assert sorted(offered[c]) == list(range(1, 13)) and not own & set(offered[c].values())
        assert {offered[c][i + 1] for i in range(len(missing))} == missing


def test_numbers_have_no_gaps(spark):
    with Staging(spark, "test-numbers") as staging:
        rows = recommendations.numbered(spark.range(1000).repartition(7), "n", staging).collect()
    assert sorted(r.n for r in rows) == list(range(1000)) and sorted(r.id for r in rows) == list(range(1000))
