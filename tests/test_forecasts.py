"""Forecasts beat the best constant guess, and their inputs come from history alone."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketlens.operators import forecasts
from basketlens.plans import customers, profiles
from basketlens.session import output_dir, stage

from .conftest import data_root


@pytest.fixture(scope="module")
def large() -> str:
    return os.path.join(data_root(), "sf0.1")


def typed(spark, data_dir):
    lines = stage(profiles.typed_lines(spark, data_dir), "test-lines").collect()
    last = max(r.invoice_ts for r in lines).date()
    return [(r, (last - r.invoice_ts.date()).days) for r in lines]


def squared(pairs):
    pairs = list(pairs)
    return sum((a - b) ** 2 for a, b in pairs) / len(pairs)


def test_churn_beats_the_share(spark, large):
    rows = customers.churn_prediction(spark, large).collect()
    train, test = ([r for r in rows if r.split == s] for s in ("train", "test"))
    assert len(test) >= 1000 and all(0 <= r.probability <= 1 for r in rows)
    share = sum(r.churned for r in train) / len(train)
    model, constant = squared((r.probability, r.churned) for r in test), squared((share, r.churned) for r in test)
    assert model < 0.97 * constant
    quality = spark.read.parquet(output_dir(spark, "churn_quality", large)).first()
    assert (quality.squared_error, quality.squared_error_of_share) == pytest.approx((model, constant))
    today = spark.read.parquet(output_dir(spark, "churn_today", large))
    assert today.count() >= len(rows) and today.where("probability is null or recency_days < 0").isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_churn_inputs(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    lines = typed(spark, data_dir)
    known, seen = defaultdict(list), set()
    for r, age in lines:
        known[r.customer_id].append((age - 90, r)) if age > 90 else seen.add(r.customer_id)
    expected = {
        c: (min(a for a, _ in own), len({r.invoice_no for _, r in own}), pytest.approx(sum(r.quantity * r.unit_price for _, r in own), abs=0.0051), int(c not in seen))
        for c, own in known.items()
    }
    got = {r.customer_id: (r.recency_days, r.frequency, r.monetary, r.churned) for r in customers.churn_prediction(spark, data_dir).collect()}
    assert got == expected


def test_lifetime_value_beats_the_mean(spark, large):
    rows = customers.customer_lifetime_value(spark, large).collect()
    assert len(rows) >= 1000
    for guess, actual in (("expected_days", "actual_days"), ("expected_value", "actual_value")):
        mean = sum(r[guess] for r in rows) / len(rows)
        assert all(0 <= r[guess] < float("inf") for r in rows)
        assert squared((r[guess], r[actual]) for r in rows) < 0.9 * squared((mean, r[actual]) for r in rows), guess


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lifetime_value_inputs(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    known, since = defaultdict(list), defaultdict(list)
    lines = [(r, age) for r, age in typed(spark, data_dir) if r.invoice_ts != dt.datetime(1970, 1, 1) and r.unit_price < float("inf")]
    for r, age in lines:
        (known if age > 90 else since)[r.customer_id].append((age, r.quantity * r.unit_price))
    days = lambda own: len({a for a, _ in own})
    value = lambda own: pytest.approx(sum(v for _, v in own))
    expected = {
        c: (days(own), max(own)[0] - 90, min(own)[0] - 90, value(own), days(since[c]), value(since[c])) for c, own in known.items()
    }
    rows = customers.customer_lifetime_value(spark, data_dir).collect()
    assert {r.customer_id: (r.purchase_days, r.first_age, r.last_age, r.monetary, r.actual_days, r.actual_value) for r in rows} == expected


def test_few_customers(spark):
    schema = "invoice_no string, quantity int, invoice_ts timestamp, unit_price double, customer_id long"
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    none = forecasts.with_age(spark.createDataFrame([], schema))
    assert forecasts.churn_probability(forecasts.fit_churn(forecasts.churn_examples(none)), forecasts.churn_inputs(none)).count() == 0
    assert forecasts.PurchaseModel(forecasts.value_examples(none)).expected(forecasts.purchase_days(none)).count() == 0
    # One customer bought daily for two years, one once: both stay within the 90 days ahead.
    rows = [(str(i), 1, day(i), 2.0, 1) for i in range(730)] + [("x", 5, day(0), 1.0, 2)]
    aged = stage(forecasts.with_age(spark.createDataFrame(rows, schema)), "test-aged")
    got = {r.customer_id: r for r in forecasts.PurchaseModel(forecasts.value_examples(aged)).expected(forecasts.value_examples(aged)).collect()}
    assert 60 < got[1].expected_days <= 90 and got[2].expected_days < 5 and got[1].expected_value > 100
    scored = forecasts.churn_probability(forecasts.fit_churn(forecasts.churn_examples(aged)), forecasts.churn_examples(aged))
    assert scored.where(F.col("probability").between(0, 1)).count() == 2
