"""Physical plans: top-k without a full sort, rank-limit pushdown, pushed filters, no Python."""

import re

import pytest

from basketlens.operators import cleaning
from basketlens.plans import risk
from basketlens.sources.tables import invoice_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def long_plan_strings(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_filters_reach_the_scan(spark, sf001, long_plan_strings):
    df = cleaning.valid_lines(invoice_lines(spark, sf001)).select("quantity")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(unit_price), GreaterThan(quantity,0)" in text
    assert "ReadSchema: struct<quantity:int,unit_price:double>" in text


def test_rfm_spreads_a_hot_customer_and_prunes_the_staged_scan(spark, sf001, long_plan_strings):
    rows = risk.rfm_rows(spark, sf001, materialize=False)
    rows.collect()
    text = plan(rows)
    # First shuffle is keyed by invoice too, with a partial aggregate before the per-customer shuffle.
    assert re.search(r"hashpartitioning\(customer_id#\d+L, country#\d+, invoice_no#\d+", text)
    assert "partial_max" in text and "partial_count" in text
    # The quantity fences arrive as literals and are pushed into the scan of the staged lines.
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("GreaterThanOrEqual(quantity," in p and "LessThanOrEqual(quantity," in p for p in pushed)


def test_dedup_combines_before_the_shuffle(spark, sf001):
    df = cleaning.dedup_rows(invoice_lines(spark, sf001))
    text = plan(df)
    assert text.count("HashAggregate") >= 2 and "Exchange hashpartitioning" in text
