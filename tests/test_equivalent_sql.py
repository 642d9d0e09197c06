"""Every query that has equivalent SQL returns the same rows as DuckDB running it."""

import pytest

from basketlens.plans import cleaning, customers, jobs, products, profiles, risk, segmentation
from basketlens.streaming import rfm_stream

from .compare import assert_same, duckdb_rows

ORDERED = {
    "most_inactive_churners",
    "country_value_report",
    "high_value_risk_report",
    "churn_list",
    "country_churn_rate",
    "top_risk_per_country",
    "country_risk_stats",
}


def _cases():
    for mod in (cleaning, customers, jobs, products, profiles, risk, segmentation):
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    yield pytest.param(mod, name, attr, id=name)


CASES = list(_cases())


@pytest.mark.parametrize("mod,name,attr", CASES)
def test_matches_sql_sf001(spark, sf001, mod, name, attr):
    assert_same(getattr(mod, name)(spark, sf001), duckdb_rows(sf001, getattr(mod, attr)), ordered=name in ORDERED)


ODD_CASES = CASES


@pytest.mark.parametrize("mod,name,attr", ODD_CASES)
def test_matches_sql_odd_rows(spark, odd, mod, name, attr):
    assert_same(getattr(mod, name)(spark, odd), duckdb_rows(odd, getattr(mod, attr)), ordered=name in ORDERED)


def test_streaming_rfm_equals_batch(spark, odd):
    assert_same(rfm_stream.stream_rfm_profile(spark, odd), duckdb_rows(odd, profiles.RFM_PROFILE_SQL))


def test_streaming_churn_rate_equals_batch(spark, odd):
    assert_same(
        rfm_stream.stream_country_churn_rate(spark, odd), duckdb_rows(odd, risk.COUNTRY_CHURN_RATE_SQL), ordered=True
    )
