"""Rule boundaries: both sides of every threshold of the flags, label sets and risk score."""

import pytest

from basketlens.functions import rules
from basketlens.operators import reports

# r, f, m, churn, rule A, rule B (None: filtered by m > 500), rule C, risk score
BOUNDARY_ROWS = [
    (60, 1, 99.99, 0, "Low Risk", None, "Low Risk", 5.000000),
    (61, 4, 100.00, 0, "Medium Risk", None, "Moderate Risk", 5.233333),
    (90, 2, 299.99, 0, "Medium Risk", None, "Moderate Risk", 6.333333),
    (91, 2, 299.99, 1, "High Risk", None, "Moderate Risk", 7.366667),
    (91, 3, 299.99, 1, "Medium Risk", None, "Moderate Risk", 6.283333),
    (91, 2, 300.00, 1, "Medium Risk", None, "Moderate Risk", 6.366667),
    (91, 2, 300.01, 1, "Medium Risk", None, "Critical Risk", 6.366667),
    (91, 4, 500.00, 1, "Medium Risk", None, "Moderate Risk", 6.233333),
    (90, 4, 500.01, 0, "Medium Risk", "Lower Risk", "Moderate Risk", 6.200000),
    (180, 4, 500.01, 1, "Medium Risk", "High Risk", "Moderate Risk", 9.200000),
    (181, 4, 500.01, 1, "Medium Risk", "Critical Risk", "Moderate Risk", 9.233333),
    (181, 5, 500.01, 0, "Low Risk", "Moderate Risk", "Low Risk", 8.200000),
    (181, 7, 500.01, 0, "Low Risk", "Moderate Risk", "Low Risk", 8.158333),
    (181, 8, 500.01, 0, "Low Risk", "Lower Risk", "Low Risk", 8.144444),
]


@pytest.fixture(scope="module")
def boundary(spark):
    rows = [(i, "X", r, f, m) for i, (r, f, m, *_rest) in enumerate(BOUNDARY_ROWS)]
    return spark.createDataFrame(
        rows, "customer_id bigint, country string, recency_days int, frequency bigint, monetary double"
    )


def test_labels_and_flags(boundary):
    got = {r["customer_id"]: r for r in reports.risk_rule_labels(boundary).collect()}
    for i, (r, f, m, ch, a, b, c, _score) in enumerate(BOUNDARY_ROWS):
        row = got[i]
        assert row["churn"] == ch
        assert row["rule_a"] == a
        assert row["rule_c"] == c
        if b is not None:
            assert row["rule_b"] == b
        assert row["lapsed_low"] == int(r > 90 and f <= 2 and m < 300)
        assert row["lapsed_high"] == int(r > 90 and f <= 2 and m > 300)


def test_high_value_report_filters_and_labels(boundary):
    got = {r["customer_id"]: r["risk_segment"] for r in reports.high_value_risk_report(boundary, n=None).collect()}
    expected = {i: row[5] for i, row in enumerate(BOUNDARY_ROWS) if row[5] is not None}
    assert got == expected


def test_label_rule_set_is_data(spark):
    df = spark.createDataFrame([(1, 1, 1.0)], "recency_days int, frequency bigint, monetary double")
    custom = ([("Only", lambda r, f, m: r > 0)], "None")
    assert df.select(rules.label(custom).alias("x")).first()["x"] == "Only"


def test_top_risk_dense_rank_ties(spark):
    # Made-up at-risk spends in one country: ties share a rank and the fourth rank is cut.
    rows = [(i, "Z", 200, 1, m) for i, m in enumerate([900.0, 900.0, 800.0, 700.0, 600.0])]
    df = spark.createDataFrame(rows, "customer_id bigint, country string, recency_days int, frequency bigint, monetary double")
    got = [(r["monetary"], r["rank_in_country"]) for r in reports.top_risk_per_country(df).collect()]
    assert got == [(900.0, 1), (900.0, 1), (800.0, 2), (700.0, 3)]


def test_country_thresholds(spark):
    rows = []
    cid = 0
    for country, n in [("A", 4), ("B", 5), ("C", 9), ("D", 10)]:
        for _ in range(n):
            rows.append((cid, country, 10, 1, 50.0))
            cid += 1
    df = spark.createDataFrame(rows, "customer_id bigint, country string, recency_days int, frequency bigint, monetary double")
    assert {r["country"] for r in reports.country_value_report(df).collect()} == {"B", "C", "D"}
    assert {r["country"] for r in reports.country_risk_stats(df).collect()} == {"D"}
