"""Tables derived from raw feed and export lines: current profiles, rejected lines, segmentation scores."""

import pytest

from basketlens.operators import reports
from basketlens.plans import ingest, jobs

SNAPSHOT = (
    "file_name string, line_no long, customer_id long, country string, recency_days int, frequency long, "
    "monetary double, purchase_month int, purchase_hour int, is_weekend int"
)


def test_rejected_lines_have_reasons(spark):
    # Made-up export lines: one good, the others with missing or unreadable fields.
    lines = [
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country",
        "1,A,MUG,2,2023-01-02 10:00:00,1.5,7,UK",
        "1,A,MUG,12O,2023-01-02 10:00:00,1.5,,UK",
        "1,A,MUG,2,n/a, ,7.5,UK",
        "",
        "1",
    ]
    text = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    got = {r.line_no: (r.line, r.reasons) for r in ingest.rejected_lines(text).collect()}
    assert got == {
        3: (lines[2], ["quantity invalid", "customer_id missing"]),
        4: (lines[3], ["unit_price invalid", "customer_id invalid", "invoice_ts invalid"]),
        6: (lines[5], ["quantity missing", "unit_price missing", "customer_id missing", "invoice_ts missing"]),
    }


def test_every_export_line_is_typed_or_rejected(spark, sf001):
    key = ["file_name", "line_no"]
    typed, rejected = ingest.typed_invoice_text(spark, sf001).select(*key), ingest.rejected_export_lines(spark, sf001).select(*key)
    parsed = sorted(map(tuple, ingest.parse_invoice_csv(spark, sf001).select(*key).collect()))
    assert sorted(map(tuple, typed.union(rejected).collect())) == parsed


def test_segmentation_scores_add_up(spark, sf001):
    rows = jobs.feed_segmentation_scores(spark, sf001).collect()
    sweep = [r for r in rows if r.section == "sweep"]
    best = [r.k for r in sweep if r.is_best]
    assert sorted(r.k for r in sweep) == [2, 3, 4, 5, 6] and len(best) == 1
    clusters = {s: [r for r in rows if r.section == s] for s in ("kmeans", "gaussian_mixture")}
    totals = [(sum(r.customers for r in c), sum(r.customers * (r.avg_monetary or 0) for r in c)) for c in clusters.values()]
    assert totals[0][0] == totals[1][0] > 0 and totals[0][1] == pytest.approx(totals[1][1])
    assert all(sorted(r.prediction for r in c) == list(range(best[0])) and {r.k for r in c} == set(best) for c in clusters.values())
    assert sum(r.weight for r in clusters["gaussian_mixture"]) == pytest.approx(1)


def test_customers_without_a_country_have_a_median(spark):
    rows = [(i, None if i % 2 else "A", 5, 1, float(i)) for i in range(30)]
    table = spark.createDataFrame(rows, "customer_id long, country string, recency_days int, frequency long, monetary double")
    assert {r.country: r.median_monetary for r in reports.country_risk_stats(table).collect()} == {None: 15.0, "A": 14.0}
