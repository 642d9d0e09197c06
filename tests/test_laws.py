"""Laws for queries whose output is not fixed exactly: approximations, models and job outputs."""

import math

import pytest
from pyspark.sql import functions as F

from basketlens.operators import cleaning as C
from basketlens.plans import cleaning, jobs, profiles, risk, segmentation
from basketlens.sources.tables import customer_feed, invoice_lines

from .compare import assert_same, duckdb_rows


def test_approx_customer_count_within_three_sd(spark, sf001):
    approx = profiles.approx_customer_count(spark, sf001).first()["approx_customers"]
    exact = profiles.typed_lines(spark, sf001).select("customer_id").distinct().count()
    assert abs(approx - exact) <= 0.15 * exact


def test_approx_quartiles_within_rank_error(spark, sf001):
    row = cleaning.quantity_iqr_bounds_approx(spark, sf001).first()
    deduped = C.dedup_rows(C.prepare_lines(invoice_lines(spark, sf001)))
    values = sorted(r["quantity"] for r in deduped.select("quantity").collect())
    n = len(values)
    for q, p in ((row["q1"], 0.25), (row["q3"], 0.75)):
        target = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == q]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
    assert row["iqr"] == row["q3"] - row["q1"]
    assert row["lower"] == row["q1"] - 1.5 * row["iqr"] and row["upper"] == row["q3"] + 1.5 * row["iqr"]


def test_approx_median_within_rank_error(spark, sf001):
    exact = {r["country"]: r for r in risk.country_risk_stats(spark, sf001).collect()}
    approx = {r["country"]: r for r in risk.country_risk_stats_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    rows = risk.rfm_rows(spark, sf001, materialize=False).select("country", "monetary").collect()
    for country, a in approx.items():
        values = sorted(r["monetary"] for r in rows if r["country"] == country)
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if round(v, 2) == a["median_monetary"]]
        assert ranks and min(abs(r - math.ceil(n / 2)) for r in ranks) <= 0.0001 * n + 1
        for col in ("total_customers", "high_risk_customers", "churn_percentage", "avg_monetary", "monetary_variance"):
            assert a[col] == exact[country][col]


def test_segmentation_laws(spark, sf001):
    split = segmentation.train_test_split(spark, sf001)
    model_input = segmentation.model_input(spark, sf001)
    assert split.count() == model_input.count()
    test_keys = split.where(F.col("split") == "test")
    n_test = test_keys.count()
    scores = segmentation.select_k(spark, sf001).collect()
    assert [r["k"] for r in scores] == [2, 3, 4, 5, 6] and sum(r["is_best"] for r in scores) == 1
    best = max((r for r in scores if r["silhouette"] is not None), key=lambda r: (r["silhouette"], -r["k"]))
    assert best["is_best"]
    sizes = segmentation.cluster_sizes(spark, sf001).collect()
    assert sum(r["count"] for r in sizes) == n_test and len(sizes) <= best["k"]
    prof = segmentation.cluster_profile(spark, sf001).collect()
    assert sum(r["customers"] for r in prof) == n_test
    weights = [r["weight"] for r in segmentation.gmm_weights(spark, sf001).collect()]
    assert len(weights) == best["k"] and sum(weights) == pytest.approx(1.0, abs=1e-9)
    gmm = segmentation.gmm_segments(spark, sf001).collect()
    assert len(gmm) == n_test
    assert all(sum(r["probability"]) == pytest.approx(1.0, abs=1e-9) for r in gmm)
    cmp = {r["model"]: r for r in segmentation.compare_models(spark, sf001).collect()}
    assert cmp["kmeans"]["k"] == best["k"] == cmp["gaussian_mixture"]["k"]
    assert cmp["kmeans"]["silhouette"] == pytest.approx(best["silhouette"], abs=1e-12)
    assert not (cmp["kmeans"]["winner"] and cmp["gaussian_mixture"]["winner"])
    assign = segmentation.customer_segment_assignments(spark, sf001)
    assert assign.count() == model_input.count()
    km_test = {(r["customer_id"], r["country"]): r["prediction"] for r in segmentation.kmeans_segments(spark, sf001, best["k"]).collect()}
    assert len(km_test) == n_test
    assigned = {(r["customer_id"], r["country"]): r["prediction"] for r in assign.collect()}
    assert {k: assigned[k] for k in km_test} == km_test
    of_component = {}
    for r in gmm:
        of_component[r["prediction"]] = of_component.get(r["prediction"], 0) + 1
    assert {r["prediction"]: r["count"] for r in segmentation.gmm_cluster_sizes(spark, sf001).collect()} == of_component
    assert {r["prediction"]: r["customers"] for r in segmentation.gmm_cluster_profile(spark, sf001).collect()} == of_component


def test_silhouette_score_by_risk_tier(spark, sf001):
    s = segmentation.silhouette_score(spark, sf001).first()["silhouette"]
    assert s is not None and -1.0 <= s <= 1.0


def test_churn_risk_report_pairs(spark, sf001):
    out = jobs.churn_risk_report(spark, sf001)
    records = jobs.feed_records(customer_feed(spark, sf001))
    per_id = [r["n"] for r in records.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert out.count() == sum(n * n for n in per_id)
    assert set(out.columns) == {
        "customer_id", "recency_days", "frequency", "monetary", "risk", "purchase_month", "purchase_hour", "is_weekend"
    }


def test_customer_sql_reports_and_view(spark, sf001):
    summary = {r["report"]: r["n_rows"] for r in jobs.customer_sql_reports(spark, sf001).collect()}
    assert set(summary) == {
        "country_value_report", "high_value_risk_report", "churn_list", "country_churn_rate",
        "top_risk_per_country", "country_risk_stats",
    }
    assert summary["high_value_risk_report"] <= 20
    view = jobs.customer_sql_view(spark, sf001)
    assert spark.sql("SELECT count(*) AS n FROM customers").first()["n"] == view.count()


def test_customer_segmentation_job(spark, sf001):
    rows = {r["model"]: r for r in jobs.customer_segmentation(spark, sf001).collect()}
    assert set(rows) == {"kmeans", "gaussian_mixture"}
    assert 2 <= rows["kmeans"]["k"] <= 6
    for r in rows.values():
        assert r["silhouette"] is None or -1.0 <= r["silhouette"] <= 1.0


def test_preprocess_outputs_read_back(spark, sf001, tmp_path):
    result = jobs.preprocess(invoice_lines(spark, sf001), out_base=str(tmp_path))
    assert_same(result.rfm, duckdb_rows(sf001, profiles.RFM_PROFILE_SQL))
    assert result.features.count() == result.rfm.count()
    back = spark.read.option("header", "true").csv(str(tmp_path / "rfm"))
    assert back.count() == result.rfm.count()
    audit = {r["stage"]: r for r in result.audit.collect()}
    removed = sum(audit[s]["n_removed"] for s in ("after_missing", "after_invalid", "after_duplicates", "after_outliers"))
    assert audit["raw"]["n_rows"] - removed == audit["after_outliers"]["n_rows"]
    exported = profiles.export_features(result.features, str(tmp_path / "features2"))
    assert exported.count() == result.features.count()
    assert result.approx_customers > 0


def test_feature_export_vectors_parse_back(spark, sf001):
    exported = profiles.feature_export(spark, sf001)
    table = profiles.feature_table(spark, sf001)
    a = {(r["customer_id"], r["country"]): r for r in exported.collect()}
    b = {(r["customer_id"], r["country"]): r for r in table.collect()}
    assert set(a) == set(b)
    import json

    for k, r in a.items():
        assert json.loads(r["features"]) == pytest.approx(list(b[k]["features"]), rel=1e-15)
        assert json.loads(r["scaled_features"]) == pytest.approx(list(b[k]["scaled_features"]), rel=1e-15)
        assert r["last_purchase_ts"] == b[k]["last_purchase_ts"]


def test_streaming_rerun_is_idempotent(spark, sf001):
    from basketlens.streaming import rfm_stream

    first = rfm_stream.stream_rfm_profile(spark, sf001)
    a = sorted(map(tuple, first.collect()))
    second = sorted(map(tuple, rfm_stream.stream_rfm_profile(spark, sf001).collect()))
    assert a == second and len(a) > 0
