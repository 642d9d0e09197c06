"""Whole jobs: preprocessing, the churn report, the SQL reports and segmentation.

Each job reads its tables from a data folder, saves its outputs under the
session's output folder (replacing earlier runs) and returns its main table.
Figures a job reports (stage counts, scores, sizes) are logged and kept on the
returned result objects.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators import churn as K
from ..operators import cleaning as C
from ..operators import features as FT
from ..operators import reports as Q
from ..operators import rfm as R
from ..operators import segmentation as S
from ..schemas import PROFILE_EXPORT
from ..session import output_dir, stage
from ..sources import csv_text, sinks
from ..sources.tables import customer_feed, invoice_lines
from .profiles import RFM_CTES, export_features
from .segmentation import compare_segmentations

log = logging.getLogger(__name__)

AUDIT_SCHEMA = StructType(
    [StructField("stage", StringType()), StructField("n_rows", LongType()), StructField("n_removed", LongType())]
)


@dataclass
class Preprocessed:
    clean: DataFrame
    rfm: DataFrame
    features: DataFrame
    audit: DataFrame
    approx_customers: int


def preprocess(lines: DataFrame, out_base: str | None = None) -> Preprocessed:
    """Raw invoice lines to clean lines, RFM rows and the standardised feature table.

    Stage counts come from one conditional-count pass over the raw lines plus
    counts of the staged and filtered tables, not from a count per step.
    """
    spark = lines.sparkSession
    prepared = C.prepare_lines(lines)
    deduped = stage(C.dedup_rows(prepared), "dedup-lines")
    # The fences are literals pushed into the staged scan, so re-reading the clean lines is cheap.
    clean = C.drop_outliers(deduped, "quantity")
    typed = C.select_rename(C.typed_lines(clean))
    rfm_rows = stage(R.rfm(typed), "rfm")
    features = FT.feature_table(rfm_rows).select(*FT.FEATURE_TABLE_COLUMNS)

    audit = cleaning_audit_from(lines, deduped, clean, rfm_rows, rfm_rows)
    approx = R.approx_customer_count(typed).first()["approx_customers"]
    if out_base:
        sinks.write_csv(clean, f"{out_base}/clean_lines")
        sinks.write_csv(rfm_rows, f"{out_base}/rfm")
        export_features(features, f"{out_base}/features")
        sinks.write_csv(audit, f"{out_base}/cleaning_audit")
        approx_table = spark.createDataFrame([(approx,)], "approx_customers bigint")
        sinks.write_csv(approx_table, f"{out_base}/approx_customers")
    log.info("cleaning audit: %s", [tuple(r) for r in audit.collect()])
    log.info("approximate distinct customers: %s", approx)
    return Preprocessed(clean, rfm_rows, features, audit, approx)


def cleaning_audit_from(raw, deduped, clean, rfm_rows, features) -> DataFrame:
    """Rows kept and removed per cleaning stage, then the RFM and feature table sizes."""
    rows = C.stage_counts(raw, deduped, clean)
    n_rfm = int(rfm_rows.count())
    rows.append(("rfm", n_rfm, None))
    rows.append(("features", n_rfm if features is rfm_rows else int(features.count()), None))
    return raw.sparkSession.createDataFrame(rows, AUDIT_SCHEMA)


def retail_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preprocessing job over the invoice lines; returns the feature table."""
    return preprocess(invoice_lines(spark, data_dir), output_dir(spark, "retail_preprocess", data_dir)).features


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and removed at each cleaning stage, and the RFM and feature table sizes.

    The feature table has one row per RFM row, so its size is the RFM count.
    """
    lines = invoice_lines(spark, data_dir)
    deduped = stage(C.dedup_rows(C.prepare_lines(lines)), "dedup-lines")
    clean = C.drop_outliers(deduped, "quantity")
    rfm_rows = R.rfm(C.select_rename(C.typed_lines(clean)))
    return cleaning_audit_from(lines, deduped, clean, rfm_rows, rfm_rows)


# --- Jobs over the positional customer feed ----------------------------------------------

REQUIRED_FEED_FIELDS = [
    "customer_id", "recency_days", "frequency", "monetary", "purchase_hour", "purchase_month", "is_weekend",
]


def feed_records(feed: DataFrame) -> DataFrame:
    """Feed records with every used field present (not null, not NaN); repeats stay separate."""
    parsed = csv_text.parse_customer_feed(feed)
    ok = None
    for c in REQUIRED_FEED_FIELDS:
        cond = F.col(c).isNotNull()
        if c == "monetary":
            cond = cond & ~F.isnan(c)
        ok = cond if ok is None else ok & cond
    return parsed.where(ok)


@dataclass
class ChurnReport:
    profiles: DataFrame
    high_value_churn: int
    most_inactive: list
    country_summary: DataFrame
    total_risk_score: float


def churn_report(records: DataFrame, out_path: str, summary_path: str | None = None) -> ChurnReport:
    """Churn candidates, country summary, risk tiers and scores, and the profile export.

    The profiles go to ``out_path`` as headerless CSV; the country summary is
    saved to ``summary_path`` (with a header) when given.
    """
    records = stage(records, "feed-records")
    hv = K.high_value_churn_count(records).first()["n_customers"]
    top = [tuple(r) for r in K.most_inactive(records, 5).collect()]
    summary = K.country_risk_summary(records)
    if summary_path:
        sinks.write_csv(summary, summary_path)
    total = K.total_risk(records).first()["total_risk_score"]
    profiles = K.customer_profiles(K.risk_tiers(records), records)
    sinks.write_csv(profiles, out_path, header=False)
    log.info("high-value churn candidates: %s; most inactive: %s; total risk score: %s", hv, top, total)
    back = sinks.csv_scan(records.sparkSession, out_path, PROFILE_EXPORT, header=False)
    return ChurnReport(back, hv, top, summary, total)


def churn_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn job over the customer feed; returns the exported profile rows."""
    records = feed_records(customer_feed(spark, data_dir))
    return churn_report(
        records, output_dir(spark, "feed_risk_profiles", data_dir), output_dir(spark, "feed_country_risk_summary", data_dir)
    ).profiles


def feed_churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures that the churn job reports over the customer feed, as one table."""
    return K.churn_summary(stage(feed_records(customer_feed(spark, data_dir)), "feed-records"))


def current_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per customer of the feed, with risk, score and calendar fields; saved as a table."""
    path = output_dir(spark, "current_customer_profiles", data_dir)
    K.current_profiles(feed_records(customer_feed(spark, data_dir))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_sql_view(spark: SparkSession, data_dir: str, name: str = "customers") -> DataFrame:
    """Register the parsed customer feed as temporary view ``name`` and return the view."""
    return Q.sql_view(stage(csv_text.parse_customer_feed(customer_feed(spark, data_dir)), "feed"), name=name)


REPORT_SUMMARY_SCHEMA = StructType([StructField("report", StringType()), StructField("n_rows", LongType())])


def customer_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feed as view ``customers``, run the six reports over it and save each.

    Returns one row per report with the number of rows it produced.
    """
    view = customer_sql_view(spark, data_dir)
    reports = {
        "country_value_report": Q.country_value_report(view),
        "high_value_risk_report": Q.high_value_risk_report(view),
        "churn_list": Q.churn_list(view),
        "country_churn_rate": Q.country_churn_rate(view),
        "top_risk_per_country": Q.top_risk_per_country(view),
        "country_risk_stats": Q.country_risk_stats(view),
    }
    sizes = []
    for name, df in reports.items():
        path = output_dir(spark, f"sql_reports/{name}", data_dir)
        sinks.write_csv(df, path)
        sizes.append((name, spark.read.options(**sinks.READ_OPTIONS).option("header", "true").csv(path).count()))
    return spark.createDataFrame(sizes, REPORT_SUMMARY_SCHEMA)


def _scaled_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records with recency, frequency and spend, split and scaled; records without an id are test records."""
    records = csv_text.parse_customer_feed(customer_feed(spark, data_dir))
    return stage(S.scale_train_test(S.train_test_split(S.model_input(records))), "feed-scaled")


def feed_segmentation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette per k and all clusters of the segmentation job over the customer feed."""
    _, sweep, predictions, mixture = compare_segmentations(_scaled_feed(spark, data_dir))
    return S.segmentation_scores(sweep, mixture, predictions)


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segmentation job over the customer feed; returns the model comparison."""
    scaled = _scaled_feed(spark, data_dir)
    table, sweep, gmm_pred, model = compare_segmentations(scaled)
    reports = {
        "silhouette_per_k": sweep.scores,
        "kmeans_cluster_sizes": S.cluster_sizes(sweep.predictions),
        "kmeans_cluster_profile": S.cluster_profile(sweep.predictions),
        "mixture_weights": S.gmm_weights(model),
        "mixture_cluster_sizes": S.cluster_sizes(gmm_pred),
        "mixture_cluster_profile": S.cluster_profile(gmm_pred),
        "model_comparison": table,
    }
    for name, df in reports.items():
        path = output_dir(spark, f"feed_segmentation/{name}", data_dir)
        sinks.write_csv(df, path)
        log.info("%s: %s", name, [tuple(r) for r in df.collect()])
    return table


# --- Equivalent SQL (DuckDB dialect) -----------------------------------------------------

CLEANING_AUDIT_SQL = f"""
WITH {RFM_CTES},
counts AS (
  SELECT 1 AS pos, 'raw' AS stage, (SELECT count(*) FROM invoice_lines) AS n
  UNION ALL SELECT 2, 'after_missing', (SELECT count(*) FROM invoice_lines WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 3, 'after_invalid', (SELECT count(*) FROM prepared)
  UNION ALL SELECT 4, 'after_duplicates', (SELECT count(*) FROM deduped)
  UNION ALL SELECT 5, 'after_outliers', (SELECT count(*) FROM clean)
  UNION ALL SELECT 6, 'rfm', (SELECT count(*) FROM rfm)
  UNION ALL SELECT 7, 'features', (SELECT count(*) FROM rfm)
)
SELECT stage, CAST(n AS BIGINT) AS n_rows,
       CASE WHEN pos BETWEEN 2 AND 5 THEN CAST(lag(n) OVER (ORDER BY pos) - n AS BIGINT) END AS n_removed
FROM counts
"""
