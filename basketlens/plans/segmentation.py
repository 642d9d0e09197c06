"""Segmentation queries over the RFM rows of the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators import segmentation as S
from ..session import output_dir, stage
from .profiles import RFM_CTES, rfm_rows

KEY = ["customer_id", "country"]


def _model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.model_input(rfm_rows(spark, data_dir))


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input with split and train-fitted scaled vectors, staged for the many fits that read it."""
    scaled = S.scale_train_test(S.train_test_split(_model_input(spark, data_dir)))
    return stage(scaled, "scaled")


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM rows fit for clustering, keyed by customer and country."""
    return _model_input(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split of the model input by a hash of the customer id."""
    return S.train_test_split(_model_input(spark, data_dir)).select(*KEY, "split")


def scale_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend standardised with train statistics, for both sides."""
    return S.scale_train_test(S.train_test_split(_model_input(spark, data_dir))).select(*KEY, "split", "scaled")


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """k-means (k = 2) fitted on train rows; each test row's nearest centre."""
    scaled = _scaled(spark, data_dir)
    model = S.fit_kmeans(scaled.where(F.col("split") == "train"), k)
    return S.assign_kmeans(model, scaled.where(F.col("split") == "test")).select(*KEY, "prediction")


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the scaled test rows grouped by their rule set A risk tier."""
    test = _scaled(spark, data_dir).where(F.col("split") == "test")
    return S.silhouette(test.withColumn("risk", rules.label(rules.RULE_SET_A)), group="risk")


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette per k = 2..6 and the best k."""
    return S.select_k(_scaled(spark, data_dir)).scores


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per cluster of the best k-means model."""
    return S.cluster_sizes(S.select_k(_scaled(spark, data_dir)).predictions)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean unscaled recency, frequency and spend per best k-means cluster."""
    return S.cluster_profile(S.select_k(_scaled(spark, data_dir)).predictions)


def _gmm(spark: SparkSession, data_dir: str):
    scaled = _scaled(spark, data_dir)
    sweep = S.select_k(scaled)
    model = S.fit_gmm(scaled.where(F.col("split") == "train"), sweep.best_k)
    return scaled, sweep, model


def gmm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian mixture at the best k: each test row's component and posterior probabilities."""
    scaled, _, model = _gmm(spark, data_dir)
    return S.assign_gmm(model, scaled.where(F.col("split") == "test")).select(*KEY, "prediction", "probability")


def gmm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixing weights of the Gaussian mixture at the best k."""
    _, _, model = _gmm(spark, data_dir)
    return S.gmm_weights(model)


def gmm_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per component of the mixture fitted at the best k."""
    scaled, _, model = _gmm(spark, data_dir)
    return S.cluster_sizes(S.assign_gmm(model, scaled.where(F.col("split") == "test")))


def gmm_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean unscaled recency, frequency and spend per mixture component on the test rows."""
    scaled, _, model = _gmm(spark, data_dir)
    return S.cluster_profile(S.assign_gmm(model, scaled.where(F.col("split") == "test")))


def compare_segmentations(scaled: DataFrame) -> tuple[DataFrame, S.KSweep, DataFrame, object]:
    """Sweep k-means, fit the mixture at the best k, score both on the test rows."""
    sweep = S.select_k(scaled)
    model = S.fit_gmm(scaled.where(F.col("split") == "train"), sweep.best_k)
    gmm_pred = S.assign_gmm(model, scaled.where(F.col("split") == "test"))
    gmm_score = S.silhouette(gmm_pred).first()["silhouette"]
    table = S.compare_models(sweep.best_score, gmm_score, sweep.best_k, scaled.sparkSession)
    return table, sweep, gmm_pred, model


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best k-means against the Gaussian mixture by test silhouette, with the winner."""
    return compare_segmentations(_scaled(spark, data_dir))[0]


def customer_segment_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model-input row, train and test, with its best k-means segment; saved as a table."""
    scaled = _scaled(spark, data_dir)
    sweep = S.select_k(scaled)
    out = S.assign_kmeans(sweep.model, scaled).select(*KEY, "split", "prediction")
    path = output_dir(spark, "segment_assignments", data_dir)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- Equivalent SQL (DuckDB dialect) -----------------------------------------------------

MODEL_INPUT_CTES = f"""
{RFM_CTES},
model_input AS (
  SELECT customer_id, country, recency_days, frequency, monetary FROM rfm
  WHERE recency_days IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL
    AND NOT isnan(monetary) AND monetary < 10000
)
"""

MODEL_INPUT_SQL = f"WITH {MODEL_INPUT_CTES} SELECT * FROM model_input"

TRAIN_TEST_SPLIT_SQL = f"""
WITH {MODEL_INPUT_CTES}
SELECT customer_id, country,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT)
                 < 0.7 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM model_input
"""
