"""Customer segmentation with k-means and Gaussian mixtures.

The protocol: filter the model input, split 70/30 by a hash of the customer
id (stable under any partitioning), standardise recency, frequency and
monetary with statistics of the training rows only, fit k-means for k = 2..6
on the training rows and score each on the test rows by squared-Euclidean
silhouette, then fit a Gaussian mixture at the best k and compare.  The same
test rows choose k and report its score, so the reported score is optimistic.

Models and scores come from ``pyspark.ml``, whose silhouette works from sums per
cluster and never pairs points up.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel, KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType
from pyspark.util import inheritable_thread_target

from ..functions.hashing import split_label
from .features import assemble, standard_scale

KEY = ["customer_id", "country"]
RFM_FEATURES = ["recency_days", "frequency", "monetary"]


class SegmentationError(RuntimeError):
    """Raised when no clustering can be scored (for example all test rows in one cluster)."""


def model_input(df: DataFrame, max_monetary: float = 10000) -> DataFrame:
    """Rows with recency, frequency and monetary present (not null, not NaN) and spend below the cap."""
    present = None
    for c in RFM_FEATURES:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        present = ok if present is None else present & ok
    return df.where(present & (F.col("monetary") < max_monetary)).select(*KEY, *RFM_FEATURES)


def train_test_split(
    df: DataFrame, train_fraction: float = 0.7, seed: int = 42, method: str = "hash"
) -> DataFrame:
    """Add ``split``: 'train' or 'test'.

    ``method="hash"`` (default) uses md5 of '<seed>:<customer_id>', so all rows
    of a customer fall on one side and the split is the same under any
    partitioning.  ``method="random"`` is Spark's seeded ``randomSplit``, whose
    result depends on how the input is partitioned.
    """
    if method == "hash":
        return df.withColumn("split", split_label(F.col("customer_id"), train_fraction, seed))
    if method != "random":
        raise ValueError(f"unknown split method {method!r}")
    train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def scale_train_test(split_df: DataFrame, cols: Iterable[str] = RFM_FEATURES) -> DataFrame:
    """Add ``scaled``: standardised features with mean and sample sd of the train rows only."""
    cols = list(cols)
    vec = assemble(split_df, cols, "_raw")
    scaled = standard_scale(vec, "_raw", "scaled", size=len(cols), fit_on=vec.where(F.col("split") == "train"))
    return scaled.drop("_raw")


def _vectors(df: DataFrame, col: str = "scaled") -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col(col)))


def fit_kmeans(train: DataFrame, k: int, seed: int = 42, max_iter: int = 20, tol: float = 1e-4) -> KMeansModel:
    """k-means (Euclidean, k-means|| start) on the ``scaled`` vectors of ``train``."""
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="prediction")
    return km.fit(_vectors(train))


def assign_kmeans(model: KMeansModel, df: DataFrame) -> DataFrame:
    """Add ``prediction``: the index of the nearest centre."""
    out = model.transform(_vectors(df)).drop("features")
    return out.withColumn("prediction", F.col("prediction").cast("int"))


def fit_gmm(train: DataFrame, k: int, seed: int = 42, max_iter: int = 100, tol: float = 0.01) -> GaussianMixtureModel:
    """Gaussian mixture with full covariances on the ``scaled`` vectors of ``train``."""
    gm = GaussianMixture(
        k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
        predictionCol="prediction", probabilityCol="probability",
    )
    return gm.fit(_vectors(train))


def assign_gmm(model: GaussianMixtureModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (most probable component) and ``probability`` (posterior list)."""
    out = model.transform(_vectors(df)).drop("features")
    return out.withColumn("prediction", F.col("prediction").cast("int")).withColumn(
        "probability", vector_to_array(F.col("probability"))
    )


def gmm_weights(model: GaussianMixtureModel) -> DataFrame:
    """One row per component: its mixing weight (k model parameters)."""
    spark = model.gaussiansDF.sparkSession
    schema = StructType([StructField("component", IntegerType()), StructField("weight", DoubleType())])
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(model.weights)], schema)


def silhouette(df: DataFrame, vec: str = "scaled", group: str = "prediction") -> DataFrame:
    """One row: mean silhouette with squared Euclidean distance; null with fewer than two groups.

    Rows without a group are left out.  Groups may have any type; they are numbered for the evaluator.
    """
    rows = df.where(F.col(group).isNotNull())
    names = sorted(r[0] for r in rows.select(group).distinct().collect())  # one per cluster
    score = None
    if len(names) > 1:
        number = F.array_position(F.array(*map(F.lit, names)), F.col(group)).cast("double")
        points = rows.select(array_to_vector(F.col(vec)).alias("features"), number.alias("prediction"))
        score = ClusteringEvaluator(metricName="silhouette", distanceMeasure="squaredEuclidean").evaluate(points)
    return df.sparkSession.createDataFrame([(score,)], "silhouette double")


def cluster_sizes(predictions: DataFrame) -> DataFrame:
    """Rows per cluster, in cluster order."""
    return predictions.groupBy("prediction").agg(F.count(F.lit(1)).alias("count")).orderBy("prediction")


def cluster_profile(predictions: DataFrame) -> DataFrame:
    """Size and unscaled, unrounded mean recency, frequency and spend per cluster."""
    return (
        predictions.groupBy("prediction")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("recency_days").alias("avg_recency"),
            F.avg("frequency").alias("avg_frequency"),
            F.avg("monetary").alias("avg_monetary"),
        )
        .orderBy("prediction")
    )


class KSweep:
    """Result of :func:`select_k`: the score table, the best k, its model and test predictions."""

    def __init__(self, scores: DataFrame, best_k: int, best_score: float, model: KMeansModel, predictions: DataFrame):
        self.scores = scores
        self.best_k = best_k
        self.best_score = best_score
        self.model = model
        self.predictions = predictions


SCORE_SCHEMA = StructType(
    [StructField("k", IntegerType()), StructField("silhouette", DoubleType()), StructField("is_best", BooleanType())]
)


def select_k(scaled: DataFrame, ks: Iterable[int] = range(2, 7), seed: int = 42, parallelism: int = 5) -> KSweep:
    """Fit k-means for each k on the train rows, score on the test rows, keep the best.

    The fits are independent, so up to ``parallelism`` of them run at once from
    separate threads (as ``CrossValidator(parallelism=...)`` does); each is
    seeded, so the result does not depend on the overlap.  The highest
    silhouette wins, the smallest k on ties; a k whose test rows all land in one
    cluster scores null and is skipped.  Raises :class:`SegmentationError` when
    no k can be scored.
    """
    ks = list(ks)
    train = scaled.where(F.col("split") == "train")
    test = scaled.where(F.col("split") == "test")
    train_vec = _vectors(train).select("features").persist()

    def fit_and_score(k: int):
        km = KMeans(k=k, seed=seed, maxIter=20, tol=1e-4, featuresCol="features", predictionCol="prediction")
        model = km.fit(train_vec)
        preds = assign_kmeans(model, test)
        return k, silhouette(preds).first()["silhouette"], model, preds

    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(ks)))) as pool:
            results = list(pool.map(inheritable_thread_target(scaled.sparkSession)(fit_and_score), ks))
    finally:
        train_vec.unpersist()
    scored = [r for r in results if r[1] is not None]
    if not scored:
        raise SegmentationError("no k could be scored: every clustering put all test rows in one cluster")
    best = max(scored, key=lambda r: (r[1], -r[0]))
    spark = scaled.sparkSession
    table = spark.createDataFrame([(k, s, k == best[0]) for k, s, _, _ in results], SCORE_SCHEMA)
    return KSweep(table, best[0], best[1], best[2], best[3])


def segmentation_scores(sweep: KSweep, mixture: GaussianMixtureModel, mixture_predictions: DataFrame) -> DataFrame:
    """Scores of a k sweep and every cluster of its best model and of the mixture, as one table.

    Section ``sweep`` has the silhouette per k; ``kmeans`` and ``gaussian_mixture`` have one
    row per cluster with its test rows and their means, also for clusters without test rows.
    """
    k = F.lit(sweep.best_k)
    numbers = mixture_predictions.sparkSession.range(sweep.best_k).select(F.col("id").cast("int").alias("prediction"))

    def clusters(section: str, predictions: DataFrame) -> DataFrame:
        rows = numbers.join(cluster_profile(predictions), "prediction", "left").fillna(0, "customers")
        return rows.select(F.lit(section).alias("section"), k.alias("k"), *rows.columns)

    weights = gmm_weights(mixture).withColumnRenamed("component", "prediction")
    tables = [
        sweep.scores.select(F.lit("sweep").alias("section"), "k", "silhouette", "is_best"),
        clusters("kmeans", sweep.predictions),
        clusters("gaussian_mixture", mixture_predictions).join(weights, "prediction"),
    ]
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table, allowMissingColumns=True)
    return out.select(
        "section", "k", "silhouette", "is_best", "prediction", "customers", "avg_recency", "avg_frequency", "avg_monetary", "weight"
    )


COMPARE_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("k", IntegerType()),
        StructField("silhouette", DoubleType()),
        StructField("winner", BooleanType()),
    ]
)


def compare_models(kmeans_score: float, gmm_score: float | None, k: int, spark) -> DataFrame:
    """Two rows, k-means and Gaussian mixture; the strictly higher silhouette wins."""
    km_win = gmm_score is None or (kmeans_score is not None and kmeans_score > gmm_score)
    gm_win = gmm_score is not None and (kmeans_score is None or gmm_score > kmeans_score)
    rows = [("kmeans", k, kmeans_score, bool(km_win)), ("gaussian_mixture", k, gmm_score, bool(gm_win))]
    return spark.createDataFrame(rows, COMPARE_SCHEMA)
