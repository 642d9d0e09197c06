"""What customers will do next: who stops buying, and how often and for how much the others buy.

Models learn from history that ends ``DAYS`` days before the latest line, and what happened
since then shows how good they are.  The same model then looks ahead from the latest line.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import split_label
from ..functions.numeric import finite
from ..functions.timeparts import days_between
from .rfm import customer_totals, invoice_totals, rounded_spend

#: Length of the period to look ahead.
DAYS = 90


def with_age(typed: DataFrame) -> DataFrame:
    """Lines with ``age``, the UTC calendar days from their date to that of the latest line."""
    return typed.withColumn("age", days_between(typed.agg(F.max("invoice_ts")).scalar(), F.col("invoice_ts")))


# --- Churn ---------------------------------------------------------------------------------

CHURN_INPUTS = ["recency_days", "first_days", "frequency", "monetary"]


def churn_inputs(aged: DataFrame, days_ago: int = 0) -> DataFrame:
    """One row per customer as of ``days_ago`` days before the latest line, from older lines only.

    ``recency_days`` and ``first_days`` are the days since the last and the first purchase,
    ``frequency`` counts invoices.  Customers whose spend is not a number are left out.
    """
    known = aged.where(F.col("age") > days_ago) if days_ago else aged
    ages = known.groupBy("customer_id").agg(F.min("age").alias("last"), F.max("age").alias("first"))
    # The country plays no part, so that one customer has one row.
    sums = customer_totals(invoice_totals(known.withColumn("country", F.lit("")))).select("customer_id", "frequency", rounded_spend().alias("monetary"))
    rows = ages.join(sums, "customer_id").where(~F.isnan("monetary"))
    return rows.select("customer_id", (F.col("last") - days_ago).alias("recency_days"), (F.col("first") - days_ago).alias("first_days"), "frequency", "monetary")


def churn_examples(aged: DataFrame, days: int = DAYS) -> DataFrame:
    """Inputs as of ``days`` days ago with ``churned``, 1 for customers without a line since, and ``split``."""
    since = aged.where(F.col("age") <= days).select("customer_id", F.lit(0).alias("returned")).distinct()
    rows = churn_inputs(aged, days).join(since, "customer_id", "left")
    return rows.withColumn("churned", F.coalesce("returned", F.lit(1))).drop("returned").withColumn("split", split_label(F.col("customer_id")))


def _churn_features(rows: DataFrame) -> DataFrame:
    """Logarithms of the inputs, and of recency measured in the customer's usual time between invoices."""
    log = lambda c: F.log1p(F.least(F.greatest(c, F.lit(0.0)), F.lit(1e15)))
    usual = (F.col("first_days") - F.col("recency_days")) / F.greatest(F.col("frequency") - 1, F.lit(1)) + 1
    return rows.withColumn("features", array_to_vector(F.array(*(log(F.col(c).cast("double")) for c in CHURN_INPUTS), log(F.col("recency_days") / usual))))


def fit_churn(examples: DataFrame) -> LogisticRegressionModel | None:
    """Logistic regression on the rows of split ``train``; None without any."""
    train = _churn_features(examples.where("split = 'train'")).select("features", F.col("churned").cast("double").alias("label"))
    return LogisticRegression(regParam=1e-4).fit(train) if not train.isEmpty() else None


def churn_probability(model: LogisticRegressionModel | None, rows: DataFrame) -> DataFrame:
    """Add ``probability`` that a customer buys nothing in the period ahead; one half without a model."""
    if model is None:
        return rows.withColumn("probability", F.lit(0.5))
    scored = model.transform(_churn_features(rows)).withColumn("probability", vector_to_array("probability"))
    return scored.withColumn("probability", F.element_at("probability", -1)).select(*rows.columns, "probability")


def churn_quality(scored: DataFrame) -> DataFrame:
    """One row on the test customers: squared error of the probabilities, and of the train rows' churned share."""
    share = scored.where("split = 'train'").agg(F.avg("churned")).scalar()
    error = lambda p: F.avg((p - F.col("churned")) ** 2)
    return scored.where("split = 'test'").agg(
        F.count("*").alias("customers"), F.avg("churned").alias("churned_share"), error(F.col("probability")).alias("squared_error"), error(share).alias("squared_error_of_share")
    )


# --- Purchases and spend ahead ---------------------------------------------------------------

#: Days per step when customers are counted for the fit.
STEP = 14


def purchase_days(aged: DataFrame, days_ago: int = 0) -> DataFrame:
    """Per customer: days with purchases, age of the first and last one, spend, as of ``days_ago`` days ago.

    ``squares`` sums the squares of the spend per day.
    """
    known = aged.where(F.col("age") > days_ago) if days_ago else aged
    daily = known.groupBy("customer_id", "age").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("value"))
    return daily.groupBy("customer_id").agg(
        F.count("*").alias("purchase_days"), (F.max("age") - days_ago).alias("first_age"), (F.min("age") - days_ago).alias("last_age"),
        F.sum("value").alias("monetary"), F.sum(F.col("value") ** 2).alias("squares"),
    )


class PurchaseModel:
    """Customers buy at a steady daily rate until they leave for good, which nobody sees.

    Rates of buying and leaving differ between customers.  They come from a grid of
    classes whose shares maximise the likelihood of all histories, found by expectation
    maximisation over counts of customers with like histories.  Their number is bounded by
    the calendar, not by the number of customers.
    """

    def __init__(self, history: DataFrame, steps: int = 60):
        rate = np.geomspace(1 / 2000, 0.9, 16)
        leave = np.concatenate([[1e-6], np.geomspace(1 / 2000, 0.2, 9)])
        self.rate, self.leave = (g.ravel() for g in np.meshgrid(rate, leave))
        self.share = np.full(len(self.rate), 1 / len(self.rate))
        step = lambda c: F.floor(F.col(c) / STEP)
        # Purchases are counted exactly up to 16 and in steps of a quarter of their number beyond.
        again = F.col("purchase_days") - 1
        coarse = F.when(again <= 16, again).otherwise(F.round(F.exp(F.round(F.log(again.cast("double")) * 4) / 4)))
        counts = history.groupBy(coarse.cast("double").alias("x"), step("first_age").alias("first"), step("last_age").alias("last")).count().collect()
        if counts:
            x, first, last, n = np.array([tuple(r) for r in counts], float).T
            first, last = (first + 0.5) * STEP, (last + 0.5) * STEP
            likely = self._likelihood(x[:, None], (first - last)[:, None], last[:, None])
            for _ in range(steps):
                own = likely * self.share
                self.share = (own / own.sum(1, keepdims=True) * n[:, None]).sum(0) / n.sum()
        self._fit_spend(history)

    def _likelihood(self, x: np.ndarray, active: np.ndarray, silent: np.ndarray) -> np.ndarray:
        both = self.rate + self.leave
        # Dividing by the best steady rate keeps the numbers in range for frequent buyers.
        best = np.where(x > 0, x * (np.log(np.maximum(x, 1)) - np.log(np.maximum(active, 1)) - 1), 0)
        return np.exp(x * np.log(self.rate) - both * active - best) * (self.leave + self.rate * np.exp(-both * silent)) / both

    def _fit_spend(self, history: DataFrame) -> None:
        """Mean spend per day, and how many days of a customer's own weigh as much as it."""
        n, value = F.col("purchase_days"), F.col("monetary")
        total = history.agg(
            F.count("*").alias("customers"), F.sum(n).alias("days"), F.sum(n - 1).alias("free"), F.sum(value / n).alias("means"), F.sum((value / n) ** 2).alias("square_means"),
            F.sum(F.greatest(F.col("squares") - value**2 / n, F.lit(0.0))).alias("inside"), F.sum(1 / n).alias("inverse"),
        ).first()
        self.mean, self.weight = 0.0, 1.0
        if total.customers:
            self.mean = total.means / total.customers
            within = total.inside / max(total.free, 1)
            between = total.square_means / total.customers - self.mean**2 - within * total.inverse / total.customers
            self.weight = min(within / between, 100.0) if between > 0 else 100.0

    def expected(self, rows: DataFrame, days: int = DAYS) -> DataFrame:
        """Add ``expected_days`` with purchases and ``expected_value`` of the next ``days`` days."""
        x, silent = (F.col("purchase_days") - 1).cast("double"), F.col("last_age").cast("double")
        active = (F.col("first_age") - F.col("last_age")).cast("double")
        best = F.when(x > 0, x * (F.log(x) - F.log(F.greatest(active, F.lit(1.0))) - 1)).otherwise(0.0)
        ahead = self.rate / self.leave * -np.expm1(-self.leave * days)
        classes = [F.struct(*(F.lit(float(v)).alias(k) for k, v in zip("rlsa", row))) for row in zip(self.rate, self.leave, self.share, ahead) if row[2] > 1e-9]

        def add(total: Column, c: Column) -> Column:
            both = c.r + c.l
            common = c.s * F.exp(x * F.log(c.r) - both * active - best) / both
            here = common * c.r * F.exp(-both * silent)
            return F.struct((total.all + common * c.l + here).alias("all"), (total.ahead + here * c.a).alias("ahead"))

        start = F.struct(F.lit(0.0).alias("all"), F.lit(0.0).alias("ahead"))
        sums = rows.withColumn("sums", F.aggregate(F.array(*classes), start, add))
        days_ahead = F.when(F.col("sums.all") > 0, F.col("sums.ahead") / F.col("sums.all")).otherwise(0.0)
        spend = (F.col("monetary") + self.weight * self.mean) / (F.col("purchase_days") + self.weight)
        out = sums.withColumn("expected_days", F.least(days_ahead, F.lit(float(days))))
        return out.withColumn("expected_value", F.greatest(F.col("expected_days") * spend, F.lit(0.0))).drop("sums")


def value_examples(aged: DataFrame, days: int = DAYS) -> DataFrame:
    """Histories as of ``days`` days ago with the days and value of purchases since."""
    since = purchase_days(aged.where(F.col("age") <= days)).select("customer_id", F.col("purchase_days").alias("actual_days"), F.col("monetary").alias("actual_value"))
    return purchase_days(aged, days).join(since, "customer_id", "left").na.fill({"actual_days": 0, "actual_value": 0.0})


def value_quality(scored: DataFrame) -> DataFrame:
    """One row: squared errors of both estimates, and of their own means used for everyone."""
    def errors(name: str) -> list[Column]:
        mean = scored.agg(F.avg(f"expected_{name}")).scalar()
        error = lambda guess: F.avg((guess - F.col(f"actual_{name}")) ** 2)
        return [error(F.col(f"expected_{name}")).alias(f"{name}_squared_error"), error(mean).alias(f"{name}_squared_error_of_mean")]

    return scored.agg(F.count("*").alias("customers"), *errors("days"), *errors("value"))


def finite_prices(typed: DataFrame) -> DataFrame:
    return typed.where(finite(F.col("unit_price")))
