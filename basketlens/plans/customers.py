"""Queries on how customers behave over time, and what they will do next, from the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import forecasts, loyalty
from ..operators.cleaning import dated_lines
from ..session import Staging, saved
from .cleaning import CLEAN_LINES_CTES
from .profiles import typed_lines


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in every later month."""
    return loyalty.cohort_retention(typed_lines(spark, data_dir))


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new customers who have not bought again after each number of days."""
    return loyalty.repurchase_survival(typed_lines(spark, data_dir))


def risk_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who move between risk tiers from each month's end to the next."""
    return loyalty.tier_migration(typed_lines(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a customer buys nothing for 90 days, beside what happened in the last 90.

    Saves the scored customers (``churn_prediction``), the errors on the test customers
    (``churn_quality``), and the probability of every customer from today on (``churn_today``).
    """
    with Staging(spark, "churn") as staging:
        aged = staging.add(forecasts.with_age(typed_lines(spark, data_dir)), "lines")
        examples = staging.add(forecasts.churn_examples(aged), "examples")
        model = forecasts.fit_churn(examples)
        scored = saved(forecasts.churn_probability(model, examples), "churn_prediction", data_dir)
        saved(forecasts.churn_quality(scored), "churn_quality", data_dir)
        saved(forecasts.churn_probability(model, forecasts.churn_inputs(aged)), "churn_today", data_dir)
    return scored.select("customer_id", "split", "recency_days", "frequency", "monetary", "churned", "probability")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase days and spend expected of every customer in 90 days, beside those of the last 90.

    Saves this table (``lifetime_value``), its errors (``lifetime_value_quality``), and what is
    expected from today on (``lifetime_value_today``).
    """
    with Staging(spark, "value") as staging:
        aged = staging.add(forecasts.with_age(typed_lines(spark, data_dir)), "lines")
        aged = forecasts.finite_prices(dated_lines(aged))
        examples = staging.add(forecasts.value_examples(aged), "examples")
        model = forecasts.PurchaseModel(examples)
        scored = saved(model.expected(examples), "lifetime_value", data_dir)
        saved(forecasts.value_quality(scored), "lifetime_value_quality", data_dir)
        saved(model.expected(forecasts.purchase_days(aged)), "lifetime_value_today", data_dir)
    return scored.select(
        "customer_id", "purchase_days", "first_age", "last_age", "monetary", "expected_days", "expected_value", "actual_days", "actual_value"
    )


# --- Equivalent SQL (DuckDB dialect) -----------------------------------------------------

DATED_CTES = f"""
{CLEAN_LINES_CTES},
dated AS (
  SELECT *, CAST(timezone('UTC', invoice_ts) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', invoice_ts)) AS DATE) AS month
  FROM typed WHERE epoch_us(invoice_ts) <> 0
)
"""

COHORT_RETENTION_SQL = f"""
WITH {DATED_CTES},
active AS (SELECT DISTINCT customer_id, month FROM dated),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_size,
         unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM dated)) + 1)) AS months_since
  FROM sizes
),
counts AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS n
  FROM active JOIN cohorts USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_size, coalesce(n, 0) AS active_customers,
       coalesce(n, 0) / cohort_size AS retention
FROM grid LEFT JOIN counts USING (cohort_month, months_since)
"""

REPURCHASE_SURVIVAL_SQL = f"""
WITH {DATED_CTES},
days AS (SELECT DISTINCT customer_id, day FROM dated),
waits AS (
  SELECT customer_id, count(*) > 1 AS again,
         coalesce(list_sort(list(day))[2], (SELECT max(day) FROM dated)) - min(day) AS days
  FROM days GROUP BY customer_id
),
counts AS (SELECT days, count(*) FILTER (WHERE again) AS bought_again, count(*) FILTER (WHERE NOT again) AS still_waiting FROM waits GROUP BY days),
risk AS (SELECT *, sum(bought_again + still_waiting) OVER (ORDER BY days DESC) AS at_risk FROM counts)
SELECT CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, bought_again, still_waiting,
       product(1 - bought_again / at_risk) OVER (ORDER BY days) AS share_waiting
FROM risk
"""

# Every month's snapshot is computed from all lines up to its end.
RISK_TIER_MIGRATION_SQL = f"""
WITH {DATED_CTES},
months AS (
  SELECT CAST(unnest(range((SELECT min(month) FROM dated), (SELECT max(month) FROM dated) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month
),
state AS (
  SELECT m.month, customer_id, country, last_day(m.month) - max(day) AS r, count(DISTINCT invoice_no) AS f,
         CAST(round(sum(quantity * CAST(unit_price AS DECIMAL(18,6))), 2) AS DOUBLE) AS spend
  FROM months m JOIN dated d ON d.month <= m.month GROUP BY m.month, customer_id, country
),
tiers AS (
  SELECT month, customer_id, country,
         CASE WHEN r > 90 AND f <= 2 AND spend < 300 THEN 'High Risk' WHEN r > 60 AND f <= 4 THEN 'Medium Risk' ELSE 'Low Risk' END AS tier
  FROM state
)
SELECT t.month, coalesce(b.tier, 'New') AS from_tier, t.tier AS to_tier, count(*) AS customers
FROM tiers t LEFT JOIN tiers b
  ON b.month = t.month - INTERVAL 1 MONTH AND b.customer_id = t.customer_id AND b.country IS NOT DISTINCT FROM t.country
GROUP BY ALL
"""
