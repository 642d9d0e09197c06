"""Churn and risk queries over RFM rows of the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import churn as K
from ..operators import features as FT
from ..operators import reports as Q
from ..operators.scores import quintile_scores
from ..schemas import PROFILE_EXPORT
from ..session import output_dir
from ..sources import sinks
from .profiles import RFM_CTES, rfm_rows


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer id among the RFM rows once."""
    return K.distinct_customers(rfm_rows(spark, data_dir, materialize=False))


def churn_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM rows inactive over 90 days with fewer than five invoices."""
    return K.churn_candidates(rfm_rows(spark, data_dir, materialize=False))


def most_inactive_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five churn candidates with the highest recency."""
    return K.most_inactive(rfm_rows(spark, data_dir, materialize=False), 5)


def high_value_churn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn candidates who spent more than 500."""
    return K.high_value_churn_count(rfm_rows(spark, data_dir, materialize=False))


def country_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: rows, lapsed low spenders, mean frequency and spend, lapsed share."""
    return K.country_risk_summary(rfm_rows(spark, data_dir, materialize=False))


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every RFM row labelled High, Medium or Low Risk by rule set A."""
    return K.risk_tiers(rfm_rows(spark, data_dir, materialize=False))


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule set A tier and numeric risk score per RFM row."""
    return K.risk_scores(rfm_rows(spark, data_dir, materialize=False))


def total_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of risk scores over all RFM rows."""
    return K.total_risk(rfm_rows(spark, data_dir, materialize=False))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = rfm_rows(spark, data_dir)
    return K.customer_profiles(K.risk_tiers(rows), FT.calendar_features(rows))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk labels joined to last-purchase calendar parts on the customer id alone."""
    return _profiles(spark, data_dir)


def export_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customer profiles written as a headerless CSV folder and read back."""
    path = output_dir(spark, "risk_profiles", data_dir)
    sinks.write_csv(_profiles(spark, data_dir), path, header=False)
    return sinks.csv_scan(spark, path, PROFILE_EXPORT, header=False)


def country_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with at least five distinct customers: size, means and high-value rows."""
    return Q.country_value_report(rfm_rows(spark, data_dir, materialize=False))


def high_value_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most lapsed customers spending over 500, by rule set B."""
    return Q.high_value_risk_report(rfm_rows(spark, data_dir, materialize=False))


def churn_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All churn candidates, most inactive first."""
    return Q.churn_list(rfm_rows(spark, data_dir, materialize=False))


def country_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country share of churn-candidate rows, highest first."""
    return Q.country_churn_rate(rfm_rows(spark, data_dir, materialize=False))


def top_risk_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country the top three spend ranks among critical and moderate risk rows."""
    return Q.top_risk_per_country(rfm_rows(spark, data_dir, materialize=False))


def country_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn candidates per country and month of last purchase, to see seasonal lapsing."""
    return Q.country_churn_trend(rfm_rows(spark, data_dir))


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 within each country."""
    return quintile_scores(rfm_rows(spark, data_dir))


def country_risk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country with ten or more rows: lapsed high-spender share, means, exact median, variance."""
    return Q.country_risk_stats(rfm_rows(spark, data_dir), exact_median=True)


def country_risk_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As country_risk_stats with the median from a sketch of rank error 1e-4."""
    return Q.country_risk_stats(rfm_rows(spark, data_dir), exact_median=False)


def risk_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every RFM row with all flags and label sets side by side."""
    return Q.risk_rule_labels(rfm_rows(spark, data_dir, materialize=False))


# --- Equivalent SQL (DuckDB dialect) -----------------------------------------------------

RULE_A_SQL = """CASE WHEN recency_days > 90 AND frequency <= 2 AND monetary < 300 THEN 'High Risk'
     WHEN recency_days > 60 AND frequency <= 4 THEN 'Medium Risk' ELSE 'Low Risk' END"""
RULE_B_SQL = """CASE WHEN recency_days > 180 AND frequency < 5 AND monetary > 500 THEN 'Critical Risk'
     WHEN recency_days > 90 AND frequency < 5 AND monetary > 500 THEN 'High Risk'
     WHEN recency_days > 90 AND frequency < 8 THEN 'Moderate Risk' ELSE 'Lower Risk' END"""
RULE_C_SQL = """CASE WHEN recency_days > 90 AND frequency <= 2 AND monetary > 300 THEN 'Critical Risk'
     WHEN recency_days > 60 AND frequency <= 4 THEN 'Moderate Risk' ELSE 'Low Risk' END"""
CHURN_SQL = "recency_days > 90 AND frequency < 5"
RISK_SCORE_SQL = f"""(CASE {RULE_A_SQL} WHEN 'High Risk' THEN 3.0 WHEN 'Medium Risk' THEN 2.0 ELSE 1.0 END
  + recency_days / 30.0 + 1.0 / (frequency + 1.0) + CASE WHEN monetary < 100 THEN 1.5 ELSE 1.0 END)"""


def _half_up(num: str, den: str, cents: bool = False) -> str:
    """Exact half-up rounding of num/den to 2 places for a non-negative integer num.

    With ``cents`` the numerator is already in hundredths.
    """
    mult = "" if cents else "100 * "
    return f"CAST(((2 * {mult}CAST({num} AS HUGEINT) + {den}) // (2 * {den})) AS DOUBLE) / 100"


def _money_mean(col: str) -> str:
    """Exact half-up mean of a 2-decimal money column."""
    return _half_up(f"round(sum(CAST({col} AS DECIMAL(18,2))) * 100)", "count(*)", cents=True)


DISTINCT_CUSTOMERS_SQL = f"WITH {RFM_CTES} SELECT DISTINCT customer_id FROM rfm"

CHURN_CANDIDATES_SQL = f"""
WITH {RFM_CTES}
SELECT customer_id, country, recency_days, frequency, monetary FROM rfm WHERE {CHURN_SQL}
"""

MOST_INACTIVE_CHURNERS_SQL = CHURN_CANDIDATES_SQL + " ORDER BY recency_days DESC, customer_id, country LIMIT 5"

HIGH_VALUE_CHURN_COUNT_SQL = f"""
WITH {RFM_CTES}
SELECT count(*) FILTER (WHERE {CHURN_SQL} AND monetary > 500)::BIGINT AS n_customers FROM rfm
"""

COUNTRY_RISK_SUMMARY_SQL = f"""
WITH {RFM_CTES}
SELECT country, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE recency_days > 90 AND frequency <= 2 AND monetary < 300)::BIGINT AS high_risk,
       avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
       count(*) FILTER (WHERE recency_days > 90 AND frequency <= 2 AND monetary < 300) / count(*) AS high_risk_ratio
FROM rfm GROUP BY country
"""

RISK_TIERS_SQL = f"""
WITH {RFM_CTES}
SELECT customer_id, country, recency_days, frequency, monetary, {RULE_A_SQL} AS risk FROM rfm
"""

RISK_SCORES_SQL = f"""
WITH {RFM_CTES}
SELECT customer_id, country, recency_days, frequency, monetary, {RULE_A_SQL} AS risk,
       {RISK_SCORE_SQL} AS risk_score
FROM rfm
"""

TOTAL_RISK_SCORE_SQL = f"WITH {RFM_CTES} SELECT coalesce(sum({RISK_SCORE_SQL}), 0.0) AS total_risk_score FROM rfm"

CUSTOMER_PROFILES_SQL = f"""
WITH {RFM_CTES}
SELECT a.customer_id, a.recency_days, a.frequency, a.monetary,
       CASE WHEN a.recency_days > 90 AND a.frequency <= 2 AND a.monetary < 300 THEN 'High Risk'
            WHEN a.recency_days > 60 AND a.frequency <= 4 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk,
       CAST(month(timezone('UTC', b.last_purchase_ts)) AS INTEGER) AS purchase_month,
       CAST(hour(timezone('UTC', b.last_purchase_ts)) AS INTEGER) AS purchase_hour,
       CASE WHEN dayofweek(timezone('UTC', b.last_purchase_ts)) + 1 IN (6, 7) THEN 1 ELSE 0 END AS is_weekend
FROM rfm a JOIN rfm b ON a.customer_id = b.customer_id
"""

EXPORT_RISK_PROFILES_SQL = CUSTOMER_PROFILES_SQL

COUNTRY_VALUE_REPORT_SQL = f"""
WITH {RFM_CTES}
SELECT country, count(DISTINCT customer_id)::BIGINT AS total_customers,
       {_half_up("sum(recency_days)", "count(*)")} AS avg_recency,
       {_half_up("sum(frequency)", "count(*)")} AS avg_frequency,
       {_money_mean("monetary")} AS avg_monetary,
       count(*) FILTER (WHERE monetary > 500)::BIGINT AS high_value_customers
FROM rfm GROUP BY country HAVING count(DISTINCT customer_id) >= 5
ORDER BY avg_monetary DESC, avg_frequency DESC, country
"""

HIGH_VALUE_RISK_REPORT_SQL = f"""
WITH {RFM_CTES}
SELECT customer_id, country, recency_days, frequency, monetary, {RULE_B_SQL} AS risk_segment
FROM rfm WHERE monetary > 500
ORDER BY recency_days DESC, monetary DESC, customer_id, country LIMIT 20
"""

CHURN_LIST_SQL = CHURN_CANDIDATES_SQL + " ORDER BY recency_days DESC, customer_id, country"

COUNTRY_CHURN_RATE_SQL = f"""
WITH {RFM_CTES}
SELECT country, count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE {CHURN_SQL})::BIGINT AS churn_customers,
       {_half_up(f"100 * count(*) FILTER (WHERE {CHURN_SQL})", "count(*)")} AS churn_percentage
FROM rfm GROUP BY country ORDER BY churn_percentage DESC, country
"""

TOP_RISK_PER_COUNTRY_SQL = f"""
WITH {RFM_CTES},
labelled AS (SELECT customer_id, country, recency_days, frequency, monetary, {RULE_C_SQL} AS risk_segment FROM rfm),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY country ORDER BY monetary DESC) AS INTEGER) AS rank_in_country
  FROM labelled WHERE risk_segment IN ('Critical Risk', 'Moderate Risk')
)
SELECT * FROM ranked WHERE rank_in_country <= 3 ORDER BY country, rank_in_country, customer_id
"""

_MEDIAN_SQL = """
medians AS (
  SELECT country, min(monetary) FILTER (WHERE cum >= 0.5 * n) AS median_monetary
  FROM (SELECT country, monetary,
               sum(c) OVER (PARTITION BY country ORDER BY monetary) AS cum,
               sum(c) OVER (PARTITION BY country) AS n
        FROM (SELECT country, monetary, count(*) AS c FROM rfm GROUP BY country, monetary))
  GROUP BY country
)"""

COUNTRY_RISK_STATS_SQL = f"""
WITH {RFM_CTES}, {_MEDIAN_SQL},
money AS (SELECT country, recency_days, frequency, CAST(monetary AS DECIMAL(18,2)) AS m FROM rfm),
stats AS (
  SELECT country, count(*)::BIGINT AS total_customers,
         count(*) FILTER (WHERE recency_days > 90 AND frequency <= 2 AND m > 300)::BIGINT AS high_risk_customers,
         {_half_up("100 * count(*) FILTER (WHERE recency_days > 90 AND frequency <= 2 AND m > 300)", "count(*)")}
           AS churn_percentage,
         {_half_up("sum(recency_days)", "count(*)")} AS avg_recency,
         {_half_up("sum(frequency)", "count(*)")} AS avg_frequency,
         {_half_up("sum(m) * 100", "count(*)", cents=True)} AS avg_monetary,
         CAST((2 * 100 * (CAST(count(*) AS HUGEINT) * CAST(sum(m * m) * 10000 AS HUGEINT)
                 - CAST(sum(m) * 100 AS HUGEINT) * CAST(sum(m) * 100 AS HUGEINT))
               + CAST(count(*) AS HUGEINT) * (count(*) - 1) * 10000)
              // (2 * CAST(count(*) AS HUGEINT) * (count(*) - 1) * 10000) AS DOUBLE) / 100
           AS monetary_variance
  FROM money GROUP BY country HAVING count(*) >= 10
)
SELECT s.country, s.total_customers, s.high_risk_customers, s.churn_percentage, s.avg_recency, s.avg_frequency,
       s.avg_monetary, round(md.median_monetary, 2) AS median_monetary, s.monetary_variance
FROM stats s JOIN medians md ON s.country = md.country
ORDER BY churn_percentage DESC, avg_monetary DESC, s.country
"""

RISK_RULE_LABELS_SQL = f"""
WITH {RFM_CTES}
SELECT customer_id, country, recency_days, frequency, monetary,
       CASE WHEN {CHURN_SQL} THEN 1 ELSE 0 END AS churn,
       CASE WHEN recency_days > 90 AND frequency <= 2 AND monetary < 300 THEN 1 ELSE 0 END AS lapsed_low,
       CASE WHEN recency_days > 90 AND frequency <= 2 AND monetary > 300 THEN 1 ELSE 0 END AS lapsed_high,
       {RULE_A_SQL} AS rule_a, {RULE_B_SQL} AS rule_b, {RULE_C_SQL} AS rule_c
FROM rfm
"""

COUNTRY_CHURN_TREND_SQL = f"""
WITH {RFM_CTES}
SELECT country, CAST(date_trunc('month', last_purchase_ts) AS DATE) AS month, count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE {CHURN_SQL})::BIGINT AS churn_customers,
       {_half_up(f"100 * count(*) FILTER (WHERE {CHURN_SQL})", "count(*)")} AS churn_percentage
FROM rfm WHERE last_purchase_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

RFM_QUINTILE_SCORES_SQL = f"""
WITH {RFM_CTES},
scored AS (
  SELECT customer_id, country, recency_days, frequency, monetary,
         CAST(1 + 5 * (rank() OVER (PARTITION BY country ORDER BY recency_days DESC) - 1) // count(*) OVER c AS INTEGER) AS r_score,
         CAST(1 + 5 * (rank() OVER (PARTITION BY country ORDER BY frequency) - 1) // count(*) OVER c AS INTEGER) AS f_score,
         CAST(1 + 5 * (rank() OVER (PARTITION BY country ORDER BY monetary) - 1) // count(*) OVER c AS INTEGER) AS m_score
  FROM rfm WINDOW c AS (PARTITION BY country)
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_cell FROM scored
"""
