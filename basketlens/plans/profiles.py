"""Queries over RFM profiles and the feature table built from invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as C
from ..operators import features as FT
from ..operators import rfm as R
from ..schemas import FEATURE_EXPORT, RFM
from ..session import output_dir, stage
from ..sources import sinks
from ..sources.tables import invoice_lines
from .cleaning import CLEAN_LINES_CTES


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with an invoice time, projected to the RFM columns."""
    return C.select_rename(C.typed_lines(C.clean_lines(invoice_lines(spark, data_dir))))


def rfm_rows(spark: SparkSession, data_dir: str, materialize: bool = True) -> DataFrame:
    """RFM rows of the clean lines; staged once when several passes read them."""
    rows = R.rfm(typed_lines(spark, data_dir))
    return stage(rows, "rfm") if materialize else rows


def reference_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-of time for recency: the latest clean invoice time."""
    return R.reference_time(typed_lines(spark, data_dir))


def rfm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM rows per customer and country, also saved as a CSV folder with a header."""
    rows = rfm_rows(spark, data_dir)
    sinks.write_csv(rows, output_dir(spark, "rfm", data_dir))
    return rows


def approx_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers (5% relative standard deviation) in the typed lines."""
    return R.approx_customer_count(typed_lines(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar parts of each RFM row's last purchase."""
    cal = FT.calendar_features(rfm_rows(spark, data_dir, materialize=False))
    return cal.select(
        "customer_id", "country", "purchase_date", "purchase_hour", "purchase_month", "day_of_week", "is_weekend"
    )


def country_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each RFM row's country coded by falling frequency."""
    return FT.index_country(rfm_rows(spark, data_dir)).select("customer_id", "country", "country_index")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = rfm_rows(spark, data_dir)
    return FT.assemble(FT.index_country(FT.calendar_features(rows)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-element feature vector per RFM row."""
    return _features(spark, data_dir).select("customer_id", "country", "features")


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors standardised to mean 0 and unit sample deviation per element."""
    return FT.standard_scale(_features(spark, data_dir)).select("customer_id", "country", "scaled_features")


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each feature element."""
    stats = FT.scaling_stats(_features(spark, data_dir))
    names = F.array(*[F.lit(n) for n in FT.FEATURE_COLUMNS])
    return stats.select(
        F.col("position").cast("int"), F.element_at(names, F.col("position") + 1).alias("name"), "mean", "stddev"
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table: RFM, calendar parts, country code and both vectors."""
    return FT.feature_table(rfm_rows(spark, data_dir)).select(*FT.FEATURE_TABLE_COLUMNS)


def export_features(table: DataFrame, path: str) -> DataFrame:
    """Write the feature table as CSV (vectors as JSON arrays) and read it back."""
    out = table.select(
        *[c for c in FT.FEATURE_TABLE_COLUMNS if c not in ("features", "scaled_features")],
        F.to_json("features").alias("features"),
        F.to_json("scaled_features").alias("scaled_features"),
    )
    sinks.write_csv(out, path)
    return sinks.csv_scan(table.sparkSession, path, FEATURE_EXPORT)


def feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written as a thirteen-column CSV folder, read back."""
    return export_features(feature_table(spark, data_dir), output_dir(spark, "features", data_dir))


def export_rfm_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM rows written as a CSV folder with a header and read back."""
    path = output_dir(spark, "rfm_export", data_dir)
    sinks.write_csv(rfm_rows(spark, data_dir), path)
    return sinks.csv_scan(spark, path, RFM)


# --- Equivalent SQL (DuckDB dialect) -----------------------------------------------------

# UTC calendar date of a TIMESTAMPTZ value.
RFM_CTES = f"""
{CLEAN_LINES_CTES},
as_of AS (SELECT max(invoice_ts) AS as_of_ts FROM typed),
rfm AS (
  SELECT customer_id, country,
         CAST(date_diff('day', CAST(timezone('UTC', max(invoice_ts)) AS DATE),
                        CAST(timezone('UTC', any_value(as_of_ts)) AS DATE)) AS INTEGER) AS recency_days,
         count(DISTINCT invoice_no)::BIGINT AS frequency,
         CAST(round(sum(quantity * CAST(unit_price AS DECIMAL(18,6))), 2) AS DOUBLE) AS monetary,
         max(invoice_ts) AS last_purchase_ts
  FROM typed, as_of
  GROUP BY customer_id, country
)
"""

REFERENCE_TIME_SQL = f"WITH {CLEAN_LINES_CTES} SELECT max(invoice_ts) AS as_of_ts FROM typed"

RFM_PROFILE_SQL = f"WITH {RFM_CTES} SELECT * FROM rfm"

EXPORT_RFM_CSV_SQL = RFM_PROFILE_SQL

CALENDAR_FEATURES_SQL = f"""
WITH {RFM_CTES}
SELECT customer_id, country,
       CAST(timezone('UTC', last_purchase_ts) AS DATE) AS purchase_date,
       CAST(hour(timezone('UTC', last_purchase_ts)) AS INTEGER) AS purchase_hour,
       CAST(month(timezone('UTC', last_purchase_ts)) AS INTEGER) AS purchase_month,
       CAST(dayofweek(timezone('UTC', last_purchase_ts)) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(timezone('UTC', last_purchase_ts)) + 1 IN (6, 7) THEN 1 ELSE 0 END AS is_weekend
FROM rfm
"""

COUNTRY_INDEX_SQL = f"""
WITH {RFM_CTES},
ranked AS (
  SELECT country, CAST(row_number() OVER (ORDER BY count(*) DESC, country) - 1 AS DOUBLE) AS idx
  FROM rfm WHERE country IS NOT NULL GROUP BY country
)
SELECT r.customer_id, r.country,
       coalesce(k.idx, CAST((SELECT count(*) FROM ranked) AS DOUBLE)) AS country_index
FROM rfm r LEFT JOIN ranked k ON r.country = k.country
"""

FEATURES_CTES = f"""
{RFM_CTES},
ranked AS (
  SELECT country, CAST(row_number() OVER (ORDER BY count(*) DESC, country) - 1 AS DOUBLE) AS idx
  FROM rfm WHERE country IS NOT NULL GROUP BY country
),
feat AS (
  SELECT r.customer_id, r.country,
         [CAST(r.recency_days AS DOUBLE), CAST(r.frequency AS DOUBLE), r.monetary,
          CAST(hour(timezone('UTC', r.last_purchase_ts)) AS DOUBLE),
          CAST(month(timezone('UTC', r.last_purchase_ts)) AS DOUBLE),
          CASE WHEN dayofweek(timezone('UTC', r.last_purchase_ts)) + 1 IN (6, 7) THEN 1.0 ELSE 0.0 END,
          coalesce(k.idx, CAST((SELECT count(*) FROM ranked) AS DOUBLE))] AS features
  FROM rfm r LEFT JOIN ranked k ON r.country = k.country
),
stats AS (
  SELECT i, avg(features[i]) AS mean, stddev_samp(features[i]) AS sd
  FROM feat, range(1, 8) t(i) GROUP BY i
)
"""

ASSEMBLE_FEATURES_SQL = f"WITH {FEATURES_CTES} SELECT customer_id, country, features FROM feat"

STANDARD_SCALE_FEATURES_SQL = f"""
WITH {FEATURES_CTES},
scaled AS (
  SELECT f.customer_id, f.country, s.i,
         CASE WHEN coalesce(s.sd, 0) = 0 THEN 0.0 ELSE (f.features[s.i] - s.mean) / s.sd END AS v
  FROM feat f, stats s
)
SELECT customer_id, country, list(v ORDER BY i) AS scaled_features FROM scaled GROUP BY customer_id, country
"""

FEATURE_SCALING_STATS_SQL = f"""
WITH {FEATURES_CTES}
SELECT CAST(i - 1 AS INTEGER) AS position,
       ['recency_days', 'frequency', 'monetary', 'purchase_hour', 'purchase_month', 'is_weekend',
        'country_index'][i] AS name,
       mean, sd AS stddev
FROM stats
"""
