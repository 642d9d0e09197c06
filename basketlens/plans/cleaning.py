"""Queries over the cleaning stage of invoice lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning as C
from ..session import output_dir, stage
from ..sources import sinks
from ..sources.tables import invoice_lines
from ..schemas import INVOICE_LINES

log = logging.getLogger(__name__)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the raw lines and how many miss a description or a customer id."""
    return C.null_profile(invoice_lines(spark, data_dir))


def fill_missing_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line, with a missing description replaced by 'Unknown'."""
    return C.fill_missing(invoice_lines(spark, data_dir))


def drop_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that carry a customer id."""
    return C.drop_missing(invoice_lines(spark, data_dir))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with positive quantity and positive unit price."""
    return C.valid_lines(invoice_lines(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows among the filled, identified, valid lines."""
    return C.duplicate_count(C.prepare_lines(invoice_lines(spark, data_dir)))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with exact whole-row duplicates reduced to one."""
    return C.dedup_rows(invoice_lines(spark, data_dir))


def quantity_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 1.5 IQR fences of quantity over the deduplicated valid lines.

    The deduplicated quantities are staged once; the sketch and counting
    passes then read that single column instead of repeating the dedup.
    """
    deduped = stage(C.dedup_rows(C.prepare_lines(invoice_lines(spark, data_dir))).select("quantity"), "dedup-quantity")
    return C.iqr_bounds(deduped, "quantity", exact=True)


def quantity_iqr_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles (rank error 0.01) and fences of quantity over the deduplicated valid lines."""
    deduped = C.dedup_rows(C.prepare_lines(invoice_lines(spark, data_dir)))
    return C.iqr_bounds(deduped, "quantity", exact=False, relative_error=0.01)


def quantity_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines within the exact 1.5 IQR quantity fences of the raw table itself."""
    return C.drop_outliers(invoice_lines(spark, data_dir), "quantity")


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned lines, saved as a CSV folder with a header, with the rows left after each step.

    The stage counts are logged and saved beside the lines (``clean_lines_counts``).
    """
    lines = invoice_lines(spark, data_dir)
    deduped = stage(C.dedup_rows(C.prepare_lines(lines)), "dedup-lines")
    clean = C.drop_outliers(deduped, "quantity")
    sinks.write_csv(clean, output_dir(spark, "clean_lines", data_dir))
    counts = C.stage_counts(lines, deduped, clean)
    log.info("cleaning stage counts: %s", counts)
    sinks.write_csv(spark.createDataFrame(counts, C.STAGE_COUNT_SCHEMA), output_dir(spark, "clean_lines_counts", data_dir))
    return clean


def select_rename_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines projected to the six columns RFM needs."""
    return C.select_rename(C.clean_lines(invoice_lines(spark, data_dir)))


def export_clean_lines_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines written as a CSV folder and read back with the nine-column schema."""
    clean = C.clean_lines(invoice_lines(spark, data_dir))
    path = output_dir(spark, "clean_lines_export", data_dir)
    sinks.write_csv(clean, path)
    return sinks.csv_scan(spark, path, INVOICE_LINES)


# --- Equivalent SQL (DuckDB dialect) over the raw tables --------------------------------

PREPARED_LINES_SQL = """
SELECT invoice_no, stock_code, coalesce(description, 'Unknown') AS description, quantity,
       invoice_ts, unit_price, customer_id, country, trailing_field
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
"""

# Exact lower quartiles: the smallest value whose cumulative count reaches p * n.
QUARTILES_OF_DEDUPED_SQL = """
SELECT CAST(min(quantity) FILTER (WHERE cum >= 0.25 * n) AS DOUBLE) AS q1,
       CAST(min(quantity) FILTER (WHERE cum >= 0.75 * n) AS DOUBLE) AS q3
FROM (SELECT quantity, sum(c) OVER (ORDER BY quantity) AS cum, sum(c) OVER () AS n
      FROM (SELECT quantity, count(*) AS c FROM deduped GROUP BY quantity))
"""

CLEAN_LINES_CTES = f"""
prepared AS ({PREPARED_LINES_SQL}),
deduped AS (SELECT DISTINCT * FROM prepared),
quartiles AS ({QUARTILES_OF_DEDUPED_SQL}),
fences AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM quartiles),
clean AS (SELECT d.* FROM deduped d, fences f WHERE d.quantity >= f.lower AND d.quantity <= f.upper),
typed AS (SELECT * FROM clean WHERE invoice_ts IS NOT NULL)
"""

NULL_PROFILE_SQL = """
SELECT count(*)::BIGINT AS n_rows, 9 AS n_columns,
       count(*) FILTER (WHERE description IS NULL)::BIGINT AS null_description,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_customer_id
FROM invoice_lines
"""

FILL_MISSING_DESCRIPTION_SQL = """
SELECT invoice_no, stock_code, coalesce(description, 'Unknown') AS description, quantity,
       invoice_ts, unit_price, customer_id, country, trailing_field
FROM invoice_lines
"""

DROP_MISSING_CUSTOMER_SQL = "SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL"

VALID_LINES_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0 AND unit_price > 0"

DUPLICATE_COUNT_SQL = f"""
WITH prepared AS ({PREPARED_LINES_SQL})
SELECT ((SELECT count(*) FROM prepared) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prepared)))::BIGINT
       AS n_duplicates
"""

DEDUP_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines"

QUANTITY_IQR_BOUNDS_SQL = f"""
WITH prepared AS ({PREPARED_LINES_SQL}),
deduped AS (SELECT DISTINCT * FROM prepared),
quartiles AS ({QUARTILES_OF_DEDUPED_SQL})
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM quartiles
"""

QUANTITY_OUTLIER_FILTER_SQL = """
WITH deduped AS (SELECT * FROM invoice_lines),
quartiles AS (
  SELECT CAST(min(quantity) FILTER (WHERE cum >= 0.25 * n) AS DOUBLE) AS q1,
         CAST(min(quantity) FILTER (WHERE cum >= 0.75 * n) AS DOUBLE) AS q3
  FROM (SELECT quantity, sum(c) OVER (ORDER BY quantity) AS cum, sum(c) OVER () AS n
        FROM (SELECT quantity, count(*) AS c FROM deduped GROUP BY quantity)))
SELECT l.* FROM invoice_lines l, quartiles q
WHERE l.quantity >= q.q1 - 1.5 * (q.q3 - q.q1) AND l.quantity <= q.q3 + 1.5 * (q.q3 - q.q1)
"""

CLEAN_INVOICE_LINES_SQL = f"WITH {CLEAN_LINES_CTES} SELECT * FROM clean"

SELECT_RENAME_LINES_SQL = f"""
WITH {CLEAN_LINES_CTES}
SELECT invoice_no, quantity, invoice_ts, unit_price, customer_id, country FROM clean
"""
