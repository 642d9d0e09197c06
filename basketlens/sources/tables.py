"""Table readers.

Tables live as ``<name>.parquet`` under a data folder (local path, HDFS or
object store).  Reading through ``spark.read.parquet`` keeps predicate pushdown
and column pruning: operators select only what they use and Catalyst narrows
the scan to those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINES = "invoice_lines"
INVOICE_TEXT = "invoice_text"
CUSTOMER_FEED = "customer_feed"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines: one row per item line of an invoice, uncleaned."""
    return read_table(spark, data_dir, INVOICE_LINES)


def invoice_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the store CSV exports: file_name, line_no, line."""
    return read_table(spark, data_dir, INVOICE_TEXT)


def customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the positional customer CSV feed: file_name, line_no, line."""
    return read_table(spark, data_dir, CUSTOMER_FEED)
