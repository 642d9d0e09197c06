"""Queries that ingest raw CSV text: store invoice exports and the customer feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import parse_fixed_then_iso, parse_fixed_utc
from ..operators import cleaning as C
from ..operators import rfm as R
from ..session import output_dir, stage
from ..sources import csv_text, sinks
from ..sources.tables import customer_feed, invoice_text

WHOLE_NUMBER = r"^[+-]?\d+$"
WHOLE_VALUE = r"^[+-]?(\d+\.?0*|\.0+)$"
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def whole_int(text: Column, typ: str = "int") -> Column:
    """An optionally signed whole number, else null (also null on overflow)."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(typ))


def decimal_double(text: Column) -> Column:
    """A plain decimal number as a double, else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def whole_valued_long(text: Column) -> Column:
    """A number whose value is whole ('13085' or '13085.0') as a long, else null."""
    return F.when(text.rlike(WHOLE_VALUE), text.try_cast("decimal(38,10)").try_cast("bigint"))


def required_fields() -> dict[str, tuple[str, Column]]:
    """Typed fields that every invoice line needs: name to text field and its cast."""
    return {
        "quantity": ("quantity", whole_int(F.col("quantity"))),
        "unit_price": ("unit_price", decimal_double(F.col("unit_price"))),
        "customer_id": ("customer_id", whole_valued_long(F.col("customer_id"))),
        "invoice_ts": ("invoice_date", parse_fixed_utc(F.col("invoice_date"))),
    }


def type_invoice_fields(parsed: DataFrame) -> DataFrame:
    """Cast parsed invoice text fields; rows where any cast fails are dropped; adds total_amount."""
    typed = parsed.select(
        "file_name",
        "line_no",
        "invoice_no",
        "stock_code",
        "description",
        "country",
        *[cast.alias(name) for name, (_, cast) in required_fields().items()],
    )
    ok = (
        F.col("quantity").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("invoice_ts").isNotNull()
    )
    return typed.where(ok).withColumn("total_amount", F.col("quantity") * F.col("unit_price"))


def rejected_lines(text: DataFrame) -> DataFrame:
    """Export lines that typing drops, untouched, with a reason for each missing or invalid field."""
    parsed = csv_text.parse_invoice_csv(text, keep=("file_name", "line_no", "line"))
    reasons = [
        F.when(F.col(field).isNull(), F.lit(f"{name} missing")).when(cast.isNull(), F.lit(f"{name} invalid"))
        for name, (field, cast) in required_fields().items()
    ]
    found = parsed.select("file_name", "line_no", "line", F.array_compact(F.array(*reasons)).alias("reasons"))
    return found.where(F.size("reasons") > 0)


TYPED_TEXT_COLUMNS = [
    "file_name", "line_no", "invoice_no", "quantity", "invoice_ts", "unit_price", "customer_id", "country",
    "total_amount",
]


def parse_invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store export lines parsed into named text fields; header and empty lines dropped."""
    return csv_text.parse_invoice_csv(invoice_text(spark, data_dir))


def typed_invoice_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed export fields cast to numbers and UTC times, failed rows dropped, with line totals."""
    return type_invoice_fields(csv_text.parse_invoice_csv(invoice_text(spark, data_dir))).select(*TYPED_TEXT_COLUMNS)


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the export lines that cannot be typed, with the reasons; saved as a table."""
    path = output_dir(spark, "rejected_export_lines", data_dir)
    rejected_lines(invoice_text(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def text_to_rfm(text: DataFrame) -> DataFrame:
    """Raw export lines to RFM rows, with the same cleaning rules as the typed invoice lines.

    Lines equal in every field except file and line number count once.
    """
    typed = type_invoice_fields(csv_text.parse_invoice_csv(text))
    lines = typed.select(
        "invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country"
    )
    deduped = stage(C.dedup_rows(C.valid_lines(C.fill_missing(lines))), "text-dedup")
    clean = C.drop_outliers(deduped, "quantity")
    return R.rfm(C.select_rename(C.typed_lines(clean)))


def invoice_text_to_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM rows from raw export text, also saved as a CSV folder with a header."""
    rows = stage(text_to_rfm(invoice_text(spark, data_dir)), "text-rfm")
    sinks.write_csv(rows, output_dir(spark, "text_rfm", data_dir))
    return rows


def parse_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer feed lines typed by position; header lines dropped."""
    return csv_text.parse_customer_feed(customer_feed(spark, data_dir))


def normalize_feed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records with the last purchase time parsed (fixed pattern, then ISO 8601, in UTC)."""
    fields = csv_text.feed_fields(customer_feed(spark, data_dir))
    return fields.select(
        "file_name",
        "line_no",
        F.col("f0").try_cast("bigint").alias("customer_id"),
        F.col("f1").alias("country"),
        F.col("f3").try_cast("int").alias("recency_days"),
        F.col("f4").try_cast("bigint").alias("frequency"),
        F.col("f5").try_cast("double").alias("monetary"),
        parse_fixed_then_iso(F.col("f6")).alias("last_purchase_ts"),
    )
