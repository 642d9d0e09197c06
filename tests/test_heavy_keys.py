"""Customers and invoices that hold very many rows."""

from pyspark.sql import functions as F

from basketlens.operators import cleaning
from basketlens.schemas import INVOICE_LINES


def test_lines_of_an_invoice_stay_together_without_repeats(spark):
    # Made-up lines: 40 invoices of 5 lines, each line three times, the invoices interleaved.
    i = F.col("id")
    lines = spark.range(600).select(
        (i % 40).cast("string").alias("invoice_no"), (F.floor(i / 40) % 5).cast("string").alias("stock_code"), F.lit(None).cast("string").alias("description"),
        F.lit(1).alias("quantity"), F.lit(None).cast("timestamp").alias("invoice_ts"), F.lit(1.5).alias("unit_price"), F.lit(None).cast("long").alias("customer_id"),
        F.lit("France").alias("country"), F.lit(None).cast("string").alias("trailing_field"),
    ).to(INVOICE_LINES)
    rows = cleaning.dedup_rows(lines).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((int(r["invoice_no"]), int(r["stock_code"])) for r in rows) == [(a, b) for a in range(40) for b in range(5)]
    assert len({(r["invoice_no"], r["task"]) for r in rows}) == 40


def test_filled_descriptions_are_the_only_new_repeats(spark):
    # Made-up lines: the first two are equal once the missing description is filled in.
    line = lambda text, n, customer=1: ("1", "10000", text, n, None, 1.0, customer, "France", None)
    rows = [line(None, 1), line("Unknown", 1), line(None, 2), line("CUP", 1), line("CUP", 3), line("CUP", 4, None)]
    lines = spark.createDataFrame(rows, INVOICE_LINES)
    found = sorted((r["description"], r["quantity"]) for r in cleaning.prepare_distinct(lines).collect())
    assert found == [("CUP", 1), ("CUP", 3), ("Unknown", 1), ("Unknown", 2)]
