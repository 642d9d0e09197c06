"""Recency, frequency and monetary (RFM) profiles.

One row per (customer, country) as stored: a customer buying under two country
spellings gets two rows.  Money is summed exactly as decimals and rounded half
up to cents.  Recency counts UTC calendar days up to the latest invoice time of
the same lines, not today's date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import PRICE_TYPE, SUM_TYPE
from ..functions.timeparts import days_between


def reference_time(typed: DataFrame, ts: str = "invoice_ts") -> DataFrame:
    """One row: ``as_of_ts``, the latest invoice time (null on empty input)."""
    return typed.agg(F.max(ts).alias("as_of_ts"))


INVOICE_KEY = ["customer_id", "country", "invoice_no"]
CUSTOMER_KEY = ["customer_id", "country"]


def invoice_totals(typed: DataFrame, *more_keys: str) -> DataFrame:
    """Per (customer, country, invoice, more keys): latest time, exact spend, float spend, inexact flag."""
    price = F.col("unit_price").try_cast(PRICE_TYPE)  # null when NaN, infinite or too large
    exact_amount = F.col("quantity").cast("decimal(10,0)") * price
    float_amount = F.col("quantity").cast("double") * F.col("unit_price")
    return typed.groupBy(*INVOICE_KEY, *more_keys).agg(
        F.max("invoice_ts").alias("_last"),
        F.sum(exact_amount).alias("_exact"),
        F.sum(float_amount).alias("_float"),
        F.max(F.when(price.isNull() & F.col("unit_price").isNotNull(), 1).otherwise(0)).alias("_bad"),
    )


def customer_totals(per_invoice: DataFrame) -> DataFrame:
    """Per (customer, country) from :func:`invoice_totals` rows: the :func:`rfm_base` columns."""
    return per_invoice.groupBy(*CUSTOMER_KEY).agg(
        F.max("_last").alias("last_purchase_ts"),
        F.count("invoice_no").alias("frequency"),
        F.sum("_exact").cast(SUM_TYPE).alias("_exact"),
        F.sum("_float").alias("_float"),
        F.max("_bad").alias("_bad"),
    )


def rfm_base(typed: DataFrame) -> DataFrame:
    """Per (customer, country): last purchase, invoice count and exact spend, without recency.

    Aggregates in two levels: first per (customer, country, invoice), then per
    (customer, country).  Both levels combine partially before their shuffle,
    and the first is keyed by invoice, so a customer holding a large share of
    all lines is spread over many tasks.  Spend is kept as an exact decimal sum
    plus a float sum used only when a price fits no decimal: NaN, infinite or 1e15 and more.
    """
    return customer_totals(invoice_totals(typed))


def rounded_spend(exact: str = "_exact", inexact: str = "_float", bad: str = "_bad") -> Column:
    """Spend in cents from the sums of :func:`customer_totals`."""
    cents = F.round(F.coalesce(F.col(exact), F.lit(0).cast(SUM_TYPE)), 2).cast("double")
    return F.when(F.col(bad) == 1, F.round(inexact, 2)).otherwise(cents)


def finish_rfm(base: DataFrame, as_of) -> DataFrame:
    """RFM rows from :func:`rfm_base` rows and the reference time ``as_of`` (a column)."""
    return base.select(
        F.col("customer_id").cast("bigint"),
        "country",
        days_between(as_of, F.col("last_purchase_ts")).alias("recency_days"),
        F.col("frequency").cast("bigint"),
        rounded_spend().alias("monetary"),
        "last_purchase_ts",
    )


def rfm(typed: DataFrame) -> DataFrame:
    """RFM rows from typed lines (invoice_no, quantity, invoice_ts, unit_price, customer_id, country).

    The reference time is the latest invoice time of the same lines, attached
    as a scalar subquery.
    """
    as_of = typed.agg(F.max("invoice_ts").alias("_as_of")).scalar()
    return finish_rfm(rfm_base(typed), as_of)


def approx_customer_count(typed: DataFrame, rsd: float = 0.05) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct non-null customer ids."""
    return typed.agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"))
