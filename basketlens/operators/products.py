"""Products: which sell together, what they cost over time, what comes back, what sells where."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import finite
from ..functions.timeparts import utc_date
from ..session import Staging
from .cleaning import dated_lines, product_lines, valid_lines

#: A pair is reported when at least one basket in this many holds it.
BASKETS_PER_PAIR = 200


def is_return() -> Column:
    """Lines that take goods back: a negative quantity on a cancellation."""
    return (F.col("quantity") < 0) & F.col("invoice_no").startswith("C")


def bought_together(lines: DataFrame, baskets_per_pair: int = BASKETS_PER_PAIR) -> DataFrame:
    """Pairs of products in at least one of ``baskets_per_pair`` baskets, with support, confidence and lift.

    A basket is the set of products on one invoice.  A frequent pair consists of frequent
    products, and there are at most ``baskets_per_pair`` times the mean basket size of these.
    Rare products leave before pairs are formed, so a basket with thousands of lines stays cheap.
    """
    with Staging(lines.sparkSession, "baskets") as staging:
        baskets = staging.add(product_lines(valid_lines(lines)).select("invoice_no", "stock_code").distinct(), "items")
        n_baskets = baskets.select("invoice_no").distinct().count()
        enough = lambda n: F.col(n) * baskets_per_pair >= n_baskets
        frequent = staging.add(baskets.groupBy("stock_code").agg(F.count("*").alias("n")).where(enough("n")), "frequent")
        items = baskets.join(frequent.select("stock_code"), "stock_code", "left_semi")
        first, second = (items.select("invoice_no", F.col("stock_code").alias(name)) for name in ("product_a", "product_b"))
        pairs = first.join(second, "invoice_no").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("pair_baskets"))
        pairs = pairs.where(enough("pair_baskets"))
        pairs = pairs.join(frequent.toDF("product_a", "n_a"), "product_a").join(frequent.toDF("product_b", "n_b"), "product_b")
        confidence = F.col("pair_baskets") / F.col("n_a")
        pairs = pairs.select(
            "product_a", "product_b", "pair_baskets", (F.col("pair_baskets") / n_baskets).alias("support"), confidence.alias("confidence_ab"),
            (F.col("pair_baskets") / F.col("n_b")).alias("confidence_ba"), (confidence / (F.col("n_b") / n_baskets)).alias("lift"),
        )
        return staging.add(pairs, "pairs", keep=True)


def price_history(lines: DataFrame) -> DataFrame:
    """List price of every product as intervals of whole months without gaps.

    ``lines`` are free of repeated rows.  The list price of a month is the most frequent price
    above 0, of equally frequent ones the highest; months without lines keep the one before.
    """
    priced = dated_lines(product_lines(valid_lines(lines))).where(finite(F.col("unit_price")))
    month = F.trunc(utc_date(F.col("invoice_ts")), "month").alias("month")
    counts = priced.groupBy("stock_code", month, "unit_price").agg(F.count("*").alias("n"))
    monthly = counts.groupBy("stock_code", "month").agg(F.max(F.struct("n", "unit_price"))["unit_price"].alias("list_price"), F.sum("n").alias("lines"))
    order = Window.partitionBy("stock_code").orderBy("month")
    changed = F.coalesce(F.lag("list_price").over(order) != F.col("list_price"), F.lit(True))
    monthly = monthly.withColumn("changed", changed.cast("int")).withColumn("interval", F.sum("changed").over(order))
    intervals = monthly.groupBy("stock_code", "interval").agg(F.min("month").alias("valid_from"), F.first("list_price").alias("list_price"), F.sum("lines").alias("lines"))
    following = F.lead("valid_from").over(Window.partitionBy("stock_code").orderBy("valid_from"))
    return intervals.select("stock_code", "valid_from", following.alias("valid_to"), "list_price", "lines")


def discounts(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """What each customer paid beside the list prices valid on the day, from lines free of repeated rows.

    Lines of services, and of products before their first price, have no list price and are left out.
    """
    sold = dated_lines(lines).where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") >= 0) & finite(F.col("unit_price")))
    sold = sold.select("customer_id", "stock_code", "quantity", "unit_price", utc_date(F.col("invoice_ts")).alias("day"))
    valid = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    valued = sold.join(prices.select("stock_code", "valid_from", "valid_to", "list_price"), "stock_code").where(valid)
    sums = valued.groupBy("customer_id").agg(
        F.count("*").alias("lines"), F.sum(F.col("quantity") * F.col("unit_price")).alias("paid_value"), F.sum(F.col("quantity") * F.col("list_price")).alias("list_value"),
        F.sum(F.when(F.col("unit_price") == 0, F.col("quantity")).otherwise(0)).alias("free_units"),
    )
    return sums.select("customer_id", "lines", "paid_value", "list_value", (F.col("paid_value") / F.col("list_value")).alias("paid_share"), "free_units")


def match_returns(lines: DataFrame) -> DataFrame:
    """Every returned unit with the purchase it came from, oldest first; rows without a purchase have nulls.

    ``lines`` are free of repeated rows.  A return takes units that the same customer bought of the
    same product at an earlier time and that no earlier return took.

    Purchased units are numbered in the order in which they are taken.  Return ``i`` takes the
    numbers up to ``taken(i) = min(taken(i - 1) + returned(i), bought before i)``, which a
    running minimum gives.  The ends of both kinds of number ranges are then sorted together,
    and each piece between two ends belongs to the next purchase and the next return, so no
    purchase is ever paired with returns that it has no unit for.
    """
    key = ["customer_id", "stock_code"]
    kept = dated_lines(lines).where(F.col("customer_id").isNotNull())
    kept = kept.withColumn("is_purchase", (F.col("quantity") > 0) & (F.col("unit_price") > 0)).where(F.col("is_purchase") | is_return())
    event = ["invoice_ts", "is_purchase", "invoice_no"]  # at equal times a purchase comes too late for the return
    units = kept.groupBy(*key, *event).agg(F.sum(F.abs(F.col("quantity").cast("long"))).alias("units"))
    so_far = Window.partitionBy(*key).orderBy(*event)
    total = lambda wanted: F.sum(F.when(wanted, F.col("units")).otherwise(0)).over(so_far)
    units = units.withColumn("bought", total(F.col("is_purchase"))).withColumn("returned", total(~F.col("is_purchase")))
    short = F.min(F.when(~F.col("is_purchase"), F.col("bought") - F.col("returned"))).over(so_far)
    units = units.withColumn("taken", F.col("returned") + F.least(F.lit(0), short))
    before = F.coalesce(F.lag("taken").over(Window.partitionBy(*key, "is_purchase").orderBy(*event)), F.lit(0))
    units = units.withColumn("end", F.when(F.col("is_purchase"), F.col("bought")).otherwise(F.col("taken"))).withColumn("missing", F.col("units") - (F.col("taken") - before))

    document = lambda wanted: F.when(wanted, F.struct("invoice_no", "invoice_ts"))
    backwards = Window.partitionBy(*key).orderBy(F.desc("end"), *(F.desc(c) for c in event))
    pieces = units.select(
        *key, "end", F.last(document(F.col("is_purchase")), True).over(backwards).alias("purchase"), F.last(document(~F.col("is_purchase")), True).over(backwards).alias("return"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).alias("units"),
    )
    matched = pieces.where("units > 0 and return is not null")
    alone = units.where(~F.col("is_purchase") & (F.col("missing") > 0)).select(
        *key, "end", F.lit(None).cast("struct<invoice_no:string,invoice_ts:timestamp>").alias("purchase"), F.struct("invoice_no", "invoice_ts").alias("return"), F.col("missing").alias("units")
    )
    return matched.union(alone).select(
        *key, F.col("return.invoice_no").alias("return_no"), F.col("return.invoice_ts").alias("return_ts"), F.col("purchase.invoice_no").alias("purchase_no"),
        F.col("purchase.invoice_ts").alias("purchase_ts"), "units", F.datediff(utc_date(F.col("return.invoice_ts")), utc_date(F.col("purchase.invoice_ts"))).alias("days_kept"),
    )


def sales_report(lines: DataFrame) -> DataFrame:
    """Sales and returns per month and country with all subtotals, and net sales a year before.

    ``lines`` are free of repeated rows.  ``country`` is null in totals over all countries, ``month`` in
    totals over all months.
    """
    sale = F.col("quantity") > 0
    used = dated_lines(lines).where((F.col("unit_price") > 0) & finite(F.col("unit_price")) & (sale | is_return()))
    used = used.select(F.trunc(utc_date(F.col("invoice_ts")), "month").alias("month"), "country", "invoice_no", "customer_id", "quantity", F.abs(F.col("quantity") * F.col("unit_price")).alias("value"))
    value = lambda wanted: F.sum(F.when(wanted, F.col("value")).otherwise(0.0))
    sums = used.cube("month", "country").agg(
        F.grouping_id().alias("level"), F.count_distinct(F.when(sale, F.col("invoice_no"))).alias("orders"), F.count_distinct(F.when(sale, F.col("customer_id"))).alias("customers"),
        value(sale).alias("gross_sales"), value(~sale).alias("returned_value"),
    )
    sums = sums.withColumn("net_sales", F.col("gross_sales") - F.col("returned_value"))
    year_before = Window.partitionBy("level", "country").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    before = F.when(F.col("month").isNotNull(), F.sum("net_sales").over(year_before))
    return sums.select("month", "country", "orders", "customers", "gross_sales", "returned_value", "net_sales", before.alias("net_sales_year_before"))
