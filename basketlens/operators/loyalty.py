"""How customers come back over time: cohorts, waits for the next purchase, moves between risk tiers.

All functions take typed lines (``customer_id``, ``invoice_ts`` and, for tiers, the RFM columns).
Lines are first reduced to one row per customer and month or day, so a customer with a
large share of all lines costs no more than others after the first partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.timeparts import utc_date
from .cleaning import dated_lines
from .rfm import CUSTOMER_KEY, INVOICE_KEY, invoice_totals, rounded_spend

NEW = "New"


def _month(ts: str) -> Column:
    return F.trunc(utc_date(F.col(ts)), "month")


def _months(later: Column, earlier: Column) -> Column:
    """Whole months between two first days of months."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def cohort_retention(typed: DataFrame) -> DataFrame:
    """Share of each month's new customers who buy in every later month, up to the last month of any line.

    ``cohort_month`` is a customer's first month with a line.  Months in which nobody of a
    cohort bought have a row too.
    """
    months = dated_lines(typed).select("customer_id", _month("invoice_ts").alias("month")).distinct()
    last = dated_lines(typed).agg(F.max(_month("invoice_ts"))).scalar()
    active = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    active = active.groupBy("cohort_month", _months(F.col("month"), F.col("cohort_month")).alias("months_since")).agg(F.count("*").alias("active_customers"))
    cohorts = active.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    grid = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), _months(last, F.col("cohort_month")))))
    found = F.coalesce("active_customers", F.lit(0).cast("long"))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", found.alias("active_customers"), (found / F.col("cohort_size")).alias("retention")
    )


def repurchase_survival(typed: DataFrame) -> DataFrame:
    """Share of customers who have not bought again after each number of days (Kaplan-Meier estimate).

    The wait runs from a customer's first day with a line to the second one.  Customers with
    one such day still wait; they count as at risk up to the last day of any line.
    """
    days = dated_lines(typed).select("customer_id", utc_date(F.col("invoice_ts")).alias("day")).distinct()
    last = dated_lines(typed).agg(F.max(utc_date(F.col("invoice_ts")))).scalar()
    first_two = days.withColumn("n", F.row_number().over(Window.partitionBy("customer_id").orderBy("day"))).where("n <= 2")
    waits = first_two.groupBy("customer_id").agg(F.min("day").alias("first"), F.max("day").alias("second"), (F.count("*") == 2).alias("again"))
    waits = waits.select(F.datediff(F.when(F.col("again"), F.col("second")).otherwise(last), F.col("first")).alias("days"), "again")
    counts = waits.groupBy("days").agg(F.count_if("again").alias("bought_again"), F.count_if(~F.col("again")).alias("still_waiting"))
    # One row per number of days that occurs, so these windows stay as short as the calendar.
    longer, shorter = Window.orderBy(F.desc("days")), Window.orderBy("days")
    counts = counts.withColumn("at_risk", F.sum(F.col("bought_again") + F.col("still_waiting")).over(longer))
    share = F.product(1 - F.col("bought_again") / F.col("at_risk")).over(shorter)
    return counts.select("days", "at_risk", "bought_again", "still_waiting", share.alias("share_waiting"))


def tier_migration(typed: DataFrame) -> DataFrame:
    """Customers per month, risk tier at the month's end and tier a month before (``New`` if none).

    The lines are summed once per customer and month; running totals give the state after
    each month with purchases.  That state holds until the next such month, only recency grows.
    """
    typed = dated_lines(typed)
    last = typed.agg(F.max(_month("invoice_ts"))).scalar()
    parts = invoice_totals(typed.withColumn("month", _month("invoice_ts")), "month")
    # An invoice counts in the first month in which it has lines.
    parts = parts.withColumn("_new", (F.col("month") == F.min("month").over(Window.partitionBy(*INVOICE_KEY))).cast("long"))
    monthly = parts.groupBy(*CUSTOMER_KEY, "month").agg(
        F.max("_last").alias("_last"), F.sum("_exact").alias("_exact"), F.sum("_float").alias("_float"), F.max("_bad").alias("_bad"), F.sum("_new").alias("_new")
    )
    order = Window.partitionBy(*CUSTOMER_KEY).orderBy("month")
    running = monthly.select(
        *CUSTOMER_KEY, "month", F.max("_last").over(order).alias("_last"), F.sum("_exact").over(order).alias("_exact"), F.sum("_float").over(order).alias("_float"),
        F.max("_bad").over(order).alias("_bad"), F.sum("_new").over(order).alias("frequency"),
    )
    state = running.select(*CUSTOMER_KEY, "month", F.struct(utc_date(F.col("_last")).alias("day"), "frequency", rounded_spend().alias("monetary")).alias("now"))
    state = state.withColumn("before", F.lag("now").over(order)).withColumn("next", F.lead("month").over(order))
    until = F.coalesce(F.add_months("next", -1), last)
    months = state.withColumn("at", F.explode(F.sequence("month", until, F.expr("interval 1 month"))))

    def tier(of: str, month: Column) -> Column:
        return rules.label(rules.RULE_SET_A, F.datediff(F.last_day(month), F.col(f"{of}.day")), F.col(f"{of}.frequency"), F.col(f"{of}.monetary"))

    previous = F.add_months("at", -1)
    came_from = F.when(F.col("at") > F.col("month"), tier("now", previous)).when(F.col("before").isNull(), NEW).otherwise(tier("before", previous))
    return months.groupBy(F.col("at").alias("month"), came_from.alias("from_tier"), tier("now", F.col("at")).alias("to_tier")).agg(F.count("*").alias("customers"))
