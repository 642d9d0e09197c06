"""Queries on products and sales, from the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import utc_date
from ..operators import cleaning, demand, products, recommendations
from ..operators.cleaning import dedup_rows
from ..operators.forecasts import DAYS, with_age
from ..session import Staging, output_dir, saved
from ..sources.tables import invoice_lines


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share at least half a per cent of all baskets."""
    return products.bought_together(invoice_lines(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price of every product over time; saved as a table of the same name."""
    path = output_dir(spark, "product_price_history", data_dir)
    products.price_history(dedup_rows(invoice_lines(spark, data_dir))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer paid beside the list prices valid on the day."""
    with Staging(spark, "discounts") as staging:
        lines = staging.add(dedup_rows(invoice_lines(spark, data_dir)), "lines")
        return staging.add(products.discounts(lines, products.price_history(lines)), "discounts", keep=True)


def returns_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned unit with the purchase it came from."""
    return products.match_returns(dedup_rows(invoice_lines(spark, data_dir)))


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales net of returns per month and country, with subtotals and the year before."""
    return products.sales_report(dedup_rows(invoice_lines(spark, data_dir)))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of every product in each of the last four weeks, beside their forecast from the weeks before.

    Quantities outside the fences of the cleaned lines are left out.  Saves this table
    (``demand_forecast``), its errors (``demand_quality``), and the forecast of the four weeks
    to come (``demand_ahead``).
    """
    with Staging(spark, "demand") as staging:
        sold = staging.add(dedup_rows(cleaning.valid_lines(invoice_lines(spark, data_dir))), "sold")
        usual = cleaning.iqr_filter(sold, cleaning.iqr_bounds(cleaning.prepare_distinct(sold), "quantity"))
        lines = cleaning.dated_lines(cleaning.product_lines(usual)).select("stock_code", "quantity", "invoice_ts")
        lines = staging.add(lines, "lines")
        weekly = staging.add(demand.product_weeks(with_age(lines)), "weeks")
        latest = lines.agg(utc_date(F.max("invoice_ts"))).scalar()
        week_start = F.date_sub(latest, F.col("week") * 7 + 6).alias("week_start")

        def forecast(cut: int) -> DataFrame:
            # Earlier cuts whose weeks ahead were over by then, up to a year back.
            earlier = list(range(cut + demand.WEEKS, demand.YEAR, demand.WEEKS))
            model = demand.fit_demand(demand.demand_examples(weekly, earlier))
            return demand.forecast_demand(model, demand.demand_examples(weekly, [cut])).withColumn("week_start", week_start)

        tested = saved(forecast(demand.WEEKS).select("stock_code", "week_start", "units", "forecast", "last_units"), "demand_forecast", data_dir)
        saved(demand.demand_quality(tested), "demand_quality", data_dir)
        saved(forecast(0).select("stock_code", "week_start", "forecast"), "demand_ahead", data_dir)
    return tested.drop("last_units")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every customer that they had not bought 90 days ago, and whether they have since.

    Saves this table (``recommendations``), the share of hits (``recommendations_quality``), and
    what to offer from today on (``recommendations_today``).
    """
    with Staging(spark, "recommendations") as staging:
        typed = cleaning.typed_lines(cleaning.clean_lines(invoice_lines(spark, data_dir)))
        aged = cleaning.product_lines(with_age(typed)).select("customer_id", "stock_code", "invoice_no", "age")
        aged = staging.add(aged, "lines")
        offered = recommendations.recommend(aged.where(F.col("age") > DAYS))
        tested = saved(recommendations.with_hits(offered, aged.where(F.col("age") <= DAYS)), "recommendations", data_dir)
        quality = tested.agg(F.count_distinct("customer_id").alias("customers"), F.avg("hit").alias("hit_share"))
        saved(quality, "recommendations_quality", data_dir)
        saved(recommendations.recommend(aged), "recommendations_today", data_dir)
    return tested.select("customer_id", "rank", "stock_code", "hit")


# --- Equivalent SQL (DuckDB dialect) -----------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = r"""
WITH baskets AS (
  SELECT DISTINCT invoice_no, stock_code FROM invoice_lines
  WHERE quantity > 0 AND unit_price > 0 AND regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]?')
),
n AS (SELECT count(DISTINCT invoice_no) AS n FROM baskets),
single AS (SELECT stock_code, count(*) AS k FROM baskets GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS pair_baskets
  FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY ALL
)
SELECT product_a, product_b, pair_baskets, pair_baskets / n AS support, pair_baskets / x.k AS confidence_ab,
       pair_baskets / y.k AS confidence_ba, (pair_baskets / x.k) / (y.k / n) AS lift
FROM pairs, n, single x, single y
WHERE x.stock_code = product_a AND y.stock_code = product_b AND pair_baskets * 200 >= n
"""

DATED_ROWS_CTE = """
dated AS (
  SELECT DISTINCT *, CAST(date_trunc('month', timezone('UTC', invoice_ts)) AS DATE) AS month FROM invoice_lines
  WHERE invoice_ts IS NOT NULL AND epoch_us(invoice_ts) <> 0 AND isfinite(unit_price)
)
"""

PRICE_CTES = rf"""
{DATED_ROWS_CTE},
counts AS (
  SELECT stock_code, month, unit_price, count(*) AS n FROM dated
  WHERE quantity > 0 AND unit_price > 0 AND regexp_full_match(stock_code, '[0-9]{{5}}[A-Za-z]?') GROUP BY ALL
),
monthly AS (
  SELECT stock_code, month, first(unit_price ORDER BY n DESC, unit_price DESC) AS list_price, sum(n) AS lines FROM counts GROUP BY ALL
),
marked AS (
  SELECT *, coalesce(list_price <> lag(list_price) OVER w, true) AS changed FROM monthly WINDOW w AS (PARTITION BY stock_code ORDER BY month)
),
numbered AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY stock_code ORDER BY month) AS i FROM marked),
intervals AS (SELECT stock_code, i, min(month) AS valid_from, any_value(list_price) AS list_price, CAST(sum(lines) AS BIGINT) AS lines FROM numbered GROUP BY ALL),
prices AS (
  SELECT stock_code, valid_from, lead(valid_from) OVER (PARTITION BY stock_code ORDER BY valid_from) AS valid_to, list_price, lines FROM intervals
)
"""

PRODUCT_PRICE_HISTORY_SQL = f"WITH {PRICE_CTES} SELECT * FROM prices"

CUSTOMER_DISCOUNTS_SQL = f"""
WITH {PRICE_CTES}
SELECT customer_id, count(*) AS lines, sum(quantity * unit_price) AS paid_value, sum(quantity * list_price) AS list_value,
       sum(quantity * unit_price) / sum(quantity * list_price) AS paid_share,
       CAST(coalesce(sum(quantity) FILTER (WHERE unit_price = 0), 0) AS BIGINT) AS free_units
FROM dated d JOIN prices p ON d.stock_code = p.stock_code AND month >= valid_from AND (valid_to IS NULL OR month < valid_to)
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price >= 0
GROUP BY customer_id
"""

SALES_REPORT_SQL = f"""
WITH {DATED_ROWS_CTE},
used AS (
  SELECT *, quantity > 0 AS sale FROM dated WHERE unit_price > 0 AND (quantity > 0 OR (quantity < 0 AND invoice_no LIKE 'C%'))
),
sums AS (
  SELECT month, country, grouping(month, country) AS level, count(DISTINCT invoice_no) FILTER (WHERE sale) AS orders,
         count(DISTINCT customer_id) FILTER (WHERE sale) AS customers,
         coalesce(sum(quantity * unit_price) FILTER (WHERE sale), 0) AS gross_sales,
         coalesce(sum(-quantity * unit_price) FILTER (WHERE NOT sale), 0) AS returned_value
  FROM used GROUP BY CUBE (month, country)
)
SELECT s.month, s.country, s.orders, s.customers, s.gross_sales, s.returned_value, s.gross_sales - s.returned_value AS net_sales,
       b.gross_sales - b.returned_value AS net_sales_year_before
FROM sums s LEFT JOIN sums b ON b.month = s.month - INTERVAL 1 YEAR AND b.level = s.level AND b.country IS NOT DISTINCT FROM s.country
"""
