"""Country and risk reports over RFM-shaped rows.

Means, percentages, medians and variances are rounded half up to 2 places
from exact sums, and reports sort on the rounded values with the key columns
as final tie-breakers, so every run returns the same rows in the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.numeric import ratio_half_up
from ..functions.timeparts import utc_date
from .quantiles import approx_quantiles, exact_quantiles

KEY = ["customer_id", "country"]
RFM_COLUMNS = ["customer_id", "country", "recency_days", "frequency", "monetary"]
MEAN_SCALE = 6


def _exact_sum(c: str):
    """Exact decimal sum of a column, whether any value fits no decimal, and the float mean."""
    exact = F.col(c).try_cast(f"decimal(28,{MEAN_SCALE})")
    return F.sum(exact), F.max(F.when(exact.isNull() & F.col(c).isNotNull(), 1).otherwise(0)), F.avg(F.col(c).cast("double"))


def _mean_aggs(cols):
    aggs = []
    for c in cols:
        s, bad, plain = _exact_sum(c)
        aggs += [s.alias(f"_s_{c}"), bad.alias(f"_bad_{c}"), plain.alias(f"_avg_{c}"), F.count(c).alias(f"_n_{c}")]
    return aggs


def _rounded_mean(c: str):
    """Exact half-up mean from the ``_mean_aggs`` columns; a NaN input keeps the float mean."""
    exact = ratio_half_up(F.col(f"_s_{c}"), F.col(f"_n_{c}"), 2, MEAN_SCALE)
    return F.when(F.col(f"_bad_{c}") == 1, F.round(F.col(f"_avg_{c}"), 2)).otherwise(exact)


def country_value_report(df: DataFrame, min_customers: int = 5, high_value: float = 500) -> DataFrame:
    """Countries with at least ``min_customers`` distinct customers: size, mean r/f/m, high-value rows.

    Aggregates in two levels, per (country, customer) and then per country, so
    the distinct customer count needs no row expansion and a dominant country
    is first combined per customer across many tasks.
    """
    cols = ["recency_days", "frequency", "monetary"]
    first = []
    for c in cols:
        s, bad, _plain = _exact_sum(c)
        first += [
            s.alias(f"_s_{c}"),
            bad.alias(f"_bad_{c}"),
            F.sum(F.col(c).cast("double")).alias(f"_f_{c}"),
            F.count(c).alias(f"_n_{c}"),
        ]
    per_customer = df.groupBy("country", "customer_id").agg(
        F.count_if(F.col("monetary") > high_value).alias("_hv"), *first
    )
    second = []
    for c in cols:
        second += [
            F.sum(f"_s_{c}").alias(f"_s_{c}"),
            F.max(f"_bad_{c}").alias(f"_bad_{c}"),
            (F.sum(f"_f_{c}") / F.sum(f"_n_{c}")).alias(f"_avg_{c}"),
            F.sum(f"_n_{c}").alias(f"_n_{c}"),
        ]
    grouped = per_customer.groupBy("country").agg(
        F.count("customer_id").alias("total_customers"),
        F.sum("_hv").alias("high_value_customers"),
        *second,
    )
    out = grouped.where(F.col("total_customers") >= min_customers).select(
        "country",
        F.col("total_customers").cast("bigint"),
        _rounded_mean("recency_days").alias("avg_recency"),
        _rounded_mean("frequency").alias("avg_frequency"),
        _rounded_mean("monetary").alias("avg_monetary"),
        F.col("high_value_customers").cast("bigint"),
    )
    return out.orderBy(F.desc("avg_monetary"), F.desc("avg_frequency"), "country")


def high_value_risk_report(df: DataFrame, monetary: float = 500, n: int | None = 20) -> DataFrame:
    """Rows spending over ``monetary`` labelled by rule set B; the ``n`` most lapsed (all when None)."""
    labelled = df.where(F.col("monetary") > monetary).select(
        *RFM_COLUMNS, rules.label(rules.RULE_SET_B).alias("risk_segment")
    )
    ordered = labelled.orderBy(F.desc("recency_days"), F.desc("monetary"), *KEY)
    return ordered if n is None else ordered.limit(n)


def churn_list(df: DataFrame) -> DataFrame:
    """All CHURN rows, most inactive first (range-partitioned global sort)."""
    return df.where(rules.churn()).select(*RFM_COLUMNS).orderBy(F.desc("recency_days"), *KEY)


def country_churn_rate(df: DataFrame) -> DataFrame:
    """Per country: rows, CHURN rows and their percentage (0-100, half up to 2 places)."""
    grouped = df.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(rules.churn()).alias("churn_customers"),
    )
    pct = ratio_half_up(F.col("churn_customers") * F.lit(100), F.col("total_customers"), 2)
    out = grouped.select(
        "country",
        F.col("total_customers").cast("bigint"),
        F.col("churn_customers").cast("bigint"),
        pct.alias("churn_percentage"),
    )
    return out.orderBy(F.desc("churn_percentage"), "country")


def top_risk_per_country(df: DataFrame, n: int = 3) -> DataFrame:
    """Rule set C Critical and Moderate rows ranked densely by spend per country; ranks up to ``n``.

    Filtering directly on the rank lets Spark insert a WindowGroupLimit before
    the shuffle, so each task forwards only its top ranks per country and a
    dominant country does not flood one task.
    """
    labelled = df.select(*RFM_COLUMNS, rules.label(rules.RULE_SET_C).alias("risk_segment"))
    kept = labelled.where(F.col("risk_segment").isin("Critical Risk", "Moderate Risk"))
    w = Window.partitionBy("country").orderBy(F.desc("monetary"))
    ranked = kept.withColumn("rank_in_country", F.dense_rank().over(w)).where(F.col("rank_in_country") <= n)
    return ranked.select(
        *RFM_COLUMNS, "risk_segment", F.col("rank_in_country").cast("int")
    ).orderBy("country", "rank_in_country", "customer_id")


def country_risk_stats(
    df: DataFrame, min_rows: int = 10, exact_median: bool = True, accuracy: int = 10000
) -> DataFrame:
    """Countries with at least ``min_rows`` rows: LAPSED_HIGH share, means, median and sample variance.

    The median is the smallest spend with at least half the country's rows at
    or below it; ``exact_median=False`` takes it from a sketch with rank error
    ``1/accuracy`` instead.
    """
    grouped = df.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(rules.lapsed_high()).alias("high_risk_customers"),
        *_mean_aggs(["recency_days", "frequency", "monetary"]),
        F.round(F.var_samp("monetary"), 2).alias("monetary_variance"),
    )
    big = grouped.where(F.col("total_customers") >= min_rows)
    medians_src = df.select("country", "monetary")
    if exact_median:
        med = exact_quantiles(medians_src, "monetary", {"_median": 0.5}, ["country"])
    else:
        med = approx_quantiles(medians_src, "monetary", {"_median": 0.5}, ["country"], accuracy)
    pct = ratio_half_up(F.col("high_risk_customers") * F.lit(100), F.col("total_customers"), 2)
    med = med.select(F.col("country").alias("_country"), "_median")
    out = big.join(med, F.col("country").eqNullSafe(F.col("_country")), "left").select(
        "country",
        F.col("total_customers").cast("bigint"),
        F.col("high_risk_customers").cast("bigint"),
        pct.alias("churn_percentage"),
        _rounded_mean("recency_days").alias("avg_recency"),
        _rounded_mean("frequency").alias("avg_frequency"),
        _rounded_mean("monetary").alias("avg_monetary"),
        F.round(F.col("_median").try_cast("decimal(28,6)"), 2).cast("double").alias("median_monetary"),
        "monetary_variance",
    )
    return out.orderBy(F.desc("churn_percentage"), F.desc("avg_monetary"), "country")


def risk_rule_labels(df: DataFrame) -> DataFrame:
    """Every row with the three flags and the three label sets side by side."""
    return df.select(
        *RFM_COLUMNS,
        rules.flag(rules.churn()).alias("churn"),
        rules.flag(rules.lapsed_low()).alias("lapsed_low"),
        rules.flag(rules.lapsed_high()).alias("lapsed_high"),
        rules.label(rules.RULE_SET_A).alias("rule_a"),
        rules.label(rules.RULE_SET_B).alias("rule_b"),
        rules.label(rules.RULE_SET_C).alias("rule_c"),
    )


def sql_view(df: DataFrame, query: str | None = None, name: str = "customers") -> DataFrame:
    """Register ``df`` as temporary view ``name``; run ``query`` over it when given."""
    df.createOrReplaceTempView(name)
    spark = df.sparkSession
    return spark.table(name) if query is None else spark.sql(query)


def country_churn_trend(df: DataFrame) -> DataFrame:
    """Churn candidates per country and UTC month of last purchase, with their share of the rows."""
    month = F.trunc(utc_date(F.col("last_purchase_ts")), "month").alias("month")
    counts = df.where(F.col("last_purchase_ts").isNotNull()).groupBy("country", month).agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if(rules.churn()).alias("churn_customers")
    )
    share = ratio_half_up(F.col("churn_customers") * F.lit(100), F.col("total_customers"), 2)
    return counts.withColumn("churn_percentage", share).orderBy("country", "month")
