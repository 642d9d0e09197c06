"""Model features from RFM rows: calendar parts, country codes, vectors, scaling.

Vectors are kept as ``array<double>`` columns built from SQL expressions, and
standardisation statistics are one global aggregate applied as a scalar
subquery, so the whole feature table is one lazy, codegen-friendly plan.
``pyspark.ml`` vectors are produced only where an estimator needs them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeparts import utc_date, utc_hour

FEATURE_COLUMNS = [
    "recency_days",
    "frequency",
    "monetary",
    "purchase_hour",
    "purchase_month",
    "is_weekend",
    "country_index",
]


def calendar_features(df: DataFrame, ts: str = "last_purchase_ts", weekend_days: Sequence[int] = (6, 7)) -> DataFrame:
    """Add UTC calendar parts of ``ts``: date, hour, month, day of week (1 = Sunday) and a weekend flag.

    The default weekend is days 6 and 7, Friday and Saturday; pass ``(1, 7)``
    for Saturday and Sunday.  A null time gives null parts and flag 0.
    """
    date = utc_date(F.col(ts))
    dow = F.dayofweek(date)
    return df.withColumns(
        {
            "purchase_date": date,
            "purchase_hour": utc_hour(F.col(ts)),
            "purchase_month": F.month(date),
            "day_of_week": dow,
            "is_weekend": F.when(dow.isin(list(weekend_days)), F.lit(1)).otherwise(F.lit(0)),
        }
    )


def index_country(df: DataFrame, col: str = "country", out: str = "country_index") -> DataFrame:
    """Code ``col`` from 0.0 by falling row count, ties by text; null or unseen gets the next code.

    Uses ``pyspark.ml``'s StringIndexer: fitting is one distributed count per
    value; only the list of distinct labels reaches the Spark driver.
    """
    model = StringIndexer(
        inputCol=col, outputCol=out, handleInvalid="keep", stringOrderType="frequencyDesc"
    ).fit(df)
    return model.transform(df)


def assemble(df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS, out: str = "features") -> DataFrame:
    """Add ``out``: the listed columns as an array of doubles; null becomes NaN."""
    nan = F.lit(float("nan"))
    return df.withColumn(out, F.array(*[F.coalesce(F.col(c).cast("double"), nan) for c in cols]))


def scaling_stats(df: DataFrame, vec: str = "features", size: int = 7) -> DataFrame:
    """One row per element position: mean and sample standard deviation (null with one row)."""
    aggs = []
    for i in range(size):
        x = F.col(vec)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    wide = df.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(i).alias("position"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev")) for i in range(size)]
    )
    return wide.select(F.inline(rows))


def standard_scale(
    df: DataFrame,
    vec: str = "features",
    out: str = "scaled_features",
    size: int = 7,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = (x - mean) / sample sd per position; 0 where sd is 0 or undefined.

    Fitting is one global aggregate over ``fit_on`` (default ``df``); its
    ``2 * size`` numbers are applied as literals, like a fitted scaler model.
    A NaN in a position of the fitting rows turns that position NaN everywhere.
    """
    src = df if fit_on is None else fit_on
    aggs = []
    for i in range(size):
        x = F.col(vec)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    stats = src.agg(*aggs).first()
    scaled = []
    for i in range(size):
        x, m, s = F.col(vec)[i], stats[f"m{i}"], stats[f"s{i}"]
        if m is None:
            scaled.append(F.lit(None).cast("double"))
        elif s is None or s == 0.0:
            scaled.append(F.lit(0.0))
        else:
            scaled.append((x - F.lit(m)) / F.lit(s))
    return df.withColumn(out, F.array(*scaled))


def feature_table(rfm_rows: DataFrame) -> DataFrame:
    """RFM rows with calendar parts, country code, features and scaled features."""
    cal = calendar_features(rfm_rows)
    coded = index_country(cal)
    vec = assemble(coded)
    return standard_scale(vec)


FEATURE_TABLE_COLUMNS = [
    "customer_id",
    "country",
    "country_index",
    "recency_days",
    "frequency",
    "monetary",
    "last_purchase_ts",
    "purchase_hour",
    "purchase_month",
    "day_of_week",
    "is_weekend",
    "features",
    "scaled_features",
]
