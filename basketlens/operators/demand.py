"""How many units of each product will sell in the coming weeks.

Weeks count back from the latest line: week 0 is its last seven days.  A forecast looks at a
product as of a *cut*: weeks from the cut on are known, the ``WEEKS`` weeks before it are
ahead.  The regression learns from earlier cuts, so no forecast sees the weeks it is tested on.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weeks to look ahead.
WEEKS = 4
YEAR = 52
#: A product's usual sales are its means over this many weeks before the cut.
LEVELS = [4, 13, YEAR]


def product_weeks(aged: DataFrame) -> DataFrame:
    """Units per product and week, from lines with ``age`` in days."""
    return aged.groupBy("stock_code", F.floor(F.col("age") / 7).cast("int").alias("week")).agg(F.sum("quantity").alias("units"))


def _seasons(weekly: DataFrame, cuts: list[int]) -> DataFrame:
    """How sales of the whole shop changed a year before each cut; 1 where nothing was sold then.

    One factor per level: from the weeks that the level covers to the week ahead.
    """
    total = dict(weekly.groupBy("week").agg(F.sum("units")).collect())  # one row per week of the calendar

    def change(week: int, base: range) -> float:
        then = sum(total.get(week + YEAR + d, 0) for d in (-1, 0, 1)) / 3
        before = sum(total.get(w, 0) for w in base) / len(base)
        return then / before if then and before else 1.0

    rows = []
    for cut in cuts:
        bases = [range(cut + YEAR, cut + YEAR + n) if n < YEAR else range(cut, cut + YEAR) for n in LEVELS]
        rows += [(cut, cut - ahead, [change(cut - ahead, base) for base in bases]) for ahead in range(1, WEEKS + 1)]
    return weekly.sparkSession.createDataFrame(rows, "cut int, week int, seasons array<double>")


def demand_examples(weekly: DataFrame, cuts: list[int]) -> DataFrame:
    """One row per cut, product sold before it and week ahead, with ``units`` sold in that week.

    ``inputs`` holds the product's levels in season and its sales around the same week a year
    before; ``last_units`` are those of the last known week.
    """
    week, cut = F.col("week"), F.col("cut")
    units = lambda first, n: F.coalesce(F.sum(F.when((week >= first) & (week < first + n), F.col("units"))), F.lit(0))
    known = weekly.withColumn("cut", F.explode(F.array(*map(F.lit, cuts)))).where(week >= cut - WEEKS)
    ahead = [
        F.struct((cut - h).alias("week"), units(cut - h, 1).alias("units"), (units(cut - h + YEAR - 1, 3) / 3).alias("year_before"))
        for h in range(1, WEEKS + 1)
    ]
    products = known.groupBy("stock_code", "cut").agg(
        F.max("week").alias("oldest"), units(cut, 1).alias("last_units"),
        F.array(*(units(cut, n) / n for n in LEVELS)).alias("levels"), F.array(*ahead).alias("ahead"),
    )
    rows = products.where("oldest >= cut").select("stock_code", "cut", "last_units", "levels", F.inline("ahead"))
    in_season = F.zip_with("levels", "seasons", lambda level, season: level * season)
    return rows.join(F.broadcast(_seasons(weekly, cuts)), ["cut", "week"]).select(
        "stock_code", "cut", "week", "units", "last_units", F.concat(in_season, F.array("year_before")).alias("inputs")
    )


def fit_demand(examples: DataFrame) -> LinearRegressionModel | None:
    """Least squares on the examples; None without any."""
    rows = examples.select(array_to_vector("inputs").alias("features"), F.col("units").cast("double").alias("label"))
    return LinearRegression(regParam=1e-3, solver="normal").fit(rows) if not rows.isEmpty() else None


def forecast_demand(model: LinearRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Add ``forecast``, never below 0; without a model it is the product's latest level in season."""
    guess = F.element_at("inputs", 1)
    if model is not None:
        guess = sum((F.element_at("inputs", i + 1) * float(w) for i, w in enumerate(model.coefficients)), F.lit(float(model.intercept)))
    return examples.withColumn("forecast", F.greatest(guess, F.lit(0.0)))


def demand_quality(scored: DataFrame) -> DataFrame:
    """One row: squared error of the forecast, of repeating the last known week, and of the mean forecast."""
    error = lambda guess: F.avg((guess - F.col("units")) ** 2)
    mean = scored.agg(F.avg("forecast")).scalar()
    return scored.agg(
        F.count("*").alias("product_weeks"), error(F.col("forecast")).alias("squared_error"),
        error(F.col("last_units")).alias("squared_error_of_last_week"), error(mean).alias("squared_error_of_mean"),
    )
