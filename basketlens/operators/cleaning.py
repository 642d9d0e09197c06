"""Cleaning of raw invoice lines.

The order of the steps changes the answer and is fixed: fill missing
descriptions, drop lines without a customer, keep valid lines, remove exact
duplicates, then drop quantity outliers.  Deduplication compares whole rows,
so it runs before any projection; the quartiles are taken after it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .quantiles import approx_quantiles, exact_quantiles

DEFAULT_FILL = {"description": "Unknown"}


def null_profile(df: DataFrame, cols: Sequence[str] = ("description", "customer_id")) -> DataFrame:
    """Row count, column count and null count per listed column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols]
    out = df.agg(*aggs)
    return out.select(
        F.col("n_rows").cast("bigint"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        *[F.coalesce(F.col(f"null_{c}"), F.lit(0)).cast("bigint").alias(f"null_{c}") for c in cols],
    )


def fill_missing(df: DataFrame, mapping: Mapping[str, str] = DEFAULT_FILL) -> DataFrame:
    """Replace nulls with a constant per column; other columns are untouched."""
    return df.na.fill(dict(mapping))


def drop_missing(df: DataFrame, cols: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Drop rows with null (or NaN) in any listed column."""
    return df.na.drop(how="any", subset=list(cols))


def valid_lines(df: DataFrame, quantity: str = "quantity", price: str = "unit_price") -> DataFrame:
    """Keep ``quantity > 0 AND unit_price > 0``; returns are dropped, not netted.

    Spark orders NaN above every number, so a NaN price passes.
    """
    return df.where((F.col(quantity) > 0) & (F.col(price) > 0))


def dedup_rows(df: DataFrame, document: str = "invoice_no") -> DataFrame:
    """Remove exact whole-row duplicates (null equals null, text compared exactly).

    Equal rows share their ``document``, so rows are shuffled by it alone.  Its lines then stay
    side by side, which compresses the shuffle and any table written from the result several
    times better than rows in random order, and no task has to hold the distinct rows of a whole
    input split.  Aggregates per document that follow need no further shuffle.
    """
    return df.repartition(document).dropDuplicates()


def duplicate_count(df: DataFrame) -> DataFrame:
    """``n_duplicates`` = rows minus distinct rows, from one grouped count."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"))


def iqr_bounds(
    df: DataFrame,
    col: str = "quantity",
    k: float = 1.5,
    exact: bool = True,
    relative_error: float = 0.01,
) -> DataFrame:
    """One row: q1, q3, iqr and the fences ``q1 - k*iqr``, ``q3 + k*iqr`` as doubles.

    ``exact=True`` gives the smallest values with at least 25% / 75% of rows at
    or below them; otherwise a sketch with rank error ``relative_error``.  All
    columns are null on empty input.
    """
    probs = {"q1": 0.25, "q3": 0.75}
    src = df.select(F.col(col).cast("double").alias(col))
    if exact:
        q = exact_quantiles(src, col, probs)
    else:
        q = approx_quantiles(src, col, probs, accuracy=int(round(1.0 / relative_error)))
    return fences(q, k)


def fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Quartiles ``q1`` and ``q3`` with their range and the fences ``k`` ranges beyond them."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        F.col("q1").cast("double").alias("q1"),
        F.col("q3").cast("double").alias("q3"),
        iqr.cast("double").alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).cast("double").alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).cast("double").alias("upper"),
    )


def iqr_filter(df: DataFrame, bounds: DataFrame, col: str = "quantity") -> DataFrame:
    """Keep rows with ``lower <= col <= upper`` (both inclusive); only ``col`` is screened.

    The fences are one row of two numbers; they are read once and applied as
    literals, so the predicate is pushed down into a Parquet scan of ``df``.
    Null fences (empty input) keep no rows.
    """
    row = bounds.select("lower", "upper").first()
    if row is None or row["lower"] is None or row["upper"] is None:
        return df.where(F.lit(False))
    v = F.col(col).cast("double")
    return df.where((v >= F.lit(row["lower"])) & (v <= F.lit(row["upper"])))


def drop_outliers(df: DataFrame, col: str = "quantity", k: float = 1.5, exact: bool = True) -> DataFrame:
    """Drop rows whose ``col`` lies outside the IQR fences of ``df`` itself."""
    return iqr_filter(df, iqr_bounds(df, col, k, exact=exact), col)


def prepare_lines(lines: DataFrame, fill: Mapping[str, str] = DEFAULT_FILL) -> DataFrame:
    """Fill, drop missing customers and keep valid lines (the steps before dedup)."""
    return valid_lines(drop_missing(fill_missing(lines, fill)))


def prepare_distinct(lines: DataFrame) -> DataFrame:
    """The rows of ``dedup_rows(prepare_lines(lines))`` for ``lines`` that are free of repeated rows.

    Only lines with the description that is filled in can have become equal to others.
    """
    prepared = prepare_lines(lines)
    filled = F.col("description") == DEFAULT_FILL["description"]
    return prepared.where(~filled).unionByName(dedup_rows(prepared.where(filled)))


def clean_lines(lines: DataFrame, exact: bool = True, materialize: bool = True) -> DataFrame:
    """The whole cleaning stage: fill, drop, validate, dedup, drop quantity outliers.

    The deduplicated lines feed both the quartile passes and the final filter;
    with ``materialize=True`` they are staged once as Parquet in the shared
    folder so the dedup shuffle runs once and the fence filter is pushed into
    the staged scan.
    """
    deduped = dedup_rows(prepare_lines(lines))
    if materialize:
        deduped = stage(deduped, "dedup-lines")
    return drop_outliers(deduped, "quantity", exact=exact)


STAGE_COUNT_SCHEMA = "stage string, n_rows bigint, n_removed bigint"


def stage_counts(raw: DataFrame, deduped: DataFrame, clean: DataFrame) -> list[tuple[str, int, int | None]]:
    """Rows left and removed at each cleaning stage, from one pass over the raw lines plus two counts.

    Stages: raw, after_missing (null customer dropped), after_invalid, after_duplicates,
    after_outliers.  ``n_removed`` is None for the raw stage.
    """
    first = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("customer_id").isNotNull()).alias("after_missing"),
        F.count_if(
            F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0)
        ).alias("after_invalid"),
    ).first()
    counts = [
        ("raw", int(first["raw"])),
        ("after_missing", int(first["after_missing"])),
        ("after_invalid", int(first["after_invalid"])),
        ("after_duplicates", int(deduped.count())),
        ("after_outliers", int(clean.count())),
    ]
    return [(name, n, None if i == 0 else counts[i - 1][1] - n) for i, (name, n) in enumerate(counts)]


RFM_LINE_COLUMNS = ["invoice_no", "quantity", "invoice_ts", "unit_price", "customer_id", "country"]


def select_rename(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Keep the six RFM columns (optionally renaming ``source -> target``)."""
    if mapping is None:
        return df.select(*RFM_LINE_COLUMNS)
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def typed_lines(clean: DataFrame) -> DataFrame:
    """Clean lines that carry an invoice time: the input of RFM."""
    return clean.where(F.col("invoice_ts").isNotNull())


def dated_lines(df: DataFrame) -> DataFrame:
    """Lines with a known invoice time; 1970-01-01 00:00 UTC is a placeholder for an unknown one."""
    return df.where(F.unix_micros("invoice_ts") != 0)


def product_lines(df: DataFrame) -> DataFrame:
    """Lines of products: a code of five digits and at most one letter; other codes are services."""
    return df.where(F.col("stock_code").rlike(r"^[0-9]{5}[A-Za-z]?\z"))
