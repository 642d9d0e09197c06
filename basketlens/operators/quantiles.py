"""Exact and approximate quantiles that scale to very large groups.

``exact_quantiles`` returns, per group, the smallest value ``v`` with at least
a fraction ``p`` of the group's rows at or below it (so the answer is a value
that occurs).  No task sorts a whole group and no value list reaches the Spark driver:

1. rows are counted per distinct value, combined before the shuffle,
2. the counts are range-partitioned by group and value and written once,
3. the partitions' sums tell which partition holds each rank, and a running sum
   inside that partition finds the value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage


def exact_quantiles(
    df: DataFrame, value: str, probs: Mapping[str, float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Exact lower quantiles of ``value`` per group; nulls and NaN are ignored.

    Returns the group columns, ``n`` (rows counted) and one column per entry of
    ``probs``.  Without groups the result is exactly one row, with null
    quantiles on empty input.
    """
    present = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    counts = present.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_count"))
    return quantiles_of_counts(counts, value, "_count", probs, group_cols)


def quantiles_of_counts(
    counts: DataFrame, value: str, count: str, probs: Mapping[str, float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """``exact_quantiles`` of a table that holds each distinct value once, with its number of rows."""
    group = F.struct(*group_cols) if group_cols else F.struct(F.lit(0).alias("all"))
    dealt = counts.select(group.alias("_g"), F.col(value).alias("_v"), F.col(count).alias("_c"))
    dealt = stage(dealt.repartitionByRange("_g", "_v").withColumn("_part", F.spark_partition_id()), "value-counts")

    of_group = Window.partitionBy("_g")
    parts = dealt.groupBy("_g", "_part").agg(F.sum("_c").alias("_size")).select(
        "_g", "_part", "_size", F.sum("_size").over(of_group).alias("n"), F.sum("_size").over(of_group.orderBy("_part")).alias("_upto")
    )
    before = F.col("_upto") - F.col("_size")
    ranks = {name: F.greatest(F.lit(float(p)) * F.col("n"), F.lit(1.0)) for name, p in probs.items()}
    holds_rank = F.exists(F.array(*ranks.values()), lambda rank: (before < rank) & (F.col("_upto") >= rank))
    inside = Window.partitionBy("_g", "_part").orderBy("_v")
    ranked = dealt.join(parts.where(holds_rank).select("_g", "_part", "n", before.alias("_before")), ["_g", "_part"])
    ranked = ranked.withColumn("_run", F.col("_before") + F.sum("_c").over(inside))
    found = [F.min(F.when(F.col("_run") >= rank, F.col("_v"))).alias(name) for name, rank in ranks.items()]
    if not group_cols:
        return ranked.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), *found)
    return ranked.groupBy("_g").agg(F.max("n").alias("n"), *found).select("_g.*", "n", *probs)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    group_cols: Sequence[str] = (),
    accuracy: int = 100,
) -> DataFrame:
    """Quantiles from a mergeable sketch with rank error ``1/accuracy``."""
    g = list(group_cols)
    names = list(probs)
    q = F.percentile_approx(F.col(value), [float(probs[n]) for n in names], accuracy)
    agg = df.where(F.col(value).isNotNull() & ~F.isnan(value)).groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(*g, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
