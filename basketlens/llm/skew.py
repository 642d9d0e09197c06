"""Lookup by keys that may cover a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are spread.
SPREAD = 64


def look_up(rows: DataFrame, values: DataFrame, keys: list[str], spread_by: Column | str) -> DataFrame:
    """Left join of ``rows`` with ``values``, whose ``keys`` are unique.

    Each key is cut into parts by the hash of ``spread_by``.  The value is first attached to
    the few parts of its key, and then joined with the rows of each part, so no task gets
    all rows of a common key.
    """
    parted = rows.withColumn("key_part", F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)))
    parts = parted.select(*keys, "key_part").distinct().join(values, keys)
    return parted.join(parts, [*keys, "key_part"], "left").drop("key_part")
