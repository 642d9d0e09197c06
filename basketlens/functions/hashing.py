"""Deterministic hash buckets, stable under any partitioning of the data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_unit_bucket(key: Column, seed: int = 42) -> Column:
    """The first 8 hex digits of md5('<seed>:<key>') as an unsigned 32-bit integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_label(key: Column, train_fraction: float = 0.7, seed: int = 42) -> Column:
    """'train' when the key's bucket lies below ``train_fraction * 2**32``, else 'test'."""
    threshold = train_fraction * float(2**32)
    return F.when(md5_unit_bucket(key, seed) < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))
