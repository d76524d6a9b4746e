"""Data layout: key partitioning, a fixed partition rule, and rebalancing skewed input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_key(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Hash-partition so that equal keys sit in one partition."""
    return df.repartition(partitions, *keys)


def by_rule(df: DataFrame, value: Column, rule: Mapping[str, int], partitions: int, default: int = 0) -> DataFrame:
    """Put each row in the partition its value maps to (``default`` for others)."""
    target = F.lit(default)
    for name, part in rule.items():
        target = F.when(value == F.lit(name), F.lit(part)).otherwise(target)
    return df.repartitionById(partitions, target)


def round_robin(df: DataFrame, partitions: int) -> DataFrame:
    """Even out skewed input by round-robin redistribution."""
    return df.repartition(partitions)


def hashed_spread(df: DataFrame, partitions: int, *id_cols: str, seed: int = 42) -> DataFrame:
    """Pseudo-random but repeatable redistribution by a hash of a unique record id."""
    return df.repartition(partitions, F.xxhash64(*[F.col(c) for c in id_cols], F.lit(seed)))
