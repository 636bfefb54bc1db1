"""Seeded, partition-independent sampling and splitting.

Membership comes from a seeded hash of the key, so the same seed and input give the same
sample regardless of row order or partitioning.  Fixed-size samples are a top-n by that hash,
which Spark runs as a per-partition top-n followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_hash(seed: int, cols: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def uniform(seed: int, cols: Sequence[str]) -> Column:
    """Pseudo-random number in [0, 1) from the seeded hash of the key columns."""
    return (F.abs(key_hash(seed, cols) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)).cast("double")


def sorted_head(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows under a multi-key ordering (reports and top-n lists)."""
    return df.orderBy(*order).limit(n)


def sample_rows(df: DataFrame, n: int, seed: int, key: Sequence[str]) -> DataFrame:
    """Exactly min(n, rows) distinct rows, uniformly without replacement."""
    return df.orderBy(key_hash(seed, key), *[F.col(k) for k in key]).limit(n)


def sample_entities(df: DataFrame, entity: str, n: int, seed: int) -> DataFrame:
    """Every row of min(n, distinct entities) entities chosen uniformly without replacement."""
    chosen = sample_rows(df.select(entity).distinct(), n, seed, [entity])
    return df.join(chosen, entity, "left_semi")


def split_by_group(df: DataFrame, group: str, test_fraction: float, seed: int) -> Column:
    """'train' or 'test' per group, so that no group straddles the split."""
    return F.when(uniform(seed, [group]) < test_fraction, "test").otherwise("train")


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int) -> DataFrame:
    from pyspark.sql import Window
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")
