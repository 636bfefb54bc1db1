"""Deduplication operators.

All of them are one shuffle on the key followed by a window that Spark plans as a
top-1 group limit, so each key's rows are reduced where they land.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order`` (newest version, filled copy, ...)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def prefer_filled(probe: Column) -> Column:
    """Ordering term that puts rows whose probe value is present first."""
    return F.when(probe.isNull(), 1).otherwise(0).asc()


def desc_text(*cols: str | Column) -> list[Column]:
    """Descending order terms with nulls lowest (last)."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """Rows whose version equals the greatest version of their key; ties all survive."""
    w = Window.partitionBy(key)
    return df.withColumn("_max", F.max(version).over(w)).filter(F.col(version) == F.col("_max")).drop("_max")


def dedup_exact(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop identical copies (over ``cols`` or all columns)."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()
