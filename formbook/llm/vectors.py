"""Vectors dealt out in blocks, so that a query set meets all rows in tasks of bounded size."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS, QUERIES = 4096, 1024  #: vectors and queries that meet in a task, about


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of rows whose vector is whole: not null or empty, all components finite.

    Of several rows with one vec_id the smallest vector counts; rows without vec_id are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(math.inf)), F.lit(False)))
    whole = embeddings.where((F.size("embedding") > 0) & finite & F.col("vec_id").isNotNull())
    vector = F.transform("embedding", lambda x: x.cast("double"))
    return whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(vector).alias("vector"))


def parts(rows: int, size: int) -> int:
    return max(1, math.ceil(rows / size))


def _part(key: str, n: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def _numbers(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def meet(rows: DataFrame, queries: DataFrame, n_rows: int, n_queries: int):
    """Both tables cut into parts and grouped so that every part of one meets every part of the other once."""
    across, down = parts(n_rows, ROWS), parts(n_queries, QUERIES)
    rows = rows.withColumn("row_part", _part("vec_id", across)).withColumn("query_part", _numbers(down))
    queries = queries.withColumn("query_part", _part("query_id", down)).withColumn("row_part", _numbers(across))
    keys = ("row_part", "query_part")
    return rows.groupBy(*keys).cogroup(queries.groupBy(*keys))


def matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their rank; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
