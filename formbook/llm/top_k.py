"""Exact top-k inner products by refining score histograms."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.llm.store import stored
from formbook.llm.vectors import best, matrix, meet, usable

BINS = 256


def _scores(rows: pd.DataFrame, queries: pd.DataFrame) -> np.ndarray:
    """Inner products by query and row, minus infinity for the query's own row."""
    scores = matrix(queries["vector"]) @ matrix(rows["vector"]).T
    scores[queries["query_id"].to_numpy()[:, None] == rows["vec_id"].to_numpy()] = -np.inf
    return scores


def _histogram(rows: pd.DataFrame, queries: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """Counts of scores by query and bin, without bins below the k-th score found here, which can't hold the k-th of all."""
    if rows.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "bin": [], "n": []})
    scores = _scores(rows, queries)
    least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else -np.inf
    bins = np.floor((scores - queries["low"].to_numpy()[:, None]) / width)
    inside = (scores >= least - width) & (bins >= 0) & (bins < BINS)
    query = np.nonzero(inside)[0]
    cells, n = np.unique(query * BINS + bins[inside].astype(np.int64), return_counts=True)
    return pd.DataFrame({"query_id": queries["query_id"].to_numpy()[cells // BINS], "bin": cells % BINS, "n": n})


def _counter(width: int, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    return lambda rows, queries: _histogram(rows, queries, width, k)


def _above(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Rows that reach their query's k-th score; of more than ``k``, the first in result order."""
    if rows.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    rows = rows.sort_values("vec_id")
    scores = _scores(rows, queries)
    query, row = np.nonzero((scores >= queries["low"].to_numpy()[:, None]) & np.isfinite(scores))
    found = pd.DataFrame({"query_id": queries["query_id"].to_numpy()[query], "vec_id": rows["vec_id"].to_numpy()[row], "score": scores[query, row].astype(np.int64)})
    return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    ``vectors`` and ``queries`` hold ``vec_id, vector`` with whole numbers of one length; a query's
    own vec_id is no candidate. All scores are counted into a histogram per query; the bin with the
    k-th score is cut into finer bins until it is one score wide. Only scores that reach it leave the
    tasks. Ties go to the smaller vec_id; with fewer candidates than ``k``, all are returned. Scores
    are exact below 2**53. Empty tables give an empty result.
    """
    spark = vectors.sparkSession
    vectors, queries = stored(spark, vectors), stored(spark, queries.withColumnRenamed("vec_id", "query_id"))
    norm = F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    n_rows, longest = vectors.agg(F.count("*"), norm).first()
    n_queries, longest_query = queries.agg(F.count("*"), norm).first()
    reach = math.ceil((longest or 0) * (longest_query or 0)) + 1
    width = 1
    while width * BINS <= 2 * reach:
        width *= BINS
    state = queries.select("query_id", F.lit(-reach).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))
    while width:
        counts = meet(vectors, queries.join(state, "query_id"), n_rows, n_queries).applyInPandas(_counter(width, k), "query_id long, bin long, n long")
        counts = counts.groupBy("query_id", "bin").agg(F.sum("n").alias("n")).join(state, "query_id")
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        counts = counts.withColumn("upto", F.sum("n").over(down)).withColumn("need", F.least("need", F.sum("n").over(Window.partitionBy("query_id"))))
        hit = counts.where("upto >= need AND upto - n < need")
        state = stored(spark, hit.select("query_id", (F.col("low") + F.col("bin") * width).alias("low"), (F.col("need") - F.col("upto") + F.col("n")).alias("need")))
        width //= BINS
    found = meet(vectors, queries.join(state, "query_id"), n_rows, n_queries).applyInPandas(lambda rows, own: _above(rows, own, k), "query_id long, vec_id long, score long")
    return best(found, k)


def quantized(vectors: DataFrame, steps: int = 64) -> DataFrame:
    """Vectors with every component x replaced by floor(steps * x)."""
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * steps).cast("double")))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest quantized inner products for every twentieth embedding."""
    vectors = quantized(usable(spark.read.parquet(f"{source_dir}/embeddings.parquet")))
    return exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
