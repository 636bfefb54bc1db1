"""Approximate nearest neighbours over robust-pruned directed graphs, one per shard."""

from __future__ import annotations

from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.llm.store import stored
from formbook.llm.vectors import QUERIES, ROWS, best, matrix, parts, usable

EDGES = 32  #: outgoing edges of a node at most
BEAM = 64  #: nodes that a search keeps
RELAXED = 1.2  #: an edge goes if another one leads this much closer to its end
STEP = 4  #: nodes that a search opens at once


def _beam(unit: np.ndarray, edges: np.ndarray, entry: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes nearest to each query that a greedy search meets, nearest first, and their distances."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(unit) + 1), bool)
    seen[:, -1] = True  # stands for a missing edge
    nodes = np.repeat(entry[None], n, axis=0)
    seen[rows, nodes] = True
    far = 1 - queries @ unit[entry].T
    opened = np.zeros(nodes.shape, bool)
    while True:
        closest = np.argsort(np.where(opened, np.inf, far), axis=1)[:, :STEP]
        fresh = ~opened[rows, closest] & np.isfinite(far[rows, closest])
        if not fresh.any():
            return nodes, far
        opened[rows, closest] = True
        near = np.where(fresh[:, :, None], edges[nodes[rows, closest]], -1).reshape(n, -1)
        near = np.sort(near, axis=1)
        new = ~seen[rows, near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[rows, near] = True
        distance = np.where(new, 1 - np.einsum("qnd,qd->qn", unit[near], queries), np.inf)
        nodes, far, opened = (np.concatenate(x, axis=1) for x in ((nodes, near), (far, distance), (opened, ~new)))
        keep = np.argsort(far, axis=1, kind="stable")[:, :BEAM]
        nodes, far, opened = nodes[rows, keep], far[rows, keep], opened[rows, keep]


def _pruned(unit: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Diverse edges of the nodes ``own`` among the candidates ``near`` (-1: none).

    The closest candidate becomes an edge; candidates that lie much closer to it than to the node go.
    """
    rows = np.arange(len(own))
    near = np.sort(near, axis=1)
    far = 1 - np.einsum("pcd,pd->pc", unit[near], unit[own])
    far[(near < 0) | (near == own[:, None])] = np.inf
    far[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
    vectors = unit[near]
    out = np.full((len(own), EDGES), -1)
    for k in range(EDGES):
        pick = far.argmin(axis=1)
        alive = np.isfinite(far[rows, pick])
        if not alive.any():
            break
        out[alive, k] = near[rows, pick][alive]
        between = 1 - np.einsum("pcd,pd->pc", vectors, vectors[rows, pick])
        far[RELAXED**2 * between <= far] = np.inf
        far[rows, pick] = np.inf
    return out


def build_graph(unit: np.ndarray) -> np.ndarray:
    """Edges by node (-1: none) over unit vectors.

    Nodes are put in order of a fixed shuffle: a search for the node over the graph so far proposes
    its neighbours, pruning keeps diverse ones, and each gets an edge back, pruned again if it has too many.
    """
    rng = np.random.default_rng(0)
    n = len(unit)
    edges = rng.integers(0, n, (n, EDGES))
    edges[:, EDGES // 2 :] = -1
    entry = entries(unit)
    for own in map(np.array, batched(rng.permutation(n), 512)):
        found, far = _beam(unit, edges, entry, unit[own])
        edges[own] = _pruned(unit, own, np.concatenate([np.where(np.isfinite(far), found, -1), edges[own]], axis=1))
        start, end = np.repeat(own, EDGES), edges[own].ravel()
        start, end = start[end >= 0], end[end >= 0]
        order = np.argsort(end, kind="stable")
        start, end = start[order], end[order]
        nodes, first, sizes = np.unique(end, return_index=True, return_counts=True)
        for k in range(0, sizes.max(initial=0), EDGES):  # a popular node gets its edges in several goes
            own = nodes[sizes > k]
            at = first[sizes > k][:, None] + k + np.arange(EDGES)
            back = np.where(at < (first + sizes)[sizes > k][:, None], start[np.minimum(at, len(start) - 1)], -1)
            edges[own] = _pruned(unit, own, np.concatenate([edges[own], back], axis=1))
    return edges


def entries(unit: np.ndarray) -> np.ndarray:
    """Where searches begin: the node closest to the centre, and some spread over the shard."""
    return np.unique(np.append(np.argmax(unit @ unit.mean(axis=0)), np.linspace(0, len(unit) - 1, 8).astype(int)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("node").reset_index(drop=True)
    return rows.assign(edges=list(build_graph(_unit(matrix(rows["vector"])))))


def _search(index: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k + 1`` distinct vectors of a shard for each query, scored in double precision."""
    if index.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_ids": [], "score": []})
    index = index.sort_values("node")
    vectors, wanted = matrix(index["vector"]), matrix(queries["vector"])
    unit, edges = _unit(vectors), np.array(index["edges"].tolist())
    found = []
    for own in batched(range(len(wanted)), 256):
        own = np.array(own)
        nodes, far = _beam(unit, edges, entries(unit), _unit(wanted[own]))
        query, place = np.nonzero(np.isfinite(far[:, : 4 * k]))
        node, query = nodes[query, place], own[query]
        a, b = wanted[query], vectors[node]
        score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        found.append(pd.DataFrame({"query_id": queries["query_id"].to_numpy()[query], "vec_ids": index["vec_ids"].to_numpy()[node], "score": score}))
    return pd.concat(found).sort_values("score", ascending=False, kind="stable").groupby("query_id").head(k + 1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` rows of largest cosine for each query.

    Both tables hold ``vec_id, vector`` of one length; a query's own vec_id is no neighbour. Equal
    vectors are one node that carries its smallest vec_ids, so any number of copies keeps a graph
    whole. Nodes are dealt to shards of some four thousand; each shard has its own graph, and every
    query searches every shard. Zero vectors take no part. Ties go to the smaller vec_id; with fewer
    candidates than ``k``, all that are found are returned. Empty tables give an empty result.
    """
    spark = vectors.sparkSession
    nonzero = F.exists("vector", lambda x: x != 0)
    vectors, queries = vectors.where(nonzero), queries.where(nonzero).withColumnRenamed("vec_id", "query_id")
    copies = Window.partitionBy("vector").orderBy("vec_id")
    first = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    nodes = stored(spark, first.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("vec_ids")).withColumn("node", F.col("vec_ids")[0]))
    shards, groups = parts(nodes.count(), ROWS), parts(queries.count(), QUERIES)
    shard = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")
    index = nodes.withColumn("shard", shard).groupBy("shard").applyInPandas(_index, "vector array<double>, vec_ids array<long>, node long, shard int, edges array<int>")
    index = stored(spark, index).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    queries = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = index.groupBy("shard", "part").cogroup(queries.groupBy("shard", "part")).applyInPandas(lambda rows, own: _search(rows, own, k), "query_id long, vec_ids array<long>, score double")
    return best(found.select("query_id", F.explode("vec_ids").alias("vec_id"), "score").where("vec_id != query_id"), k)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings for every fiftieth."""
    vectors = usable(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)
